"""Jobs that prepare a text corpus for training language models.

Each module holds one operator with its own interface, and a thin query that
applies it to the whole ``documents`` or ``embeddings`` table of a data folder.
"""
