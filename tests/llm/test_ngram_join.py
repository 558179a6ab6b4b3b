"""The n-gram join against a comparison of all pairs, on a small table and made-up copies."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np

from relnorm.llm.ngram_join import join_similar

SCHEMA = "doc_id long, text string, gram string, node int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text, n=4):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(docs, percent):
    """The least id reachable over links between all pairs."""
    sets = {i: grams(text) for i, text in docs}
    label = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def joined(spark, docs, percent=85):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in join_similar(table, percent).collect()}


def copies(seed, count, length, changes):
    """Made-up copies of one text, each with up to ``changes`` words replaced."""
    draw = np.random.default_rng(seed)
    base = [f"w{x}" for x in draw.integers(0, 3000, length)]
    for _ in range(count):
        words = list(base)
        for place in draw.integers(0, length, draw.integers(0, changes + 1)):
            words[place] = f"v{draw.integers(0, 10**6)}"
        yield " ".join(words)


def test_links_match_brute_force(spark):
    texts = [None, "", " \n", "One", "one", "one two", "One two three four", "one two three four", "x" * 40_000, "a " * 3000]
    for seed, (length, changes) in enumerate([(100, 6), (100, 4), (12, 1), (40, 2), (300, 15), (5, 1)]):
        texts += copies(seed, 25, length, changes)
    docs = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    for percent in (85, 60):
        assert joined(spark, docs, percent) == brute_force(docs, percent)


def test_small_table_matches_brute_force(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    want = brute_force([(r["doc_id"], r["text"]) for r in table.collect()], 85)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in join_similar(table).collect()} == want


def test_repeated_ids_and_empty_table(spark):
    table = spark.createDataFrame([(1, "a b c d e", "", 0), (1, "f g h i j", "", 0), (None, "a b c d e", "", 0), (1, "a b c d e", "", 0)], SCHEMA)
    assert join_similar(table).count() == 4
    assert join_similar(table.limit(0)).count() == 0
