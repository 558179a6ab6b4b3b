"""Column functions for packed list cells and dirty text."""
