"""Relational operators, dependency checks, audits and decompositions on DataFrames."""
