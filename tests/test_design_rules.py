"""Cases with hand-worked answers for covers, derived determinants, join dependencies and CSV lines."""

from __future__ import annotations

import csv
import random

import pytest

from relnorm import FD, JD
from relnorm.model import implied_by_keys, minimal_cover
from relnorm.operators.audit import audit_5nf, find_join_dependencies, highest_normal_form
from relnorm.operators.checks import key_summary
from relnorm.operators.decompose import bcnf_violation, synthesize_3nf


def test_minimal_cover_drops_what_follows():
    assert minimal_cover([FD(["a"], ["b"]), FD(["b"], ["c"]), FD(["a"], ["c"])]) == [FD(["a"], ["b"]), FD(["b"], ["c"])]
    assert minimal_cover([FD(["a"], ["b"]), FD(["a", "b"], ["c"])]) == [FD(["a"], ["b", "c"])]


def test_synthesis_uses_the_cover(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, 1, 1)], "a int, b int, c int")
    made = synthesize_3nf(df, ["a"], [FD(["a"], ["b"]), FD(["b"], ["c"]), FD(["a"], ["c"])])
    assert sorted((r.columns, r.key) for r in made) == [(("a", "b"), ("a",)), (("b", "c"), ("b",))]
    whole = synthesize_3nf(df, ["a"], [FD(["a"], ["b"]), FD(["a", "b"], ["c"])])
    assert [r.key for r in whole] == [("a",)]


def test_bcnf_finds_derived_determinants():
    found = bcnf_violation(["a", "c", "d", "e"], [FD(["a"], ["b"]), FD(["b", "c"], ["d"])])
    assert (found.lhs, found.rhs) == (("a", "c"), ("d",))


def test_keys_imply_a_join_dependency_only_over_shared_keys(spark):
    assert implied_by_keys([["a", "b"], ["a", "c"]], ["a"])
    assert not implied_by_keys([["a", "b"], ["b", "c"]], ["a"])
    df = spark.createDataFrame([(1, 1, 1), (2, 1, 2)], "a int, b int, c int")
    row = audit_5nf(df, JD([["a", "b"], ["b", "c"]]), ["a"]).first()
    assert not row["holds"] and not row["implied_by_key"]


def test_wide_tables_are_never_called_5nf_unsearched(spark):
    df = spark.createDataFrame([tuple(range(7))], ", ".join(f"c{i} int" for i in range(7)))
    row = highest_normal_form(df, df.columns).first()
    assert tuple(row) == ("4NF", "5NF not checked")
    assert tuple(highest_normal_form(df, df.columns, search_jds=True).first()) == ("4NF", "5NF not checked")
    with pytest.raises(ValueError):
        find_join_dependencies(df)
    pair = [[df.columns[:4], df.columns[3:]]]
    assert find_join_dependencies(df, pair).first()["holds"]


def test_repeated_null_keys_count_in_both_terms(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (1, 1), (1, 2), (2, 1)], "k int, v int")
    assert key_summary(df, ["k"]).first()["violations"] == 4
