"""Rows dealt out by a column are grouped where they are, in tasks that stay small."""

from __future__ import annotations

from relnorm.operators import spread
from relnorm.operators.checks import mvd_groups
from tests.conftest import rows_of


def test_groups_are_dealt_to_more_tasks_on_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(spread, "ENTRIES_PER_TASK", 100)
    rows = spark.range(400).selectExpr("id div 2 AS a", "id % 3 AS b", "id % 5 AS c", "0 AS same")
    dealt = spread.dealt_by_group(rows, "a", sets=3)
    assert dealt.rdd.getNumPartitions() == 13
    assert rows_of(mvd_groups(dealt, ["a"], ["b"], ["c"])) == rows_of(mvd_groups(rows, ["a"], ["b"], ["c"]))
    assert spread.dealt_by_group(rows, "same") is rows
