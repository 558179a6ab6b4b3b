"""Repeated rows, broken groups and rejoins are found without a shuffle of whole rows."""

from __future__ import annotations

import pytest

from relnorm.model import FD, Relation
from relnorm.operators import relational
from relnorm.operators.checks import fd_sides, fd_summaries
from relnorm.operators.latest import latest_rows
from relnorm.operators.decompose import sides_summaries
from relnorm.session import stage
from tests.conftest import rows_of
from tests.test_shuffled_rows import shuffled_columns, table


@pytest.mark.parametrize("most_sent", [relational.MOST_SENT, 0])
def test_only_repeated_rows_are_shuffled(table, monkeypatch, most_sent):
    monkeypatch.setattr(relational, "MOST_SENT", most_sent)
    found = relational.distinct_rows(table)
    assert rows_of(found) == rows_of(table.distinct())
    assert ("BroadcastHashJoin" in found._jdf.queryExecution().toString()) == (most_sent > 0)


def test_table_without_repeats_is_not_shuffled(table):
    found = relational.distinct_rows(table.distinct())
    assert shuffled_columns(found) == []
    assert found.count() == 6


def test_groups_compared_once_give_the_same_summary(table):
    fds = [FD(["a"], ["b", "c", "d", "note"]), FD(["b"], ["a"]), FD(["a", "c"], ["d"])]
    sides = [fd_sides(table, fd) for fd in fds]
    assert rows_of(sides_summaries(table, fds, sides)) == rows_of(fd_summaries(table, fds))
    assert all(len(shuffled_columns(s)) == 1 for s in sides)


def test_retired_columns_do_not_make_a_group_bad(table):
    sides = {r["a"]: (r["broken"], r["bad"]) for r in fd_sides(table, FD(["a"], ["b", "d"]), ["b"]).collect()}
    assert sides == {1: (True, False), None: (True, False), 3: (False, False)}


def test_rejoined_rows_are_compared_without_their_text(spark):
    wide = stage( spark.createDataFrame([(1, 1, "x", None, "z", 5), (1, 2, "x", None, "z", 5), (2, 1, "x", "y", None, 6)], "o int, p int, r string, s string, t string, n int"))
    split = [Relation("main", wide.select("o", "p"), ("o", "p")), Relation("o", stage(wide.select("o", "r", "s", "t", "n").distinct()), ("o",))]
    counts = relational.rejoin_counts(wide, split)
    assert counts.first()[:] == (3, 3, 0, 0)
    assert not any("r#" in line for line in shuffled_columns(counts))
    other = Relation("o", wide.selectExpr("o", "r", "s", "coalesce(t, 'w') AS t", "n").distinct(), ("o",))
    assert relational.rejoin_counts(wide, [split[0], other]).first()[:] == (3, 3, 1, 1)


def test_sets_are_compared_with_only_the_original_in_memory(table):
    original = table.distinct()
    other = original.where("b != 1").unionByName(original.selectExpr("a", "b + 10 AS b", "c", "d", "note").where("b IN (13, 15)"))
    found = relational.compare_sets(original, other)
    assert rows_of(found) == rows_of(relational.compare_relations(original, other))
    assert "ShuffledHashJoin" in found._jdf.queryExecution().toString() and "BuildLeft" in found._jdf.queryExecution().toString()


def test_rows_of_the_latest_time_stay_where_they_are(table):
    found = latest_rows(table, ["a"], "c")
    assert rows_of(found, ["a", "b", "c"]) == sorted([(1, 1, 2), (1, 2, 2), (None, 3, 1), (None, 4, 1), (3, 5, 1), (3, 5, 1)], key=repr)
    assert shuffled_columns(found) == []


def test_outer_relations_are_joined_before_the_lines(spark):
    lines = spark.createDataFrame([(1, 1, 7, "n", "e"), (1, 2, 7, "n", "e"), (2, 1, None, None, "f")], "o int, p int, c int, name string, town string")
    split = [Relation("main", lines.select("o", "p"), ("o", "p")), Relation("o", lines.select("o", "c").distinct(), ("o",)),
             Relation("c", lines.select("c", "name", "town").distinct(), ("c",))]
    assert [(r.name, r.columns) for r in relational.join_outer_first(split)] == [("main", ("o", "p")), ("o", ("o", "c", "name", "town"))]
    assert relational.rejoin_counts(lines, split).first()[:] == (3, 3, 0, 0)
    assert relational.rejoin_counts(lines, [*split[:2], Relation("c", split[2].df.where("c = 7"), ("c",))]).first()[:] == (3, 2, 1, 0)
