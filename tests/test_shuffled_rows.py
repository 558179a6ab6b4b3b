"""What the checks and splits shuffle: keys and fingerprints, not whole rows."""

from __future__ import annotations

import pytest

from relnorm.model import FD, JD, MVD, NormalForm, Relation
from relnorm.operators import decompose, relational
from relnorm.operators.checks import fd_groups, key_groups, mvd_groups, mvd_summary, repeated_rows
from relnorm.plans.pipeline import project_relations, rejoin
from tests.conftest import rows_of

COLUMNS = "a int, b int, c int, d int, note string"
ROWS = [(1, 1, 1, 1, "x"), (1, 1, 2, 1, "x"), (1, 2, 2, 1, None), (None, 3, 1, 2, "y"), (None, 4, 1, 2, "y"), (3, 5, 1, None, "z"), (3, 5, 1, None, "z")]


@pytest.fixture()
def table(spark):
    """A written table too large for Spark to send around unasked."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield decompose.stage(spark.createDataFrame(ROWS, COLUMNS))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffled_columns(df) -> list[str]:
    """The output columns of each shuffle in the plan."""
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    parts = [p for p in text.split("\n\n") if ") Exchange" in p and "hashpartitioning" in p]
    return [line for p in parts for line in p.splitlines() if line.startswith("Input")]


def test_broken_groups_are_flagged_without_a_shuffle_of_rows(table):
    flagged = decompose.flag_quarantine(table, [FD(["a"], ["b"]), FD(["c"], ["d"])])
    assert shuffled_columns(flagged) == []
    assert {r["__bad"] for r in flagged.collect()} == {True}
    assert [r["b"] for r in decompose.flag_quarantine(table, [FD(["a"], ["b"])]).where("NOT __bad").collect()] == [5, 5]


def test_many_broken_groups_are_flagged_with_one_shuffle_of_rows(table, monkeypatch):
    fds = [FD(["a"], ["b"]), FD(["b"], ["c"])]
    few = rows_of(decompose.flag_quarantine(table, fds))
    monkeypatch.setattr(decompose, "MOST_SENT", 0)
    many = decompose.flag_quarantine(table, fds)
    assert sum("note" in line for line in shuffled_columns(many)) == 1
    assert rows_of(many) == few


def test_whole_rows_are_compared_by_fingerprint(table):
    groups = key_groups(table, ["a"])
    assert not any("note" in line for df in (groups, repeated_rows(table, "t"), mvd_summary(table, MVD(["a"], ["b"]))) for line in shuffled_columns(df))
    assert rows_of(groups) == sorted([(1, 3, 3, False), (None, 2, 2, True), (3, 1, 2, False)], key=repr)
    assert repeated_rows(table, "t").first()[1:] == (7, 6, 1)
    wide = fd_groups(table, ["a"], ["b", "c", "d", "note"])
    assert not any("note" in line for line in shuffled_columns(wide))
    assert rows_of(wide) == sorted([(1, 3, 3), (None, 2, 2), (3, 1, 2)], key=repr)


@pytest.mark.parametrize("rest", [["c"], ["c", "d", "note"]])
def test_dependency_summary_agrees_with_its_groups(table, rest):
    groups = mvd_groups(table, ["a"], ["b"], rest)
    summary = mvd_summary(table, MVD(["a"], ["b"]), rest).first()
    assert (summary["groups"], summary["violating_groups"]) == (groups.count(), groups.where("NOT holds").count())


def test_split_reads_the_second_part_from_one_value_each(spark):
    pairs = spark.createDataFrame([(g, y, z) for g in (1, None) for y in (1, 2, None) for z in (5, 6)], "g int, y int, z int")
    first, second = decompose.to_4nf(Relation("pairs", pairs, ("g", "y", "z")), [MVD(["g"], ["y"])], is_set=True)
    assert rows_of(first.df) == sorted([(g, y) for g in (1, None) for y in (1, 2, None)], key=repr)
    assert rows_of(second.df) == sorted([(g, z) for g in (1, None) for z in (5, 6)], key=repr)
    assert "LeftSemi" in second.df._jdf.queryExecution().optimizedPlan().toString()


def test_joined_relations_are_not_shuffled_once_more(table):
    left, right = (Relation(n, table.select(*c).distinct(), c[:1]) for n, c in (("l", ("b", "a")), ("r", ("b", "note"))))
    joined = rejoin([left, right], ["a", "b", "note"])
    assert not any("a#" in line and "note#" in line for line in shuffled_columns(joined))
    assert joined.count() == joined.distinct().count() == 5


def test_lossless_split_is_confirmed_without_matching_rows(table, monkeypatch):
    split = [Relation(n, table.select(*c).distinct(), c[:1]) for n, c in (("l", ("b", "a")), ("r", ("b", "c", "d", "note")))]
    wrong = [split[0], Relation("r", split[1].df.where("b <> 5"), ("b",))]
    lossy = relational.rejoin_counts(table, wrong).first()
    assert lossy["missing"] == 1 and lossy["original_rows"] == 6
    monkeypatch.setattr(relational, "lossless_counts", None)
    rows = table.where("b <> 2 AND b <> 1")
    kept = [Relation(r.name, r.df.where("b <> 2 AND b <> 1"), r.key) for r in split]
    assert relational.rejoin_counts(rows, kept).first()[:] == (3, 3, 0, 0)


def test_relations_tested_for_higher_forms_are_computed_once(spark):
    rows = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (2, 1, 2), (2, 1, 2), (None, 3, 1)], "o int, d int, f int")
    pairs = JD([("o", "d"), ("o", "f"), ("d", "f")])
    _, (whole,), _ = project_relations(rows, ("o", "d", "f"), [], [], NormalForm.FIFTH, [MVD(["o"], ["d"])], [pairs])
    assert "Aggregate" not in whole.df._jdf.queryExecution().optimizedPlan().toString()
    assert rows_of(whole.df) == rows_of(rows.distinct())
