"""Dependency checks against brute-force definitions on small tables the tests build."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from relnorm.model import FD, MVD
from relnorm.operators.checks import (
    check_1nf,
    check_fd,
    check_key,
    mvd_groups,
    profile_columns,
    profile_null_tokens,
    repeated_rows,
)
from tests.conftest import rows_of

XYZ = "x int, y string, z string"


def brute_fd(rows, lhs_idx, rhs_idx):
    groups = defaultdict(lambda: defaultdict(int))
    for r in rows:
        groups[tuple(r[i] for i in lhs_idx)][tuple(r[i] for i in rhs_idx)] += 1
    return sorted(((*k, len(v), sum(v.values())) for k, v in groups.items() if len(v) > 1), key=repr)


def test_mvd_that_is_not_an_fd(spark):
    df = spark.createDataFrame([(1, "a", "p"), (1, "a", "q"), (1, "b", "p"), (1, "b", "q")], XYZ)
    assert mvd_groups(df, ["x"], ["y"]).first()["holds"]
    assert check_fd(df, ["x"], ["y"]).count() == 1


def test_broken_mvd(spark):
    df = spark.createDataFrame([(1, "a", "p"), (1, "a", "q"), (1, "b", "p")], XYZ)
    g = mvd_groups(df, ["x"], ["y"]).first()
    assert (g["rows"], g["left"], g["right"], g["holds"]) == (3, 2, 2, False)


def test_null_determinant_and_dependant_count_as_values(spark):
    nulls_left = spark.createDataFrame([(None, "1"), (None, "2")], "x int, y string")
    nulls_right = spark.createDataFrame([(1, None), (1, "2")], "x int, y string")
    assert rows_of(check_fd(nulls_left, ["x"], ["y"])) == [(None, 2, 2)]
    assert rows_of(check_fd(nulls_right, ["x"], ["y"])) == [(1, 2, 2)]
    all_null = spark.createDataFrame([(1, None), (1, None)], "x int, y string")
    assert check_fd(all_null, ["x"], ["y"]).count() == 0


def test_repeated_rows_never_violate(spark):
    df = spark.createDataFrame([(1, "a", "p")] * 3 + [(2, "b", "q")], XYZ)
    assert check_fd(df, ["x"], ["y", "z"]).count() == 0
    assert check_key(df, ["x"]).count() == 0
    assert rows_of(repeated_rows(df, "t")) == [("t", 4, 2, 2)]


def test_key_check_lists_repeats_and_null_keys(spark):
    df = spark.createDataFrame([(1, "a", "p"), (1, "a", "q"), (2, None, "r"), (3, "c", "s")], XYZ)
    got = rows_of(check_key(df, ["x", "y"]), ["x", "y", "distinct_rows", "lines", "null_key"])
    assert got == sorted([(1, "a", 2, 2, False), (2, None, 1, 1, True)], key=repr)


def test_1nf_ignores_braces_and_non_text(spark):
    df = spark.createDataFrame([(1, "{a}", "a,b"), (2, None, "c")], "n int, s string, t string")
    assert rows_of(check_1nf(df)) == sorted([("n", 0, False), ("s", 0, False), ("t", 1, True)], key=repr)


def test_profiles_match_python(spark):
    data = [(1, "NULL ", None), (1, " x", "NONE"), (2, "", "y"), (2, "", "y")]
    df = spark.createDataFrame(data, "a int, b string, c string")
    prof = {r["column"]: r for r in profile_columns(df).collect()}
    assert (prof["a"]["distinct_values"], prof["a"]["nulls"], prof["a"]["rows"], prof["a"]["unique"]) == (2, 0, 4, False)
    assert prof["c"]["nulls"] == 1
    tokens = {r["column"]: r for r in profile_null_tokens(df).collect()}
    assert (tokens["b"]["null_token"], tokens["b"]["blank"], tokens["b"]["padded"]) == (1, 2, 2)
    assert (tokens["c"]["none_token"], tokens["c"]["nulls"]) == (1, 1)


small_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.sampled_from([None, "a", "b"]), st.sampled_from(["p", "q", None])),
    min_size=0, max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=small_rows)
def test_fd_check_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, XYZ)
    assert rows_of(check_fd(df, ["x"], ["y", "z"]), ["x", "variants", "lines"]) == brute_fd(rows, [0], [1, 2])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=small_rows)
def test_mvd_check_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, XYZ)
    got = {r["x"]: r["holds"] for r in mvd_groups(df, ["x"], ["y"]).collect()}
    distinct = set(rows)
    want = {}
    for x in {r[0] for r in distinct}:
        g = [r for r in distinct if r[0] == x]
        want[x] = len(g) == len({r[1] for r in g}) * len({r[2] for r in g})
    assert got == want


def test_fd_and_mvd_models_trim_names():
    assert FD([" a "], ["b "]).lhs == ("a",)
    assert MVD("a", ["b"]).rhs == ("b",)


def test_hot_key_holding_a_third_of_rows(spark):
    # Made-up lines: key 0 holds a third of all rows with two names; the rest are consistent.
    rows = [(0, "walk-in" if i % 2 else "WALK-IN", f"p{i % 7}") for i in range(300)]
    rows += [(k, f"name{k}", f"p{k % 7}") for k in range(1, 601)]
    df = spark.createDataFrame(rows, XYZ).repartition(8)
    assert rows_of(check_fd(df, ["x"], ["y"]), ["x", "variants", "lines"]) == [(0, 2, 300)]
    from relnorm.operators.decompose import split_quarantine

    kept, bad = split_quarantine(df, [FD(["x"], ["y"])])
    assert (kept.count(), bad.count()) == (600, 300)
    g = {r["x"]: (r["rows"], r["left"], r["right"]) for r in mvd_groups(df.distinct(), ["x"], ["y"]).collect()}
    assert g[0] == (14, 2, 7)


def test_mvd_counts_need_no_row_shuffled_when_rows_do_not_repeat(spark):
    """A product of two sides is counted per side; repeated rows change nothing, and a missing row breaks its group."""
    rows = [(g, a, b) for g in (None, 1, 2) for a in range(4) for b in (None, 5, 6) if (g, a, b) != (2, 3, 6)]
    df = spark.createDataFrame(rows, "g int, a int, b int")
    want = {None: (12, 4, 3, True), 1: (12, 4, 3, True), 2: (11, 4, 3, False)}
    for got in (mvd_groups(df, ["g"], ["a"], is_set=True), mvd_groups(df.union(df), ["g"], ["a"])):
        assert {r["g"]: (r["rows"], r["left"], r["right"], r["holds"]) for r in got.collect()} == want
