"""Joins and set comparison against brute force, including nulls and hot values."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from relnorm.model import Relation
from relnorm.operators.audit import find_join_dependencies, jd_candidates
from relnorm.operators.relational import (
    compare_relations,
    lossless_counts,
    natural_join,
    null_safe_join,
    pairwise_join_rows,
    rejoin_components,
    triangle_join,
    two_way_rejoin_rows,
)
from tests.conftest import rows_of

ABC = "a int, b int, c int"


def brute_triangle(rows):
    rows = set(rows)
    ab = {(r[0], r[1]) for r in rows}
    bc = {(r[1], r[2]) for r in rows}
    ac = {(r[0], r[2]) for r in rows}
    return sorted({(a, b, c) for a, b in ab for b2, c in bc if b2 == b and (a, c) in ac}, key=repr)


def test_three_way_jd_example(spark):
    rows = [(1, 1, 2), (1, 2, 1), (2, 1, 1), (1, 1, 1)]
    df = spark.createDataFrame(rows, ABC)
    assert rows_of(triangle_join(df, "a", "b", "c")) == sorted(rows)
    found = {tuple(r["components"]): (r["rejoined_rows"], r["holds"]) for r in find_join_dependencies(df).collect()}
    assert found[("a+b", "a+c", "b+c")] == (4, True)
    assert all(v == (5, False) for k, v in found.items() if len(k) == 2)


def test_broken_three_way_jd(spark):
    df = spark.createDataFrame([(1, 1, 2), (1, 2, 1), (2, 1, 1)], ABC)
    c = lossless_counts(df, triangle_join(df, "a", "b", "c")).first()
    assert (c["missing"], c["spurious"]) == (0, 1)


triples = st.lists(st.tuples(st.sampled_from([None, 0, 1, 2]), st.sampled_from([0, 1, None]), st.sampled_from([0, 1, 2, 3])),
                   min_size=0, max_size=30)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=triples)
def test_triangle_join_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, ABC)
    assert rows_of(triangle_join(df, "a", "b", "c")) == brute_triangle(rows)


def test_triangle_join_with_a_hot_value(spark):
    # One b value linked to every a and c, plus sparse pairs elsewhere.
    rows = [(a, 0, c) for a in range(12) for c in range(12) if (a + c) % 3 == 0] + [(a, a + 1, a) for a in range(12)]
    df = spark.createDataFrame(rows, ABC)
    assert rows_of(triangle_join(df, "a", "b", "c")) == brute_triangle(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=triples)
def test_join_size_estimates_are_exact(spark, rows):
    df = spark.createDataFrame(rows, ABC).distinct()
    ab, bc = df.select("a", "b").distinct(), df.select("b", "c").distinct()
    actual = null_safe_join(ab, bc, ["b"]).count()
    assert int(pairwise_join_rows(ab, bc, ["b"]).first()[0]) == actual
    assert int(two_way_rejoin_rows(df, ["b"], ["a"], ["c"]).first()[0]) == actual


def test_natural_join_matches_nulls(spark):
    left = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    right = spark.createDataFrame([(None, "n"), ("x", "m")], "v string, w string")
    assert rows_of(natural_join([left, right]), ["k", "v", "w"]) == sorted([(1, None, "n"), (2, "x", "m")], key=repr)


def test_natural_join_starts_from_the_key_relation(spark):
    main = Relation("main", spark.createDataFrame([(1, 10), (2, 10)], "o int, c int"), ("o",))
    cust = Relation("cust", spark.createDataFrame([(10, "ann")], "c int, name string"), ("c",))
    assert natural_join([cust, main]).count() == 2


def test_compare_relations_tags_sides(spark):
    a = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y"), (3, "y")], "k int, v string")
    assert rows_of(compare_relations(a, b)) == sorted([(2, "x", "missing"), (3, "y", "spurious")], key=repr)


def test_rejoin_components_general_shape(spark):
    df = spark.createDataFrame([(1, 1, 1, 1), (1, 2, 2, 2)], "a int, b int, c int, d int")
    out = rejoin_components(df, [("a", "b"), ("a", "c", "d")])
    assert out.count() == 4


def test_jd_candidates_for_three_columns():
    cands = jd_candidates(["a", "b", "c"])
    assert len(cands) == 4
    with pytest.raises(ValueError, match="pass the candidates"):
        jd_candidates(list("abcdefg"))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=triples, b=triples)
def test_fingerprint_counts_equal_exact_counts(spark, a, b):
    left, right = spark.createDataFrame(a, ABC), spark.createDataFrame(b, ABC)
    fast = lossless_counts(left, right).first().asDict()
    exact = lossless_counts(left, right, exact=True).first().asDict()
    sa, sb = set(a), set(b)
    assert fast == exact == {"original_rows": len(sa), "rejoined_rows": len(sb), "missing": len(sa - sb), "spurious": len(sb - sa)}
