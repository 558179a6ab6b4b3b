"""Splits into fourth and fifth normal form against plain answers: a chase, and rows compared by hand."""

from __future__ import annotations

import random
import time
from itertools import chain, combinations, product

import pytest

from relnorm import FD, JD, MVD, Relation
from relnorm.model import closure, dependency_basis, is_superkey, projected_cover
from relnorm.operators.decompose import bcnf_violation, to_4nf, to_5nf


def subsets(columns, least=1):
    return chain.from_iterable(combinations(columns, n) for n in range(least, len(columns) + 1))


def chased(lhs, rhs, columns, mvds):
    """Whether ``lhs ->> rhs`` follows: two rows equal on ``lhs`` are swapped by every dependency until the mixed row appears, or nothing new does."""
    rows = {tuple(0 if c in lhs else i for c in columns) for i in (0, 1)}
    wanted = tuple(0 if c in lhs or c in rhs else 1 for c in columns)
    size = 0
    while size < len(rows):
        size = len(rows)
        for m in mvds:
            for a, b in product(list(rows), repeat=2):
                if all(x == y for c, x, y in zip(columns, a, b) if c in m.lhs):
                    rows.add(tuple(x if c in m.lhs or c in m.rhs else y for c, x, y in zip(columns, a, b)))
    return wanted in rows


def test_dependency_basis_matches_the_chase():
    draw = random.Random(3)
    columns = list("abcde")
    for _ in range(150):
        mvds = [MVD(draw.sample(columns, draw.choice([1, 1, 2])), draw.sample(columns, draw.choice([1, 2]))) for _ in range(draw.choice([1, 2, 3]))]
        lhs = draw.sample(columns, draw.choice([1, 2]))
        parts = dependency_basis(lhs, columns, mvds)
        for rhs in subsets([c for c in columns if c not in lhs]):
            follows = all(p <= set(rhs) or not p & set(rhs) for p in parts)
            assert follows == chased(lhs, rhs, columns, mvds)


def test_every_part_is_in_fourth_form(spark):
    """Rows that obey the dependencies are split until none that follows for a part is left."""
    draw = random.Random(8)
    columns = list("abcd")
    for _ in range(6):
        mvds = [MVD(draw.sample(columns, 1), draw.sample(columns, draw.choice([1, 2]))) for _ in range(2)]
        rows = {tuple(draw.randrange(2) for _ in columns) for _ in range(4)}
        size = 0
        while size < len(rows):
            size = len(rows)
            for m, a, b in product(mvds, list(rows), list(rows)):
                if all(x == y for c, x, y in zip(columns, a, b) if c in m.lhs):
                    rows.add(tuple(x if c in m.lhs or c in m.rhs else y for c, x, y in zip(columns, a, b)))
        made = to_4nf(Relation("t", spark.createDataFrame(sorted(rows), "a int, b int, c int, d int"), tuple(columns)), mvds)
        for r in made:
            for lhs in subsets(r.columns):
                rest = [c for c in r.columns if c not in lhs]
                for rhs in subsets(rest):
                    if len(rhs) < len(rest):
                        gone = [c for c in columns if c not in r.columns]
                        assert not any(chased(lhs, [*rhs, *extra], columns, mvds) for extra in subsets(gone, 0)), (mvds, r.columns, lhs, rhs)


@pytest.fixture(scope="module")
def combinations_of_four(spark):
    return Relation("t", spark.createDataFrame(list(product(range(2), repeat=4)), "a int, b int, c int, d int"), tuple("abcd"))


def test_dependency_counts_after_one_of_its_columns_moved_out(combinations_of_four):
    made = to_4nf(combinations_of_four, [MVD(["a"], ["b"]), MVD(["a"], ["b", "c"])])
    assert sorted(r.columns for r in made) == [("a", "b"), ("a", "c"), ("a", "d")]


def test_parts_are_split_by_later_join_dependencies(combinations_of_four):
    made = to_5nf(combinations_of_four, [JD([["a", "b"], ["a", "c", "d"]]), JD([["a", "c"], ["a", "d"]])])
    assert sorted(r.columns for r in made) == [("a", "b"), ("a", "c"), ("a", "d")]
    assert all(r.key == r.columns for r in made)


def test_projected_cover_keeps_every_dependency():
    draw = random.Random(5)
    columns = list("abcdef")
    for _ in range(200):
        fds = [FD(draw.sample(columns, draw.choice([1, 2])), draw.sample(columns, 1)) for _ in range(5)]
        part = draw.sample(columns, 4)
        cover = projected_cover(fds, part)
        assert all({*fd.lhs, *fd.rhs} <= set(part) for fd in cover)
        for lhs in subsets(part):
            assert closure(lhs, cover) & set(part) == closure(lhs, fds) & set(part)
        found = bcnf_violation(part, fds)
        assert (found is None) == all(is_superkey(x, part, fds) or closure(x, fds) & set(part) == set(x) for x in subsets(part))


def test_wide_tables_are_split_quickly():
    columns = [f"c{i}" for i in range(41)]
    start = time.monotonic()
    assert bcnf_violation(columns, [FD(columns[:40], ["x"]), FD(["x", *columns[:39]], [columns[40]]), FD(columns[1:], [columns[0]])]) is None
    assert time.monotonic() - start < 1
