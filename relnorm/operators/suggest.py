"""Find dependencies that the rows nearly obey, so that a user knows which ones to declare."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relnorm.operators.relational import row_fingerprint
from relnorm.operators.spread import dealt_by, first_of, spread_columns
from relnorm.session import stage

Candidate = tuple[tuple[str, ...], str]
# Left values are counted in three parts, by the last digit of a hash: from the first up to the second.
PARTS = ((0, 1), (1, 4), (4, 10))


def exceptions_of(rows: DataFrame, candidates: Sequence[Candidate], part: tuple[int, int] = (0, 10)) -> DataFrame:
    """For each candidate (left side, column), by its place ``i``: repeated_rows and exceptions.

    ``rows`` are distinct. ``repeated_rows`` counts those whose left value occurs
    more than once. ``exceptions`` is the fewest rows to remove so that each left
    value has one value of the column: all but the most frequent. All candidates
    run in one pass: each row gives a pair of 128-bit fingerprints per candidate,
    which is counted before it is shuffled. Only left values in ``part`` are counted.
    """
    sides = list(dict.fromkeys(side for lhs, c in candidates for side in (lhs, (c,))))
    marks = {side: f"_{i}" for i, side in enumerate(sides)}
    marked = rows.select(*(row_fingerprint(side).alias(mark) for side, mark in marks.items()))
    own = F.array(*(F.when(F.pmod(F.col(marks[lhs])["h1"], F.lit(10)).between(part[0], part[1] - 1),
                           F.struct(F.lit(i).alias("i"), F.col(marks[lhs]).alias("x"), F.col(marks[c,]).alias("a"))) for i, (lhs, c) in enumerate(candidates)))
    counted = marked.select(F.inline(F.array_compact(own))).groupBy("i", "x", "a").agg(F.count("*").alias("n"))
    groups = counted.groupBy("i", "x").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    return groups.groupBy("i").agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeated_rows"),
                                   F.sum(F.col("n") - F.col("most")).alias("exceptions"))


def exceptions_in_place(dealt: DataFrame, candidates: Sequence[Candidate]) -> DataFrame:
    """``exceptions_of`` for rows dealt out by a column that every left side has, counted without a further shuffle."""
    columns = dealt.columns
    sides: dict[tuple[int, ...], list[tuple[int, int]]] = {}
    for i, (lhs, c) in enumerate(candidates):
        sides.setdefault(tuple(map(columns.index, lhs)), []).append((i, columns.index(c)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([c.to_numpy() for c in b.columns]) for b in batches if b.num_rows]
        if not parts:
            return
        # Small numbers for the values of each column, so that pairs of them fit into 64 bits.
        cells = [np.unique(column, return_inverse=True)[1] for column in np.concatenate(parts, axis=1)]
        n, found = len(cells[0]), []
        for lhs, others in sides.items():
            left = cells[lhs[0]]
            for c in lhs[1:]:
                left = np.unique(left * n + cells[c], return_inverse=True)[1]
            size = np.bincount(left)
            for i, c in others:
                pairs, times = np.unique(left * n + cells[c], return_counts=True)
                most = np.maximum.reduceat(times, np.flatnonzero(np.diff(pairs // n, prepend=-1)))
                found.append((i, int(size[size > 1].sum()), int(n - most.sum())))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["i", "repeated_rows", "exceptions"])

    hashed = dealt.select(*(F.xxhash64(F.col(c), F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)))
    return hashed.mapInArrow(count, "i bigint, repeated_rows bigint, exceptions bigint").groupBy("i").agg(
        F.sum("repeated_rows").alias("repeated_rows"), F.sum("exceptions").alias("exceptions"))


def counted_exceptions(rows: DataFrame, candidates: Sequence[Candidate], spread: Sequence[str], count: int, most_exceptions: float) -> dict[Candidate, tuple[int, int]]:
    """repeated_rows and exceptions of each candidate, but for those that have too many exceptions among all ``count`` rows.

    Candidates with a ``spread`` column on the left are counted where the rows
    are dealt out by it. The others are counted part by part, and dropped as
    soon as the exceptions seen are more than all rows could excuse.
    """
    found: dict[Candidate, tuple[int, int]] = {}
    for near in spread:
        own = [c for c in candidates if first_of(spread, c[0]) == near]
        if own:
            dealt = dealt_by(rows, near, count * len(own))
            found |= {own[r["i"]]: (r["repeated_rows"], r["exceptions"]) for r in exceptions_in_place(dealt, own).collect()}
    left = {c: (0, 0) for c in candidates if first_of(spread, c[0]) is None}
    for part in PARTS:
        own = list(left)
        for r in exceptions_of(rows, own, part).collect() if own else []:
            repeated, exceptions = left[own[r["i"]]]
            left[own[r["i"]]] = (repeated + r["repeated_rows"], exceptions + r["exceptions"])
        left = {c: n for c, n in left.items() if n[1] <= most_exceptions * count}
    return found | left


def suggest_dependencies(df: DataFrame, most_columns: int = 2, most_exceptions: float = 0.05) -> DataFrame:
    """Dependencies with at most this share of exceptions: lhs, rhs, repeated_rows, exceptions, holds.

    Left sides grow by a column at a time. One is only tried for a column that
    none of its parts was suggested for, and not if one of its parts never
    repeats. Null equals null.
    """
    rows, columns = stage(df.distinct()), df.columns
    count = rows.count()
    spread = spread_columns(rows, columns, count)
    found: list[tuple[tuple[str, ...], str, int, int, bool]] = []
    unique: set[tuple[str, ...]] = set()
    for size in range(1, most_columns + 1):
        known = {(lhs, rhs) for lhs, rhs, *_ in found}
        candidates = [(lhs, c) for lhs in combinations(columns, size) for c in columns if c not in lhs
                      and not any((part, c) in known or part in unique for n in range(1, size) for part in combinations(lhs, n))]
        for (lhs, rhs), (repeated, exceptions) in counted_exceptions(rows, candidates, spread, count, most_exceptions).items():
            if not repeated:
                unique.add(lhs)
            elif exceptions <= most_exceptions * repeated:
                found.append((lhs, rhs, repeated, exceptions, exceptions == 0))
    return df.sparkSession.createDataFrame(found, "lhs array<string>, rhs string, repeated_rows bigint, exceptions bigint, holds boolean")
