"""Find every minimal key of a table in its rows.

Two rows that agree on some columns show which columns a key needs: at least
one of those on which they differ. The smallest sets that meet all differences
seen so far are tested on all rows. Each one that fails brings new differences,
and once none fails, the sets are exactly the minimal keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relnorm.operators.checks import union_all
from relnorm.operators.relational import row_fingerprint
from relnorm.operators.spread import dealt_by, first_of, spread_columns
from relnorm.session import stage

TESTED_AT_ONCE = 100
PAIRS_SHOWN = 200
TRIED_FIRST = 20_000


def smallest_meeting(differences: Iterable[frozenset[int]]) -> list[frozenset[int]]:
    """All sets that share a member with each given set and have no smaller such set within them."""
    found = [frozenset()]
    for difference in sorted(differences, key=lambda d: (len(d), sorted(d))):
        good = [s for s in found if s & difference]
        grown = {s | {c} for s in found if not s & difference for c in difference}
        found = good + [s for s in grown if not any(g <= s for g in good)]
    return sorted(found, key=lambda s: (len(s), sorted(s)))


def without_supersets(sets: Iterable[frozenset[int]]) -> set[frozenset[int]]:
    kept: set[frozenset[int]] = set()
    for s in sorted(set(sets), key=len):
        if not any(k <= s for k in kept):
            kept.add(s)
    return kept


def repeated_values(rows: DataFrame, columns: Sequence[str], candidates: dict[int, frozenset[int]], near: str | None = None) -> DataFrame:
    """Pairs of rows that agree on all columns of a candidate: its place ``i`` and both row numbers.

    Each value of a candidate is reduced to its first and last row before the
    shuffle, or without one if ``rows`` are dealt out by the column ``near`` and
    each candidate has it. ``PAIRS_SHOWN`` pairs per candidate are enough to refute it.
    """
    place = ["near"] if near else []
    marks = F.array(*(F.struct(F.lit(i).alias("i"), row_fingerprint([columns[c] for c in sorted(s)]).alias("value")) for i, s in candidates.items()))
    tested = rows.select("row", *(F.col(near).alias("near") for _ in place), F.inline(marks))
    groups = tested.groupBy(*place, "i", "value").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    order = F.row_number().over(Window.partitionBy("i").orderBy("first"))
    return groups.where("first < last").withColumn("place", order).where(F.col("place") <= PAIRS_SHOWN).select("i", "first", "last")


def column_sets(sets: Sequence[frozenset[int]]) -> Column:
    return F.array(*(F.array(*map(F.lit, sorted(s))).cast("array<int>") for s in sets))


def differing_columns(rows: DataFrame, columns: Sequence[str], pairs: DataFrame) -> DataFrame:
    """For each pair of rows, ``i`` and the places of the columns on which they differ."""
    ends = pairs.select("i", "first", "last", F.explode(F.array("first", "last")).alias("row"))
    cells = rows.join(ends, "row").select("i", "first", "last", F.array(*(row_fingerprint([c]) for c in columns)).alias("cells"))
    both = cells.groupBy("i", "first", "last").agg(F.min("cells").alias("a"), F.max("cells").alias("b"))
    places = F.sequence(F.lit(0), F.size("a") - 1)
    return both.select("i", F.filter(places, lambda c: F.col("a")[c] != F.col("b")[c]).alias("differs")).distinct()


def shown_differences(rows: DataFrame, columns: Sequence[str], spread: Sequence[str], count: int, known: set[frozenset[int]]) -> tuple[set[frozenset[int]], set[frozenset[int]]]:
    """The smallest sets of differing columns among ``known`` and what the rows add, and the minimal keys of the rows."""
    differences, keys = known, set()
    while candidates := [s for s in smallest_meeting(differences) if s not in keys][:TESTED_AT_ONCE]:
        dealt: dict[str | None, dict[int, frozenset[int]]] = {}
        for i, s in enumerate(candidates):
            dealt.setdefault(first_of(spread, [columns[c] for c in s]), {})[i] = s
        pairs = union_all([repeated_values(dealt_by(rows, near, count * len(own)) if near else rows, columns, own, near) for near, own in dealt.items()])
        shown = differing_columns(rows, columns, stage(pairs)).collect()
        refuted = {r["i"] for r in shown}
        keys |= {s for i, s in enumerate(candidates) if i not in refuted}
        differences = without_supersets([*differences, *(frozenset(r["differs"]) for r in shown)])
    return differences, keys


def some_rows(rows: DataFrame, columns: Sequence[str], count: int) -> DataFrame:
    """About ``TRIED_FIRST`` rows for each of ``columns``: all rows of some of its values, so that many agree on it."""
    parts = F.lit(1 + count // TRIED_FIRST)
    return rows.where(reduce(Column.__or__, (F.pmod(F.xxhash64(F.col(c)), parts) == 0 for c in columns)))


def minimal_keys(df: DataFrame) -> DataFrame:
    """Every minimal set of columns on which no two distinct rows agree: key_columns, null_rows.

    Null equals null. ``null_rows`` counts the distinct rows with a null in
    the key, which a database would refuse. A table of one row or none has the
    empty key. Differences are first looked for in some rows, where most sets
    fail; those left are tested on all. The rows stay in Spark: only differing
    columns of some pairs return. The number of keys can grow exponentially
    with that of columns.
    """
    names, columns = df.columns, [f"c{i}" for i in range(len(df.columns))]
    rows = stage(df.distinct().toDF(*columns).withColumn("row", F.monotonically_increasing_id()))
    count = rows.count()
    spread = spread_columns(rows, columns, count)
    differences: set[frozenset[int]] = set()
    if count > 2 * TRIED_FIRST:
        few = stage(some_rows(rows, (spread or columns)[:3], count))
        differences, _ = shown_differences(few, columns, [], few.count(), differences)
    _, keys = shown_differences(rows, columns, spread, count, differences)
    found = sorted(keys, key=lambda s: (len(s), sorted(s)))
    missing = F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(i)) for i, c in enumerate(columns))))
    patterns = rows.groupBy(missing.alias("missing")).agg(F.count("*").alias("n")).where(F.size("missing") > 0)
    with_null = patterns.select("missing", "n", F.posexplode(column_sets(found)).alias("i", "key")).where(F.arrays_overlap("missing", "key")).groupBy("i").agg(F.sum("n").alias("n"))
    nulls = {r["i"]: r["n"] for r in with_null.collect()}
    return df.sparkSession.createDataFrame([([names[c] for c in sorted(s)], nulls.get(i, 0)) for i, s in enumerate(found)], "key_columns array<string>, null_rows bigint")
