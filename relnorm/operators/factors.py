"""Tables that are the join of two smaller ones on shared columns, kept as these factors.

Such a table has, for each shared value, every combination of the factors'
rows, so it can be far larger than they are. What is asked of it here is
answered from the factors, with counts in place of the combinations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relnorm.model import ordered
from relnorm.operators.checks import union_all
from relnorm.operators.relational import null_safe_join, row_fingerprint

COPIES = "__copies"


def matching_factors(left: DataFrame, right: DataFrame, shared: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The distinct rows of both factors that find a partner, null equal to null: the joined table's own rows on their columns."""
    left, right = left.distinct(), right.distinct()
    return (null_safe_join(left, right.select(*shared).distinct(), shared, "left_semi"),
            null_safe_join(right, left.select(*shared).distinct(), shared, "left_semi"))


def merge_twins(factor: DataFrame, column: str, shared: Sequence[str]) -> DataFrame:
    """One value of ``column`` for all that occur with exactly the same shared values, and how many it stands for.

    ``factor`` has the distinct rows of ``shared`` and ``column``. Twins can
    be swapped for each other anywhere in a joined table, so counting one of
    them and multiplying is exact. A value's shared values are compared by
    their number and the sums of two 64-bit hashes.
    """
    mark = row_fingerprint(shared)
    places = factor.groupBy(column).agg(F.count("*").alias("n"), *(F.sum(mark[h].cast("decimal(38,0)")).alias(h) for h in ("h1", "h2")))
    twins = places.groupBy("n", "h1", "h2").agg(F.min(F.struct(F.col(column).alias("v")))["v"].alias(column), F.count("*").alias(COPIES))
    return null_safe_join(factor, twins.select(column, COPIES), [column])


def rejoined_rows(table: DataFrame, components: Sequence[Sequence[str]], counted: str) -> DataFrame:
    """One row, ``rejoined_rows``: how many distinct rows the join of the components has.

    In ``table`` each value of the column ``counted`` stands for as many
    values as ``COPIES`` says. Two components are counted per shared value
    without a join. Three that have a column in common and one in pairs are
    joined from the pair side with fewer partners.
    """
    columns = [c for c in table.columns if c != COPIES]
    parts = [ordered(c, columns) for c in components]
    weight = {True: F.col(COPIES), False: F.lit(1)}

    def distinct(part: Sequence[str]) -> DataFrame:
        return table.select(*part, *([COPIES] if counted in part else [])).distinct()

    if len(parts) == 2:
        shared = [c for c in parts[0] if c in parts[1]]
        sides = [distinct(p).groupBy(*shared).agg(F.sum(weight[counted in p and counted not in shared]).alias(f"__n{i}"),
                                                  *([F.first(COPIES).alias(COPIES)] if counted in shared and i == 0 else []))
                 for i, p in enumerate(parts)]
        both = null_safe_join(*sides, shared)
        rows = F.col("__n0").cast("decimal(38,0)") * F.col("__n1") * weight[counted in shared]
    else:
        both = _joined_triple(table.drop(COPIES), parts)
        copies = table.select(F.col(counted), COPIES).distinct()
        both, rows = null_safe_join(both, copies, [counted]), F.col(COPIES)
    return both.agg(F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias("rejoined_rows"))


def _joined_triple(table: DataFrame, parts: Sequence[Sequence[str]]) -> DataFrame:
    """The join of three components, each of which lacks one column that the other two have."""
    first, second, third = (table.select(*p).distinct() for p in parts)
    on = [c for c in parts[0] if c in parts[1]]
    other = [c for c in parts[0] if c in parts[2]]
    # Each row of the first component looks for partners in the second or in the third, whichever has fewer.
    seen = null_safe_join(null_safe_join(first, second.groupBy(*on).agg(F.count("*").alias("__s")), on),
                          third.groupBy(*other).agg(F.count("*").alias("__t")), other)
    by_second = null_safe_join(null_safe_join(seen.where("__s <= __t").select(*parts[0]), second, on), third, [*parts[2]], "left_semi")
    by_third = null_safe_join(null_safe_join(seen.where("__s > __t").select(*parts[0]), third, other), second, [*parts[1]], "left_semi")
    return by_second.unionByName(by_third)


def lossless_splits(table: DataFrame, candidates: Sequence[Sequence[Sequence[str]]], counted: str) -> DataFrame:
    """One row per candidate split: components, rejoined_rows, holds, and whether no finer candidate holds.

    ``table`` is as for ``rejoined_rows``. A split holds if its join has as
    many rows as the table itself, which it always contains. It is finer than
    another if each of its components lies inside one of the other's.
    """
    columns = [c for c in table.columns if c != COPIES]
    whole = table.agg(F.coalesce(F.sum(COPIES), F.lit(0)).cast("bigint").alias("rejoined_rows")).select(F.lit(-1).alias("i"), "rejoined_rows")
    found = union_all([whole, *(rejoined_rows(table, c, counted).select(F.lit(i).alias("i"), "rejoined_rows") for i, c in enumerate(candidates))])

    def inside(a: Sequence[Sequence[str]], b: Sequence[Sequence[str]]) -> bool:
        return a is not b and all(any(set(x) <= set(y) for y in b) for x in a)

    def by_number(value) -> Column:
        return reduce(lambda rest, i: F.when(F.col("i") == i, value(candidates[i])).otherwise(rest), range(len(candidates)), F.lit(None))

    names = by_number(lambda c: F.array(*(F.lit(x) for x in sorted("+".join(ordered(p, columns)) for p in c))))
    finer = by_number(lambda c: F.array(*(F.lit(i) for i, other in enumerate(candidates) if inside(other, c))).cast("array<int>"))
    every = Window.partitionBy(F.lit(1))
    rows = F.max(F.when(F.col("i") == -1, F.col("rejoined_rows"))).over(every)
    judged = found.withColumn("holds", F.col("rejoined_rows") == rows).withColumn("holding", F.collect_set(F.when(F.col("holds"), F.col("i"))).over(every))
    return judged.where("i >= 0").select(names.alias("components"), "rejoined_rows", "holds",
                                         (F.col("holds") & ~F.arrays_overlap("holding", finer)).alias("finest"))
