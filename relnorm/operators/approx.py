"""Cheap screens for very large inputs.

``key_screen`` counts distinct values with HyperLogLog sketches (Apache
DataSketches, built into Spark) in a single scan. ``fd_violation_share``
avoids the exact check's shuffle of every distinct (lhs, rhs) pair: each lhs group keeps only the smallest and largest
64-bit fingerprint of its rhs tuples, which merge map-side, and a group
violates the FD when they differ. Identical tuples always share a
fingerprint, so an FD that holds reports exactly 0; two different tuples
collide with probability about 2^-64 per pair.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relnorm.model import FD
from relnorm.operators.checks import union_all

# Sketch size as log2 of the bucket count: 2^14 buckets give a relative
# standard error of about 0.8%, so a 5% error bound sits six deviations out.
SKETCH_LG_K = 14


def _str_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def fingerprint(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a tuple that tells null apart from every value in every position."""
    parts = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def key_screen(df: DataFrame, candidates: Sequence[Sequence[str]], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per candidate column list: columns, rows, nulls (rows with a null in it), approx_distinct.

    ``approx_distinct`` estimates distinct non-null tuples from a sketch of
    each tuple's 64-bit fingerprint. One scan and one aggregate for every
    candidate; each sketch is a fixed few kilobytes however large the input.
    """
    order = list(df.columns)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("__rows")]
    for i, cand in enumerate(candidates):
        any_null = F.lit(False)
        for c in cand:
            any_null = any_null | F.col(c).isNull()
        value = F.when(~any_null, fingerprint(cand))
        aggs.append(F.count_if(any_null).cast("bigint").alias(f"n{i}"))
        aggs.append(F.hll_sketch_agg(value, lg_k).alias(f"d{i}"))
    counts = df.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(
            _str_array(sorted(cand, key=order.index)).alias("columns"), F.col("__rows").alias("rows"),
            F.col(f"n{i}").alias("nulls"), F.hll_sketch_estimate(F.col(f"d{i}")).cast("double").alias("approx_distinct"),
        )
        for i, cand in enumerate(candidates)
    ]))
    return counts.select(stacked)


def fd_violation_share(df: DataFrame, fds: Sequence[FD]) -> DataFrame:
    """Per FD: lhs, rhs, approx_groups and approx_violating_share.

    One aggregate per FD on the left side only, carrying min and max rhs
    fingerprints; a hot left-side value is folded map-side to two numbers.
    """
    out = []
    for fd in fds:
        rhs = [c for c in fd.rhs if c not in fd.lhs]
        fp = fingerprint(rhs)
        g = df.groupBy(*fd.lhs).agg(F.min(fp).alias("__lo"), F.max(fp).alias("__hi"))
        s = g.agg(
            F.count(F.lit(1)).alias("__groups"),
            F.count_if(F.col("__lo") != F.col("__hi")).alias("__bad"),
        )
        out.append(s.select(
            _str_array(fd.lhs).alias("lhs"), _str_array(rhs).alias("rhs"),
            F.col("__groups").cast("double").alias("approx_groups"),
            F.when(F.col("__groups") > 0, F.col("__bad") / F.col("__groups")).otherwise(F.lit(0.0)).cast("double").alias("approx_violating_share"),
        ))
    return union_all(out)
