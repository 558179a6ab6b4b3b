"""Keep the latest value of each column where rows contradict each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relnorm.model import FD
from relnorm.operators.checks import fd_sides
from relnorm.operators.relational import few, null_safe_join
from relnorm.session import stage


def latest_rows(df: DataFrame, key: Sequence[str], time: str) -> DataFrame:
    """The rows with the latest time of their key; rows without a time are left out.

    Only keys with several times are looked up, so rows are not shuffled as long as these are few.
    """
    times = df.groupBy(*key).agg(F.min(time).alias("__first"), F.max(time).alias("__last"))
    several = stage(times.where("__first != __last").drop("__first"))
    found = null_safe_join(df.where(F.col(time).isNotNull()), few(several), key, "left")
    return found.where(F.col("__last").isNull() | (F.col(time) == F.col("__last"))).select(*df.columns)


def latest_value(column: str, time: str) -> Column:
    """Aggregate: the non-null value with the latest time; of several, the greatest; null if there is none."""
    return F.max(F.when(F.col(column).isNotNull(), F.struct(F.col(time).alias("t"), F.col(column).alias("v"))))["v"]


def latest_values(df: DataFrame, key: Sequence[str], columns: Sequence[str], time: str) -> DataFrame:
    """One row per key: each column takes its latest value by itself."""
    return df.groupBy(*key).agg(*(latest_value(c, time).alias(c) for c in columns))


def overruled_values(df: DataFrame, key: Sequence[str], columns: Sequence[str], time: str) -> DataFrame:
    """Every value that another one replaced: key (as text), column, value, its last time, and the value that stays.

    Only keys whose columns differ between rows are looked at. Values are counted
    per key first, so the chosen one is found among a key's distinct values.
    """
    differing = stage(fd_sides(df, FD(key, columns)).where("broken").select(*key))
    df = null_safe_join(df, few(differing), key, "left_semi")
    cells = df.select(*key, time, F.inline(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"), F.lit(i).alias("place")) for i, c in enumerate(columns)))))
    seen = cells.where("value IS NOT NULL").groupBy(*key, "column", "place", "value").agg(F.max(time).alias(time))
    chosen = latest_values(df, key, columns, time).select(
        *(F.col(k).alias(f"__{k}") for k in key), F.array(*(F.col(c).cast("string") for c in columns)).alias("chosen"))
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in key]
    stays = F.get("chosen", F.col("place"))
    return seen.join(chosen, same).where(F.col("value") != stays).select(
        F.concat_ws("|", *(F.coalesce(F.col(k).cast("string"), F.lit("\\N")) for k in key)).alias("key"), "column", "value", time, stays.alias("replaced_by"))
