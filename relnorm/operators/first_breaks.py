"""When rows that arrive over time first broke a dependency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relnorm.model import FD
from relnorm.operators.relational import row_fingerprint


def first_breaks(df: DataFrame, fd: FD, time: str) -> DataFrame:
    """Per left-side value: its columns, ``appeared`` and ``broke``, the first time at which it had two right-side tuples, or null.

    That is when the second of its tuples first arrived. Null equals null. Rows
    without a time are left out. Each tuple is reduced to its first time, and
    each task passes on at most two tuples per value, so no value is too frequent.
    """
    tuples = df.where(F.col(time).isNotNull()).groupBy(*fd.lhs, row_fingerprint(fd.rhs).alias("_tuple")).agg(F.min(time).alias("_first"))
    place = F.row_number().over(Window.partitionBy(*fd.lhs).orderBy("_first", "_tuple"))
    first_two = tuples.withColumn("_place", place).where(F.col("_place") <= 2)
    return first_two.groupBy(*fd.lhs).agg(F.min("_first").alias("appeared"), F.max(F.when(F.col("_place") == 2, F.col("_first"))).alias("broke"))


def breaks_by_month(breaks: DataFrame) -> DataFrame:
    """Count by calendar month the values that appeared (``new_values``) and those that broke (``broken_values``)."""
    events = F.array(F.struct(F.trunc("appeared", "month").alias("month"), F.lit(1).alias("new"), F.lit(0).alias("broken")),
                     F.struct(F.trunc("broke", "month").alias("month"), F.lit(0).alias("new"), F.lit(1).alias("broken")))
    return breaks.select(F.inline(events)).where("month is not null").groupBy("month").agg(F.sum("new").alias("new_values"), F.sum("broken").alias("broken_values"))
