"""Find columns that refer to another table's unique column, so that foreign keys can be declared."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relnorm.operators.checks import union_all
from relnorm.operators.relational import row_fingerprint
from relnorm.session import stage

WHOLE_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def column_values(name: str, df: DataFrame) -> DataFrame:
    """Each value of each text and whole-number column: column, text or number, rows, and distinct_rows of the table that hold it."""
    kinds = {f.name: isinstance(f.dataType, WHOLE_NUMBERS) for f in df.schema if isinstance(f.dataType, (T.StringType, *WHOLE_NUMBERS))}
    distinct = df.groupBy(*(F.col(c) for c in kinds), row_fingerprint([c for c in df.columns if c not in kinds]).alias("_rest")).agg(F.count("*").alias("_rows"))
    cells = F.array(*(F.struct(F.lit(f"{name}.{c}").alias("column"), (F.lit(None) if whole else F.col(c)).cast("string").alias("text"),
                               (F.col(c) if whole else F.lit(None)).cast("bigint").alias("number")) for c, whole in kinds.items()))
    return distinct.select("_rows", F.inline(cells)).groupBy("column", "text", "number").agg(F.sum("_rows").alias("rows"), F.count("*").alias("distinct_rows"))


def suggest_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column and unique column that share a value: source, target, distinct_values, missing_values, filled_rows, missing_rows.

    A target has no null and no value twice among its table's distinct rows.
    Text is compared with text and whole numbers with whole numbers of any
    width. All pairs of columns are compared at once: each value meets the
    columns that hold it, at most as many as the tables have.
    """
    values = stage(union_all([column_values(name, df) for name, df in tables.items()]))
    filled = F.coalesce(F.col("text").isNotNull() | F.col("number").isNotNull(), F.lit(False))
    totals = values.groupBy("column").agg(F.count_if(filled).alias("distinct_values"), F.coalesce(F.sum(F.when(filled, F.col("rows"))), F.lit(0)).alias("filled_rows"),
                                          F.bool_and(filled & (F.col("distinct_rows") == 1)).alias("unique"))
    unique = [r["column"] for r in totals.where("unique").select("column").collect()]
    holders = values.where(filled).groupBy("text", "number").agg(F.collect_list(F.struct("column", "rows")).alias("holders"))
    targets = F.filter("holders", lambda h: h["column"].isin(unique))
    pairs = holders.select("holders", F.explode(targets).alias("t")).select(F.col("t.column").alias("target"), F.inline("holders")).where("column != target")
    shared = pairs.groupBy("column", "target").agg(F.count("*").alias("_values"), F.sum("rows").alias("_rows"))
    return shared.join(totals, "column").select(
        F.col("column").alias("source"), "target", "distinct_values", (F.col("distinct_values") - F.col("_values")).alias("missing_values"),
        "filled_rows", (F.col("filled_rows") - F.col("_rows")).alias("missing_rows"))
