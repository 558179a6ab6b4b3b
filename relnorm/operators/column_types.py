"""Find the type of text columns from all their cells, in one aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relnorm.functions.cells import trim_unicode
from relnorm.functions.parsing import TYPES, is_missing, parse_as


def named_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per cell: ``column`` and ``cell``."""
    return df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("cell")) for c in columns))))


def type_counts(cells: DataFrame, types: Sequence[str] = TYPES) -> DataFrame:
    """One row per column and type: filled, fits, chosen.

    ``cells`` has ``column`` and ``cell``, any number of rows per column.
    ``filled`` counts cells with a value and ``fits`` those of the type. The
    first type that fits all of them is chosen, or string for a column without
    values. The counts are added up per task, so no column's cells are gathered.
    """
    trimmed = cells.select("column", trim_unicode("cell").alias("cell"))
    counts = trimmed.groupBy("column").agg(F.count_if(~is_missing(F.col("cell"))).alias("filled"),
                                           *(F.count_if(parse_as(F.col("cell"), t).isNotNull()).alias(t) for t in types))
    fits = F.array(*(F.struct(F.lit(t).alias("type"), F.col(t).alias("fits")) for t in types))
    first = F.filter(fits, lambda f: f["fits"] == F.col("filled"))[0]["type"]
    chosen = F.when(F.col("filled") > 0, first).otherwise("string")
    return counts.select("column", "filled", chosen.alias("best"), F.inline(fits)).select(
        "column", "type", "filled", "fits", (F.col("type") == F.col("best")).alias("chosen"))


def chosen_types(counts: DataFrame) -> dict[str, str]:
    """Each column's type: a few rows, as many as there are columns."""
    return {r["column"]: r["type"] for r in counts.where("chosen").select("column", "type").collect()}
