"""Jobs that give text columns their types: money, dates, and whole export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions.cells import trim_unicode
from relnorm.functions.parsing import DATE_FORMATS, MONEY_TYPE, is_missing, parse_date_as, parse_money, typed_text
from relnorm.operators.checks import union_all
from relnorm.operators.column_types import chosen_types, type_counts
from relnorm.plans.exports import export_lines
from relnorm.session import job_dir, materialize, stage
from relnorm.sources.exports import parsed_lines
from relnorm.sources.tables import read_table

MONEY_COLUMNS = {"cafe_orders": ("order_id", ["total_cost", "total_drink_cost", "total_food_cost"]), "menu_catalog": ("product_id", ["list_price"])}
DATE_COLUMNS = {"cafe_orders": ["order_date"], "enrolments": ["course_start", "course_end"], "course_catalog": ["course_start", "course_end"]}


def money_columns_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct money cell with its amount, or why it has none.

    Under the job's folder, each table is written with its money columns as
    decimals, and ``unparsed`` lists the cells that hold something else.
    """
    folder = job_dir(spark, "money_columns", data_dir)
    found = []
    for table, (key, columns) in MONEY_COLUMNS.items():
        rows = read_table(spark, data_dir, table)
        rows.withColumns({c: parse_money(trim_unicode(c)) for c in columns}).write.mode("overwrite").parquet(f"{folder}/{table}")
        found += [rows.groupBy(F.col(key).cast("bigint").alias("id"), F.col(c).alias("text")).agg(F.count("*").alias("cells"))
                  .select(F.lit(f"{table}.{c}").alias("source"), "*") for c in columns]
    cells = union_all(found).withColumn("cell", trim_unicode("text")).withColumn("amount", parse_money(F.col("cell")))
    status = F.when(is_missing(F.col("cell")), "missing").when(F.col("amount").isNull(), "unparsed").otherwise("parsed")
    report = materialize(cells.select("source", "id", "text", F.col("amount").cast(MONEY_TYPE), status.alias("status"), "cells"), f"{folder}/cells")
    report.where("status = 'unparsed'").write.mode("overwrite").parquet(f"{folder}/unparsed")
    return report


def date_formats(df: DataFrame, column: str, source: str) -> DataFrame:
    """One row per date format, and for missing and other cells: how many cells have it, with the earliest and latest date.

    Cells are counted per distinct text first, so each text is parsed once.
    """
    texts = df.groupBy(trim_unicode(column).alias("cell")).agg(F.count("*").alias("n"))
    parsed = texts.select("cell", "n", *(parse_date_as(F.col("cell"), f).alias(f) for f in DATE_FORMATS))
    missing = is_missing(F.col("cell"))
    kinds = {f: F.col(f"`{f}`").isNotNull() for f in DATE_FORMATS}
    kinds |= {"missing": missing, "other": ~missing & F.coalesce(*(F.col(f"`{f}`") for f in DATE_FORMATS)).isNull()}
    sums = parsed.agg(*(F.struct(
        F.lit(source).alias("source"), F.lit(name).alias("format"), F.coalesce(F.sum(F.when(has, F.col("n"))), F.lit(0)).alias("cells"),
        (F.min(f"`{name}`") if name in DATE_FORMATS else F.lit(None).cast("date")).alias("first_date"),
        (F.max(f"`{name}`") if name in DATE_FORMATS else F.lit(None).cast("date")).alias("last_date")).alias(f"k{i}") for i, (name, has) in enumerate(kinds.items())))
    return sums.select(F.inline(F.array(*sums.columns)))


def profile_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cells of each text date column have which format."""
    return union_all([date_formats(read_table(spark, data_dir, table), c, f"{table}.{c}") for table, columns in DATE_COLUMNS.items() for c in columns])


def type_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of each column of the raw exports, found from all cells of all files.

    ``typed_lines`` under the job's folder has the lines themselves with these types.
    """
    parsed = stage(parsed_lines(export_lines(spark, data_dir)).where("field_count = expected AND NOT header_collision"))
    cells = parsed.select(F.inline(F.arrays_zip(F.col("names").alias("column"), F.col("fields").alias("cell"))))
    folder = job_dir(spark, "export_types", data_dir)
    counts = materialize(type_counts(cells), f"{folder}/types")
    columns = {name: F.get("fields", F.array_position("names", F.lit(name)).cast("int") - 1) for name in sorted(chosen_types(counts))}
    types = chosen_types(counts)
    parsed.select("file_id", "line_no", *(typed_text(value, types[name]).alias(name) for name, value in columns.items())).write.mode("overwrite").parquet(f"{folder}/typed_lines")
    return counts
