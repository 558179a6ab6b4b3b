"""Streaming jobs over arriving order lines.

Sources are folders of Parquet files read with Structured Streaming; progress
and operator state live in a checkpoint under the shared folder, so a
restarted query resumes where it stopped. Sinks are written per micro-batch
id or through Spark's exactly-once file sink, so a replayed batch never
doubles rows.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions.cells import split_cell
from relnorm.operators.checks import union_all
from relnorm.plans import cafe
from relnorm.session import job_dir, stage
from relnorm.sources.buckets import BucketStore, Change
from relnorm.sources.tables import read_table, stream_path

# Child tables of the order lines: relation name, list column, determinant.
CHILDREN = (
    ("promo_codes_relation", "promo_codes", "order_id"),
    ("drink_ingredients_relation", "drink_ingredients", "drink_id"),
    ("drink_allergens_relation", "drink_allergens", "drink_id"),
    ("food_ingredients_relation", "food_ingredients", "food_id"),
    ("food_allergens_relation", "food_allergens", "food_id"),
)


def read_order_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """The order lines as a stream, from one Parquet file or a folder of them."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(source))


def run_header_violations(stream: DataFrame, out_dir: str) -> None:
    """Keep, per order and header tuple, its line count and latest export time, and the running result as a table.

    A streaming aggregate holds the counts in the state store with no
    watermark, so rows however late still count. Each micro-batch replaces its
    groups in the table ``headers`` and their orders in ``violations``, in
    the buckets it touches. Counts are cumulative, so a repeated batch changes nothing.
    """
    headers = stream.groupBy("order_id", *cafe.HEADER).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.max(cafe.EXPORT_TIME).alias("last_export")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store, group = BucketStore.open(batch.sparkSession, f"{out_dir}/current"), ["order_id", *cafe.HEADER]
        new = stage(batch)
        touched = store.touched(new, ["order_id"])
        known = store.read("headers", touched).unionByName(new) if store.folders else new
        current = stage(known.groupBy(*group).agg(F.max(F.struct("lines", "last_export")).alias("v")).select(*group, "v.*"))
        per_order = current.groupBy("order_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("variants"), F.sum("lines").cast("bigint").alias("lines"), F.max("last_export").alias("last_export"))
        buckets = touched if store.folders else None
        store.apply([Change("headers", current, ["order_id"], buckets), Change("violations", per_order.where("variants > 1"), ["order_id"], buckets)])

    q = (headers.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def header_violations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running result: orders with more than one header tuple so far."""
    return BucketStore.open(spark, f"{out_dir}/current").read("violations")


def stream_order_header_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose header columns became inconsistent, kept current as lines arrive."""
    schema = read_table(spark, data_dir, cafe.TABLE).schema
    out = job_dir(spark, "stream_header", data_dir)
    run_header_violations(read_order_stream(spark, f"{data_dir}/{cafe.TABLE}.parquet", schema), out)
    return header_violations(spark, out)


def child_rows(stream: DataFrame) -> DataFrame:
    """(relation, determinant, element) rows of every list column, deduplicated across batches."""
    parts = [
        stream.select(F.lit(name).alias("relation"), F.col(det).cast("bigint").alias("determinant"),
                      F.explode(split_cell(col)).alias("element")).filter(F.col("determinant").isNotNull())
        for name, col, det in CHILDREN
    ]
    return union_all(parts).dropDuplicates(["relation", "determinant", "element"])


def run_order_children(stream: DataFrame, out_dir: str) -> None:
    """Append new child rows to a Parquet table through the exactly-once file sink."""
    q = (child_rows(stream).writeStream.outputMode("append").format("parquet")
         .option("path", f"{out_dir}/children").option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_order_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines' 1NF child tables, maintained incrementally without duplicates."""
    schema = read_table(spark, data_dir, cafe.TABLE).schema
    out = job_dir(spark, "stream_children", data_dir)
    run_order_children(read_order_stream(spark, f"{data_dir}/{cafe.TABLE}.parquet", schema), out)
    return spark.read.parquet(f"{out}/children")
