"""Streaming jobs give the batch result whatever the arrival order, batch size or restarts."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from relnorm.operators.checks import check_fd
from relnorm.plans import cafe
from relnorm.streaming.orders import (
    child_rows,
    header_violations,
    read_order_stream,
    run_header_violations,
    run_order_children,
    stream_order_header_violations,
)
from tests.conftest import rows_of
from tests.test_exports import  typed_columns

COLUMNS = typed_columns()


def order_rows(spark, data_root):
    """The smallest order-line table, shuffled into a random arrival order."""
    df = spark.read.parquet(f"{data_root}/sf0.001/{cafe.TABLE}.parquet")
    rows = df.collect()
    random.Random(3).shuffle(rows)
    return df.schema, rows


def land(spark, schema, rows, folder: str, chunks: int) -> None:
    """Write rows as ``chunks`` separate Parquet files, as if they arrived one by one."""
    size = max(1, len(rows) // chunks + 1)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], schema).coalesce(1).write.mode("append").parquet(folder)


def test_header_violations_survive_restart(spark, data_root, scratch):
    schema, rows = order_rows(spark, data_root)
    src, out = f"{scratch}/src", f"{scratch}/out"
    half = len(rows) // 2
    land(spark, schema, rows[:half], src, 3)
    run_header_violations(read_order_stream(spark, src, schema, max_files=1), out)
    land(spark, schema, rows[half:], src, 4)
    run_header_violations(read_order_stream(spark, src, schema, max_files=2), out)
    run_header_violations(read_order_stream(spark, src, schema, max_files=2), out)
    got = header_violations(spark, out)
    batch = spark.createDataFrame(rows, schema)
    want = check_fd(batch, ["order_id"], cafe.HEADER)
    assert rows_of(got, ["order_id", "variants", "lines"]) == rows_of(want, ["order_id", "variants", "lines"])
    last = batch.groupBy("order_id").agg(F.max(cafe.EXPORT_TIME).alias("m"))
    assert got.join(last, "order_id").filter(F.col("m") != F.col("last_export")).count() == 0


def test_children_have_no_duplicates_after_restart(spark, data_root, scratch):
    schema, rows = order_rows(spark, data_root)
    src, out = f"{scratch}/src", f"{scratch}/out"
    land(spark, schema, rows[: len(rows) // 3], src, 2)
    run_order_children(read_order_stream(spark, src, schema, max_files=1), out)
    land(spark, schema, rows[len(rows) // 3:], src, 3)
    run_order_children(read_order_stream(spark, src, schema, max_files=1), out)
    got = spark.read.parquet(f"{out}/children")
    assert got.count() == got.distinct().count()
    batch = child_rows(spark.createDataFrame(rows, schema))
    assert rows_of(got) == rows_of(batch.select(*got.columns))


def test_streams_read_a_file_and_a_folder_alike(spark, data_root, scratch):
    whole = spark.read.parquet(f"{data_root}/sf0.001/{cafe.TABLE}.parquet")
    whole.repartition(3).write.parquet(f"{scratch}/{cafe.TABLE}.parquet")
    one, many = (rows_of(stream_order_header_violations(spark, d)) for d in (f"{data_root}/sf0.001", scratch))
    assert one == many and one
