"""Streaming ingest of export files whose lines arrive over time.

A line can only be decoded once its whole file is known (the encoding
depends on every byte of the file), so each micro-batch stages its lines and
then re-derives every file it touched from all staged lines of that file.
The output is partitioned by batch, not by file, so the number of written
files does not grow with that of the exports. ``files`` tells which files a
batch derived, and a file's rows are those of its last batch. So the final
table equals a batch ingest whatever the arrival order or batch size, and a
replayed batch changes nothing. Read both tables with ``last_derived``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.sources.exports import (
    EXPORT_LINES_SCHEMA,
    ORDER_LINE_COLUMNS,
    parsed_lines,
    quarantined_lines,
    typed_order_lines,
)
from relnorm.session import job_dir, stage
from relnorm.sources.tables import stream_path


def run_export_ingest(stream: DataFrame, out_dir: str, columns=ORDER_LINE_COLUMNS) -> None:
    """Stage each batch, then rebuild the typed rows and quarantine of the files it touched."""
    out_dir = out_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{out_dir}/staging/batch_id={batch_id}")
        staged = spark.read.schema(EXPORT_LINES_SCHEMA).parquet(f"{out_dir}/staging")
        touched = spark.read.parquet(f"{out_dir}/staging/batch_id={batch_id}").select("file_id").distinct()
        lines = stage(staged.join(touched, "file_id", "left_semi").dropDuplicates(["line_id"]))
        p = parsed_lines(lines)
        # The files come last: until they are written, readers see the batch before.
        for name, frame in (("order_lines", typed_order_lines(p, columns)), ("quarantine", quarantined_lines(p)), ("files", touched)):
            frame.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")

    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def last_derived(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The rows of the table ``order_lines`` or ``quarantine``, each file's as its last batch derived them."""
    table, files = (spark.read.parquet(f"{out_dir.rstrip('/')}/{t}") for t in (name, "files"))
    last = files.groupBy("file_id").agg(F.max("batch_id").alias("batch_id"))
    return table.join(last, ["file_id", "batch_id"], "left_semi").drop("batch_id")


def ingested_rows(spark: SparkSession, out_dir: str, columns=ORDER_LINE_COLUMNS) -> DataFrame:
    """The typed rows written so far, in the batch ingest's column order."""
    return last_derived(spark, out_dir, "order_lines").select("file_id", "line_no", *[c for c, _ in columns])


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files ingested continuously into typed order rows with a quarantine."""
    out = job_dir(spark, "export_batches", data_dir)
    stream = (spark.readStream.schema(EXPORT_LINES_SCHEMA).parquet(stream_path(f"{data_dir}/export_lines.parquet")))
    run_export_ingest(stream, out)
    return ingested_rows(spark, out)
