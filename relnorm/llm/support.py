"""Helpers shared by the corpus operators: tables, gapless numbering, bounded Arrow slices."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relnorm.session import shared_dir

WHITE = "\\x20\\x09-\\x0D"
SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs its own tasks, not the work before.
    """
    path = f"{shared_dir(df.sparkSession)}/relnorm/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def number_rows(df: DataFrame, group: list[str], order: list[str], name: str, block_rows: int = 500_000) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps within each group.

    A group's rows are dealt by a hash of ``order`` to blocks of about
    ``block_rows`` rows, numbered per block and moved by the sizes of the
    blocks before, so a group that holds most rows is not sorted in one task.
    ``order`` should tell rows apart, as equal ones share a block. Null values
    are values like others, and an empty table stays empty. ``df`` is read
    twice; pass a stored table.
    """
    blocks = max(1, -(-df.count() // block_rows))
    own = F.struct(*df.columns).alias("_own")
    block = F.pmod(F.xxhash64(*order), F.lit(blocks)).alias("_block")
    dealt = df.select(own, F.struct(*group).alias("_group"), F.struct(*order).alias("_order"), block)
    before = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_group", "_block").agg(F.count("*").alias("_n")).select(
        F.col("_group").alias("_of"), F.col("_block").alias("_at"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local = F.row_number().over(Window.partitionBy("_group", "_block").orderBy("_order")) - 1
    placed = dealt.withColumn("_local", local).join(starts, F.col("_group").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_at")))
    return placed.select(*(F.col("_own")[c].alias(c) for c in df.columns if c != name), (F.col("_start") + F.col("_local")).alias(name))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches between rows so that each holds about ``size`` bytes of text; null texts become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        sizes = pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False)
        start = held = 0
        for row, own in enumerate(sizes):
            if held and held + own > size:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += int(own)
        if start < batch.num_rows:
            yield batch.slice(start)
