"""Deal documents to shards by jump consistent hashing.

A stable key and the number of shards decide a row's shard, without a table of
shards. When a shard is appended, each row stays or moves to the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.support import number_rows, read_table, stored

SHARDS = 8


def jump_buckets(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every 64-bit key: it jumps ahead with shrinking odds until it would pass the last shard."""
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        odds = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead = np.floor((shard[moving] + 1) * (2.0**31 / odds))
        moving = moving[ahead < shards]
        shard[moving] = ahead[ahead < shards].astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_buckets(hashes.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot``, the gapless place in the shard.

    Rows with equal keys share a shard and get slots of their own, however many
    they are. An empty table stays empty. Columns of these names are replaced.
    """
    placed = df.select(F.struct(*df.columns).alias("own"), shard_of(F.col(key), shards).alias("shard"),
                       shard_of(F.col(key), shards + 1).alias("grown_shard"), F.monotonically_increasing_id().alias("row"))
    numbered = number_rows(stored(placed, "sharded"), ["shard"], ["row"], "slot")
    return numbered.select(*(F.col("own")[c].alias(c) for c in df.columns if c not in ("shard", "grown_shard", "slot")), "shard", "grown_shard", "slot")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 8 shards by their id, with each text's size and checksum to verify the copied shards."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard")
