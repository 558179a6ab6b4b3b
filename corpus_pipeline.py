"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads what the one before it kept: documents that fail the quality
rules go, then passages of several lines that repeat, then near-duplicates but
for one of each group. The rest is mixed so that small sources weigh more, and
packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm import line_chunks, mixing, near_duplicates, packing, quality
from relnorm.llm.support import read_table, stored
from relnorm.llm.tokens import default_tokenizer


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without multi-line passages that occur earlier, and with their new length; those left without words go."""
    return line_chunks.remove_repeated_chunks(docs).where(line_chunks.has_word(F.replace("text", F.lit("\n")))).withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the packed training sequences."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each writes a table that the next one reads."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
