"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of the text to
its target. A hash of the document and a seed picks a point of that Poisson
distribution, and the document is repeated as often as the point says, also
not at all. The copies are then shuffled over the whole output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relnorm.llm.support import read_table, stored

FLATTEN = 0.7


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... copies, as far as a double tells them from 1."""
    most = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), start, add, lambda s: s["steps"])).otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """``source``, its mean ``rate`` of copies per document, and the steps of that Poisson distribution.

    The whole text stays about as long as it was. Without ``weights``, a
    source's target is its size to the power ``FLATTEN``, which lifts small
    sources; a source that ``weights`` leaves out gets none.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("bytes", F.lit(FLATTEN)))
    else:
        listed = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        sizes = sizes.join(listed, sizes["source"].eqNullSafe(listed["source"]), "left").select(
            sizes["source"], "bytes", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    whole = Window.partitionBy()
    share = F.coalesce(F.try_divide("weight", F.sum("weight").over(whole)), F.lit(0.0))
    rate = share * F.sum("bytes").over(whole) / F.col("bytes")
    return sizes.select("source", rate.alias("rate")).withColumn("steps", poisson_steps(F.col("rate")))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """Repeat documents so that each source meets its target share, in a random order.

    The columns stay as they are. Null sources count as one source; equal rows
    get the same number of copies; null texts count as one byte; an empty
    table stays empty. The same seed gives the same copies again.
    """
    rates = stored(source_rates(docs, weights), "rates").select(F.col("source").alias("_source"), "steps")
    bits = F.xxhash64(F.lit(seed), "doc_id", "text")
    point = (F.shiftrightunsigned(bits, 11).cast("double") + 0.5) * 2.0**-53
    own = docs.select(F.struct(*docs.columns).alias("_own"), F.col("source").alias("_of"), point.alias("_point"), bits.alias("_bits"))
    copies = F.size(F.filter("steps", lambda step: step <= F.col("_point")))
    drawn = own.join(rates, F.col("_of").eqNullSafe(F.col("_source"))).select("_own", "_bits", copies.alias("_copies"))
    repeated = drawn.where("_copies > 0").select("_own", "_bits", F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    placed = repeated.select("_own", F.xxhash64("_bits", "_copy").alias("_place"))
    return placed.repartition("_place").sortWithinPartitions("_place").select("_own.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents so that small sources weigh more, and shuffle them."""
    return mix(read_table(spark, data_dir, "documents"))
