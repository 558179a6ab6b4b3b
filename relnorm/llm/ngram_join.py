"""Join documents whose n-gram sets overlap, by rare-first prefix filtering.

All n-grams have one order, from rare to frequent. Two sets with a Jaccard
similarity of t or more share one of the first n - t * n + 1 of each, so only
these prefixes are joined. What the join finds must also pass three filters
before whole sets are read: the sizes must be close enough (length), enough
n-grams must be left after the shared one (positional), and parity bits must
not show too many differences among the rest (suffix). Each pair is verified once.

Equal sets are joined as one class. The members of a prefix group are first
compared with its centre; pairs are only made of members that this leaves in
different components, so a large group of copies costs one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.components import connected_components
from relnorm.llm.near_duplicates import PARITIES, confirmed, mixed, parities, row_key, shingle_sets
from relnorm.llm.support import read_table, stored, text_slices

WORDS, PERCENT = 4, 85
COUNTER_BITS, BLOCKS = 20, 64
COUNTERS = 1 << COUNTER_BITS


def counter_ranks(docs: DataFrame, words: int) -> np.ndarray:
    """The place of each counter when all are ordered by how many n-grams of all documents fall to them.

    N-grams share ``COUNTERS`` counters by their hash, so the table has the
    same 4 MB whatever the input, and frequent n-grams still stand out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint64)
        for batch in text_slices(batches):
            grams = np.concatenate(shingle_sets(batch.column("text"), words))
            counts += np.bincount((grams & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS).astype(np.uint64)
        width = np.min_scalar_type(counts.max())
        parts = [part.astype(width).tobytes() for part in np.split(counts, BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([width.itemsize] * BLOCKS, pa.int32()), pa.array(parts, pa.binary())], names=["block", "width", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, width, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, f"<u{width}").astype(np.uint64)
        for block, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([8], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["block", "width", "counts"])

    kind = "block int, width int, counts binary"
    rows = docs.select("text").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).collect()
    total = np.zeros((BLOCKS, COUNTERS // BLOCKS), np.uint64)
    for row in rows:
        total[row["block"]] = np.frombuffer(row["counts"], "<u8")
    ranks = np.empty(COUNTERS, np.uint32)
    ranks[np.argsort(total.ravel(), kind="stable")] = np.arange(COUNTERS, dtype=np.uint32)
    return ranks


def prefixes(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """One row per document: ``n`` n-grams, a 128-bit fingerprint of the set, its parity bits and its prefix, rarest first."""
    ranks = docs.sparkSession.sparkContext.broadcast(counter_ranks(docs, words))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets, first = shingle_sets(batch.column("text"), words), []
            for s in sets:
                rarity = ranks.value[(s & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
                order = np.argsort((rarity << np.uint64(64 - COUNTER_BITS)) | (s >> np.uint64(COUNTER_BITS)), kind="stable")
                first.append(s[order[:len(s) - -(-percent * len(s) // 100) + 1]].view(np.int64))
            low = [int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets]
            high = [int(np.bitwise_xor.reduce(mixed(s + np.uint64(1))).view(np.int64)) if len(s) else 0 for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("row"), pa.array([len(s) for s in sets], pa.int64()), pa.array(low, pa.int64()),
                pa.array(high, pa.int64()), pa.array([parities(s) for s in sets], pa.list_(pa.int64())), pa.array(first, pa.list_(pa.int64())),
            ], names=["doc_id", "row", "n", "low", "high", "bits", "prefix"])

    return docs.select("doc_id", row_key().alias("row"), "text").mapInArrow(
        cut, "doc_id long, row long, n long, low long, high long, bits array<long>, prefix array<long>")


def sizes_and_places_allow(percent: int) -> Column:
    """The length and positional filters for ``x`` and ``y``, which share the n-gram at ``x.place`` and ``y.place``."""
    left = 1 + F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return ((100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
            & ((100 + percent) * left >= percent * (F.col("x.n") + F.col("y.n"))))


def rest_allows(percent: int) -> Column:
    """The suffix filter: n-grams that only one of two sets holds change a parity bit each, so the bits bound their number from below."""
    differing = sum((F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(PARITIES // 64)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col("x.n") + F.col("y.n"))


def as_pairs(found: DataFrame) -> DataFrame:
    """The distinct pairs of ``x.node`` and ``y.node``, larger first."""
    return found.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()


def with_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the component of each ``node``, itself where it has no link."""
    return members.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))


def pairs_with_centres(groups: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Each member of a prefix group with the group's centre: the class with the fewest n-grams that are rarer than the shared one."""
    near = as_pairs(groups.select(F.struct("node", "n", "place").alias("x"), F.col("centre").alias("y"))
                    .where((F.col("x.node") != F.col("y.node")) & sizes_and_places_allow(percent)))
    sides = [classes.select(F.col("node").alias(key), F.struct("n", "bits").alias(side)) for key, side in (("a", "x"), ("b", "y"))]
    return near.join(sides[0], "a").join(sides[1], "b").where(rest_allows(percent)).select("a", "b")


def pairs_across_components(groups: DataFrame, links: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs of a prefix group whose members are in different components.

    Members outside the group's largest component look for partners among all
    members, so those inside are never compared with each other.
    """
    placed = stored(with_components(groups.drop("centre"), links), "placed")
    sizes = placed.groupBy("gram", "component").agg(F.count("*").alias("members"))
    largest = (sizes.groupBy("gram").agg(F.max(F.struct("members", "component"))["component"].alias("largest"), F.count("*").alias("components"))
               .where("components > 1").select("gram", "largest"))
    open_groups = stored(placed.join(largest, "gram").join(classes.select("node", "bits"), "node"), "open")
    smaller_first = F.struct("x.n", "x.node") < F.struct("y.n", "y.node")
    once = (F.col("y.component") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node"))
    partner = ((F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component")) & once
               & F.when(smaller_first, F.col("x.early")).otherwise(F.col("y.early")) & sizes_and_places_allow(percent) & rest_allows(percent))
    return as_pairs(open_groups.where("component != largest").alias("x").join(open_groups.alias("y"), partner))


def join_similar(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Each document's number of n-grams and its component of similar documents.

    Two documents are linked if the intersection of their sets of distinct
    n-grams of ``words`` words is at least ``percent`` of the union; a shorter
    text is one n-gram. ``component_id`` is the least ``doc_id`` reachable over
    links. Null texts and those without words are linked with nothing. Rows
    with equal ``doc_id`` are judged each by its text. Other columns are
    ignored, and an empty table gives no rows.
    """
    sets = stored(prefixes(docs, percent, words), "prefixes")
    by_set = sets.where("n > 0").groupBy("low", "high", "n").agg(F.min(F.struct("doc_id", "row")).alias("least"), F.first("bits").alias("bits"), F.first("prefix").alias("prefix"))
    classes = stored(by_set.select(F.monotonically_increasing_id().alias("node"), "low", "high", "n", "least.*", "bits", "prefix"), "classes")
    entries = classes.select("node", "n", F.posexplode("prefix").alias("place", "gram")).withColumn("place", F.col("place") + 1)
    shared = (entries.groupBy("gram").agg(F.min(F.struct("place", "node", "n")).alias("centre"), F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low != high").select("gram", "centre"))
    early = F.expr(f"place <= n - ceil({2 * percent} * n / {100 + percent}) + 1").alias("early")
    groups = stored(entries.join(shared, "gram").select("gram", "node", "n", "place", early, "centre"), "groups")

    central = stored(pairs_with_centres(groups, classes, percent), "pairs")
    links = stored(confirmed(central, classes, docs, percent, words), "links")
    rest = stored(pairs_across_components(groups, links, classes, percent).join(central, ["a", "b"], "left_anti"), "pairs")
    links = links.union(stored(confirmed(rest, classes, docs, percent, words), "links"))

    named = with_components(classes.select("node", "low", "high", "n", "doc_id"), stored(links, "links"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = sets.select("doc_id", "n", "low", "high").join(named.join(least, "component").select("low", "high", "n", "component_id"), ["low", "high", "n"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all documents whose four-word shingles overlap by 85 percent or more."""
    return join_similar(read_table(spark, data_dir, "documents"))
