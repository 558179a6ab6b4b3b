"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

A document's set holds its distinct word shingles as 64-bit hashes. The sketch
keeps a register per bucket of the hash space: the leading zeros of the
bucket's least hash and a few bits after them. Bands of registers name
candidates, one bit of each register estimates their similarity, corrected for
chance matches, and the full sets decide. Parity bits beside the registers give
a sure lower bound on how many shingles two sets do not share.

Equal sets are one class from the start. In each band's groups, every class is
first compared with one centre only, which joins large groups without listing
their pairs. Classes that still have a likely partner in another component are
then grouped by their rarest shingles: two sets that overlap enough must share
one of the few shingles that come first when all are ordered by frequency. These
groups too are compared with a centre, and what is still apart is compared in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relnorm.llm.components import connected_components
from relnorm.llm.support import read_table, stored, text_slices
from relnorm.llm.tokens import split_words

WORDS = 5
BUCKETS, BAND = 128, 5
MANTISSA_BITS = 10
PARITIES = 512


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; with fewer words, the whole sequence is one shingle."""
    codes, lengths, vocabulary = split_words(pc.ascii_lower(texts))
    own = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in vocabulary.cast(pa.binary()).to_pylist()), np.uint64, len(vocabulary))
    hashes, step = own[codes], np.uint64(0x9E3779B97F4A7C15)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        rolled = rolled * step + hashes[i:i + len(rolled)]
    rolled, sets, at = mixed(rolled), [], 0
    for n in lengths.tolist():
        if n >= words:
            sets.append(np.unique(rolled[at:at + n - words + 1]))
        elif n:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[at:at + n].tobytes())], np.uint64))
        else:
            sets.append(np.array([], np.uint64))
        at += n
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """A sorted set's HyperMinHash: per bucket of the hash space, 0 if empty, else leading zeros and mantissa of its least hash."""
    out = np.zeros(BUCKETS, np.uint64)
    width = 64 - (BUCKETS - 1).bit_length()
    buckets, first = np.unique(shingles >> np.uint64(width), return_index=True)
    rest = (shingles[first] & np.uint64((1 << width) - 1)) >> np.uint64(width - 53)
    fraction, length = np.frexp(rest.astype(np.float64))
    mantissa = (fraction * 2 ** (MANTISSA_BITS + 1)).astype(np.uint64) & np.uint64((1 << MANTISSA_BITS) - 1)
    out[buckets.astype(np.int64)] = ((53 - length).astype(np.uint64) << np.uint64(MANTISSA_BITS)) + mantissa + np.uint64(1)
    return out


def parities(shingles: np.ndarray) -> np.ndarray:
    """One bit per residue of the hashes: whether an odd number of the shingles has it.

    A shingle that only one of two sets holds changes one bit, so the sets
    differ in at least as many shingles as bits.
    """
    odd = np.bincount((shingles % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def band_codes(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per band of registers for each row, and which bands are not empty."""
    bands = -(-BUCKETS // BAND)
    padded = np.zeros((len(table), bands * BAND), np.uint64)
    padded[:, :BUCKETS] = table
    parts = padded.reshape(len(table), bands, BAND)
    codes = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND):
        codes = mixed(codes * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return codes, parts.any(axis=2)


SKETCH = "doc_id long, row long, n long, low long, high long, bits array<long>, bands array<long>"


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """One row per document: set size, a 128-bit fingerprint of the set, the bits to compare, and the band codes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), words)
            table = np.array([registers(s) for s in sets])
            codes, full = band_codes(table)
            bits = np.hstack([np.packbits((table & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64), np.array([parities(s) for s in sets])])
            low = [int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets]
            high = [int(np.bitwise_xor.reduce(mixed(s + np.uint64(1))).view(np.int64)) if len(s) else 0 for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("row"), pa.array([len(s) for s in sets], pa.int64()), pa.array(low, pa.int64()),
                pa.array(high, pa.int64()), pa.array(list(bits), pa.list_(pa.int64())),
                pa.array([c[f] for c, f in zip(codes.view(np.int64), full, strict=True)], pa.list_(pa.int64())),
            ], names=["doc_id", "row", "n", "low", "high", "bits", "bands"])

    return docs.select("doc_id", row_key().alias("row"), "text").mapInArrow(sketch, SKETCH)


def row_key() -> Column:
    """Tells rows with equal ``doc_id`` apart by their text."""
    return F.xxhash64("doc_id", "text")


def alike(percent: int) -> Column:
    """Whether two sketches may reach the similarity: by set sizes, by the estimate from register bits, and by parity bits.

    Half of all differing registers agree in their bit by chance, so the
    estimate is 1 - 2 * differing / buckets. It gets five standard deviations.
    Sets that reach the similarity t differ in (1-t)/(1+t) of their summed
    sizes at most, which bounds the differing parity bits.
    """
    def differing(first: int, last: int) -> Column:
        return sum((F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(first, last)), F.lit(0))

    odds, registers_end = (1 - percent / 100) / 2, BUCKETS // 64
    most = BUCKETS * odds + 5 * (BUCKETS * odds * (1 - odds)) ** 0.5 + 1
    return ((100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) & (differing(0, registers_end) <= int(most))
            & ((100 + percent) * differing(registers_end, registers_end + PARITIES // 64) <= (100 - percent) * (F.col("x.n") + F.col("y.n"))))


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs ``a``, ``b`` of classes whose full sets are similar enough."""
    texts = stored(class_texts(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), classes, docs), "texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, known = None, np.array([], np.uint64)
        for batch in text_slices(batches, "other"):
            kept = []
            centres = batch.column("b").to_pylist()
            for i, own in enumerate(shingle_sets(batch.column("other"), words)):
                if centres[i] != centre:
                    centre, known = centres[i], shingle_sets(batch.column("text").slice(i, 1), words)[0]
                both = len(np.intersect1d(own, known, assume_unique=True))
                kept.append(100 * both >= percent * (len(own) + len(known) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(kept))

    first = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("other")), "a")
    return first.join(texts.withColumnRenamed("node", "b"), "b").select("a", "b", "other", "text").mapInArrow(compare, "a long, b long")


def class_texts(nodes: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and the text of one document of each class in ``nodes``."""
    keyed = docs.select(F.col("doc_id").alias("id"), row_key().alias("key"), "text")
    return (nodes.join(classes.select("node", "doc_id", "row"), "node")
            .join(keyed, (F.col("row") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
            .dropDuplicates(["node"]).select("node", "text"))


def rare_shingles(open_classes: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """The rarest shingles of each class, as many as it takes to lose no link.

    ``open_classes`` has ``node``, ``component``, ``n`` and ``bits``. With
    shingles in order of frequency, sets x and y (x not larger) that reach the
    similarity t share one among the first n - 2t/(1+t) * n + 1 of x (marked
    ``early``) and the first n - t * n + 1 of y. In a large group of copies
    that differ too much, these are the shingles each copy has alone, which
    are left out. ``alone`` is their share of the set.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), words)
            nodes = np.repeat(batch.column("node").to_numpy(), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(sets).view(np.int64))], names=["node", "shingle"])

    held = stored(texts.mapInArrow(explode, "node long, shingle long").join(open_classes.select("node", "component"), "node"), "shingles")
    shared = (held.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("holders > 1").select("shingle", "holders", (F.col("low") != F.col("high")).alias("mixed")))
    own = Window.partitionBy("node")
    alone = F.col("n") - F.count("*").over(own)
    ranked = (held.select("node", "shingle").join(shared, "shingle").join(open_classes.drop("component"), "node")
              .withColumn("place", alone + F.row_number().over(own.orderBy("holders", "shingle"))).withColumn("alone", alone / F.col("n")))
    early = F.expr(f"place <= n - ceil({2 * percent} * n / {100 + percent}) + 1").alias("early")
    return ranked.where(f"mixed AND place <= n - ceil({percent} * n / 100) + 1").select("shingle", "node", "n", "bits", "alone", early)


def as_pairs(found: DataFrame) -> DataFrame:
    """The distinct pairs of ``x.node`` and ``y.node``, larger first."""
    return found.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = WORDS) -> DataFrame:
    """Each document's set size, component and whether it is the one to keep.

    Documents are linked if their shingle sets' intersection is at least
    ``percent`` of the union. ``component_id`` is the least ``doc_id``
    reachable over links, and ``kept`` marks the document that has it.
    Documents without words (null, empty, white space) are linked with nothing.
    Rows with equal ``doc_id`` are judged each by its text; of equal rows, all
    are marked alike. ``component`` tells components apart even if they share
    a ``doc_id`` or have none; it is null for documents without words. An
    empty table gives no rows.
    """
    sketched = stored(sketches(docs, words), "sketches")
    place = F.struct("doc_id", "row")
    classes = stored(sketched.where("n > 0").groupBy("low", "high", "n").agg(F.min(place).alias("least"), F.first("bits").alias("bits"), F.first("bands").alias("bands"))
                     .select(F.monotonically_increasing_id().alias("node"), "low", "high", "n", "least.*", "bits", "bands"), "classes")
    banded = classes.select("node", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre != last").select("band", "centre")
    grouped = stored(banded.join(crowded, "band"), "groups")
    brief = classes.select("node", "n", "bits")

    def promising(pairs: DataFrame) -> DataFrame:
        sized = pairs.distinct().join(brief.select(F.col("node").alias("a"), F.struct("n", "bits").alias("x")), "a")
        return sized.join(brief.select(F.col("node").alias("b"), F.struct("n", "bits").alias("y")), "b").where(alike(percent)).select("a", "b")

    tried = stored(promising(grouped.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))), "pairs")
    links = stored(confirmed(tried, classes, docs, percent, words), "links")
    joined = connected_components(links)

    labelled = grouped.join(joined, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    split = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("band")
    open_groups = stored(labelled.join(split, "band", "left_semi").join(brief, "node"), "open")
    partner = (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component")) & alike(percent)
    waiting = stored(open_groups.alias("x").join(open_groups.alias("y"), partner, "left_semi").select("node", "component", "n", "bits").dropDuplicates(["node"]), "waiting")
    rare = stored(rare_shingles(waiting, class_texts(waiting.select("node"), classes, docs), percent, words), "rare")
    centres = rare.groupBy("shingle").agg(F.min(F.struct("alone", "node", "n", "bits")).alias("y"))
    central = stored(as_pairs(rare.alias("x").join(centres, "shingle").where((F.col("x.node") != F.col("y.node")) & alike(percent))), "pairs")
    links = stored(confirmed(central, classes, docs, percent, words), "links")
    joined = connected_components(joined.toDF("a", "b").union(links))

    placed = stored(rare.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")), "rare")
    apart = ((F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
             & (F.struct("x.n", "x.node") < F.struct("y.n", "y.node")) & alike(percent))
    rest = stored(as_pairs(placed.where("early").alias("x").join(placed.alias("y"), apart)).join(central, ["a", "b"], "left_anti"), "pairs")
    more = stored(confirmed(rest, classes, docs, percent, words), "links")
    joined = connected_components(joined.toDF("a", "b").union(more))

    named = classes.join(joined, "node", "left").select("low", "high", "n", "doc_id", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(least, "component").select("low", "high", "n", "component", "component_id")
    found = sketched.select("doc_id", "row", "n", "low", "high").join(by_set, ["low", "high", "n"], "left")
    component_id = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "row", "component", F.col("n").alias("n_shingles"), component_id.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, percent: int = 80, words: int = WORDS) -> DataFrame:
    """One document of each group of near-duplicates, that with the least ``doc_id``; columns stay as they are.

    Documents without words are in no group and stay. Of rows with the same
    ``doc_id`` and text one stays.
    """
    alone = F.when(F.col("component").isNull(), F.col("row"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = near_duplicates(docs, percent, words).groupBy("component", alone.alias("alone")).agg(first).select("first.row")
    own = docs.select(F.struct(*docs.columns).alias("_own"), row_key().alias("row")).dropDuplicates(["row"])
    return own.join(stored(kept, "kept"), "row", "left_semi").select("_own.*")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles overlap by 85 percent or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85).drop("row", "component")
