"""Remove passages that occur more than once in the corpus, byte by byte, with suffix arrays.

A suffix array of the whole corpus would need one machine. So every start of a
``length``-byte string is dealt by content: a short piece of the string, the
one with the least hash, is its anchor. Equal strings have equal anchors, and
the starts with one anchor form a short stretch of text. Only stretches whose
anchor occurs again are cut out, with ``length`` bytes after the last start.
Equal stretches are counted once, and those of neighbouring anchors form
blocks whose suffix arrays show which starts repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.near_duplicates import mixed, row_key
from relnorm.llm.suffix_arrays import repeated_starts
from relnorm.llm.support import read_table, stored, text_slices

LENGTH = 200
GRAM = 48
CHUNK = 1 << 20
BLOCK = 1 << 20
CROWD = 20_000
LONGEST = 1024


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after the other, and where each begins and the last ends."""
    whole = texts.cast(pa.large_binary())
    ends = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset:whole.offset + len(whole) + 1]
    data = np.frombuffer(whole.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of starts that share an anchor: (anchor's hash, first start, number of starts, number of places of the anchor), none across texts.

    Where the anchor occurs again within reach, as in a long run of one letter,
    the stretch goes on up to ``LONGEST`` starts, so such a run gives few and equal ones.
    """
    span = length - GRAM + 1
    usable = np.repeat(np.arange(len(ends) - 1, dtype=np.int32), np.diff(ends))
    found = []
    for at in range(0, len(data) - length + 1, CHUNK):
        own = np.concatenate([data[at:at + CHUNK + length], np.zeros(8, np.uint8)])
        count = min(CHUNK, len(data) - at - length + 1)
        words = np.ndarray(len(own) - 7, "<u8", own, strides=(1,))
        grams = np.zeros(count + span - 1, np.uint64)
        for i in range(0, GRAM, 8):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(grams)]
        grams = mixed(grams)
        least = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:count], least[span - width:span - width + count]) & np.uint64(0xFFFFFFFF)
        whole = usable[at:at + count] == usable[at + length - 1:at + length - 1 + count]
        codes = grams[least.astype(np.int64)].view(np.int64)
        new, moved = np.ones(count, bool), np.ones(count, bool)
        new[1:] = (codes[1:] != codes[:-1]) | (whole[1:] != whole[:-1]) | (usable[at + 1:at + count] != usable[at:at + count - 1])
        new |= (np.arange(count) - np.flatnonzero(new)[np.cumsum(new) - 1]) % LONGEST == 0
        moved[1:] = new[1:] | (least[1:] != least[:-1])
        first = np.flatnonzero(new)
        sizes, places = np.diff(first, append=count), np.add.reduceat(moved.astype(np.int64), first)
        own = whole[first]
        found.append((codes[first[own]], first[own] + at, sizes[own], places[own]))
    return tuple(np.concatenate(x) if found else np.array([], np.int64) for x in (zip(*found, strict=True) if found else ([], [], [], [])))


def survey(docs: DataFrame, length: int) -> DataFrame:
    """One row per document: size, checksum of the whole text, and its stretches."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, ends = text_bytes(batch.column("text"))
            codes, first, sizes, places = anchors(data, ends, length)
            cuts = np.searchsorted(first, ends).astype(np.int32)
            of = np.searchsorted(ends, first, side="right") - 1
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (codes, (first - ends[of]).astype(np.int32), sizes.astype(np.int32), places.astype(np.int32))]
            sums = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array(np.diff(ends)), pa.array(sums), *lists],
                                             names=["doc_id", "row", "n_bytes", "sha256", "anchor", "start", "starts", "places"])

    return docs.select("doc_id", "row", "text").mapInArrow(
        look, "doc_id long, row long, n_bytes long, sha256 string, anchor array<long>, start array<int>, starts array<int>, places array<int>")


def stretches(texts: DataFrame, length: int, with_bytes: bool) -> DataFrame:
    """The stretches with a 64-bit code of their bytes: where they are, or each distinct one with its bytes.

    Distinct ones are counted per slice of rows before they are shuffled, so
    that many copies of a text cost little more than one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = {}
            for row, text, own in zip(batch.column("row").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("own"), strict=True):
                anchor, start, starts = (own.values.field(x).to_numpy(zero_copy_only=False) for x in ("anchor", "start", "starts"))
                pieces = [text[a:a + n + length - 1] for a, n in zip(start.tolist(), starts.tolist(), strict=True)]
                codes = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces)).view(np.int64)
                if not with_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), row)), pa.array(anchor), pa.array(start), pa.array(codes)],
                                                     names=["row", "anchor", "start", "code"])
                    continue
                for key, piece in zip(zip(anchor.tolist(), codes.tolist(), strict=True), pieces, strict=True):
                    found[key] = (found[key][0] + 1 if key in found else 1, piece)
            if found:
                keys, values = zip(*found, strict=True), zip(*found.values(), strict=True)
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip([*keys, *values], kinds, strict=True)],
                                                 names=["anchor", "code", "times", "piece"])

    return texts.mapInArrow(read, "anchor long, code long, times long, piece binary" if with_bytes else "row long, anchor long, start int, code long")


RUNS = "anchor long, code long, runs array<struct<first: int, last: int>>"


def repeats_in_blocks(pieces: DataFrame, length: int) -> DataFrame:
    """Runs of repeated starts in each distinct piece, from suffix arrays over blocks of whole anchors."""
    run = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def solve(block: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        text = np.frombuffer(b"\xff".join(p for *_, p in block), np.uint8)
        sizes = np.array([len(p) for *_, p in block])
        begin = np.cumsum(sizes + 1) - sizes - 1
        edge = np.zeros(len(text) + 1, np.int64)
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + sizes - length + 1, -1)
        found = repeated_starts(text, np.cumsum(edge[:-1]) > 0, length)
        out = []
        for (_, _, times, piece), at in zip(block, begin.tolist(), strict=True):
            starts = len(piece) - length + 1
            marks = np.flatnonzero(np.diff(np.concatenate([[False], found[at:at + starts] | (times > 1), [False]]).astype(np.int8)))
            out.append([{"first": a, "last": b - 1} for a, b in marks.reshape(-1, 2).tolist()])
        return pa.RecordBatch.from_arrays([pa.array([b[0] for b in block]), pa.array([b[1] for b in block]), pa.array(out, run)], names=["anchor", "code", "runs"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "code", "times", "piece")), strict=True):
                if size > BLOCK and row[0] != held[-1][0]:
                    yield solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield solve(held)

    return pieces.select("anchor", "code", "times", "piece").sortWithinPartitions("anchor").mapInArrow(blocks, RUNS)


def repeats_in_crowds(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many distinct pieces for one block: their strings are counted one by one."""
    each = pieces.select("anchor", "code", "times", "piece", F.explode(F.sequence(F.lit(0), F.length("piece") - length)).alias("at"))
    string = F.substring("piece", F.col("at") + 1, F.lit(length))
    coded = each.select("anchor", "code", "times", "at", F.xxhash64(string).alias("low"), F.xxhash64(F.lit(1), string).alias("high"))
    twice = coded.groupBy("low", "high").agg(F.sum("times").alias("n")).where("n > 1").select("low", "high")
    runs = F.transform(F.collect_list("at"), lambda at: F.struct(at.alias("first"), at.alias("last")))
    return coded.join(twice, ["low", "high"], "left_semi").groupBy("anchor", "code").agg(runs.alias("runs"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Remove every byte that a ``length``-byte string covers which starts at another place too.

    Texts are UTF-8 bytes, and strings do not cross texts. All copies go, the
    first too. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed), ``kept_sha256`` and ``kept``, the bytes left, which is null where
    nothing was removed. Null texts are empty; of repeated rows each is a place
    of its own; an empty table gives no rows.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", row_key())
    surveyed = stored(survey(keyed, length), "survey")
    places = surveyed.select("row", F.inline(F.arrays_zip("anchor", "start", "starts", "places")))
    again = places.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1").select("anchor")
    own = places.join(again, "anchor", "left_semi").groupBy("row").agg(F.collect_set(F.struct("anchor", "start", "starts")).alias("own"))
    texts = stored(keyed.select("row", "text").join(own, "row"), "texts")

    where = stored(stretches(texts, length, with_bytes=False), "stretches")
    crowded = stored(where.select("anchor", "code").distinct().groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"), "crowded")
    pieces = stretches(texts, length, with_bytes=True).repartition("anchor").groupBy("anchor", "code").agg(F.sum("times").alias("times"), F.first("piece").alias("piece"))
    if crowded.head(1):
        found = repeats_in_blocks(pieces.join(crowded, "anchor", "left_anti").repartition("anchor"), length).union(
            repeats_in_crowds(pieces.join(crowded, "anchor", "left_semi"), length))
    else:
        found = repeats_in_blocks(pieces, length)
    gone = (where.distinct().join(stored(found.where(F.size("runs") > 0), "runs"), ["anchor", "code"])
            .select("row", "start", F.inline("runs")).groupBy("row")
            .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + length).alias("end"))).alias("gone")))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for row, text, own in zip(batch.column("row").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("gone"), strict=True):
                first, end = (np.sort(own.values.field(x).to_numpy()) for x in ("first", "end"))
                opens = np.concatenate([[True], first[1:] > end[:-1]])
                begins, stops = first[opens], end[np.append(np.flatnonzero(opens)[1:] - 1, len(end) - 1)]
                edges = np.concatenate([[0], np.stack([begins, stops], axis=1).ravel(), [len(text)]]).reshape(-1, 2).tolist()
                kept = b"".join(text[a:b] for a, b in edges)
                rows.append((row, len(text) - len(kept), len(begins), hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                             names=["row", "n_removed", "n_spans", "kept_sha256", "kept"])

    changed = texts.dropDuplicates(["row"]).join(gone, "row").select("row", "text", "gone").mapInArrow(
        drop, "row long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return surveyed.select("doc_id", "row", "n_bytes", "sha256").join(changed, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), "kept")


def remove_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all passages of 200 bytes or more that repeat across or within documents."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")
