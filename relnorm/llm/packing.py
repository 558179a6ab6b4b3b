"""Pack tokenised documents into fixed windows by non-negative least squares.

Every document is cut into full windows and one rest. Short rests of the same
length are tied in bundles, and bundles are counted by length class, in tables
no longer than a window whatever the input's size.
From it the driver plans: it lists shallow combinations of classes that fill a
window, solves for how often to use each by non-negative least squares, rounds
down, and packs what is left greedily. The rests then find their places in
that plan by their number within their class, all in Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relnorm.llm.support import number_rows, read_table, stored, text_slices
from relnorm.llm.tokens import WordTokenizer, default_tokenizer

END_ID = 2
WINDOW = 4096
CLASSES = 128
BUNDLES = 8
PIECES = "row_id long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def combinations(classes: int) -> np.ndarray:
    """Ways to fill a window of ``classes`` units: one or two lengths repeated, or three lengths once each."""
    found = set()
    for a in range(1, classes + 1):
        for times in range(1, classes // a + 1):
            rest = classes - a * times
            if not rest:
                found.add(((a, times),))
            found.update(((a, times), (b, rest // b)) for b in range(1, min(a, rest + 1)) if rest % b == 0)
        found.update(((a, 1), (b, 1), (classes - a - b, 1)) for b in range(1, a) if 0 < classes - a - b < b)
    table = np.zeros((classes, len(found)))
    for column, parts in enumerate(sorted(found)):
        for length, times in parts:
            table[length - 1, column] = times
    return table


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """The x >= 0 with the least ``|a x - b|``, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    close = 1e-9 * (1 + np.abs(b).max(initial=0)) * np.abs(a).max()
    for _ in range(rounds):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if used.all() or gain.max() <= close:
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (best <= close * 1e-3)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - best[low], 1e-300))
            x += min(step, 1.0) * (best - x)
            used &= x > close * 1e-3
            x[~used] = 0
        x = best
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces per class, number of sequences) that use up the histogram exactly.

    ``histogram[c - 1]`` counts the pieces of class ``c``; a window holds
    ``len(histogram)`` units. The number of patterns depends on the number of
    classes only.
    """
    classes, left = len(histogram), histogram.astype(np.int64).copy()
    table = combinations(classes)
    patterns = []
    repeats = np.floor(nonnegative_least_squares(table, left.astype(float)) + 1e-6).astype(np.int64)
    for column in np.flatnonzero(repeats):
        parts = table[:, column].astype(np.int64)
        times = min(int(repeats[column]), int(np.min(left[parts > 0] // parts[parts > 0])))
        if times:
            left -= parts * times
            patterns.append(({int(c) + 1: int(parts[c]) for c in np.flatnonzero(parts)}, times))
    while left.any():
        room, parts = classes, np.zeros_like(left)
        for c in range(classes, 0, -1):
            parts[c - 1] = min(left[c - 1], room // c)
            room -= c * parts[c - 1]
        times = int(np.min(left[parts > 0] // parts[parts > 0]))
        left -= parts * times
        patterns.append(({int(c) + 1: int(parts[c]) for c in np.flatnonzero(parts)}, times))
    return patterns


def cut_documents(docs: DataFrame, tokenizer: str, window: int, end_id: int, keep_ids: bool) -> DataFrame:
    """One row per piece: the documents' full windows and rests, with the ids' checksum and, if asked, the ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordTokenizer.load(tokenizer)
        for batch in text_slices(batches):
            ids, sizes = coder.encode(batch.column("text"))
            rows, at = [], 0
            keys = zip(batch.column("row_id").to_pylist(), batch.column("doc_id").to_pylist(), sizes.tolist(), strict=True)
            for row, doc, size in keys:
                own = np.append(ids[at:at + size], np.uint32(end_id)).astype("<u4").tobytes()
                at += size
                for start in range(0, size + 1, window):
                    piece = own[4 * start:4 * (start + window)]
                    rows.append((row, doc, start, len(piece) // 4, zlib.crc32(piece), size + 1, piece if keep_ids else None))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), [pa.int64()] * 6 + [pa.binary()], strict=True)]
            names = ["row_id", "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
            yield pa.RecordBatch.from_arrays(columns[:7 if keep_ids else 6], names[:7 if keep_ids else 6])

    whole = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), "text")
    return whole.mapInArrow(cut, PIECES + (", ids binary" if keep_ids else ""))


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Place every token of every document in a sequence of at most ``window`` tokens.

    Returns a row per piece: ``row_id`` (the document's row), ``doc_id``,
    ``start`` and ``length`` in its document, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` (32-bit little
    endian) if ``keep_ids``. Null and empty texts are the end id alone; a
    repeated row or ``doc_id`` is packed as often as it occurs; an empty table
    gives no rows; other columns are ignored.
    """
    unit = max(1, -(-window // CLASSES))
    classes = window // unit
    pieces = stored(cut_documents(docs, tokenizer, window, end_id, keep_ids), "pieces")
    counts = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    # Per length: pieces to a bundle, full bundles, and for full bundles and the last one their class and first number in it.
    lengths = np.arange(window + 1)
    members = np.maximum(1, window // BUNDLES // np.maximum(lengths, 1))
    full, rest = np.divmod(counts, members)
    kinds = [np.minimum(classes, -(-lengths * each // unit)) for each in (members, rest)]
    histogram, firsts = np.zeros(classes, np.int64), [np.zeros(window + 1, np.int64) for _ in kinds]
    for length in np.flatnonzero(counts):
        for kind, first, bundles in zip(kinds, firsts, (full, rest > 0), strict=True):
            first[length] = histogram[kind[length] - 1]
            histogram[kind[length] - 1] += bundles[length]
    places: dict[int, list[tuple[int, int, int]]] = {}
    filled, sequences = np.zeros(classes + 1, np.int64), 0
    for parts, times in plan_windows(histogram):
        for c, each in parts.items():
            places.setdefault(c, []).append((int(filled[c]), each, sequences))
            filled[c] += each * times
        sequences += times

    @F.pandas_udf("long")
    def sequence(length: pd.Series, number: pd.Series) -> pd.Series:
        length, number = length.to_numpy(), number.to_numpy() // members[length]
        last = number == full[length]
        kind = np.where(last, kinds[1][length], kinds[0][length])
        number = np.where(last, firsts[1][length], firsts[0][length] + number)
        out = np.zeros(len(kind), np.int64)
        for c in np.unique(kind):
            of, (first, each, base) = kind == c, np.array(places[c]).T
            n = number[of]
            at = np.searchsorted(first, n, side="right") - 1
            out[of] = base[at] + (n - first[at]) // each[at]
        return pd.Series(out)

    numbered = number_rows(pieces, ["length"], ["row_id", "start"], "_number")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return (numbered.withColumn("sequence_id", sequence("length", "_number"))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("_number"))


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id``, ``n_tokens`` and ``ids``, from pieces packed with their ids."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens: one row per piece with its place."""
    packed = pack(read_table(spark, data_dir, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
