"""Align two tokenizers over a corpus and count which of their tokens go together.

Two tokens are linked where their bytes overlap. How often each pair of ids is
linked is counted externally: every slice of documents becomes runs of
pair-document records, sorted by the second tokenizer's id, compressed with
zstd and partitioned by that id. Merging the runs through a heap counts each
pair; as all pairs of one second id come together, its best partner is known
at once. The runs are then read again beside these counts, which streams each
record's contribution back to its document.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.support import read_table, stored, text_slices
from relnorm.llm.tokens import ragged

PARTS = 16
FAN_IN, BLOCK = 32, 1 << 16
GROUP_BYTES, SLICE_BYTES = 16 << 20, 2 << 20
CACHED_CHUNKS, LEARNED_AT_ONCE = 300_000, 5_000
CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+\Z")
OTHER_SPACE = re.compile(r"[^\S \n]")
_LOADED: dict[tuple[str, str], Tokenizers] = {}


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, the rest for 256 and up, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizers:
    """A byte-level BPE and a sentencepiece BPE, which both split words from the white space after them.

    So a text's chunks of white space and a word are encoded each by itself,
    and each distinct chunk once. Texts with other white space than spaces and
    line feeds are one chunk.
    """

    def __init__(self, first: str, second: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.encode_special_tokens = True
        letters, vocabulary = byte_letters(), self.first.get_vocab()
        own = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if all(c in letters for c in token)}
        self.first_bytes = [own.get(i, b"") for i in range(max(vocabulary.values()) + 1)]
        pieces = ((i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size()))
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.sizes = [np.array([len(b) for b in table]) for table in (self.first_bytes, self.second_bytes)]
        self.names = [f"{i}{end}".encode() for table, ends in ((self.first_bytes, ",|"), (self.second_bytes, ",;")) for i in range(len(table)) for end in ends]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    @classmethod
    def load(cls, first: str, second: str) -> Tokenizers:
        """One pair of tokenizers per Python worker, with what it has learned from earlier tasks."""
        if (first, second) not in _LOADED:
            _LOADED[first, second] = cls(first, second)
        return _LOADED[first, second]

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks; those whose tokens do not give their bytes back become None."""
        # The second library puts a space before each text: here the chunk's own, or one to leave out.
        after_space = [c[0] == " " for c in chunks]
        seconds = self.second.encode([c[s:] for c, s in zip(chunks, after_space, strict=True)], num_threads=1)
        space = [self.second.piece_to_id("▁")]
        for chunk, a, b, spaced in zip(chunks, self.first.encode_batch_fast(chunks, add_special_tokens=False), seconds, after_space, strict=True):
            a, b, raw = a.ids, space if chunk == " " else b if spaced else b[1:], chunk.encode()
            right = b"".join([self.first_bytes[i] for i in a]) == raw == b"".join([self.second_bytes[i] for i in b])
            self.known[chunk] = (array("I", a).tobytes(), array("I", b).tobytes()) if right else None

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer, all texts' ids one after the other and how many each text has: none if either loses bytes."""
        codes: dict[str, int] = {}
        places = [[codes.setdefault(c, len(codes)) for c in ([" " + t] if OTHER_SPACE.search(t) else CHUNK.findall(" " + t) if t else [])] for t in texts]
        if len(self.known) > CACHED_CHUNKS:
            self.known = {}
        new = [c for c in codes if c not in self.known]
        for i in range(0, len(new), LEARNED_AT_ONCE):
            self._learn(new[i:i + LEARNED_AT_ONCE])
        coded = [self.known[c] for c in codes]
        lost = {i for i, c in enumerate(coded) if c is None}
        if lost:
            places = [[] if lost.intersection(p) else p for p in places]
        chunks = np.fromiter((c for p in places for c in p), np.int64)
        ends = np.cumsum([len(p) for p in places])
        out = []
        for side in range(2):
            own = [c[side] if c else b"" for c in coded]
            sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
            total = np.concatenate([[0], np.cumsum(sizes[chunks])])
            ids = np.frombuffer(b"".join(own), "<u4")[ragged((np.cumsum(sizes) - sizes)[chunks], sizes[chunks])]
            out.append((ids.astype(np.int64), np.diff(total[ends], prepend=0)))
        return out


def links(ends: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of tokens that overlap, as places in both lists, and after which of them both tokenizers end a token.

    ``ends`` holds the byte at which each token of either tokenizer ends.
    """
    flags = np.zeros(ends[0][-1] + 1 if len(ends[0]) else 0, np.uint8)
    flags[ends[0]] = 1
    flags[ends[1]] |= 2
    kinds = flags[np.flatnonzero(flags)]
    first, second = kinds & 1, kinds >> 1
    return np.cumsum(first, dtype=np.int64) - first, np.cumsum(second, dtype=np.int64) - second, kinds == 3


def group_names(coder: Tokenizers, ids: list[np.ndarray], linked: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """All tokens, group by group and the first tokenizer's first, as places in ``coder.names``."""
    first, second, common = linked
    a_end, b_end = first[common], second[common]
    last_a, last_b = np.zeros(len(ids[0]), np.int64), np.zeros(len(ids[1]), np.int64)
    last_a[a_end], last_b[b_end] = 1, 1
    of_a, of_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    stream = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    stream[np.arange(len(ids[0])) + np.append(0, b_end + 1)[of_a]] = 2 * ids[0] + last_a
    stream[np.arange(len(ids[1])) + (a_end + 1)[of_b]] = 2 * (ids[1] + len(coder.first_bytes)) + last_b
    return stream


def packed(**columns: np.ndarray | pa.Array) -> bytes:
    """Columns as one run, compressed with zstd."""
    batch = pa.RecordBatch.from_pydict({name: pa.array(c) if isinstance(c, np.ndarray) else c for name, c in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(run: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(run).read_next_batch()


def narrow(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def pair_runs(a: np.ndarray, b: np.ndarray, doc: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Per part, the run of a slice's links: each id pair, by second id first, with its documents and how often each has it."""
    keys, times = np.unique((b % PARTS << 56) | (b // PARTS << 40) | (a << 20) | doc, return_counts=True)
    stops = np.searchsorted(keys, np.arange(PARTS + 1) << 56).tolist()
    for part, (start, end) in enumerate(pairwise(stops)):
        pairs, first = np.unique(keys[start:end] >> 20 & (1 << 36) - 1, return_index=True)
        pairs = ((pairs >> 20) * PARTS + part) << 20 | pairs & (1 << 20) - 1
        if len(pairs):
            offsets = pa.array(np.append(first, end - start), pa.int32())
            docs, count = narrow(keys[start:end] & (1 << 20) - 1), narrow(times[start:end])
            yield part, packed(pair=pairs, docs=pa.ListArray.from_arrays(offsets, pa.array(docs)), times=pa.ListArray.from_arrays(offsets, pa.array(count)))


ALIGNED = "row_id long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, part int, run binary"


def aligned(docs: DataFrame, first: str, second: str) -> DataFrame:
    """A row per document with its own counts, and a row per slice of documents and part with a run (``part`` is null for documents)."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in ALIGNED.split(", ")]
        kinds = [pa.int64()] * 6 + [pa.string(), pa.int32(), pa.binary()]
        coder = Tokenizers.load(first, second)
        for batch in text_slices(batches, size=SLICE_BYTES):
            (a, n_a), (b, n_b) = coder.encode(batch.column("text").to_pylist())
            linked = links([np.cumsum(size[ids]) for size, ids in zip(coder.sizes, (a, b), strict=True)])
            doc = np.repeat(np.arange(batch.num_rows), n_a)[linked[0]]
            stream, stops = group_names(coder, [a, b], linked), np.cumsum(n_a + n_b)
            hashes = [sha256(b"".join([coder.names[i] for i in stream[stop - n:stop].tolist()])[:-1]).hexdigest() if n else ""
                      for stop, n in zip(stops, n_a + n_b, strict=True)]
            counts = [n_a, n_b, np.bincount(doc[linked[2]], minlength=batch.num_rows), np.bincount(doc, minlength=batch.num_rows)]
            none = pa.nulls(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), batch.column("doc_id"), *map(pa.array, counts), pa.array(hashes),
                                              none.cast(pa.int32()), none.cast(pa.binary())], names=names)
            row = batch.column("row_id")[0].as_py()
            for part, run in pair_runs(a[linked[0]], b[linked[1]], doc):
                values = [row, *[None] * 6, part, run]
                yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds, strict=True)], names=names)

    return docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted runs of pairs and counts as one, with each pair once.

    A heap gives the ends of the runs' blocks in order; up to each end, no run
    has more than a block to add.
    """
    starts, keys, sums = [0] * len(runs), [], []
    for end in heapq.merge(*(np.append(pairs[BLOCK - 1::BLOCK], pairs[-1:]).tolist() for pairs, _ in runs)):
        stops = [int(np.searchsorted(pairs, end, side="right")) for pairs, _ in runs]
        block = np.concatenate([pairs[i:j] for (pairs, _), i, j in zip(runs, starts, stops, strict=True)])
        if len(block):
            order = np.argsort(block, kind="stable")
            block, counts = block[order], np.concatenate([c[i:j] for (_, c), i, j in zip(runs, starts, stops, strict=True)])[order]
            new = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
            keys.append(block[new])
            sums.append(np.add.reduceat(counts, new))
        starts = stops
    return np.concatenate(keys), np.concatenate(sums)


def pair_counts(runs: DataFrame) -> DataFrame:
    """Per part, one run with every id pair's links in the whole corpus and whether no pair of its second id has more."""

    def count(final: bool):
        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
            for batch in batches:
                for part, run in zip(batch.column("part").to_pylist(), batch.column("run"), strict=True):
                    own = unpacked(run.as_buffer())
                    times = own.column("times")
                    if pa.types.is_list(times.type):
                        counts = np.add.reduceat(times.values.to_numpy().astype(np.int64), times.offsets.to_numpy()[:-1])
                    else:
                        counts = times.to_numpy().astype(np.int64)
                    held = waiting.setdefault(part, [])
                    held.append((own.column("pair").to_numpy(), counts))
                    if len(held) == FAN_IN:
                        waiting[part] = [merged(held)]
            for part, held in waiting.items():
                pairs, counts = merged(held)
                columns = {"pair": pairs, "times": narrow(counts)}
                if final:
                    new = np.flatnonzero(np.append(True, pairs[1:] >> 20 != pairs[:-1] >> 20))
                    most = np.repeat(np.maximum.reduceat(counts, new), np.diff(np.append(new, len(pairs))))
                    columns["best"] = counts == most
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed(**columns)], pa.binary())], names=["part", "run"])

        return merge

    kind = "part int, run binary"
    return runs.select("part", "run").mapInArrow(count(False), kind).repartition("part").mapInArrow(count(True), kind)


def contributions(runs: DataFrame, counted: DataFrame) -> DataFrame:
    """``row_id`` of each document with, per part, its links to a best partner and the sum of its links' counts.

    A part's runs are dealt to groups several times as large as its counts, which lead each group.
    """

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in zip(batch.column("row_id").to_pylist(), batch.column("run"), strict=True):
                own = unpacked(run.as_buffer())
                pairs = own.column("pair").to_numpy()
                if first is None:
                    known, total, best = pairs, own.column("times").to_numpy().astype(np.int64), own.column("best").to_numpy(zero_copy_only=False)
                    continue
                docs, times = own.column("docs"), own.column("times").values.to_numpy().astype(np.int64)
                place = np.repeat(np.searchsorted(known, pairs), np.diff(docs.offsets.to_numpy()))
                docs = docs.values.to_numpy().astype(np.int64)
                sums = np.zeros((2, docs.max() + 1), np.int64)
                np.add.at(sums[0], docs, times * best[place])
                np.add.at(sums[1], docs, times * total[place])
                held = np.flatnonzero(sums[1])
                yield pa.RecordBatch.from_arrays([pa.array(first + held), pa.array(sums[0][held]), pa.array(sums[1][held])], names=["row_id", "n_best", "count_sum"])

    sizes = runs.agg(F.sum(F.length("run"))).first()[0] or 0
    largest = counted.agg(F.max(F.length("run"))).first()[0] or 0
    groups = -(-sizes // (PARTS * max(GROUP_BYTES, 8 * largest))) or 1
    heads = counted.select("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("deal"), F.lit(None).cast("long").alias("row_id"), "run")
    dealt = heads.union(runs.select("part", F.pmod(F.xxhash64("row_id"), F.lit(groups)).cast("int"), "row_id", "run"))
    ordered = dealt.repartition("part", "deal").sortWithinPartitions("part", "deal", F.col("row_id").asc_nulls_first())
    return ordered.select("row_id", "run").mapInArrow(give, "row_id long, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of a byte-level BPE (``first``) and a sentencepiece BPE (``second``) go together in each document.

    Both read the text after one space, special tokens as plain text. ``n_a``
    and ``n_b`` count tokens, ``n_groups`` the stretches between bytes where
    both end a token, ``n_links`` the pairs of tokens that overlap. ``n_best``
    counts the links whose id pair is the most frequent of its second id in
    all documents (ties included), and ``count_sum`` adds up the links'
    counts. ``groups_sha256`` is taken over ``a1,a2|b1;a3|b2,b3``. Null and
    empty texts, and those that either tokenizer does not give back byte by
    byte, have no tokens: zeros and an empty hash. Repeated rows count as often as
    they occur; other columns are ignored, and an empty table gives no rows.
    """
    table = stored(aligned(docs, first, second), "aligned")
    runs = table.where("part IS NOT NULL").select("row_id", "part", "run")
    given = contributions(runs, stored(pair_counts(runs), "pair-counts")).groupBy("row_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    whole = table.where("part IS NULL").drop("part", "run").join(given, "row_id", "left")
    sums = (F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum"))
    return whole.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")


def matching_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Every linked pair of ids, ``a`` and ``b``, with its number of links and whether it is the best for ``b``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.column("run"):
                own = unpacked(run.as_buffer())
                pairs = own.column("pair").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(pairs & (1 << 20) - 1), pa.array(pairs >> 20), own.column("times").cast(pa.int64()), own.column("best")], names=["a", "b", "links", "best"])

    runs = stored(aligned(docs, first, second).where("part IS NOT NULL").select("part", "run"), "runs")
    return pair_counts(runs).select("run").mapInArrow(rows, "a long, b long, links long, best boolean")


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level and the piece vocabulary in the folder that ``TOKENIZER_DIR`` names over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
