"""Token files as wavelet matrices: compact bit planes with access, counting and lookup.

A file is a Parquet part whose rows are segments of a few million ids, or one longer document.
A segment holds whole documents in ascending order of their id. Its bit planes store one bit of every id each, from the highest
down; below each plane the ids are parted by that bit, zeros first. Counts of
ones per block of 512 bits allow rank and select without reading a plane whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relnorm.llm.support import read_table, stored, text_slices
from relnorm.llm.tokens import WordTokenizer, default_tokenizer

END_ID = 1
BLOCK = 512
SEGMENT = ("part int, segment int, first long, n_ids long, n_planes int, planes binary, ones binary, zeros array<long>, "
           "doc_ids array<long>, doc_sizes array<long>")


class WaveletMatrix:
    """Ids in bit planes. ``planes`` has a row of packed bits per plane, ``ones`` the ones before each block."""

    def __init__(self, size: int, planes: np.ndarray, ones: np.ndarray, zeros: np.ndarray) -> None:
        self.size, self.planes, self.ones, self.zeros = size, planes, ones, zeros

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """The matrix of non-negative ids under 2^32."""
        depth = max(1, int(ids.max(initial=0)).bit_length())
        values = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        width = -(-len(ids) // BLOCK) * BLOCK // 8
        planes, zeros = np.zeros((depth, width), np.uint8), np.zeros(depth, np.int64)
        for level in range(depth):
            bits = (values >> (depth - 1 - level)) & 1 == 1
            packed = np.packbits(bits)
            planes[level, :len(packed)] = packed
            low = values[~bits]
            zeros[level] = len(low)
            values = np.concatenate([low, values[bits]])
        counts = np.bitwise_count(planes).reshape(depth, -1, BLOCK // 8).sum(axis=2, dtype=np.int64)
        return cls(len(ids), planes, np.cumsum(counts, axis=1) - counts, zeros)

    def bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.size).view(bool)

    def ids(self) -> np.ndarray:
        """All ids in order, put together from the lowest plane up."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            bits, above = self.bits(level), np.empty_like(values)
            above[~bits] = values[:self.zeros[level]]
            above[bits] = values[self.zeros[level]:] | values.dtype.type(1 << (len(self.planes) - 1 - level))
            values = above
        return values

    def _ones(self, level: int, at: int) -> int:
        """How many ones stand before ``at``."""
        block, rest = divmod(at, BLOCK)
        if block == self.ones.shape[1]:
            return self.size - int(self.zeros[level])
        own = np.unpackbits(self.planes[level, block * BLOCK // 8:(block + 1) * BLOCK // 8], count=rest)
        return int(self.ones[level, block]) + int(own.sum())

    def access(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for level in range(len(self.planes)):
            bit = self.planes[level, at // 8] >> (7 - at % 8) & 1
            value = value * 2 + int(bit)
            ones = self._ones(level, at)
            at = int(self.zeros[level]) + ones if bit else at - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            low, high = self._ones(level, start), self._ones(level, end)
            one = token >> (len(self.planes) - 1 - level) & 1
            start, end = (int(self.zeros[level]) + low, int(self.zeros[level]) + high) if one else (start - low, end - high)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before ``end``."""
        if token >> len(self.planes):
            return 0
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def _select(self, level: int, bit: int, number: int) -> int:
        """The place of the ``number``-th (from 0) bit of this kind."""
        before = self.ones[level] if bit else np.arange(self.ones.shape[1]) * BLOCK - self.ones[level]
        block = int(np.searchsorted(before, number, side="right")) - 1
        own = np.unpackbits(self.planes[level, block * BLOCK // 8:(block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(own == bit)[number - int(before[block])])

    def locate(self, token: int, number: int) -> int:
        """The place of a token's ``number``-th occurrence, from 0."""
        if not 0 <= number < self.count(token):
            raise IndexError(f"token {token} has no occurrence {number}")
        at = self._range(token, self.size)[0] + number
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, one, at - int(self.zeros[level]) * one)
        return at


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write all documents' ids as wavelet matrices, a file per range of ids, and return the written table.

    ``part`` numbers the ranges in order, ``segment`` the rows of a part, and
    ``first`` counts the ids before a segment in its part. A null text is empty
    and leaves its end id; rows with equal ``doc_id`` follow each other; a null
    ``doc_id`` comes first; an empty table writes no segment.
    """
    big, many = pa.int64(), pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("first", big), ("n_ids", big), ("n_planes", pa.int32()),
                        ("planes", pa.binary()), ("ones", pa.binary()), ("zeros", many), ("doc_ids", many), ("doc_sizes", many)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, first = WordTokenizer.load(tokenizer), 0
        for number, batch in enumerate(text_slices(batches)):
            ids, sizes = coder.encode(batch.column("text"))
            matrix = WaveletMatrix.build(np.insert(ids, np.cumsum(sizes), end_id))
            yield pa.RecordBatch.from_pylist([{
                "part": batch.column("part")[0].as_py(), "segment": number, "first": first, "n_ids": matrix.size,
                "n_planes": len(matrix.planes), "planes": matrix.planes.tobytes(), "ones": matrix.ones.astype("<u4").tobytes(),
                "zeros": matrix.zeros.tolist(), "doc_ids": batch.column("doc_id").to_pylist(), "doc_sizes": (sizes + 1).tolist(),
            }], schema=schema)
            first += matrix.size

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id()))
    return stored(ordered.mapInArrow(encode, SEGMENT), "tokens")


def read_matrix(row: dict) -> WaveletMatrix:
    """The wavelet matrix of one segment row."""
    shape = (row["n_planes"], -1)
    return WaveletMatrix(row["n_ids"], np.frombuffer(row["planes"], np.uint8).reshape(shape),
                         np.frombuffer(row["ones"], "<u4").reshape(shape), np.array(row["zeros"]))


def read_documents(files: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Each document's ids read back from token files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it. With ``keep_ids`` the
    ids follow as 32-bit little-endian integers.
    """
    kinds = {"part": "int", "doc_id": "long", "first": "long", "n_tokens": "long", "ids_crc32": "long"} | ({"ids": "binary"} if keep_ids else {})
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, at, rows = read_matrix(row).ids().astype("<u4"), 0, []
                for doc, n in zip(row["doc_ids"], row["doc_sizes"], strict=True):
                    own = ids[at:at + n].tobytes()
                    rows.append((row["part"], doc, row["first"] + at, n, zlib.crc32(own), own)[:len(kinds)])
                    at += n
                columns = [pa.array(x, types[kind]) for x, kind in zip(zip(*rows, strict=True), kinds.values(), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=list(kinds))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    read = files.mapInArrow(decode, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    return read.join(starts, "part").withColumn("start", F.col("first") + F.col("_start")).select(
        "doc_id", "start", *list(kinds)[3:])


def write_and_read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as wavelet files and return what the files say of each document."""
    return read_documents(write_token_files(read_table(spark, data_dir, "documents"), default_tokenizer()))
