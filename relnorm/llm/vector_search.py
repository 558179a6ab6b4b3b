"""Exact nearest-neighbour search with a vector-approximation file.

The approximation holds one byte per component: the cell it falls in. Cells
bound a query's score from below and above. A first pass reads only cells and
finds for each query the kth highest lower bound over all vectors. Then the exact
vectors are read, and scored, only of those whose upper bound reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relnorm.llm.support import read_table, stored

CELLS = 256
BLOCK = 2048
VECTOR_GROUPS = 16
QUERIES_AT_ONCE = 4096
LARGEST = 2.0**61
BLOCKS = "size int, part int, rows binary, ids binary, least binary, width binary, cells binary"


def whole_vectors(vectors: DataFrame, vec_id: str, vector: str, is_query: Column, scale: int) -> DataFrame:
    """Usable vectors as whole numbers ``floor(scale * x)``: a number per row, id, whether it is a query, and vector."""
    own = vectors.select(F.col(vec_id).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.col(vector).cast("array<double>").alias("vector"))
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("long"))
    return own.where("id is not null").where(usable).select(F.monotonically_increasing_id().alias("row"), "id", "asks", whole.alias("vector"))


def blocks_of(vectors: DataFrame, cells: int | None) -> DataFrame:
    """Up to ``BLOCK`` vectors of one length and ``part`` a row: as one of ``cells`` cells per component, or exact if it is None."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, BLOCK) for b in batches for start in range(0, b.num_rows, BLOCK)):
            keys = np.stack([pc.list_value_length(batch.column("vector")).to_numpy(), batch.column("part").to_numpy()], axis=1)
            for size, part in np.unique(keys, axis=0).tolist():
                own = batch.filter(pa.array((keys == (size, part)).all(axis=1)))
                values = pc.list_flatten(own.column("vector")).to_numpy().reshape(-1, size)
                least, width = np.zeros(size, np.int64), np.ones(size, np.int64)
                if cells:
                    least = values.min(axis=0)
                    width = (values.max(axis=0) - least) // cells + 1
                    values = ((values - least) // width).astype(np.uint8)
                columns = [own.column("row").to_numpy(), own.column("id").to_numpy(), least, width, values]
                yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([part], pa.int32()), *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                                                 names=["size", "part", "rows", "ids", "least", "width", "cells"])

    return vectors.select("row", "id", "vector", "part").mapInArrow(build, BLOCKS)


class OpenVectors:
    """The vectors that may still be among the ``k`` best of some queries, as blocks of cells pass by."""

    def __init__(self, k: int):
        self.k, self.queries, self.ids, self.rows = k, [], [], []
        self.sure: np.ndarray | None = None
        self.open = np.zeros((4, 0), np.int64)

    def ask(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.rows, self.ids, self.queries = [*self.rows, rows], [*self.ids, ids], [*self.queries, vectors]

    def meet(self, rows: np.ndarray, ids: np.ndarray, least: np.ndarray, width: np.ndarray, cells: np.ndarray) -> None:
        if not len(self.queries):
            return
        if self.sure is None:
            self.rows, self.ids, self.queries = map(np.concatenate, (self.rows, self.ids, self.queries))
            self.sure = np.full((len(self.ids), self.k), np.iinfo(np.int64).min)
        corners = least + cells * width
        small = float(np.abs(self.queries).max()) * float(np.abs(corners).max() + width.max()) * len(least) < 2.0**53
        kind = np.float64 if small else np.int64
        queries = self.queries.astype(kind)
        low = (queries @ corners.T.astype(kind)).astype(np.int64)
        spread = (width - 1).astype(kind)
        above = (np.maximum(queries, 0) @ spread).astype(np.int64)[:, None]
        below = (np.minimum(queries, 0) @ spread).astype(np.int64)[:, None]
        high, low = low + above, low + below
        other = self.ids[:, None] != ids[None, :]
        best = np.concatenate([self.sure, np.where(other, low, np.iinfo(np.int64).min)], axis=1)
        self.sure = np.partition(best, -self.k, axis=1)[:, -self.k:]
        query, vector = np.nonzero((high >= self.sure.min(axis=1)[:, None]) & other)
        self.open = np.concatenate([self.open, [query, rows[vector], low[query, vector], high[query, vector]]], axis=1)
        self.open = self.open[:, self.open[3] >= self.sure.min(axis=1)[self.open[0]]]

    def found(self) -> pa.RecordBatch:
        query, vector, low, high = self.open
        asked = self.rows[query] if len(query) else query
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (asked, vector, low, high)], names=["query", "row", "low", "high"])


def open_vectors(queries: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """Pairs of query and vector rows that the cells leave open, with their lower and upper bound.

    Each task holds the queries of one part and streams one group of cells past them.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, OpenVectors(k)
        for row in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            size, part, rows, ids, least, width, values, group, exact = (c[0].as_py() for c in row.columns)
            if key != (size, part, group):
                yield state.found()
                key, state = (size, part, group), OpenVectors(k)
            numbers = [np.frombuffer(x, np.int64) for x in (rows, ids, least, width)]
            if exact:
                state.ask(*numbers[:2], np.frombuffer(values, np.int64).reshape(-1, size))
            else:
                state.meet(*numbers, np.frombuffer(values, np.uint8).reshape(-1, size))
        yield state.found()

    both = queries.withColumn("exact", F.lit(True)).unionByName(cells.withColumn("exact", F.lit(False)))
    dealt = both.repartition("size", "part", "group").sortWithinPartitions("size", "part", "group", F.desc("exact"))
    return dealt.select("size", "part", "rows", "ids", "least", "width", "cells", "group", "exact").mapInArrow(search, "query long, row long, low long, high long")


def top_k(vectors: DataFrame, vec_id: str, vector: str, is_query: Column, k: int, scale: int = 64) -> DataFrame:
    """Each query's ``k`` highest integer inner products: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Components become ``floor(scale * x)``. Ties go to the smaller id, and a
    query does not find rows with its own id. Null and empty vectors and those
    with null or non-finite components take no part; only vectors of equal
    length are compared. Repeated rows are found, and ask, as often as they
    occur. Of equal vectors only those with the ``k + 1`` smallest ids can be
    found, so the others are left out before the search.
    """
    whole = stored(whole_vectors(vectors, vec_id, vector, is_query, scale), "vectors")
    among_equals = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    searched = stored(whole.withColumn("place", among_equals).where(F.col("place") <= k + 1).select("row", "id", "vector"), "searched")
    asked = whole.where("asks")
    parts = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    queries = blocks_of(asked.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")), None)
    cells = stored(blocks_of(searched.withColumn("part", F.lit(0)), CELLS), "cells")
    still_open = stored(open_vectors(
        queries.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(VECTOR_GROUPS - 1)))),
        cells.withColumn("group", F.pmod(F.xxhash64("rows"), F.lit(VECTOR_GROUPS)).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), k), "open")
    by_query = Window.partitionBy("query")
    place = F.row_number().over(by_query.orderBy(F.desc("low"), "row"))
    bound = F.min(F.when(F.col("place") <= k, F.col("low"))).over(by_query)
    reached = still_open.withColumn("place", place).withColumn("bound", bound).where("high >= bound").select("query", "row")
    exact = reached.join(searched.select("row", F.col("id").alias("vec_id"), "vector"), "row").join(
        asked.select(F.col("row").alias("query"), F.col("id").alias("query_id"), F.col("vector").alias("wanted")), "query")
    products = F.zip_with("vector", "wanted", lambda a, b: a * b)
    scored = exact.select("query", "query_id", "vec_id", F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x).alias("score"))
    rank = F.row_number().over(by_query.orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most similar embeddings for every twentieth embedding, among all."""
    return top_k(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, 20)
