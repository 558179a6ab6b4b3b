"""Operators on token ids, shards and vectors, against the tokenizer library and plain searches."""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from relnorm.llm import packing, sharding, vector_search, wavelet
from relnorm.llm.support import number_rows
from relnorm.llm.tokens import WordTokenizer, default_tokenizer

TEXTS = [None, "", "  \n", "One, two... don't!", "Áb Été ΣΣ 你好 12,3.", "a\x1cb c", "<|endoftext|>x", "word " * 9000, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(100 + i, "some words " * (i % 37), "y", 2) for i in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string, row_id long")


@pytest.fixture(scope="module")
def expected(docs):
    library = WordTokenizer(default_tokenizer()).library
    return {r["doc_id"]: library.encode(r["text"] or "", add_special_tokens=False).ids for r in docs.collect()}


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_words_encode_like_whole_texts(spark, data_root):
    coder = WordTokenizer(default_tokenizer())
    texts = [r["text"] or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()] + [t or "" for t in TEXTS]
    ids, sizes = coder.encode(pa.array(texts))
    whole = [x.ids for x in coder.library.encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == [len(x) for x in whole] and ids.tolist() == sum(whole, [])


def test_every_letter_encodes_like_the_library():
    coder = WordTokenizer(default_tokenizer())
    letters = [chr(i) for i in range(sys.maxunicode + 1) if chr(i).isalpha()]
    words = ["İstanbul", "DİYARBAKIR,", *(f"a{x}b{x}{x}" for x in letters)]
    ids, sizes = coder.encode(pa.array(words))
    whole = [x.ids for x in coder.library.encode_batch(words, add_special_tokens=False)]
    assert sizes.tolist() == [len(x) for x in whole] and ids.tolist() == [i for x in whole for i in x]


def test_packing_places_every_token_once(docs, expected):
    pieces = packing.pack(docs, default_tokenizer(), keep_ids=True)
    rows = pieces.orderBy("doc_id", "start").collect()
    texts = {}
    for r in rows:
        assert r["start"] == len(texts.setdefault(r["doc_id"], b"")) // 4 and r["ids_crc32"] == zlib.crc32(r["ids"])
        texts[r["doc_id"]] += bytes(r["ids"])
    assert texts == {d: as_bytes([*ids, packing.END_ID]) for d, ids in expected.items()}
    sequences = packing.sequences(pieces).collect()
    assert all(len(s["ids"]) == 4 * s["n_tokens"] <= 4 * packing.WINDOW for s in sequences)
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert len(filled) <= 1.05 * sum(filled.values()) / packing.WINDOW + 2
    assert packing.pack(docs.limit(0), default_tokenizer()).count() == 0


@pytest.mark.parametrize("window", [4096, 1001, 64])
def test_short_documents_and_odd_windows_are_packed_tightly(spark, window):
    docs = spark.range(2560).selectExpr("id AS doc_id", "if(id % 50 = 0, repeat('same ', 1200), 'same') AS text")
    sizes = [r[1] for r in packing.pack(docs, default_tokenizer(), window=window).groupBy("sequence_id").agg(F.sum("length")).collect()]
    assert max(sizes) <= window and len(sizes) <= 1.07 * sum(sizes) / window + 2


def test_plans_use_up_the_histogram():
    random = np.random.default_rng(3)
    for _ in range(5):
        histogram = random.integers(0, 500, 32)
        used = np.zeros(32, int)
        for parts, times in packing.plan_windows(histogram):
            assert times > 0 and sum(c * n for c, n in parts.items()) <= 32
            for c, n in parts.items():
                used[c - 1] += n * times
        assert (used == histogram).all()


def test_least_squares_has_no_better_neighbour():
    random = np.random.default_rng(4)
    a, b = random.random((8, 30)), random.random(8)
    x = packing.nonnegative_least_squares(a, b)
    gradient = a.T @ (a @ x - b)
    assert (x >= 0).all() and (gradient > -1e-6).all() and abs(gradient[x > 0]).max() < 1e-6


def test_token_files_read_back(docs, expected):
    files = wavelet.write_token_files(docs, default_tokenizer())
    at = 0
    for r in wavelet.read_documents(files, keep_ids=True).orderBy("doc_id").collect():
        ids = [*expected[r["doc_id"]], wavelet.END_ID]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(as_bytes(ids))) and r["ids"] == as_bytes(ids)
        at += len(ids)
    assert wavelet.read_documents(wavelet.write_token_files(docs.limit(0), default_tokenizer())).count() == 0


@pytest.mark.parametrize("most", [1, 2, 300, 70_000])
def test_wavelet_access_count_and_locate(most):
    ids = np.random.default_rng(most).integers(0, most, 3000)
    matrix = wavelet.WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all()
    for at in range(0, 3000, 53):
        token, number = int(ids[at]), int((ids[:at] == ids[at]).sum())
        assert matrix.access(at) == token and matrix.count(token, at) == number and matrix.locate(token, number) == at
    assert matrix.count(most + 5) == 0


def test_a_new_shard_only_takes_rows(docs):
    rows = sharding.assign_shards(docs, "doc_id", 8).collect()
    later = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, "doc_id", 9).collect()}
    assert all(r["grown_shard"] == later[r["doc_id"]] in (r["shard"], 8) for r in rows)
    for shard in range(8):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own))) and len(own) > 15
    assert sharding.assign_shards(docs.limit(0), "doc_id", 8).count() == 0


def test_top_k_matches_a_full_search(spark):
    random = np.random.default_rng(6)
    rows = [(i, random.normal(0, 0.2, 12).round(1).tolist()) for i in range(900)]
    odd = [(1000, None), (1001, []), (1020, [1.0] * 11 + [float("nan")]), (1040, [None] * 12), (1060, [0.5] * 5), (1080, [float("inf")] * 12)]
    table = spark.createDataFrame(rows + odd, "id long, v array<double>")
    got = vector_search.top_k(table, "id", "v", F.col("id") % 20 == 0, 7).collect()
    whole = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    want = set()
    for i in range(0, 900, 20):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(900), -scores)) if j != i][:7]
        want |= {(i, rank + 1, int(j), int(scores[j])) for rank, j in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def plain_jump(key, shards):
    """The published algorithm, one key at a time."""
    at, ahead = -1, 0
    while ahead < shards:
        at = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((at + 1) * (2.0**31 / ((key >> 33) + 1)))
    return at


def test_shards_match_plain_jumps(spark):
    """Most rows have one key, a column has the name of a result, and others have names that the code might use."""
    table = spark.range(3000).selectExpr("if(id % 3 = 0, id, 7) AS key", "id AS _start", "id AS row", "'old' AS slot")
    rows = sharding.assign_shards(table.withColumn("_block", F.lit(1)), "key", 8).withColumn("hash", F.xxhash64("key")).collect()
    assert sorted(r["_start"] for r in rows) == list(range(3000)) and all(r["row"] == r["_start"] for r in rows)
    assert all((r["shard"], r["grown_shard"]) == tuple(plain_jump(r["hash"] % 2**64, n) for n in (8, 9)) for r in rows)
    for shard in {r["shard"] for r in rows}:
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))


def test_sharded_documents_have_their_size_and_checksum(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in sharding.shard_documents(spark, str(tmp_path)).collect()}
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    assert got == {d: (len(t) + 1, zlib.crc32(t)) for d, t in texts.items()}


def test_blocks_number_a_hot_group_without_gaps(spark):
    table = spark.range(2000).selectExpr("if(id % 4 = 0, id % 3, null) AS part", "id")
    rows = number_rows(table, ["part"], ["id"], "n", block_rows=100).collect()
    for part in (None, 0, 1, 2):
        own = sorted(r["n"] for r in rows if r["part"] == part)
        assert own == list(range(len(own))) and own


@pytest.mark.parametrize("spread", [0.2, 60])
def test_top_k_with_wide_cells_and_many_copies(spark, monkeypatch, spread):
    """Components of a wide range share cells, a third of the rows are copies of one vector, and queries fill several parts."""
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 10)
    random = np.random.default_rng(8)
    rows = [(i, [0.5] * 6 if i % 3 == 0 else random.normal(0, spread, 6).tolist()) for i in range(600)]
    got = vector_search.top_k(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", F.col("id") % 20 == 0, 5).collect()
    whole = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    want = set()
    for i in range(0, 600, 20):
        scores = whole @ whole[i]
        want |= {(i, rank + 1, int(j), int(scores[j])) for rank, j in enumerate([j for j in np.lexsort((np.arange(600), -scores)) if j != i][:5])}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_top_k_of_an_empty_table(spark):
    assert vector_search.top_k(spark.createDataFrame([], "id long, v array<double>"), "id", "v", F.col("id") == 0, 5).count() == 0


def test_blocks_of_cells_leave_the_best_open():
    """Blocks that pass one by one leave open every vector among the best, and few others."""
    random = np.random.default_rng(5)
    vectors, queries = random.integers(-500, 500, (900, 8)), random.integers(-500, 500, (7, 8))
    state = vector_search.OpenVectors(4)
    for part in (slice(0, 3), slice(3, 7)):
        state.ask(np.arange(7)[part], np.arange(7)[part] + 5000, queries[part])
    for at in range(0, 900, 100):
        own = vectors[at:at + 100]
        least, width = own.min(axis=0), (own.max(axis=0) - own.min(axis=0)) // 256 + 1
        state.meet(np.arange(at, at + 100), np.arange(at, at + 100), least, width, ((own - least) // width).astype(np.uint8))
    open_ = list(zip(*state.found().to_pydict().values(), strict=True))
    scores = queries @ vectors.T
    assert all(low <= scores[q, v] <= high for q, v, low, high in open_) and len(open_) < 7 * 12
    assert {(q, int(v)) for q in range(7) for v in np.argsort(-scores[q])[:4]} <= {(q, v) for q, v, *_ in open_}
