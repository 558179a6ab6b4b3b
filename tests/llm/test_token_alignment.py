"""Token alignment against a plain version that encodes whole texts and compares all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from relnorm.llm.token_alignment import align_documents, align_tokenizers, byte_letters, matching_tokens

SCHEMA = "doc_id long, text string, part int, run string"


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plainly_aligned(docs, files):
    """Each document's expected row and all pair counts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second, letters = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), byte_letters()
    first.encode_special_tokens = True
    found, pairs = [], Counter()
    for _, text in docs:
        coded = first.encode(" " + (text or ""), add_special_tokens=False).ids
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in coded]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text or "")]
        if not text or {b"".join(x for _, x in side) for side in (a, b)} != {(" " + text).encode()}:
            found.append(([], [], [], []))
            continue
        spans = []
        for side in (a, b):
            at, own = 0, []
            for i, raw in side:
                own.append((i, at, at := at + len(raw)))
            spans.append(own)
        links, low = [], 0
        for i, start, end in spans[0]:
            while spans[1][low][2] <= start:
                low += 1
            links += [(i, j) for j, s, e in spans[1][low:low + end - start + 1] if s < end and e > start]
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s < cut) for side in spans))
            start = cut
        pairs.update(links)
        found.append((a, b, groups, links))
    most = Counter()
    for (_, j), n in pairs.items():
        most[j] = max(most[j], n)
    rows = [(doc, len(a), len(b), len(groups), len(links), sum(pairs[x] == most[x[1]] for x in links), sum(pairs[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for (doc, _), (a, b, groups, links) in zip(docs, found, strict=True)]
    return rows, {(i, j, n, n == most[j]) for (i, j), n in pairs.items()}


ODD = [None, "", " ", "\n", "  two  spaces \n\n and  lines\n", "tab\tand\r\nreturn;\r\n", "▁ is lost", "<|endoftext|> <s> </s> <unk> <0x0A>", "don't I'LL 12345  x　y",
       "café café \U0001f600\U0001f468‍\U0001f469 漢字かな", "x" * 3000, " lead", "\nlead", "a\n  b\n c", "\x00\x01 \x1c \x85", "word " * 400, "don't"]


def test_odd_texts(spark, files):
    docs = [(i % 14, t) for i, t in enumerate(ODD)]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], SCHEMA)
    rows, pairs = plainly_aligned(docs, files)
    assert sorted(map(tuple, align_tokenizers(table, *files).collect())) == sorted(rows)
    assert {tuple(r) for r in matching_tokens(table, *files).collect()} == pairs
    assert align_tokenizers(table.limit(0), *files).count() == 0


def test_whole_table(spark, data_root, files):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, align_documents(spark, f"{data_root}/sf0.001").collect())) == sorted(plainly_aligned(docs, files)[0])
