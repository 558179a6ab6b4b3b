"""Text operators against plain versions of themselves, on small made-up rows and a small table."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from relnorm.llm.components import connected_components
from relnorm.llm import line_chunks, mixing, near_duplicates, personal_data, quality, repeats
from relnorm.llm.suffix_arrays import repeated_starts, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, _own long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    picks = np.random.default_rng(seed).integers(0, 5000, n)
    return " ".join(f"w{x}" for x in picks)


def table(spark, texts):
    """Rows with the given texts, and extra columns whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, None, "a" if i % 3 else None, 0, "x", 7) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")


ODD = [None, "", " \n\t", "one", "one two three four", "one two three four", prose(1, 6000), "x" * 50_000, "\n" * 500, "aé\U0001f600 b"]


@pytest.mark.parametrize("operator", [
    quality.keep_good, line_chunks.remove_repeated_chunks, near_duplicates.keep_one_of_each, mixing.mix])
def test_filters_keep_columns_and_take_odd_rows(spark, operator):
    docs = table(spark, ODD)
    assert operator(docs).columns == docs.columns
    operator(docs).collect()
    assert operator(docs.limit(0)).count() == 0


def counts(text):
    words = WORD.findall(text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    covered = {j for i, t in enumerate(triples) if often[t] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(spark, odd_docs):
    docs = odd_docs.union(table(spark, [*ODD, "a b c a b c a b", "a a a a"]).selectExpr("doc_id + 1000000", "text"))
    got = {r["doc_id"]: tuple(r[1:]) for r in quality.measure(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {r["doc_id"]: counts(r["text"] or "") for r in docs.collect()}


def test_quality_rules_apply_each_bound(spark):
    docs = table(spark, ["the " + prose(1, 60), prose(2, 60), "the " + prose(3, 10), "the " + prose(4, 60) + " #" * 60])
    assert [r["doc_id"] for r in quality.keep_good(docs).collect()] == [0]


def test_stop_words_judge_only_their_own_languages(spark):
    """Made-up words in other scripts and in capitals."""
    russian = " ".join(f"слово{chr(1072 + i % 30)}{chr(1072 + i // 30)}" for i in range(200))
    polish = table(spark, [prose(2, 60)] * 2).withColumn("lang", F.expr("if(doc_id = 0, 'pl', 'en-GB')"))
    docs = table(spark, [russian, ("the and of " + prose(4, 60)).upper(), prose(3, 60)])
    assert [r["doc_id"] for r in quality.keep_good(docs).orderBy("doc_id").collect()] == [0, 1]
    assert [r["doc_id"] for r in quality.keep_good(polish).collect()] == [0]


def test_very_long_documents_are_kept(spark):
    words = np.random.default_rng(5).integers(0, 5000, 120_000)
    assert quality.keep_good(table(spark, [" ".join("the" if i % 9 == 0 else f"w{x}" for i, x in enumerate(words))])).count() == 1


def test_repeated_passages_move_with_their_lines(spark):
    passage = "\n".join(prose(100 + i, 8) for i in range(30))
    texts = ["\n".join([prose(i, 9), prose(i + 50, 9), passage, prose(i + 90, 9)]) for i in range(4)]
    kept = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(table(spark, [*texts, prose(7, 80), None])).collect()}
    assert kept[0] == texts[0] and kept[4] == prose(7, 80) and kept[5] is None
    for i in (1, 2, 3):
        assert prose(i, 9) in kept[i] and len(kept[i]) < len(texts[i]) / 2


def without_repeats(rows):
    """Each text without the lines that stand next to the same neighbour at an earlier place, but for first places of other repeated pairs."""
    found, places = {}, {}
    for doc, text in sorted(rows):
        chunks = []
        for line in text.split("\n"):
            if not chunks or WORD.search(line):
                chunks.append([line])
            else:
                chunks[-1].append(line)
        found[doc] = chunks
        for i, (a, b) in enumerate(zip(chunks, chunks[1:])):
            if WORD.search(a[0]):
                places.setdefault((*a, b[0]), []).append((doc, i))
    held, gone = set(), set()
    for first, *rest in places.values():
        held |= {first, (first[0], first[1] + 1)} if rest else set()
        gone |= {(doc, i + k) for doc, i in rest for k in (0, 1)}
    return {doc: "\n".join("\n".join(c) for i, c in enumerate(chunks) if (doc, i) not in gone - held) for doc, chunks in found.items()}


def test_overlapping_passages_each_stay_whole_in_one_place(spark):
    a, b, c, x, y = (prose(900 + i, 9) for i in range(5))
    kept = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(table(spark, ["\n".join(t) for t in ([a, b], [x, a, b, c], [b, c, y])])).collect()}
    assert kept == {0: f"{a}\n{b}", 1: f"{x}\n{b}\n{c}", 2: y}


@pytest.mark.parametrize("length", [2, 3, 5])
def test_short_repeated_passages_go_whole(spark, length):
    texts = []
    for i in range(20):
        passage = [prose(1000 + 10 * i + j, 8) for j in range(length)]
        texts += ["\n".join([prose(5000 + i, 9), *passage, "", prose(6000 + i, 9)]), "\n".join([prose(7000 + i, 9), *passage, prose(8000 + i, 9)])]
    kept = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(table(spark, texts)).collect()}
    assert kept == {2 * i: texts[2 * i] for i in range(20)} | {2 * i + 1: f"{prose(7000 + i, 9)}\n{prose(8000 + i, 9)}" for i in range(20)}


def test_repeated_lines_match_a_plain_search(spark, odd_docs):
    random = np.random.default_rng(6)
    mixes = ["\n".join(random.choice(["a", "b", "c d", "e", "f", "", " "], random.integers(1, 9))) for _ in range(150)]
    docs = odd_docs.where("text IS NOT NULL").dropDuplicates(["doc_id"]).union(table(spark, mixes).selectExpr("doc_id + 1000000", "text"))
    got = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert got == without_repeats([tuple(r) for r in docs.collect()])


def test_line_chunks_join_to_the_text(spark, odd_docs):
    chunks = odd_docs.where("text is not null").withColumn("chunks", line_chunks.line_chunks(odd_docs["text"]))
    assert chunks.where("array_join(chunks, '\n') != text").count() == 0


def test_mixing_meets_weights_and_repeats_itself(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'some text' as text", "if(id % 3 = 0, 'small', 'large') as source")
    mixed = mixing.mix(docs, {"small": 3, "large": 1}, seed=5)
    shares = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(shares["small"] / 4500 - 1) < 0.06 and abs(shares["large"] / 1500 - 1) < 0.1
    assert sorted(mixed.collect()) == sorted(mixing.mix(docs.repartition(7), {"small": 3, "large": 1}, seed=5).collect())
    assert mixing.mix(docs, {"other": 1}).count() == 0


def test_large_rates_do_not_underflow(spark):
    docs = spark.createDataFrame([(i, "t" * (1 if i < 3 else 4000), "s" if i < 3 else "l") for i in range(6)], "doc_id long, text string, source string")
    assert 3000 < mixing.mix(docs, {"s": 1}).count() < 10_000


def near_groups(rows, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc, text in rows:
        words = WORD.findall((text or "").translate(lower))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    by, group = {}, {d: d for d in sets}
    for doc, own in sets.items():
        for s in own:
            by.setdefault(s, []).append(doc)
    changed = True
    links = [(a, b) for a in sets for b, n in Counter(b for s in sets[a] for b in by[s]).items()
             if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {d: (len(sets[d]), group[d]) for d in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_are_all_found(spark, odd_docs, percent):
    words = prose(3, 400).split()
    chain = [" ".join([*words[8 * i:], *(f"n{j}" for j in range(8 * i))]) for i in range(12)]
    # Made-up copies of one text, each with up to four words of its own: many pairs lie close to the threshold.
    copies = [" ".join(f"own{i}" if at % 41 == i and at // 41 < i % 5 else w for at, w in enumerate(words[:200])) for i in range(41)]
    docs = odd_docs.union(table(spark, [*ODD, *chain, *copies]).selectExpr("doc_id + 1000000", "text"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs, percent).collect()}
    assert got == near_groups([tuple(r) for r in docs.collect()], percent)


def test_one_row_of_each_group_stays(spark):
    one, two, three = prose(11, 80), prose(12, 80), prose(13, 80)
    rows = [(1, one), (1, one), (2, one), (2, two), (2, two + " x"), (None, three), (None, three), (None, three + " y"), (None, two), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, near_duplicates.keep_one_of_each(docs).collect()), key=repr)
    assert len(kept) == 5 and {(1, one), (4, None), (5, "")} < set(kept)
    assert sum(r[0] == 2 for r in kept) == 1 and sum(r[0] is None for r in kept) == 1


def repeated_bytes(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1 for j in range(i, i + length)}
        out.append((len(t), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(bytes(b for i, b in enumerate(t) if i not in gone)).hexdigest()))
    return out


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_bytes_are_removed(spark, crowd):
    shared = prose(9, 90)
    texts = [*ODD[:6], "ab" * 400, shared + " x", "y " + shared[:250], shared[40:300] + "é" + shared[100:400], prose(1, 500), "z" * 199, "z" * 150]
    got = repeats.remove_repeats(table(spark, texts), crowd=crowd).orderBy("doc_id").drop("doc_id", "kept").collect()
    assert [tuple(r) for r in got] == repeated_bytes([(t or "").encode() for t in texts], 200)


@pytest.mark.parametrize("unit", ["a", "ab", "one two "])
def test_long_runs_are_removed_from_a_few_pieces(spark, unit):
    """A text that repeats itself gives few stretches, and those bytes go that a plain search finds."""
    texts = [unit * (5000 // len(unit)), "x" + unit * (700 // len(unit)) + "y", prose(3, 60), unit * (203 // len(unit))]
    got = repeats.remove_repeats(table(spark, texts)).orderBy("doc_id").drop("doc_id", "kept").collect()
    assert [tuple(r) for r in got] == repeated_bytes([t.encode() for t in texts], 200)
    data = np.frombuffer((unit * (2**21 // len(unit))).encode(), np.uint8)
    assert len(repeats.anchors(data, np.array([0, len(data)]), 200)[0]) < 5000


def test_suffix_arrays_match_sorting():
    random = np.random.default_rng(1)
    for _ in range(400):
        text = random.integers(97, 97 + random.choice([1, 2, 3, 9]), random.integers(1, 50)).astype(np.uint8)
        text = np.concatenate([text, text[:len(text) // 2], text])
        raw = text.tobytes()
        assert suffix_array(text, 200).tolist() == sorted(range(len(raw)), key=lambda i, raw=raw: raw[i:])
        whole = np.arange(len(raw)) <= len(raw) - 4
        seen = Counter(raw[i:i + 4] for i in range(len(raw) - 3))
        assert repeated_starts(text, whole, 4).tolist() == [bool(w) and seen[raw[i:i + 4]] > 1 for i, w in enumerate(whole)]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {"email": True, "ip": kind == "ip" and max(map(int, m.group().split("."))) <= 255,
                    "card": 13 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_known_spans_match_the_patterns():
    random = np.random.default_rng(2)
    for _ in range(5000):
        text = "".join(random.choice(list("a12.@+- (9Z_"), 30))
        assert personal_data.written(personal_data.known_spans(text)) == plain_spans(text)


def test_found_values_lead_to_further_contexts(spark):
    """Numbers known only from one context make another one known, which finds a number of its own; invented numbers."""
    known = [f"{prose(i, 5)} please call +1 (555) 010-{1000 + i} today" for i in range(40)]
    shared = [f"{prose(100 + i, 5)} {words} (555) 010-{2000 + i} today" for i in range(8) for words in ("please call", "or ring me")]
    docs = table(spark, [*known, *shared, "or ring me (555) 010-9999 now", "a" * 300 + " please call (555) 010-8888"])
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    assert found[56] == "phone:11:25" and all(found.values())


def test_words_before_are_whole():
    text = "x " + "y" * 500 + " " + "z" * 300 + "  12"
    assert personal_data.words_before(text, len(text) - 2) == ["y" * 500, "z" * 300]
    assert personal_data.words_before("call 12", 5) == ["call"] and personal_data.words_before("12", 0) == []


def test_contexts_find_unusual_numbers(spark):
    # Invented people and numbers.
    known = [f"{prose(i, 5)} please call +1 (555) 010-{1000 + i} today" for i in range(40)]
    docs = table(spark, [*known, "so please call (555) 010-7777 now", "a total of 555 010 7777 units", *ODD])
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert found[40]["spans"] == "phone:15:29" and found[40]["base"] == ""
    assert found[41]["spans"] == "" and found[0]["spans"] == found[0]["base"] != ""
    assert len(found) == docs.count() and personal_data.find_personal_data(docs.limit(0)).count() == 0



def test_components_are_named_by_their_least_node(spark):
    chain = [(i, i + 1) for i in range(10, 30)]
    edges = [*chain, (5, 3), (3, 5), (5, 3), (7, 7), (40, 42), (41, 42), (41, 40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 31)} | {3: 3, 5: 3} | {40: 40, 41: 40, 42: 40}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
