"""Find personal data by patterns, then by the contexts that such data has in the corpus.

E-mail and IP addresses, card and phone numbers found by their form are the
seeds. The words before them are lexical patterns. Patterns and the values
they introduce form a graph, in which Spark scores both in turn: a pattern by
the share of its values that are known, a value by its best pattern. Patterns
that are nearly always right then find identifiers whose form is unusual, such
as a phone number without its country code. What they find is known from then
on, and so leads to further patterns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.support import read_table, stored, text_slices

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Looser forms that only a context can confirm.
LOOSE = (("email", re.compile(r"(?<![^\s<(])[^\s@<>()]{1,64}@[^\s@<>()]{2,}")), ("phone", re.compile(r"\(?[0-9][0-9() .-]{5,22}[0-9]")))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from the left, found from their @ so that long words cost no more than their length."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """IP addresses: four numbers up to 255 between dots; longer chains are read four at a time."""
    for chain in NUMBERS.finditer(text):
        parts, at = chain.group().split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            size = sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield at, at + size
            at += size + 1


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data by its form, as (kind, start, end), kinds in the order of ``KINDS``."""
    spans = [(0, *span) for span in emails(text)] + [(1, *span) for span in addresses(text)]
    for kind, pattern in ((2, CARD), (3, PHONE)):
        for found in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", found.group())
            if 13 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 9 <= len(digits) <= 15:
                spans.append((kind, *found.span()))
    return spans


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def words_before(text: str, start: int, count: int = 2) -> list[str]:
    """The last ``count`` whole words before ``start``, in lower case; text is read backwards only as far as they reach."""
    width = 80
    while width < start and len(text[start - width:start].split()) <= count:
        width *= 2
    return text[max(0, start - width):start].lower().split()[-count:]


def mentions(text: str, known: list[tuple[int, int, int]]) -> Iterator[dict]:
    """The seeds and the loose forms outside them, each with the two words before it."""
    taken = sorted((start, end) for _, start, end in known)
    found = [(kind, start, end, True) for kind, start, end in known]
    for name, pattern in LOOSE:
        at = 0
        for m in pattern.finditer(text):
            while at < len(taken) and taken[at][1] <= m.start():
                at += 1
            if (at == len(taken) or taken[at][0] >= m.end()) and (name == "email" or 7 <= sum(map(str.isdigit, m.group())) <= 15):
                found.append((KINDS.index(name), *m.span(), False))
    for kind, start, end, seed in found:
        words = words_before(text, start)
        if len(words) == 2:
            value = hashlib.blake2b(text[start:end].encode(), digest_size=8).digest()
            yield {"pattern": " ".join(words), "value": int.from_bytes(value, "little", signed=True), "seed": seed, "kind": kind, "start": start, "end": end}


SCAN = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, "
        "mentions array<struct<pattern: string, value: long, seed: boolean, kind: int, start: int, end: int>>")


def scan(docs: DataFrame) -> DataFrame:
    """One row per document with its known spans, their counts, and the mentions for the pattern graph."""
    mention = pa.struct([("pattern", pa.string()), ("value", pa.int64()), ("seed", pa.bool_()), ("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text")
            worth = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
            spans, found = [], []
            for i, look in enumerate(worth):
                text = texts[i].as_py() if look else ""
                spans.append(known_spans(text))
                found.append(list(mentions(text, spans[-1])))
            counts = [pa.array([sum(s[0] == kind for s in own) for own in spans], pa.int64()) for kind in range(4)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(map(written, spans), pa.string()), pa.array(found, pa.list_(mention))],
                names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base", "mentions"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, SCAN)


def trusted_patterns(mentioned: DataFrame, rounds: int, least_values: int, least_share: float, generations: int) -> DataFrame:
    """``pattern`` and ``kind`` of the contexts that nearly always introduce that kind of personal data.

    Each generation takes what the trusted contexts introduce as known too,
    until there are no new contexts or ``generations`` have passed.
    """
    pairs = stored(mentioned.groupBy("pattern", "kind", "value").agg(F.max("seed").alias("seed")), "graph")
    trusted, before = scored_patterns(pairs, rounds, least_values, least_share), 0
    for _ in range(generations - 1):
        if (now := trusted.count()) == before:
            break
        found = pairs.where("not seed").join(trusted, ["pattern", "kind"]).select("kind", "value", F.lit(True).alias("found")).distinct()
        pairs = stored(pairs.join(found, ["kind", "value"], "left").select("pattern", "kind", "value", (F.col("seed") | F.coalesce("found", F.lit(False))).alias("seed")), "graph")
        trusted, before = scored_patterns(pairs, rounds, least_values, least_share), now
    return trusted


def scored_patterns(pairs: DataFrame, rounds: int, least_values: int, least_share: float) -> DataFrame:
    """The patterns that reach both bounds after patterns and values have scored each other ``rounds`` times."""
    trust = pairs.withColumn("trust", F.col("seed").cast("double"))
    for _ in range(rounds):
        scored = trust.groupBy("pattern", "kind").agg(
            F.avg("trust").alias("share"), F.count_if("seed").alias("seeds")).where(F.col("seeds") >= least_values)
        values = pairs.where("not seed").join(scored, ["pattern", "kind"]).groupBy("value").agg(F.max("share").alias("best"))
        trust = stored(pairs.join(values, "value", "left").withColumn(
            "trust", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))).drop("best"), "trust")
    return stored(trust.groupBy("pattern", "kind").agg(F.avg("trust").alias("share"), F.count_if("seed").alias("seeds"))
                  .where((F.col("share") >= least_share) & (F.col("seeds") >= least_values)).select("pattern", "kind"), "patterns")


def find_personal_data(docs: DataFrame, rounds: int = 2, least_values: int = 5, least_share: float = 0.8, generations: int = 4) -> DataFrame:
    """Counts and spans of personal data per document.

    ``base`` lists the spans found by form, ``spans`` adds those found by a
    context with ``least_values`` different known values at least, ``least_share``
    of whose values are trusted after ``rounds`` rounds. Known are those found by
    form and by contexts of earlier ``generations``. Spans are written as
    kind:start:end in code points. Null and empty texts have none; repeated
    rows are reported each; an empty table gives no rows.
    """
    scanned = stored(scan(docs).withColumn("row", F.monotonically_increasing_id()), "scan")
    mentioned = scanned.select("row", F.inline("mentions"))
    new = (mentioned.where("not seed").join(trusted_patterns(mentioned, rounds, least_values, least_share, generations), ["pattern", "kind"])
           .groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("new")))
    kinds = F.array(*map(F.lit, KINDS))
    base = F.transform(F.filter(F.split("base", ","), lambda s: s != ""), lambda s: F.struct(
        (F.array_position(kinds, F.split(s, ":")[0]) - 1).cast("int").alias("kind"), F.split(s, ":")[1].cast("int").alias("start"), F.split(s, ":")[2].cast("int").alias("end")))
    text = F.transform(F.array_sort(F.concat(base, "new")), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"]))
    return (scanned.drop("mentions").join(new, "row", "left").drop("row")
            .withColumn("spans", F.when(F.col("new").isNull(), F.col("base")).otherwise(F.array_join(text, ","))).drop("new"))


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents, with a checksum of what was found by form."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")
