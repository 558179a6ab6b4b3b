"""Repair the structure of conversations at the least cost.

A conversation should read ``system? (user assistant)+`` or be empty. Each row
becomes one symbol of its role and first fault, each conversation a signature
of symbols. Signatures are minimised from the end: sorted by their reverse,
those that share a suffix are neighbours, so a suffix is one automaton node
however many conversations end in it. For every node and grammar state the
cheapest way to the end and its edits are worked out once, from what follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relnorm.llm.support import stored

WHITE = " \t\n\x0b\x0c\r"
# A row's symbol by its role's initial (system, user, assistant, any other) and its first fault.
FINE, TRUNCATED, BLANK, DUPLICATE = "suax", "SUAX", "0123", "4567"
# Grammar states: at the start, after a system row, after a user row, after an assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
TURN_AFTER = (USER, USER, ASSISTANT, USER)
NEW_ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
FAULTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def in_order() -> list[Column]:
    """Rows of a conversation by turn, nulls first; rows of the same turn by role and a hash of their text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.xxhash64("text")]


def symbols(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text_hash`` and ``symbol`` of every row."""
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    same = Window.partitionBy("conv_id", "role", "text_hash", "text_hash_2").orderBy(F.col("turn").asc_nulls_first())
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("x")
    brief = rows.select("conv_id", "turn", "role", F.xxhash64("text").alias("text_hash"), F.xxhash64(F.lit(1), "text").alias("text_hash_2"),
                        initial.alias("initial"), (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("truncated"))
    faults = (F.when(F.col("blank"), F.translate("initial", FINE, BLANK)).when(F.col("again") > 1, F.translate("initial", FINE, DUPLICATE))
              .when(F.col("truncated"), F.upper("initial")).otherwise(F.col("initial")))
    return brief.withColumn("again", F.row_number().over(same)).select("conv_id", "turn", "role", "text_hash", "again", faults.alias("symbol"))


def runs(ids: pa.Array) -> Iterator[tuple[object, int, int]]:
    """Each run of equal ids with its first place and the place after it."""
    start = 0
    coded = pc.run_end_encode(ids)
    for value, end in zip(coded.values.to_pylist(), coded.run_ends.to_pylist(), strict=True):
        yield value, start, end
        start = end


def signatures(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, the number of missing turns, and its symbols in order."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parts, gaps, turn = False, [], 0, None
        owner = None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([owner], kind), pa.array([gaps], pa.int64()), pa.array(["".join(parts)])], names=["conv_id", "gaps", "signature"])

        for batch in batches:
            kind = batch.column("conv_id").type
            text, turns = "".join(batch.column("symbol").to_pylist()), batch.column("turn").to_pylist()
            for value, start, end in runs(batch.column("conv_id")):
                if not known or value != owner:
                    if known:
                        yield done()
                    known, owner, parts, gaps, turn = True, value, [], 0, None
                parts.append(text[start:end])
                for now in turns[start:end]:
                    if turn is not None and now > turn:
                        gaps += now - turn - 1
                    turn = now
        if known:
            yield done()

    ordered = symbols(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text_hash", "again")
    return ordered.select("conv_id", F.col("turn").cast("long"), "symbol").mapInArrow(join, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, gaps long, signature string")


class Node(NamedTuple):
    """A suffix of signatures: its first initial, how many faults it holds, and per grammar state the least cost and the edits, as linked pairs."""

    initial: str
    faults: tuple[int, int, int, int]
    cost: tuple[int, ...]
    edits: tuple[tuple, ...]


def with_inserts(initial: str, faults: tuple[int, int, int, int], best: list[tuple[int, str, tuple]]) -> Node:
    """The node whose best (cost, edit, edits after it) are given per state, unless new rows put in before it cost less.

    Edits that may come first differ in their letter, so the least letter gives the least string among equal costs.
    """
    direct = list(best)
    for state in (USER, ASSISTANT, START, SYSTEM):
        after = direct[TURN_AFTER[state]] if state in (USER, ASSISTANT) else best[USER]
        best[state] = min(best[state], (INSERT + after[0], "I", after[1:]), key=lambda option: option[:2])
    return Node(initial, faults, tuple(b[0] for b in best), tuple(b[1:] for b in best))


NEVER = (1 << 60, "~", ())
END = with_inserts("", (0, 0, 0, 0), [(0, "", ()), NEVER, NEVER, (0, "", ())])
LEGAL = {"su", "ua", "au"}


def extended(symbol: str, rest: Node) -> Node:
    """The node of a suffix that begins with ``symbol`` and goes on as ``rest``."""
    kind = next(i for i, group in enumerate((FINE, TRUNCATED, BLANK, DUPLICATE)) if symbol in group)
    initial = FINE[(FINE, TRUNCATED, BLANK, DUPLICATE)[kind].index(symbol)]
    blank, duplicate, truncated, illegal = rest.faults
    faults = (blank + (kind == 2), duplicate + (kind == 3), truncated + (kind == 1), illegal + (rest.initial != "" and initial + rest.initial not in LEGAL))
    best = []
    for state in range(4):
        options = [(DELETE + rest.cost[state], "D", rest.edits[state])]
        if kind < 2:
            after = TURN_AFTER[state]
            options.append((REROLE + kind * CUT_OFF + rest.cost[after], "R", rest.edits[after]))
            if initial == ("u" if after == USER else "a") or (initial == "s" and state == START):
                after = SYSTEM if initial == "s" else after
                options.append((kind * CUT_OFF + rest.cost[after], "K", rest.edits[after]))
        best.append(min(options, key=lambda option: option[:2]))
    return with_inserts(initial, faults, best)


def spelled(edits: tuple) -> str:
    """The letters of linked edits."""
    letters = []
    while edits:
        letters.append(edits[0])
        edits = edits[1]
    return "".join(letters)


def judge(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest repair.

    ``gaps`` counts turns missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count rows by their first fault;
    ``illegal`` counts neighbours whose roles may not follow each other.
    ``cost`` and ``audit`` give the repair: K keeps a row, R gives it the role
    that is due, D deletes it (blank and duplicate rows always), I inserts an
    empty row. Of equally cheap repairs, the first in the alphabet is taken.
    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text counts as empty, a null ``conv_id`` as a conversation of its own.
    Other columns are ignored, and an empty table gives no rows.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, last, audit = [END], "", ""
        for batch in batches:
            found = []
            for signature in batch.column("signature").to_pylist():
                if signature != last:
                    own = signature[::-1]
                    shared = next((i for i, (a, b) in enumerate(zip(own, last[::-1])) if a != b), min(len(own), len(last)))
                    del path[shared + 1:]
                    for symbol in own[shared:]:
                        path.append(extended(symbol, path[-1]))
                    last, audit = signature, spelled(path[-1].edits[START])
                found.append((*path[-1].faults, path[-1].cost[START], audit))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), [pa.int64()] * 5 + [pa.string()], strict=True)] if found else []
            if found:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *columns],
                                                 names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    signed = stored(signatures(cleaned(rows)), "signatures")
    from_the_end = F.reverse("signature")
    spread = signed.repartitionByRange(from_the_end, "conv_id").sortWithinPartitions(from_the_end)
    return spread.mapInArrow(solve, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {FAULTS}")


def cleaned(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))


def repair(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """The repaired conversations' rows: ``conv_id``, ``position`` from 0, ``edit``, ``turn`` (null for new rows), ``role`` and ``text``.

    ``judged`` is what ``judge`` says of the same rows. Each conversation's
    edits travel ahead of its rows, which are then streamed in order, so no
    conversation is held in memory.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, edits, at, state, position = None, "", 0, START, 0
        for batch in batches:
            out = []

            def put(edit: str, turn: int | None, role: str, text: str) -> None:
                nonlocal state, position
                state = SYSTEM if edit == "K" and role[:1] == "s" else TURN_AFTER[state]
                out.append((owner, position, edit, turn, role if edit == "K" else NEW_ROLES[state], text))
                position += 1

            for conversation, audit, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if audit is not None:
                    owner, edits, at, state, position = conversation, audit, 0, START, 0
                else:
                    if edits[at] != "D":
                        put(edits[at], turn, role, text)
                    at += 1
                while edits[at:at + 1] == "I":
                    put("I", None, "", "")
                    at += 1
            if out:
                kinds = [batch.column(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                                 names=["conv_id", "position", "edit", "turn", "role", "text"])

    heads = judged.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    own = cleaned(rows).select("conv_id", F.lit(None).cast("string").alias("audit"), F.col("turn").cast("long"), "role", "text")
    ordered = heads.union(own).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *in_order())
    return ordered.mapInArrow(apply, f"conv_id {kind}, position long, edit string, turn long, role string, text string")


def fingerprints(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` over each conversation's ``role:text`` rows, joined by line feeds and read in order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, owner, state = False, None, sha256()
        for batch in batches:
            kind, lines = batch.column("conv_id").type, batch.column("line").to_pylist()
            for value, start, end in runs(batch.column("conv_id")):
                if not known or value != owner:
                    if known:
                        yield pa.RecordBatch.from_arrays([pa.array([owner], kind), pa.array([state.hexdigest()])], names=["conv_id", "repaired_sha256"])
                    known, owner, state = True, value, sha256(lines[start].encode())
                    start += 1
                for line in lines[start:end]:
                    state.update(b"\n" + line.encode())
        if known:
            yield pa.RecordBatch.from_arrays([pa.array([owner], kind), pa.array([state.hexdigest()])], names=["conv_id", "repaired_sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    ordered = repaired.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line")).repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "position").select("conv_id", "line").mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``judge`` with ``repaired_sha256``; with ``conversations``, each ``conv_id`` in it has a row even if ``rows`` has none of it."""
    judged = stored(judge(rows), "repairs")
    hashed = fingerprints(repair(rows, judged)).withColumnRenamed("conv_id", "_id")
    ids = (judged if conversations is None else conversations).select(F.col("conv_id").alias("_own")).distinct()
    whole = (ids.join(judged, F.col("_own").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
             .join(hashed, F.col("_own").eqNullSafe(F.col("_id")), "left").withColumnRenamed("_own", "conv_id").drop("_id"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return whole.select("conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"))
