"""Conversation repair against an exhaustive search, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from relnorm.llm.conversation_repair import judge, repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, audit string, symbol int"
FORM = re.compile(r"(s?(ua)+)?")


def faults_of(rows):
    """The first fault of each (role, text) row in order."""
    seen, out = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """The least (cost, audit, repaired lines) over all edits, found by trying them."""
    faults = faults_of(rows)
    best = [(3 * len(rows), "D" * len(rows), [])]

    def go(i, cost, audit, lines):
        if cost > best[0][0]:
            return
        initials = "".join(line[:1] for line in lines)
        if not any(FORM.fullmatch(initials + end) for end in ("", "a", "ua")):
            return
        if i == len(rows) and FORM.fullmatch(initials):
            best[0] = min(best[0], (cost, audit, lines))
        for role in ("user", "assistant"):
            go(i, cost + 2, audit + "I", [*lines, role + ":"])
        if i < len(rows):
            go(i + 1, cost + 3, audit + "D", lines)
            if faults[i] not in ("blank", "duplicate"):
                cut = int(faults[i] == "truncated")
                go(i + 1, cost + cut, audit + "K", [*lines, f"{rows[i][0]}:{rows[i][1]}"])
                for role in ("user", "assistant"):
                    go(i + 1, cost + 2 + cut, audit + "R", [*lines, f"{role}:{rows[i][1]}"])

    go(0, 0, "", [])
    return best[0]


def expected(rows):
    turns = {t for t, _, _ in rows if t is not None}
    ordered = [(r, x) for _, r, x in rows]
    faults = faults_of(ordered)
    pairs = zip(ordered, ordered[1:])
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs)
    cost, audit, lines = cheapest(ordered)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(4)
    table, want = [], {}
    for conversation in range(300):
        turn, rows = draw.choice([None, 0, 3]), []
        for _ in range(draw.randrange(1, 6)):
            rows.append((turn, draw.choice(["user", "assistant", "system", "tool"]), draw.choice(["Yes.", "No", " \n", "Why?", "Go on!\n", "Well."])))
            turn = (turn or 0) + draw.choice([1, 1, 2])
        want[conversation] = expected(rows)
        table += [(conversation, *row, "x", 1) for row in rows]
    draw.shuffle(table)
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(table, SCHEMA)).collect()}
    assert got == want


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, 0, "user", None), (1, 0, "user", None), (2, 5, None, "Hi."), (2, 6, "assistant", "é\U0001f600."), (3, None, "", "Hi.")]
    table = spark.createDataFrame([(*r, None, 0) for r in rows], SCHEMA)
    got = {r["conv_id"]: (r["cost"], r["audit"]) for r in judge(table).collect()}
    assert got == {None: (3, "D"), 1: (6, "DD"), 2: (2, "RK"), 3: (3, "D")}
    assert repair_report(table.limit(0)).count() == 0
    missing = repair_report(table.limit(0), table).collect()
    assert {r["conv_id"] for r in missing} == {None, 1, 2, 3} and {r["repaired_sha256"] for r in missing} == {hashlib.sha256().hexdigest()}


def test_long_conversation_is_streamed(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(30_000) if i != 15_000]
    table = spark.createDataFrame([(*r, None, 0) for r in rows], SCHEMA)
    judged = judge(table)
    found = judged.first()
    assert (found["gaps"], found["illegal"], found["cost"], len(found["audit"])) == (1, 1, 2, 30_000)
    by_edit = defaultdict(int)
    for r in repair(table, judged).groupBy("edit").count().collect():
        by_edit[r["edit"]] = r["count"]
    assert by_edit == {"K": 29_999, "I": 1}
