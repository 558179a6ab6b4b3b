"""Suggested dependencies against plain counting, and table definitions that a database accepts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest

from relnorm.functions.cells import UNICODE_WHITESPACE
from relnorm.model import Relation
from relnorm.operators.spread import dealt_by, spread_columns
from relnorm.operators.suggest import exceptions_in_place, exceptions_of, suggest_dependencies
from relnorm.plans.college import enrolment_schema_script, enrolments_to_3nf, suggest_dependencies_enrolments
from relnorm.session import job_dir
from relnorm.sources.definitions import references


def plainly_suggested(rows, columns, share=0.05):
    rows, found = set(rows), {}
    for size in (1, 2):
        for lhs in combinations(range(len(columns)), size):
            for a in set(range(len(columns))) - set(lhs):
                if any(((columns[c],), columns[a]) in found for c in lhs):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[c] for c in lhs)][r[a]] += 1
                repeated = sum(sum(g.values()) for g in groups.values() if sum(g.values()) > 1)
                wrong = sum(sum(g.values()) - max(g.values()) for g in groups.values())
                if repeated and wrong <= share * repeated:
                    found[tuple(columns[c] for c in lhs), columns[a]] = (repeated, wrong, wrong == 0)
    return found


def as_found(df):
    return {(tuple(r["lhs"]), r["rhs"]): (r["repeated_rows"], r["exceptions"], r["holds"]) for r in df.collect()}


def test_suggestions_match_plain_counting(spark):
    draw = random.Random(6)
    rows = []
    for _ in range(400):
        a, b = draw.randrange(30), draw.choice([None, 1, 2])
        rows.append((a, b, a % 7 if draw.random() > 0.03 else 99, (a + (b or 0)) % 5, draw.randrange(1000)))
    df = spark.createDataFrame(rows * 2, "a int, b int, c int, d int, e int")
    got = as_found(suggest_dependencies(df))
    assert got == plainly_suggested(rows, df.columns) and (("a",), "c") in got
    assert suggest_dependencies(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_enrolment_suggestions(spark, data_root, folder):
    df = spark.read.parquet(f"{data_root}/{folder}/enrolments.parquet")
    rows = [tuple(v.strip(UNICODE_WHITESPACE) if isinstance(v, str) else v for v in r) for r in df.collect()]
    assert as_found(suggest_dependencies_enrolments(spark, f"{data_root}/{folder}")) == plainly_suggested(rows, df.columns)


def test_script_loads_the_relations(spark, data_root):
    """The written script runs in a database, which then takes the relations' rows and their references."""
    path = f"{data_root}/sf0.001"
    script = {r["relation"]: r for r in enrolment_schema_script(spark, path).orderBy("position").collect()}
    assert [r["position"] for r in script.values()] == [1, 2, 3, 4, 5]
    assert script["student_id_relation"]["definition"] == (
        'CREATE TABLE "student_id_relation" (\n    "student_id" BIGINT,\n    "first_name" VARCHAR(255),\n    "last_name" VARCHAR(255),\n'
        '    PRIMARY KEY ("student_id")\n);')
    assert script["student_id_course_relation"]["definition"].count("FOREIGN KEY") == 4
    written = [r[0] for r in spark.read.text(f"{job_dir(spark, 'enrolment_schema', path)}/script").collect()]
    database = duckdb.connect()
    database.execute("\n".join(written))
    rows = defaultdict(list)
    for r in enrolments_to_3nf(spark, path).collect():
        rows[r["relation"]].append([None if v == "\\N" else v for v in r["row_text"].split("|")])
    for name, r in script.items():
        columns = re.findall(r'^ {4}"(\w+)" ', r["definition"], re.MULTILINE)
        key = re.findall(r'"(\w+)"', re.search(r"PRIMARY KEY (.*)", r["definition"])[1])
        whole = [x for x in rows[name] if all(x[columns.index(k)] is not None for k in key)]
        assert len(rows[name]) - len(whole) == r["null_keys"]
        database.executemany(f'INSERT INTO "{name}" VALUES ({", ".join("?" * len(columns))})', whole)
        assert database.execute(f'SELECT count(*) FROM "{name}"').fetchall() == [(len(whole),)]


def test_only_values_that_occur_make_a_reference(spark):
    shops = Relation("shops", spark.createDataFrame([(1,), (2,)], "shop int"), ("shop",))
    good = Relation("good", spark.createDataFrame([(1, 5), (None, 6)], "shop int, sale int"), ("sale",))
    bad = Relation("bad", spark.createDataFrame([(3, 5)], "shop int, sale int"), ("shop", "sale"))
    assert references([shops, good, bad]) == [(1, 0), (2, 1)]


def test_columns_without_frequent_values_are_counted_in_place(spark):
    """Left sides with a varied column are counted after one shuffle; parts of the left values rule out the others."""
    draw = random.Random(8)
    rows = {(draw.choice([None, *range(400)]), draw.randrange(3), draw.choice("xyz"), draw.randrange(90_000), draw.randrange(2)) for _ in range(1500)}
    rows = [(a, b, c, d, e, None if a is None else a // 2) for a, b, c, d, e in rows]
    df = spark.createDataFrame(rows, "a int, b int, c string, d int, e int, f int")
    assert spread_columns(df, df.columns, len(rows))[0] == "d"
    assert as_found(suggest_dependencies(df)) == plainly_suggested(rows, df.columns)
    candidates = [(("a",), "f"), (("a", "b"), "c"), (("a", "e"), "d")]
    counted = {r["i"]: (r["repeated_rows"], r["exceptions"]) for r in exceptions_of(df, candidates).collect()}
    dealt = dealt_by(df, "a", 5_000_000)
    assert dealt.rdd.getNumPartitions() == 6
    assert {r["i"]: (r["repeated_rows"], r["exceptions"]) for r in exceptions_in_place(dealt, candidates).collect()} == counted
