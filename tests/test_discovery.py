"""Keys, references and first breaks found in the rows, against plain counting."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from relnorm.functions.cells import UNICODE_WHITESPACE
from relnorm.operators import keys
from relnorm.operators.keys import minimal_keys
from relnorm.plans.cafe import EXPORT_TIME, FDS, first_breaks_orders, suggest_keys_orders
from relnorm.plans.declared import REFERRING_TABLES, suggest_raw_references
from relnorm.session import job_dir


def trimmed_rows(spark, path, table):
    df = spark.read.parquet(f"{path}/{table}.parquet")
    return df.columns, [tuple(v.strip(UNICODE_WHITESPACE) if isinstance(v, str) else v for v in r) for r in df.collect()]


def identifies(rows, columns):
    return len({tuple(r[c] for c in columns) for r in rows}) == len(rows)


def plain_keys(rows, names):
    rows, keys = set(rows), []
    for size in range(len(names) + 1):
        keys += [s for s in combinations(range(len(names)), size) if not any(set(k) <= set(s) for k in keys) and identifies(rows, s)]
    return {(tuple(names[c] for c in k), sum(any(r[c] is None for c in k) for r in rows)) for k in keys}


@pytest.mark.parametrize("seed", range(4))
def test_keys_match_trying_all_sets(spark, seed):
    draw = random.Random(seed)
    rows = [tuple(draw.choice([None, *range(size)]) for size in (3, 3, 4, 6, 9, 40)) for _ in range(120)]
    df = spark.createDataFrame(rows * 2, "a int, b int, c int, d int, e int, f int")
    found = [(tuple(r["key_columns"]), r["null_rows"]) for r in minimal_keys(df).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_keys(rows, df.columns)


def test_keys_are_the_same_when_few_rows_are_tried_first(spark, monkeypatch):
    """Some rows rule out most sets; what they can't show still comes from all rows, dealt out by a varied column."""
    monkeypatch.setattr(keys, "TRIED_FIRST", 20)
    draw = random.Random(9)
    rows = [(n // 2, *(draw.choice([None, *range(size)]) for size in (3, 5, 9, 300))) for n in range(400)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    assert {(tuple(r["key_columns"]), r["null_rows"]) for r in minimal_keys(df).collect()} == plain_keys(rows, df.columns)


def test_keys_of_tables_with_one_row_or_none(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "a int, b int")
    for table in (df, df.limit(0)):
        assert [tuple(r) for r in minimal_keys(table).collect()] == [([], 0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_keys_are_unique_and_minimal(spark, data_root, folder):
    names, rows = trimmed_rows(spark, f"{data_root}/{folder}", "cafe_orders")
    rows, found = set(rows), suggest_keys_orders(spark, f"{data_root}/{folder}").collect()
    assert found
    for r in found:
        key = [names.index(c) for c in r["key_columns"]]
        assert identifies(rows, key) and not any(identifies(rows, [c for c in key if c != out]) for out in key)
        assert r["null_rows"] == sum(any(x[c] is None for c in key) for x in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_references_match_plain_sets(spark, data_root, folder):
    columns, targets = {}, []
    for table in REFERRING_TABLES:
        names, rows = trimmed_rows(spark, f"{data_root}/{folder}", table)
        for i, c in enumerate(names):
            held, distinct = [r[i] for r in rows], [r[i] for r in set(rows)]
            kinds = {type(v) for v in held if v is not None}
            if kinds <= {int} or kinds <= {str}:
                columns[f"{table}.{c}"] = Counter(v for v in held if v is not None)
                if None not in held and len(set(distinct)) == len(distinct):
                    targets.append(f"{table}.{c}")
    want = {(s, t, len(held), len(held.keys() - columns[t].keys()), held.total(), sum(n for v, n in held.items() if v not in columns[t]))
            for s, held in columns.items() for t in targets if s != t and held.keys() & columns[t].keys()}
    got = [tuple(r) for r in suggest_raw_references(spark, f"{data_root}/{folder}").collect()]
    assert want and len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_breaks_match_a_replay(spark, data_root, folder):
    """Orders replayed in the order of their export break each dependency in the same months."""
    path = f"{data_root}/{folder}"
    rows = sorted((r.asDict() for r in spark.read.parquet(f"{path}/cafe_orders.parquet").collect()), key=lambda r: r[EXPORT_TIME])
    want, broken = {}, 0
    for fd in FDS:
        seen, counts = defaultdict(set), defaultdict(lambda: [0, 0])
        for r in rows:
            tuples, new = seen[tuple(r[c] for c in fd.lhs)], tuple(r[c] for c in fd.rhs)
            if new not in tuples and len(tuples) < 2:
                counts[r[EXPORT_TIME].date().replace(day=1)][len(tuples)] += 1
            tuples.add(new)
        want |= {(fd.lhs, fd.rhs, month): tuple(n) for month, n in counts.items()}
        broken += sum(len(tuples) > 1 for tuples in seen.values())
    got = {(tuple(r["lhs"]), tuple(r["rhs"]), r["month"]): (r["new_values"], r["broken_values"]) for r in first_breaks_orders(spark, path).collect()}
    assert got == want
    assert broken and spark.read.parquet(f"{job_dir(spark, 'order_breaks', path)}/broken").count() == broken
