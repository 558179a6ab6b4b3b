"""Splits of a table kept as factors, against the same table built and joined in plain Python."""

from __future__ import annotations

import random

import pytest

from relnorm.plans.directory import find_jds_shop_directory, shop_directory_to_5nf
from relnorm.session import job_dir

COLUMNS = ("shop_id", "barista_id", "roaster_id", "bean_id")


def projected(rows, columns, part):
    return {tuple(r[columns.index(c)] for c in part) for r in rows}


def joined(parts, columns):
    """The natural join of (columns, rows) pairs, as rows of ``columns``."""
    have, rows = parts[0]
    for part, own in parts[1:]:
        shared, new = [c for c in part if c in have], [c for c in part if c not in have]
        rows = {r + tuple(o[part.index(c)] for c in new) for r in rows for o in own if all(r[have.index(c)] == o[part.index(c)] for c in shared)}
        have = (*have, *new)
    return projected(rows, have, columns)


def write(spark, folder, staff, beans):
    spark.createDataFrame(staff, "shop_id long, barista_id long, product_id long").write.parquet(f"{folder}/shop_staff_menu.parquet")
    spark.createDataFrame(beans, "roaster_id long, bean_id long, shop_id long").write.parquet(f"{folder}/bean_sourcing.parquet")


@pytest.mark.parametrize("seed", [1, 2])
def test_every_split_of_the_directory(spark, scratch, seed):
    draw = random.Random(seed)
    people = [None, *range(6)]
    staff = [(draw.randrange(4), draw.choice(people), draw.randrange(3)) for _ in range(14)] + [(9, 7, 1), (9, 8, 1)]
    beans = [(draw.randrange(3), draw.randrange(3), draw.randrange(4)) for _ in range(10)] + [(1, 1, 8)]
    write(spark, scratch, staff, beans)
    directory = {(s, b, r, e) for s, b, _ in staff for r, e, t in beans if s == t}
    found = find_jds_shop_directory(spark, scratch).collect()
    assert len(found) == 22
    holding = []
    for row in found:
        parts = [tuple(c.split("+")) for c in row["components"]]
        rows = joined([(p, projected(directory, COLUMNS, p)) for p in parts], COLUMNS)
        assert (row["rejoined_rows"], row["holds"]) == (len(rows), rows == directory), parts
        if row["holds"]:
            holding.append([set(p) for p in parts])
    for row in found:
        own = [set(c.split("+")) for c in row["components"]]
        finer = [h for h in holding if h != own and all(any(x <= y for y in own) for x in h)]
        assert row["finest"] == (row["holds"] and not finer)
    assert next(r["holds"] for r in found if r["components"] == ["shop_id+barista_id", "shop_id+roaster_id+bean_id"])


def test_directory_splits_as_far_as_its_rows_allow(spark, scratch):
    free = [(s, b, p) for s in (1, 2) for b in (10 * s, 10 * s + 1) for p in (5, 6)]
    beans = [(1, 1, 1), (1, 2, 1), (2, 1, 1), (1, 1, 2), (3, 3, 7)]
    write(spark, scratch, free + free[:1], beans)
    got = {r["relation"]: (r["key_columns"], r["columns"], r["row_count"]) for r in shop_directory_to_5nf(spark, scratch).collect()}
    pairs = [["shop_id", "barista_id"], ["shop_id", "product_id"], ["shop_id", "roaster_id"], ["shop_id", "bean_id"], ["roaster_id", "bean_id"]]
    names = ["_".join(p) + ("_4NF_relation" if i < 2 else "_5NF_relation") for i, p in enumerate(pairs)]
    assert got == {n: (p, p, c) for n, p, c in zip(names, pairs, [4, 4, 3, 3, 3], strict=True)}
    folder = job_dir(spark, "shop_directory_5nf", scratch)
    assert [r["holds"] for r in spark.read.parquet(f"{folder}/tests").collect()] == [True] * 3
    assert spark.read.parquet(f"{folder}/relations/shop_id_barista_id_4NF_relation").count() == 4


def test_directory_stays_whole_where_rows_are_missing(spark, scratch):
    write(spark, scratch, [(1, 1, 2), (1, 2, 1), (2, 1, 1)], [(1, 2, 1), (2, 1, 1), (1, 1, 2)])
    got = {r["relation"]: r["row_count"] for r in shop_directory_to_5nf(spark, scratch).collect()}
    assert got == {"shop_id_barista_id_product_id_4NF_relation": 3, "shop_id_roaster_id_bean_id_4NF_relation": 3}
