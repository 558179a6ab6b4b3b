"""The latest order database against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from relnorm.functions.cells import UNICODE_WHITESPACE
from relnorm.plans.cafe import FDS, PACKED
from relnorm.plans.latest_orders import LINE_COLUMNS, latest_orders_to_3nf
from relnorm.session import job_dir


def cleaned(value):
    value = value.strip(UNICODE_WHITESPACE) if isinstance(value, str) else value
    return None if value == "NULL" else value


def as_text(values):
    return "|".join("\\N" if v is None else str(v) for v in values)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_values_win(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [{k: cleaned(v) for k, v in r.asDict().items()} for r in spark.read.parquet(f"{path}/cafe_orders.parquet").collect()]
    newest = defaultdict(lambda: rows[0]["exported_at"].min)
    for r in rows:
        newest[r["order_id"]] = max(newest[r["order_id"]], r["exported_at"])
    rows = [r for r in rows if r["exported_at"] == newest[r["order_id"]]]
    want = {("order_id_drink_id_food_id_main_relation", as_text(r[c] for c in LINE_COLUMNS)) for r in rows}
    overruled = set()
    for (key,), columns in ((fd.lhs, fd.rhs) for fd in FDS if len(fd.lhs) == 1):
        values = defaultdict(lambda: defaultdict(set))
        for r in rows:
            for c in columns:
                values[r[key]][c] |= {(r["exported_at"], r[c])} if r[c] is not None else set()
        for owner, own in values.items():
            latest = {c: max(own[c])[1] if own[c] else None for c in columns}
            overruled |= {(str(owner), c, v) for c in columns for _, v in own[c] if v != latest[c]}
            want.add((f"{key}_relation", as_text([owner, *(latest[c] for c in columns if c not in PACKED)])))
            for c in PACKED:
                for element in (latest.get(c) or "").replace("{", "").replace("}", "").split(","):
                    if element.strip(UNICODE_WHITESPACE):
                        want.add((f"{c}_relation", as_text([owner, element.strip(UNICODE_WHITESPACE)])))
    got = [tuple(r) for r in latest_orders_to_3nf(spark, path).collect()]
    assert set(got) == want and len(got) == len(want)
    written = spark.read.parquet(f"{job_dir(spark, 'latest_orders', path)}/overruled").collect()
    assert {(r["key"], r["column"], r["value"]) for r in written} == {(k, c, str(v)) for k, c, v in overruled}
