"""Sketch-based screens stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from relnorm.operators.checks import fd_summary
from relnorm.plans import cafe


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_screen_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    df = cafe.orders(spark, path)
    total = df.count()
    for r in cafe.approx_key_screen_orders(spark, path).collect():
        cols = list(r["columns"])
        complete = df.na.drop("any", subset=cols)
        exact = complete.select(*cols).distinct().count()
        assert r["rows"] == total
        assert r["nulls"] == total - complete.count()
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fd_violation_share_within_bound(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    df = cafe.orders(spark, path)
    exact = {tuple(r["lhs"]): r for r in (fd_summary(df, fd).collect()[0] for fd in cafe.FDS)}
    for r in cafe.approx_fd_violation_share(spark, path).collect():
        e = exact[tuple(r["lhs"])]
        assert abs(r["approx_groups"] - e["groups"]) <= 0.05 * e["groups"]
        share = e["violating_groups"] / e["groups"]
        assert abs(r["approx_violating_share"] - share) <= 0.01
        if e["violating_groups"] == 0:
            assert r["approx_violating_share"] == 0
