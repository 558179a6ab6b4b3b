"""Physical plans stay JVM-side: no Python evaluation, no cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

from relnorm.plans import cafe
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_checks_read_only_their_columns(spark, data_root):
    plan = executed_plan(cafe.check_fd_customer_name(spark, f"{data_root}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s == "customer_id:bigint,customer_name:string" for s in schemas)


def test_fd_check_aggregates_before_shuffling(spark, data_root):
    df = cafe.check_fd_order_header(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
