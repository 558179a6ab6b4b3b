"""The written job: reruns replace earlier or partial output and never double rows."""

from __future__ import annotations

import os

from relnorm.model import FD
from relnorm.plans import cafe, college
from relnorm.plans.pipeline import normalize_and_write, prepare_rows
from relnorm.session import job_dir


def summary_of(df):
    return {r["relation"]: r["row_count"] for r in df.collect()}


def test_rerun_replaces_partial_output(spark, data_root, scratch):
    rows = prepare_rows(college.enrolments(spark, f"{data_root}/sf0.001"))
    out = f"{scratch}/enrolments"
    _, first = normalize_and_write(rows, college.KEY, college.FDS, out)
    before = summary_of(first)
    # A made-up leftover from an interrupted run: an extra Parquet part in one relation's folder.
    victim = f"{out}/relations/professor_relation"
    part = next(p for p in os.listdir(victim) if p.endswith(".parquet"))
    with open(f"{victim}/{part}", "rb") as src, open(f"{victim}/part-leftover.parquet", "wb") as dst:
        dst.write(src.read())
    assert spark.read.parquet(victim).count() > before["professor_relation"]
    n, second = normalize_and_write(rows, college.KEY, college.FDS, out)
    assert summary_of(second) == before
    assert spark.read.parquet(victim).count() == before["professor_relation"]
    assert n.quarantine.count() == spark.read.parquet(f"{out}/quarantine").count()


def test_each_declaration_is_reported(spark, scratch):
    df = spark.createDataFrame([(1, "a", "x, y"), (2, "a", "z"), (2, "b", "z")], "id int, town string, tags string")
    normalize_and_write(df, ["id"], [FD(["id"], ["town"]), FD(["id"], ["tags"])], scratch)
    found = {tuple(r["rhs"]): (r["groups"], r["violating_groups"], r["holds"]) for r in spark.read.parquet(f"{scratch}/dependencies").collect()}
    assert found == {("town",): (2, 1, False), ("tags",): (2, 0, True)}
    assert spark.read.parquet(f"{scratch}/lost_fds").count() == 0


def test_first_normal_form_is_written_and_checked(spark, data_root):
    path = f"{data_root}/odd"
    folder = job_dir(spark, "orders_1nf", path)
    text = cafe.orders_to_1nf(spark, path)
    assert text.count() == sum(spark.read.parquet(f"{folder}/relations/{r['relation']}").count() for r in text.select("relation").distinct().collect())
    assert {r["column"]: r["lost_elements"] for r in spark.read.parquet(f"{folder}/lost_elements").collect()} == dict.fromkeys(cafe.PACKED, 0)
    assert all(r["mismatched"] == 0 < r["determinants"] for r in cafe.verify_orders_1nf_children(spark, path).collect())


def test_a_wrong_child_table_is_found(spark):
    df = spark.createDataFrame([(1, "{a, b}"), (1, "b"), (2, "c"), (3, None), (4, "{}"), (5, "d")], "k int, tags string")
    child = spark.createDataFrame([(1, "a"), (1, "b"), (2, "x"), (4, "e")], "k int, tags string")
    assert tuple(cafe.compare_child(df, "tags", ["k"], child).first()) == ("tags", 4, 3, 1)
