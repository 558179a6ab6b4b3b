"""Merging a later batch gives the same relations as normalizing everything at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from relnorm.plans import cafe
from relnorm.model import FD
from relnorm.plans.incremental import RelationStore, merge_batch, write_initial
from relnorm.plans.pipeline import normalize_and_write, prepare_rows
from relnorm.sources.buckets import BucketStore


def test_upsert_equals_full_rebuild(spark, data_root, scratch):
    df = spark.read.parquet(f"{data_root}/sf0.01/{cafe.TABLE}.parquet")
    new = F.col(cafe.EXPORT_TIME) >= F.lit(cafe.BATCH_START).cast("timestamp")
    store = write_initial(df.filter(~new), cafe.KEY, cafe.FDS, f"{scratch}/upsert", drop=[cafe.EXPORT_TIME])
    store = merge_batch(store, df.filter(new))
    merged = {r["relation"]: r["row_count"] for r in store.row_counts().collect()}
    again = merge_batch(store, df.filter(new))
    assert {r["relation"]: r["row_count"] for r in again.row_counts().collect()} == merged
    n, summary = normalize_and_write(prepare_rows(df, drop=[cafe.EXPORT_TIME]), cafe.KEY, cafe.FDS, f"{scratch}/full")
    full = {r["relation"]: r["row_count"] for r in summary.collect()}
    full["quarantine"] = n.quarantine.count()
    assert merged == full
    for name in full:
        if name == "quarantine":
            continue
        a = store.relation(name)
        b = spark.read.parquet(f"{scratch}/full/relations/{name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def files_of(store):
    """Every table's bucket folders."""
    return {(name, b, folder) for name, folders in store.tables.folders.items() for b, folder in folders.items()}


def test_small_batches_leave_other_buckets_alone(spark, data_root, scratch):
    df = spark.read.parquet(f"{data_root}/sf0.001/{cafe.TABLE}.parquet")
    order = df.groupBy("order_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "order_id").first()["order_id"]
    store = write_initial(df.where(F.col("order_id") != order), cafe.KEY, cafe.FDS, f"{scratch}/one", drop=[cafe.EXPORT_TIME])
    before = files_of(store)
    merge_batch(store, df.where(F.col("order_id") == order))
    changed = {name for name, *_ in before - files_of(store)}
    by_order = {(name, b) for name, b, _ in before - files_of(store) if name in ("kept", "order_id_relation", "groups_order_id")}
    assert changed and len(by_order) <= 3
    after = files_of(store)
    merge_batch(store, df.where(F.col("order_id") == order))
    assert files_of(store) == after
    assert files_of(RelationStore(BucketStore.open(spark, f"{scratch}/one"), store.key, store.fds, store.drop, store.lists, store.relations)) == after


def test_batches_that_break_groups(spark, scratch):
    """One row at a time gives the same as all rows at once, whichever groups it breaks and whatever becomes a list."""
    rows = [(1, 1, "a", "x"), (2, 1, "a", "x"), (3, 2, "b", None), (1, 1, "a", "x"), (4, 1, "c", "x"), (3, 2, "b", "y"), (5, 3, "d", "{p, q}"), (6, None, "e", "z"), (7, None, "f", "z")]
    df = spark.createDataFrame(rows, "id int, shop int, town string, tags string")
    key, fds = ["id"], [FD(["id"], ["shop", "tags"]), FD(["shop"], ["town"])]
    store = write_initial(df.limit(0), key, fds, f"{scratch}/steps", buckets=4)
    for row in rows:
        store = merge_batch(store, spark.createDataFrame([row], df.schema))
    whole = write_initial(df, key, fds, f"{scratch}/whole", buckets=4)
    assert set(store.relations) == set(whole.relations) and whole.relation("quarantine").count() > 0
    for name in (*whole.relations, "kept", "quarantine"):
        assert sorted(map(repr, store.relation(name).collect())) == sorted(map(repr, whole.relation(name).collect())), name
