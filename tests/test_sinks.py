"""Writing relations: round trips keep values and types; publishing checks keys first."""

from __future__ import annotations

from relnorm.model import Relation
from relnorm.sources import sinks
from relnorm.sources.sinks import publish_relations, roundtrip, table_definition


def test_roundtrip_keeps_padding_and_nulls(spark, scratch):
    df = spark.createDataFrame([(1, " padded "), (2, None)], "k bigint, v string")
    rel = Relation("t", df, ("k",))
    first = roundtrip([rel], scratch).first()
    second = roundtrip([rel], scratch).first()
    for r in (first, second):
        assert (r["written_rows"], r["read_rows"], r["missing"], r["extra"], r["types_kept"], r["key_ok"]) == (2, 2, 0, 0, True, True)


def test_publish_skips_relation_with_broken_key(spark, scratch):
    good = Relation("good_rel", spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string"), ("k",))
    bad = Relation("bad_rel", spark.createDataFrame([(1, "a"), (1, "b")], "k bigint, v string"), ("k",))
    profile, definitions = publish_relations(spark, [good, bad], scratch, "relnorm_test")
    ok = {r["relation"]: r["key_ok"] for r in profile.collect()}
    assert ok == {"good_rel": True, "bad_rel": False}
    assert spark.catalog.tableExists("relnorm_test.good_rel") and not spark.catalog.tableExists("relnorm_test.bad_rel")
    stored = {r["relation"]: r for r in spark.read.parquet(f"{scratch}/definitions").collect()}
    assert [tuple(r) for r in definitions.collect()] == [tuple(r) for r in stored.values()]
    assert "PRIMARY KEY (`k`)" in stored["good_rel"]["definition"] and not stored["bad_rel"]["created"]
    assert table_definition(good).startswith("CREATE TABLE `good_rel`")
    lengths = {r["column"]: r["max_length"] for r in profile.filter("relation = 'good_rel'").collect()}
    assert lengths == {"k": None, "v": 1}


def test_published_relations_are_computed_once(spark, scratch, monkeypatch):
    profiled, profile = [], sinks.relation_profile
    monkeypatch.setattr(sinks, "relation_profile", lambda r: profiled.append(r) or profile(r))
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "a int, note string")
    sinks.publish_relations(spark, [Relation("once", rows.distinct(), ("a",))], scratch, "relnorm_once")
    assert "Aggregate" not in profiled[0].df._jdf.queryExecution().optimizedPlan().toString()
    assert spark.table("relnorm_once.once").count() == 2


def test_written_relations_are_packed_tightly(spark, scratch):
    written = sinks.write_relations([Relation("t", spark.range(3), ("id",))], scratch)
    assert all(f.endswith(".zstd.parquet") for f in written["t"].df.inputFiles())
