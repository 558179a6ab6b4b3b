"""Cell functions: trimming, brace cleaning, splitting packed lists, row text."""

from __future__ import annotations

from pyspark.sql import functions as F

from relnorm.functions.cells import clean_cell, is_multivalued, row_text, split_cell, trim_unicode


def test_trim_removes_unicode_space(spark):
    df = spark.createDataFrame([(" a b\u00a0",), ("\u2003x\t",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(trim_unicode("s")).collect()]
    assert got == ["a b", "x", None, ""]


def test_clean_and_split_packed_cells(spark):
    cells = ["{a, b}", "{b,a,a}", "{a}\u00a0", "{}", None, "NONE", " {Ice , Oat} "]
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    got = df.select(clean_cell("s").alias("c"), split_cell("s").alias("e")).collect()
    assert [r["c"] for r in got] == ["a, b", "b,a,a", "a", "", None, "NONE", "Ice , Oat"]
    assert [r["e"] for r in got] == [["a", "b"], ["b", "a", "a"], ["a"], [], None, ["NONE"], ["Ice", "Oat"]]


def test_split_matches_python_rule(spark):
    # Made-up packed cells with odd spacing, including no-break spaces.
    cells = ["{x,\u00a0y ,, z}", "{ , }", "plain", "{q}{r}", "a,b"]
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    got = [r[0] for r in df.select(split_cell("s")).collect()]
    want = [[p.strip() for p in c.replace("{", "").replace("}", "").split(",") if p.strip()] for c in cells]
    assert got == want


def test_multivalued_only_for_text_with_comma(spark):
    df = spark.createDataFrame([("a,b",), ("{a}",), (None,), ("x",)], "s string")
    assert [r[0] for r in df.select(is_multivalued("s")).collect()] == [True, False, False, False]


def test_row_text_nulls_and_timestamps(spark):
    df = spark.createDataFrame([(1, None, "x")], "a int, b string, c string").withColumn(
        "t", F.to_timestamp(F.lit("2024-01-02 03:04:05.123456")))
    assert df.select(row_text(df)).first()[0] == "1|\\N|x|2024-01-02 03:04:05.123456"
