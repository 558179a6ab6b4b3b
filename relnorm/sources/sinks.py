"""Writing relations: one table per relation, profiles, table definitions, round trips."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relnorm.model import Relation
from relnorm.operators.checks import union_all
from relnorm.session import materialize, stage


def _str_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def write_relations(relations: Iterable[Relation], out_dir: str) -> dict[str, Relation]:
    """Write each relation as its own Parquet table under ``out_dir/<name>``.

    Each write replaces what an earlier or interrupted run left at that path,
    so a rerun never doubles rows. Returns the relations re-pointed at the
    written tables.
    """
    written: dict[str, Relation] = {}
    for r in relations:
        written[r.name] = Relation(r.name, materialize(r.df, f"{out_dir.rstrip('/')}/{r.name}"), r.key)
    return written


def relation_summary(relations: Iterable[Relation], extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per relation: relation, key_columns, columns, row_count (one job)."""
    rows = []
    for r in relations:
        cols = [F.lit(r.name).alias("relation"), _str_array(r.key).alias("key_columns"), _str_array(r.columns).alias("columns"),
                F.col("row_count")]
        if extra:
            cols += [v.alias(k) for k, v in extra.items()]
        rows.append(r.df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(*cols))
    return union_all(rows)


def relation_rows_text(relations: Iterable[Relation]) -> DataFrame:
    """One row per relation and row: relation, row_text (values joined by '|', null as \\N)."""
    from relnorm.functions.cells import row_text

    return union_all([r.df.select(F.lit(r.name).alias("relation"), row_text(r.df).alias("row_text")) for r in relations])


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_definition(rel: Relation) -> str:
    """CREATE TABLE text with quoted names, the columns' Spark types and the key."""
    cols = [f"  {quote_name(f.name)} {f.dataType.simpleString().upper()}" for f in rel.df.schema.fields]
    if rel.key:
        cols.append(f"  PRIMARY KEY ({', '.join(quote_name(k) for k in rel.key)})")
    return f"CREATE TABLE {quote_name(rel.name)} (\n" + ",\n".join(cols) + "\n)"


def relation_profile(rel: Relation) -> DataFrame:
    """One row per column: relation, column, position, spark_type, max_length, null_count,
    key_position, key_ok. One aggregate for the column profile and one for the key check."""
    df = rel.df
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.max(F.length(F.col(f.name))).cast("int").alias(f"l{i}"))
        else:
            aggs.append(F.lit(None).cast("int").alias(f"l{i}"))
        aggs.append(F.count_if(F.col(f.name).isNull()).cast("bigint").alias(f"n{i}"))
    prof = df.agg(*aggs)
    key = list(rel.key)
    key_null = F.lit(False)
    for k in key:
        key_null = key_null | F.col(k).isNull()
    key_stats = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"), F.max(key_null.cast("int")).alias("__kn")).agg(
        F.coalesce(F.max("__n"), F.lit(0)).alias("__max"), F.coalesce(F.max("__kn"), F.lit(0)).alias("__anynull")
    )
    key_ok = key_stats.select(((F.col("__max") <= 1) & (F.col("__anynull") == 0)).alias("key_ok"))
    stacked = F.inline(F.array(*[
        F.struct(
            F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"), F.lit(f.dataType.simpleString()).alias("spark_type"),
            F.col(f"l{i}").alias("max_length"), F.col(f"n{i}").alias("null_count"),
            F.lit(key.index(f.name) + 1 if f.name in key else None).cast("int").alias("key_position"),
        )
        for i, f in enumerate(fields)
    ]))
    per_col = prof.select(stacked)
    # key_ok is one value per relation; a union with a tagged row and a
    # window over these few profile rows attaches it to every column row.
    from pyspark.sql import Window

    tagged = per_col.withColumn("__ok", F.lit(None).cast("boolean")).unionByName(
        key_ok.select(
            F.lit(None).cast("string").alias("column"), F.lit(None).cast("int").alias("position"),
            F.lit(None).cast("string").alias("spark_type"), F.lit(None).cast("int").alias("max_length"),
            F.lit(None).cast("bigint").alias("null_count"), F.lit(None).cast("int").alias("key_position"),
            F.col("key_ok").alias("__ok"),
        )
    )
    ok = F.max(F.col("__ok").cast("int")).over(Window.partitionBy()) == 1
    return tagged.withColumn("key_ok", ok).filter(F.col("column").isNotNull()).select(
        F.lit(rel.name).alias("relation"), "column", "position", "spark_type", "max_length", "null_count", "key_position", "key_ok"
    )


def publish_relations(spark: SparkSession, relations: Iterable[Relation], location: str, database: str) -> tuple[DataFrame, DataFrame]:
    """Profile each relation, check its key on the rows, then create it as a table of ``database``.

    Each relation is computed once, and the profile, the check and the table read its rows.
    A relation whose key fails the check is not created. Each created table
    is external at ``location/<name>``, carries its key and definition as
    table properties, and replaces an earlier table of the same name, so give
    a database that holds nothing else. Returns the profile and the
    definitions (relation, created, definition), which are also written to
    ``profile`` and ``definitions`` at the location.
    """
    relations, location = [Relation(r.name, stage(r.df), r.key) for r in relations], location.rstrip("/")
    profile = materialize(union_all([relation_profile(r) for r in relations]), f"{location}/profile")
    right = {r["relation"] for r in profile.where("key_ok").select("relation").distinct().collect()}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")
    for r in (r for r in relations if r.name in right):
        name = f"{quote_name(database)}.{quote_name(r.name)}"
        r.df.write.mode("overwrite").option("path", f"{location}/{r.name}").saveAsTable(name)
        props = {"relnorm.primary_key": ",".join(r.key), "relnorm.definition": table_definition(r)}
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({', '.join(_prop(k, v) for k, v in props.items())})")
    definitions = spark.createDataFrame([(r.name, r.name in right, table_definition(r)) for r in relations], "relation string, created boolean, definition string")
    return profile, materialize(definitions.coalesce(1), f"{location}/definitions")


def _prop(k: str, v: str) -> str:
    esc = v.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{k}' = '{esc}'"


def roundtrip(relations: Iterable[Relation], out_dir: str) -> DataFrame:
    """Write each relation, read it back and compare.

    One row per relation: relation, written_rows, read_rows, missing, extra,
    types_kept, key_ok. Rows compare as sets with null equal to null.
    """
    from relnorm.operators.relational import lossless_counts

    rows = []
    for r in relations:
        path = f"{out_dir.rstrip('/')}/{r.name}"
        r.df.write.mode("overwrite").parquet(path)
        back = r.df.sparkSession.read.parquet(path)
        types_kept = [(f.name, f.dataType) for f in back.schema.fields] == [(f.name, f.dataType) for f in r.df.schema.fields]
        counts = lossless_counts(r.df, back.select(*r.df.columns)) if types_kept else lossless_counts(r.df, back.select(*[F.col(c).cast(r.df.schema[c].dataType) for c in r.df.columns]))
        written = r.df.agg(F.count(F.lit(1)).cast("bigint").alias("v"))
        read = back.agg(F.count(F.lit(1)).cast("bigint").alias("v"))
        key = list(r.key)
        key_null = F.lit(False)
        for k in key:
            key_null = key_null | F.col(k).isNull()
        key_bad = back.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"), F.max(key_null.cast("int")).alias("__kn")).agg(
            F.coalesce(F.sum(F.when((F.col("__n") > 1) | (F.col("__kn") == 1), 1).otherwise(0)), F.lit(0)).alias("v")
        )
        from relnorm.operators.checks import combine_scalars

        both = combine_scalars(
            written=written, read=read,
            missing=counts.select("missing"), extra=counts.select("spurious"), key_bad=key_bad,
        )
        rows.append(both.select(
            F.lit(r.name).alias("relation"), F.col("written").cast("bigint").alias("written_rows"),
            F.col("read").cast("bigint").alias("read_rows"), F.col("missing").cast("bigint").alias("missing"),
            F.col("extra").cast("bigint").alias("extra"), F.lit(types_kept).alias("types_kept"),
            (F.col("key_bad") == 0).alias("key_ok"),
        ))
    return union_all(rows)
