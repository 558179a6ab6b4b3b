"""Table definitions with primary and foreign keys, for loading relations into a relational database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relnorm.model import Relation
from relnorm.operators.checks import union_all

LEAST_TEXT = 255


def incomplete_key(relation: Relation) -> Column:
    """Whether a row has a null in its key."""
    return F.exists(F.array(*(F.col(k).isNull() for k in relation.key)), lambda null: null)


def in_loading_order(relations: Sequence[Relation]) -> list[Relation]:
    """The relations with each after those whose keys it has, else in their own order; of relations that refer to each other, the first comes first."""
    left, out = list(relations), []
    while left:
        free = [r for r in left if not any(set(o.key) <= set(r.columns) for o in left if o is not r)]
        out.append((free or left)[0])
        left.remove(out[-1])
    return out


def references(relations: Sequence[Relation]) -> list[tuple[int, int]]:
    """Pairs of places (from, to): the first relation has the key columns of the second, an earlier one, and only values that occur there.

    The values are compared in one job, and only a count per pair returns.
    Rows with a null among these columns refer to nothing.
    """
    pairs = [(i, j) for i, r in enumerate(relations) for j, earlier in enumerate(relations[:i]) if set(earlier.key) <= set(r.columns)]
    if not pairs:
        return []
    absent = [relations[i].df.select(*relations[j].key).na.drop().distinct().join(relations[j].df.select(*relations[j].key), list(relations[j].key), "left_anti")
              .agg(F.count("*").alias("n")).select(F.lit(place).alias("place"), "n") for place, (i, j) in enumerate(pairs)]
    return [pairs[r["place"]] for r in sorted(union_all(absent).collect()) if not r["n"]]


def sql_type(field: T.StructField, longest: int | None) -> str:
    """Text columns get room for their longest value and at least ``LEAST_TEXT`` characters."""
    return f"VARCHAR({max(LEAST_TEXT, longest or 0)})" if isinstance(field.dataType, T.StringType) else field.dataType.simpleString().upper()


def schema_script(relations: Sequence[Relation]) -> DataFrame:
    """One row per relation, in the order to load them: position, relation, null_keys (rows a database would refuse), definition."""
    def quoted(columns: Sequence[str]) -> str:
        return ", ".join('"' + c.replace('"', '""') + '"' for c in columns)

    relations = in_loading_order(relations)
    facts = union_all([r.df.agg(
        F.count_if(incomplete_key(r)).alias("null_keys"),
        F.array(*(F.max(F.length(f.name)) if isinstance(f.dataType, T.StringType) else F.lit(None).cast("int") for f in r.df.schema)).alias("longest"),
    ).select(F.lit(i).alias("place"), "*") for i, r in enumerate(relations)]).collect()
    refers, rows = references(relations), []
    for place, null_keys, longest in sorted(facts, key=lambda f: f["place"]):
        r = relations[place]
        items = [f"{quoted([f.name])} {sql_type(f, n)}" for f, n in zip(r.df.schema, longest, strict=True)]
        items.append(f"PRIMARY KEY ({quoted(r.key)})")
        items += [f"FOREIGN KEY ({quoted(relations[j].key)}) REFERENCES {quoted([relations[j].name])} ({quoted(relations[j].key)})" for i, j in refers if i == place]
        rows.append((place + 1, r.name, null_keys, f"CREATE TABLE {quoted([r.name])} (\n    " + ",\n    ".join(items) + "\n);"))
    return relations[0].df.sparkSession.createDataFrame(rows, "position int, relation string, null_keys bigint, definition string")


def write_script(script: DataFrame, path: str) -> None:
    """The definitions in order as one text file under ``path``, replacing an earlier one."""
    script.coalesce(1).sortWithinPartitions("position").select("definition").write.mode("overwrite").text(path)
