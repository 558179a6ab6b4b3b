"""Row-level dependency checks: 1NF cells, FDs, MVDs, keys, and table profiles.

Each check returns a DataFrame of evidence; nothing is collected. Nulls are
values equal to themselves: Spark's grouping and ``count(DISTINCT struct(...))``
already treat them that way.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relnorm.functions.cells import NONE_TOKEN, NULL_TOKEN, is_multivalued, string_columns, trim_unicode
from relnorm.model import FD, MVD, check_columns
from relnorm.operators.relational import row_fingerprint


# Wider right sides are compared by fingerprint.
MOST_COMPARED = 3


def _str_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def combine_scalars(**values: DataFrame) -> DataFrame:
    """One row from several one-row, one-column DataFrames, named by keyword.

    The scalars are unioned as tagged rows and folded by one small
    aggregate, so no join is needed to put them side by side.
    """
    tagged = union_all([
        v.select(F.lit(name).alias("__name"), F.col(v.columns[0]).cast("decimal(38,0)").alias("__value"))
        for name, v in values.items()
    ])
    return tagged.agg(*[F.max(F.when(F.col("__name") == name, F.col("__value"))).alias(name) for name in values])


def check_1nf(df: DataFrame, columns: Sequence[str] | None = None, delimiter: str = ",") -> DataFrame:
    """Per column: how many cells are multivalued, and whether the column is a list.

    One scan and one aggregate for all columns; non-string columns count 0.
    Rows come out in table order.
    """
    columns = list(columns or df.columns)
    text = set(string_columns(df))
    aggs = [
        (F.count_if(is_multivalued(c, delimiter)) if c in text else F.lit(0)).cast("bigint").alias(f"c{i}")
        for i, c in enumerate(columns)
    ]
    counts = df.agg(*aggs)
    stacked = F.inline(
        F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"), F.col(f"c{i}").alias("multivalued_cells")) for i, c in enumerate(columns)])
    )
    return (
        counts.select(stacked)
        .withColumn("is_list", F.col("multivalued_cells") > 0)
        .orderBy("position")
        .drop("position")
    )


def fd_groups(df: DataFrame, lhs: Sequence[str], rhs: Sequence[str]) -> DataFrame:
    """One row per lhs value: ``variants`` (distinct rhs tuples) and ``lines`` (rows).

    Two aggregations: on (lhs, rhs) and then on lhs. Both combine map-side,
    so a hot lhs value is already reduced to its distinct rhs tuples before
    the second shuffle. A right side of more than ``MOST_COMPARED`` columns is
    compared by its 128-bit fingerprint.
    """
    lhs, rhs = list(lhs), [c for c in rhs if c not in lhs]
    check_columns(df.columns, lhs, rhs)
    if len(rhs) > MOST_COMPARED:
        df, rhs = df.select(*lhs, row_fingerprint(rhs).alias("__mark")), ["__mark"]
    pairs = df.groupBy(*lhs, *rhs).agg(F.count(F.lit(1)).alias("__n"))
    return pairs.groupBy(*lhs).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("__n").cast("bigint").alias("lines")
    )


def fd_sides(df: DataFrame, fd: FD, retired: Sequence[str] = ()) -> DataFrame:
    """One row per left side: ``lines``, whether the right side differs (``broken``), and whether it does without the ``retired`` columns (``bad``).

    A right side differs if the least and greatest of its 64-bit hashes do, so
    one shuffle of fixed-size rows is enough. Hashes are only compared within
    a group: one with different right sides passes for whole with probability 2^-64.
    """
    rhs = [c for c in fd.rhs if c not in fd.lhs]
    check_columns(df.columns, fd.lhs, rhs)
    left = [] if set(fd.lhs) & set(retired) else [c for c in rhs if c not in retired]
    sides = {name: columns for name, columns in (("__left", left), ("__gone", [c for c in rhs if c not in left])) if columns}
    marked = df.select(*fd.lhs, *(row_fingerprint(columns)["h1"].alias(name) for name, columns in sides.items()))
    differ = {name: F.min(name) != F.max(name) for name in sides}
    broken = reduce(lambda a, b: a | b, differ.values(), F.lit(False))
    return marked.groupBy(*fd.lhs).agg(F.count(F.lit(1)).alias("lines"), broken.alias("broken"), differ.get("__left", F.lit(False)).alias("bad"))


def check_fd(df: DataFrame, lhs: Sequence[str], rhs: Sequence[str]) -> DataFrame:
    """Violations of ``lhs -> rhs``: lhs values with more than one distinct rhs tuple.

    Columns: the lhs columns, variants, lines. Empty exactly when the FD holds.
    """
    return fd_groups(df, lhs, rhs).filter(F.col("variants") > 1)


def fd_summary(df: DataFrame, fd: FD) -> DataFrame:
    """One row for an FD: rows, groups, violating_groups, distinct_pairs, holds."""
    g = fd_groups(df, fd.lhs, fd.rhs)
    return g.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("groups"),
        F.count_if(F.col("variants") > 1).cast("bigint").alias("violating_groups"),
        F.coalesce(F.sum("variants"), F.lit(0)).cast("bigint").alias("distinct_pairs"),
    ).select(
        _str_array(fd.lhs).alias("lhs"),
        _str_array([c for c in fd.rhs if c not in fd.lhs]).alias("rhs"),
        "*",
        (F.col("violating_groups") == 0).alias("holds"),
    )


def fd_summaries(df: DataFrame, fds: Sequence[FD]) -> DataFrame:
    """``fd_summary`` for several FDs in one job (a union of pruned aggregates)."""
    return union_all([fd_summary(df, fd) for fd in fds])


def mvd_groups(df: DataFrame, lhs: Sequence[str], rhs: Sequence[str], rest: Sequence[str] | None = None, is_set: bool = False) -> DataFrame:
    """Per lhs value on distinct rows: rows, left (distinct rhs), right (distinct rest), holds.

    ``lhs ->> rhs`` holds in a group when its distinct rows equal distinct rhs
    times distinct rest. Rows are counted per (lhs, rhs) and per (lhs, rest)
    before they are shuffled. ``is_set`` says that these columns of ``df``
    have no repeated row, which saves the shuffle that removes them.
    """
    lhs, rhs = list(lhs), list(rhs)
    rest = list(rest) if rest is not None else [c for c in df.columns if c not in lhs and c not in rhs]
    check_columns(df.columns, lhs, rhs, rest)
    own, others = list(dict.fromkeys([*lhs, *rhs])), list(dict.fromkeys([*lhs, *rest]))
    rows = df.select(*dict.fromkeys([*own, *rest]))
    lefts = (rows if is_set else rows.distinct()).groupBy(*own).agg(F.count(F.lit(1)).alias("__n"))
    rights = rows.select(*others).distinct()
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    both = lefts.select(*lhs, F.col("__n").alias("__rows"), one.alias("__left"), zero.alias("__right")).unionByName(
        rights.select(*lhs, zero.alias("__rows"), zero.alias("__left"), one.alias("__right")))
    g = both.groupBy(*lhs).agg(*(F.coalesce(F.sum(f"__{c}"), zero).alias(c) for c in ("rows", "left", "right")))
    return g.withColumn("holds", F.col("rows") == F.col("left") * F.col("right"))


def check_mvd(df: DataFrame, mvd: MVD, rest: Sequence[str] | None = None) -> DataFrame:
    """Groups where ``lhs ->> rhs`` fails. Empty exactly when the MVD holds."""
    return mvd_groups(df, mvd.lhs, mvd.rhs, rest).filter(~F.col("holds"))


def mvd_partners(df: DataFrame, mvd: MVD, rest: Sequence[str] | None = None, is_set: bool = False) -> DataFrame:
    """Per left and right value: ``partners``, which tells apart the sets of remaining values that they occur with.

    It is the set's size and a 128-bit fingerprint of its members, so a large
    set is never built. ``is_set`` says that no row of ``df`` repeats.
    """
    sides = list(dict.fromkeys([*mvd.lhs, *mvd.rhs]))
    rest = list(rest) if rest is not None else [c for c in df.columns if c not in sides]
    check_columns(df.columns, sides, rest)
    rows = df.select(*sides, row_fingerprint(rest).alias("__mark"))
    seen = (rows if is_set else rows.distinct()).groupBy(*sides).agg(
        F.count(F.lit(1)).alias("__n"), F.bit_xor("__mark.h1").alias("__h1"), F.bit_xor("__mark.h2").alias("__h2"))
    return seen.select(*sides, F.struct("__n", "__h1", "__h2").alias("partners"))


def partners_summary(partners: DataFrame, lhs: Sequence[str]) -> DataFrame:
    """One row: groups, violating_groups, holds. An MVD holds in a group if all its right values have the same partners."""
    parts = [f"partners.{c}" for c in ("__n", "__h1", "__h2")]
    differ = reduce(lambda a, b: a | b, [F.min(c) != F.max(c) for c in parts])
    return partners.groupBy(*lhs).agg(differ.alias("__differ")).agg(
        F.count(F.lit(1)).cast("bigint").alias("groups"),
        F.count_if("__differ").cast("bigint").alias("violating_groups"),
    ).withColumn("holds", F.col("violating_groups") == 0)


def mvd_summary(df: DataFrame, mvd: MVD, rest: Sequence[str] | None = None, is_set: bool = False) -> DataFrame:
    """One row: groups, violating_groups, holds."""
    return partners_summary(mvd_partners(df, mvd, rest, is_set), mvd.lhs)


def key_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key value: distinct_rows (distinct full rows), lines (all rows), null_key.

    Rows with the same key are told apart by a 128-bit fingerprint of their
    other columns, so only that and the key are shuffled.
    """
    key = list(key)
    check_columns(df.columns, key)
    mark = row_fingerprint([c for c in df.columns if c not in key]).alias("__mark")
    rows = df.select(*key, mark).groupBy(*key, "__mark").agg(F.count(F.lit(1)).alias("__n"))
    g = rows.groupBy(*key).agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"), F.sum("__n").cast("bigint").alias("lines")
    )
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    return g.withColumn("null_key", null_key)


def check_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one distinct row, or with a null key column."""
    return key_groups(df, key).filter((F.col("distinct_rows") > 1) | F.col("null_key"))


def key_summary(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: violations (repeated key values plus distinct rows with a null key), holds."""
    g = key_groups(df, key)
    v = g.agg(
        F.coalesce(
            F.sum(F.when(F.col("null_key"), F.col("distinct_rows")).otherwise(F.lit(0)) + (F.col("distinct_rows") > 1).cast("int")),
            F.lit(0),
        ).cast("bigint").alias("violations")
    )
    return v.withColumn("holds", F.col("violations") == 0)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column in table order: distinct_values (non-null), nulls, rows, unique.

    ``unique`` is true when the column has no null and as many distinct
    values as the table has distinct rows. Each column is its own pruned
    aggregate, so the scan reads every column once and no row is copied per
    column.
    """
    cols = list(df.columns)
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).cast("bigint").alias("__table_rows"))
    per_col = []
    for i, c in enumerate(cols):
        counts = df.groupBy(c).agg(F.count(F.lit(1)).alias("__n"))
        per_col.append(
            counts.agg(
                F.count(F.col(c)).cast("bigint").alias("distinct_values"),
                F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("nulls"),
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
            ).select(F.lit(i).alias("position"), F.lit(c).alias("column"), "*")
        )
    # The table's distinct-row count rides along as an extra summary row at
    # position -1; a window over these few summary rows spreads it to all.
    summary = union_all(per_col).unionByName(
        distinct_rows.select(
            F.lit(-1).alias("position"), F.lit(None).cast("string").alias("column"),
            F.col("__table_rows").alias("distinct_values"), F.lit(0).cast("bigint").alias("nulls"), F.lit(0).cast("bigint").alias("rows"),
        )
    )
    table_rows = F.max(F.when(F.col("position") == -1, F.col("distinct_values"))).over(Window.partitionBy())
    return (
        summary.withColumn("__table_rows", table_rows)
        .filter(F.col("position") >= 0)
        .withColumn("unique", (F.col("nulls") == 0) & (F.col("distinct_values") == F.col("__table_rows")))
        .orderBy("position")
        .select("column", "distinct_values", "nulls", "rows", "unique")
    )


def profile_null_tokens(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: real nulls, cells reading NULL or NONE, blank cells, padded cells.

    Tokens are compared after trimming Unicode white space, case-sensitively.
    One scan, one aggregate.
    """
    columns = list(columns or string_columns(df))
    aggs = []
    for i, c in enumerate(columns):
        t = trim_unicode(c)
        aggs += [
            F.count_if(F.col(c).isNull()).cast("bigint").alias(f"n{i}"),
            F.count_if(t == F.lit(NULL_TOKEN)).cast("bigint").alias(f"t{i}"),
            F.count_if(t == F.lit(NONE_TOKEN)).cast("bigint").alias(f"o{i}"),
            F.count_if(t == F.lit("")).cast("bigint").alias(f"b{i}"),
            F.count_if(t != F.col(c)).cast("bigint").alias(f"p{i}"),
        ]
    counts = df.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("position"), F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls"),
                    F.col(f"t{i}").alias("null_token"), F.col(f"o{i}").alias("none_token"),
                    F.col(f"b{i}").alias("blank"), F.col(f"p{i}").alias("padded"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return counts.select(stacked).orderBy("position").drop("position")


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, rows, distinct_rows (all columns, null equal), repeated.

    Rows are told apart by a 128-bit fingerprint, so a task holds no whole row.
    """
    g = df.select(row_fingerprint(df.columns).alias("__mark")).groupBy("__mark").agg(F.count(F.lit(1)).alias("__n"))
    return g.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated"))


def missing_references(source: DataFrame, column: str, target: DataFrame, target_column: str,
                       source_label: str, target_label: str, skip: Column | None = None) -> DataFrame:
    """One row: distinct values of ``source.column`` absent from the target, and their rows.

    Nulls are skipped; ``skip`` drops further sentinel values. The source is
    reduced to one row per value before the anti-join, so only distinct
    values cross the shuffle.
    """
    s = source.select(F.col(column).alias("__v")).filter(F.col("__v").isNotNull())
    if skip is not None:
        s = s.filter(~skip)
    counts = s.groupBy("__v").agg(F.count(F.lit(1)).alias("__n"))
    t = target.select(F.col(target_column).alias("__t")).filter(F.col("__t").isNotNull()).distinct()
    absent = counts.join(t, counts["__v"] == t["__t"], "left_anti")
    return absent.agg(
        F.count(F.lit(1)).cast("bigint").alias("missing_values"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("missing_rows"),
    ).select(F.lit(source_label).alias("source"), F.lit(target_label).alias("target"), "missing_values", "missing_rows")
