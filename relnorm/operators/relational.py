"""Projections, null-safe joins and set comparison of relations.

Null equals null everywhere here, as in SQL set operations: joins use ``<=>``
and set comparison groups on all columns, which treats nulls as one value.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relnorm.model import Relation
from relnorm.session import stage

# Up to so many values are sent to every task.
MOST_SENT = 2_000_000


def project_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` and remove duplicate rows: the core of every split."""
    return df.select(*[F.col(c) for c in columns]).distinct()


def project_remainder(df: DataFrame, moved: Sequence[str]) -> DataFrame:
    """Drop the columns that moved to another relation and remove duplicates."""
    return df.drop(*moved).distinct()


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a null in any of ``columns`` (all columns by default)."""
    return df.na.drop("any", subset=list(columns) if columns else None)


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on shared column names with null equal to null; keeps one copy of ``on``.

    The right side's join columns are renamed first, so projections of one
    DataFrame join without ambiguous references.
    """
    on = list(on)
    if not on:
        raise ValueError("a natural join needs at least one shared column")
    renamed = {c: f"__r_{c}" for c in on}
    r = right.select(*[F.col(c).alias(renamed[c]) if c in renamed else F.col(c) for c in right.columns])
    cond = [F.col(c).eqNullSafe(F.col(renamed[c])) for c in on]
    cond_all: Column = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    joined = left.join(r, cond_all, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*renamed.values())


def few(rows: DataFrame) -> DataFrame:
    """``rows`` to look up: sent to every task unless they are many, so that what is searched is not shuffled."""
    return F.broadcast(rows) if rows.count() <= MOST_SENT else rows


def natural_join(relations: Sequence[DataFrame | Relation]) -> DataFrame:
    """Natural join of relations, null equal to null, in a connected order.

    Starts from the relation with the widest key (the one that holds the
    table's key after a synthesis) and repeatedly joins a relation that
    shares columns with what has been joined so far, preferring one whose
    shared columns contain its key: a lookup join that cannot grow the row
    count.
    """
    rels = [r if isinstance(r, Relation) else Relation(f"r{i}", r, tuple(r.columns)) for i, r in enumerate(relations)]
    if not rels:
        raise ValueError("nothing to join")
    rels.sort(key=lambda r: (-len(r.key), -len(r.columns)))
    current = rels[0].df
    have = list(rels[0].columns)
    pending = rels[1:]
    while pending:
        best = None
        for r in pending:
            shared = [c for c in r.columns if c in have]
            if not shared:
                continue
            lookup = set(r.key) <= set(shared)
            rank = (0 if lookup else 1, -len(shared))
            if best is None or rank < best[0]:
                best = (rank, r, shared)
        if best is None:
            raise ValueError("relations are not connected by shared columns")
        _, r, shared = best
        current = null_safe_join(current, r.df, shared)
        have += [c for c in r.columns if c not in have]
        pending.remove(r)
    return current


def compare_relations(original: DataFrame, other: DataFrame) -> DataFrame:
    """Rows in exactly one of two tables, as sets, tagged ``missing`` or ``spurious``.

    ``missing`` rows are only in ``original``; ``spurious`` rows only in ``other``.
    One shuffle: both sides are tagged, unioned and grouped on every column.
    """
    cols = list(original.columns)
    tagged = _tag_sides(original, other.select(*cols))
    return tagged.filter(F.col("__o") != F.col("__r")).select(
        *cols, F.when(F.col("__o") == 1, F.lit("missing")).otherwise(F.lit("spurious")).alias("side")
    )


def compare_sets(original: DataFrame, other: DataFrame) -> DataFrame:
    """``compare_relations`` of two tables without repeated rows, where ``other`` may be much larger.

    A task keeps only its share of ``original`` in memory and reads through ``other``.
    """
    cols = list(original.columns)
    left = original.select(*cols, F.lit(True).alias("__o")).hint("shuffle_hash")
    right = other.select(*(F.col(c).alias(f"__r_{c}") for c in cols), F.lit(True).alias("__r"))
    same = [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in cols]
    missing = F.col("__r").isNull()
    return left.join(right, same, "full").where(missing | F.col("__o").isNull()).select(
        *(F.when(missing, F.col(c)).otherwise(F.col(f"__r_{c}")).alias(c) for c in cols),
        F.when(missing, F.lit("missing")).otherwise(F.lit("spurious")).alias("side"))


def _tag_sides(original: DataFrame, other: DataFrame) -> DataFrame:
    cols = list(original.columns)
    u = original.select(*cols, F.lit(1).alias("__o"), F.lit(0).alias("__r")).unionByName(
        other.select(*cols, F.lit(0).alias("__o"), F.lit(1).alias("__r"))
    )
    return u.groupBy(*cols).agg(F.max("__o").alias("__o"), F.max("__r").alias("__r"))


def row_fingerprint(columns: Sequence[str]) -> Column:
    """A 128-bit fingerprint of a row, as two 64-bit hashes with different seeds.

    Each column is paired with its null flag, so null equals null and a null
    never equals a value. Two different rows share a fingerprint with
    probability about 2^-128; among n rows the chance of any collision is
    about n^2 / 2^129, far below one in a trillion even at 10^12 rows.
    """
    parts = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("h1"), F.xxhash64(F.lit(2), *parts).alias("h2"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df``, where only rows that are repeated are shuffled.

    Repeats are found by the rows' fingerprints. With more than ``MOST_SENT``
    different repeated rows, all rows are shuffled.
    """
    df = stage(df)
    marks = df.select(row_fingerprint(df.columns).alias("__mark")).select("__mark.*")
    repeated = stage(marks.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    different = repeated.count()
    if different > MOST_SENT:
        return df.distinct()
    if not different:
        return df
    marked = df.withColumn("__mark", row_fingerprint(df.columns))
    same = (F.col("__mark.h1") == repeated["h1"]) & (F.col("__mark.h2") == repeated["h2"])
    once, again = (marked.join(F.broadcast(repeated), same, how).select(*df.columns) for how in ("left_anti", "left_semi"))
    return once.unionByName(again.distinct())


def lossless_counts(original: DataFrame, rejoined: DataFrame, exact: bool = False) -> DataFrame:
    """One row: original_rows, rejoined_rows, missing, spurious (distinct rows, null equal).

    Both sides are tagged, unioned and grouped once. By default the grouping
    key is the row's 128-bit fingerprint instead of every column, so the
    shuffle carries 16 bytes per row whatever the row width; ``exact``
    groups on the columns themselves.
    """
    cols = list(original.columns)
    if exact:
        tagged = _tag_sides(original, rejoined.select(*cols))
    else:
        fp = row_fingerprint(cols)
        tagged = _tag_sides(original.select(fp.alias("__fp")), rejoined.select(*cols).select(fp.alias("__fp")))
    return tagged.agg(
        F.count_if(F.col("__o") == 1).cast("bigint").alias("original_rows"),
        F.count_if(F.col("__r") == 1).cast("bigint").alias("rejoined_rows"),
        F.count_if((F.col("__o") == 1) & (F.col("__r") == 0)).cast("bigint").alias("missing"),
        F.count_if((F.col("__o") == 0) & (F.col("__r") == 1)).cast("bigint").alias("spurious"),
    )


def narrow_columns(original: DataFrame, relations: Sequence[Relation]) -> tuple[DataFrame, list[Relation]]:
    """A table and its relations, where columns that only one relation has become one fingerprint.

    Nothing is joined on such columns, so the relations join to the same rows,
    and these are shuffled without their text. Up to two columns stay as they are.
    """
    narrow, whole = [], original.select("*")
    for r in relations:
        own = [c for c in r.columns if c not in r.key and not any(c in o.columns for o in relations if o is not r)]
        if len(own) > 2:
            mark = row_fingerprint(own).alias(f"__own_{r.name}")
            r = Relation(r.name, r.df.select(*(c for c in r.columns if c not in own), mark), r.key)
            whole = whole.select(*(c for c in whole.columns if c not in own), mark)
        narrow.append(r)
    return whole, narrow


def join_outer_first(relations: Sequence[Relation]) -> list[Relation]:
    """Relations where those that share columns with only one other are joined to it, unless that is the one with the widest key.

    Customers then join to orders and not to every line of an order.
    """
    rels = list(relations)
    main = max(rels, key=lambda r: (len(r.key), len(r.columns)))
    while True:
        near = {r.name: [o for o in rels if o is not r and set(o.columns) & set(r.columns)] for r in rels}
        outer = next((r for r in rels if r is not main and len(near[r.name]) == 1 and near[r.name][0] is not main), None)
        if outer is None:
            return rels
        inner = near[outer.name][0]
        joined = null_safe_join(inner.df, outer.df, [c for c in outer.columns if c in inner.columns])
        rels = [Relation(r.name, joined, r.key) if r is inner else r for r in rels if r is not outer]


def rejoin_counts(original: DataFrame, relations: Sequence[Relation], is_set: bool = False) -> DataFrame:
    """``lossless_counts`` of a table and the natural join of its relations.

    Both sides are first summed up as their number of rows and a 128-bit
    fingerprint of all of them, for which no joined row is shuffled. Only if
    these differ are the rows matched, to count the missing and the spurious.
    ``is_set`` says that no row of ``original`` repeats.
    """
    whole, narrow = narrow_columns(original, relations)
    whole, narrow = narrow_columns(whole, join_outer_first(narrow))
    rejoined = natural_join(narrow).select(*whole.columns)
    marks = [df.select(row_fingerprint(whole.columns).alias("__mark")) for df in (whole, rejoined)]
    sums = [m.agg(F.count(F.lit(1)).alias("rows"), F.bit_xor("__mark.h1").alias("h1"), F.bit_xor("__mark.h2").alias("h2"))
            for m in (marks[0] if is_set else marks[0].distinct(), marks[1])]
    one, other = sums[0].unionByName(sums[1]).collect()
    if one != other:
        return lossless_counts(whole, rejoined)
    return original.sparkSession.createDataFrame(
        [(one["rows"], one["rows"], 0, 0)], "original_rows bigint, rejoined_rows bigint, missing bigint, spurious bigint")


def check_lossless(original: DataFrame, projections: Sequence[DataFrame | Relation]) -> DataFrame:
    """Do these projections join back to ``original``? Counts of missing and spurious rows."""
    relations = [r if isinstance(r, Relation) else Relation(f"r{i}", r, tuple(r.columns)) for i, r in enumerate(projections)]
    return rejoin_counts(original, relations).withColumn("lossless", (F.col("missing") == 0) & (F.col("spurious") == 0))


def pairwise_join_rows(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Exact row count of ``left JOIN right USING (on)``, computed without running the join.

    It is the sum over values of ``on`` of the product of both sides' counts,
    as ``decimal(38,0)`` so that no product overflows.
    """
    on = list(on)
    lc = left.groupBy(*on).agg(F.count(F.lit(1)).alias("__l"))
    rc = right.groupBy(*on).agg(F.count(F.lit(1)).alias("__r"))
    j = null_safe_join(lc, rc, on)
    return j.agg(
        F.coalesce(F.sum(F.col("__l").cast("decimal(38,0)") * F.col("__r").cast("decimal(38,0)")), F.lit(0))
        .cast("decimal(38,0)")
        .alias("join_rows")
    )


def two_way_rejoin_rows(df: DataFrame, shared: Sequence[str], left: Sequence[str], right: Sequence[str]) -> DataFrame:
    """Distinct rows of ``pi(shared+left) JOIN pi(shared+right)`` without building it.

    Per shared value, the join of two distinct projections has
    distinct(left) * distinct(right) rows, all distinct; summing avoids
    emitting every pair of a large group.
    """
    shared = list(shared)
    g = df.groupBy(*shared).agg(
        F.count_distinct(F.struct(*left)).alias("__nl"),
        F.count_distinct(F.struct(*right)).alias("__nr"),
    )
    return g.agg(
        F.coalesce(F.sum(F.col("__nl").cast("decimal(38,0)") * F.col("__nr").cast("decimal(38,0)")), F.lit(0))
        .cast("decimal(38,0)")
        .alias("rejoined_rows")
    )


def triangle_join(df: DataFrame, a: str, b: str, c: str) -> DataFrame:
    """Distinct (a, b, c) whose pairs (a,b), (b,c) and (a,c) all appear in ``df``: the join of its three pairwise projections."""
    return join_pairs(*(project_distinct(df, pair) for pair in ([a, b], [b, c], [a, c])), a, b, c)


def join_pairs(ab: DataFrame, bc: DataFrame, ac: DataFrame, a: str, b: str, c: str) -> DataFrame:
    """The natural join of three sets of pairs.

    Each (a, b) pair looks for its c values on whichever end has fewer: the
    (b, c) partners of b or the (a, c) partners of a, and checks the other pair
    with a semi-join. A hot b with thousands of partners is then only expanded
    for pairs whose a is even hotter, which keeps the work near the size of
    the output rather than the square of the largest group. Null equals null.
    """
    deg_b = bc.groupBy(b).agg(F.count(F.lit(1)).alias("__db"))
    deg_a = ac.groupBy(a).agg(F.count(F.lit(1)).alias("__da"))
    edges = null_safe_join(null_safe_join(ab, deg_b, [b]), deg_a, [a])
    via_b = null_safe_join(edges.filter(F.col("__db") <= F.col("__da")).select(a, b), bc, [b])
    via_b = null_safe_join(via_b, ac, [a, c], "left_semi")
    via_a = null_safe_join(edges.filter(F.col("__db") > F.col("__da")).select(a, b), ac, [a])
    via_a = null_safe_join(via_a, bc, [b, c], "left_semi")
    return via_b.select(a, b, c).unionByName(via_a.select(a, b, c))


def rejoined(relations: Sequence[Relation], columns: Sequence[str]) -> DataFrame:
    """The natural join of relations that a split of a table with ``columns`` gave, as a set.

    The three pairs of a three-column table are joined by ``join_pairs``.
    """
    by_columns = {frozenset(r.columns): r.df for r in relations}
    if len(columns) == 3:
        a, b, c = columns
        pairs = [by_columns.get(frozenset(p)) for p in ((a, b), (b, c), (a, c))]
        if len(relations) == 3 and all(p is not None for p in pairs):
            return join_pairs(*pairs, a, b, c)
    return natural_join(relations).select(*columns).distinct()


def rejoin_components(df: DataFrame, components: Sequence[Sequence[str]]) -> DataFrame:
    """Natural join of the distinct projections of ``df`` on ``components``, as a set.

    Three pairwise components of a three-column table use ``triangle_join``;
    other shapes join in a connected order; as the projections are sets and
    all their columns stay, no joined row repeats.
    """
    comps = [tuple(c) for c in components]
    cols = list(df.columns)
    if len(comps) == 3 and len(cols) == 3 and all(len(c) == 2 for c in comps) and len({frozenset(c) for c in comps}) == 3:
        a, b, c = cols
        if {frozenset(x) for x in comps} == {frozenset((a, b)), frozenset((b, c)), frozenset((a, c))}:
            return triangle_join(df, a, b, c)
    rels = [Relation("_".join(c), project_distinct(df, c), tuple(c)) for c in comps]
    out_cols = [c for c in cols if any(c in comp for comp in comps)]
    return natural_join(rels).select(*out_cols)
