"""Normal-form audits: one row of evidence per dependency tested.

A dependency only counts against a form when it holds in the rows; what the
declarations say decides superkeys and prime columns. Every audit is a lazy
DataFrame, so a whole report runs as one Spark job.
"""

from __future__ import annotations

from itertools import combinations, product
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relnorm.model import FD, JD, MVD, NormalForm, implied_by_keys, is_superkey, ordered
from relnorm.operators.checks import check_1nf, combine_scalars, fd_groups, fd_summary, mvd_summary, union_all
from relnorm.operators.relational import rejoin_components, two_way_rejoin_rows


def _str_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct().agg(F.count(F.lit(1)).cast("bigint").alias("__distinct_rows"))


def audit_2nf(df: DataFrame, key: Sequence[str], fds: Sequence[FD]) -> DataFrame:
    """FDs whose left side is a proper part of the key.

    Columns: lhs, rhs, groups, violating_groups, redundant_rows, holds,
    partial. ``partial`` is true when the FD holds, which breaks 2NF;
    ``redundant_rows`` counts distinct table rows beyond one per group, the
    copies a split would remove, and is null when the FD fails.
    """
    key_set = set(key)
    audited = [fd for fd in fds if set(fd.lhs) < key_set]
    if not audited:
        return _empty_fd_audit(df)
    out = []
    for fd in audited:
        both = combine_scalars(
            groups=fd_groups(df, fd.lhs, fd.rhs).agg(F.count(F.lit(1))),
            violating=fd_groups(df, fd.lhs, fd.rhs).agg(F.count_if(F.col("variants") > 1)),
            table_rows=df.distinct().agg(F.count(F.lit(1))),
        )
        holds = F.col("violating") == 0
        out.append(both.select(
            _str_array(fd.lhs).alias("lhs"), _str_array([c for c in fd.rhs if c not in fd.lhs]).alias("rhs"),
            F.col("groups").cast("bigint").alias("groups"), F.col("violating").cast("bigint").alias("violating_groups"),
            F.when(holds, F.col("table_rows") - F.col("groups")).cast("bigint").alias("redundant_rows"),
            holds.alias("holds"), holds.alias("partial"),
        ))
    return union_all(out)


def _empty_fd_audit(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [], "lhs array<string>, rhs array<string>, groups bigint, violating_groups bigint, redundant_rows bigint, holds boolean, partial boolean"
    )


def audit_3nf(df: DataFrame, key: Sequence[str], fds: Sequence[FD], columns: Sequence[str] | None = None) -> DataFrame:
    """FDs whose left side is not a superkey and whose right side has a non-prime column.

    ``rhs`` is reduced to its non-prime columns (prime: in the key). ``kind``
    is 'partial' for a proper part of the key, else 'transitive'.
    Columns: lhs, rhs, groups, violating_groups, holds, kind.
    """
    columns = list(columns or df.columns)
    key_set = set(key)
    out = []
    for fd in fds:
        if is_superkey(fd.lhs, columns, fds):
            continue
        rhs = [c for c in fd.rhs if c not in key_set and c not in fd.lhs]
        if not rhs:
            continue
        kind = "partial" if set(fd.lhs) < key_set else "transitive"
        s = fd_summary(df, FD(fd.lhs, rhs))
        out.append(s.select("lhs", "rhs", "groups", "violating_groups", "holds", F.lit(kind).alias("kind")))
    if not out:
        return df.sparkSession.createDataFrame([], "lhs array<string>, rhs array<string>, groups bigint, violating_groups bigint, holds boolean, kind string")
    return union_all(out)


def audit_bcnf(df: DataFrame, fds: Sequence[FD], columns: Sequence[str] | None = None) -> DataFrame:
    """Every declared determinant must be a superkey.

    Columns: lhs, rhs, holds, superkey, key_unique (no repeated left-side
    value in the rows), fails_bcnf (holds and not a superkey).
    """
    columns = list(columns or df.columns)
    out = []
    for fd in fds:
        s = fd_summary(df, fd)
        sk = is_superkey(fd.lhs, columns, fds)
        out.append(
            s.select(
                "lhs", "rhs", "holds", F.lit(sk).alias("superkey"),
                (F.col("groups") == F.col("rows")).alias("key_unique"),
                (F.col("holds") & F.lit(not sk)).alias("fails_bcnf"),
            )
        )
    return union_all(out)


def audit_4nf(df: DataFrame, mvd: MVD, fds: Sequence[FD] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """One row: lhs, rhs, groups, violating_groups, holds, superkey, fails_4nf."""
    columns = list(columns or df.columns)
    sk = is_superkey(mvd.lhs, columns, fds)
    s = mvd_summary(df, mvd)
    return s.select(
        _str_array(mvd.lhs).alias("lhs"), _str_array(mvd.rhs).alias("rhs"), "groups", "violating_groups", "holds",
        F.lit(sk).alias("superkey"), (F.col("holds") & F.lit(not sk)).alias("fails_4nf"),
    )


def component_name(component: Sequence[str], order: Sequence[str]) -> str:
    return "+".join(ordered(component, order))


def jd_rejoined_rows(df: DataFrame, components: Sequence[Sequence[str]]) -> DataFrame:
    """One row, ``rejoined_rows``: distinct rows of the natural join of the components.

    A two-component split sharing columns is counted per shared value without
    building the join; other shapes run the join.
    """
    cols = list(df.columns)
    comps = [ordered(c, cols) for c in components]
    if len(comps) == 2:
        shared = [c for c in cols if c in comps[0] and c in comps[1]]
        left = [c for c in comps[0] if c not in shared]
        right = [c for c in comps[1] if c not in shared]
        if shared and left and right:
            return two_way_rejoin_rows(df.select(*ordered(set(comps[0]) | set(comps[1]), cols)), shared, left, right).select(
                F.col("rejoined_rows").cast("bigint").alias("rejoined_rows")
            )
    joined = rejoin_components(df, comps)
    return joined.agg(F.count(F.lit(1)).cast("bigint").alias("rejoined_rows"))


def jd_check(df: DataFrame, components: Sequence[Sequence[str]]) -> DataFrame:
    """One row: components (sorted names), rejoined_rows, distinct_rows, holds."""
    cols = list(df.columns)
    names = sorted(component_name(c, cols) for c in components)
    covered = ordered(set().union(*[set(c) for c in components]), cols)
    base = df.select(*covered)
    both = combine_scalars(rejoined=jd_rejoined_rows(base, components), distinct=_distinct_rows(base))
    return both.select(
        _str_array(names).alias("components"), F.col("rejoined").cast("bigint").alias("rejoined_rows"),
        F.col("distinct").cast("bigint").alias("distinct_rows"), (F.col("rejoined") == F.col("distinct")).alias("holds"),
    )


MOST_SEARCHED = 6


def jd_candidates(columns: Sequence[str], max_columns: int = MOST_SEARCHED) -> list[list[tuple[str, ...]]]:
    """Two-way splits with a shared part, then three-way covers of pairs of three parts.

    For three columns these are the three pair splits and the all-pairs
    cover. Their number grows exponentially, so tables wider than
    ``max_columns`` are refused: name the candidates to check instead.
    """
    cols = list(columns)
    n = len(cols)
    if n > max_columns:
        raise ValueError(f"{n} columns have too many splits to search; pass the candidates to check")
    if n < 3:
        return []
    out: list[list[tuple[str, ...]]] = []
    seen: set[frozenset] = set()
    for shared_size in range(1, n - 1):
        for shared in combinations(cols, shared_size):
            rest = [c for c in cols if c not in shared]
            for k in range(1, len(rest)):
                for left in combinations(rest, k):
                    right = tuple(c for c in rest if c not in left)
                    a = ordered(set(shared) | set(left), cols)
                    b = ordered(set(shared) | set(right), cols)
                    sig = frozenset([frozenset(a), frozenset(b)])
                    if sig in seen:
                        continue
                    seen.add(sig)
                    out.append([a, b])
    for places in product(range(4), repeat=n):
        parts = [[c for c, p in zip(cols, places) if p == i] for i in range(4)]
        if all(parts[1:]) and parts[1:] == sorted(parts[1:], key=lambda p: cols.index(p[0])):
            out.append([ordered([c for p in parts if p is not omit for c in p], cols) for omit in reversed(parts[1:])])
    return out


def find_join_dependencies(df: DataFrame, candidates: Sequence[Sequence[Sequence[str]]] | None = None) -> DataFrame:
    """Candidate JDs of the table (all splits, unless given) and whether each rejoins exactly.

    Columns: components, rejoined_rows, holds. Projections come from the
    distinct rows; nulls join as values.
    """
    cands = jd_candidates(df.columns) if candidates is None else candidates
    if not cands:
        return df.sparkSession.createDataFrame([], "components array<string>, rejoined_rows bigint, holds boolean")
    return union_all([jd_check(df, c).select("components", "rejoined_rows", "holds") for c in cands])


def audit_5nf(df: DataFrame, jd: JD, key: Sequence[str], fds: Sequence[FD] = ()) -> DataFrame:
    """One row: components, holds, implied_by_key, fails_5nf."""
    implied = implied_by_keys(jd.components, key, fds)
    return jd_check(df, jd.components).select(
        "components", "holds", F.lit(implied).alias("implied_by_key"), (F.col("holds") & F.lit(not implied)).alias("fails_5nf")
    )


def level_checks(df: DataFrame, key: Sequence[str], fds: Sequence[FD] = (), mvds: Sequence[MVD] = (),
                 jds: Sequence[JD] = (), search_jds: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per normal form: level (1 to 6), form label, passes.

    1NF: no list column. 2NF/3NF/BCNF: no FD that holds breaks the form.
    4NF: no MVD that holds has a non-superkey left side. 5NF: no JD that
    holds (declared, or found by the search) is not implied by a key; null
    when no JD was declared and none searched for, as in tables too wide to search.
    """
    spark = df.sparkSession
    columns = list(columns or df.columns)
    key_set = set(key)
    levels: list[DataFrame] = []

    def lvl(level: NormalForm, fails: DataFrame | None) -> DataFrame:
        if fails is None:
            return spark.range(1).select(F.lit(int(level)).alias("level"), F.lit(True).alias("passes"))
        return fails.agg(F.coalesce(F.max(F.col("__fail").cast("int")), F.lit(0)).alias("__f")).select(
            F.lit(int(level)).alias("level"), (F.col("__f") == 0).alias("passes")
        )

    lists = check_1nf(df.select(*columns)).select(F.col("is_list").alias("__fail"))
    levels.append(lvl(NormalForm.FIRST, lists))

    def fd_fail(pred) -> DataFrame | None:
        rows = []
        for fd in fds:
            if not set(fd.lhs) | set(fd.rhs) <= set(columns):
                continue
            if pred(fd):
                rows.append(fd_summary(df, fd).select(F.col("holds").alias("__fail")))
        return union_all(rows) if rows else None

    nonprime = lambda fd: any(c not in key_set and c not in fd.lhs for c in fd.rhs)
    levels.append(lvl(NormalForm.SECOND, fd_fail(lambda fd: set(fd.lhs) < key_set and nonprime(fd))))
    levels.append(lvl(NormalForm.THIRD, fd_fail(lambda fd: not is_superkey(fd.lhs, columns, fds) and nonprime(fd))))
    levels.append(lvl(NormalForm.BCNF, fd_fail(lambda fd: not is_superkey(fd.lhs, columns, fds)
                                               and any(c not in fd.lhs for c in fd.rhs))))
    mv = [mvd_summary(df.select(*columns), m).select(F.col("holds").alias("__fail"))
          for m in mvds if not is_superkey(m.lhs, columns, fds) and set(m.lhs) | set(m.rhs) <= set(columns)]
    levels.append(lvl(NormalForm.FOURTH, union_all(mv) if mv else None))
    comps = [list(j.components) for j in jds]
    if search_jds and len(columns) <= MOST_SEARCHED:
        comps += jd_candidates(columns)
    jd_rows = [jd_check(df.select(*columns), c).select(F.col("holds").alias("__fail"))
               for c in comps if not implied_by_keys(c, key, fds)]
    if comps or len(columns) < 3:
        levels.append(lvl(NormalForm.FIFTH, union_all(jd_rows) if jd_rows else None))
    else:
        levels.append(spark.range(1).select(F.lit(int(NormalForm.FIFTH)).alias("level"), F.lit(None).cast("boolean").alias("passes")))
    labels = F.create_map(*[x for nf in NormalForm for x in (F.lit(int(nf)), F.lit(nf.label))])
    return union_all(levels).select("level", labels[F.col("level")].alias("form"), "passes")


def highest_normal_form(df: DataFrame, key: Sequence[str], fds: Sequence[FD] = (), mvds: Sequence[MVD] = (),
                        jds: Sequence[JD] = (), search_jds: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: highest_form (the highest level whose check and all lower ones pass), first_failure.

    Without a declared JD or a search, the answer is 4NF at most and
    first_failure says that 5NF was not checked.
    """
    checks = level_checks(df, key, fds, mvds, jds, search_jds, columns)
    labels = F.create_map(*[x for nf in NormalForm for x in (F.lit(int(nf)), F.lit(nf.label))])
    first_fail = F.min(F.when(~F.col("passes"), F.col("level")))
    agg = checks.agg(F.coalesce(first_fail, F.min(F.when(F.col("passes").isNull(), F.col("level")))).alias("__ff"),
                     first_fail.isNull().alias("__open"))
    return agg.select(
        labels[F.coalesce(F.col("__ff") - 1, F.lit(int(NormalForm.FIFTH)))].alias("highest_form"),
        F.concat(labels[F.col("__ff")], F.when(F.col("__open"), F.lit(" not checked")).otherwise(F.lit(""))).alias("first_failure"),
    )
