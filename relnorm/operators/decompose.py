"""Decompositions from first to fifth normal form.

Declarations choose the split and the rows confirm it: keys and superkeys
come from FD closures, never from a column that happens to be unique in
this snapshot. Each step returns a ``Decomposition`` of lazy relations,
every one of them a set of rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relnorm.functions.cells import split_cell
from relnorm.model import (
    FD,
    JD,
    MVD,
    Decomposition,
    Relation,
    candidate_key,
    closure,
    fourth_form_violation,
    implied_by_keys,
    is_superkey,
    minimal_cover,
    ordered,
    project_fds,
    projected_cover,
    proper_parts,
    relation_name,
)
from relnorm.operators.checks import check_1nf, fd_sides, mvd_partners, partners_summary, union_all
from relnorm.operators.relational import MOST_SENT, null_safe_join, project_distinct, rejoin_components, row_fingerprint
from relnorm.session import side_by_side, stage

# ---------------------------------------------------------------- 1NF

def list_columns(df: DataFrame, delimiter: str = ",") -> list[str]:
    """Columns holding at least one multivalued cell (one aggregate; a short list returns)."""
    rows = check_1nf(df, delimiter=delimiter).filter("is_list").select("column").collect()
    found = {r["column"] for r in rows}
    return [c for c in df.columns if c in found]


def determinant_of(column: str, fds: Sequence[FD], key: Sequence[str], order: Sequence[str]) -> tuple[str, ...]:
    """Smallest declared left side whose FD names ``column``; the key when none does."""
    pos = {c: i for i, c in enumerate(order)}
    cands = [fd.lhs for fd in fds if column in fd.rhs]
    if not cands:
        return tuple(key)
    best = min(cands, key=lambda lhs: (len(lhs), [pos.get(c, 0) for c in lhs]))
    return ordered(best, order)


def retire_columns(fds: Sequence[FD], columns: Sequence[str]) -> list[FD]:
    """FDs without ``columns`` on their right side; FDs left with nothing are dropped."""
    gone = set(columns)
    out = []
    for fd in fds:
        if set(fd.lhs) & gone:
            continue
        rhs = [c for c in fd.rhs if c not in gone]
        if rhs:
            out.append(FD(fd.lhs, rhs))
    return out


def child_relation(df: DataFrame, column: str, determinant: Sequence[str], delimiter: str = ",") -> DataFrame:
    """Distinct (determinant, element) rows of one list column.

    Rows whose determinant has a null are dropped with their elements.
    """
    det = list(determinant)
    exploded = df.select(*det, F.explode(split_cell(column, delimiter)).alias(column))
    if det:
        exploded = exploded.na.drop("any", subset=det)
    return exploded.distinct()


def one_row_per_element(df: DataFrame, columns: Sequence[str], delimiter: str = ",") -> DataFrame:
    """Distinct rows with a single element in each of ``columns``, for lists that are part of the key.

    Dependencies on these columns then speak of elements. A row without an
    element in one of them gives no row.
    """
    for c in columns:
        df = df.withColumn(c, F.explode(split_cell(c, delimiter)))
    return df.distinct()


def elements_lost_to_null_determinant(df: DataFrame, column: str, determinant: Sequence[str], delimiter: str = ",") -> DataFrame:
    """One row: how many elements of ``column`` sit in rows whose determinant has a null."""
    null_det = F.lit(False)
    for c in determinant:
        null_det = null_det | F.col(c).isNull()
    return df.filter(null_det).agg(
        F.coalesce(F.sum(F.size(split_cell(column, delimiter))), F.lit(0)).cast("bigint").alias("lost_elements")
    ).select(F.lit(column).alias("column"), "lost_elements")


def to_1nf(df: DataFrame, key: Sequence[str], fds: Sequence[FD] = (), lists: Sequence[str] | None = None,
           delimiter: str = ",", base_name: str = "BaseTable_1NF") -> Decomposition:
    """Move each list column into '<column>_relation' with its determinant; keep a base table.

    ``lists`` defaults to the columns ``check_1nf`` finds, but for those of the
    key: a comma there, as in ``Smith, J``, is part of the value. The base keeps
    every other column; children are keyed by determinant plus element and
    their FDs are retired.
    """
    lists = [c for c in list_columns(df, delimiter) if c not in key] if lists is None else list(lists)
    order = list(df.columns)
    d = Decomposition(fds=tuple(retire_columns(fds, lists)))
    d.add(Relation(base_name, df.drop(*lists).distinct(), tuple(key)))
    for c in lists:
        det = determinant_of(c, fds, key, order)
        d.add(Relation(relation_name([c]), child_relation(df, c, det, delimiter), tuple(det) + (c,)))
    return d


# ---------------------------------------------------------------- quarantine

def flag_quarantine(df: DataFrame, fds: Sequence[FD], staged: bool = False) -> DataFrame:
    """``df`` with a boolean ``__bad``: the row sits in a group that breaks some FD.

    A group breaks ``X -> Y`` when rows equal on X (null equal to null)
    differ on Y.
    """
    return flag_groups(df, fds, [fd_sides(df, fd).where("broken") for fd in fds], staged)


def flag_groups(df: DataFrame, fds: Sequence[FD], broken: Sequence[DataFrame], staged: bool = False) -> DataFrame:
    """``df`` with a boolean ``__bad``: the row's left side of some FD is among that FD's ``broken`` ones.

    The broken left sides are computed first, so that their number is known:
    usually they are few and go to the rows, which then stay where they are.
    FDs with more than ``MOST_SENT`` are looked up on the left-side columns
    alone, and the rows are shuffled once for all of them. With ``staged`` the
    flagged rows are computed once, unless no group is broken.
    """
    broken = side_by_side(lambda pair: stage(pair[1].select(*pair[0].lhs)), zip(fds, broken, strict=True))
    sizes = side_by_side(DataFrame.count, broken)
    marks = [(fd.lhs, F.broadcast(b)) for fd, b, n in zip(fds, broken, sizes, strict=True) if 0 < n <= MOST_SENT]
    many = [(fd.lhs, b) for fd, b, n in zip(fds, broken, sizes, strict=True) if n > MOST_SENT]
    if many:
        sides = ordered({c for lhs, _ in many for c in lhs}, df.columns)
        marks.append((sides, union_all([null_safe_join(df.select(*sides), b, lhs, "left_semi") for lhs, b in many]).distinct()))
    flagged, bad = df, F.lit(False)
    for i, (columns, values) in enumerate(marks):
        flagged = null_safe_join(flagged, values.withColumn(f"__v{i}", F.lit(True)), columns, "left")
        bad = bad | F.col(f"__v{i}").isNotNull()
    flagged = flagged.select(*df.columns, bad.alias("__bad"))
    return stage(flagged) if staged and marks else flagged


def sides_summaries(df: DataFrame, fds: Sequence[FD], sides: Sequence[DataFrame]) -> DataFrame:
    """``fd_summaries`` from the FDs' computed ``fd_sides``: only rows of broken groups are looked at again, to count their right sides."""
    broken = [s.where("broken").select(*fd.lhs) for fd, s in zip(fds, sides, strict=True)]
    sizes = side_by_side(DataFrame.count, broken)
    rows = []
    for fd, s, b, n in zip(fds, sides, broken, sizes, strict=True):
        rhs = [c for c in fd.rhs if c not in fd.lhs]
        zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
        parts = s.select("lines", one.alias("group"), F.col("broken").cast("bigint").alias("broken"), (~F.col("broken")).cast("bigint").alias("pairs"))
        if n:
            marked = df.select(*fd.lhs, row_fingerprint(rhs).alias("__mark"))
            pairs = null_safe_join(marked, F.broadcast(b) if n <= MOST_SENT else b, fd.lhs, "left_semi").distinct()
            parts = parts.unionByName(pairs.select(zero.alias("lines"), zero.alias("group"), zero.alias("broken"), one.alias("pairs")))
        names = {"lines": "rows", "group": "groups", "broken": "violating_groups", "pairs": "distinct_pairs"}
        counts = parts.agg(*(F.coalesce(F.sum(c), zero).alias(name) for c, name in names.items()))
        rows.append(counts.select(F.array(*map(F.lit, fd.lhs)).alias("lhs"), F.array(*map(F.lit, rhs)).cast("array<string>").alias("rhs"), "*",
                                  (F.col("violating_groups") == 0).alias("holds")))
    return union_all(rows)


def split_quarantine(df: DataFrame, fds: Sequence[FD]) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): rows in any group that breaks an FD are set aside.

    Removing whole groups cannot create a new violation, so a single pass
    leaves every FD holding on the kept rows.
    """
    flagged = flag_quarantine(df, fds)
    cols = list(df.columns)
    return flagged.filter(~F.col("__bad")).select(*cols), flagged.filter(F.col("__bad")).select(*cols)


# ---------------------------------------------------------------- 2NF and 3NF

def to_2nf(df: DataFrame, key: Sequence[str], fds: Sequence[FD]) -> Decomposition:
    """One '<part>_relation' per proper part of the key with what its closure adds.

    Parts go smaller first, then by column position; a column moves once.
    The rest stays in '<key>_main_relation' with the key.
    """
    order = list(df.columns)
    key = ordered(key, order)
    moved: set[str] = set()
    d = Decomposition(fds=tuple(fds))
    for part in proper_parts(key):
        take = [c for c in order if c in closure(part, fds) and c not in key and c not in moved]
        if not take:
            continue
        moved |= set(take)
        cols = ordered(list(part) + take, order)
        d.add(Relation(relation_name(part), project_distinct(df, cols), tuple(part)))
    rest = [c for c in order if c not in moved]
    d.add(Relation(relation_name(key, "_main_relation"), project_distinct(df, rest), tuple(key)))
    return d


def synthesize_3nf(df: DataFrame, key: Sequence[str], fds: Sequence[FD]) -> Decomposition:
    """Third normal form by synthesis: one relation per left side of the FDs' minimal cover with its right side.

    FDs sharing a left side merge; a relation whose columns sit inside
    another's is dropped; '<key>_main_relation' is added when no relation
    holds the whole key, and takes any column no FD covers.
    """
    order = list(df.columns)
    key = ordered(key, order)
    usable = [FD(fd.lhs, [c for c in fd.rhs if c in order]) for fd in fds if set(fd.lhs) <= set(order)]
    merged = [FD(ordered(fd.lhs, order), fd.rhs) for fd in minimal_cover(usable)]
    merged.sort(key=lambda fd: (len(fd.lhs), [order.index(c) for c in fd.lhs]))
    specs = [(fd.lhs, ordered(fd.lhs + fd.rhs, order)) for fd in merged]
    kept: list[tuple[tuple[str, ...], tuple[str, ...]]] = []
    for i, (lhs, cols) in enumerate(specs):
        others = [c2 for j, (_, c2) in enumerate(specs) if j != i]
        if any(set(cols) < set(c2) for c2 in others):
            continue
        if any(set(cols) == set(c2) for _, c2 in kept):
            continue
        kept.append((lhs, cols))
    covered = set().union(*[set(c) for _, c in kept]) if kept else set()
    uncovered = [c for c in order if c not in covered and c not in key]
    d = Decomposition(fds=tuple(fds))
    holds_key = any(set(key) <= set(cols) for _, cols in kept)
    for lhs, cols in kept:
        d.add(Relation(relation_name(lhs), project_distinct(df, cols), tuple(lhs)))
    if not holds_key or uncovered:
        cols = ordered(list(key) + uncovered, order)
        d.add(Relation(relation_name(key, "_main_relation"), project_distinct(df, cols), tuple(key)))
    return d


# ---------------------------------------------------------------- BCNF

def bcnf_violation(columns: Sequence[str], fds: Sequence[FD]) -> FD | None:
    """The smallest FD within ``columns`` whose left side is not a superkey of them, declared ones first.

    If no declared left side is at fault, one may still follow from several
    dependencies, some through columns the relation lacks; then it shows in
    their cover on ``columns``.
    """
    pos = {c: i for i, c in enumerate(columns)}
    for known in (project_fds(fds, columns), projected_cover(fds, columns)):
        at_fault = [FD(ordered(fd.lhs, columns), [c for c in columns if c in closure(fd.lhs, fds) and c not in fd.lhs])
                    for fd in known if not is_superkey(fd.lhs, columns, fds)]
        if at_fault:
            return min(at_fault, key=lambda fd: (len(fd.lhs), len(fd.rhs), [pos[c] for c in fd.lhs]))
    return None


def to_bcnf(decomposition: Decomposition | Sequence[Relation], fds: Sequence[FD], order: Sequence[str] | None = None) -> Decomposition:
    """Split relations until every projected determinant is a superkey.

    A violating ``X -> Y`` turns R into '<X>_BCNF_relation' (X, Y) and
    '<key>_final_relation' (R without Y), both sets; the remainder's key is
    recomputed. ``lost_fds`` lists declared FDs no final relation contains.
    """
    rels = list(decomposition)
    order = list(order) if order else []
    for r in rels:
        order += [c for c in r.columns if c not in order]
    out = Decomposition(fds=tuple(fds))
    work = list(rels)
    while work:
        r = work.pop(0)
        cols = list(r.columns)
        v = bcnf_violation(cols, fds)
        if v is None:
            out.add(r)
            continue
        xy = ordered(list(v.lhs) + list(v.rhs), order)
        rest = [c for c in cols if c not in v.rhs]
        left = Relation(relation_name(ordered(v.lhs, order), "_BCNF_relation"), project_distinct(r.df, xy), ordered(v.lhs, order))
        right_key = candidate_key(rest, fds)
        right = Relation(relation_name(r.key, "_final_relation") if not r.name.endswith("_final_relation") else r.name,
                         project_distinct(r.df, rest), ordered(right_key, order))
        work = [left, right] + work
    out.lost_fds = tuple(lost_fds(out, fds))
    return out


def lost_fds(decomposition: Decomposition, fds: Sequence[FD]) -> list[FD]:
    """Declared FDs whose columns no single relation holds."""
    return [fd for fd in fds if not any(set(fd.lhs) | set(fd.rhs) <= set(r.columns) for r in decomposition)]


# ---------------------------------------------------------------- 4NF and 5NF

def holding_mvds(df: DataFrame, mvds: Sequence[MVD], is_set: bool = False) -> dict[MVD, DataFrame]:
    """Those of ``mvds`` that hold in the rows, each with its ``mvd_partners``. ``is_set`` says that no row repeats."""
    partners = {m: stage(mvd_partners(df, m, is_set=is_set)) for m in mvds}
    if not partners:
        return {}
    rows = union_all([partners_summary(p, m.lhs).select(F.lit(i).alias("i"), "holds") for i, (m, p) in enumerate(partners.items())]).collect()
    holds = {r["i"] for r in rows if r["holds"]}
    return {m: p for i, (m, p) in enumerate(partners.items()) if i in holds}


def split_on_mvd(df: DataFrame, mvd: MVD, partners: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The distinct rows of ``df`` on X and Y, and on X and the rest, for an MVD ``X ->> Y`` that holds.

    With its ``mvd_partners`` the first part is known. As every Y of an X has
    the same partners, the second part is read from the rows of one Y each.
    """
    xy = ordered([*mvd.lhs, *mvd.rhs], df.columns)
    xz = [c for c in df.columns if c not in mvd.rhs]
    if partners is None:
        return project_distinct(df, xy), project_distinct(df, xz)
    one = partners.groupBy(*mvd.lhs).agg(F.min(F.struct(*mvd.rhs)).alias("__one")).select(*mvd.lhs, "__one.*")
    return partners.select(*xy), project_distinct(null_safe_join(df, one, xy, "left_semi"), xz)


def to_4nf(rel: Relation, mvds: Sequence[MVD], fds: Sequence[FD] = (), is_set: bool = False) -> Decomposition:
    """Split until no multivalued dependency is left whose left side is not a superkey.

    The dependencies that hold in the rows also decide what follows for parts
    of the table: a declared ``X ->> Y`` still counts in a part that has ``X``
    and some of ``Y``. Those that fail are tested again in each part, where
    they may hold. ``X ->> Y`` gives '<X>_4NF_relation' (X, Y) and
    '<X>_final_relation' (X and the rest), each keyed by all its columns
    unless an FD says less. ``is_set`` says that no row of ``rel`` repeats.
    """
    out = Decomposition(fds=tuple(fds))
    work: list[tuple[Relation, Sequence[str], dict[MVD, DataFrame]]] = [(rel, rel.columns, {})]
    while work:
        r, table, known = work.pop(0)
        cols = list(r.columns)
        own_fds = project_fds(fds, table)
        found = fourth_form_violation(cols, table, list(known), own_fds)
        if found is None:
            parts = [MVD(m.lhs, [c for c in m.rhs if c in cols and c not in m.lhs]) for m in mvds if set(m.lhs) <= set(cols)]
            tested = [m for m in dict.fromkeys(parts) if m.rhs and len(m.lhs) + len(m.rhs) < len(cols) and not is_superkey(m.lhs, cols, fds)]
            table, known = cols, holding_mvds(r.df, tested, is_set or r is not rel)
            own_fds = project_fds(fds, table)
            found = fourth_form_violation(cols, table, list(known), own_fds)
        if found is None:
            out.add(r)
            continue
        parts = split_on_mvd(r.df, found, known.get(found) if table == cols else None)
        named = relation_name(ordered(found.lhs, cols), "_4NF_relation"), relation_name(ordered(found.lhs, cols), "_final_relation")
        work = [(Relation(name, part, candidate_key(part.columns, project_fds(fds, part.columns))), table, known)
                for name, part in zip(named, parts, strict=True)] + work
    return out


def jd_holds(df: DataFrame, jd: JD, is_set: bool = False) -> bool:
    """True when the natural join of the JD's projections adds no row.

    The join has every row of ``df``, so it adds none if it has as many. No
    row is shuffled to compare the two. ``is_set`` says that no row of ``df`` repeats.
    """
    rejoined = rejoin_components(df, jd.components).select(*df.columns)
    return rejoined.count() == (df if is_set else df.distinct()).count()


def projected_jd(jd: JD, columns: Sequence[str]) -> JD | None:
    """What ``jd`` may say about ``columns``: its components' shares of them, or None if one component has them all."""
    parts = [frozenset(c) & set(columns) for c in jd.components]
    if set().union(*parts) != set(columns):
        return None
    most = [p for p in dict.fromkeys(parts) if p and not any(p < q for q in parts)]
    return JD([ordered(p, columns) for p in most]) if len(most) > 1 else None


def to_5nf(rel: Relation, jds: Sequence[JD], fds: Sequence[FD] = (), is_set: bool = False) -> Decomposition:
    """Replace the relation by the components of a JD that holds and is not key-implied, until no part splits further.

    Each part is tested against what every JD may say about its columns.
    Components are named '<columns>_5NF_relation' and keyed by all their
    columns unless an FD says less; a relation that does not split keeps its
    name and key. ``is_set`` says that no row of ``rel`` repeats.
    """
    out = Decomposition(fds=tuple(fds))
    work = [rel]
    while work:
        r = work.pop(0)
        cols = list(r.columns)
        own = [jd for jd in dict.fromkeys(projected_jd(jd, cols) for jd in jds) if jd and not implied_by_keys(jd.components, r.key, project_fds(fds, cols))]
        found = next((jd for jd in own if jd_holds(r.df, jd, is_set or r is not rel)), None)
        if found is None:
            out.add(r)
            continue
        work = [Relation(relation_name(c, "_5NF_relation"), project_distinct(r.df, c), candidate_key(c, project_fds(fds, c)))
                for c in found.components] + work
    return out
