"""The normalizing job: clean, deduplicate, split lists, quarantine, synthesize, write.

``normalize`` builds lazy relations; ``normalize_and_write`` runs it with the
cleaned rows written once to a staging table, so every relation and the
quarantine read that table instead of recomputing the cleaning and the
dependency checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relnorm.functions.cells import NULL_TOKEN, clean_text_columns
from relnorm.model import FD, JD, MVD, Decomposition, NormalForm, Relation, is_superkey, relation_name
from relnorm.operators.decompose import (
    child_relation,
    determinant_of,
    list_columns,
    retire_columns,
    flag_groups,
    flag_quarantine,
    sides_summaries,
    synthesize_3nf,
    to_4nf,
    to_5nf,
    to_bcnf,
)
from relnorm.operators.checks import fd_sides
from relnorm.operators.relational import check_lossless, distinct_rows, natural_join, rejoin_counts
from relnorm.sources.sinks import relation_summary, write_relations
from relnorm.session import materialize, side_by_side, stage


def prepare_rows(df: DataFrame, drop: Sequence[str] = (), trim: bool = True,
                 null_tokens: Sequence[str] = (NULL_TOKEN,)) -> DataFrame:
    """Drop columns, trim text of Unicode white space, map null tokens to null, keep distinct rows."""
    df = df.drop(*drop)
    if trim:
        df = clean_text_columns(df, null_tokens)
    return distinct_rows(df)


@dataclass
class Normalized:
    """Result of the job: kept rows, quarantine, list children and 3NF (or higher) relations."""

    rows: DataFrame
    kept: DataFrame
    quarantine: DataFrame
    lists: list[str]
    fds: list[FD]
    children: list[Relation] = field(default_factory=list)
    relations: list[Relation] = field(default_factory=list)
    lost_fds: tuple[FD, ...] = ()
    sides: list[DataFrame] = field(default_factory=list)

    @property
    def all_relations(self) -> list[Relation]:
        return list(self.children) + list(self.relations)


def normalize(rows: DataFrame, key: Sequence[str], fds: Sequence[FD], lists: Sequence[str] | None = None,
              target: NormalForm = NormalForm.THIRD, mvds: Sequence[MVD] = (), jds: Sequence[JD] = (),
              staged: bool = False, keep_sides: bool = False) -> Normalized:
    """Normalize prepared rows up to ``target``.

    List columns (a comma in some cell, outside the key, unless given) move to
    '<column>_relation' children keyed by their smallest declared
    determinant plus element, and their FDs are retired. Rows in any group
    that breaks a remaining FD are quarantined. The kept rows without list
    columns are synthesized into 3NF relations, then split further for BCNF,
    4NF (MVDs that hold) and 5NF (JDs that hold) when the target asks.

    The prepared rows (unless ``staged`` says they already are) and the rows
    flagged by the dependency checks are each computed once into the shared
    checkpoint folder, since every relation reads them. ``keep_sides`` also
    keeps the ``fd_sides`` of every declared FD there.
    """
    rows = rows if staged else stage(rows)
    lists = [c for c in list_columns(rows) if c not in key] if lists is None else list(lists)
    remaining = retire_columns(fds, lists)
    sides = side_by_side(lambda fd: stage(fd_sides(rows, fd, lists)), fds) if keep_sides else []
    if keep_sides:
        checked = [(fd, s.where("bad")) for fd, s in zip(fds, sides, strict=True) if retire_columns([fd], lists)]
        flagged = flag_groups(rows, [fd for fd, _ in checked], [bad for _, bad in checked], staged=True)
    else:
        flagged = flag_quarantine(rows, remaining, staged=True)
    kept = flagged.filter(~F.col("__bad")).drop("__bad")
    quarantine = flagged.filter(F.col("__bad")).drop("__bad")
    children, relations, lost = project_relations(kept, key, fds, lists, target, mvds, jds)
    return Normalized(rows, kept, quarantine, lists, remaining, children, relations, lost, sides)


def project_relations(kept: DataFrame, key: Sequence[str], fds: Sequence[FD], lists: Sequence[str],
                      target: NormalForm = NormalForm.THIRD, mvds: Sequence[MVD] = (),
                      jds: Sequence[JD] = ()) -> tuple[list[Relation], list[Relation], tuple[FD, ...]]:
    """Children, relations and lost FDs of rows that already satisfy the FDs.

    This is the projection half of ``normalize``: no dependency is checked
    again, so a merge that has rechecked only the groups it touched can
    project its kept rows directly.
    """
    order = list(kept.columns)
    remaining = retire_columns(fds, lists)
    children = [
        Relation(relation_name([c]), child_relation(kept, c, det), tuple(det) + (c,))
        for c in lists
        for det in [determinant_of(c, fds, key, order)]
    ]
    flat = kept.drop(*lists)
    lost: tuple[FD, ...] = ()
    if target < NormalForm.SECOND:
        return children, [Relation("BaseTable_1NF", flat.distinct(), tuple(key))], lost
    d = synthesize_3nf(flat, key, remaining)
    if target >= NormalForm.BCNF:
        d = to_bcnf(d, remaining, order)
        lost = d.lost_fds
    if target >= NormalForm.FOURTH and mvds:
        out = Decomposition()
        for r in d:
            # A relation that is tested is read several times.
            if any(set(m.lhs) < set(r.columns) and not is_superkey(m.lhs, r.columns, remaining) for m in mvds):
                r = Relation(r.name, stage(r.df), r.key)
            for r2 in to_4nf(r, mvds, remaining, is_set=True):
                out.add(r2)
        d = out
    if target >= NormalForm.FIFTH and jds:
        out = Decomposition()
        for r in d:
            for r2 in to_5nf(r, jds, remaining, is_set=True):
                out.add(r2)
        d = out
    return children, list(d), lost


def normalize_and_write(rows: DataFrame, key: Sequence[str], fds: Sequence[FD], out_dir: str,
                        lists: Sequence[str] | None = None, target: NormalForm = NormalForm.THIRD,
                        mvds: Sequence[MVD] = (), jds: Sequence[JD] = (), verify: bool = True) -> tuple[Normalized, DataFrame]:
    """Run ``normalize`` with staged rows and write every relation and the quarantine.

    Layout under ``out_dir``: ``staging/rows`` (the prepared rows),
    ``quarantine``, ``relations/<name>``, ``dependencies`` (each declared one
    with its violating groups) and ``lost_fds`` (those that no relation can
    enforce). Every write replaces an earlier run's output. Returns the result re-pointed at the written tables and
    a summary with one row per relation (relation, key_columns, columns,
    row_count). With ``verify`` the non-list relations are rejoined and a
    lossy split raises.
    """
    out_dir = out_dir.rstrip("/")
    staged = materialize(rows, f"{out_dir}/staging/rows")
    n = normalize(staged, key, fds, lists, target, mvds, jds, staged=True, keep_sides=True)
    n.quarantine = materialize(n.quarantine, f"{out_dir}/quarantine")
    written = write_relations(n.all_relations, f"{out_dir}/relations")
    n.children = [written[r.name] for r in n.children]
    n.relations = [written[r.name] for r in n.relations]
    rows.sparkSession.createDataFrame([(fd.label(),) for fd in n.lost_fds], "fd string").write.mode("overwrite").parquet(f"{out_dir}/lost_fds")
    if fds:
        sides_summaries(staged, fds, n.sides).write.mode("overwrite").parquet(f"{out_dir}/dependencies")
    if verify and n.relations:
        kept_flat = n.kept.drop(*n.lists)
        covered = [c for c in kept_flat.columns if any(c in r.columns for r in n.relations)]
        res = check_lossless(kept_flat.select(*covered), n.relations).first()
        if not res["lossless"]:
            raise RuntimeError(f"split is not lossless: {res['missing']} missing, {res['spurious']} spurious rows")
    return n, relation_summary(n.all_relations)


def rejoin(relations: Sequence[Relation], columns: Sequence[str]) -> DataFrame:
    """Natural join of relations (null equal to null), distinct, on ``columns``.

    Relations are sets, so their join repeats a row only if a column is left out.
    """
    joined = natural_join(relations)
    whole = set(joined.columns) <= set(columns)
    return joined.select(*columns) if whole else joined.select(*columns).distinct()


def lossless_report(original: DataFrame, relations: Sequence[Relation]) -> DataFrame:
    """One row: relations, original_rows, rejoined_rows, missing, spurious."""
    return rejoin_counts(original, relations).select(F.lit(len(relations)).cast("int").alias("relations"), "*")


def rejoin_summary(original: DataFrame, relations: Sequence[Relation]) -> DataFrame:
    """``relation_summary`` with key columns first, and the rows lost (missing) and added (spurious) when all are joined back."""
    counts = lossless_report(original, relations).first()
    key_first = [Relation(r.name, r.df.select(*r.key, *(c for c in r.columns if c not in r.key)), r.key) for r in relations]
    return relation_summary(key_first, {side: F.lit(counts[side]).cast("bigint") for side in ("missing", "spurious")})
