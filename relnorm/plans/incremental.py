"""Merging new rows into written relations, so that they equal a full rebuild.

Beside the kept rows, the quarantine and the relations, the store keeps what it
needs to change them in place: for each dependency, one row per left side with
a hash of its right side and whether it is broken; and for each row of a
relation, how many kept rows it comes from. New rows can break groups but never
repair them. So a merge looks up the left sides it brings, moves the rows of
groups it breaks to the quarantine, and adds or takes away relation rows by
their counts. Only buckets with a change are written; a repeated batch has none.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions.cells import split_cell
from relnorm.model import FD
from relnorm.operators.checks import union_all
from relnorm.operators.decompose import flag_groups, list_columns, retire_columns
from relnorm.operators.relational import few, row_fingerprint
from relnorm.plans.pipeline import prepare_rows, project_relations
from relnorm.session import side_by_side, stage
from relnorm.sources.buckets import BucketStore, Change

FROM_ROWS = "__from_rows"


@dataclass
class RelationStore:
    """The written state of one normalized table."""

    tables: BucketStore
    key: tuple[str, ...]
    fds: tuple[FD, ...]
    drop: tuple[str, ...]
    lists: list[str]
    relations: dict[str, tuple[str, ...]]

    def relation(self, name: str) -> DataFrame:
        """A relation's rows, or those of ``kept`` or ``quarantine``."""
        return self.tables.read(name).drop(FROM_ROWS)

    def row_counts(self) -> DataFrame:
        """One row per relation and the quarantine: relation, row_count."""
        return union_all([self.relation(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("relation"), "row_count")
                          for name in (*self.relations, "quarantine")])


def relation_rows(rows: DataFrame, columns: Sequence[str], lists: Sequence[str]) -> DataFrame:
    """Rows on a relation's columns, repeats included; a list column gives one row per element."""
    listed = [c for c in columns if c in lists]
    if not listed:
        return rows.select(*columns)
    rest = [c for c in columns if c not in lists]
    return rows.na.drop("any", subset=rest).select(*rest, F.explode(split_cell(listed[0])).alias(listed[0]))


def groups_of(rows: DataFrame, fd: FD) -> DataFrame:
    """One row per left side: a 64-bit hash of its right side, and whether it has several."""
    marked = rows.select(*fd.lhs, row_fingerprint(fd.rhs)["h1"].alias("right"))
    return marked.groupBy(*fd.lhs).agg(F.min("right").alias("right"), (F.min("right") != F.max("right")).alias("broken"))


def group_table(fd: FD) -> str:
    return "groups_" + "_".join(fd.lhs)


def write_initial(df: DataFrame, key: Sequence[str], fds: Sequence[FD], base: str, drop: Sequence[str] = (), buckets: int = 16) -> RelationStore:
    """Normalize ``df`` from scratch into a store at ``base``, replacing what an earlier one there says."""
    rows = stage(prepare_rows(df, drop=drop))
    return _write_all(BucketStore.open(df.sparkSession, base, buckets), rows, tuple(key), tuple(fds), tuple(drop), [c for c in list_columns(rows) if c not in key])


def _write_all(tables: BucketStore, rows: DataFrame, key: tuple[str, ...], fds: tuple[FD, ...], drop: tuple[str, ...], lists: list[str]) -> RelationStore:
    checked = retire_columns(fds, lists)
    groups = side_by_side(lambda fd: stage(groups_of(rows, fd)), checked)
    flagged = flag_groups(rows, checked, [g.where("broken") for g in groups], staged=True)
    kept = flagged.where("NOT __bad").drop("__bad")
    children, relations, _ = project_relations(kept, key, fds, lists)
    store = RelationStore(tables, key, fds, drop, lists, {r.name: r.columns for r in (*children, *relations)})
    changes = [Change("kept", kept, key[:1]), Change("quarantine", flagged.where("__bad").drop("__bad"), key[:1])]
    changes += [Change(group_table(fd), g, fd.lhs) for fd, g in zip(checked, groups, strict=True)]
    changes += [Change(name, relation_rows(kept, columns, lists).groupBy(*columns).agg(F.count("*").alias(FROM_ROWS)), columns[:1])
                for name, columns in store.relations.items()]
    tables.apply(changes)
    return store


def merge_batch(store: RelationStore, batch: DataFrame) -> RelationStore:
    """Merge the rows of ``batch`` into the store's tables.

    If the batch turns another column into a list column, other dependencies
    apply, and the store is written anew from all its rows.
    """
    tables, order = store.tables, store.key[:1]
    rows = stage(prepare_rows(batch, drop=store.drop))
    columns, at = rows.columns, tables.touched(rows, order)
    mark = row_fingerprint(columns).alias("__mark")
    seen = tables.read("kept", at).unionByName(tables.read("quarantine", at)).select(mark)
    new = stage(rows.select("*", mark).join(seen, "__mark", "left_anti").select(*columns))
    if new.isEmpty():
        return store
    found = list_columns(new)
    lists = [c for c in columns if c not in store.key and (c in store.lists or c in found)]
    if lists != store.lists:
        everything = stage(union_all([tables.read("kept"), tables.read("quarantine"), new]))
        return _write_all(tables, everything, store.key, store.fds, store.drop, lists)

    def group_states(fd: FD) -> tuple[DataFrame, list[int], bool]:
        touched = tables.touched(new, fd.lhs)
        states = tables.read(group_table(fd), touched).withColumn("old", F.lit(True)).unionByName(groups_of(new, fd).withColumn("old", F.lit(False)))
        state = stage(states.groupBy(*fd.lhs).agg(
            F.min("right").alias("right"), ((F.min("right") != F.max("right")) | F.max("broken")).alias("broken"),
            F.coalesce(F.max(F.when(F.col("old"), F.col("broken"))), F.lit(True)).alias("was_broken")))
        return state, touched, not state.where("broken AND NOT was_broken").isEmpty()

    fds = retire_columns(store.fds, lists)
    found = side_by_side(group_states, fds)
    changes = [Change(group_table(fd), state.drop("was_broken"), fd.lhs, touched) for fd, (state, touched, _) in zip(fds, found, strict=True)]
    broken = [state.where("broken") for state, *_ in found]
    hit = [(fd, state.where("broken AND NOT was_broken")) for fd, (state, _, newly) in zip(fds, found, strict=True) if newly]
    judged = flag_groups(new, fds, broken)
    moved = flag_groups(tables.read("kept"), [fd for fd, _ in hit], [g for _, g in hit]).where("__bad") if hit else judged.limit(0)
    delta = stage(judged.withColumn("by", F.lit(1)).unionByName(moved.withColumn("by", F.lit(-1))))

    added, gone = delta.where("by = 1 AND NOT __bad"), delta.where("by = -1")
    kept_delta = stage(added.unionByName(gone).drop("__bad"))
    at = tables.touched(kept_delta, order)
    kept = tables.read("kept", at).select("*", mark).join(few(gone.select(mark)), "__mark", "left_anti").drop("__mark")
    changes.append(Change("kept", kept.unionByName(added.select(*columns)), order, at))
    set_aside = delta.where("__bad").select(*columns)
    at = tables.touched(set_aside, order)
    changes.append(Change("quarantine", tables.read("quarantine", at).unionByName(set_aside), order, at))

    def changed_relation(item: tuple[str, tuple[str, ...]]) -> Change:
        name, own = item
        sums = relation_rows(kept_delta, [*own, "by"], lists).groupBy(*own).agg(F.sum("by").alias(FROM_ROWS)).where(f"{FROM_ROWS} != 0")
        touched = tables.touched(sums, own[:1])
        whole = tables.read(name, touched).unionByName(sums).groupBy(*own).agg(F.sum(FROM_ROWS).alias(FROM_ROWS)).where(f"{FROM_ROWS} > 0")
        return Change(name, whole, own[:1], touched)

    changes += side_by_side(changed_relation, store.relations.items())
    tables.apply([c for c in changes if c.buckets])
    return store
