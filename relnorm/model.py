"""Declarations and schema-level reasoning: dependencies, relations, closures.

Everything here works on column names only. Row-level checks live in
``relnorm.operators``; this module decides which checks and splits to run.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from enum import IntEnum
from itertools import chain, combinations
from typing import Iterable, Sequence

from pyspark.sql import DataFrame


def _names(cols: Iterable[str] | str) -> tuple[str, ...]:
    if isinstance(cols, str):
        cols = [cols]
    return tuple(c.strip() for c in cols)


@dataclass(frozen=True)
class FD:
    """Functional dependency ``lhs -> rhs``: rows equal on lhs are equal on rhs."""

    lhs: tuple[str, ...]
    rhs: tuple[str, ...]

    def __init__(self, lhs, rhs):
        object.__setattr__(self, "lhs", _names(lhs))
        object.__setattr__(self, "rhs", _names(rhs))

    @property
    def columns(self) -> tuple[str, ...]:
        return self.lhs + tuple(c for c in self.rhs if c not in self.lhs)

    def label(self) -> str:
        return ",".join(self.lhs) + "->" + ",".join(self.rhs)


@dataclass(frozen=True)
class MVD:
    """Multivalued dependency ``lhs ->> rhs``: within an lhs group, rhs and the rest combine freely."""

    lhs: tuple[str, ...]
    rhs: tuple[str, ...]

    def __init__(self, lhs, rhs):
        object.__setattr__(self, "lhs", _names(lhs))
        object.__setattr__(self, "rhs", _names(rhs))


@dataclass(frozen=True)
class JD:
    """Join dependency: the table equals the natural join of these projections."""

    components: tuple[tuple[str, ...], ...]

    def __init__(self, components):
        object.__setattr__(self, "components", tuple(_names(c) for c in components))


class NormalForm(IntEnum):
    NONE = 0
    FIRST = 1
    SECOND = 2
    THIRD = 3
    BCNF = 4
    FOURTH = 5
    FIFTH = 6

    @property
    def label(self) -> str:
        return {0: "none", 1: "1NF", 2: "2NF", 3: "3NF", 4: "BCNF", 5: "4NF", 6: "5NF"}[int(self)]


@dataclass
class Relation:
    """A named table with its key; ``df`` is a lazy DataFrame holding a set of rows."""

    name: str
    df: DataFrame
    key: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.df.columns)


@dataclass
class Decomposition:
    """Ordered relations produced by a normalization step."""

    relations: dict[str, Relation] = field(default_factory=dict)
    lost_fds: tuple[FD, ...] = ()
    fds: tuple[FD, ...] = ()

    def add(self, rel: Relation) -> None:
        name = rel.name
        n = 2
        while name in self.relations:
            name = f"{rel.name}_{n}"
            n += 1
        rel.name = name
        self.relations[name] = rel

    def __iter__(self):
        return iter(self.relations.values())

    def __len__(self) -> int:
        return len(self.relations)


def closure(attrs: Iterable[str], fds: Sequence[FD]) -> frozenset[str]:
    """Every column the FDs derive from ``attrs`` (attribute closure)."""
    result = set(attrs)
    changed = True
    while changed:
        changed = False
        for fd in fds:
            if set(fd.lhs) <= result and not set(fd.rhs) <= result:
                result |= set(fd.rhs)
                changed = True
    return frozenset(result)


def is_superkey(attrs: Iterable[str], columns: Iterable[str], fds: Sequence[FD]) -> bool:
    return set(columns) <= closure(attrs, fds)


def minimal_cover(fds: Sequence[FD]) -> list[FD]:
    """The same dependencies without columns or dependencies that follow from the rest, one per left side."""
    single = [FD(fd.lhs, [c]) for fd in fds for c in fd.rhs if c not in fd.lhs]
    for i, fd in enumerate(single):
        lhs = list(fd.lhs)
        for c in fd.lhs:
            less = [x for x in lhs if x != c]
            if less and set(fd.rhs) <= closure(less, single):
                lhs = less
        single[i] = FD(lhs, fd.rhs)
    needed = list(single)
    for fd in reversed(single):
        others = [x for x in needed if x is not fd]
        if set(fd.rhs) <= closure(fd.lhs, others):
            needed = others
    return merge_fds(needed)


def implied_declarations(fds: Sequence[FD]) -> list[tuple[FD, str, list[FD]]]:
    """Each declared dependency on one column that the others imply, with those that it follows from.

    What the minimal cover keeps is needed; for the rest, the columns that its
    left side derives are followed back to the dependencies that gave them.
    """
    cover, out = minimal_cover(fds), []
    kept = {(frozenset(fd.lhs), c) for fd in cover for c in fd.rhs}
    for fd, column in ((fd, c) for fd in fds for c in fd.rhs if (frozenset(fd.lhs), c) not in kept):
        known, given = set(fd.lhs), {}
        while column not in known:
            by = next(d for d in cover if set(d.lhs) <= known and not set(d.rhs) <= known)
            given |= {c: by for c in by.rhs if c not in known}
            known |= set(by.rhs)
        used, wanted = [], [column]
        while wanted:
            by = given.get(wanted.pop())
            if by and by not in used:
                used.append(by)
                wanted += by.lhs
        out.append((fd, column, [d for d in cover if d in used]))
    return out


def projected_cover(fds: Sequence[FD], columns: Iterable[str]) -> list[FD]:
    """Dependencies within ``columns`` from which all others there follow, also those that hold through columns left out.

    Each column left out is replaced by what determines it: ``x -> c`` and
    ``c, y -> z`` give ``x, y -> z``. The dependencies that stay are reduced
    after each step.
    """
    keep = set(columns)
    known = minimal_cover(fds)
    for gone in sorted({c for fd in known for c in (*fd.lhs, *fd.rhs)} - keep):
        into = [fd for fd in known if gone in fd.rhs]
        stay = [FD(fd.lhs, [c for c in fd.rhs if c != gone]) for fd in known if gone not in fd.lhs]
        through = [FD(dict.fromkeys([*a.lhs, *(c for c in b.lhs if c != gone)]), [c for c in b.rhs if c != gone])
                   for a in into for b in known if gone in b.lhs]
        known = minimal_cover([fd for fd in [*stay, *through] if fd.rhs])
    return known


def dependency_basis(attrs: Iterable[str], columns: Iterable[str], mvds: Sequence[MVD], fds: Sequence[FD] = ()) -> list[set[str]]:
    """The finest parts of the other columns that are independent of each other for each value of ``attrs``.

    ``attrs ->> y`` follows from the dependencies on ``columns`` exactly when
    ``y`` is made of such parts.
    """
    parts = [set(columns) - set(attrs)]
    rules = [(set(m.lhs), set(m.rhs)) for m in mvds] + [(set(fd.lhs), {c}) for fd in fds for c in fd.rhs]
    splits = True
    while splits:
        splits = False
        for lhs, rhs in rules:
            for part in [p for p in parts if not lhs & p and p & rhs and p - rhs]:
                parts.remove(part)
                parts += [part & rhs, part - rhs]
                splits = True
    return [p for p in parts if p]


def fourth_form_violation(columns: Sequence[str], table: Iterable[str], mvds: Sequence[MVD], fds: Sequence[FD] = ()) -> MVD | None:
    """A multivalued dependency within ``columns`` that follows from those on ``table`` and whose left side is no key.

    Declared left sides come first, then all sets of columns that occur on
    left sides, smaller ones first; no other left side can matter. The search
    grows with the number of these columns, not of all columns.
    """
    have, order = set(columns), {c: i for i, c in enumerate(columns)}
    declared = [d.lhs for d in [*mvds, *fds] if set(d.lhs) <= have]
    used = [c for c in columns if any(c in d.lhs for d in [*mvds, *fds])]
    for lhs in chain(declared, chain.from_iterable(combinations(used, n) for n in range(1, len(used) + 1))):
        if not is_superkey(lhs, columns, fds):
            parts = [p & have for p in dependency_basis(lhs, table, mvds, fds) if p & have]
            if len(parts) > 1:
                stated = [set(m.rhs) & have - set(lhs) for m in mvds if set(m.lhs) == set(lhs)]
                rhs = next((r for r in stated if r and r | set(lhs) != have), min(parts, key=lambda p: min(map(order.get, p))))
                return MVD(lhs, ordered(rhs, columns))
    return None


def implied_by_keys(components: Iterable[Iterable[str]], key: Sequence[str], fds: Sequence[FD] = ()) -> bool:
    """Whether keys alone imply the join dependency.

    Components whose shared columns hold a key are merged; the dependency is
    implied if one of them grows to all columns.
    """
    parts = [set(c) for c in components]
    columns = set().union(*parts, key)
    known = [*fds, FD(key, sorted(columns))]
    merged = True
    while merged:
        merged = False
        for a, b in combinations(range(len(parts)), 2):
            if columns <= closure(parts[a] & parts[b], known):
                parts[a] |= parts.pop(b)
                merged = True
                break
    return any(part == columns for part in parts)


def candidate_key(columns: Sequence[str], fds: Sequence[FD]) -> tuple[str, ...]:
    """A minimal key, found by dropping columns in reverse order while a superkey remains."""
    key = list(columns)
    for c in reversed(list(columns)):
        trial = [k for k in key if k != c]
        if trial and is_superkey(trial, columns, fds):
            key = trial
    return tuple(key)


def project_fds(fds: Sequence[FD], columns: Sequence[str]) -> list[FD]:
    """Declared FDs projected onto ``columns`` through closures over all FDs."""
    cols = set(columns)
    out: list[FD] = []
    for fd in fds:
        if not set(fd.lhs) <= cols:
            continue
        rhs = [c for c in columns if c in closure(fd.lhs, fds) and c not in fd.lhs]
        if rhs:
            out.append(FD(fd.lhs, rhs))
    return out


def merge_fds(fds: Sequence[FD]) -> list[FD]:
    """Merge FDs that share a left side, keeping first-seen order."""
    merged: dict[frozenset, tuple[tuple[str, ...], list[str]]] = {}
    for fd in fds:
        k = frozenset(fd.lhs)
        if k not in merged:
            merged[k] = (fd.lhs, [])
        rhs = merged[k][1]
        for c in fd.rhs:
            if c not in rhs and c not in fd.lhs:
                rhs.append(c)
    return [FD(lhs, rhs) for lhs, rhs in merged.values() if rhs]


def ordered(cols: Iterable[str], order: Sequence[str]) -> tuple[str, ...]:
    """``cols`` sorted by position in ``order``."""
    pos = {c: i for i, c in enumerate(order)}
    return tuple(sorted(set(cols), key=lambda c: pos.get(c, len(pos))))


def relation_name(cols: Sequence[str], suffix: str = "_relation") -> str:
    return "_".join(cols) + suffix


def proper_parts(key: Sequence[str]) -> list[tuple[str, ...]]:
    """Proper non-empty subsets of the key, smaller first, then by column position."""
    parts: list[tuple[str, ...]] = []
    for size in range(1, len(key)):
        parts.extend(combinations(key, size))
    return parts


def check_columns(columns: Sequence[str], *groups: Iterable[str]) -> None:
    """Raise ``KeyError`` naming any column not present in ``columns``."""
    have = set(columns)
    missing = [c for g in groups for c in g if c not in have]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
