"""Deal rows out by one column, so that every set of columns with it can be grouped where the rows are.

Rows that agree on a set of columns agree on each of them. Once the rows are
shuffled by one, groups by all sets that contain it need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKED_AT = 100_000
MOST_ALIKE = 0.002
ENTRIES_PER_TASK = 1_000_000


def spread_columns(rows: DataFrame, columns: Sequence[str], count: int) -> list[str]:
    """Columns without a frequent value, the most varied first: rows dealt out by one of them make even tasks.

    ``count`` is the number of rows. About ``LOOKED_AT`` of them are looked at,
    since a wrong guess costs time but changes no result.
    """
    values = F.array(*(F.struct(F.lit(i).alias("i"), F.xxhash64(F.col(c)).alias("value")) for i, c in enumerate(columns)))
    counts = rows.sample(min(1.0, LOOKED_AT / max(count, 1)), seed=1).select(F.inline(values)).groupBy("i", "value").agg(F.count("*").alias("n"))
    found = counts.groupBy("i").agg(F.max("n").alias("most"), F.count("*").alias("values"), F.sum("n").alias("rows")).collect()
    even = [r for r in found if r["most"] <= max(5, MOST_ALIKE * r["rows"])]
    return [columns[r["i"]] for r in sorted(even, key=lambda r: (-r["values"], r["i"]))]


def dealt_by_group(rows: DataFrame, column: str, sets: int = 1) -> DataFrame:
    """``rows`` dealt out by ``column``, to be grouped by ``sets`` sets of columns with it: tasks stay as small on a larger table.

    If ``column`` has a frequent value, the rows stay as they are, and Spark
    groups what each task has of it first.
    """
    count = rows.count()
    return dealt_by(rows, column, sets * count) if spread_columns(rows, [column], count) else rows


def first_of(spread: Sequence[str], columns: Iterable[str]) -> str | None:
    """The first of the ``spread`` columns that is in ``columns``, if any."""
    held = set(columns)
    return next((c for c in spread if c in held), None)


def dealt_by(rows: DataFrame, column: str, entries: int) -> DataFrame:
    """``rows`` shuffled by ``column`` into tasks that make about ``ENTRIES_PER_TASK`` of all ``entries`` each."""
    return rows.repartition(1 + entries // ENTRIES_PER_TASK, F.col(column))
