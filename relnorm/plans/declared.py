"""Jobs driven by the declarations table (``dependency_specs``) and table-wide checks.

Each declaration row names a target table, a kind (KEY, FD, MVD or JD) and
its columns. Declarations are small control data: they are read to the
driver to decide which checks to plan, while every check runs on Spark.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions.cells import clean_text_columns
from relnorm.model import FD, JD, MVD
from relnorm.operators.audit import highest_normal_form
from relnorm.operators.checks import fd_sides, key_summary, missing_references, mvd_summary, repeated_rows, union_all
from relnorm.operators.references import suggest_references
from relnorm.operators.relational import lossless_counts, rejoin_components
from relnorm.plans.pipeline import normalize_and_write, prepare_rows
from relnorm.session import job_dir
from relnorm.sources.tables import read_table

SPECS = "dependency_specs"
# Raw tables of the shops and the college, as the jobs receive them.
RAW_TABLES = ("cafe_orders", "export_lines", "enrolments", "shop_staff_menu", "bean_sourcing",
              "menu_catalog", "course_catalog", "dependency_specs")


@dataclass(frozen=True)
class Declaration:
    spec_id: int
    table: str
    kind: str
    lhs: tuple[str, ...]
    rhs: tuple[str, ...]
    components: tuple[tuple[str, ...], ...] = ()

    @property
    def columns(self) -> set[str]:
        return set(self.lhs) | set(self.rhs) | {c for comp in self.components for c in comp}


def read_declarations(spark: SparkSession, data_dir: str) -> list[Declaration]:
    """Declarations with column names trimmed; JD components split on commas."""
    rows = read_table(spark, data_dir, SPECS).orderBy("spec_id").collect()
    out = []
    for r in rows:
        lhs = tuple(c.strip() for c in (r["lhs"] or []))
        rhs_raw = list(r["rhs"] or [])
        kind = (r["kind"] or "").strip().upper()
        if kind == "JD":
            comps = tuple(tuple(c.strip() for c in e.split(",") if c.strip()) for e in rhs_raw)
            out.append(Declaration(r["spec_id"], r["target_table"].strip(), kind, lhs, (), comps))
        else:
            out.append(Declaration(r["spec_id"], r["target_table"].strip(), kind, lhs, tuple(c.strip() for c in rhs_raw)))
    return out


def _violations(df: DataFrame, d: Declaration) -> DataFrame:
    """One row with ``violations`` for a declaration whose columns all exist."""
    if d.kind == "KEY":
        return key_summary(df, d.lhs).select("violations")
    if d.kind == "FD":
        return fd_sides(df, FD(d.lhs, d.rhs)).agg(F.count_if("broken").cast("bigint").alias("violations"))
    if d.kind == "MVD":
        return mvd_summary(df, MVD(d.lhs, d.rhs)).select(F.col("violating_groups").alias("violations"))
    if d.kind == "JD":
        cols = [c for c in df.columns if c in d.columns]
        base = df.select(*cols).distinct()
        c = lossless_counts(base, rejoin_components(base, d.components))
        return c.select(F.col("spurious").alias("violations"))
    raise ValueError(f"unknown declaration kind {d.kind!r}")


def validate_declared_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared key and dependency checked against its table's rows."""
    frames = []
    tables: dict[str, DataFrame] = {}
    for d in read_declarations(spark, data_dir):
        df = tables.setdefault(d.table, read_table(spark, data_dir, d.table))
        head = [F.lit(d.spec_id).cast("bigint").alias("spec_id"), F.lit(d.table).alias("target_table"), F.lit(d.kind).alias("kind")]
        if not d.columns <= set(df.columns):
            frames.append(spark.range(1).select(*head, F.lit("unknown_column").alias("status"), F.lit(None).cast("bigint").alias("violations")))
            continue
        v = _violations(df, d)
        frames.append(v.select(*head, F.when(F.col("violations") == 0, F.lit("holds")).otherwise(F.lit("fails")).alias("status"),
                               F.col("violations").cast("bigint").alias("violations")))
    return union_all(frames)


def declarations_by_table(decls: Sequence[Declaration], columns: dict[str, list[str]]):
    """Per table: key, FDs, MVDs and JDs whose columns exist (others are skipped)."""
    out: dict[str, dict] = {}
    for d in decls:
        if d.table not in columns or not d.columns <= set(columns[d.table]):
            continue
        t = out.setdefault(d.table, {"key": None, "fds": [], "mvds": [], "jds": []})
        if d.kind == "KEY":
            t["key"] = d.lhs
        elif d.kind == "FD":
            t["fds"].append(FD(d.lhs, d.rhs))
        elif d.kind == "MVD":
            t["mvds"].append(MVD(d.lhs, d.rhs))
        elif d.kind == "JD":
            t["jds"].append(JD(d.components))
    return out


def highest_normal_form_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared table: the highest normal form its rows meet, and the first form they fail.

    Dependencies count against a form only where they hold in the rows;
    declarations naming unknown columns are skipped.
    """
    decls = read_declarations(spark, data_dir)
    tables = {t: read_table(spark, data_dir, t) for t in dict.fromkeys(d.table for d in decls)}
    by_table = declarations_by_table(decls, {t: df.columns for t, df in tables.items()})
    frames = []
    for t, spec in by_table.items():
        df = tables[t]
        key = spec["key"] or tuple(df.columns)
        h = highest_normal_form(df, key, spec["fds"], spec["mvds"], spec["jds"])
        frames.append(h.select(F.lit(t).alias("table_name"), "highest_form", "first_failure"))
    return union_all(frames)


def normalize_all_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared table brought to 3NF with the declarations that hold, and written.

    Declarations that fail on the rows are left out rather than forcing a
    quarantine; a table without a key that holds is keyed by all its columns.
    """
    decls = read_declarations(spark, data_dir)
    tables = {t: read_table(spark, data_dir, t) for t in dict.fromkeys(d.table for d in decls)}
    checked = {r["spec_id"]: r["status"] for r in validate_declared_dependencies(spark, data_dir).select("spec_id", "status").collect()}
    holding = [d for d in decls if checked.get(d.spec_id) == "holds"]
    by_table = declarations_by_table(holding, {t: df.columns for t, df in tables.items()})
    frames = []
    for t, spec in by_table.items():
        rows = prepare_rows(tables[t])
        key = spec["key"] or tuple(rows.columns)
        _, summary = normalize_and_write(rows, key, spec["fds"], f"{job_dir(spark, 'declared_3nf', data_dir)}/{t}", verify=False)
        frames.append(summary.select(F.lit(t).alias("table_name"), "*"))
    return union_all(frames)


def check_1nf_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1NF check on free text: prose with commas makes its column look multivalued."""
    from relnorm.functions.cells import string_columns
    from relnorm.operators.checks import check_1nf

    docs = read_table(spark, data_dir, "documents")
    return check_1nf(docs, string_columns(docs))


def count_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, distinct rows and repeats."""
    return union_all([repeated_rows(read_table(spark, data_dir, t), t) for t in RAW_TABLES])


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and codes in the raw tables that are absent from the catalogues."""
    orders = read_table(spark, data_dir, "cafe_orders")
    staff = read_table(spark, data_dir, "shop_staff_menu")
    enrol = read_table(spark, data_dir, "enrolments")
    menu = read_table(spark, data_dir, "menu_catalog")
    courses = read_table(spark, data_dir, "course_catalog")
    return union_all([
        missing_references(orders, "drink_id", menu, "product_id", "cafe_orders.drink_id", "menu_catalog.product_id"),
        missing_references(orders, "food_id", menu, "product_id", "cafe_orders.food_id", "menu_catalog.product_id",
                           skip=F.col("__v") == 0),
        missing_references(staff, "product_id", menu, "product_id", "shop_staff_menu.product_id", "menu_catalog.product_id"),
        missing_references(enrol, "course", courses, "course", "enrolments.course", "course_catalog.course"),
    ])


REFERRING_TABLES = ("cafe_orders", "enrolments", "shop_staff_menu", "bean_sourcing", "menu_catalog", "course_catalog")


def suggest_raw_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw tables that share values with another column that is unique, with the exceptions to each reference."""
    return suggest_references({t: clean_text_columns(read_table(spark, data_dir, t), tokens=()) for t in REFERRING_TABLES})


CHECK_REFERENCES_SQL = """
SELECT 'cafe_orders.drink_id' AS source, 'menu_catalog.product_id' AS target,
       CAST(COUNT(DISTINCT drink_id) AS BIGINT) AS missing_values, CAST(COUNT(*) AS BIGINT) AS missing_rows
FROM cafe_orders WHERE drink_id IS NOT NULL AND drink_id NOT IN (SELECT product_id FROM menu_catalog WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'cafe_orders.food_id', 'menu_catalog.product_id', CAST(COUNT(DISTINCT food_id) AS BIGINT), CAST(COUNT(*) AS BIGINT)
FROM cafe_orders WHERE food_id IS NOT NULL AND food_id <> 0 AND food_id NOT IN (SELECT product_id FROM menu_catalog WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'shop_staff_menu.product_id', 'menu_catalog.product_id', CAST(COUNT(DISTINCT product_id) AS BIGINT), CAST(COUNT(*) AS BIGINT)
FROM shop_staff_menu WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM menu_catalog WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'enrolments.course', 'course_catalog.course', CAST(COUNT(DISTINCT course) AS BIGINT), CAST(COUNT(*) AS BIGINT)
FROM enrolments WHERE course IS NOT NULL AND course NOT IN (SELECT course FROM course_catalog WHERE course IS NOT NULL)
"""


COUNT_REPEATED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t})::BIGINT AS \"rows\", "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows, "
    f"((SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS repeated"
    for t in RAW_TABLES
)

CHECK_1NF_DOCUMENTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(COUNT(*) FILTER (WHERE {c} LIKE '%,%') AS BIGINT) AS multivalued_cells, "
    f"COUNT(*) FILTER (WHERE {c} LIKE '%,%') > 0 AS is_list FROM documents"
    for c in ("text", "lang", "source")
)
