"""Jobs over the coffee-shop order lines (``cafe_orders``).

One row per order line: an order's drink with the food bought with it. The
declared key is (order_id, drink_id, food_id); the FDs below describe the
order header, the customer, the drink, the food and the two line-level
facts. Five columns hold packed lists such as ``{Oat, Soy}``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relnorm.functions.cells import UNICODE_WHITESPACE, clean_cell, clean_text_columns, split_cell, trim_unicode
from relnorm.model import FD, JD, MVD, NormalForm, Relation, relation_name
from relnorm.operators import approx
from relnorm.operators.audit import audit_2nf, audit_3nf, audit_4nf
from relnorm.operators.checks import (
    check_1nf,
    check_fd,
    check_key,
    fd_summary,
    mvd_groups,
    profile_columns,
    profile_null_tokens,
    union_all,
)
from relnorm.operators.decompose import determinant_of, elements_lost_to_null_determinant, to_1nf, to_2nf
from relnorm.operators.first_breaks import breaks_by_month, first_breaks
from relnorm.operators.keys import minimal_keys
from relnorm.operators.relational import project_distinct
from relnorm.operators.spread import dealt_by_group
from relnorm.plans.pipeline import lossless_report, normalize, normalize_and_write, prepare_rows, rejoin
from relnorm.session import job_dir, stage
from relnorm.sources.exports import ORDER_LINE_COLUMNS
from relnorm.sources.sinks import publish_relations, relation_rows_text, relation_summary, write_relations
from relnorm.sources.tables import read_table

TABLE = "cafe_orders"
KEY = ("order_id", "drink_id", "food_id")
HEADER = ("order_date", "promo_codes", "total_cost", "total_drink_cost", "total_food_cost", "customer_id")
FDS = (
    FD(["order_id"], HEADER),
    FD(["customer_id"], ["customer_name"]),
    FD(["drink_id"], ["drink_name", "drink_ingredients", "drink_allergens"]),
    FD(["food_id"], ["food_name", "food_ingredients", "food_allergens"]),
    FD(["order_id", "drink_id"], ["drink_size", "drink_qty", "milk"]),
    FD(["order_id", "food_id"], ["food_qty"]),
)
MVD_ORDER_DRINKS = MVD(["order_id"], ["drink_id"])
JD_KEY_PAIRS = JD([("order_id", "drink_id"), ("order_id", "food_id"), ("drink_id", "food_id")])
PACKED = ("promo_codes", "drink_ingredients", "drink_allergens", "food_ingredients", "food_allergens")
EXPORT_TIME = "exported_at"
# Orders exported from this instant on form the incremental batch.
BATCH_START = "2025-01-01 00:00:00"


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def kept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as the normalizing job prepares them: trimmed, NULL as null, distinct, no export time."""
    return prepare_rows(orders(spark, data_dir), drop=[EXPORT_TIME])


# ---------------------------------------------------------------- dependency checks

def check_fd_customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose rows carry more than one name (values as stored, null a value)."""
    return check_fd(orders(spark, data_dir), ["customer_id"], ["customer_name"])


CHECK_FD_CUSTOMER_NAME_SQL = """
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS variants, CAST(SUM(n) AS BIGINT) AS lines
FROM (SELECT customer_id, customer_name, COUNT(*) AS n FROM cafe_orders GROUP BY ALL) t
GROUP BY customer_id HAVING COUNT(*) > 1
"""


def check_fd_order_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with more than one header tuple (date, promo cell, totals, customer)."""
    return check_fd(orders(spark, data_dir), ["order_id"], HEADER)


CHECK_FD_ORDER_HEADER_SQL = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS variants, CAST(SUM(n) AS BIGINT) AS lines
FROM (SELECT order_id, order_date, promo_codes, total_cost, total_drink_cost, total_food_cost, customer_id,
             COUNT(*) AS n FROM cafe_orders GROUP BY ALL) t
GROUP BY order_id HAVING COUNT(*) > 1
"""


def key_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key columns of the order lines, each order's in one task, to be grouped by lines, drinks and foods."""
    return dealt_by_group(orders(spark, data_dir).select(*KEY), "order_id", sets=3)


def check_mvd_order_drinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: do its drinks and foods combine freely (order_id ->> drink_id)?"""
    g = mvd_groups(key_triples(spark, data_dir), ["order_id"], ["drink_id"], ["food_id"])
    return g.select("order_id", F.col("rows").cast("bigint").alias("combos"), F.col("left").cast("bigint").alias("drinks"),
                    F.col("right").cast("bigint").alias("foods"), "holds")


CHECK_MVD_ORDER_DRINKS_SQL = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS combos, CAST(COUNT(DISTINCT drink_id) AS BIGINT) AS drinks,
       CAST(COUNT(DISTINCT food_id) AS BIGINT) AS foods,
       COUNT(*) = COUNT(DISTINCT drink_id) * COUNT(DISTINCT food_id) AS holds
FROM (SELECT DISTINCT order_id, drink_id, food_id FROM cafe_orders) t GROUP BY order_id
"""


def check_key_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values (order_id, drink_id, food_id) held by more than one distinct line."""
    return check_key(orders(spark, data_dir), KEY).select(*KEY, "distinct_rows", "lines")


CHECK_KEY_ORDERS_SQL = """
SELECT order_id, drink_id, food_id, CAST(COUNT(*) AS BIGINT) AS distinct_rows, CAST(SUM(n) AS BIGINT) AS lines
FROM (SELECT *, COUNT(*) AS n FROM cafe_orders GROUP BY ALL) t
GROUP BY order_id, drink_id, food_id HAVING COUNT(*) > 1
"""


def check_1nf_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: multivalued cells (a comma in a text cell) and whether it is a list column."""
    return check_1nf(orders(spark, data_dir))


def redundancy_profile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared FD: rows, groups, copies (values stored beyond once per group), holds."""
    df = orders(spark, data_dir)
    return union_all([
        fd_summary(df, fd).select("lhs", "rhs", "rows", "groups", (F.col("rows") - F.col("groups")).alias("copies"), "holds")
        for fd in FDS
    ])


# ---------------------------------------------------------------- audits

def audit_2nf_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared FDs on a proper part of the key; each that holds breaks 2NF."""
    return audit_2nf(orders(spark, data_dir), KEY, FDS).drop("partial")


def audit_3nf_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared FDs whose left side is not a superkey, with non-prime right sides."""
    df = orders(spark, data_dir)
    cols = [c for c in df.columns if c != EXPORT_TIME]
    return audit_3nf(df, KEY, FDS, cols)


def audit_4nf_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key table (distinct key triples) under order_id ->> drink_id."""
    a = audit_4nf(key_triples(spark, data_dir), MVD_ORDER_DRINKS)
    return a.select("lhs", "rhs", F.col("groups").alias("orders"), F.col("violating_groups").alias("violating_orders"),
                    "holds", "superkey", "fails_4nf")


# ---------------------------------------------------------------- profiles

def profile_column_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: distinct values, nulls, rows, and whether it could be a key."""
    return profile_columns(orders(spark, data_dir))


def profile_null_tokens_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column: real nulls and cells reading NULL, NONE, blank or padded."""
    return profile_null_tokens(orders(spark, data_dir))


def approx_key_screen_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column and the declared key screened as key candidates by sketch counts."""
    df = orders(spark, data_dir)
    return approx.key_screen(df, [[c] for c in df.columns] + [list(KEY)])


def approx_fd_violation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared FD: estimated groups and share of groups that violate it."""
    return approx.fd_violation_share(orders(spark, data_dir), FDS)


# ---------------------------------------------------------------- projections and cells

def project_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (customer_id, customer_name) pairs, values as stored."""
    return project_distinct(orders(spark, data_dir), ["customer_id", "customer_name"])


def project_order_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order-level rows: drink, food, milk and export-time columns dropped."""
    df = orders(spark, data_dir)
    moved = [c for c in df.columns if c.startswith("drink_") or c.startswith("food_") or c in ("milk", EXPORT_TIME)]
    return df.drop(*moved).distinct()


def _packed_cells(df: DataFrame) -> DataFrame:
    return union_all([
        df.select(F.lit(c).alias("column"), F.col(c).alias("raw")).filter(F.col("raw").isNotNull()).distinct()
        for c in PACKED
    ])


def clean_packed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct packed cell with braces removed and Unicode white space trimmed."""
    return _packed_cells(orders(spark, data_dir)).withColumn("cleaned", clean_cell("raw"))


def split_packed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct packed cell split into trimmed, non-empty elements (order and repeats kept)."""
    return _packed_cells(orders(spark, data_dir)).withColumn("elements", split_cell("raw"))


def explode_order_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order, 1-based element position and promo code."""
    df = orders(spark, data_dir).select("order_id", F.posexplode(split_cell("promo_codes")).alias("pos", "promo_code"))
    return df.select("order_id", (F.col("pos") + 1).cast("int").alias("pos"), "promo_code").distinct()


# ---------------------------------------------------------------- menu consistency

def check_orders_against_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drink and food names on order lines that differ from the menu catalogue after trimming."""
    df = orders(spark, data_dir)
    pairs = df.select(F.col("drink_id").alias("product_id"), F.col("drink_name").alias("order_name")).unionByName(
        df.filter(F.col("food_id") != 0).select(F.col("food_id").alias("product_id"), F.col("food_name").alias("order_name"))
    )
    counts = pairs.groupBy("product_id", "order_name").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    menu = read_table(spark, data_dir, "menu_catalog").select("product_id", trim_unicode("product_name").alias("catalog_name"))
    j = counts.join(menu, "product_id", "left")
    differs = F.col("catalog_name").isNull() | F.col("order_name").isNull() | (trim_unicode("order_name") != F.col("catalog_name"))
    return j.filter(differs).select("product_id", "order_name", "catalog_name", "lines")


def suggest_keys_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minimal set of columns that identifies the distinct order lines, as the declared key does not."""
    return minimal_keys(clean_text_columns(orders(spark, data_dir), tokens=()))


def first_breaks_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared dependency and month of export: the left-side values that appear, and those that break.

    ``broken`` under the job's folder lists each broken value, as text, with the time it broke.
    """
    df, broken, months = orders(spark, data_dir), [], []
    for fd in FDS:
        breaks = stage(first_breaks(df, fd, EXPORT_TIME))
        sides = [F.array(*map(F.lit, side)).alias(name) for name, side in (("lhs", fd.lhs), ("rhs", fd.rhs))]
        broken.append(breaks.where("broke is not null").select(*sides, F.array(*(F.col(c).cast("string") for c in fd.lhs)).alias("value"), "broke"))
        months.append(breaks_by_month(breaks).select(*sides, "month", "new_values", "broken_values"))
    union_all(broken).write.mode("overwrite").parquet(f"{job_dir(spark, 'order_breaks', data_dir)}/broken")
    return union_all(months)


# ---------------------------------------------------------------- decompositions

def _written_1nf(spark: SparkSession, data_dir: str) -> dict[str, Relation]:
    """Write the base table, each child table, and how many elements a null determinant loses (``lost_elements``)."""
    df, folder = orders(spark, data_dir), job_dir(spark, "orders_1nf", data_dir)
    split = to_1nf(df, KEY, FDS)
    lost = [elements_lost_to_null_determinant(df, c, determinant_of(c, FDS, KEY, df.columns)) for c in PACKED]
    union_all(lost).write.mode("overwrite").parquet(f"{folder}/lost_elements")
    return write_relations(split, f"{folder}/relations")


def orders_to_1nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base table without list columns plus one child per list column, written, as row text."""
    return relation_rows_text(_written_1nf(spark, data_dir).values())


def compare_child(df: DataFrame, column: str, determinant: Sequence[str], child: DataFrame) -> DataFrame:
    """One row: how many determinants have elements in the cells or the child table, differ between them, or have none."""
    cells = df.select(*determinant, F.explode_outer(split_cell(column)).alias("element"), F.lit(True).alias("stored"))
    both = cells.unionByName(child.select(*determinant, F.col(column).alias("element"), F.lit(False).alias("stored")))
    pairs = both.groupBy(*determinant, "element").agg((F.min("stored") == F.max("stored")).alias("one_side"))
    filled = F.col("element").isNotNull()
    each = pairs.groupBy(*determinant).agg(F.bool_or(filled).alias("filled"), F.bool_or(filled & F.col("one_side")).alias("differs"))
    return each.agg(F.count_if("filled").alias("determinants"), F.count_if("differs").alias("mismatched"), F.count_if(~F.col("filled")).alias("lost_empty")).select(
        F.lit(column).alias("column"), "*")


def verify_orders_1nf_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list column: determinants whose elements in the written child table differ from those of their cells."""
    df, written = orders(spark, data_dir), _written_1nf(spark, data_dir)
    return union_all([compare_child(df, c, determinant_of(c, FDS, KEY, df.columns), written[relation_name([c])].df) for c in PACKED])


def find_jds_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join-dependency search on the order-line key table (distinct order, drink, food triples).

    Tells whether the key table could be split further in 5NF, for instance
    into order-drink, drink-food and order-food pairs.
    """
    from relnorm.operators.audit import find_join_dependencies

    return find_join_dependencies(orders(spark, data_dir).select(*KEY))


def _normalized(spark: SparkSession, data_dir: str, target: NormalForm = NormalForm.THIRD):
    return normalize(kept_rows(spark, data_dir), KEY, FDS, lists=None, target=target)


def orders_to_2nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept order lines without list columns split into 2NF; one row per relation."""
    n = _normalized(spark, data_dir, NormalForm.FIRST)
    flat = n.kept.drop(*n.lists)
    return relation_summary(to_2nf(flat, KEY, n.fds))


def rejoin_order_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3NF order relations joined back on shared columns (null equal to null)."""
    n = _normalized(spark, data_dir)
    cols = [c for c in n.kept.columns if c not in n.lists]
    return rejoin(n.relations, cols)


def check_lossless_orders_3nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and spurious rows when the 3NF order relations are joined back."""
    n = _normalized(spark, data_dir)
    cols = [c for c in n.kept.columns if c not in n.lists]
    return lossless_report(n.kept.select(*cols), n.relations)


def normalize_orders_to_3nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """1NF children, quarantine and 3NF relations of the order lines, written as tables."""
    _, summary = normalize_and_write(kept_rows(spark, data_dir), KEY, FDS, job_dir(spark, "orders_3nf", data_dir))
    return summary


def normalize_orders_to_5nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines carried through BCNF, 4NF (order_id ->> drink_id if it holds) and 5NF, written."""
    n, summary = normalize_and_write(kept_rows(spark, data_dir), KEY, FDS, job_dir(spark, "orders_5nf", data_dir),
                                     target=NormalForm.FIFTH, mvds=[MVD_ORDER_DRINKS], jds=[JD_KEY_PAIRS])
    return summary


def publish_order_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each 3NF order relation, check its key, and create it as a table of the database ``relnorm_orders``."""
    relations = _normalized(spark, data_dir).all_relations
    profile, _ = publish_relations(spark, relations, job_dir(spark, "orders_publish", data_dir), "relnorm_orders")
    return profile


# ---------------------------------------------------------------- incremental batches

def _header_tuple() -> F.Column:
    return F.struct(*HEADER)


def validate_new_order_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in the new batch whose header contradicts what earlier exports stored.

    One aggregate per (order, header tuple) records which side saw it, and a
    second per order compares the sides; no side is joined to the other.
    """
    df = orders(spark, data_dir)
    new = F.col(EXPORT_TIME) >= F.lit(BATCH_START).cast("timestamp")
    t = df.groupBy("order_id", *HEADER).agg(
        F.max((~new).cast("int")).alias("__old"), F.max(new.cast("int")).alias("__new"),
        F.count_if(new).alias("__new_lines"),
    )
    g = t.groupBy("order_id").agg(
        F.count_if(F.col("__old") == 1).cast("bigint").alias("old_variants"),
        F.count_if(F.col("__new") == 1).cast("bigint").alias("new_variants"),
        F.sum("__new_lines").cast("bigint").alias("new_lines"),
        F.count_if((F.col("__new") == 1) & (F.col("__old") == 0)).alias("__unseen"),
    )
    return g.filter((F.col("old_variants") > 0) & (F.col("new_variants") > 0) & (F.col("__unseen") > 0)).drop("__unseen")


VALIDATE_NEW_ORDER_BATCH_SQL = """
WITH t AS (
  SELECT order_id, order_date, promo_codes, total_cost, total_drink_cost, total_food_cost, customer_id,
         MAX(CASE WHEN exported_at < TIMESTAMP '2025-01-01 00:00:00' THEN 1 ELSE 0 END) AS o,
         MAX(CASE WHEN exported_at >= TIMESTAMP '2025-01-01 00:00:00' THEN 1 ELSE 0 END) AS nw,
         SUM(CASE WHEN exported_at >= TIMESTAMP '2025-01-01 00:00:00' THEN 1 ELSE 0 END) AS nl
  FROM cafe_orders GROUP BY ALL)
SELECT order_id, CAST(SUM(o) AS BIGINT) AS old_variants, CAST(SUM(nw) AS BIGINT) AS new_variants,
       CAST(SUM(nl) AS BIGINT) AS new_lines
FROM t GROUP BY order_id
HAVING SUM(o) > 0 AND SUM(nw) > 0 AND SUM(CASE WHEN nw = 1 AND o = 0 THEN 1 ELSE 0 END) > 0
"""


def upsert_order_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the relations from the earlier exports, merge the later batch, report row counts."""
    from relnorm.plans.incremental import merge_batch, write_initial

    df = orders(spark, data_dir)
    new = F.col(EXPORT_TIME) >= F.lit(BATCH_START).cast("timestamp")
    base = job_dir(spark, "orders_upsert", data_dir)
    state = write_initial(df.filter(~new), KEY, FDS, base, drop=[EXPORT_TIME])
    state = merge_batch(state, df.filter(new))
    return state.row_counts()


# ---------------------------------------------------------------- DuckDB SQL stating the same results, for tests

def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _sql_trim(expr: str) -> str:
    """DuckDB expression trimming the same Unicode white space as ``trim_unicode``."""
    return f"trim({expr}, {_sql_text(UNICODE_WHITESPACE)})"


def _sql_unbrace(expr: str) -> str:
    return f"replace(replace({expr}, '{{', ''), '}}', '')"


def _sql_elements(expr: str) -> str:
    parts = f"string_split({_sql_unbrace(expr)}, ',')"
    return f"list_filter(list_transform({parts}, lambda x: {_sql_trim('x')}), lambda x: x <> '')"


def _sql_list(names) -> str:
    return "[" + ", ".join(_sql_text(n) for n in names) + "]::VARCHAR[]"


def _sql_fd_stats(table: str, lhs, rhs) -> str:
    """groups, violating groups and rows for ``lhs -> rhs`` (null equal to null)."""
    l, lr = ", ".join(lhs), ", ".join(list(lhs) + [c for c in rhs if c not in lhs])
    return (f"(SELECT COUNT(*) FROM (SELECT {l} FROM {table} GROUP BY ALL)) AS groups, "
            f"(SELECT COUNT(*) FROM (SELECT {l} FROM (SELECT DISTINCT {lr} FROM {table}) GROUP BY ALL HAVING COUNT(*) > 1)) AS violating, "
            f"(SELECT COUNT(*) FROM {table}) AS n_rows")


ORDER_COLUMNS = [c for c, _ in ORDER_LINE_COLUMNS] + [EXPORT_TIME]
ORDER_TEXT_COLUMNS = [c for c, t in ORDER_LINE_COLUMNS if isinstance(t, T.StringType)]

CHECK_1NF_ORDERS_SQL = " UNION ALL ".join(
    (f"SELECT {_sql_text(c)} AS \"column\", CAST(COUNT(*) FILTER (WHERE {c} LIKE '%,%') AS BIGINT) AS multivalued_cells, "
     f"COUNT(*) FILTER (WHERE {c} LIKE '%,%') > 0 AS is_list FROM cafe_orders")
    if c in ORDER_TEXT_COLUMNS else
    f"SELECT {_sql_text(c)} AS \"column\", CAST(0 AS BIGINT) AS multivalued_cells, false AS is_list"
    for c in ORDER_COLUMNS
)

PROFILE_NULL_TOKENS_SQL = " UNION ALL ".join(
    f"SELECT {_sql_text(c)} AS \"column\", CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    f"CAST(COUNT(*) FILTER (WHERE {_sql_trim(c)} = 'NULL') AS BIGINT) AS null_token, "
    f"CAST(COUNT(*) FILTER (WHERE {_sql_trim(c)} = 'NONE') AS BIGINT) AS none_token, "
    f"CAST(COUNT(*) FILTER (WHERE {_sql_trim(c)} = '') AS BIGINT) AS blank, "
    f"CAST(COUNT(*) FILTER (WHERE {_sql_trim(c)} <> {c}) AS BIGINT) AS padded FROM cafe_orders"
    for c in ORDER_TEXT_COLUMNS
)

PROFILE_COLUMN_UNIQUENESS_SQL = " UNION ALL ".join(
    f"SELECT {_sql_text(c)} AS \"column\", CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_values, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS \"rows\", "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) = 0 AND COUNT(DISTINCT {c}) = (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cafe_orders)) AS \"unique\" "
    f"FROM cafe_orders"
    for c in ORDER_COLUMNS
)

PROJECT_CUSTOMER_NAMES_SQL = "SELECT DISTINCT customer_id, customer_name FROM cafe_orders"

PROJECT_ORDER_REMAINDER_SQL = """
SELECT DISTINCT order_id, order_date, promo_codes, total_cost, total_drink_cost, total_food_cost, customer_id, customer_name
FROM cafe_orders
"""

EXPLODE_ORDER_PROMOS_SQL = f"""
SELECT DISTINCT order_id, CAST(pos AS INTEGER) AS pos, promo_code FROM (
  SELECT order_id, generate_subscripts(l, 1) AS pos, unnest(l) AS promo_code
  FROM (SELECT order_id, {_sql_elements('promo_codes')} AS l FROM cafe_orders WHERE promo_codes IS NOT NULL))
"""

CLEAN_PACKED_CELLS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT {_sql_text(c)} AS \"column\", {c} AS raw, {_sql_trim(_sql_unbrace(c))} AS cleaned "
    f"FROM cafe_orders WHERE {c} IS NOT NULL"
    for c in PACKED
)

SPLIT_PACKED_CELLS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT {_sql_text(c)} AS \"column\", {c} AS raw, {_sql_elements(c)} AS elements "
    f"FROM cafe_orders WHERE {c} IS NOT NULL"
    for c in PACKED
)

CHECK_ORDERS_AGAINST_MENU_SQL = f"""
WITH pairs AS (
  SELECT drink_id AS product_id, drink_name AS order_name FROM cafe_orders
  UNION ALL SELECT food_id, food_name FROM cafe_orders WHERE food_id <> 0),
counts AS (SELECT product_id, order_name, CAST(COUNT(*) AS BIGINT) AS lines FROM pairs GROUP BY ALL)
SELECT c.product_id, c.order_name, {_sql_trim('m.product_name')} AS catalog_name, c.lines
FROM counts c LEFT JOIN menu_catalog m ON c.product_id = m.product_id
WHERE m.product_name IS NULL OR c.order_name IS NULL OR {_sql_trim('c.order_name')} <> {_sql_trim('m.product_name')}
"""

REDUNDANCY_PROFILE_ORDERS_SQL = " UNION ALL ".join(
    f"SELECT {_sql_list(fd.lhs)} AS lhs, {_sql_list(fd.rhs)} AS rhs, CAST(n_rows AS BIGINT) AS \"rows\", "
    f"CAST(groups AS BIGINT) AS groups, CAST(n_rows - groups AS BIGINT) AS copies, violating = 0 AS holds "
    f"FROM (SELECT {_sql_fd_stats('cafe_orders', fd.lhs, fd.rhs)})"
    for fd in FDS
)

AUDIT_4NF_ORDERS_SQL = """
WITH g AS (SELECT order_id, COUNT(*) = COUNT(DISTINCT drink_id) * COUNT(DISTINCT food_id) AS ok
           FROM (SELECT DISTINCT order_id, drink_id, food_id FROM cafe_orders) GROUP BY order_id)
SELECT ['order_id']::VARCHAR[] AS lhs, ['drink_id']::VARCHAR[] AS rhs, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE NOT ok) AS BIGINT) AS violating_orders, COUNT(*) FILTER (WHERE NOT ok) = 0 AS holds,
       false AS superkey, COUNT(*) FILTER (WHERE NOT ok) = 0 AS fails_4nf
FROM g
"""


def _sql_value_text(c: str) -> str:
    text = f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')" if c == EXPORT_TIME else f"CAST({c} AS VARCHAR)"
    return f"coalesce({text}, '\\N')"


def _sql_child_text(column: str, determinant: str) -> str:
    return (f"SELECT DISTINCT '{column}_relation' AS relation, concat_ws('|', {_sql_value_text(determinant)}, e) AS row_text "
            f"FROM (SELECT {determinant}, unnest({_sql_elements(column)}) AS e FROM cafe_orders "
            f"WHERE {column} IS NOT NULL AND {determinant} IS NOT NULL)")


ORDERS_TO_1NF_SQL = (
    "SELECT DISTINCT 'BaseTable_1NF' AS relation, concat_ws('|', "
    + ", ".join(_sql_value_text(c) for c in ORDER_COLUMNS if c not in PACKED)
    + ") AS row_text FROM (SELECT DISTINCT " + ", ".join(c for c in ORDER_COLUMNS if c not in PACKED) + " FROM cafe_orders)"
    + " UNION ALL "
    + " UNION ALL ".join(
        _sql_child_text(c, "order_id" if c == "promo_codes" else ("drink_id" if c.startswith("drink_") else "food_id"))
        for c in PACKED
    )
)

AUDIT_2NF_ORDERS_SQL = " UNION ALL ".join(
    f"SELECT {_sql_list(fd.lhs)} AS lhs, {_sql_list(fd.rhs)} AS rhs, CAST(groups AS BIGINT) AS groups, "
    f"CAST(violating AS BIGINT) AS violating_groups, "
    f"CAST(CASE WHEN violating = 0 THEN (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cafe_orders)) - groups END AS BIGINT) "
    f"AS redundant_rows, violating = 0 AS holds "
    f"FROM (SELECT {_sql_fd_stats('cafe_orders', fd.lhs, fd.rhs)})"
    for fd in FDS if set(fd.lhs) < set(KEY)
)

AUDIT_3NF_ORDERS_SQL = " UNION ALL ".join(
    f"SELECT {_sql_list(fd.lhs)} AS lhs, {_sql_list(fd.rhs)} AS rhs, CAST(groups AS BIGINT) AS groups, "
    f"CAST(violating AS BIGINT) AS violating_groups, violating = 0 AS holds, "
    f"'{'partial' if set(fd.lhs) < set(KEY) else 'transitive'}' AS kind "
    f"FROM (SELECT {_sql_fd_stats('cafe_orders', fd.lhs, fd.rhs)})"
    for fd in FDS
)
