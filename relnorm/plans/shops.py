"""Jobs over the shop tables: staff and menu per shop, and bean sourcing.

``shop_staff_menu`` stores every barista-product pair per shop, the classic
case of a multivalued dependency shop_id ->> barista_id. ``bean_sourcing``
records which roaster supplies which bean to which shop and is declared to
meet a three-way join dependency on its column pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.model import JD, MVD, Relation
from relnorm.operators.audit import audit_4nf, audit_5nf, find_join_dependencies, highest_normal_form
from relnorm.operators.checks import mvd_groups, union_all
from relnorm.operators.decompose import to_4nf, to_5nf
from relnorm.operators.relational import (
    compare_sets,
    lossless_counts,
    null_safe_join,
    pairwise_join_rows,
    project_distinct,
    rejoined,
    triangle_join,
)
from relnorm.session import job_dir
from relnorm.sources.sinks import relation_summary, write_relations
from relnorm.sources.tables import read_table

STAFF = "shop_staff_menu"
STAFF_KEY = ("shop_id", "barista_id", "product_id")
STAFF_MVD = MVD(["shop_id"], ["barista_id"])
BEANS = "bean_sourcing"
BEANS_KEY = ("roaster_id", "bean_id", "shop_id")
BEANS_JD = JD([("roaster_id", "bean_id"), ("bean_id", "shop_id"), ("roaster_id", "shop_id")])


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAFF)


def beans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BEANS)


# ---------------------------------------------------------------- shop staff and menu

def check_mvd_shop_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: distinct rows, baristas, products, and whether they combine freely."""
    g = mvd_groups(staff(spark, data_dir), ["shop_id"], ["barista_id"], ["product_id"])
    return g.select("shop_id", F.col("rows").cast("bigint").alias("rows"), F.col("left").cast("bigint").alias("baristas"),
                    F.col("right").cast("bigint").alias("products"), "holds")


CHECK_MVD_SHOP_STAFF_SQL = """
SELECT shop_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT {'b': barista_id}) AS BIGINT) AS baristas,
       CAST(COUNT(DISTINCT {'p': product_id}) AS BIGINT) AS products,
       COUNT(*) = COUNT(DISTINCT {'b': barista_id}) * COUNT(DISTINCT {'p': product_id}) AS holds
FROM (SELECT DISTINCT shop_id, barista_id, product_id FROM shop_staff_menu) t GROUP BY shop_id
"""


def audit_4nf_shop_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does shop_id ->> barista_id hold on a left side that is not a superkey?"""
    a = audit_4nf(staff(spark, data_dir), STAFF_MVD)
    return a.select("lhs", "rhs", F.col("groups").alias("shops"), F.col("violating_groups").alias("violating_shops"),
                    "holds", "superkey", "fails_4nf")


def check_lossless_shop_staff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: rows of the shop-barista and shop-product rejoin against the original.

    The rejoin of a shop has baristas times products rows, so it is counted
    per shop without emitting every pair.
    """
    g = mvd_groups(staff(spark, data_dir), ["shop_id"], ["barista_id"], ["product_id"])
    rejoined = (F.col("left") * F.col("right")).cast("bigint")
    return g.select(
        "shop_id", F.col("rows").cast("bigint").alias("original_rows"), rejoined.alias("rejoined_rows"),
        (rejoined - F.col("rows")).cast("bigint").alias("spurious"), (rejoined == F.col("rows")).alias("lossless"),
    )


def find_jds_shop_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way and three-way column-pair splits of shop staff and menu that rejoin exactly."""
    return find_join_dependencies(staff(spark, data_dir))


def highest_form_shop_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest normal form of shop staff and menu under its key, no FDs and its MVD."""
    return highest_normal_form(staff(spark, data_dir), STAFF_KEY, (), [STAFF_MVD], (), search_jds=True)


def shop_staff_to_4nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split on shop_id ->> barista_id when it holds in every shop, else keep the table whole."""
    df = staff(spark, data_dir)
    d = to_4nf(Relation(STAFF, df.distinct(), STAFF_KEY), [STAFF_MVD])
    return relation_summary(d)


# ---------------------------------------------------------------- bean sourcing

def join_bean_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The natural join of the roaster-bean, bean-shop and roaster-shop projections."""
    return triangle_join(beans(spark, data_dir), "roaster_id", "bean_id", "shop_id")


JOIN_BEAN_PROJECTIONS_SQL = """
SELECT DISTINCT rb.roaster_id, rb.bean_id, bs.shop_id
FROM (SELECT DISTINCT roaster_id, bean_id FROM bean_sourcing) rb
JOIN (SELECT DISTINCT bean_id, shop_id FROM bean_sourcing) bs ON rb.bean_id = bs.bean_id
JOIN (SELECT DISTINCT roaster_id, shop_id FROM bean_sourcing) rs ON rs.roaster_id = rb.roaster_id AND rs.shop_id = bs.shop_id
"""


def check_lossless_bean_sourcing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the three-way join of the column-pair projections equal the table?"""
    df = beans(spark, data_dir)
    c = lossless_counts(df.distinct(), join_bean_projections(spark, data_dir))
    return c.withColumn("lossless", F.col("spurious") == 0)


def compare_two_way_bean_rejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in exactly one of the table and the roaster-bean / bean-shop rejoin."""
    df = beans(spark, data_dir).select(*BEANS_KEY)
    rejoined = null_safe_join(project_distinct(df, ["roaster_id", "bean_id"]), project_distinct(df, ["bean_id", "shop_id"]), ["bean_id"])
    return compare_sets(df.distinct(), rejoined)


def find_jds_bean_sourcing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way and three-way column-pair splits of bean sourcing that rejoin exactly."""
    return find_join_dependencies(beans(spark, data_dir))


def audit_5nf_bean_sourcing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bean sourcing under its declared JD: does it hold without being implied by the key?"""
    return audit_5nf(beans(spark, data_dir), BEANS_JD, BEANS_KEY)


def estimate_rejoin_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row counts of each pairwise join of the projections, before running any."""
    df = beans(spark, data_dir)
    proj = {
        "roaster_bean": project_distinct(df, ["roaster_id", "bean_id"]),
        "bean_shop": project_distinct(df, ["bean_id", "shop_id"]),
        "roaster_shop": project_distinct(df, ["roaster_id", "shop_id"]),
    }
    pairs = [("roaster_bean", "bean_shop", "bean_id"), ("roaster_bean", "roaster_shop", "roaster_id"),
             ("bean_shop", "roaster_shop", "shop_id")]
    return union_all([
        pairwise_join_rows(proj[a], proj[b], [on]).select(F.lit(a).alias("left"), F.lit(b).alias("right"), F.lit(on).alias("on"), "join_rows")
        for a, b, on in pairs
    ])


ESTIMATE_REJOIN_SIZE_SQL = """
WITH rb AS (SELECT DISTINCT roaster_id, bean_id FROM bean_sourcing),
     bs AS (SELECT DISTINCT bean_id, shop_id FROM bean_sourcing),
     rs AS (SELECT DISTINCT roaster_id, shop_id FROM bean_sourcing)
SELECT 'roaster_bean' AS "left", 'bean_shop' AS "right", 'bean_id' AS "on",
       CAST((SELECT COUNT(*) FROM rb JOIN bs USING (bean_id)) AS DECIMAL(38,0)) AS join_rows
UNION ALL
SELECT 'roaster_bean', 'roaster_shop', 'roaster_id', CAST((SELECT COUNT(*) FROM rb JOIN rs USING (roaster_id)) AS DECIMAL(38,0))
UNION ALL
SELECT 'bean_shop', 'roaster_shop', 'shop_id', CAST((SELECT COUNT(*) FROM bs JOIN rs USING (shop_id)) AS DECIMAL(38,0))
"""


def confirm_rejoin(table: DataFrame, written: Sequence[Relation]) -> None:
    """Raise unless the written relations join back to exactly the table's distinct rows."""
    c = lossless_counts(table, rejoined(written, table.columns)).first()
    if c["missing"] or c["spurious"]:
        raise RuntimeError(f"written relations do not rejoin: {c['missing']} rows missing, {c['spurious']} spurious")


def bean_sourcing_to_5nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace bean sourcing by its three pair projections when the JD holds; write them."""
    df = beans(spark, data_dir).distinct()
    d = to_5nf(Relation(BEANS, df, BEANS_KEY), [BEANS_JD])
    written = list(write_relations(d, job_dir(spark, "bean_sourcing_5nf", data_dir)).values())
    confirm_rejoin(df, written)
    return relation_summary(written)


# ---------------------------------------------------------------- DuckDB SQL stating the same results, for tests

AUDIT_4NF_SHOP_STAFF_SQL = """
WITH g AS (SELECT shop_id, COUNT(*) = COUNT(DISTINCT {'b': barista_id}) * COUNT(DISTINCT {'p': product_id}) AS ok
           FROM (SELECT DISTINCT * FROM shop_staff_menu) GROUP BY shop_id)
SELECT ['shop_id']::VARCHAR[] AS lhs, ['barista_id']::VARCHAR[] AS rhs, CAST(COUNT(*) AS BIGINT) AS shops,
       CAST(COUNT(*) FILTER (WHERE NOT ok) AS BIGINT) AS violating_shops, COUNT(*) FILTER (WHERE NOT ok) = 0 AS holds,
       false AS superkey, COUNT(*) FILTER (WHERE NOT ok) = 0 AS fails_4nf
FROM g
"""

CHECK_LOSSLESS_SHOP_STAFF_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT shop_id, barista_id, product_id FROM shop_staff_menu),
     o AS (SELECT shop_id, COUNT(*) AS n FROM d GROUP BY shop_id),
     r AS (SELECT b.shop_id, COUNT(*) AS n
           FROM (SELECT DISTINCT shop_id, barista_id FROM d) b
           JOIN (SELECT DISTINCT shop_id, product_id FROM d) p ON b.shop_id = p.shop_id GROUP BY b.shop_id)
SELECT o.shop_id, CAST(o.n AS BIGINT) AS original_rows, CAST(r.n AS BIGINT) AS rejoined_rows,
       CAST(r.n - o.n AS BIGINT) AS spurious, r.n = o.n AS lossless
FROM o JOIN r ON o.shop_id = r.shop_id
"""

COMPARE_TWO_WAY_BEAN_REJOIN_SQL = """
WITH d AS (SELECT DISTINCT roaster_id, bean_id, shop_id FROM bean_sourcing),
     j AS (SELECT DISTINCT rb.roaster_id, rb.bean_id, bs.shop_id
           FROM (SELECT DISTINCT roaster_id, bean_id FROM d) rb JOIN (SELECT DISTINCT bean_id, shop_id FROM d) bs
           ON rb.bean_id = bs.bean_id)
SELECT *, 'missing' AS side FROM (SELECT * FROM d EXCEPT SELECT * FROM j)
UNION ALL SELECT *, 'spurious' FROM (SELECT * FROM j EXCEPT SELECT * FROM d)
"""

CHECK_LOSSLESS_BEAN_SOURCING_SQL = f"""
WITH d AS (SELECT DISTINCT roaster_id, bean_id, shop_id FROM bean_sourcing), j AS ({JOIN_BEAN_PROJECTIONS_SQL})
SELECT (SELECT COUNT(*) FROM d)::BIGINT AS original_rows, (SELECT COUNT(*) FROM j)::BIGINT AS rejoined_rows,
       (SELECT COUNT(*) FROM (SELECT * FROM d EXCEPT SELECT * FROM j))::BIGINT AS missing,
       (SELECT COUNT(*) FROM (SELECT * FROM j EXCEPT SELECT * FROM d))::BIGINT AS spurious,
       (SELECT COUNT(*) FROM (SELECT * FROM j EXCEPT SELECT * FROM d)) = 0 AS lossless
"""

FIND_JDS_BEAN_SOURCING_SQL = f"""
WITH d AS (SELECT DISTINCT roaster_id, bean_id, shop_id FROM bean_sourcing),
     two AS (
       SELECT ['roaster_id+bean_id', 'roaster_id+shop_id'] AS components,
              (SELECT COUNT(*) FROM (SELECT DISTINCT roaster_id, bean_id FROM d) a
               JOIN (SELECT DISTINCT roaster_id, shop_id FROM d) b USING (roaster_id)) AS n
       UNION ALL
       SELECT ['bean_id+shop_id', 'roaster_id+bean_id'],
              (SELECT COUNT(*) FROM (SELECT DISTINCT roaster_id, bean_id FROM d) a
               JOIN (SELECT DISTINCT bean_id, shop_id FROM d) b USING (bean_id))
       UNION ALL
       SELECT ['bean_id+shop_id', 'roaster_id+shop_id'],
              (SELECT COUNT(*) FROM (SELECT DISTINCT roaster_id, shop_id FROM d) a
               JOIN (SELECT DISTINCT bean_id, shop_id FROM d) b USING (shop_id))
       UNION ALL
       SELECT ['bean_id+shop_id', 'roaster_id+bean_id', 'roaster_id+shop_id'],
              (SELECT COUNT(*) FROM ({JOIN_BEAN_PROJECTIONS_SQL})))
SELECT components::VARCHAR[] AS components, CAST(n AS BIGINT) AS rejoined_rows, n = (SELECT COUNT(*) FROM d) AS holds FROM two
"""

AUDIT_5NF_BEAN_SOURCING_SQL = f"""
SELECT ['bean_id+shop_id', 'roaster_id+bean_id', 'roaster_id+shop_id']::VARCHAR[] AS components,
       lossless AS holds, false AS implied_by_key, lossless AS fails_5nf
FROM ({CHECK_LOSSLESS_BEAN_SOURCING_SQL})
"""
