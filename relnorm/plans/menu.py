"""Jobs over the fixed menu catalogue (``menu_catalog``): one row per product with packed lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions.cells import clean_text_columns
from relnorm.model import FD
from relnorm.operators.checks import union_all
from relnorm.operators.decompose import child_relation, elements_lost_to_null_determinant
from relnorm.session import job_dir
from relnorm.sources.sinks import write_relations
from relnorm.model import Relation
from relnorm.sources.tables import read_table

TABLE = "menu_catalog"
KEY = ("product_id",)
LISTS = ("sizes", "ingredients", "allergens")
FDS = (FD(["product_id"], ["kind", "product_name", "list_price", "sizes", "ingredients", "allergens"]),)


def normalize_menu_to_1nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu lists split into '<column>_relation' children and a trimmed base table, written.

    Output: relation, product_id, value (the element; null for the base).
    Elements lost to a null product id are written to ``lost_elements``.
    """
    df = read_table(spark, data_dir, TABLE)
    base = clean_text_columns(df.drop(*LISTS), tokens=()).distinct()
    rels = [Relation("BaseTable_1NF", base, KEY)]
    for c in LISTS:
        rels.append(Relation(f"{c}_relation", child_relation(df, c, KEY), KEY + (c,)))
    out = job_dir(spark, "menu_1nf", data_dir)
    written = write_relations(rels, out)
    union_all([elements_lost_to_null_determinant(df, c, KEY) for c in LISTS]).write.mode("overwrite").parquet(f"{out}/lost_elements")
    frames = [written["BaseTable_1NF"].df.select(F.lit("BaseTable_1NF").alias("relation"), "product_id", F.lit(None).cast("string").alias("value"))]
    for c in LISTS:
        name = f"{c}_relation"
        frames.append(written[name].df.select(F.lit(name).alias("relation"), "product_id", F.col(c).alias("value")))
    return union_all(frames)
