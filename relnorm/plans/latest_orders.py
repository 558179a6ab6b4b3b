"""The current order database, where corrected exports overrule earlier ones.

Nothing is set aside: an order counts with the lines of its latest export, and
each value that an order, customer, drink or food has more than one of is the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions.cells import clean_text_columns
from relnorm.model import Relation, relation_name
from relnorm.operators.checks import union_all
from relnorm.operators.decompose import child_relation
from relnorm.operators.latest import latest_rows, latest_values, overruled_values
from relnorm.operators.relational import distinct_rows
from relnorm.plans.cafe import EXPORT_TIME, FDS, KEY, PACKED, orders
from relnorm.session import job_dir, stage
from relnorm.sources.sinks import relation_rows_text, write_relations

LINE_COLUMNS = ("order_id", "drink_id", "drink_size", "drink_qty", "milk", "food_id", "food_qty")


def latest_orders_to_3nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order relations with the latest values, one row of text per relation and row.

    Under the job's folder, ``relations`` has each relation as a table and
    ``overruled`` each value that a later one replaced, with its export time.
    """
    folder = job_dir(spark, "latest_orders", data_dir)
    rows = stage(distinct_rows(clean_text_columns(latest_rows(orders(spark, data_dir), ["order_id"], EXPORT_TIME))))
    relations, overruled = [], []
    for fd in (fd for fd in FDS if len(fd.lhs) == 1):
        latest = stage(latest_values(rows, fd.lhs, fd.rhs, EXPORT_TIME))
        relations.append(Relation(relation_name(fd.lhs), latest.drop(*PACKED), fd.lhs))
        relations += [Relation(relation_name([c]), child_relation(latest, c, fd.lhs), (*fd.lhs, c)) for c in fd.rhs if c in PACKED]
        overruled.append(overruled_values(rows, fd.lhs, fd.rhs, EXPORT_TIME).withColumn("relation", F.lit(relation_name(fd.lhs))))
    relations.append(Relation(relation_name(KEY, "_main_relation"), rows.select(*LINE_COLUMNS).distinct(), KEY))
    union_all(overruled).write.mode("overwrite").parquet(f"{folder}/overruled")
    return relation_rows_text(write_relations(relations, f"{folder}/relations").values())
