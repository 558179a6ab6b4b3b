"""Jobs over the shops' wide directory: who works there and what is sold, with who supplies which bean.

The directory joins ``shop_staff_menu`` and ``bean_sourcing`` on the shop, so
it repeats each shop's suppliers for every barista and product. It is kept as
its two factors and never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relnorm.model import JD, MVD, Relation, relation_name
from relnorm.operators.audit import jd_candidates
from relnorm.operators.decompose import to_4nf, to_5nf
from relnorm.operators.factors import lossless_splits, matching_factors, merge_twins
from relnorm.operators.relational import null_safe_join
from relnorm.plans.shops import beans, confirm_rejoin, staff
from relnorm.session import job_dir, stage
from relnorm.sources.sinks import relation_summary, write_relations

SHOP = ["shop_id"]
STAFF_COLUMNS = ("shop_id", "barista_id", "product_id")
SUPPLY_COLUMNS = ("shop_id", "roaster_id", "bean_id")


def find_jds_shop_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every way to split the directory of shops, baristas, roasters and beans, and whether it loses nothing.

    Baristas of exactly the same shops stand for each other, so each shop's
    suppliers are joined to one of them instead of all.
    """
    crew, supply = matching_factors(staff(spark, data_dir).select("shop_id", "barista_id"), beans(spark, data_dir).select(*SUPPLY_COLUMNS), SHOP)
    directory = stage(null_safe_join(merge_twins(stage(crew), "barista_id", SHOP), supply, SHOP))
    columns = ["shop_id", "barista_id", "roaster_id", "bean_id"]
    splits = [c for c in jd_candidates(columns) if len(c) == 2 or all(len(part) == 3 for part in c)]
    return lossless_splits(directory.select(*columns, *(c for c in directory.columns if c not in columns)), splits, "barista_id")


def column_pairs(columns: tuple[str, ...]) -> JD:
    a, b, c = columns
    return JD([(a, b), (a, c), (b, c)])


def shop_directory_to_5nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory with products split through fourth to fifth normal form.

    Staff and menu combine freely with suppliers in each shop, which gives two
    relations. The first splits again if baristas and products combine freely
    in every shop; three columns that equal the join of their pairs are
    replaced by these. Under the job's folder, ``tests`` records what held and
    ``relations`` has the written tables, which are joined back and compared.
    """
    folder = job_dir(spark, "shop_directory_5nf", data_dir)
    factors = matching_factors(staff(spark, data_dir).select(*STAFF_COLUMNS), beans(spark, data_dir).select(*SUPPLY_COLUMNS), SHOP)
    tests = [("shop_id ->> barista_id, product_id", True)]
    relations: list[Relation] = []
    split: list[tuple[DataFrame, list[str]]] = []
    for factor, columns, mvds in zip(map(stage, factors), (STAFF_COLUMNS, SUPPLY_COLUMNS), ([MVD(SHOP, ["barista_id"])], []), strict=True):
        fourth = list(to_4nf(Relation("factor", factor, columns), mvds))
        if mvds:
            tests.append(("shop_id ->> barista_id", len(fourth) > 1))
        made = []
        for r in fourth:
            parts = [r]
            if len(r.columns) == 3:
                parts = list(to_5nf(r, [column_pairs(r.columns)]))
                tests.append((f"join of the column pairs of {', '.join(r.columns)}", len(parts) > 1))
            step = "_5NF_relation" if len(parts) > 1 else "_4NF_relation"
            made += [Relation(relation_name(p.columns, step), p.df, p.columns) for p in parts]
        relations += made
        split.append((factor, [r.name for r in made]))
    written = write_relations(relations, f"{folder}/relations")
    for factor, names in split:
        confirm_rejoin(factor, [written[name] for name in names])
    spark.createDataFrame(tests, "test string, holds boolean").coalesce(1).write.mode("overwrite").parquet(f"{folder}/tests")
    return relation_summary(written.values())
