"""Jobs over the shop and college tables compared with the SQL that states their result."""

from __future__ import annotations

import decimal
from pathlib import Path

import duckdb
import pytest

from relnorm.plans import cafe, college, declared, shops

CASES = [
    (cafe.check_fd_customer_name, cafe.CHECK_FD_CUSTOMER_NAME_SQL),
    (cafe.check_fd_order_header, cafe.CHECK_FD_ORDER_HEADER_SQL),
    (cafe.check_mvd_order_drinks, cafe.CHECK_MVD_ORDER_DRINKS_SQL),
    (cafe.check_key_orders, cafe.CHECK_KEY_ORDERS_SQL),
    (cafe.validate_new_order_batch, cafe.VALIDATE_NEW_ORDER_BATCH_SQL),
    (college.check_fd_course_professor, college.CHECK_FD_COURSE_PROFESSOR_SQL),
    (college.check_fd_professor_email, college.CHECK_FD_PROFESSOR_EMAIL_SQL),
    (college.check_key_enrolments, college.CHECK_KEY_ENROLMENTS_SQL),
    (shops.check_mvd_shop_staff, shops.CHECK_MVD_SHOP_STAFF_SQL),
    (shops.join_bean_projections, shops.JOIN_BEAN_PROJECTIONS_SQL),
    (shops.estimate_rejoin_size, shops.ESTIMATE_REJOIN_SIZE_SQL),
    (declared.check_references, declared.CHECK_REFERENCES_SQL),
    (declared.count_repeated_rows, declared.COUNT_REPEATED_ROWS_SQL),
    (declared.check_1nf_documents, declared.CHECK_1NF_DOCUMENTS_SQL),
    (cafe.check_1nf_orders, cafe.CHECK_1NF_ORDERS_SQL),
    (cafe.orders_to_1nf, cafe.ORDERS_TO_1NF_SQL),
    (cafe.audit_2nf_orders, cafe.AUDIT_2NF_ORDERS_SQL),
    (cafe.audit_3nf_orders, cafe.AUDIT_3NF_ORDERS_SQL),
    (cafe.profile_null_tokens_orders, cafe.PROFILE_NULL_TOKENS_SQL),
    (cafe.profile_column_uniqueness, cafe.PROFILE_COLUMN_UNIQUENESS_SQL),
    (cafe.project_customer_names, cafe.PROJECT_CUSTOMER_NAMES_SQL),
    (cafe.project_order_remainder, cafe.PROJECT_ORDER_REMAINDER_SQL),
    (cafe.explode_order_promos, cafe.EXPLODE_ORDER_PROMOS_SQL),
    (cafe.clean_packed_cells, cafe.CLEAN_PACKED_CELLS_SQL),
    (cafe.split_packed_cells, cafe.SPLIT_PACKED_CELLS_SQL),
    (cafe.check_orders_against_menu, cafe.CHECK_ORDERS_AGAINST_MENU_SQL),
    (cafe.redundancy_profile_orders, cafe.REDUNDANCY_PROFILE_ORDERS_SQL),
    (cafe.audit_4nf_orders, cafe.AUDIT_4NF_ORDERS_SQL),
    (college.audit_2nf_enrolments, college.AUDIT_2NF_ENROLMENTS_SQL),
    (college.audit_3nf_enrolments, college.AUDIT_3NF_ENROLMENTS_SQL),
    (shops.audit_4nf_shop_staff, shops.AUDIT_4NF_SHOP_STAFF_SQL),
    (shops.check_lossless_shop_staff_split, shops.CHECK_LOSSLESS_SHOP_STAFF_SPLIT_SQL),
    (shops.compare_two_way_bean_rejoin, shops.COMPARE_TWO_WAY_BEAN_REJOIN_SQL),
    (shops.check_lossless_bean_sourcing, shops.CHECK_LOSSLESS_BEAN_SOURCING_SQL),
    (shops.find_jds_bean_sourcing, shops.FIND_JDS_BEAN_SOURCING_SQL),
    (shops.audit_5nf_bean_sourcing, shops.AUDIT_5NF_BEAN_SOURCING_SQL),
]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for p in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, path).collect()), key=repr)
    assert got == duck(path, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrolment_split_rejoins_exactly(spark, data_root, folder):
    r = college.check_lossless_enrolments_3nf(spark, f"{data_root}/{folder}").first()
    assert (r["relations"], r["missing"], r["spurious"]) == (5, 0, 0)
    assert r["original_rows"] == r["rejoined_rows"] > 0


def test_order_key_table_jd_search_matches_brute_force(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = {tuple(r) for r in cafe.orders(spark, path).select(*cafe.KEY).collect()}
    got = {tuple(r["components"]): (r["rejoined_rows"], r["holds"]) for r in cafe.find_jds_order_keys(spark, path).collect()}
    pairs = {
        "order_id+drink_id": {(o, d) for o, d, f in rows},
        "drink_id+food_id": {(d, f) for o, d, f in rows},
        "order_id+food_id": {(o, f) for o, d, f in rows},
    }
    od, df_, of = pairs["order_id+drink_id"], pairs["drink_id+food_id"], pairs["order_id+food_id"]
    three = {(o, d, f) for o, d in od for d2, f in df_ if d2 == d and (o, f) in of}
    assert got[("drink_id+food_id", "order_id+drink_id", "order_id+food_id")] == (len(three), len(three) == len(rows))
    by_order = {(o, d, f) for o, d in od for o2, f in of if o2 == o}
    assert got[("order_id+drink_id", "order_id+food_id")] == (len(by_order), len(by_order) == len(rows))
