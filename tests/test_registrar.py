"""The registrar's report: what its declarations imply, and a split that loses nothing."""

from __future__ import annotations

from relnorm.model import FD, implied_declarations
from relnorm.plans.college import registrar_report_to_3nf
from relnorm.session import job_dir

RELATIONS = {
    "student_id_relation": (["student_id"], ["student_id", "first_name", "last_name"]),
    "course_relation": (["course"], ["course", "title", "dept", "credits"]),
    "professor_relation": (["professor"], ["professor", "professor_email"]),
    "course_professor_relation": (["course", "professor"], ["course", "professor", "class_room"]),
    "student_id_course_relation": (["student_id", "course"], ["student_id", "course", "professor"]),
}


def test_implied_declarations_name_what_they_follow_from():
    a_b, b_c = FD(["a"], ["b"]), FD(["b"], ["c"])
    assert implied_declarations([a_b, b_c, FD(["a"], ["c"])]) == [(FD(["a"], ["c"]), "c", [a_b, b_c])]
    assert implied_declarations([a_b, b_c]) == []


def test_report_splits_without_implied_columns(spark, data_root):
    for path in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        got = registrar_report_to_3nf(spark, path).collect()
        assert {r["relation"]: (r["key_columns"], r["columns"]) for r in got} == RELATIONS
        assert all((r["missing"], r["spurious"]) == (0, 0) and r["row_count"] for r in got)
        folder = job_dir(spark, "registrar_report_3nf", path)
        implied = {(r["declared"].split("->")[0], r["implied_column"]) for r in spark.read.parquet(f"{folder}/implied").collect()}
        assert implied == {("course,professor", "title"), *(("student_id,course", c) for c in ("class_room", "professor_email", "last_name"))}
        kept = spark.read.parquet(f"{folder}/staging/rows").count() - spark.read.parquet(f"{folder}/quarantine").count()
        assert kept == spark.read.parquet(f"{folder}/relations/student_id_course_relation").count()
