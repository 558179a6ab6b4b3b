"""Jobs over the college's flat enrolment export (``enrolments``).

One row per student and course taken. Declared key (student_id, course),
with partial (student, course), transitive (professor) and mixed
(course with professor) determinants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions.cells import clean_text_columns
from relnorm.model import FD, NormalForm, implied_declarations
from relnorm.operators.audit import audit_2nf, audit_3nf
from relnorm.operators.checks import check_fd, check_key
from relnorm.operators.decompose import to_2nf, to_bcnf
from relnorm.operators.suggest import suggest_dependencies
from relnorm.plans.pipeline import normalize, normalize_and_write, prepare_rows, rejoin_summary
from relnorm.session import job_dir, stage
from relnorm.sources.definitions import schema_script, write_script
from relnorm.sources.sinks import relation_rows_text, relation_summary, roundtrip
from relnorm.sources.tables import read_table

TABLE = "enrolments"
KEY = ("student_id", "course")
FDS = (
    FD(["student_id"], ["first_name", "last_name"]),
    FD(["course"], ["course_start", "course_end"]),
    FD(["professor"], ["professor_email"]),
    FD(["course", "professor"], ["class_room"]),
    FD(["student_id", "course"], ["professor"]),
)


def enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def kept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_rows(enrolments(spark, data_dir), null_tokens=())


def _normalized(spark: SparkSession, data_dir: str, target: NormalForm = NormalForm.THIRD):
    return normalize(kept_rows(spark, data_dir), KEY, FDS, lists=[], target=target)


def audit_2nf_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """FDs on a proper part of (student_id, course); each that holds breaks 2NF."""
    return audit_2nf(enrolments(spark, data_dir), KEY, FDS).drop("redundant_rows")


def audit_3nf_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """FDs with a non-superkey left side, including the mixed (course, professor)."""
    return audit_3nf(enrolments(spark, data_dir), KEY, FDS)


def check_fd_course_professor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses taught by several professors: the false dependency course -> professor."""
    return check_fd(enrolments(spark, data_dir), ["course"], ["professor"]).select(
        "course", F.col("variants").alias("professors"), "lines")


CHECK_FD_COURSE_PROFESSOR_SQL = """
SELECT course, CAST(COUNT(*) AS BIGINT) AS professors, CAST(SUM(n) AS BIGINT) AS lines
FROM (SELECT course, professor, COUNT(*) AS n FROM enrolments GROUP BY ALL) t
GROUP BY course HAVING COUNT(*) > 1
"""


def check_fd_professor_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Professors with more than one stored e-mail value (case counts)."""
    return check_fd(enrolments(spark, data_dir), ["professor"], ["professor_email"])


CHECK_FD_PROFESSOR_EMAIL_SQL = """
SELECT professor, CAST(COUNT(*) AS BIGINT) AS variants, CAST(SUM(n) AS BIGINT) AS lines
FROM (SELECT professor, professor_email, COUNT(*) AS n FROM enrolments GROUP BY ALL) t
GROUP BY professor HAVING COUNT(*) > 1
"""


def check_key_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """(student_id, course) values held by several distinct rows, or with a null course."""
    return check_key(enrolments(spark, data_dir), KEY).select(*KEY, "distinct_rows", "lines", "null_key")


CHECK_KEY_ENROLMENTS_SQL = """
SELECT student_id, course, CAST(COUNT(*) AS BIGINT) AS distinct_rows, CAST(SUM(n) AS BIGINT) AS lines,
       (student_id IS NULL OR course IS NULL) AS null_key
FROM (SELECT *, COUNT(*) AS n FROM enrolments GROUP BY ALL) t
GROUP BY student_id, course HAVING COUNT(*) > 1 OR student_id IS NULL OR course IS NULL
"""


def enrolments_to_2nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows split into student, course and main relations."""
    n = _normalized(spark, data_dir, NormalForm.FIRST)
    return relation_summary(to_2nf(n.kept.drop(*n.lists), KEY, n.fds))


def enrolments_to_3nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows synthesized into 3NF; every relation's rows as text."""
    n = _normalized(spark, data_dir)
    return relation_rows_text(n.relations)


def check_lossless_enrolments_3nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and spurious rows when the enrolment 3NF relations are joined back to the kept rows."""
    from relnorm.plans.pipeline import lossless_report

    n = _normalized(spark, data_dir)
    return lossless_report(n.kept.drop(*n.lists), n.relations)


def enrolments_to_bcnf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3NF relations split until every projected determinant is a key."""
    n = _normalized(spark, data_dir)
    d = to_bcnf(n.relations, n.fds, list(n.kept.columns))
    lost = F.array(*[F.lit(fd.label()) for fd in d.lost_fds]).cast("array<string>")
    return relation_summary(d, {"lost_fds": lost})


def normalize_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments brought to BCNF with a quarantine; every relation written as a table."""
    _, summary = normalize_and_write(kept_rows(spark, data_dir), KEY, FDS, job_dir(spark, "enrolments_bcnf", data_dir),
                                     lists=[], target=NormalForm.BCNF)
    return summary


def enrolment_schema_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Definitions of the 3NF relations with primary and foreign keys; also written as a text file a database can run."""
    script = stage(schema_script(_normalized(spark, data_dir).relations))
    write_script(script, f"{job_dir(spark, 'enrolment_schema', data_dir)}/script")
    return script


def suggest_dependencies_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependencies on one or two columns that the enrolments obey but for one row in twenty."""
    return suggest_dependencies(kept_rows(spark, data_dir))


REPORT_FDS = (
    FD(["student_id"], ["first_name", "last_name"]),
    FD(["course"], ["title", "dept", "credits"]),
    FD(["professor"], ["professor_email"]),
    FD(["course", "professor"], ["class_room", "title"]),
    FD(["student_id", "course"], ["professor", "class_room", "professor_email", "last_name"]),
)


def registrar_report_to_3nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registrar's report, enrolments with catalogue data, in 3NF: one row per relation, with rows lost and added by a rejoin.

    Its declarations repeat and imply each other. Those that others imply give
    no relation and no column; ``implied`` under the job's folder lists them
    with what they follow from. The relations and the quarantine are written too.
    """
    folder = job_dir(spark, "registrar_report_3nf", data_dir)
    catalogue = read_table(spark, data_dir, "course_catalog").select(F.col("course").alias("code"), "title", "dept", "credits")
    rows = clean_text_columns(enrolments(spark, data_dir).drop("course_start", "course_end"), tokens=())
    report = rows.join(catalogue, F.col("course") == F.col("code"), "left").drop("code").distinct()
    n, _ = normalize_and_write(report, KEY, REPORT_FDS, folder, lists=[], verify=False)
    implied = [(fd.label(), column, [d.label() for d in by]) for fd, column, by in implied_declarations(REPORT_FDS)]
    spark.createDataFrame(implied, "declared string, implied_column string, follows_from array<string>").coalesce(1).write.mode("overwrite").parquet(f"{folder}/implied")
    return rejoin_summary(n.kept, n.relations)


def roundtrip_written_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 3NF enrolment relations, read them back and compare them as sets."""
    n = _normalized(spark, data_dir)
    return roundtrip(n.relations, job_dir(spark, "enrolments_roundtrip", data_dir))


# ---------------------------------------------------------------- DuckDB SQL stating the same results, for tests

def _fd_audit_sql(lhs, rhs) -> str:
    l, lr = ", ".join(lhs), ", ".join(list(lhs) + list(rhs))
    arr = lambda names: "[" + ", ".join(f"'{n}'" for n in names) + "]::VARCHAR[]"
    return (f"SELECT {arr(lhs)} AS lhs, {arr(rhs)} AS rhs, "
            f"(SELECT COUNT(*) FROM (SELECT {l} FROM enrolments GROUP BY ALL))::BIGINT AS groups, "
            f"(SELECT COUNT(*) FROM (SELECT {l} FROM (SELECT DISTINCT {lr} FROM enrolments) GROUP BY ALL HAVING COUNT(*) > 1))::BIGINT"
            f" AS violating_groups")


AUDIT_2NF_ENROLMENTS_SQL = " UNION ALL ".join(
    f"SELECT *, violating_groups = 0 AS holds, violating_groups = 0 AS partial FROM ({_fd_audit_sql(fd.lhs, fd.rhs)})"
    for fd in FDS if set(fd.lhs) < set(KEY)
)

AUDIT_3NF_ENROLMENTS_SQL = " UNION ALL ".join(
    f"SELECT *, violating_groups = 0 AS holds, '{kind}' AS kind FROM ({_fd_audit_sql(lhs, rhs)})"
    for lhs, rhs, kind in [
        (("student_id",), ("first_name", "last_name"), "partial"),
        (("course",), ("course_start", "course_end"), "partial"),
        (("professor",), ("professor_email",), "transitive"),
        (("course", "professor"), ("class_room",), "transitive"),
    ]
)
