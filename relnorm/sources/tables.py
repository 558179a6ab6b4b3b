"""Reading input tables: Parquet tables by name, and CSV files with encoding fallback."""

from __future__ import annotations

from functools import reduce
from typing import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relnorm.functions.cells import NULL_TOKEN, null_tokens_to_null, trim_unicode
from relnorm.functions.parsing import FILE_TYPES, typed_text
from relnorm.operators.column_types import chosen_types, named_cells, type_counts


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def clean_headers(df: DataFrame) -> DataFrame:
    """Trim column names (a leading byte-order mark included); reject names that collide."""
    names = [c.replace("\ufeff", "").strip() for c in df.columns]
    seen: dict[str, int] = {}
    for n in names:
        seen[n] = seen.get(n, 0) + 1
    clashes = sorted(n for n, k in seen.items() if k > 1)
    if clashes:
        raise ValueError(f"column names collide after trimming: {clashes}")
    return df.toDF(*names)


def csv_files(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files at ``path`` by encoding: ISO-8859-1 for those with a line that is not valid UTF-8."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.is_valid_utf8("value").alias("valid"))
    files: dict[str, list[str]] = {}
    for row in lines.groupBy("file").agg(F.bool_and("valid").alias("utf8")).orderBy("file").collect():
        files.setdefault("UTF-8" if row["utf8"] else "ISO-8859-1", []).append(unquote(row["file"]))
    return files


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                   null_tokens: Sequence[str] = (NULL_TOKEN,), trim_values: bool = False, infer_types: bool = True) -> DataFrame:
    """Read CSV files with a header, double-quote quoting and null tokens.

    Each file is read as UTF-8 if all its lines are valid UTF-8, else as
    ISO-8859-1. Header names are trimmed. With a schema the values are parsed
    to its types. Without one, a first pass over all cells finds each column's
    type: booleans, whole numbers, amounts such as ``$7.25``, other numbers,
    dates of three formats, or else text, which also is what a column keeps if ``infer_types`` is off.
    """
    reader = (
        spark.read.option("header", True).option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    files = csv_files(spark, path) or {"UTF-8": [path]}
    parts = [reader.option("encoding", encoding).csv(paths) for encoding, paths in files.items()]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts if schema is not None else map(clean_headers, parts))
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = trim_unicode(c) if trim_values else c
            c = null_tokens_to_null(c, null_tokens)
        cols.append(c.alias(f.name))
    df = df.select(*cols)
    if schema is not None or not infer_types:
        return df
    types = chosen_types(type_counts(named_cells(df, df.columns), FILE_TYPES))
    return df.select(*(F.col(f"`{c}`") if types.get(c, "string") == "string" else typed_text(F.col(f"`{c}`"), types[c]).alias(c) for c in df.columns))


def stream_path(path: str) -> str:
    """``path`` as a pattern for itself: streams read a single file only by a pattern, and a folder also."""
    return f"{path[:-1]}[{path[-1]}]"
