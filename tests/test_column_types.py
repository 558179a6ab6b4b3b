"""Typed columns against the standard library's own parsing, and CSV files of several encodings."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from relnorm.functions.cells import UNICODE_WHITESPACE
from relnorm.functions.parsing import DATE_FORMATS, parse_date_as, parse_money
from relnorm.plans.column_types import DATE_COLUMNS, MONEY_COLUMNS, money_columns_typed, profile_order_dates, type_export_columns
from relnorm.session import job_dir
from relnorm.sources.tables import read_csv_table

PYTHON_FORMATS = {"dd-MM-yyyy": (r"\d\d-\d\d-\d{4}", "%d-%m-%Y"), "M/d/yyyy": (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"), "yyyy-MM-dd": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d")}
MISSING = (None, "", "NULL")


def trimmed(cell):
    return None if cell is None else cell.strip(UNICODE_WHITESPACE)


def date_of(cell):
    """(format, date) of a cell, by the standard library."""
    for name, (form, code) in PYTHON_FORMATS.items():
        if re.fullmatch(form, cell, re.ASCII):
            try:
                return name, datetime.strptime(cell, code).date()
            except ValueError:
                break
    return "other", None


def money_of(cell):
    return Decimal(cell.replace("$", "")) if re.fullmatch(r"-?\$?[0-9]{1,16}(\.[0-9]{1,2})?", cell) else None


def test_odd_cells(spark):
    cells = ["$7.25", "-$3", "$-3", "12.", ".5", "1.234", "9" * 16 + ".99", "9" * 17, "7,25", "٣", "$", "31-02-2024", "29-02-2024", "29-02-2023", "0000-01-01", "0001-01-01",
             "2/29/2024", "13/1/2024", "1/2/24", "2024-1-05", "2024-01-05", "05-01-2024\n", "2024-01-05x"]
    row = spark.createDataFrame([(c,) for c in cells], "c string")
    for r in row.select("c", parse_money(F.col("c")).alias("money"), *(parse_date_as(F.col("c"), f).alias(f) for f in DATE_FORMATS)).collect():
        assert r["money"] == money_of(r["c"]), r
        name, day = date_of(r["c"])
        assert {f: r[f] for f in DATE_FORMATS} == {f: day if f == name else None for f in DATE_FORMATS}, r


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_money_columns(spark, data_root, folder):
    path, want = f"{data_root}/{folder}", Counter()
    for table, (key, columns) in MONEY_COLUMNS.items():
        for row in spark.read.parquet(f"{path}/{table}.parquet").select(key, *columns).collect():
            want.update((f"{table}.{c}", row[key], row[c]) for c in columns)
    got = money_columns_typed(spark, path).collect()
    assert {(r["source"], r["id"], r["text"]): r["cells"] for r in got} == want and len(got) == len(want)
    for r in got:
        cell = trimmed(r["text"])
        amount = None if cell in MISSING else money_of(cell)
        assert (r["amount"], r["status"]) == (amount, "missing" if cell in MISSING else "unparsed" if amount is None else "parsed")
    written = job_dir(spark, "money_columns", path)
    assert dict(spark.read.parquet(f"{written}/menu_catalog").dtypes)["list_price"] == "decimal(18,2)"
    assert spark.read.parquet(f"{written}/unparsed").count() == sum(r["status"] == "unparsed" for r in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_date_formats(spark, data_root, folder):
    path, want = f"{data_root}/{folder}", defaultdict(lambda: [0, None, None])
    for table, columns in DATE_COLUMNS.items():
        for c in columns:
            for f in (*PYTHON_FORMATS, "missing", "other"):
                want[f"{table}.{c}", f]
            for row in spark.read.parquet(f"{path}/{table}.parquet").select(c).collect():
                cell = trimmed(row[0])
                name, day = ("missing", None) if cell in MISSING else date_of(cell)
                n, first, last = want[f"{table}.{c}", name]
                want[f"{table}.{c}", name] = [n + 1, day and min(first or day, day), day and max(last or day, day)]
    assert {(r[0], r[1]): list(r[2:]) for r in profile_order_dates(spark, path).collect()} == dict(want)


def test_csv_files_of_mixed_encodings_are_typed(spark, scratch):
    body = "id , name,price,day,open,ratio\n{},Crème,$7.25 ,{},TRUE,{}\n{},NULL,,NULL,false,1\n"
    files = {"a b.csv": (1, "05-01-2024", 0.125, 2), "c.csv": (3, "1/5/2024", "2e3", 4)}
    for (name, values), encoding in zip(files.items(), ("latin-1", "utf-8")):
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(body.format(*values).encode(encoding))
    df = read_csv_table(spark, scratch)
    assert dict(df.dtypes) == {"id": "bigint", "name": "string", "price": "decimal(18,2)", "day": "date", "open": "boolean", "ratio": "double"}
    assert sorted(map(tuple, df.collect())) == [
        (1, "Crème", Decimal("7.25"), date(2024, 1, 5), True, 0.125), (2, None, None, None, False, 1.0),
        (3, "Crème", Decimal("7.25"), date(2024, 1, 5), True, 2000.0), (4, None, None, None, False, 1.0)]
    assert set(dict(read_csv_table(spark, scratch, infer_types=False).dtypes).values()) == {"string"}
