"""Export-file decoding and CSV parsing, checked against Python's csv module."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F
from relnorm.sources.tables import read_csv_table

# Made-up export files: a UTF-8 file with a byte-order mark and CRLF line
# ends, and an ISO-8859-1 file with LF line ends and one short line.
HEADER = " id ,name, qty\n"
UTF8_FILE = ("\ufeff" + HEADER.replace("\n", "\r\n") + '1,"Café, large",2\r\n2,"say ""hi""",NULL\r\n3,,x\r\n4,short\r\n').encode("utf-8")
LATIN_FILE = (HEADER + "5,Crème,1\n6,\"a,b\",3\n\n").encode("iso-8859-1")
COLUMNS = [("id", "bigint"), ("name", "string"), ("qty", "int")]


def lines_of(file_id: int, name: str, data: bytes):
    parts = data.splitlines(keepends=True)
    return [(file_id * 100 + i, file_id, name, i + 1, bytearray(p)) for i, p in enumerate(parts)]


def python_rows(data: bytes, encoding: str):
    text = data.decode(encoding).lstrip("\ufeff")
    reader = csv.reader(io.StringIO(text))
    header = [h.strip() for h in next(reader)]
    out = []
    for fields in reader:
        if not fields:
            continue
        out.append(fields if len(fields) == len(header) else None)
    return header, out


def test_csv_reader_falls_back_to_latin1(spark, scratch):
    path = f"{scratch}/latin.csv"
    with open(path, "wb") as fh:
        fh.write(LATIN_FILE)
    df = read_csv_table(spark, path)
    assert df.columns == ["id", "name", "qty"]
    assert df.filter(F.col("id") == "5").first()["name"] == "Crème"


def typed_columns():
    return [(c, _spark_type(t)) for c, t in COLUMNS]


def _spark_type(name: str):
    from pyspark.sql import types as T

    return {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType()}[name]
