"""Numbers, amounts and dates in text cells, and which type a cell fits.

Cells are trimmed of Unicode white space first. An empty cell and the text
NULL are missing values, which fit every type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relnorm.functions.cells import NULL_TOKEN, trim_unicode

MONEY = r"^-?\$?[0-9]{1,16}(\.[0-9]{1,2})?\z"
MONEY_TYPE = "decimal(18,2)"

# Each date format with its pattern and the order of year, month and day in it.
DATE_FORMATS = {
    "dd-MM-yyyy": (r"^([0-9]{2})-([0-9]{2})-([0-9]{4})\z", "$3-$2-$1"),
    "M/d/yyyy": (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "$3-$1-$2"),
    "yyyy-MM-dd": (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$1-$2-$3"),
}

# The types a column can take, the first that fits being chosen.
TYPES = ("boolean", "bigint", "decimal", "date", "string")
FILE_TYPES = ("boolean", "bigint", "decimal", "double", "date", "string")


def is_missing(cell: Column) -> Column:
    """Whether a trimmed cell holds no value: null, empty or the text NULL."""
    return cell.isNull() | cell.isin("", NULL_TOKEN)


def parse_money(cell: Column) -> Column:
    """A trimmed cell such as ``-$12.40`` as a decimal; null if it is anything else."""
    return F.when(cell.rlike(MONEY), F.translate(cell, "$", "").try_cast(MONEY_TYPE))


def parse_date_as(cell: Column, name: str) -> Column:
    """A trimmed cell as a date of one format; null if it has another form or names no day from year 1 on."""
    pattern, order = DATE_FORMATS[name]
    day = F.when(cell.rlike(pattern), F.regexp_replace(cell, pattern, order).try_cast("date"))
    return F.when(F.year(day) > 0, day)


def parse_date(cell: Column) -> Column:
    """A trimmed cell as a date of any of the formats, which no cell can share."""
    return F.coalesce(*(parse_date_as(cell, name) for name in DATE_FORMATS))


def parse_as(cell: Column, kind: str) -> Column:
    """A trimmed cell as one of ``FILE_TYPES``; null where it is missing or does not fit."""
    parsed = {
        "boolean": F.when(F.lower(cell).isin("true", "false"), F.lower(cell) == "true"),
        "bigint": F.when(cell.rlike(r"^-?[0-9]{1,18}\z"), cell.try_cast("bigint")),
        "decimal": parse_money(cell),
        "double": F.when(cell.rlike(r"^-?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?\z"), cell.try_cast("double")),
        "date": parse_date(cell),
        "string": cell,
    }[kind]
    return F.when(~is_missing(cell), parsed)


def typed_text(column: Column | str, kind: str) -> Column:
    """A stored text cell as one of ``FILE_TYPES``; text itself stays as stored, but for missing values."""
    own = F.col(column) if isinstance(column, str) else column
    return F.when(~is_missing(trim_unicode(own)), own) if kind == "string" else parse_as(trim_unicode(own), kind)
