"""Cell functions for packed list cells and dirty text, all as built-in Column expressions.

A packed cell is text such as ``{Oat, Soy}``: braces around comma-separated
elements. These helpers keep the work inside whole-stage code generation.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 25 Unicode White_Space characters: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000 to U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Text a reader could take for a missing value.
NULL_TOKEN = "NULL"
NONE_TOKEN = "NONE"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Trim Unicode white space (including U+00A0) from both ends; null stays null.

    ``btrim`` with an explicit character set runs in generated code without a
    regular expression, several times faster than a pattern on wide text.
    """
    return F.btrim(col_of(c), F.lit(UNICODE_WHITESPACE))


def clean_cell(c: Column | str) -> Column:
    """Remove every brace, then trim Unicode white space from both ends."""
    return trim_unicode(F.translate(col_of(c), "{}", ""))


def is_multivalued(c: Column | str, delimiter: str = ",") -> Column:
    """True for a non-null string cell holding the delimiter (prose with commas counts)."""
    return F.coalesce(F.instr(col_of(c), delimiter) > 0, F.lit(False))


def split_cell(c: Column | str, delimiter: str = ",") -> Column:
    """Elements of a packed cell: braces removed, split, each trimmed, empty ones dropped.

    Order and repeats are kept; a null cell gives null, ``{}`` an empty array.
    """
    pieces = F.split(F.translate(col_of(c), "{}", ""), _regex_literal(delimiter), -1)
    trimmed = F.transform(pieces, trim_unicode)
    return F.filter(trimmed, lambda x: x != F.lit(""))


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def null_tokens_to_null(c: Column | str, tokens: Sequence[str] = (NULL_TOKEN,)) -> Column:
    """Map the given text tokens to SQL null."""
    c = col_of(c)
    return F.when(c.isin(*tokens), F.lit(None)).otherwise(c)


def clean_text_columns(df, tokens: Sequence[str] = (NULL_TOKEN,)):
    """Trim Unicode white space from every string column and turn null tokens into null.

    Two projections: the trim is computed once and the token test reads its
    result, instead of trimming again inside the conditional.
    """
    text = set(string_columns(df))
    trimmed = df.select(*[trim_unicode(c).alias(c) if c in text else F.col(c) for c in df.columns])
    if not tokens:
        return trimmed
    return trimmed.select(*[null_tokens_to_null(c, tokens).alias(c) if c in text else F.col(c) for c in df.columns])


def value_text(c: Column | str, data_type: T.DataType) -> Column:
    """Render one value as text; null becomes ``\\N`` and timestamps get microseconds."""
    c = col_of(c)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif isinstance(data_type, T.ArrayType):
        text = F.to_json(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("\\N"))


def row_text(df, columns: Sequence[str] | None = None) -> Column:
    """The row's values in column order joined by ``|``, nulls written as ``\\N``."""
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws("|", *[value_text(c, types[c]) for c in columns])


def string_columns(df) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
