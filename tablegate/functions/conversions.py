"""Text-to-type conversions that never throw.

Raw CSV fields are text.  Each conversion returns NULL for text that does not
hold a value of the target type, so one bad field never fails a job (Spark's
ANSI ``cast`` would).  Every conversion first checks the text's shape with a
regular expression and only then calls a ``try_`` function, which keeps the
accepted syntax explicit instead of inheriting a parser's extras (Java's
``parseDouble`` also reads ``0x1p3`` or ``1d``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The number patterns end in \z: unlike $, it doesn't match before a final line break.
# An optionally signed whole number, optionally followed by '.' and digits that are dropped.
INT_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# Decimal or exponent notation.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Spellings of NaN and of the infinities, any case.
NAN_TEXT = r"(?i)^[+-]?nan\z"
POS_INF_TEXT = r"(?i)^\+?inf(inity)?\z"
NEG_INF_TEXT = r"(?i)^-inf(inity)?\z"
# A whole number for 64-bit inference (no fraction part).
BIGINT_TEXT = r"^[+-]?[0-9]+\z"


def trim_blanks(c: Column) -> Column:
    """Remove surrounding spaces."""
    return F.trim(c)


def empty_to_null(c: Column) -> Column:
    """Empty text becomes NULL; a blank is not empty."""
    return F.when(c != F.lit(""), c)


def to_int(c: Column) -> Column:
    """32-bit integer from text such as ' 7', '+7' or '7.9' (giving 7); NULL when out of range."""
    t = trim_blanks(c)
    number = t.try_cast("int")
    # most texts are plain numbers, written as Spark writes them: these need no regular expression
    return (F.when(number.cast("string") == t, number)
            .when(t.rlike(INT_TEXT), F.regexp_extract(t, INT_TEXT, 1).try_cast("int")))


def to_bigint(c: Column) -> Column:
    """64-bit integer from trimmed whole-number text; NULL when out of range."""
    t = trim_blanks(c)
    return F.when(t.rlike(BIGINT_TEXT), t.try_cast("bigint"))


def to_double(c: Column) -> Column:
    """Double from trimmed decimal or exponent text, or a NaN / Infinity spelling."""
    t = trim_blanks(c)
    return (F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
            .when(t.rlike(NAN_TEXT), F.lit(float("nan")))
            .when(t.rlike(POS_INF_TEXT), F.lit(float("inf")))
            .when(t.rlike(NEG_INF_TEXT), F.lit(float("-inf"))))


def is_double_text(c: Column) -> Column:
    t = trim_blanks(c)
    return t.rlike(DECIMAL_TEXT) | t.rlike(NAN_TEXT) | t.rlike(POS_INF_TEXT) | t.rlike(NEG_INF_TEXT)


_DATE_TOKENS = [("yyyy", "[0-9]{4}"), ("MM", "[0-9]{2}"), ("dd", "[0-9]{2}"),
                ("M", "[0-9]{1,2}"), ("d", "[0-9]{1,2}")]


def date_shape(fmt: str) -> str:
    """Regular expression for the exact text shape of a date pattern such as 'M/d/yyyy'."""
    out, i = [], 0
    while i < len(fmt):
        for token, rx in _DATE_TOKENS:
            if fmt.startswith(token, i):
                out.append(rx)
                i += len(token)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return "^" + "".join(out) + "$"


# Year, month and day in any order, with the same separator between them.
_THREE_PARTS = re.compile(r"(yyyy|MM?|dd?)([-/.])(yyyy|MM?|dd?)\2(yyyy|MM?|dd?)")


def to_date(c: Column, fmt: str) -> Column:
    """Date from text of exactly the shape ``fmt``; impossible dates (2/30/2020) give NULL."""
    m = _THREE_PARTS.fullmatch(fmt)
    if not m or {m[1][0], m[3][0], m[4][0]} != set("yMd"):
        return F.when(c.rlike(date_shape(fmt)), F.try_to_date(c, fmt))
    # A cast of year-month-day text takes a fraction of the time that a date pattern takes.
    sep = m[2]
    parts = {m[1][0]: F.substring_index(c, sep, 1), m[4][0]: F.substring_index(c, sep, -1),
             m[3][0]: F.substring_index(F.substring_index(c, sep, 2), sep, -1)}
    return F.when(c.rlike(date_shape(fmt)[:-1] + r"\z"), F.concat_ws("-", *[parts[k] for k in "yMd"]).try_cast("date"))


def convert(c: Column, data_type: str, date_format: str | None = None) -> Column:
    """Conform one raw text column to its declared type."""
    c = empty_to_null(c)
    if data_type == "string":
        return c
    if data_type == "int":
        return to_int(c)
    if data_type == "bigint":
        return to_bigint(c)
    if data_type == "double":
        return to_double(c)
    if data_type == "date":
        return to_date(c, date_format or "yyyy-MM-dd")
    raise ValueError(f"unknown data type {data_type}")


SPARK_TYPES = {"int": "int", "bigint": "bigint", "double": "double", "date": "date", "string": "string"}
