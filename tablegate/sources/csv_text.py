"""CSV parsing of file contents held in a column, with built-in Spark functions only.

Delivered files arrive as rows of (key, landed_at, body).  Records are cut
out of the body with one regular expression that treats a double-quoted
field as opaque (so quoted commas and line breaks stay inside the field),
and fields are cut out of each record the same way.  Everything runs in the
JVM; a file is one row, so files parse in parallel across tasks.

Rules: UTF-8 text, an optional byte-order mark is dropped; LF or CRLF ends a
record; blank lines are skipped; fields are comma separated and may be
double-quoted with doubled quotes inside; enclosing quotes are removed; empty
fields, quoted or not, become NULL; other text is kept exactly.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The content of a field: a quote opens a section, which may hold commas and line breaks, only
# as the first character; anywhere else it is plain text.
CONTENT = r'(?:"(?:[^"]++|"")*+"?+[^,\r\n]*+|[^",\r\n][^,\r\n]*+)?+'
# One record: fields and commas up to a line break, at least one character.
RECORD = rf'(?=[^\r\n]){CONTENT}(?:,{CONTENT})*+'
# One field, preceded by its comma (the record is given a leading comma).
FIELD = rf',({CONTENT})'
BOM = "\ufeff"


def records(body: Column) -> Column:
    """Array of record texts of a CSV body, the header first."""
    text = F.regexp_replace(body, "^" + BOM, "")
    return F.regexp_extract_all(text, F.lit(RECORD), 0)


def raw_fields(record: Column) -> Column:
    """Array of the record's field tokens as written (quotes included)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)


def header_width(body: Column) -> Column:
    """Number of fields in the header of a CSV body, 0 without one; the records are not cut out."""
    header = F.regexp_extract(F.regexp_replace(body, "^" + BOM, ""), RECORD, 0)
    return F.when(header != "", F.size(raw_fields(header))).otherwise(0)


def unquote(token: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes; empty text becomes NULL."""
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    inner = F.regexp_replace(token.substr(F.lit(2), F.length(token) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(token)
    return F.when(value != F.lit(""), value)


def fields(record: Column) -> Column:
    """Array of field values of one record."""
    return F.transform(raw_fields(record), unquote)


def parse_bodies(files: DataFrame, body: str, keep: Sequence[str]) -> DataFrame:
    """One row per file: ``keep`` columns, ``header`` (array of names), ``header_fields`` and
    ``rows`` (array of field arrays of the data records, in file order)."""
    recs = records(F.col(body))
    return files.select(*keep, recs.alias("_recs")).select(
        *keep,
        fields(F.get(F.col("_recs"), 0)).alias("header"),
        F.coalesce(F.size(raw_fields(F.get(F.col("_recs"), 0))), F.lit(0)).alias("header_fields"),
        F.transform(F.filter(F.col("_recs"), lambda r, i: i > 0), fields).alias("rows"))


def data_records(parsed: DataFrame, keep: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per data record: ``keep``, ``record_no`` (1-based), the first ``len(names)``
    fields by position (missing fields NULL, extra ones dropped) and ``field_count``."""
    exploded = parsed.select(*keep, F.posexplode("rows").alias("_pos", "_f"))
    return exploded.select(*keep, (F.col("_pos") + 1).alias("record_no"),
                           *[F.get(F.col("_f"), i).alias(n) for i, n in enumerate(names)],
                           F.size("_f").alias("field_count"))


def shape_counts(parsed: DataFrame, keep: Sequence[str], width: int) -> DataFrame:
    """Per file: header_fields, records, and records shorter or longer than ``width``."""
    sizes = F.transform(F.col("rows"), lambda r: F.size(r))
    return parsed.select(*keep, F.col("header_fields").cast("int").alias("header_fields"),
                         F.size("rows").cast("bigint").alias("records"),
                         F.size(F.filter(sizes, lambda s: s < width)).cast("bigint").alias("short_records"),
                         F.size(F.filter(sizes, lambda s: s > width)).cast("bigint").alias("long_records"))
