"""CSV parsing of file contents, against Python's csv module."""

import csv
import io

import duckdb
import pytest

from conftest import tables
from tablegate.sources.csv_text import data_records, parse_bodies, shape_counts

# Made-up file bodies covering quoting, line ends and record widths.
BODIES = {
    "plain.csv": "a,b,c\n1,2,3\n4,5,6\n",
    "quoted.csv": 'a,b,c\n"x, y","say ""hi""","line\nbreak"\n"",,z\n',
    "crlf.csv": "a,b,c\r\n1,2,3\r\n\r\n4,5,6",
    "bom.csv": "\ufeffa,b,c\n1,2,3\n",
    "short_long.csv": "a,b,c\n1,2\n1,2,3,4\n1\n",
    "header_only.csv": "a,b,c\n",
    "blanks.csv": "a,b,c\n 1 , 2,3 \n\n\n7,8,9\n",
    "narrow_header.csv": "a,b\n1,2,3\n",
    "empty.csv": "",
    "lone_quote.csv": 'a,b,c\n1,8" pipe,3\n4,5" x 6",6\n"q ""r""",s"t,"u,v"\n',
    "accents.csv": "a,b,c\nNordvæg,Dúño,\"Fénix, Walnut\"\n",
}


def python_records(body):
    if body.startswith("\ufeff"):
        body = body[1:]
    rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    return rows


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(sorted(BODIES.items()), "file_key string, body string")
    return parse_bodies(df, "body", ["file_key"])


def test_records_match_python_csv(parsed):
    got = {}
    for r in data_records(parsed, ["file_key"], ["a", "b", "c"]).collect():
        got.setdefault(r.file_key, []).append(((r.a, r.b, r.c), r.field_count))
    for key, body in BODIES.items():
        rows = python_records(body)[1:]
        want = [(tuple(((v if v != "" else None) for v in (row + [""] * 3)[:3])), len(row)) for row in rows]
        assert got.get(key, []) == want, key


def test_shape_counts(parsed):
    got = {r.file_key: (r.header_fields, r.records, r.short_records, r.long_records)
           for r in shape_counts(parsed, ["file_key"], 3).collect()}
    assert got["short_long.csv"] == (3, 3, 2, 1)
    assert got["header_only.csv"] == (3, 0, 0, 0)
    assert got["narrow_header.csv"] == (2, 1, 0, 0)
    assert got["empty.csv"] == (0, 0, 0, 0)
    assert got["crlf.csv"] == (3, 2, 0, 0)


def test_header_names_drop_byte_order_mark(parsed):
    headers = {r.file_key: r.header for r in parsed.collect()}
    assert headers["bom.csv"] == ["a", "b", "c"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_files_match_python_csv(spark, scale):
    from tablegate.plans.landing import raw_csv_scan
    con = duckdb.connect()
    rows = con.sql(f"SELECT file_key, body FROM '{tables(scale)}/landed_files.parquet'").fetchall()
    want = {}
    for key, body in rows:
        for row in python_records(body)[1:]:
            vals = tuple(((v if v != "" else None) for v in (row + [""] * 21)[:21]))
            want[(key, vals, len(row))] = want.get((key, vals, len(row)), 0) + 1
    got = {}
    for r in raw_csv_scan(spark, tables(scale)).collect():
        k = (r[0], tuple(r[2:23]), r[23])
        got[k] = got.get(k, 0) + 1
    assert got == want
