"""Conversions of raw text to declared types."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tablegate.functions.conversions import convert, date_shape, to_date, to_double, to_int


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize("text,expected", [
    ("7", 7), (" 7 ", 7), ("+7", 7), ("-7", -7), ("7.9", 7), ("7.", 7), ("007", 7), ("7.0", 7),
    ("3000000000", None), ("2147483647", 2147483647), ("-2147483648", -2147483648), ("", None),
    ("abc", None), ("1,234", None), (".5", None), ("1e3", None), ("7 8", None), ("7\n", None), ("7\t", None), (None, None),
])
def test_int(spark, text, expected):
    assert one(spark, text, to_int) == expected


@pytest.mark.parametrize("text,expected", [
    ("2.5", 2.5), (" 2.5 ", 2.5), ("-0.5", -0.5), (".5", 0.5), ("5.", 5.0), ("1e3", 1000.0), ("1.5E-2", 0.015),
    ("+3", 3.0), ("$5", None), ("1,234.50", None), ("20%", None), ("n/a", None), ("abc", None), ("0x10", None),
    ("1d", None), ("2.5\n", None), ("", None), (None, None),
])
def test_double(spark, text, expected):
    assert one(spark, text, to_double) == expected


@pytest.mark.parametrize("text,sign", [("NaN", 0), ("nan", 0), ("-NaN", 0), ("Infinity", 1), ("-Infinity", -1),
                                        ("inf", 1), ("+inf", 1), ("-INF", -1)])
def test_double_special(spark, text, sign):
    x = one(spark, text, to_double)
    if sign == 0:
        assert math.isnan(x)
    else:
        assert x == sign * math.inf


@pytest.mark.parametrize("text,expected", [
    ("1/5/2020", datetime.date(2020, 1, 5)), ("01/05/2020", datetime.date(2020, 1, 5)),
    ("12/31/2021", datetime.date(2021, 12, 31)), ("2/29/2024", datetime.date(2024, 2, 29)),
    ("2/30/2020", None), ("2/29/2023", None), ("1/5/20", None), ("2020-01-05", None), (" 1/5/2020", None),
    ("1/5/2020 00:00:00", None), ("pending", None), ("13/1/2020", None), ("", None), (None, None),
])
def test_date(spark, text, expected):
    assert one(spark, text, lambda c: to_date(c, "M/d/yyyy")) == expected


@pytest.mark.parametrize("fmt", ["M/d/yyyy", "dd.MM.yyyy", "yyyy-MM-dd", "d-M-yyyy"])
def test_dates_are_read_as_by_the_date_pattern(spark, fmt):
    sep = next(ch for ch in fmt if ch in "-/.")
    days = [("2020", "2", "29"), ("2020", "02", "29"), ("2021", "02", "29"), ("0000", "1", "1"), ("0001", "01", "01"), ("1582", "10", "10"), ("9999", "12", "31"),
            ("2020", "13", "1"), ("2020", "0", "5"), ("2020", "04", "31"), ("20", "4", "3"), ("12020", "4", "3"), ("2020", "4", "3T"), ("", "", "")]
    texts = [sep.join({"y": y, "M": m, "d": d}[part[0]] for part in fmt.split(sep)) for y, m, d in days]
    texts = [before + t + after for t in texts for before in ("", " ", "-", "+") for after in ("", " ", "\n", "\r\n", sep, "T00")]
    rows = spark.createDataFrame([(t,) for t in texts], "v string")
    by_pattern = F.when(F.col("v").rlike(date_shape(fmt)), F.try_to_date("v", fmt))
    found = rows.select("v", to_date(F.col("v"), fmt).alias("got"), by_pattern.alias("want"))
    assert found.where("NOT got <=> want").collect() == []
    assert found.where("got IS NOT NULL").count() >= 4


def test_date_shape():
    assert date_shape("M/d/yyyy") == "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
    assert date_shape("yyyy-MM-dd") == "^[0-9]{4}\\-[0-9]{2}\\-[0-9]{2}$"


def test_strings_keep_text_and_empty_is_null(spark):
    rows = spark.createDataFrame([(" a ",), ("",), (" ",), ("x\n",), (None,)], "v string")
    got = [r["x"] for r in rows.select(convert(F.col("v"), "string").alias("x")).collect()]
    assert got == [" a ", None, " ", "x\n", None]
