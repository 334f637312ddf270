"""Properties over generated inputs: CSV round trips, histogram sums, partition independence."""

import csv
import io
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablegate.operators.correlation import correlation_pairs
from tablegate.operators.distribution import histograms
from tablegate.sources.csv_text import data_records, parse_bodies

# Field texts: printable text including commas, quotes, line breaks and non-ASCII letters; never empty
# (an empty field reads back as NULL by design).
FIELD = st.text(alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x17F, include_characters=',"\n'),
                min_size=1, max_size=12)
ROWS = st.lists(st.lists(FIELD, min_size=3, max_size=3), min_size=1, max_size=8)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS, crlf=st.booleans())
def test_csv_round_trip(spark, rows, crlf):
    out = io.StringIO()
    csv.writer(out, lineterminator="\r\n" if crlf else "\n").writerows([["a", "b", "c"], *rows])
    df = spark.createDataFrame([("f", out.getvalue())], "file_key string, body string")
    got = [tuple(r[1:4]) for r in data_records(parse_bodies(df, "body", ["file_key"]), ["file_key"], ["a", "b", "c"])
           .orderBy("record_no").select("file_key", "a", "b", "c").collect()]
    assert got == [tuple(r) for r in rows]


@SETTINGS
@given(values=st.lists(st.one_of(st.floats(-1e6, 1e6, allow_nan=False), st.just(float("nan")), st.none()),
                       min_size=1, max_size=60),
       bins=st.integers(1, 12))
def test_histogram_sums_and_numpy(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = histograms(df, bins=bins).orderBy("bin").collect()
    finite = np.array([v for v in values if v is not None and not math.isnan(v)])
    if len(finite) == 0:
        assert got == []
        return
    counts, _ = np.histogram(finite, bins=bins)
    assert [r.n for r in got] == list(counts)
    assert sum(r.n for r in got) == len(finite)


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(-50, 50), st.integers(-50, 50)), min_size=2, max_size=40),
       parts=st.integers(1, 5))
def test_correlation_symmetric_and_partition_free(spark, pairs, parts):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "a double, b double")
    one = {(r.col_a, r.col_b): r.r for r in correlation_pairs(df).collect()}
    many = {(r.col_a, r.col_b): r.r for r in correlation_pairs(df.repartition(parts)).collect()}
    assert one == many
    assert one[("a", "b")] == one[("b", "a")]
    assert one[("a", "b")] is None or -1.0 <= one[("a", "b")] <= 1.0
