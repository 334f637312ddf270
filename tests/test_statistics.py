"""Profile statistics, rounding, histograms and correlations on small frames built here."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablegate.functions.stats import round_half_even
from tablegate.operators.columns import categorical_columns, numeric_columns
from tablegate.operators.correlation import correlation_matrix, correlation_pairs
from tablegate.operators.distribution import histograms, index_series, target_pairs
from tablegate.operators.profile import column_modes, distinct_counts, exact_medians, profile


def frame(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"`{name}` {dtype}")


def prof(spark, values, dtype="double"):
    return profile(frame(spark, values, dtype=dtype)).first().asDict()


def test_profile_of_skewed_values(spark):
    p = prof(spark, [1.0, 2.0, 2.0, 3.0, 10.0])
    assert (p["mean"], p["median"], p["mode"], p["stddev"]) == (3.6, 2.0, "2.0", 3.65)
    assert (p["skewness"], p["kurtosis"]) == (2.03, 4.27)
    assert (p["n"], p["nulls"], p["null_pct"], p["min"], p["max"]) == (5, 0, 0.0, 1.0, 10.0)


def test_small_counts(spark):
    p = prof(spark, [1.0, 2.0, 4.0])
    assert p["skewness"] == 0.94 and p["kurtosis"] is None
    p = prof(spark, [1.0, 2.0])
    assert p["median"] == 1.5 and p["skewness"] is None
    assert prof(spark, [5.0])["stddev"] is None


def test_constant_column(spark):
    p = prof(spark, [5.0, 5.0, 5.0, 5.0])
    assert (p["stddev"], p["skewness"], p["kurtosis"]) == (0.0, 0.0, 0.0)
    df = spark.createDataFrame([(5.0, float(i)) for i in range(4)], "a double, b double")
    assert {r.r for r in correlation_pairs(df).where("col_a != col_b").collect()} == {None}


def test_mode_breaks_ties_on_smallest_value(spark):
    assert prof(spark, [3, 3, 1, 1, 2], "bigint")["mode"] == "1"
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "t string")
    assert column_modes(df).first().asDict() == {"column_name": "t", "mode": "a", "mode_count": 2}


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 7.0), (4.0, 8.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.r for r in correlation_pairs(df).collect()}
    assert got[("a", "b")] == got[("b", "a")] == 0.98
    assert got[("a", "a")] == got[("b", "b")] == 1.0
    square = correlation_matrix(df).orderBy("column_name").collect()
    assert [r.asDict() for r in square] == [{"column_name": "a", "a": 1.0, "b": 0.98},
                                            {"column_name": "b", "a": 0.98, "b": 1.0}]


def test_round_half_even_like_numpy(spark):
    df = frame(spark, [0.125, 1.015, 1.245, -0.001])
    got = [r.x for r in df.select(round_half_even(F.col("x"), 2).alias("x")).collect()]
    assert got == [float(np.round(v, 2)) + 0.0 for v in [0.125, 1.015, 1.245, -0.001]] == [0.12, 1.01, 1.25, 0.0]


def test_constant_histogram(spark):
    got = histograms(frame(spark, [5.0, 5.0]), bins=4).orderBy("bin").collect()
    assert [r.n for r in got] == [0, 0, 2, 0]
    assert (got[0].lower, got[-1].upper) == (4.5, 5.5)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_histogram_matches_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.normal(size=500), np.round(rng.uniform(0, 1, 300), 1), [np.nan, np.inf]])
    df = frame(spark, [float(v) for v in values])
    got = histograms(df, bins=10).orderBy("bin").collect()
    finite = values[np.isfinite(values)]
    counts, edges = np.histogram(finite, bins=10)
    assert [r.n for r in got] == list(counts)
    assert np.allclose([r.lower for r in got], edges[:-1]) and got[-1].upper == edges[-1]
    assert sum(r.n for r in got) == len(finite)


def test_histogram_of_missing_column_has_no_rows(spark):
    assert histograms(frame(spark, [None, float("nan")]), bins=5).count() == 0


def test_empty_and_all_null_columns(spark):
    empty = spark.createDataFrame([], "a double, t string")
    p = {r.column_name: r.asDict() for r in profile(empty).collect()}
    assert p["a"]["n"] == 0 and p["a"]["mean"] is None and p["t"]["mode"] is None
    assert {r.column_name: r.n for r in exact_medians(empty).collect()} == {"a": 0}
    nulls = spark.createDataFrame([(None, None)] * 3, "a double, t string")
    p = {r.column_name: r.asDict() for r in profile(nulls).collect()}
    assert p["a"]["nulls"] == 3 and p["a"]["null_pct"] == 100.0 and p["a"]["median"] is None
    assert {r.column_name: r.n_distinct for r in distinct_counts(nulls).collect()} == {"a": 0, "t": 0}


def test_odd_names_boolean_and_nan(spark):
    df = spark.createDataFrame([(1.0, True, "x", float("nan")), (2.0, False, "y", 1.0), (4.0, None, None, 3.0)],
                               "`a b` double, `flag` boolean, `sub-cat.name` string, `n.a` double")
    assert numeric_columns(df) == ["a b", "n.a"] and categorical_columns(df) == ["sub-cat.name"]
    p = {r.column_name: r.asDict() for r in profile(df).collect()}
    assert p["flag"]["mean"] is None and p["flag"]["mode"] == "false"
    assert p["n.a"]["n"] == 2 and p["n.a"]["nulls"] == 1 and p["n.a"]["median"] == 2.0
    assert p["a b"]["median"] == 2.0


def test_profile_matches_pandas(spark):
    rng = np.random.default_rng(7)
    x = rng.gamma(2.0, 3.0, 400)
    x[::37] = np.nan
    pdf = pd.DataFrame({"x": x})
    p = profile(spark.createDataFrame(pdf)).first().asDict()
    s = pdf["x"]
    for key, want in [("mean", s.mean()), ("median", s.median()), ("stddev", s.std()), ("skewness", s.skew()),
                      ("kurtosis", s.kurt()), ("min", s.min()), ("max", s.max())]:
        assert p[key] == pytest.approx(round(want, 2), abs=0.0100001), key
    assert p["nulls"] == int(s.isna().sum())


def test_medians_by_repeated_range_counts(spark, monkeypatch):
    from tablegate.operators import medians
    rng = np.random.default_rng(3)
    columns = {"ties": rng.integers(0, 300, 5000), "spread": np.exp(rng.normal(0, 90, 5000)), "one": np.full(5000, 7),
               "two": np.repeat([1, 2], 2500), "hot": np.where(rng.random(5000) < 0.4, 0, rng.normal(size=5000)),
               "ends": np.repeat([-np.inf, 0, np.inf], [2400, 101, 2499]), "gap": np.r_[np.arange(2500), 1e9 + np.arange(2500)]}
    frame = spark.createDataFrame(pd.DataFrame({k: v.astype(float) for k, v in columns.items()} | {"id": np.arange(5000)})).repartition(7)
    monkeypatch.setattr(medians, "STEPS", 20)
    for most in (50_000, 40):  # all values sorted at once, or searched in several passes
        monkeypatch.setattr(medians, "SORTED", most)
        for rows in (frame.drop("id"), frame.where("id > 0").drop("id")):
            want = rows.toPandas().median()
            assert {r.column_name: (r.n, r.median) for r in exact_medians(rows).collect()} == {c: (rows.count(), want[c]) for c in columns}


def test_index_series_with_many_buckets(spark, monkeypatch):
    from tablegate.operators import ranking
    monkeypatch.setattr(ranking, "TARGET_ROWS_PER_BUCKET", 40)
    keys = list(np.random.default_rng(5).permutation(600) * 3 + 11)
    df = spark.createDataFrame([(int(k), float(k) if k % 7 else None) for k in keys], "k bigint, v double")
    got = {r.idx: r.value for r in index_series(df, "k", ["v"]).collect()}
    ordered = sorted(keys)
    want = {i: float(k) for i, k in enumerate(ordered) if k % 7}
    assert got == want


def test_target_pairs_drop_missing(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, None, 3.0), (3, 4.0, float("nan"))], "id bigint, a double, y double")
    got = sorted(tuple(r) for r in target_pairs(df, "y", ["a"], key="id").collect())
    assert got == [("a", 1, 1.0, 2.0)]
    assert not math.isnan(got[0][3])


def test_profile_without_numeric_columns(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",)], "t string")
    p = profile(df).first().asDict()
    assert (p["mode"], p["n"], p["median"], p["mean"]) == ("a", 3, None, None)
