"""Column profiles: counts, missing share, moments, exact medians and modes.

Moments, extremes and counts of all columns come from one ``agg`` (partial
aggregates per partition, merged in one small final step), exact medians from
repeated range counts (see ``medians``).  Modes come from one frequency table of
(column, value) counts, so a value that holds a third of the rows is one row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.functions.stats import round_half_even, sample_kurtosis, sample_skewness
from tablegate.operators.columns import column_names_frame, kind_of, numeric_columns, present, typed_value_counts
from tablegate.operators.medians import medians


def exact_medians(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n, median) for numeric columns; the mean of the two middle values when n is even."""
    found = medians(df, numeric_columns(df) if columns is None else list(columns))
    return df.sparkSession.createDataFrame([(c, *m) for c, m in found.items()], "column_name string, n bigint, median double")


def column_modes(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, mode, mode_count): the most frequent present value, smallest on ties.

    Ties break on the column's own order (numbers numerically, text by code point) and only
    then is the value written as text; doubles keep a fraction digit (82486.0).
    """
    columns = list(df.columns) if columns is None else list(columns)
    names = column_names_frame(df, columns).select("column_name")
    best = typed_value_counts(df, columns).groupBy("column_name").agg(
        F.min_by(F.struct("whole", "num", "txt", "n"),
                 F.struct((-F.col("n")).alias("neg_n"), "whole", "num", "txt")).alias("_m"))
    text = F.coalesce(F.col("_m.whole").cast("string"), F.col("_m.num").cast("string"), F.col("_m.txt"))
    modes = best.select("column_name", text.alias("mode"), F.col("_m.n").alias("mode_count"))
    return (names.join(modes, "column_name", "left")
            .select("column_name", "mode", F.coalesce("mode_count", F.lit(0).cast("bigint")).alias("mode_count")))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n_distinct): distinct present values; NULL and NaN are not values."""
    columns = list(df.columns) if columns is None else list(columns)
    counts = typed_value_counts(df, columns).groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = column_names_frame(df, columns).select("column_name")
    return (names.join(counts, "column_name", "left")
            .select("column_name", F.coalesce("n_distinct", F.lit(0).cast("bigint")).alias("n_distinct")))


def profile(df: DataFrame, decimals: int = 2) -> DataFrame:
    """One row per column, in column order: type, counts, missing share, mode and, for numeric
    columns, mean, exact median, extremes, sample skewness, sample excess kurtosis and stddev."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        v = present(df, f.name)
        aggs.append(F.count(v).alias(f"_n{i}"))
        if kind_of(f.dataType) == "numeric":
            d = v.cast("double")
            aggs += [F.avg(d).alias(f"_mean{i}"), F.stddev_samp(d).alias(f"_sd{i}"),
                     F.skewness(d).alias(f"_g1{i}"), F.kurtosis(d).alias(f"_g2{i}"),
                     F.min(d).alias(f"_min{i}"), F.max(d).alias(f"_max{i}")]
    row = df.agg(*aggs)

    def r(c):
        return round_half_even(c, decimals)

    none = F.lit(None).cast("double")
    items = []
    for i, f in enumerate(fields):
        n = F.col(f"_n{i}")
        nulls = F.col("_rows") - n
        common = [F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("pos"),
                  F.lit(f.dataType.simpleString()).alias("dtype"), n.alias("n"), nulls.alias("nulls"),
                  r(F.try_divide(nulls * F.lit(100.0), F.col("_rows"))).alias("null_pct")]
        if kind_of(f.dataType) == "numeric":
            constant = F.col(f"_min{i}") == F.col(f"_max{i}")
            stats = [r(F.col(f"_mean{i}")).alias("mean"), r(F.col(f"_min{i}")).alias("min"),
                     r(F.col(f"_max{i}")).alias("max"),
                     r(sample_skewness(F.col(f"_g1{i}"), n, constant)).alias("skewness"),
                     r(sample_kurtosis(F.col(f"_g2{i}"), n, constant)).alias("kurtosis"),
                     r(F.when(constant & (n > 1), F.lit(0.0)).otherwise(F.col(f"_sd{i}"))).alias("stddev")]
        else:
            stats = [none.alias(k) for k in ("mean", "min", "max", "skewness", "kurtosis", "stddev")]
        items.append(F.struct(*common, *stats))
    base = row.select(F.inline(F.array(*items)))
    middle = exact_medians(df).select("column_name", r(F.col("median")).alias("median"))
    modes = column_modes(df).select("column_name", "mode")
    out = base.join(F.broadcast(middle), "column_name", "left").join(F.broadcast(modes), "column_name", "left")
    return out.select("column_name", "pos", "dtype", "n", "nulls", "null_pct", "mean", "median", "mode",
                      "min", "max", "skewness", "kurtosis", "stddev")
