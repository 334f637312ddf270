"""Histograms and scatter series: the data behind the exploration charts."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.operators.columns import long_numeric, numeric_columns, present, q
from tablegate.operators.ranking import cumulative


def histograms(df: DataFrame, columns: Sequence[str] | None = None, bins: int = 30) -> DataFrame:
    """Equal-width bins of every numeric column, empty bins included.

    Bins follow NumPy: edge(i) = lo + i * w with w = (hi - lo) / bins and edge(bins) = hi;
    bin i holds edge(i) <= x < edge(i+1), the last bin also holds hi; a constant column uses
    lo - 0.5 and hi + 0.5.  Only finite values count; a column without any gives no rows.
    The per-column bounds are one row per column and are broadcast to the binning step.
    """
    columns = numeric_columns(df) if columns is None else list(columns)
    long = long_numeric(df, columns, finite_only=True)
    raw = long.groupBy("column_name").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    bounds = raw.select("column_name",
                        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
                        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    nb = F.lit(bins)

    def edge(i):
        return F.when(i >= nb, F.col("hi")).otherwise(F.col("lo") + i * F.col("w"))

    x = F.col("value")
    guess = F.least(F.greatest(F.floor((x - F.col("lo")) / F.col("w")).cast("int"), F.lit(0)), nb - 1)
    binned = long.join(F.broadcast(bounds), "column_name").withColumn("_i", guess)
    i = F.col("_i")
    fixed = (F.when(x < edge(i), i - 1)
             .when((i < nb - 1) & (x >= edge(i + 1)), i + 1)
             .otherwise(i))
    counts = binned.select("column_name", fixed.alias("bin")).groupBy("column_name", "bin").agg(
        F.count(F.lit(1)).alias("n"))
    all_bins = bounds.select("column_name", "lo", "hi", "w",
                             F.explode(F.sequence(F.lit(0), nb - 1)).alias("bin"))
    b = F.col("bin")
    return (all_bins.join(counts, ["column_name", "bin"], "left")
            .select("column_name", b.alias("bin"), edge(b).alias("lower"), edge(b + 1).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n")))


def index_series(df: DataFrame, order_by: str, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, idx, value): every present numeric value against its row's 0-based position
    in ``order_by`` order (a unique key).  Positions come from range-bucketed running counts."""
    columns = numeric_columns(df) if columns is None else list(columns)
    keyed = df.select(F.lit(0).alias("_g"), q(order_by).alias("_key"),
                      *[present(df, c).cast("double").alias(c) for c in columns])
    ranked = cumulative(keyed, "_g", "_key").withColumn("idx", F.col("rank_hi") - 1)
    return long_numeric(ranked, columns, keep=["idx"]).select("column_name", "idx", "value")


def target_pairs(df: DataFrame, target: str, variables: Sequence[str] | None = None,
                 key: str | None = None) -> DataFrame:
    """(column_name, [key], x, y) for each variable against ``target`` where both are present.

    Variables default to every other numeric column.  A narrow projection: no shuffle.
    """
    variables = numeric_columns(df, exclude=[target]) if variables is None else list(variables)
    y = present(df, target).cast("double")
    keep = [q(key).alias("_key")] if key else []
    base = df.select(*keep, y.alias("_y"), *[present(df, v).cast("double").alias(v) for v in variables])
    items = [F.when(F.col(v).isNotNull() & F.col("_y").isNotNull(),
                    F.struct(F.lit(v).alias("column_name"), F.col(v).alias("x"), F.col("_y").alias("y")))
             for v in variables]
    names = ["_key"] if key else []
    out = [F.col("_key").alias(key)] if key else []
    return (base.select(*names, F.explode(F.array_compact(F.array(*items))).alias("_p"))
            .select("_p.column_name", *out, "_p.x", "_p.y"))
