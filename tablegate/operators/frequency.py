"""Value frequencies and the reports built on them.

One frequency table of (column_name, value, n) feeds every report.  Top-k and
bottom-k use ``row_number() <= k`` over a per-column window, which Spark plans
as a window group limit: each input partition keeps only its k best rows per
column before the shuffle, so a column with millions of distinct values never
lands whole in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.operators.columns import categorical_columns, column_names_frame, long_text, q


def value_frequencies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value, n) for every distinct non-NULL value of text ``columns``."""
    columns = categorical_columns(df) if columns is None else list(columns)
    return long_text(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _ranked(freq: DataFrame, k: int, most_frequent: bool) -> DataFrame:
    if most_frequent:
        order = [F.col("n").desc(), F.col("value").asc()]
    else:
        order = [F.col("n").asc(), F.col("value").desc()]
    w = Window.partitionBy("column_name").orderBy(*order)
    return (freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("column_name", "rank", "value", "n"))


def top_values(df: DataFrame, columns: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """The k most frequent values per column: count descending, then value ascending."""
    return _ranked(value_frequencies(df, columns), k, True)


def bottom_values(df: DataFrame, columns: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """The last k values of the same order; rank 1 is the very last."""
    return _ranked(value_frequencies(df, columns), k, False)


def category_bars(df: DataFrame, top_n: int = 10) -> DataFrame:
    """The bar chart's data: the ``top_n`` most frequent values of every text column."""
    return top_values(df, categorical_columns(df), top_n)


def first_values(df: DataFrame, columns: Sequence[str], order_by: str, k: int = 20) -> DataFrame:
    """The first k distinct values per column in order of first appearance (NULL is a value).

    ``order_by`` must be a unique row key; a value's position is the smallest key holding it.
    """
    long = long_text(df, columns, keep=[order_by], include_null=True)
    first = long.groupBy("column_name", "value").agg(F.min(q(order_by)).alias("first_row_id"))
    w = Window.partitionBy("column_name").orderBy("first_row_id")
    return (first.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
            .select("column_name", "pos", "value", "first_row_id"))


def categorical_report(df: DataFrame, columns: Sequence[str], order_by: str, first_k: int = 20,
                       top_k: int = 5) -> DataFrame:
    """Distinct count, first values, most and least frequent values per column, as rows
    (column_name, section, pos, value, n)."""
    freq = value_frequencies(df, columns)
    counts = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    names = column_names_frame(df, columns).select("column_name")  # a column without values has a row, too
    distinct = names.join(counts, "column_name", "left").select(
        "column_name", F.lit("distinct").alias("section"), F.lit(1).alias("pos"),
        F.lit(None).cast("string").alias("value"), F.coalesce("n", F.lit(0).cast("bigint")).alias("n"))
    first = first_values(df, columns, order_by, first_k).select(
        "column_name", F.lit("first").alias("section"), "pos", "value", F.lit(None).cast("bigint").alias("n"))
    top = _ranked(freq, top_k, True).select("column_name", F.lit("top").alias("section"),
                                            F.col("rank").alias("pos"), "value", "n")
    bottom = _ranked(freq, top_k, False).select("column_name", F.lit("bottom").alias("section"),
                                                F.col("rank").alias("pos"), "value", "n")
    return distinct.unionByName(first).unionByName(top).unionByName(bottom)
