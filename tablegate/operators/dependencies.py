"""How far one column determines another, for every ordered pair of columns.

Each unordered pair of columns is counted once, as occurrences of value pairs; both directions
are derived from these counts.  Rows are counted where they are read, so a value pair held by
many rows is one partial row per task.

A column in which no value occurs twice, such as a row number, would give as many value pairs as
rows with every other column.  Its values need not be told apart: each determines one value of any
other column, and no value of another column goes with one of them more than once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.operators.columns import is_float, present


def _exact_text(df: DataFrame, name: str) -> Column:
    """The present value as text that is equal exactly for equal values (0.0 equals -0.0)."""
    value = present(df, name)
    return (F.when(value == 0, F.lit("0")).otherwise(value.cast("string")) if is_float(df, name)
            else value.cast("string"))


def columns_without_repeats(df: DataFrame, columns: Sequence[str]) -> list[int]:
    """Positions of the columns that have present values, but none of them twice."""
    texts = df.select(*[_exact_text(df, c).alias(f"_{i}") for i, c in enumerate(columns)])
    names = texts.columns
    # Estimates, a few percent off, leave out the columns that surely repeat values; the others are counted exactly.
    about = texts.agg(*[F.struct(F.count(c).alias("n"), F.hll_sketch_estimate(F.hll_sketch_agg(c)).alias("distinct")).alias(c) for c in names]).first()
    likely = [i for i, c in enumerate(names) if about[c].n and about[c].distinct > 0.9 * about[c].n]
    return [i for i in likely if texts.where(F.col(names[i]).isNotNull()).groupBy(names[i]).count().where("count > 1").isEmpty()]


def dependency_strengths(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(determinant, dependent, n, determinant_values, strength) for every ordered pair of columns.

    ``n`` rows hold both values.  ``strength`` is the largest share of them that can be kept so
    that every determinant value goes with a single dependent value; NULL if there are none.
    """
    columns = list(df.columns if columns is None else columns)
    unique = columns_without_repeats(df, columns)
    texts = [_exact_text(df, c) for c in columns]
    values = df.select(F.array(*[F.when(t.isNotNull(), F.lit("")) if i in unique else t for i, t in enumerate(texts)]).alias("_v"))
    first = values.select("_v", F.posexplode("_v").alias("i", "a")).where("a IS NOT NULL")
    later = F.slice("_v", F.col("i") + 2, F.lit(len(columns)))
    counts = (first.select("i", "a", F.posexplode(later).alias("_k", "b")).where("b IS NOT NULL")
              .groupBy("i", (F.col("i") + F.col("_k") + 1).alias("k"), "a", "b").agg(F.count(F.lit(1)).alias("c")))

    def direction(determinant: str, dependent: str, value: str) -> Column:
        return F.struct(F.col(determinant).alias("x"), F.col(dependent).alias("y"), F.col(value).alias("value"), "c")

    by_value = (counts.select(F.inline(F.array(direction("i", "k", "a"), direction("k", "i", "b"))))
                .groupBy("x", "y", "value")
                .agg(F.sum("c").alias("n"), F.max(F.when(F.col("y").isin(unique), F.lit(1)).otherwise(F.col("c"))).alias("top")))
    single = F.col("x").isin(unique)  # each row has a determinant value of its own
    found = by_value.groupBy("x", "y").agg(F.sum("n").alias("n"), F.sum(F.when(single, F.col("n")).otherwise(1)).alias("determinant_values"),
                                           F.sum(F.when(single, F.col("n")).otherwise(F.col("top"))).alias("top"))
    pairs = [(i, k, a, b) for i, a in enumerate(columns) for k, b in enumerate(columns) if i != k]
    names = df.sparkSession.createDataFrame(pairs, "x int, y int, determinant string, dependent string")
    return names.join(found, ["x", "y"], "left").select(
        "determinant", "dependent", F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("determinant_values", F.lit(0)).alias("determinant_values"),
        (F.col("top") / F.col("n")).alias("strength"))
