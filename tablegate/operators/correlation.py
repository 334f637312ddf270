"""Pearson correlations of numeric columns, pairwise on rows where both are present.

All pairs come from one ``agg``: for each unordered pair, ``regr_sxy``,
``regr_sxx`` and ``regr_syy`` (which skip rows where either side is NULL), so
the scan is shared and the shuffle carries one partial row per partition.  Very
wide requests are split into batches of pairs.  ``corr`` itself is avoided: it
raises a division error on a constant column under ANSI mode.
"""

from __future__ import annotations

import itertools
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.functions.stats import round_half_even
from tablegate.operators.columns import numeric_columns, present

MAX_PAIRS_PER_PASS = 400


def correlation_pairs(df: DataFrame, columns: Sequence[str] | None = None, decimals: int = 2,
                      threshold: float | None = None) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair, the diagonal included; r rounded half to even,
    NULL for fewer than two rows or a constant column; with ``threshold``, |r| below it is NULL."""
    columns = numeric_columns(df) if columns is None else list(columns)
    base = df.select(*[present(df, c).cast("double").alias(f"_c{i}") for i, c in enumerate(columns)])
    pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    parts = []
    for start in range(0, len(pairs), MAX_PAIRS_PER_PASS):
        chunk = pairs[start:start + MAX_PAIRS_PER_PASS]
        aggs = []
        for a, b in chunk:
            y, x = F.col(f"_c{b}"), F.col(f"_c{a}")
            aggs += [F.regr_sxy(y, x).alias(f"sxy_{a}_{b}"), F.regr_sxx(y, x).alias(f"sxx_{a}_{b}"),
                     F.regr_syy(y, x).alias(f"syy_{a}_{b}"), F.regr_count(y, x).alias(f"n_{a}_{b}")]
        row = base.agg(*aggs)
        items = []
        for a, b in chunk:
            r = F.when(F.col(f"n_{a}_{b}") >= 2,
                       F.try_divide(F.col(f"sxy_{a}_{b}"), F.sqrt(F.col(f"sxx_{a}_{b}") * F.col(f"syy_{a}_{b}"))))
            r = round_half_even(r, decimals)
            if threshold is not None:
                r = F.when(F.abs(r) >= F.lit(float(threshold)), r)
            items.append(F.struct(F.lit(columns[a]).alias("col_a"), F.lit(columns[b]).alias("col_b"), r.alias("r")))
            if a != b:
                items.append(F.struct(F.lit(columns[b]).alias("col_a"), F.lit(columns[a]).alias("col_b"),
                                      r.alias("r")))
        parts.append(row.select(F.inline(F.array(*items))))
    if not parts:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, r double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None, decimals: int = 2) -> DataFrame:
    """Square labelled form: one row per column (``column_name``) and one double column per column."""
    columns = numeric_columns(df) if columns is None else list(columns)
    pairs = correlation_pairs(df, columns, decimals)
    square = pairs.groupBy("col_a").pivot("col_b", list(columns)).agg(F.first("r"))
    return square.select(F.col("col_a").alias("column_name"), *[F.col(f"`{c}`") for c in columns])
