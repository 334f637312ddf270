"""Scalar helpers for statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, decimals: int = 2) -> Column:
    """Scale, round half to even, unscale: 0.125 -> 0.12, 1.015 -> 1.01, 1.245 -> 1.25.

    This is how NumPy rounds floats; ``F.round`` (half up) and ``F.bround`` (on the decimal
    expansion) disagree with it on such values.  Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def present(c: Column, is_float: bool) -> Column:
    """The value, or NULL when it is missing (NULL, or NaN for floating-point columns)."""
    if is_float:
        return F.when(~F.isnan(c), c)
    return c


def finite(c: Column) -> Column:
    """The value when it is a finite number, else NULL."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def sample_skewness(g1: Column, n: Column, m2_zero: Column) -> Column:
    """Bias-corrected skewness from the population value g1; NULL below 3 values, 0 if constant."""
    n = n.cast("double")
    corrected = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n < 3, F.lit(None).cast("double")).when(m2_zero, F.lit(0.0)).otherwise(corrected)


def sample_kurtosis(g2: Column, n: Column, m2_zero: Column) -> Column:
    """Bias-corrected excess kurtosis from the population value g2; NULL below 4 values, 0 if constant."""
    n = n.cast("double")
    corrected = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when(n < 4, F.lit(None).cast("double")).when(m2_zero, F.lit(0.0)).otherwise(corrected)
