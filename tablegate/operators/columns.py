"""Column kinds and the long (column_name, value) form used by the exploration operators."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, FloatType, IntegerType, IntegralType, NumericType, StringType,
                               StructField, StructType)


def q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def kind_of(dtype) -> str:
    if isinstance(dtype, NumericType) and not isinstance(dtype, BooleanType):
        return "numeric"
    if isinstance(dtype, StringType):
        return "categorical"
    return "other"


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Integer, floating-point and decimal columns (boolean is not numeric), minus ``exclude``."""
    return [f.name for f in df.schema.fields if kind_of(f.dataType) == "numeric" and f.name not in exclude]


def categorical_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if kind_of(f.dataType) == "categorical"]


def is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def present(df: DataFrame, name: str) -> Column:
    """The value, NULL when missing; NaN counts as missing in floating-point columns."""
    c = q(name)
    return F.when(~F.isnan(c), c) if is_float(df, name) else c


def column_kinds(df: DataFrame) -> DataFrame:
    """(column_name, pos, dtype, kind) from the schema: one row per column."""
    rows = [(f.name, i + 1, f.dataType.simpleString(), kind_of(f.dataType))
            for i, f in enumerate(df.schema.fields)]
    schema = StructType([StructField("column_name", StringType()), StructField("pos", IntegerType()),
                         StructField("dtype", StringType()), StructField("kind", StringType())])
    return df.sparkSession.createDataFrame(rows, schema)


def long_numeric(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                 finite_only: bool = False) -> DataFrame:
    """(keep..., column_name, value double) for every present value of ``columns``."""
    items = []
    for c in columns:
        v = present(df, c).cast("double")
        ok = v.isNotNull()
        if finite_only:
            ok = ok & (F.abs(v) != F.lit(float("inf")))
        items.append(F.when(ok, F.struct(F.lit(c).alias("column_name"), v.alias("value"))))
    if not items:
        schema = StructType([*[df.schema[k] for k in keep], StructField("column_name", StringType()),
                             StructField("value", DoubleType())])
        return df.sparkSession.createDataFrame([], schema)
    return (df.select(*[q(k) for k in keep], F.explode(F.array_compact(F.array(*items))).alias("_x"))
            .select(*[q(k) for k in keep], "_x.column_name", "_x.value"))


def long_text(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
              include_null: bool = False) -> DataFrame:
    """(keep..., column_name, value string) for the values of text ``columns``."""
    items = [F.struct(F.lit(c).alias("column_name"), q(c).cast("string").alias("value")) for c in columns]
    if not include_null:
        items = [F.when(q(c).isNotNull(), it) for c, it in zip(columns, items)]
    if not items:
        schema = StructType([*[df.schema[k] for k in keep], StructField("column_name", StringType()),
                             StructField("value", StringType())])
        return df.sparkSession.createDataFrame([], schema)
    return (df.select(*[q(k) for k in keep], F.explode(F.array_compact(F.array(*items))).alias("_x"))
            .select(*[q(k) for k in keep], "_x.column_name", "_x.value"))


def typed_value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, whole bigint, num double, txt string, n) for every distinct present value.

    Integral columns fill ``whole``, floating-point ones ``num`` and all others ``txt``
    (their text form), so that values keep their own order.  Missing values are left out.
    The shuffle carries per-partition partial counts.
    """
    columns = list(df.columns) if columns is None else list(columns)
    items = []
    for c in columns:
        dt = df.schema[c].dataType
        whole = q(c).cast("bigint") if isinstance(dt, IntegralType) else F.lit(None).cast("bigint")
        num = present(df, c).cast("double") if kind_of(dt) == "numeric" and not isinstance(dt, IntegralType) \
            else F.lit(None).cast("double")
        txt = q(c).cast("string") if kind_of(dt) != "numeric" else F.lit(None).cast("string")
        items.append(F.when(present(df, c).isNotNull(),
                            F.struct(F.lit(c).alias("column_name"), whole.alias("whole"), num.alias("num"),
                                     txt.alias("txt"))))
    exploded = df.select(F.explode(F.array_compact(F.array(*items))).alias("_x")).select("_x.*")
    return exploded.groupBy("column_name", "whole", "num", "txt").agg(F.count(F.lit(1)).alias("n"))


def column_names_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per requested column: (column_name, pos, dtype) — schema metadata, not data."""
    pos = {f.name: i + 1 for i, f in enumerate(df.schema.fields)}
    rows = [(c, pos[c], df.schema[c].dataType.simpleString()) for c in columns]
    schema = StructType([StructField("column_name", StringType()), StructField("pos", IntegerType()),
                         StructField("dtype", StringType())])
    return df.sparkSession.createDataFrame(rows, schema)
