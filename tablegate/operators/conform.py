"""Naming raw columns by position and converting them to declared types."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.contract import Contract
from tablegate.functions.conversions import convert


def _col(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def standardize(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rename the columns after ``keep`` to ``names`` by position, whatever their headers.

    ``keep`` columns lead and pass through unchanged.  The data columns are the
    ones that follow them, in order; their count must equal ``len(names)``.
    """
    data = [c for c in df.columns if c not in set(keep)]
    if len(data) != len(names):
        raise ValueError(f"expected {len(names)} data columns, found {len(data)}")
    return df.select(*[_col(k) for k in keep], *[_col(c).alias(n) for c, n in zip(data, names)])


def rename_by_position(df: DataFrame, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    return standardize(df, contract.names, keep)


def conform(df: DataFrame, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """Convert standard-named text columns to their declared types in one projection.

    Values that do not convert become NULL; strings keep their exact text and
    only empty text becomes NULL.
    """
    return df.select(*[_col(k) for k in keep],
                     *[convert(_col(f.name), f.data_type, f.date_format).alias(f.name)
                       for f in contract.fields])
