"""Judging conformed rows against a contract's rules, and splitting them into zones."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.contract import Contract, Rule
from tablegate.functions.rules import rule_check, verdict

ACCEPTED = "accepted"
REJECTED = "rejected"

ON_UNKNOWN = ("reject", "drop")


def rule_checks(contract: Contract, rules: Sequence[Rule] | None = None) -> list[tuple[Rule, Column]]:
    """(rule, boolean column) for each rule, in combination order; enforced rules by default."""
    rules = contract.enforced if rules is None else rules
    return [(r, rule_check(r, F.col(r.column))) for r in rules]


def verdict_column(contract: Contract) -> Column:
    return verdict([c for _, c in rule_checks(contract)])


def fence(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row-per-row generator, so later filters stay above it.

    Catalyst pushes a filter beneath a projection by inlining the projected expressions
    into the predicate.  For a filter on a verdict over conformed columns, that copies
    every conversion (each with its own regular expressions) into the filter, several
    times for range rules, and the projection then converts again.  Filters cannot be
    pushed through a generator, so behind this fence each conversion runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns]))))


def with_verdict(df: DataFrame, contract: Contract, name: str = "verdict") -> DataFrame:
    """Add the verdict, computed once per row, behind a fence so it can be filtered on cheaply."""
    return fence(df.withColumn(name, verdict_column(contract)))


def zone_column(v: Column, on_unknown: str = "reject") -> Column:
    """'accepted' for TRUE, 'rejected' for FALSE; unknown is rejected, or NULL (dropped) for parity."""
    if on_unknown not in ON_UNKNOWN:
        raise ValueError(f"on_unknown must be one of {ON_UNKNOWN}")
    z = F.when(v, F.lit(ACCEPTED)).when(~v, F.lit(REJECTED))
    if on_unknown == "reject":
        z = z.otherwise(F.lit(REJECTED))
    return z


def with_zone(df: DataFrame, contract: Contract, on_unknown: str = "reject") -> DataFrame:
    """Add ``zone``; with ``on_unknown='drop'`` rows of unknown verdict are left out, as the
    original split on ``p`` and ``~p`` did."""
    out = df.withColumn("zone", zone_column(verdict_column(contract), on_unknown))
    if on_unknown == "drop":
        out = fence(out).where(F.col("zone").isNotNull())
    return out


def accepted(df: DataFrame, contract: Contract) -> DataFrame:
    return with_verdict(df, contract, "_verdict").where(F.col("_verdict")).drop("_verdict")


def rejected(df: DataFrame, contract: Contract, on_unknown: str = "reject") -> DataFrame:
    v = F.col("_verdict")
    keep = ~F.coalesce(v, F.lit(False)) if on_unknown == "reject" else ~v
    return with_verdict(df, contract, "_verdict").where(keep).drop("_verdict")


def unknown(df: DataFrame, contract: Contract) -> DataFrame:
    return with_verdict(df, contract, "_verdict").where(F.col("_verdict").isNull()).drop("_verdict")


def rule_ids_where(checks: list[tuple[Rule, Column]], want_null: bool) -> Column:
    """Array of rule ids, in seq order, whose check is FALSE (or NULL when ``want_null``)."""
    picks = [F.when(c.isNull() if want_null else ~c, F.lit(r.rule_id)) for r, c in checks]
    return F.array_compact(F.array(*picks)) if picks else F.array().cast("array<string>")
