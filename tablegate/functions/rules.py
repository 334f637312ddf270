"""Row rules as Spark predicates in three-valued logic.

Format, domain and range rules are NULL (unknown) on a NULL value; a required
rule is FALSE on it.  Combining rules with AND keeps SQL's logic: any FALSE
wins, otherwise any unknown makes the verdict unknown.
"""

from __future__ import annotations

import functools
import operator
from typing import Iterable, Optional

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablegate.contract import Rule


def matches(c: Column, pattern: str) -> Column:
    """Format rule: Java regex; ``$`` also matches just before one final line break."""
    return c.rlike(pattern)


def required(c: Column) -> Column:
    return c.isNotNull()


def one_of(c: Column, values: Iterable[str]) -> Column:
    """Domain rule: exact, case-sensitive membership; no trimming."""
    return c.isin(list(values))


def in_range(c: Column, lower: Optional[float], upper: Optional[float]) -> Column:
    """Range rule: both bounds inclusive; NaN and the infinities fail."""
    checks = []
    if lower is not None:
        checks.append(c >= F.lit(float(lower)))
    if upper is not None:
        checks.append(c <= F.lit(float(upper)))
    if not checks:
        return F.when(c.isNotNull(), F.lit(True))
    out = functools.reduce(operator.and_, checks)
    # NaN compares greater than every number in Spark; make it fail both ways.
    return F.when(F.isnan(c.cast("double")), F.lit(False)).otherwise(out)


def rule_check(rule: Rule, c: Column) -> Column:
    if rule.kind == "format":
        return matches(c, rule.pattern)
    if rule.kind == "required":
        return required(c)
    if rule.kind == "domain":
        return one_of(c, rule.allowed)
    if rule.kind == "range":
        return in_range(c, rule.lower, rule.upper)
    raise ValueError(f"unknown rule kind {rule.kind}")


def verdict(checks: list[Column]) -> Column:
    """AND of all rule results: FALSE if any is FALSE, else NULL if any is NULL, else TRUE."""
    if not checks:
        return F.lit(True)
    return functools.reduce(operator.and_, checks)
