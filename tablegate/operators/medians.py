"""Exact medians of many columns by repeated range counts.

Approximate quantiles enclose the middle values of every column in a narrow range; one more
pass counts what lies below the range and looks inside it.  Each pass reads the columns once,
for all of them together, and leaves about a three-hundredth of the values to search, until few
enough are left to be sorted.  Nothing is shuffled but one row of counts and summaries per task.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.operators.columns import present

ACCURACY = 10_000  # quantiles are off by at most this fraction of the values searched
STEPS = 1_000      # quantiles taken of the values searched
SORTED = 50_000    # values that may be sorted in one task


@dataclass
class Search:
    """The value of rank ``rank`` (from 1) in a column; it lies between ``low`` and ``high``, both excluded."""
    column: str
    rank: int
    low: float | None = None
    high: float | None = None
    few: bool = False  # no more than SORTED values lie between
    found: float | None = None

    def measures(self, v: Column) -> list[Column]:
        """(values up to ``low``, values between, the value itself or quantiles of those between)"""
        inside = v.isNotNull()
        if self.low is not None:
            inside = inside & (v > self.low)
        if self.high is not None:
            inside = inside & (v < self.high)
        below = F.lit(0).cast("long") if self.low is None else F.count_if(v <= self.low)
        values = F.when(inside, v)
        if self.few:
            look = F.array(F.get(F.array_sort(F.collect_list(values)), (F.lit(self.rank) - below - 1).cast("int")))
        else:
            look = F.percentile_approx(values, [i / STEPS for i in range(STEPS + 1)], ACCURACY)
        return [below, F.count_if(inside), look]

    def narrow(self, below: int, inside: int, look: list[float] | None) -> None:
        """Continue with what a pass over the data has measured."""
        rank = self.rank - below
        if rank <= 0:      # the value is ``low`` itself, as it is not below it
            self.found = self.low
        elif rank > inside:
            self.found = self.high
        elif self.few:
            self.found = look[0]
        else:
            reach = 2 * STEPS / ACCURACY + 1
            first, last = int(rank / inside * STEPS - reach), int(rank / inside * STEPS + reach) + 1
            # the outermost quantiles are the extremes, which must not be excluded
            self.low = look[first] if first > 0 else self.low
            self.high = look[last] if last < STEPS else self.high
            self.few = (last - first + reach) / STEPS * inside <= SORTED


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[int, float | None]]:
    """(number of values, median) of numeric columns; the mean of the two middle values if their number is even.

    ``df`` is read two to four times and must hold the same rows each time."""
    if not columns:
        return {}
    value = {c: present(df, c).cast("double") for c in columns}
    sizes = df.agg(*(F.count(value[c]) for c in columns)).first()
    searches = {c: [Search(c, rank, few=n <= SORTED) for rank in sorted({(n + 1) // 2, n // 2 + 1})] for c, n in zip(columns, sizes) if n}
    while open_ := [s for of_column in searches.values() for s in of_column if s.found is None]:
        row = df.agg(*(m.alias(f"m{i}_{j}") for i, s in enumerate(open_) for j, m in enumerate(s.measures(value[s.column])))).first()
        for i, s in enumerate(open_):
            s.narrow(*row[3 * i:3 * i + 3])
    return {c: (n, sum(s.found for s in searches[c]) / len(searches[c]) if n else None) for c, n in zip(columns, sizes)}
