"""Exact ratios and percentages.

Counts and money are divided as decimals and rounded once, half away from
zero, then handed out as doubles. A zero divisor or a NULL numerator gives
NULL rather than an error, so an empty group never fails a report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT = "decimal(20,0)"


def pct(num: Column, den: Column, scale: int = 4) -> Column:
    """``100 * num / den`` for counts, rounded to ``scale`` places."""
    return F.round(
        F.try_divide(num.cast(_COUNT) * F.lit(100), den.cast(_COUNT)), scale
    ).cast("double")


def count_ratio(num: Column, den: Column, scale: int = 4) -> Column:
    """A count over a count, rounded to ``scale`` places."""
    return F.round(F.try_divide(num.cast(_COUNT), den.cast(_COUNT)), scale).cast("double")


def money_ratio(num: Column, den: Column, scale: int = 6) -> Column:
    """A decimal amount over a count, rounded to ``scale`` places."""
    return F.round(F.try_divide(num, den.cast(_COUNT)), scale).cast("double")


def mean_of(total: Column, count: Column, scale: int) -> Column:
    """A mean of integers, rounded once: whole steps of the last place are counted in integers."""
    twice = F.nullif(count.cast(_COUNT), F.lit(0)) * F.lit(2)
    halves = F.abs(total.cast(_COUNT)) * F.lit(2 * 10**scale) + count.cast(_COUNT)
    steps = (halves - F.pmod(halves, twice)) / twice
    return F.signum(total) * steps.cast("double") / F.lit(float(10**scale))

