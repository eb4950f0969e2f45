"""Time windows and calendar parts of TIMESTAMP_NTZ columns.

Report windows are written as date strings meaning midnight, and each bound is
either inclusive or exclusive. ``TimeRange`` keeps that distinction, so a closed
range keeps only the first instant of its last day, as the analyses intend. The
column is compared as a timestamp and never cast to a date, which keeps the
predicate pushable into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal; a bare date means its midnight."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


@dataclass(frozen=True)
class TimeRange:
    """A window on a timestamp column; either bound may be missing."""

    lo: str | None = None
    hi: str | None = None
    lo_inclusive: bool = True
    hi_inclusive: bool = False

    @classmethod
    def before(cls, hi: str) -> "TimeRange":
        return cls(None, hi, True, False)

    @classmethod
    def half_open(cls, lo: str, hi: str) -> "TimeRange":
        return cls(lo, hi, True, False)

    @classmethod
    def open(cls, lo: str, hi: str) -> "TimeRange":
        return cls(lo, hi, False, False)

    @classmethod
    def closed(cls, lo: str, hi: str) -> "TimeRange":
        return cls(lo, hi, True, True)

    def contains(self, col: str | Column) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        cond = F.lit(True)
        if self.lo is not None:
            lo = ts_literal(self.lo)
            cond = cond & ((c >= lo) if self.lo_inclusive else (c > lo))
        if self.hi is not None:
            hi = ts_literal(self.hi)
            cond = cond & ((c <= hi) if self.hi_inclusive else (c < hi))
        return cond


def sunday_week(col: str | Column) -> Column:
    """Week of the year, 0 to 53, weeks starting on Sunday.

    Days before the year's first Sunday are week 0 and week n starts on the
    year's n-th Sunday, so a week spanning New Year is split in two.
    ``weekofyear`` (ISO weeks) is a different numbering.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("int")


def weekday_monday0(col: str | Column) -> Column:
    """Day of the week, 0 for Monday to 6 for Sunday."""
    c = F.col(col) if isinstance(col, str) else col
    return F.weekday(c)


def period_label(col: str | Column, cutover: str, before: str, after: str) -> Column:
    """``before`` for times earlier than ``cutover``, ``after`` from it on."""
    c = F.col(col) if isinstance(col, str) else col
    cut = ts_literal(cutover)
    return F.when(c < cut, F.lit(before)).when(c >= cut, F.lit(after))


def hour_start(col: str | Column) -> Column:
    """The clock hour of a TIMESTAMP_NTZ value, built from its wall-clock parts.

    ``date_trunc`` works on session-time-zone timestamps, so on a day when
    clocks skip an hour it would move NTZ times of the skipped hour; building
    the hour from its date parts never involves a time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0).cast("decimal(8,6)")
    )


def month_key(col: str | Column) -> Column:
    """'yyyy-MM' of a TIMESTAMP_NTZ value, from its wall-clock parts."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_string("%04d-%02d", F.year(c), F.month(c))
