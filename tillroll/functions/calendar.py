"""Calendar arithmetic used by the reports, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sunday_week(ts: str | Column) -> Column:
    """Week of the year with weeks starting on Sunday.

    Days before the year's first Sunday are week 0, so weeks run 0..53 and
    no week crosses a year boundary.
    """
    d = _c(ts)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def iso_year_week(ts: str | Column) -> Column:
    """ISO week-numbering year * 100 + ISO week, e.g. 202352."""
    d = F.to_date(_c(ts))
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def month_label(ts: str | Column) -> Column:
    """'yyyy-MM' text of a timestamp."""
    return F.date_format(_c(ts), "yyyy-MM")


def months_index(ts: str | Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    d = _c(ts)
    return F.year(d) * 12 + F.month(d) - 1


def whole_months_between(start: str | Column, end: str | Column) -> Column:
    """Complete months from ``start`` to ``end``.

    A month is complete when ``end`` reaches the same day of month and time of
    day as ``start``; this is the usual calendar difference, not Spark's
    ``months_between`` rounding.
    """
    s, e = _c(start), _c(end)
    raw = months_index(e) - months_index(s)
    s_rest = F.struct(F.dayofmonth(s), F.date_format(s, "HH:mm:ss.SSSSSS"))
    e_rest = F.struct(F.dayofmonth(e), F.date_format(e, "HH:mm:ss.SSSSSS"))
    return (raw - F.when(e_rest < s_rest, 1).otherwise(0)).cast("int")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (23 hours is 0 days)."""
    return F.extract(F.lit("DAY"), _c(end) - _c(start)).cast("int")


def calendar_days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar-day difference between the dates of two timestamps."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))
