"""Calendar attributes computed from a date (ISO-8601 weeks, English day names)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_week(col: Column | str) -> Column:
    """ISO-8601 week number: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(_c(col))


def iso_year(col: Column | str) -> Column:
    """ISO-8601 week-numbering year: the year of the Thursday of the date's week."""
    return F.year(F.date_add(_c(col), 3 - F.weekday(_c(col))))


def day_name(col: Column | str) -> Column:
    """English weekday name in title case (Monday ... Sunday)."""
    return F.date_format(_c(col), "EEEE")


def date_key(col: Column | str) -> Column:
    """yyyyMMdd integer key of a date."""
    c = _c(col)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def is_weekend(col: Column | str) -> Column:
    return F.weekday(_c(col)) >= 5
