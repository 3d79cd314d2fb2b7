"""Calendar and duration expressions, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_abbrev(day: Column) -> Column:
    """Three-letter English day name (Mon ... Sun)."""
    return F.date_format(day, "EEE")


def is_weekend_day(day: Column) -> Column:
    """Saturday or Sunday; null for a null day."""
    return F.dayofweek(day).isin(1, 7)


def week_start(day: Column) -> Column:
    """The Monday of the ISO week holding ``day``."""
    return F.date_trunc("week", day).cast("date")


def hour_boundaries_between(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (10:59 to 11:01 is 1).

    Both instants are truncated to the hour, then the difference is taken in
    whole hours; negative when ``end`` is earlier.
    """
    s = F.unix_seconds(F.date_trunc("hour", start))
    e = F.unix_seconds(F.date_trunc("hour", end))
    return ((e - s) / F.lit(3600)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """``end`` minus ``start`` in seconds with microsecond fractions, as double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
