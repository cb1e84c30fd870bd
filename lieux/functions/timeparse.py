"""Timestamp parsing that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_utc(col: str | Column) -> Column:
    """Parse a date, a local timestamp (taken as UTC) or a timestamp with an offset.

    Unparseable text gives null.
    """
    s = F.trim(F.col(col) if isinstance(col, str) else col)
    date_only = s.rlike(r"^\d{4}-\d{2}-\d{2}$")
    has_zone = s.rlike(r"(Z|[+-]\d{2}(:?\d{2})?)$") & s.rlike(r"[T ]\d")
    return (F.when(date_only, F.try_to_timestamp(F.concat(s, F.lit("T00:00:00Z"))))
            .when(has_zone, F.try_to_timestamp(s))
            .otherwise(F.try_to_timestamp(F.concat(s, F.lit("Z")))))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole elapsed days from ``start`` to ``end`` (floor of seconds / 86400)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour containing ``ts``."""
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_us) * hour_us)
