"""Dates and hours in UTC, whatever the session time zone."""

from pyspark.sql import Column, functions as F

HOUR = 3_600_000_000  # in microseconds


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to the hour."""
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / HOUR) * HOUR).cast("long"))


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (24 * HOUR)).cast("int"))
