"""Arithmetic on TIMESTAMP_NTZ values that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime | str) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def millis_to_interval(millis: Column | int) -> Column:
    """Convert milliseconds to an interval that can be added to a timestamp."""
    return F.expr("INTERVAL '0.001' SECOND") * millis


def interval_to_millis(interval: Column) -> Column:
    """Convert an interval to milliseconds, preserving the fractional part."""
    return (_interval_to_seconds(interval) * 1000).cast("double")


def as_instant(ts: Column) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC and return a TIMESTAMP, the type that watermarks require."""
    return F.timestamp_seconds(
        _interval_to_seconds(ts - timestamp_literal("1970-01-01"))
    )


def epoch_micros(ts: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return F.unix_micros(as_instant(ts))


def truncate_to_hour(ts: Column) -> Column:
    """Truncate ``ts`` to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(19,6)")
