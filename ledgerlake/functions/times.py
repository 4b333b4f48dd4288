"""Helpers for UTC TIMESTAMP_NTZ values. Unlike `date_trunc` or `lit`, none depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, timestamp_add, to_date, unix_micros

EPOCH = datetime(1970, 1, 1)


def timestamp(value: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal, or a typed null for None."""
    return expr(
        f"timestamp_ntz'{value.isoformat()}'"
        if value
        else "cast(null as timestamp_ntz)"
    )


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert Unix epoch seconds to a UTC TIMESTAMP_NTZ."""
    return timestamp_add("SECOND", seconds, timestamp(EPOCH))


def to_utc_ntz(timestamp_col: Column | str) -> Column:
    """Convert a timezone-aware timestamp to the equivalent UTC TIMESTAMP_NTZ."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp_col), timestamp(EPOCH))


def truncate_to_hour(timestamp_col: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp_add(
        "HOUR", hour(timestamp_col), to_date(timestamp_col).cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")
