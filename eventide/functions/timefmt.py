"""Time conversions and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_text(ts: Column, pattern: str = "yyyy-MM-dd", zone: str = "UTC") -> Column:
    """An instant formatted in a named zone (``Asia/Shanghai`` daily folders).

    Sessions run in UTC, so shifting the instant to the zone's wall clock and
    then formatting gives the zone's calendar text on every executor.
    """
    return F.date_format(F.from_utc_timestamp(ts, zone), pattern)


def epoch_millis_to_ts(millis: Column) -> Column:
    """Epoch milliseconds (bigint) to a timestamp; null when out of range."""
    return F.timestamp_micros(F.try_multiply(millis, F.lit(1000)))


def ts_to_epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)
