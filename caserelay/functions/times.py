"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert these values using the
session time zone, which shifts them around DST transitions. These expressions avoid that.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime, as stored in the tables."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def timestamp_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal in UTC."""
    return F.lit(as_utc(moment).isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def millis_between(start: Column, end: Column) -> Column:
    """Return the number of whole milliseconds from ``start`` to ``end``."""
    return (seconds_between(start, end) * 1000).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / 86_400


def hour_number(moment: Column) -> Column:
    """Return the index of the hour containing ``moment``, counted from the epoch."""
    return F.unix_date(moment.cast("date")) * 24 + F.hour(moment)


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp for an hour index from :func:`hour_number`."""
    return timestamp_literal(EPOCH) + F.make_dt_interval(hours=epoch_hour.cast("int"))


def period_number(moment: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing ``moment``, counted from the epoch."""
    epoch_seconds = F.floor(seconds_between(timestamp_literal(EPOCH), moment)).cast(
        "bigint"
    )
    return F.floor(epoch_seconds / duration.total_seconds())
