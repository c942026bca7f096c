"""Time expressions: local wall time, hour buckets and device clocks.

Readings store the stations' local wall time in a timestamp column whose
fields are read in a UTC session.  The station network keeps a fixed
offset of six hours behind UTC (Central America, no daylight saving).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset of station local time from UTC.
LOCAL_ZONE = "-06:00"

# ISO-8601 date and time: 'T' or a space between them, optional fraction of
# a second, optional zone as Z or +hh:mm / -hh:mm.
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

TS_TEXT_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


def to_local_time(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Render a UTC instant as the stations' local wall time."""
    return F.from_utc_timestamp(instant, zone)


def parse_device_time(text: Column) -> Column:
    """Read an ISO-8601 device clock as a UTC instant; unreadable text gives null.

    Text without a zone is taken as UTC whatever the session zone is.
    """
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME_PATTERN), zoned.try_cast("timestamp"))


def hour_bucket(ts: Column) -> Column:
    """Floor a timestamp to its hour."""
    return F.date_trunc("hour", ts)


def hours(n: int) -> Column:
    """A day-time interval of ``n`` hours."""
    return F.make_dt_interval(hours=F.lit(n))


def hour_index(ts: Column) -> Column:
    """Whole hours since the epoch, for range frames measured in hours."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("long")


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal from a naive wall-time ``datetime``.

    Built from text so the value does not depend on the Python process's
    own time zone; Catalyst folds it into a literal that reaches scans.
    """
    return F.lit(value.strftime(TS_TEXT_FORMAT)).cast("timestamp")


def ts_text(ts: Column) -> Column:
    """Timestamp as text with microseconds, for exact driver-side values."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def parse_ts_text(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.strptime(text, TS_TEXT_FORMAT)


def floor_hour(value: dt.datetime) -> dt.datetime:
    return value.replace(minute=0, second=0, microsecond=0)
