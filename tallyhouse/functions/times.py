"""Epoch-millisecond helpers, independent of the session time zone and the system clock."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    from_utc_timestamp,
    greatest,
    least,
    length,
    lit,
    pmod,
    timestamp_millis,
    try_add,
    unix_millis,
    when,
)

from tallyhouse.functions.numbers import floor_div, truncating_div

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

_TIMESTAMP_RANGE_MS = 2**63 // 1000 - DAY_MS
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERN = rf"\A{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"
_EPOCH_MILLIS_PATTERN = r"\A[0-9]{13}\z"


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def to_epoch_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    return to_millis(dt.replace(tzinfo=dt.tzinfo or timezone.utc) - _EPOCH)


def parse_time(text: Column, time_zone: str = "UTC") -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` or 13-digit epoch string into epoch milliseconds.

    Any other input returns null, so month 13 or February 30 never rolls over into another date.
    """
    zoned = concat(text, lit(f" {time_zone}"))
    return when(
        text.rlike(_DATETIME_PATTERN), unix_millis(zoned.try_cast("timestamp"))
    ).when(text.rlike(_EPOCH_MILLIS_PATTERN), text.try_cast("long"))


def utc_date(ms: Column) -> Column:
    """Return the UTC date, or null if it is out of range (millions of years from the epoch)."""
    return date_from_unix_date(floor_div(ms, DAY_MS).try_cast("int"))


def utc_hour(ms: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(floor_div(ms, HOUR_MS), lit(24)).cast("int")


def to_local_time(ms: Column, time_zone: str) -> Column:
    """Shift a timestamp by the zone's offset at that instant, so its UTC fields show local time."""
    if time_zone == "UTC":
        return ms
    # For values outside the timestamp range, use the offset at the nearest bound.
    clamped = least(greatest(ms, lit(-_TIMESTAMP_RANGE_MS)), lit(_TIMESTAMP_RANGE_MS))
    offset = (
        unix_millis(from_utc_timestamp(timestamp_millis(clamped), time_zone)) - clamped
    )
    return try_add(ms, offset)


def age_at(birthday: Column, as_of: datetime) -> Column:
    """Return the age at ``as_of`` in whole 365-day years.

    ``birthday`` is a date or a timestamp in a format accepted by :func:`parse_time`.
    """
    at_midnight = when(length(birthday) == 10, concat(birthday, lit(" 00:00:00")))
    birth_ms = parse_time(at_midnight.otherwise(birthday))
    return truncating_div(to_epoch_millis(as_of) - birth_ms, 365 * DAY_MS).cast("int")
