"""Parse and format timestamps in UTC, regardless of the session time zone."""

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-](?:(?:0\d|1[0-7])(?::[0-5]\d)?|18(?::00)?))"
_TIME_TEXT = rf"{_DATE}(?:[T ]{_TIME_OF_DAY}{_ZONE}?)?"
_ZONED_DATETIME = rf"{_DATE}T{_TIME_OF_DAY}(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[(T| )HH:mm:ss[.fraction][zone]]``, returning null for any other format.

    The zone defaults to UTC and the time to midnight. Fractional seconds are truncated to microseconds.
    """
    zoned_text = (
        when(text.rlike(rf"\A{_DATE}[T ]{_TIME_OF_DAY}{_ZONE}\z"), text)
        .when(text.rlike(rf"\A{_DATE}\z"), concat(text, lit("T00:00:00Z")))
        .when(text.rlike(rf"\A{_DATE}[T ]{_TIME_OF_DAY}\z"), concat(text, lit("Z")))
    )
    return zoned_text.try_cast("timestamp")


def parse_datetime(text: str) -> datetime:
    """Parse a Python string using the rules of :func:`parse_time`, raising ``ValueError`` if it is invalid."""
    if not re.fullmatch(_TIME_TEXT, text, re.ASCII):
        raise ValueError(f"unreadable time: {text!r}")
    dt = datetime.fromisoformat(text)
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def parse_epoch_micros(text: str) -> int:
    """Parse a timestamp string to epoch microseconds, even if its offset puts it outside years 1 to 9999."""
    return (parse_datetime(text) - EPOCH) // timedelta(microseconds=1)


def format_iso_millis(micros: int) -> str:
    """Format epoch microseconds as a Python string matching :func:`iso_millis`."""
    # The Gregorian calendar repeats every 400 years, so any year can be mapped into Python's supported range.
    cycles, remainder = divmod(micros, 146_097 * MICROS_PER_DAY)
    dt = EPOCH + timedelta(microseconds=remainder)
    year = dt.year + 400 * cycles
    return f"{'+' if year > 9999 else ''}{year:04d}-{dt:%m-%dT%H:%M:%S}.{dt.microsecond // 1000:03d}Z"


def is_zoned_datetime(text: Column) -> Column:
    """Check for a valid ``yyyy-MM-ddTHH:mm:ss[.fraction]`` followed by ``Z``, ``+hh:mm`` or ``-hh:mm``."""
    return (
        text.rlike(rf"\A{_ZONED_DATETIME}\z")
        & text.substr(1, 10).try_cast("date").isNotNull()
    )


def to_instant(value: Column, data_type: DataType) -> Column:
    """Convert a string, date or timestamp to ``TIMESTAMP``, treating values without a time zone as UTC."""
    if isinstance(data_type, StringType):
        return parse_time(value)
    if isinstance(data_type, DateType):
        return timestamp_micros(unix_date(value).cast("bigint") * MICROS_PER_DAY)
    if isinstance(data_type, TimestampNTZType):
        return timestamp_micros(timestamp_diff("MICROSECOND", expr(_EPOCH_NTZ), value))
    return value


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return _micros_to_ntz(unix_micros(timestamp))


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return to_utc_ntz(timestamp).cast("date")


def iso_millis(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601, truncated to milliseconds, e.g. ``2026-04-01T09:30:00.000Z``."""
    # Setting the lowest bit makes the cast emit all six fractional digits without changing the millisecond.
    text = _micros_to_ntz(unix_micros(timestamp).bitwiseOR(1)).cast("string")
    return regexp_replace(text, r" (.{12})\d{3}", "T$1Z")


def format_timestamp_micros(timestamp: Column) -> Column:
    """Format a timestamp with microsecond precision, e.g. ``2026-04-10 23:59:16.5004+00``."""
    return concat(to_utc_ntz(timestamp).cast("string"), lit("+00"))


def floor_time(timestamp: Column, interval_micros: Column | int) -> Column:
    """Round a timestamp down to the start of its interval, with intervals aligned to UTC midnight."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def shift_time(timestamp: Column, micros: Column | int) -> Column:
    """Add microseconds to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def _micros_to_ntz(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH_NTZ))
