"""Strict timestamp parsing and date/time arithmetic in UTC."""

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelstream.functions.text import full_match

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}"


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 config value as a UTC datetime, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def in_time_range(timestamp: Column, start: datetime | None, end: datetime) -> Column:
    """Check whether a timestamp is in ``[start, end)``; no lower bound if ``start`` is None."""
    before_end = timestamp < F.lit(end)
    return before_end if start is None else (timestamp >= F.lit(start)) & before_end


def seconds_between(start: Column, end: Column) -> Column:
    """Count the second boundaries between two timestamps: 00.900 to 02.100 gives 2."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Truncate a timestamp to whole seconds and add ``seconds``."""
    return F.timestamp_seconds(F.unix_seconds(timestamp) + seconds)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_minute(timestamp: Column) -> Column:
    """Truncate a timestamp to the minute."""
    return add_seconds(timestamp, -F.pmod(F.unix_seconds(timestamp), F.lit(60)))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` that holds its UTC wall-clock time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp_ltz``. Inverse of :func:`to_utc_ntz`."""
    return F.concat(timestamp_ntz.cast("string"), F.lit("Z")).cast("timestamp_ltz")


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp to millisecond precision; null if invalid.

    Fractional seconds are optional. The time defaults to midnight and the time zone to UTC.
    """
    datetime_pattern = rf"{_DATE}T{_TIME}(\.\d{{1,9}})?"
    zoned_text = (
        F.when(full_match(text, rf"{datetime_pattern}(Z|[+-]\d{{2}}:?\d{{2}})"), text)
        .when(full_match(text, datetime_pattern), F.concat(text, F.lit("Z")))
        .when(full_match(text, _DATE), F.concat(text, F.lit("T00:00:00Z")))
    )
    return _parse_timestamp_millis(zoned_text)


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp to millisecond precision; null if invalid.

    The date, time and UTC offset (Z or +/-HH:mm) are all required.
    """
    pattern = rf"{_DATE}T{_TIME}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})"
    return _parse_timestamp_millis(F.when(full_match(text, pattern), text))


def parse_local(text: Column, zone: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSS`` as local time in the given time zone; null if invalid.

    Nonexistent times in a daylight saving gap are invalid. Ambiguous times in an overlap resolve
    to the earlier instant.
    """
    zone = ZoneInfo(zone).key
    zoned_text = F.when(
        full_match(text, rf"{_DATE} {_TIME}\.\d{{3}}"), F.concat(text, F.lit("Z"))
    )
    local_timestamp = zoned_text.try_cast("timestamp_ltz")
    utc_timestamp = F.to_utc_timestamp(local_timestamp, zone)
    return F.when(
        F.from_utc_timestamp(utc_timestamp, zone) == local_timestamp, utc_timestamp
    )


def parse_status(text: Column, parsed: Column) -> Column:
    """Return 'missing' if the text is null, 'invalid' if it failed to parse, and 'ok' otherwise."""
    return (
        F.when(text.isNull(), "missing")
        .when(parsed.isNull(), "invalid")
        .otherwise("ok")
    )


def _parse_timestamp_millis(zoned_text: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(zoned_text.try_cast("timestamp_ltz")))
