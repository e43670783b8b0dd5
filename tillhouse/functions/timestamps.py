"""UTC date and timestamp helpers, independent of the session time zone. Parsers return null on invalid input."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    month,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    when,
    year,
)

from tillhouse.functions.arithmetic import floor_div
from tillhouse.functions.text import is_full_match

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"\d\d:\d\d"
_SECOND_PATTERN = r":\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the fixed-length, epoch-aligned period that contains the timestamp."""
    return floor_div(unix_micros(timestamp), to_micros(length))


def period_start(timestamp: Column | str, length: timedelta) -> Column:
    """Truncate a timestamp to the start of its period, as defined by ``period_number``."""
    return timestamp_micros(period_number(timestamp, length) * to_micros(length))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at which a date starts in UTC."""
    return timestamp_seconds(unix_date(date).cast("long") * 86_400)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a string such as ``2026-09-10 03:36:49.053+00``, which casts back losslessly."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(utc_ntz.cast("string"), lit("+00"))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a ``T`` or space separator. Assumes UTC if there is no offset."""
    with_seconds = concat(substring(text, 1, 16), lit(":00"), substring(text, 17, 6))
    normalized = (
        when(
            is_full_match(
                text, f"{_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}"
            ),
            concat(text, lit("Z")),
        )
        .when(
            is_full_match(
                text,
                f"{_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}{_ZONE_PATTERN}",
            ),
            text,
        )
        .when(
            is_full_match(
                text, f"{_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}{_ZONE_PATTERN}"
            ),
            with_seconds,
        )
        .when(
            is_full_match(text, f"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}"),
            concat(text, lit(":00Z")),
        )
        .when(is_full_match(text, _DATE_PATTERN), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp that has an explicit offset or ``Z`` suffix."""
    return when(
        is_full_match(
            text,
            f"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}(?:{_SECOND_PATTERN})?{_ZONE_PATTERN}",
        ),
        parse_timestamp(text),
    )


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, which requires seconds and a full offset."""
    pattern = rf"{_DATE_PATTERN}[Tt]{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}(?:[Zz]|[+-]\d\d:\d\d)"
    return when(
        is_full_match(text, pattern), translate(text, "tz", "TZ").try_cast("timestamp")
    )


def months_elapsed(start: Column, end: Column) -> Column:
    """Count the calendar month boundaries between two dates, so 31 January to 1 February is one month."""
    return 12 * (year(end) - year(start)) + month(end) - month(start)
