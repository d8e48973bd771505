"""Strict timestamp parsing and UTC date arithmetic, independent of the session time zone."""

import re
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def parse_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp, returning null if invalid."""
    return F.when(
        text.rlike(rf"^{_TIMESTAMP_PATTERN}\z"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null if invalid."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def day_of_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, returning null on overflow."""
    return F.date_from_unix_date(floor_div(millis, MILLIS_PER_DAY).try_cast("int"))


def hour_of_millis(millis: Column) -> Column:
    """Extract the two-digit UTC hour from epoch milliseconds."""
    return hour_label(F.floor(F.pmod(millis, F.lit(MILLIS_PER_DAY)) / MILLIS_PER_HOUR))


def hour_label(hour: Column) -> Column:
    """Format an hour as a zero-padded string from ``'00'`` to ``'23'``."""
    return F.lpad(hour.cast("string"), 2, "0")


def utc_day(timestamp: Column | str) -> Column:
    """Extract the UTC date from a timestamp."""
    return day_of_millis(F.unix_millis(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Extract the two-digit UTC hour from a timestamp."""
    return hour_of_millis(F.unix_millis(timestamp))


def time_bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket of length ``seconds``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def epoch_to_timestamp(ticks: Column, ticks_per_second: int) -> Column:
    """Convert ticks since the epoch to a timestamp, returning null on overflow."""
    return F.timestamp_micros(
        F.try_multiply(ticks, F.lit(MICROS_PER_SECOND // ticks_per_second))
    )


def epoch_day(day: date) -> int:
    """Return the number of days from 1970-01-01 to ``day``."""
    return (day - date(1970, 1, 1)).days


def parse_date_parameter(text: str) -> date:
    """Parse a ``yyyy-MM-dd`` date parameter, raising ``ValueError`` if invalid."""
    if not re.fullmatch(_DATE_PATTERN, text or ""):
        raise ValueError(f"expected a day as yyyy-MM-dd, got {text!r}")
    return date.fromisoformat(text)


def parse_time_parameter(text: str) -> datetime:
    """Parse a UTC timestamp parameter, raising ``ValueError`` if invalid.

    An underscore may replace the space, for convenience in URLs and shells. A date without a time defaults to midnight.
    """
    normalised = (text or "").replace("_", " ")
    if not re.fullmatch(f"{_TIMESTAMP_PATTERN}|{_DATE_PATTERN}", normalised):
        raise ValueError(f"expected a time as yyyy-MM-dd HH:mm:ss, got {text!r}")
    return datetime.fromisoformat(normalised).replace(tzinfo=UTC)
