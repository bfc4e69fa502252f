"""UTC date and time helpers. All expressions are independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3_600
DAY_S = 86_400
MICROS_PER_SECOND = 1_000_000

_DATETIME_PATTERN = r"^\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
# Epoch seconds for the years 1 to 9999.
_VALID_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 datetime as a timestamp, defaulting to UTC; null if invalid."""
    # Spark resolves the zone `Z` much faster than `+00:00`, which most rows use.
    utc_text = F.concat(F.substring_index(text, "+", 1), F.lit("Z"))
    zoned_text = F.when(
        text.rlike(_DATETIME_PATTERN + r"(?:\+00:00|)\z"), utc_text
    ).when(text.rlike(_DATETIME_PATTERN + _TIMEZONE_PATTERN + r"\z"), text)
    return zoned_text.try_cast("timestamp_ltz")


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(*_VALID_EPOCH_RANGE), seconds))


def floor_to(value: Column, step: Column | int) -> Column:
    """Round the integer `value` down to a multiple of `step`."""
    return value - F.pmod(value, step)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / DAY_S).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    day = utc_day(instant)
    return F.date_sub(day, F.weekday(day))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(instant), DAY_S) / HOUR_S).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds between two timestamps, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def span_days(start: Column | str, end: Column | str) -> Column:
    """Count the UTC calendar days from `start` to `end`, inclusive."""
    return F.datediff(utc_day(end), utc_day(start)) + 1


def year_start_epoch(year: int) -> int:
    """Return the start of a UTC year in epoch seconds."""
    if year < 1970:
        raise ValueError(f"a cutoff year cannot lie before 1970, got {year}")
    return calendar.timegm((year, 1, 1, 0, 0, 0))


def year_start(year: Column) -> Column:
    """Return the start of a UTC year in epoch seconds. Column version of `year_start_epoch`."""
    return F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("long") * DAY_S


def iso_to_epoch(iso_string: str) -> int:
    """Convert an ISO 8601 date or datetime job argument to epoch seconds, defaulting to UTC."""
    parsed = datetime.fromisoformat(iso_string)
    return int(parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).timestamp())


def iso_to_timestamp(iso_string: str) -> Column:
    """Parse like `iso_to_epoch`, returning a timestamp literal."""
    return F.timestamp_seconds(F.lit(iso_to_epoch(iso_string)))
