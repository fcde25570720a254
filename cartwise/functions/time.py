"""Event-time parsing and time-zone independent calendar parts.

Raw event times are text in exactly one format, ``yyyy-MM-dd HH:mm:ss UTC``.
Anything else (empty text, ``NaT``, ``2023-10-1``, other layouts) is not a
valid time. Parsing with the zone pattern gives the correct instant whatever
the session time zone is; hours and weekdays are taken from epoch seconds so
they are UTC values in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout of a raw event time, as a regular expression and
# as the datetime pattern used to parse it.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss z"

SECONDS_PER_DAY = 86400


def parse_event_time(text: Column) -> Column:
    """Timestamp of a valid raw event time, null for anything else."""
    parsed = F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN))
    return F.when(text.rlike(EVENT_TIME_REGEX), parsed)


def is_valid_event_time(text: Column) -> Column:
    """True when the text is a valid raw event time (false for null)."""
    return F.coalesce(parse_event_time(text).isNotNull(), F.lit(False))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_seconds(ts)


def utc_hour(ts: Column) -> Column:
    """Hour of the day (0-23) in UTC."""
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Day of the week in UTC, Monday 0 to Sunday 6 (1970-01-01 was a Thursday)."""
    days = F.floor(epoch_seconds(ts) / SECONDS_PER_DAY)
    return F.pmod(days + 3, F.lit(7)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end) / 1e6


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    secs = epoch_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
