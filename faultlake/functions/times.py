"""Helpers for timezone-naive timestamps and calendar dates.

Run timestamps have no time zone. Spark's `date_format`, `date_trunc` and `timestamp_diff` convert such values through
the session time zone and shift them around daylight saving transitions, so these helpers avoid those functions.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_MINUTE = 60_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# Group 1 captures the local date and time of an ISO 8601 timestamp, without the optional UTC offset.
_ISO_TIME = r"\A((?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"


def parse_time(text: Column) -> Column:
    """Parse ISO 8601 text as `timestamp_ntz`, or return null if malformed. Any UTC offset is dropped, not applied."""
    return F.regexp_extract(text.cast("string"), _ISO_TIME, 1).try_cast("timestamp_ntz")


def is_time(text: Column) -> Column:
    """Check whether `parse_time` accepts the text, without the cost of a full parse."""
    text = text.cast("string")
    return text.rlike(_ISO_TIME) & F.substring(text, 1, 10).try_cast("date").isNotNull()


def format_time(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp as ISO 8601 text with six fractional digits."""
    text = timestamp.cast("string")
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.concat(
        F.substring(text, 1, 10),
        F.lit("T"),
        F.substring(text, 12, 8),
        F.lit("."),
        fraction,
    )


def as_timestamp_ntz(timestamp: datetime | Column) -> Column:
    """Convert a Python datetime to a `timestamp_ntz` literal. Columns are returned unchanged."""
    return (
        timestamp
        if isinstance(timestamp, Column)
        else F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    )


def date_literal(day: date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def add_millis(timestamp: Column, millis: Column) -> Column:
    return timestamp + F.expr("INTERVAL '0.001' SECOND") * millis


def micros_between(start: Column, end: Column) -> Column:
    """Return the signed microseconds from `start` to `end`, treating every day as 24 hours."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def time_bucket_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing `timestamp`. `duration` is truncated to whole seconds."""
    seconds = (timestamp - as_timestamp_ntz(datetime.min)).cast("bigint")
    return F.floor(seconds / int(duration.total_seconds()))


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before `date_col`."""
    return F.date_sub(date_col, F.weekday(date_col))


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`. Omit either to leave that side unbounded."""

    first: date = date.min
    last: date = date.max


Days = DateRange | Collection[date]
ALL_DAYS = DateRange()


def is_in_days(date_col: Column, days: Days) -> Column:
    """Check whether `date_col` is in `days`, using a predicate that allows partition pruning. Nulls never match."""
    if not isinstance(days, DateRange):
        return date_col.isNotNull() & date_col.isin([date_literal(day) for day in days])
    in_range = date_col.isNotNull()
    if days.first > date.min:
        in_range &= date_col >= date_literal(days.first)
    if days.last < date.max:
        in_range &= date_col <= date_literal(days.last)
    return in_range


def add_days_clamped(day: date, days: int) -> date:
    """Add `days` to `day`, clamping to `date.min` and `date.max`, which some sources use as "no date" sentinels."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def recent_days(today: date, lookback_days: int = 7) -> DateRange:
    """Return an open-ended range starting `lookback_days` before `today`, so today and future dates are included."""
    return DateRange(first=add_days_clamped(today, -lookback_days))
