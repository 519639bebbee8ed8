"""Helpers for TIMESTAMP_NTZ and TIMESTAMP columns, all independent of the session time zone.

A *timestamp string* is `YYYY-MM-DD`, optionally followed by `T` or a space, `HH:MM:SS`, a fraction of up to six
digits and `Z` or an offset such as `+07:00`. It must be a valid date and time.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_substr,
    timestamp_micros,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_MINUTES_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_PATTERN = rf"[T ]{_HOURS_MINUTES_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?"
# Validates the full timestamp string but matches only the part before the offset.
_TIMESTAMP_NTZ_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:\z|{_TIME_PATTERN}(?=(?:Z|[+-]{_HOURS_MINUTES_PATTERN})?\z))"
)
_OFFSET_PATTERN = rf"[+-]{_HOURS_MINUTES_PATTERN}\z"


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a timestamp string as TIMESTAMP_NTZ, ignoring any offset. Return null on invalid input."""
    return regexp_substr(text, lit(_TIMESTAMP_NTZ_PATTERN)).try_cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp string as TIMESTAMP, assuming UTC if it has no offset. Return null on invalid input."""
    offset = regexp_substr(text, lit(_OFFSET_PATTERN)).try_cast(
        "interval hour to minute"
    )
    offset_minutes = coalesce(offset.cast("bigint"), lit(0))
    return timestamp_micros(
        to_epoch_micros(parse_timestamp_ntz(text)) - offset_minutes * MICROS_PER_MINUTE
    )


def start_of_day(day: date) -> Column:
    return lit(day.isoformat()).cast("timestamp_ntz")


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP, interpreting it as UTC."""
    return timestamp_seconds(
        (timestamp_ntz - start_of_day(date(1970, 1, 1))).cast("decimal(18,6)")
    )


def to_epoch_micros(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since 1970-01-01 00:00:00."""
    return unix_micros(ntz_to_utc_timestamp(timestamp_ntz))


def to_epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to seconds since 1970-01-01 00:00:00, dropping fractional seconds."""
    return unix_seconds(ntz_to_utc_timestamp(timestamp_ntz))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    seconds = unix_micros(timestamp).cast("decimal(19,0)") / MICROS_PER_SECOND
    return start_of_day(date(1970, 1, 1)) + seconds.cast("interval second")


def week_start(column: str | Column) -> Column:
    """Return the Monday on or before the given date or timestamp."""
    return trunc(to_date(column), "week")


def in_date_range(column: str, first_day: date | None, last_day: date | None) -> Column:
    """Build an inclusive date range filter that allows predicate pushdown. None leaves that end unbounded."""
    condition = col(column).isNotNull()
    if first_day:
        condition &= col(column) >= start_of_day(first_day)
    if last_day:
        condition &= col(column) < start_of_day(last_day) + timedelta(days=1)
    return condition
