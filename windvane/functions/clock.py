"""UTC date arithmetic and ISO-8601 parsing and formatting, based on epoch microseconds."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    regexp_replace,
    right,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Matches a date, a time with up to six fractional digits, and Z or a UTC offset.
ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"


def now() -> datetime:
    """Return the current system time in UTC."""
    return datetime.now(UTC)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def last_full_week(as_of: datetime) -> tuple[datetime, datetime]:
    """Return the ``[start, end)`` bounds of the last complete Monday-to-Sunday UTC week."""
    today = to_utc(as_of).date()
    end = start_of_day(today - timedelta(days=today.weekday()))
    return end - timedelta(days=7), end


def timestamp_lit(dt: datetime) -> Column:
    """Return a timestamp literal."""
    return lit(to_utc(dt))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` microseconds since the epoch."""
    return floor_div(unix_micros(timestamp), period_micros)


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` precedes ``start``."""
    return unix_micros(end) - unix_micros(start)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_micros(period_number(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC calendar date."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def hours_of_day_mask(timestamp: Column | str) -> Column:
    """Aggregate timestamps into a 24-bit mask of the UTC hours of day present."""
    hour = pmod(period_number(timestamp, HOUR), 24).cast("int")
    return bit_or(call_function("shiftleft", lit(1), hour))


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with a UTC offset. Return null for any other string.

    Spark's cast alone is too lenient about the format and rejects offsets beyond 18 hours.
    """
    wall_clock = regexp_replace(text, r"[+-]\d\d:\d\d$", "Z").try_cast("timestamp")
    offset = (
        right(text, lit(6)).try_cast("interval hour to minute").cast("long") * MINUTE
    )
    fallback = timestamp_micros(unix_micros(wall_clock) - offset)
    return when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        coalesce(text.try_cast("timestamp"), fallback),
    )


def format_instant(timestamp: Column | str) -> Column:
    """Format in UTC, like ``2024-03-04T00:53:00+00:00``, adding a six-digit fraction if nonzero."""
    micros_of_day = pmod(unix_micros(timestamp), DAY)
    fraction = micros_of_day % SECOND
    time_text = format_string(
        "T%02d:%02d:%02d",
        floor(micros_of_day / HOUR),
        floor(micros_of_day % HOUR / MINUTE),
        floor(micros_of_day % MINUTE / SECOND),
    )
    fraction_text = when(fraction > 0, format_string(".%06d", fraction)).otherwise("")
    return concat(
        utc_date(timestamp).cast("string"), time_text, fraction_text, lit("+00:00")
    )
