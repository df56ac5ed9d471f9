"""UTC date and time helpers, computed from epoch offsets so that results do not depend on the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division. Unlike ``floor(a / b)``, this never converts to a double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.floor(
        F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def micros_of_day(instant: Column | str) -> Column:
    """Return the microseconds since UTC midnight."""
    return F.pmod(F.unix_micros(instant), F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND))


def day_start(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def cut_to_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def cut_to_millis(instant: Column | str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(instant))


def add_duration(instant: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Unlike a day interval, this is unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def within_dates(
    instant: str, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a timestamp column falls in an inclusive UTC date range. Pass None to omit either bound.

    This is a plain range predicate on the column, so it is pushed down to the scan.
    """
    in_range = F.lit(True)
    if start_date is not None:
        in_range &= F.col(instant) >= datetime.combine(start_date, time.min, UTC)
    if end_date is not None:
        in_range &= F.col(instant) < datetime.combine(
            end_date + timedelta(days=1), time.min, UTC
        )
    return in_range


def utc_now() -> datetime:
    """Return the current UTC time truncated to milliseconds, the precision of the curated table."""
    now = datetime.now(UTC)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)
