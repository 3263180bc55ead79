"""Date and timestamp helpers.

Raw timestamps have no time zone and represent UTC. Jobs process them as ``timestamp_ntz``, which is
independent of the session time zone, and convert them to instants only for output.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions.columns import ColumnLike, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)

_DAY_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def time_literal(time: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def elapsed(start: ColumnLike, end: ColumnLike, unit: timedelta) -> Column:
    """Return the number of whole units between two ``timestamp_ntz`` values.

    ``timestamp_diff`` is avoided because it would apply the session time zone's daylight saving rules.
    """
    return F.call_function("div", as_column(end) - as_column(start), F.lit(unit))


def fractional_days(start: ColumnLike, end: ColumnLike) -> Column:
    return elapsed(start, end, MICROSECOND) / (DAY / MICROSECOND)


def as_instant(time: ColumnLike) -> Column:
    """Convert a ``timestamp_ntz`` to an instant, interpreting it as UTC."""
    return F.timestamp_micros(elapsed(time_literal(EPOCH), time, MICROSECOND))


def as_utc_time(instant: ColumnLike) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC; the inverse of :func:`as_instant`."""
    return time_literal(EPOCH) + F.lit(MICROSECOND) * F.unix_micros(instant)


def parsed_time(text: ColumnLike) -> Column:
    """Parse strictly as ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``, returning null for anything else."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_DAY_PATTERN}( {_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: ColumnLike) -> Column:
    """Parse strictly as ``yyyy-MM-dd``, returning null for anything else."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DAY_PATTERN}\z"), text.try_cast("date"))


def day_of(time: ColumnLike) -> Column:
    return as_column(time).cast("date")


def month_of(time: ColumnLike) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(day_of(time), "month")


def split_date_range(
    start_date: date, end_date: date, chunk_days: int
) -> list[tuple[date, date]]:
    """Split a date range into consecutive chunks of at most ``chunk_days`` days. All bounds are inclusive."""
    chunk_starts = (
        start_date + timedelta(offset)
        for offset in range(0, (end_date - start_date).days + 1, chunk_days)
    )
    return [
        (start, start + timedelta(min(chunk_days - 1, (end_date - start).days)))
        for start in chunk_starts
    ]
