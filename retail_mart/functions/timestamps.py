"""Wall-clock timestamp arithmetic that is independent of the session time zone.

`date_trunc`, `timestampdiff` and `unix_timestamp` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. Subtraction, intervals and casts to date do not.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    month,
    rint,
    trunc,
    year,
)

from retail_mart.functions.columns import ColumnOrName, as_column
from retail_mart.schemas import TIMESTAMP

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Return a timestamp literal without a time zone. Dates are interpreted as midnight."""
    return lit(moment.isoformat()).cast(TIMESTAMP)


def is_date_in(column: ColumnOrName, days: Iterable[date | None]) -> Column:
    """Check whether a date is in `days`, where None matches null. Supports any year."""
    date_str = coalesce(as_column(column).cast("date").cast("string"), lit(""))
    return date_str.isin([day.isoformat() if day else "" for day in days])


def duration(days: int = 0, hours: int = 0, minutes: int = 0) -> Column:
    return make_dt_interval(lit(days), lit(hours), lit(minutes))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("long")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    microsecond = expr("INTERVAL 1 MICROSECOND")
    return call_function("div", as_column(end) - as_column(start), microsecond)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS_PER_DAY


def days_to_micros(days: ColumnOrName) -> Column:
    """Convert a `days_between` result back to microseconds, as a decimal for exact summation."""
    return rint(as_column(days) * MICROS_PER_DAY).cast("long").cast("decimal(18,0)")


def month_of(moment: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return trunc(as_column(moment).cast("date"), "month")


def truncate_to_hour(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    midnight = as_column(moment).cast("date").cast(TIMESTAMP)
    return midnight + make_dt_interval(hours=hour(moment))


def period_number(moment: ColumnOrName, seconds: int) -> Column:
    """Return a timestamp's bucket index, for buckets of length `seconds` starting at year 1."""
    return floor(seconds_between(timestamp_ntz_literal(date.min), moment) / seconds)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (year(end) - year(start)) * 12 + month(end) - month(start)
