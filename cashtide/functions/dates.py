"""Date and timestamp expressions. Dates are in UTC regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofmonth,
    floor,
    greatest,
    last_day,
    lit,
    trunc,
    unix_seconds,
    weekday,
    when,
)

from cashtide.functions.columns import ColumnOrName, as_column

FRIDAY = 4
SECONDS_PER_DAY = 86_400
MONTH_EDGE_DAYS = 3

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def utc_day(time: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a literal, so that filters on it push down to the scan."""
    return lit(f"{day.isoformat()} 00:00:00Z").cast("timestamp_ltz")


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_edge(day: ColumnOrName) -> Column:
    """Return 1 for the first and last three days of a month, when salaries are paid, else 0."""
    is_month_start = dayofmonth(day) <= MONTH_EDGE_DAYS
    is_month_end = datediff(last_day(day), day) < MONTH_EDGE_DAYS
    return (is_month_start | is_month_end).cast("int")


def day_of_week(day: ColumnOrName, monday_index: int = 0) -> Column:
    """Return the day of the week, numbered from ``monday_index`` for Monday."""
    return weekday(day) + monday_index


def is_weekend(day: ColumnOrName) -> Column:
    return weekday(day) > FRIDAY


def weekday_on_or_before(day: ColumnOrName) -> Column:
    """Roll weekend dates back to the preceding Friday, leaving weekdays unchanged."""
    return date_sub(day, greatest(weekday(day) - FRIDAY, lit(0)))


def format_iso_date(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM-dd."""
    return as_column(day).cast("string")


def parse_day(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc_time(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null if invalid."""
    text = as_column(text)
    matches_format = text.rlike(rf"\A{_ISO_DATE_PATTERN} \d\d:\d\d:\d\d\z")
    return when(matches_format, concat(text, lit("Z")).try_cast("timestamp_ltz"))
