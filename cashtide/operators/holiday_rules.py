"""Generate holiday calendars for any country and year range from a ``holiday_rules`` table.

A rule is anchored on a fixed date or on Easter Sunday, adds ``offset_days``, and rolls forward to
its ``weekday`` if set. A weekend holiday may be observed on another day, given by ``observance``:

    nearest     on the Friday before a Saturday, and the Monday after a Sunday
    sunday      on the Monday after a Sunday
    next_free   on the next weekday that is not already a holiday
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    format_string,
    isnull,
    lit,
    sequence,
    when,
    year,
)

from cashtide.functions.dates import is_weekend
from cashtide.operators.public_holidays import easter_sunday

NATIONWIDE = ("public",)
OBSERVED_SUFFIX = " (observed)"

_HOLIDAY_COLUMNS = ["country", "ds", "holiday"]


def build_rule_calendar(
    rules: DataFrame,
    first_year: int,
    last_year: int,
    scopes: Sequence[str] = NATIONWIDE,
) -> DataFrame:
    """Build a ``holiday_calendar`` for the given years from the rules matching ``scopes``.

    Add the 'bank' scope to get all days on which no transfer can be made. A holiday observed on
    another day has a row for both dates. Duplicate holidays are removed. A rule produces no row in
    a year where its date does not exist, or if its date is incomplete or its anchor is unknown.
    Dates are filtered by the year they fall in, regardless of which year's rule produced them.
    """
    bounds = date(first_year - 1, 1, 1), date(last_year + 1, 12, 31)
    holidays = _resolve_rule_dates(rules.filter(col("scope").isin(*scopes)), *bounds)
    shift = """CASE WHEN weekday(ds) = 6 AND observance IN ('nearest', 'sunday') THEN 1
                    WHEN weekday(ds) = 5 AND observance = 'nearest' THEN -1 END"""
    shifted = holidays.withColumn("ds", expr(f"ds + {shift}")).dropna(subset="ds")
    resolved = holidays.select(_HOLIDAY_COLUMNS).union(_with_observed_suffix(shifted))
    pending = holidays.filter((col("observance") == "next_free") & is_weekend("ds"))
    calendar = resolved.union(
        _with_observed_suffix(_shift_to_next_free_weekday(pending, resolved, *bounds))
    )
    return calendar.filter(year("ds").between(first_year, last_year)).distinct()


def _resolve_rule_dates(
    rules: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Resolve rules to unshifted holiday dates in the date range, each with its ``observance``."""
    offset_days = "coalesce(offset_days, 0)"
    offset_years = f"int({offset_days} / 365.2425)"
    years = f"sequence({start_date.year - 1} - {offset_years}, {end_date.year + 1} - {offset_years})"
    active_rules = rules.selectExpr("*", f"explode({years}) AS year").filter(
        "year BETWEEN greatest(first_year, 1) AND least(last_year, 9999)"
    )
    fixed_date = format_string("%04d-%d-%d", "year", "month", "day").try_cast("date")
    anchor = col("anchor")
    base_date = when(anchor == "date", fixed_date).when(
        anchor == "easter", easter_sunday("year")
    )
    return (
        active_rules.withColumn("start", base_date + expr(offset_days))
        .withColumn(
            "ds", expr("start + coalesce(pmod(weekday - weekday(start), 7), 0)")
        )
        .filter(col("ds").between(start_date, end_date))
        .select(*_HOLIDAY_COLUMNS, "observance")
        .distinct()
    )


def _shift_to_next_free_weekday(
    pending: DataFrame, resolved: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Move each pending holiday to the next free weekday not assigned to an earlier holiday.

    Holidays are ordered by date and name, and each country's free weekdays are numbered. The nth
    holiday gets free weekday n plus the running maximum of skipped days, so no loop is needed.
    """
    all_dates = explode(sequence(lit(start_date), lit(end_date)))
    free_weekdays = (
        pending.select("country")
        .distinct()
        .withColumn("ds", all_dates)
        .filter(~is_weekend("ds"))
        .join(resolved, ["country", "ds"], "left_anti")
    )
    by_day = Window.partitionBy("country").orderBy("ds", "holiday")
    pending_count = count("holiday").over(by_day)
    is_free = isnull("holiday")
    running_counts = free_weekdays.unionByName(
        pending, allowMissingColumns=True
    ).withColumns({"queued": pending_count, "passed": count_if(is_free).over(by_day)})
    max_skipped = F.max(when(~is_free, expr("passed + 1 - queued"))).over(by_day)
    free_day_index = when(is_free, col("passed")).otherwise(col("queued") + max_skipped)
    return (
        running_counts.withColumn("number", free_day_index)
        .groupBy("country", "number")
        .agg(
            F.max(when(is_free, col("ds"))).alias("ds"),
            F.max("holiday").alias("holiday"),
        )
        .dropna()
    )


def _with_observed_suffix(holidays: DataFrame) -> DataFrame:
    return holidays.select("country", "ds", concat("holiday", lit(OBSERVED_SUFFIX)))
