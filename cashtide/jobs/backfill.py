"""Backfill funding plans for past run dates using point-in-time data."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, lit

from cashtide.configuration import Configuration
from cashtide.functions.dates import utc_day, utc_midnight
from cashtide.jobs.extract import read_cashouts
from cashtide.operators.funding import build_plan_with_failures
from cashtide.operators.routing import Router
from cashtide.operators.series import roll_up_daily_totals, routed_totals
from cashtide.settings import ModelSettings, Period
from cashtide.sources.ledger import LedgerSource
from cashtide.sources.stored import StoredTable
from cashtide.sources.workspace import materialize

_SERIES_KEYS = ("run_date", "segment")


def get_plan_table(spark: SparkSession, output: str, run_date: date) -> StoredTable:
    return StoredTable(spark, f"{output}/run_date={run_date}")


def backfill_plans(
    spark: SparkSession,
    source: LedgerSource,
    output: str,
    run_dates: Sequence[date],
    config: Configuration,
    start: date = Period.start,
    model: ModelSettings = ModelSettings(),
) -> list[date]:
    """Write a plan for each run date without a committed plan, and return those dates.

    All missing dates share one ledger scan and are fitted in parallel. Segments omitted from a
    plan because their fit failed are listed under ``failed`` in its metadata.
    """
    missing_dates = [
        day
        for day in sorted(set(run_dates))
        if not get_plan_table(spark, output, day).exists()
    ]
    if not missing_dates:
        return []
    period = Period(start, missing_dates[-1])
    cashouts_df = read_cashouts(spark, source, period, config.router, "dat_posted")
    posted_df = cashouts_df.filter(col("dat_posted") < utc_midnight(period.run_date))
    series = build_point_in_time_series(posted_df, config.router, missing_dates)
    plans, failures = build_plan_with_failures(
        series, _SERIES_KEYS, config.registry, config.calendar, col("run_date"), model
    )
    plans = materialize(plans.drop("nota"))
    for day in missing_dates:
        metadata = {
            "failed": [
                failure for failure in failures if failure["run_date"] == str(day)
            ]
        }
        get_plan_table(spark, output, day).replace(
            plans.filter(col("run_date") == day), metadata
        )
    return missing_dates


def build_point_in_time_series(
    cashouts_df: DataFrame, router: Router, run_dates: Sequence[date]
) -> DataFrame:
    """Build segment series for each run date from cash-outs both made and posted before it."""
    with_known_date = cashouts_df.withColumn(
        "known_ds", greatest("ds", utc_day("dat_posted"))
    )
    as_of_totals = (
        routed_totals(with_known_date, router, ["segment", "known_ds"])
        .withColumn("run_date", explode(lit(list(run_dates))))
        .filter("known_ds < run_date")
    )
    return roll_up_daily_totals(as_of_totals, _SERIES_KEYS)


def read_plans(
    spark: SparkSession, output: str, run_dates: Sequence[date]
) -> DataFrame:
    """Read and union the stored plans for the given run dates."""
    plans = (
        get_plan_table(spark, output, day).read() for day in sorted(set(run_dates))
    )
    return reduce(DataFrame.unionByName, plans)
