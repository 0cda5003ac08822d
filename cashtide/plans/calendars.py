"""Payout queries that use holiday calendars built from the ``holiday_rules`` table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from cashtide.operators.demand import compute_holiday_payouts
from cashtide.operators.features import pack_histories
from cashtide.operators.forecasting import fit_and_forecast
from cashtide.operators.holiday_rules import build_rule_calendar
from cashtide.operators.holidays import destination_countries
from cashtide.operators.payouts import DESTINATION_KEYS
from cashtide.operators.scoring import FORECAST_COLUMNS
from cashtide.operators.series import daily_totals, filter_by_min_history
from cashtide.plans.inputs import Inputs
from cashtide.presets import DESTINATION_CODES
from cashtide.settings import ModelSettings, Period
from cashtide.sources.workspace import stage


def rule_holiday_payouts(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Return actual and baseline payouts for each rule-based holiday in the period's years."""
    data = Inputs(spark, data_dir, period)
    calendar = build_rule_calendar(
        data.table("holiday_rules"), period.start.year, period.run_date.year
    )
    return compute_holiday_payouts(_build_destination_series(data), calendar, period)


def destination_forecast(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Forecast payouts for each destination in the ledger using its own holiday rules."""
    data = Inputs(spark, data_dir, period)
    horizon_end = period.run_date + timedelta(model.horizon_days)
    calendar = build_rule_calendar(
        data.table("holiday_rules"), period.start.year, horizon_end.year
    )
    calendar = stage(calendar, "calendar")
    series = filter_by_min_history(
        _build_destination_series(data), DESTINATION_KEYS, model.min_history_days
    )
    histories = pack_histories(series, DESTINATION_KEYS, calendar, model.regressors)
    forecast = fit_and_forecast(histories, calendar, model)
    return forecast.select(
        *DESTINATION_KEYS, "ds", "holiday_names", "holidays", *FORECAST_COLUMNS
    )


def _build_destination_series(data: Inputs) -> DataFrame:
    series = daily_totals(
        data.cashouts.filter(isnotnull(*DESTINATION_KEYS)), DESTINATION_KEYS
    )
    return series.withColumn(
        "countries", destination_countries(*DESTINATION_KEYS, DESTINATION_CODES)
    )
