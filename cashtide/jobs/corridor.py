"""Forecast or backtest one corridor directly from a folder of CSV exports.

Quoted fields may span lines unless ``multiline`` is disabled. Both jobs write malformed records
to ``<output>/quarantine`` and warn about them.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cashtide.jobs.payout_ingest import quarantine_records
from cashtide.operators.backtest import compute_pooled_metrics, score_folds
from cashtide.operators.forecasting import predict_history_and_horizon
from cashtide.operators.funding import build_operating_plan
from cashtide.operators.payouts import (
    DESTINATION_KEYS,
    build_corridor_history,
    corridor_series_and_rejected,
)
from cashtide.operators.scoring import COMPONENTS, FORECAST_COLUMNS, floor_forecast
from cashtide.operators.series import get_last_n_days
from cashtide.presets import Corridor
from cashtide.settings import BacktestFolds, ModelSettings
from cashtide.sources.csv_records import CsvFolder
from cashtide.sources.payout_files import read_payout_files
from cashtide.sources.stored import StoredTable


class CorridorForecast(NamedTuple):
    """Output tables of a corridor forecast.

    ``daily_fit`` holds actuals, components and prediction intervals over the history and forecast
    horizon, for plotting.
    """

    daily_fit: StoredTable
    raw: StoredTable
    operating: StoredTable
    quarantine: StoredTable


class CorridorBacktest(NamedTuple):
    """Corridor backtest results. ``metrics`` is one row of error metrics pooled over all folds."""

    metrics: DataFrame
    quarantine: StoredTable


def forecast_corridor(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    corridor: Corridor,
    run_date: date,
    calendar: DataFrame,
    model: ModelSettings = ModelSettings(),
    multiline: bool = True,
    encoding: str = "utf-8",
) -> CorridorForecast:
    """Write the corridor's raw forecast and its operating plan, which numbers Monday as 1."""
    files = CsvFolder(spark, csv_folder, multiline, encoding=encoding)
    series, quarantine = _read_series(files, corridor, output)
    predictions = predict_history_and_horizon(
        build_corridor_history(series, calendar, model), calendar, model
    )
    daily_fit = StoredTable(spark, f"{output}/daily_fit").replace(
        floor_forecast(predictions).selectExpr(
            *DESTINATION_KEYS,
            "ds",
            "y",
            "get(history, int(array_position(history.ds, ds)) - 1).n_rows AS n_rows",
            "size(holiday_names) > 0 AS is_holiday",
            *COMPONENTS,
            *FORECAST_COLUMNS,
        )
    )
    forecast = daily_fit.read()
    raw_forecast = get_last_n_days(
        forecast, DESTINATION_KEYS, model.horizon_days, "step"
    )
    plan = build_operating_plan(forecast, DESTINATION_KEYS, run_date, monday=1)
    return CorridorForecast(
        daily_fit,
        StoredTable(spark, f"{output}/raw").replace(
            raw_forecast.select("ds", *FORECAST_COLUMNS)
        ),
        StoredTable(spark, f"{output}/operating").replace(
            plan.select("ds", "dia_num", "nota", "yhat", "yhat_upper")
        ),
        quarantine,
    )


def backtest_corridor(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    corridor: Corridor,
    folds: BacktestFolds,
    calendar: DataFrame,
    model: ModelSettings = ModelSettings(),
    multiline: bool = True,
    encoding: str = "utf-8",
) -> CorridorBacktest:
    """Refit the corridor model at each cutoff and score it over the following horizon."""
    files = CsvFolder(spark, csv_folder, multiline, encoding=encoding)
    series, quarantine = _read_series(files, corridor, output)
    scored = score_folds(
        build_corridor_history(series, calendar, model), calendar, folds, model
    )
    return CorridorBacktest(compute_pooled_metrics(scored, keys=[]), quarantine)


def _read_series(
    files: CsvFolder, corridor: Corridor, output: str
) -> tuple[DataFrame, StoredTable]:
    series, rejected_df = corridor_series_and_rejected(
        read_payout_files(files), corridor
    )
    return series, quarantine_records(rejected_df, output)
