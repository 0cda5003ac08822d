"""Forecast and backtest segments with user-supplied regressors and prediction interval widths."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cashtide.configuration import Configuration
from cashtide.jobs.extract import read_cashouts
from cashtide.jobs.model_store import store_fits
from cashtide.operators import backtest
from cashtide.operators.scoring import (
    FORECAST_COLUMNS,
    floor_forecast,
    score_saved_models,
    with_bands,
)
from cashtide.operators.series import SEGMENT_KEYS, segment_series
from cashtide.settings import BAND_WIDTHS, BacktestFolds, ModelSettings, Period
from cashtide.sources.ledger import LedgerSource
from cashtide.sources.stored import StoredTable

# Key columns that can identify a series in a model table.
MODEL_KEYS = ("model_id", "id_wallet", "segment")


class Forecast(NamedTuple):
    models: StoredTable
    status: StoredTable
    forecast: StoredTable


def forecast_segments(
    spark: SparkSession,
    source: LedgerSource,
    output: str,
    period: Period,
    config: Configuration,
    model: ModelSettings = ModelSettings(),
    widths: Sequence[float] = BAND_WIDTHS,
) -> Forecast:
    """Write ``<output>/models`` and ``/status``, then score the saved models into ``/forecast``."""
    series = segment_series(
        read_cashouts(spark, source, period, config.router), config.router
    )
    fits = store_fits(series, SEGMENT_KEYS, output, config, model)
    scored = score_models(
        fits.models.read(), f"{output}/forecast", config.calendar, model, widths
    )
    return Forecast(*fits, scored)


def score_models(
    saved_models: DataFrame,
    output: str,
    calendar: DataFrame,
    model: ModelSettings = ModelSettings(),
    widths: Sequence[float] = BAND_WIDTHS,
) -> StoredTable:
    """Score saved models over the forecast horizon, without refitting, and overwrite the table.

    The output has one row per model, day and ``width``, floored at 0. ``effects`` maps each
    regressor to its monetary contribution. Pass different future regressor values to score
    another scenario with the same models.
    """
    scored = score_saved_models(saved_models, calendar, model)
    if "effects" not in scored.columns:
        scored = scored.selectExpr("*", "CAST(map() AS map<string, double>) AS effects")
    keys = [name for name in MODEL_KEYS if name in saved_models.columns]
    forecast = floor_forecast(with_bands(scored, widths))
    return StoredTable(saved_models.sparkSession, output).replace(
        forecast.select(*keys, "ds", "width", "effects", *FORECAST_COLUMNS)
    )


def backtest_segments(
    series: DataFrame,
    output: str,
    config: Configuration,
    folds: BacktestFolds,
    model: ModelSettings = ModelSettings(),
) -> StoredTable:
    """Overwrite the table with daily backtest results for each registered segment and fold."""
    histories = backtest.build_segment_histories(
        series, config.registry, config.calendar, model
    )
    scored = backtest.score_folds(histories, config.calendar, folds, model)
    return StoredTable(series.sparkSession, output).replace(
        scored.select(
            "segment", "cutoff", "ds", "y", *FORECAST_COLUMNS, "error_abs", "error_pct"
        )
    )
