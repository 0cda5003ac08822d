"""Fit models and generate forecasts for any number of daily series at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cashtide.operators.features import (
    future_days,
    observed_and_future_days,
    pack_histories,
)
from cashtide.operators.fitting import fit_models
from cashtide.operators.holidays import with_registry_countries
from cashtide.operators.scoring import floor_forecast, predict
from cashtide.operators.series import filter_by_min_history
from cashtide.settings import ModelSettings


def build_registered_histories(
    series: DataFrame,
    keys: Sequence[str],
    registry: DataFrame,
    calendar: DataFrame,
    model: ModelSettings,
) -> DataFrame:
    """Pack the series in registered segments that have enough history, with their holidays."""
    eligible = filter_by_min_history(series, keys, model.min_history_days)
    registered = with_registry_countries(eligible, registry, model.holiday_mode)
    return pack_histories(registered, keys, calendar, model.regressors)


def fit_registered_series(
    series: DataFrame,
    keys: Sequence[str],
    registry: DataFrame,
    calendar: DataFrame,
    model: ModelSettings,
) -> DataFrame:
    """Return ``fit`` and ``health`` for all series in registered segments, including short ones."""
    registered = with_registry_countries(series, registry, model.holiday_mode)
    histories = pack_histories(registered, keys, calendar, model.regressors)
    return fit_models(histories, model, model.min_history_days).drop(
        "history", "changepoint_days"
    )


def fit_and_forecast(
    histories: DataFrame, calendar: DataFrame, model: ModelSettings
) -> DataFrame:
    """Fit each series and forecast the horizon after its last observed day, floored at 0."""
    models = fit_models(histories, model)
    return floor_forecast(
        predict(models, future_days(model.horizon_days), calendar, model)
    )


def predict_history_and_horizon(
    histories: DataFrame, calendar: DataFrame, model: ModelSettings
) -> DataFrame:
    """Fit each series and return unfloored in-sample and future predictions alongside ``y``."""
    models = fit_models(histories, model)
    return predict(
        models, observed_and_future_days(model.horizon_days), calendar, model
    )
