"""Evaluate saved wallet models against the ledger and refit expired or drifted ones."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    isnull,
    max_by,
    struct,
    when,
)

from cashtide.operators.features import future_days, pack_histories
from cashtide.operators.fitting import fit_models
from cashtide.operators.scoring import floor_forecast, predict, filter_usable_models
from cashtide.operators.series import WALLET_KEYS
from cashtide.settings import PLAN_DAYS, ModelSettings
from cashtide.sources.workspace import materialize

REVIEW_COLUMNS = ("observed_days", "days_scored", "days_outside", "reason", "action")

_SERIES_KEYS = list(WALLET_KEYS)
_FIT_COLUMNS = ("first_ds", "last_ds", "y_scale", "fit")


def get_latest_models(models: DataFrame) -> DataFrame:
    """Return the latest usable model per wallet and segment, by ``last_ds`` then ``model_id``."""
    latest = max_by(struct("*"), struct("last_ds", "model_id"))
    return (
        filter_usable_models(models)
        .groupBy(*WALLET_KEYS)
        .agg(latest.alias("model"))
        .select("model.*")
    )


def review_models(
    models: DataFrame,
    series: DataFrame,
    calendar: DataFrame,
    run_date: date,
    model: ModelSettings,
) -> DataFrame:
    """Add the ``REVIEW_COLUMNS`` to ``models``, which must hold one model per series.

    ``reason`` is 'expired' if the model's horizon ends before the plan does, otherwise 'drifted'
    if over half of the observed days in the horizon fall outside the prediction interval.
    ``action`` is 'kept' if ``reason`` is null, 'too_short' if the series has too little history
    to fit, and 'refitted' otherwise.
    """
    forecast = floor_forecast(
        predict(models, future_days(model.horizon_days), calendar, model)
    )
    intervals = forecast.select(*WALLET_KEYS, "ds", "yhat_lower", "yhat_upper")
    day_counts = (
        series.join(intervals, [*WALLET_KEYS, "ds"], "left")
        .groupBy(*WALLET_KEYS)
        .agg(
            count("*").alias("observed_days"),
            count("yhat_upper").alias("days_scored"),
            expr("count_if(y NOT BETWEEN yhat_lower AND yhat_upper) AS days_outside"),
        )
    )
    has_expired = date_add("last_ds", model.horizon_days) < run_date + timedelta(
        PLAN_DAYS - 1
    )
    has_drifted = expr("2 * days_outside > days_scored")
    action = (
        when(isnull("reason"), "kept")
        .when(col("observed_days") < model.min_history_days, "too_short")
        .otherwise("refitted")
    )
    return (
        models.join(day_counts, _SERIES_KEYS, "left")
        .fillna(0, ["observed_days", "days_scored", "days_outside"])
        .withColumn("reason", when(has_expired, "expired").when(has_drifted, "drifted"))
        .withColumn("action", action)
    )


def refit_flagged_models(
    reviewed: DataFrame, series: DataFrame, calendar: DataFrame, model: ModelSettings
) -> DataFrame:
    """Return all reviewed models, refitting those marked 'refitted' with the same id and holidays.

    If a refit fails, the existing model is retained and its action is set to 'failed'.
    """
    flagged = reviewed.filter("action = 'refitted'")
    flagged_series = series.join(
        flagged.select(*WALLET_KEYS, "countries"), _SERIES_KEYS
    )
    fitted = fit_models(
        pack_histories(flagged_series, WALLET_KEYS, calendar, model.regressors), model
    )
    fitted = materialize(fitted.select(*WALLET_KEYS, *_FIT_COLUMNS)).filter(
        "fit IS NOT NULL"
    )
    refitted = flagged.drop(*_FIT_COLUMNS).join(fitted, _SERIES_KEYS)
    refitted = refitted.withColumn("fit", col("fit").dropFields("objective"))
    retained = reviewed.join(fitted, _SERIES_KEYS, "left_anti").replace(
        "refitted", "failed", "action"
    )
    return retained.unionByName(refitted, allowMissingColumns=True)
