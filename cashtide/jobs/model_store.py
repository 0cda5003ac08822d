"""Persist and refresh fitted models so downstream jobs can score them without refitting."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from cashtide.configuration import Configuration
from cashtide.jobs.extract import read_cashouts
from cashtide.operators.fitting import fit_models
from cashtide.operators.forecasting import fit_registered_series
from cashtide.operators.routing import Router
from cashtide.operators.series import WALLET_KEYS, wallet_series
from cashtide.operators.upkeep import (
    REVIEW_COLUMNS,
    get_latest_models,
    refit_flagged_models,
    review_models,
)
from cashtide.settings import ModelSettings, Period
from cashtide.sources.ledger import LedgerSource
from cashtide.sources.stored import StoredTable
from cashtide.sources.workspace import materialize, stage

logger = logging.getLogger(__name__)

STATUSES = ("fitted", "too_short", "failed")

_MODEL_COLUMNS = ("n_days", "first_ds", "last_ds", "y_scale", "fit.*", "countries")


class FitResult(NamedTuple):
    models: StoredTable
    status: StoredTable


def store_models(
    histories: DataFrame,
    keys: Sequence[str],
    output: str,
    model: ModelSettings = ModelSettings(),
) -> StoredTable:
    """Overwrite the table with one row of coefficients per series, for ``score_saved_models``."""
    models = fit_models(histories, model).select(*keys, *_MODEL_COLUMNS)
    return StoredTable(histories.sparkSession, output).replace(models)


def store_fits(
    series: DataFrame,
    keys: Sequence[str],
    output: str,
    config: Configuration,
    model: ModelSettings = ModelSettings(),
) -> FitResult:
    """Fit every series in a registered segment. A failed fit does not abort the run.

    Fitted models are written to ``<output>/models``. ``<output>/status`` has one row per series,
    with either its convergence and in-sample error metrics or the reason it has no model.
    The metadata of both tables holds a count for each of the ``STATUSES``.
    """
    spark = series.sparkSession
    observation = Observation()
    counts = (
        count_if(col("health.status") == status).alias(status) for status in STATUSES
    )
    fits = fit_registered_series(series, keys, config.registry, config.calendar, model)
    fits = stage(fits.observe(observation, *counts), "fits")
    diagnostics = fits.selectExpr(
        *keys,
        "n_days AS observed_days",
        "health.status",
        "health.error",
        "nvl2(fit, y_scale, NULL) AS y_scale",
        "health.iterations",
        "fit.objective",
        "health.rmse",
        "health.max_residual",
        "health.worst_ds",
    )
    status_table = StoredTable(spark, f"{output}/status").replace(
        diagnostics, observation.get
    )
    if observation.get["failed"]:
        logger.warning(
            "%d series could not be fitted; see %s",
            observation.get["failed"],
            status_table.path,
        )
    models = fits.filter("fit IS NOT NULL").select(*keys, *_MODEL_COLUMNS)
    return FitResult(
        StoredTable(spark, f"{output}/models").replace(models, observation.get),
        status_table,
    )


def fit_wallets(
    spark: SparkSession,
    source: LedgerSource,
    output: str,
    period: Period,
    config: Configuration,
    model: ModelSettings = ModelSettings(),
) -> FitResult:
    """Run ``store_fits`` for every known wallet in each registered segment."""
    cashouts = read_cashouts(spark, source, period, config.router, "id_wallet")
    return store_fits(
        wallet_series(cashouts, config.router), WALLET_KEYS, output, config, model
    )


def refresh_models(
    spark: SparkSession,
    source: LedgerSource,
    saved_models: DataFrame,
    output: str,
    period: Period,
    router: Router,
    calendar: DataFrame,
    model: ModelSettings = ModelSettings(),
) -> StoredTable:
    """Overwrite the table with the active model for each wallet and segment that has a usable one.

    The latest saved model is kept unless it has expired or drifted, in which case it is refitted
    if there is enough history. The output has the saved model columns plus the review columns,
    so it can be scored or used as input to the next refresh.
    """
    series = wallet_series(
        read_cashouts(spark, source, period, router, "id_wallet"), router
    )
    latest_models = materialize(get_latest_models(saved_models))
    series = materialize(series.join(latest_models, list(WALLET_KEYS), "left_semi"))
    reviewed = materialize(
        review_models(latest_models, series, calendar, period.run_date, model)
    )
    active_models = refit_flagged_models(reviewed, series, calendar, model)
    saved_columns = [
        "model_id",
        *WALLET_KEYS,
        "holiday_country",
        "first_ds",
        "last_ds",
        "y_scale",
    ]
    return StoredTable(spark, output).replace(
        active_models.select(*saved_columns, "fit.*", *REVIEW_COLUMNS)
    )
