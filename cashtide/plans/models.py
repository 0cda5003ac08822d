"""Queries for each stage of the demand model: holidays, features, fitting and prediction."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, when

from cashtide.configuration import Configuration
from cashtide.jobs.forecast import forecast_segments
from cashtide.jobs.model_store import fit_wallets, refresh_models, store_models
from cashtide.operators import features
from cashtide.operators.forecasting import (
    predict_history_and_horizon,
    build_registered_histories,
)
from cashtide.operators.holidays import holidays_by_segment, registry_countries
from cashtide.operators.public_holidays import public_holidays
from cashtide.operators.regressors import build_payday_and_inflow_regressors
from cashtide.operators.scoring import (
    COMPONENTS,
    FORECAST_COLUMNS,
    floor_forecast,
    score_saved_models,
)
from cashtide.operators.series import SEGMENT_KEYS, WALLET_KEYS, filter_by_min_history
from cashtide.operators.upkeep import REVIEW_COLUMNS
from cashtide.plans.inputs import Inputs
from cashtide.settings import BAND_WIDTHS, ModelSettings, Period
from cashtide.sources.tables import table_path
from cashtide.sources.workspace import new_scratch_path


def segment_holidays(
    spark: SparkSession, data_dir: str, model: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return the holidays of each segment's countries, flagging those that its model uses."""
    data = Inputs(spark, data_dir)
    return holidays_by_segment(data.registry, data.calendar, model.holiday_mode)


def holiday_calendar_build(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Build the registry countries' public holiday calendar for the period, plus or minus a year.

    A country the holiday library does not support gets one row with a null date and status
    'no_rules'.
    """
    registry = Inputs(spark, data_dir).registry
    countries = registry.select(
        explode(registry_countries("union")).alias("country")
    ).distinct()
    calendar = public_holidays(spark, period.start.year - 1, period.run_date.year + 1)
    status = when(isnull("ds"), "no_rules").otherwise("built")
    return countries.join(calendar, "country", "left").withColumn("status", status)


def trend_changepoints(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return the target scale and candidate trend changepoints of each modelled segment."""
    data = Inputs(spark, data_dir, period)
    registered = data.segment_series.join(data.registry, "segment", "left_semi")
    eligible_series = filter_by_min_history(
        registered, SEGMENT_KEYS, model.min_history_days
    )
    histories = eligible_series.groupBy(*SEGMENT_KEYS).agg(features.collect_history())
    return features.explode_changepoints(
        features.with_trend_basis(histories), SEGMENT_KEYS
    )


def model_feature_frame(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Build the model features for each segment over its history and the forecast horizon."""
    data = Inputs(spark, data_dir, period)
    trend_bases = features.with_trend_basis(_build_segment_histories(data, model))
    days = features.observed_and_future_days(model.horizon_days)
    return features.build_feature_frame(trend_bases, days, data.calendar).selectExpr(
        "segment",
        "ds",
        "y",
        "t",
        "fin_mes",
        *features.WEEKLY_TERMS,
        "holiday_names AS holidays",
    )


def segment_model_fit(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
    output: str | None = None,
) -> DataFrame:
    """Fit one model per segment, store the coefficients and return them."""
    histories = _build_segment_histories(Inputs(spark, data_dir, period), model)
    table = store_models(
        histories, SEGMENT_KEYS, output or new_scratch_path(spark, "models"), model
    )
    return table.read().drop("countries")


def segment_forecast(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Predict segment outflows over the history and horizon, with 80% prediction intervals."""
    data = Inputs(spark, data_dir, period)
    forecast = predict_history_and_horizon(
        _build_segment_histories(data, model), data.calendar, model
    )
    return floor_forecast(forecast).select("segment", "ds", "y", *FORECAST_COLUMNS)


def segment_components(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Decompose daily segment predictions into trend, weekly, holiday and month-edge components."""
    data = Inputs(spark, data_dir, period)
    forecast = predict_history_and_horizon(
        _build_segment_histories(data, model), data.calendar, model
    )
    return forecast.select("segment", "ds", *COMPONENTS, "yhat")


def custom_model_forecast(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
    widths: Sequence[float] = BAND_WIDTHS,
    output: str | None = None,
) -> DataFrame:
    """Fit and store models with extra regressors, then forecast at several interval widths.

    The result includes each regressor's value and effect. The default regressors are paydays and
    lagged deposits.
    """
    ledger = Inputs(spark, data_dir).table("wallet_transactions")
    regressors = model.regressors or build_payday_and_inflow_regressors(
        ledger, period, model.horizon_days
    )
    result = forecast_segments(
        spark,
        table_path(data_dir, "wallet_transactions"),
        output or new_scratch_path(spark, "custom-forecast"),
        period,
        Configuration.from_folder(spark, data_dir),
        replace(model, regressors=regressors),
        widths,
    )
    join_keys = [*regressors.keys, "ds"]
    values = regressors.table.groupBy(*join_keys).agg(
        *(F.max(name).alias(name) for name in regressors.names)
    )
    effects = (
        col("effects")[name].alias(f"{name}_effect") for name in regressors.names
    )
    forecast = result.forecast.read().join(values, join_keys)
    return forecast.select(
        "segment", "ds", "width", *regressors.names, *effects, *FORECAST_COLUMNS
    )


def wallet_fit_health(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
    output: str | None = None,
) -> DataFrame:
    """Fit and store all wallet models, and return each fit's status, iterations and residuals."""
    source = table_path(data_dir, "wallet_transactions")
    output = output or new_scratch_path(spark, "wallet-fits")
    config = Configuration.from_folder(spark, data_dir)
    return fit_wallets(spark, source, output, period, config, model).status.read()


def saved_model_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each valid saved model's forecast over the horizon into its four components."""
    data = Inputs(spark, data_dir)
    scored = score_saved_models(data.saved_models, data.calendar)
    return scored.select("model_id", "ds", *COMPONENTS)


def saved_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid saved model's forecast and 80% prediction interval, without refitting."""
    data = Inputs(spark, data_dir)
    scored = floor_forecast(score_saved_models(data.saved_models, data.calendar))
    return scored.select("model_id", *WALLET_KEYS, "ds", *FORECAST_COLUMNS)


def saved_model_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
    output: str | None = None,
) -> DataFrame:
    """Refit expired or drifted saved models, store the active models, and report refit reasons."""
    data = Inputs(spark, data_dir)
    source = table_path(data_dir, "wallet_transactions")
    output = output or new_scratch_path(spark, "models-in-force")
    active_models = refresh_models(
        spark,
        source,
        data.saved_models,
        output,
        period,
        data.router,
        data.calendar,
        model,
    )
    return (
        floor_forecast(score_saved_models(active_models.read(), data.calendar, model))
        .groupBy(*WALLET_KEYS, "model_id", *REVIEW_COLUMNS, "last_ds")
        .agg(F.sum("yhat").alias("horizon_amount"))
    )


def _build_segment_histories(data: Inputs, model: ModelSettings) -> DataFrame:
    return build_registered_histories(
        data.segment_series, SEGMENT_KEYS, data.registry, data.calendar, model
    )
