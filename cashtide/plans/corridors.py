"""Queries that ingest CSV payout exports and forecast payouts per provider and destination."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.jobs.payout_ingest import ingest_payouts
from cashtide.operators import payouts
from cashtide.operators.backtest import score_folds
from cashtide.operators.features import pack_histories
from cashtide.operators.forecasting import predict_history_and_horizon, fit_and_forecast
from cashtide.operators.scoring import COMPONENTS, FORECAST_COLUMNS, floor_forecast
from cashtide.operators.series import filter_by_min_history, with_month_edge
from cashtide.plans.inputs import Inputs
from cashtide.presets import Corridor
from cashtide.settings import BacktestFolds, ModelSettings
from cashtide.sources.schemas import PAYOUT_HEADER
from cashtide.sources.workspace import new_scratch_path


def payout_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed payout and quarantine tables, and return every data line with its status."""
    lines = Inputs(spark, data_dir).payout_lines
    ingest_result = ingest_payouts(lines, output or new_scratch_path(spark, "payouts"))
    valid = ingest_result.payouts.read().selectExpr(
        "file_id", "line_no", "'ok' AS status", *PAYOUT_HEADER
    )
    rejected = ingest_result.quarantine.read().selectExpr(
        "file_id", "line_no", "'rejected' AS status"
    )
    return valid.unionByName(rejected, allowMissingColumns=True)


def provider_country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals and counts of bank and crypto payouts per provider and destination."""
    return payouts.provider_country_totals(Inputs(spark, data_dir).payouts)


def corridor_daily_series(
    spark: SparkSession, data_dir: str, corridor: Corridor = Corridor()
) -> DataFrame:
    """Sum daily payouts across all providers of one corridor (Colombia by default)."""
    series = payouts.corridor_series(Inputs(spark, data_dir).payout_lines, corridor)
    return with_month_edge(series).select("ds", "y", "fin_mes")


def corridor_fitted_vs_actual(
    spark: SparkSession,
    data_dir: str,
    corridor: Corridor = Corridor(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return the corridor's actuals, predictions and intervals over its history and horizon."""
    predictions = _predict_corridor(Inputs(spark, data_dir), corridor, model)
    return floor_forecast(predictions).select("ds", "y", *FORECAST_COLUMNS)


def corridor_components(
    spark: SparkSession,
    data_dir: str,
    corridor: Corridor = Corridor(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Decompose daily predictions into trend, weekday, holiday and month-edge components."""
    return _predict_corridor(Inputs(spark, data_dir), corridor, model).selectExpr(
        "ds", "fin_mes", "size(holiday_names) > 0 AS is_holiday", *COMPONENTS, "yhat"
    )


def corridor_raw_forecast(
    spark: SparkSession,
    data_dir: str,
    corridor: Corridor = Corridor(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return the corridor's forecast and bounds, before weekend amounts are rolled into Fridays."""
    data = Inputs(spark, data_dir)
    forecast = fit_and_forecast(
        _build_history(data, corridor, model), data.calendar, model
    )
    return forecast.select("ds", *FORECAST_COLUMNS)


def corridor_backtest_days(
    spark: SparkSession,
    data_dir: str,
    corridor: Corridor = Corridor(),
    folds: BacktestFolds = BacktestFolds(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Refit the corridor model at each cutoff and return the error for each holdout day."""
    data = Inputs(spark, data_dir)
    scored = score_folds(
        _build_history(data, corridor, model), data.calendar, folds, model
    )
    return scored.select("cutoff", "ds", "y", "yhat", "error_abs", "error_pct")


def all_corridors_forecast(
    spark: SparkSession, data_dir: str, model: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit and forecast one model for each provider and destination with sufficient history."""
    data = Inputs(spark, data_dir)
    keys = payouts.PROVIDER_COUNTRY_KEYS
    series = payouts.provider_country_series(data.payouts)
    eligible_series = filter_by_min_history(series, keys, model.min_history_days)
    histories = pack_histories(eligible_series, keys, data.calendar, model.regressors)
    return fit_and_forecast(histories, data.calendar, model).selectExpr(
        *keys, "ds", "n_days AS observed_days", *FORECAST_COLUMNS
    )


def _build_history(data: Inputs, corridor: Corridor, model: ModelSettings) -> DataFrame:
    series = payouts.corridor_series(data.payout_lines, corridor)
    return payouts.build_corridor_history(series, data.calendar, model)


def _predict_corridor(
    data: Inputs, corridor: Corridor, model: ModelSettings
) -> DataFrame:
    return predict_history_and_horizon(
        _build_history(data, corridor, model), data.calendar, model
    )
