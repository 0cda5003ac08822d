"""Backtest queries for evaluating and tuning the segment and wallet models."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cashtide.jobs.forecast import backtest_segments
from cashtide.operators import backtest
from cashtide.operators.forecasting import build_registered_histories
from cashtide.operators.regressors import build_payday_and_inflow_regressors
from cashtide.operators.series import SEGMENT_KEYS, WALLET_KEYS
from cashtide.plans.inputs import Inputs
from cashtide.settings import BAND_WIDTHS, BacktestFolds, ModelSettings, Period
from cashtide.sources.workspace import new_scratch_path


def backtest_fold_rows(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    folds: BacktestFolds = BacktestFolds(),
) -> DataFrame:
    """Split each segment's daily series into training and holdout sets for each cutoff."""
    return backtest.fold_rows(
        Inputs(spark, data_dir, period).segment_series, SEGMENT_KEYS, folds
    )


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    folds: BacktestFolds = BacktestFolds(),
) -> DataFrame:
    """Compute per-fold errors of the same-weekday average used as the model's baseline."""
    return backtest.score_weekday_baseline(
        backtest_fold_rows(spark, data_dir, period, folds), SEGMENT_KEYS
    )


def segment_backtest_metrics(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    folds: BacktestFolds = BacktestFolds(),
    model: ModelSettings = ModelSettings(),
    output: str | None = None,
) -> DataFrame:
    """Write each segment's scored backtest days and return its pooled MAE, MAPE and RMSE."""
    data = Inputs(spark, data_dir, period)
    output = output or new_scratch_path(spark, "scored-days")
    scored_table = backtest_segments(
        data.segment_series, output, data.config, folds, model
    )
    return backtest.compute_pooled_metrics(scored_table.read(), SEGMENT_KEYS)


def segment_band_coverage(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    folds: BacktestFolds = BacktestFolds(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compute backtest coverage and cash shortfall for each segment's 80% prediction interval."""
    data = Inputs(spark, data_dir, period)
    scored = backtest.score_folds(
        _build_histories(data, model), data.calendar, folds, model
    )
    return backtest.compute_band_coverage(scored, SEGMENT_KEYS)


def band_width_coverage(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    folds: BacktestFolds = BacktestFolds(),
    model: ModelSettings = ModelSettings(),
    widths: Sequence[float] = BAND_WIDTHS,
) -> DataFrame:
    """Compute backtest coverage of the 50, 80 and 95% intervals, to choose each segment's width."""
    data = Inputs(spark, data_dir, period)
    scored = backtest.score_folds(
        _build_histories(data, model), data.calendar, folds, model
    )
    return backtest.compute_coverage_by_width(scored, SEGMENT_KEYS, widths)


def regressor_backtest(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    folds: BacktestFolds = BacktestFolds(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Test whether each regressor (default: paydays and lagged deposits) reduces segment errors."""
    data = Inputs(spark, data_dir, period)
    if model.regressors is None:
        default_regressors = build_payday_and_inflow_regressors(
            data.table("wallet_transactions"), period, folds.horizon_days
        )
        model = replace(model, regressors=default_regressors)
    histories = _build_histories(data, model)
    return backtest.compare_regressors(
        histories, SEGMENT_KEYS, data.calendar, folds, model
    )


def wallet_backtest_metrics(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    folds: BacktestFolds = BacktestFolds(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compare the model for each wallet and segment against a mean baseline."""
    data = Inputs(spark, data_dir, period)
    min_days = model.min_history_days
    series = backtest.repartition_series(data.wallet_series, WALLET_KEYS)
    histories = build_registered_histories(
        series, WALLET_KEYS, data.registry, data.calendar, model
    )
    scored = backtest.score_folds(histories, data.calendar, folds, model, min_days)
    return backtest.compare_to_mean_baseline(scored, WALLET_KEYS)


def prior_scale_tuning(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    folds: BacktestFolds = BacktestFolds(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compare each segment's backtest errors across five trend prior scales and flag the best."""
    data = Inputs(spark, data_dir, period)
    histories = _build_histories(data, model)
    errors = backtest.compare_prior_scales(
        histories, SEGMENT_KEYS, data.calendar, folds, model
    )
    return errors.withColumn("prior_scale", col("prior_scale").cast("decimal(4,3)"))


def holiday_mode_comparison(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    folds: BacktestFolds = BacktestFolds(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compare each segment's errors using holidays from all, the last or none of its countries."""
    data = Inputs(spark, data_dir, period)
    return backtest.compare_holiday_modes(
        data.segment_series, data.registry, data.calendar, folds, model
    )


def _build_histories(data: Inputs, model: ModelSettings) -> DataFrame:
    return backtest.build_segment_histories(
        data.segment_series, data.registry, data.calendar, model
    )
