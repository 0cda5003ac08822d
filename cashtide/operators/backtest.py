"""Rolling-origin backtests with one row per series and fold, parallelised across series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    size,
    transform,
    weekday,
    when,
    zip_with,
)

from cashtide.functions.columns import with_columns_no_pushdown
from cashtide.functions.money import ratio
from cashtide.operators import accuracy
from cashtide.operators.features import collect_history, observed_days, pack_histories
from cashtide.operators.fitting import fit_models
from cashtide.operators.holidays import (
    registry_countries,
    with_holiday_names,
    with_registry_countries,
)
from cashtide.operators.scoring import predict, with_bands
from cashtide.operators.series import SEGMENT_KEYS
from cashtide.session import get_shuffle_partitions
from cashtide.settings import HOLIDAY_MODES, MIN_FIT_DAYS, BacktestFolds, ModelSettings

PRIOR_SCALES = (0.001, 0.01, 0.03, 0.1, 0.5)
BASELINE_WEEKS = 4


def split_folds(
    histories: DataFrame, folds: BacktestFolds, min_days: int = MIN_FIT_DAYS
) -> DataFrame:
    """Return one row per series and ``cutoff``, with ``history`` truncated at the cutoff.

    ``holdout`` contains the observed days within the horizon after the cutoff. Folds with an empty
    holdout or fewer than ``min_days`` training days are dropped.
    """
    trainable_df = histories.withColumn("cutoff", explode(lit(folds.cutoffs))).filter(
        f"get(history, {min_days - 1}).ds <= cutoff"
    )
    in_horizon = f"datediff(day.ds, cutoff) BETWEEN 1 AND {folds.horizon_days}"
    folds_df = with_columns_no_pushdown(
        trainable_df.withColumnRenamed("history", "all_days"),
        history=expr("filter(all_days, day -> day.ds <= cutoff)"),
        holdout=expr(f"filter(all_days, day -> {in_horizon})"),
    )
    return folds_df.drop("all_days").filter("size(holdout) > 0")


def _within_forecast_sql(folds: BacktestFolds) -> str:
    """Return a SQL predicate that checks whether ``day`` is within the forecast horizon.

    The forecast starts after the last training day, so it can end before the holdout does.
    """
    return f"datediff(day.ds, element_at(history, -1).ds) <= {folds.horizon_days}"


def fold_rows(
    series: DataFrame, keys: Sequence[str], folds: BacktestFolds
) -> DataFrame:
    """Return one row per fold and day, with its ``role`` and whether it is ``scored``."""

    def tag_days_sql(days_column: str, role: str, scored_sql: str) -> str:
        return f"""transform({days_column}, day ->
            struct(day.ds AS ds, '{role}' AS role, day.y AS y, {scored_sql} AS scored))"""

    train_sql = tag_days_sql("history", "train", "false")
    holdout_sql = tag_days_sql("holdout", "holdout", _within_forecast_sql(folds))
    folds_df = split_folds(series.groupBy(*keys).agg(collect_history()), folds)
    return folds_df.selectExpr(
        *keys, "cutoff", f"inline(concat({train_sql}, {holdout_sql}))"
    )


def repartition_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition series by key across all shuffle partitions before packing them for a backtest.

    Each series is small but needs many model fits. By default, Spark would coalesce partitions by
    data size and run the fits on a fraction of the cores. This replaces the packing step's shuffle.
    """
    return series.repartition(get_shuffle_partitions(series.sparkSession), *keys)


def build_segment_histories(
    series: DataFrame, registry: DataFrame, calendar: DataFrame, model: ModelSettings
) -> DataFrame:
    """Build backtest histories for the registered segments, regardless of history length."""
    registered_df = with_registry_countries(series, registry, model.holiday_mode)
    return pack_histories(
        repartition_series(registered_df, SEGMENT_KEYS),
        SEGMENT_KEYS,
        calendar,
        model.regressors,
    )


def score_folds(
    histories: DataFrame,
    calendar: DataFrame,
    folds: BacktestFolds,
    model: ModelSettings = ModelSettings(),
    min_days: int = MIN_FIT_DAYS,
) -> DataFrame:
    """Refit at each cutoff and compute daily holdout errors from the unclipped predictions.

    Scales, changepoints and regressor standardisation use only the training days, which prevents
    leakage from after the cutoff. ``training_mean`` provides a naive baseline prediction.
    """
    scorable_df = (
        split_folds(histories, folds, min_days)
        .filter(f"exists(holdout, day -> {_within_forecast_sql(folds)})")
        .selectExpr(
            "*",
            f"filter(holdout, day -> {_within_forecast_sql(folds)}) AS scored",
            "aggregate(history, 0D, (sum, day) -> sum + day.y) / size(history) AS training_mean",
        )
    )
    models_df = fit_models(scorable_df, model)
    return accuracy.with_forecast_errors(
        predict(models_df, observed_days("scored"), calendar, model)
    )


def _count_scored_folds() -> Column:
    return count_distinct("cutoff").alias("folds")


def compute_pooled_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute MAE, MAPE and RMSE per series, pooled over the days of all its folds."""
    return scored_df.groupBy(*keys).agg(
        *accuracy.error_metric_aggregates(), _count_scored_folds()
    )


def compare_to_mean_baseline(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare the model's MAE per series with a baseline that predicts the training mean."""
    metrics_df = scored_df.groupBy(*keys).agg(
        _count_scored_folds(),
        accuracy.days_evaluated(),
        accuracy.mae().alias("mae"),
        expr("avg(abs(y - training_mean)) AS baseline_mae"),
    )
    return metrics_df.withColumn("model_wins", col("mae") < col("baseline_mae"))


def compute_band_coverage(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute prediction interval coverage and the upper bound's shortfall per series."""
    return scored_df.groupBy(*keys).agg(
        accuracy.days_evaluated(),
        expr("avg(int(y BETWEEN yhat_lower AND yhat_upper)) AS coverage"),
        expr("count_if(y > greatest(yhat_upper, 0)) AS short_days"),
        expr("sum(greatest(y - greatest(yhat_upper, 0), 0)) AS shortfall"),
    )


def compute_coverage_by_width(
    scored_df: DataFrame, keys: Sequence[str], widths: Sequence[float]
) -> DataFrame:
    """Run ``compute_band_coverage`` for each interval ``width`` without refitting."""
    return compute_band_coverage(with_bands(scored_df, widths), [*keys, "width"])


def score_weekday_baseline(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score a baseline that predicts each weekday's recent mean, per fold of ``fold_rows``.

    Weekdays missing from a fold's training data fall back to the fold's overall training mean.
    """
    fold_window = Window.partitionBy(*keys, "cutoff")
    weekday_window = Window.partitionBy(*keys, "cutoff", "weekday")
    train_y = when(col("role") == "train", col("y"))
    recent_y = when(col("recency") <= BASELINE_WEEKS, train_y)
    prediction = coalesce(
        ratio(
            F.sum(recent_y).over(weekday_window), count(recent_y).over(weekday_window)
        ),
        ratio(F.sum(train_y).over(fold_window), count(train_y).over(fold_window)),
    )
    recency_window = weekday_window.orderBy(isnull(train_y), desc("ds"))
    predictions_df = (
        df.withColumn("weekday", weekday("ds"))
        .withColumn("recency", row_number().over(recency_window))
        .withColumn("yhat", prediction)
        .filter("scored")
    )
    return (
        accuracy.with_forecast_errors(predictions_df)
        .groupBy(*keys, "cutoff")
        .agg(
            accuracy.days_evaluated(),
            accuracy.mae().alias("mae"),
            accuracy.rmse().alias("rmse"),
            ratio(100 * F.sum("error_abs"), F.sum(F.abs("y"))).alias("wape"),
        )
    )


def compare_prior_scales(
    histories: DataFrame,
    keys: Sequence[str],
    calendar: DataFrame,
    folds: BacktestFolds,
    model: ModelSettings = ModelSettings(),
    prior_scales: Sequence[float] = PRIOR_SCALES,
) -> DataFrame:
    """Backtest every series with each prior scale and flag the scale with the lowest MAE."""
    grid_df = histories.withColumn("prior_scale", explode(lit(list(prior_scales))))
    rank_window = Window.partitionBy(*keys).orderBy("mae", "prior_scale")
    return (
        score_folds(grid_df, calendar, folds, model)
        .groupBy(*keys, "prior_scale")
        .agg(
            accuracy.days_evaluated(),
            accuracy.mae().alias("mae"),
            accuracy.rmse().alias("rmse"),
        )
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def compare_regressors(
    histories: DataFrame,
    keys: Sequence[str],
    calendar: DataFrame,
    folds: BacktestFolds,
    model: ModelSettings,
) -> DataFrame:
    """Compare the model's MAE per series with and without each ``regressor``.

    A regressor is ablated by setting it to 0 in training, so all variants are fitted together.
    """
    regressor_names = lit(list(model.regressors.names))
    variants_df = histories.withColumn(
        "regressor", explode(array_append(regressor_names, lit(None)))
    )

    def zero_out_regressor(day: Column) -> Column:
        values = zip_with(
            regressor_names,
            day.regressor_values,
            lambda name, value: when(name == col("regressor"), 0.0).otherwise(value),
        )
        return day.withField("regressor_values", values)

    variants_df = variants_df.withColumn(
        "history", transform("history", zero_out_regressor)
    )
    metrics_df = (
        score_folds(variants_df, calendar, folds, model)
        .groupBy(*keys, "regressor")
        .agg(accuracy.days_evaluated(), accuracy.mae().alias("mae_without"))
    )
    full_model_mae = F.max(when(isnull("regressor"), col("mae_without")))
    comparison_df = metrics_df.withColumn(
        "mae", full_model_mae.over(Window.partitionBy(*keys))
    )
    return comparison_df.dropna(subset="regressor").selectExpr(
        "*", "mae < mae_without AS helps"
    )


def compare_holiday_modes(
    series: DataFrame,
    registry: DataFrame,
    calendar: DataFrame,
    folds: BacktestFolds,
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Backtest every registered segment under each of the ``HOLIDAY_MODES``.

    All modes are evaluated on the same holidays: the union across the segment's countries.
    """
    keys = ["segment", "holiday_mode"]
    modes_df = registry.withColumns(
        {mode: registry_countries(mode) for mode in HOLIDAY_MODES}
    )
    variants_df = modes_df.unpivot(
        "segment", list(HOLIDAY_MODES), "holiday_mode", "countries"
    )
    series_by_mode_df = repartition_series(series.join(variants_df, "segment"), keys)
    histories = pack_histories(series_by_mode_df, keys, calendar, model.regressors)
    scored_df = score_folds(histories, calendar, folds, model)
    errors_df = scored_df.select(*keys, "ds", "error_abs").join(
        modes_df.select("segment", col("union").alias("countries")), "segment"
    )
    is_holiday = size("holiday_names") > 0
    return (
        with_holiday_names(errors_df, calendar)
        .groupBy(*keys)
        .agg(
            accuracy.days_evaluated(),
            count_if(is_holiday).alias("holiday_days"),
            accuracy.mae().alias("mae"),
            avg(when(is_holiday, col("error_abs"))).alias("holiday_mae"),
        )
    )
