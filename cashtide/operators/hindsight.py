"""Evaluate stored forecast runs against actual payouts.

``actuals`` is always the daily series per wallet and segment.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    when,
)

from cashtide.functions.dates import is_weekend
from cashtide.functions.money import (
    TOTAL,
    cash_need,
    floor_at_zero,
    mean,
    round_amount,
    total,
)
from cashtide.operators import accuracy
from cashtide.operators.ordering import exact_percentile, percentile_before_cutoffs
from cashtide.operators.runs import get_upcoming_points
from cashtide.operators.series import SEGMENT_KEYS, WALLET_KEYS
from cashtide.sources.workspace import materialize

SERVICE_LEVEL_PERCENT = 90


def join_points_to_actuals(
    runs: DataFrame, points: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Join each run's stored upcoming points to the actual ``y``. Inactive days are not scored."""
    matched = get_upcoming_points(runs, points).join(actuals, [*WALLET_KEYS, "ds"])
    return accuracy.with_forecast_errors(matched).withColumns(
        {
            "lead_days": datediff("ds", "run_date"),
            "error_abs": col("error_abs").cast(TOTAL),
        }
    )


def accuracy_by_segment(scored: DataFrame) -> DataFrame:
    """Compute pooled error metrics per segment. ``mape_positive`` excludes days with ``y <= 0``."""
    mape_positive = round_amount(avg(when(col("y") > 0, col("error_pct"))), 1)
    return (
        scored.groupBy("segment")
        .agg(*accuracy.error_metric_aggregates(), mape_positive.alias("mape_positive"))
        .select("segment", "mae", "mape", "mape_positive", "rmse", "days_evaluated")
    )


def accuracy_by_lead(scored: DataFrame) -> DataFrame:
    """Compute MAE, bias, interval coverage and shortfall per segment and lead time in days."""
    excess = col("y") - cash_need("yhat_upper")
    return (
        scored.filter(
            "yhat IS NOT NULL AND yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL"
        )
        .groupBy("segment", "lead_days")
        .agg(
            count("*").alias("n_days"),
            accuracy.mae().alias("mae"),
            mean(col("yhat") - col("y")).alias("bias"),
            expr("avg(int(y BETWEEN yhat_lower AND yhat_upper)) AS coverage"),
            count_if(excess > 0).alias("short_days"),
            total(when(excess > 0, excess)).alias("shortfall"),
        )
    )


def calibrate_upper_bounds(
    forecast: DataFrame, scored: DataFrame, percent: int = SERVICE_LEVEL_PERCENT
) -> DataFrame:
    """Compute a calibrated upper bound for each point as ``yhat`` plus a ``buffer``, floored at 0.

    The buffer is the ``percent``-th percentile of the segment's residuals in ``scored``.
    """
    residuals = scored.selectExpr("segment", f"CAST(y - yhat AS {TOTAL}) AS buffer")
    buffers = exact_percentile(residuals, SEGMENT_KEYS, "buffer", percent)
    return forecast.join(buffers, "segment", "left").select(
        "run_id",
        "segment",
        "ds",
        coalesce("n_values", lit(0)).alias("n_residuals"),
        "buffer",
        floor_at_zero("yhat_upper").alias("yhat_upper"),
        floor_at_zero(col("yhat") + col("buffer"))
        .cast(TOTAL)
        .alias("calibrated_upper"),
    )


def audit_high_scenarios(
    scored: DataFrame, percent: int = SERVICE_LEVEL_PERCENT
) -> DataFrame:
    """Count how often actuals exceeded the 'stored' and 'recalibrated' high scenarios per segment.

    The recalibrated scenario adds the ``percent``-th percentile of residuals to ``yhat``, using
    only days before the run to avoid data leakage. Runs with no earlier residuals are excluded
    from both scenarios. A scenario is 'calibrated' if its coverage is within two standard errors
    of the target, and 'too_low' or 'too_high' otherwise.
    """
    residuals = materialize(
        scored.dropna(subset=["yhat", "yhat_upper"]).selectExpr(
            "segment",
            "run_date",
            "ds",
            "y",
            "yhat",
            "yhat_upper",
            "y - yhat AS residual",
        )
    )
    cutoffs = residuals.selectExpr("segment", "run_date AS cutoff").distinct()
    buffers = percentile_before_cutoffs(
        residuals, SEGMENT_KEYS, "residual", percent, cutoffs
    )
    scenarios = {
        "stored": col("yhat_upper"),
        "recalibrated": col("yhat") + col("buffer"),
    }
    excess = col("y") - floor_at_zero("high")
    deviation = expr(
        f"CAST(100 * short_days - {100 - percent} * n_days AS decimal(18,0))"
    )
    variance = percent * (100 - percent) * col("n_days")
    calibration_status = (
        when(deviation * deviation <= 4 * variance, "calibrated")
        .when(deviation > 0, "too_low")
        .otherwise("too_high")
    )
    return (
        residuals.join(
            buffers.toDF("segment", "run_date", "buffer"), ["segment", "run_date"]
        )
        .withColumns(scenarios)
        .unpivot(["segment", "y"], list(scenarios), "scenario", "high")
        .groupBy("segment", "scenario")
        .agg(
            count("*").alias("n_days"),
            count_if(excess > 0).alias("short_days"),
            total(cash_need(excess)).alias("shortfall"),
            total(cash_need(-excess)).alias("surplus"),
        )
        .withColumn("verdict", calibration_status)
    )


def simulate_top_up_balances(
    plans: DataFrame, actuals: DataFrame, run_date: date
) -> DataFrame:
    """Simulate each plan's balances before ``run_date``, with weekday top-ups to the high scenario.

    A top-up raises cumulative funding to the day's target plus all earlier payouts. Funding is
    never withdrawn, so cumulative funding is a running maximum and no loop over days is needed.
    """
    by_day = Window.partitionBy("run_id").orderBy("ds")
    prior_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    required_funding = when(
        ~is_weekend("ds"), cash_need("yhat_upper") + col("paid_before")
    )
    return (
        plans.filter(col("ds") < run_date)
        .join(actuals, [*WALLET_KEYS, "ds"], "left")
        .withColumn("paid", coalesce("y", lit(0)))
        .withColumn(
            "paid_before", coalesce(F.sum("paid").over(prior_days), lit(0)).cast(TOTAL)
        )
        .withColumn("sent_before", cash_need(F.max(required_funding).over(prior_days)))
        .withColumn("sent", greatest("sent_before", required_funding))
        .selectExpr(
            "run_id",
            "ds",
            f"CAST(sent_before - paid_before AS {TOTAL}) AS opening",
            f"CAST(sent - sent_before AS {TOTAL}) AS top_up",
            "paid",
            f"CAST(sent - paid_before - paid AS {TOTAL}) AS closing",
        )
    )
