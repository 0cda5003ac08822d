"""Company-wide high scenario for cash needs.

Summing the per-segment high scenarios overstates the total for three reasons: a cash-out shared
by two segments is paid only once, small segments do not pay out on every forecast day, and
forecast errors are not perfectly correlated across segments.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from cashtide.functions.money import TOTAL, cash_need, ratio
from cashtide.operators.forecasting import (
    predict_history_and_horizon,
    build_registered_histories,
)
from cashtide.operators.funding import get_run_status
from cashtide.operators.routing import Router
from cashtide.operators.series import (
    SEGMENT_KEYS,
    daily_totals_by_routing_codes,
    roll_up_daily_totals,
)
from cashtide.settings import PLAN_DAYS, ModelSettings
from cashtide.sources.workspace import materialize

_SERIES_KEYS = ("segment", "basis")
_CUMULATIVE_COLUMNS = ("added_high", "joint_yhat", "margins", "squared_margins")


def compute_joint_scenario(
    cashouts: DataFrame,
    router: Router,
    registry: DataFrame,
    calendar: DataFrame,
    run_date: date,
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compute the company's cash need per plan day, both daily and cumulative from the run date.

    ``added_*`` is the simple sum of the segment forecasts. ``joint_yhat`` counts shared cash-outs
    once and treats days without cash-outs as zero. ``joint_high`` is its 90% level, adjusted for
    the correlation of historical errors.

    ``joint_high_to_date`` on the last row is the cash required for the whole plan. ``comovement``
    is the ratio of the variance of the summed errors to that variance under independence. Weekend
    amounts are not rolled into business days.
    """
    series = _build_gross_and_allocated_series(
        cashouts, router, registry, run_date, model
    )
    histories = build_registered_histories(
        series, _SERIES_KEYS, registry, calendar, model
    )
    company_daily = materialize(
        _aggregate_company_daily(
            predict_history_and_horizon(histories, calendar, model)
        )
    )

    plan = company_daily.withColumn(
        "plan_day", datediff("ds", lit(run_date)) + 1
    ).filter(col("plan_day").between(1, PLAN_DAYS))
    cumulative_totals = (
        plan.withColumn("span", explode(sequence("plan_day", lit(PLAN_DAYS))))
        .groupBy("span")
        .agg(
            max_by(struct(*plan.columns), "plan_day").alias("day"),
            *(F.sum(name).alias(name) for name in _CUMULATIVE_COLUMNS),
        )
        .filter("day.plan_day = span")
    )
    # Cap the joint margin at the sum of the margins, which covers even perfectly correlated errors.
    return cumulative_totals.join(
        _compute_variance_ratios(company_daily.filter("error IS NOT NULL")), "span"
    ).selectExpr(
        "day.ds",
        "day.plan_day",
        "day.n_segments",
        "day.added_yhat",
        "day.added_high",
        "day.joint_yhat",
        "day.joint_yhat + least(sqrt(same_day * day.squared_margins), day.margins) AS joint_high",
        "added_high AS added_high_to_date",
        "joint_yhat AS joint_yhat_to_date",
        "joint_yhat + least(sqrt(comovement * squared_margins), margins) AS joint_high_to_date",
        "comovement",
    )


def _build_gross_and_allocated_series(
    cashouts: DataFrame,
    router: Router,
    registry: DataFrame,
    run_date: date,
    model: ModelSettings,
) -> DataFrame:
    """Build two series per planned segment: gross as routed, and with shared cash-outs split evenly."""
    routed_totals = router.with_segments(
        daily_totals_by_routing_codes(cashouts, router)
    )
    segment_set_totals = materialize(roll_up_daily_totals(routed_totals, ["segments"]))
    segment_rows = segment_set_totals.withColumn("segment", explode("segments"))
    status = get_run_status(
        roll_up_daily_totals(segment_rows, SEGMENT_KEYS), registry, run_date, model
    )
    segment_count = count("*").over(Window.partitionBy("segments", "ds"))
    amounts_by_basis = (
        segment_rows.join(status.filter("plan_rows > 0"), "segment", "left_semi")
        .withColumns({"gross": col("y"), "own": (col("y") / segment_count).cast(TOTAL)})
        .unpivot(["segment", "ds", "n_rows"], ["gross", "own"], "basis", "y")
    )
    return roll_up_daily_totals(
        amounts_by_basis.unionByName(
            _generate_zero_days(amounts_by_basis.filter("basis = 'own'"))
        ),
        _SERIES_KEYS,
    )


def _generate_zero_days(series: DataFrame) -> DataFrame:
    """Generate a zero-valued row for every day in each series' date range.

    Without zero-filling, the model would predict the amount of an active day, not an average day.
    """
    date_ranges = series.groupBy(*_SERIES_KEYS).agg(
        sequence(F.min("ds"), F.max("ds")).alias("days")
    )
    return date_ranges.selectExpr(
        *_SERIES_KEYS, "explode(days) AS ds", "0 AS y", "0 AS n_rows"
    )


def _aggregate_company_daily(predictions: DataFrame) -> DataFrame:
    """Sum predictions and errors across segments for each historical and forecast day."""
    is_allocated = col("basis") == "own"
    error = when(is_allocated, col("y") - col("yhat"))
    margin = when(is_allocated, cash_need("yhat_upper") - cash_need("yhat"))
    return predictions.groupBy("ds").agg(
        count_if(is_allocated).alias("n_segments"),
        F.sum(when(~is_allocated, cash_need("yhat"))).alias("added_yhat"),
        F.sum(when(~is_allocated, cash_need("yhat_upper"))).alias("added_high"),
        F.sum(when(is_allocated, cash_need("yhat"))).alias("joint_yhat"),
        F.sum(margin).alias("margins"),
        F.sum(margin * margin).alias("squared_margins"),
        F.sum(error).alias("error"),
        F.sum(error * error).alias("squared_errors"),
    )


def _compute_variance_ratios(history: DataFrame) -> DataFrame:
    """Compute the variance of the summed errors relative to independent errors, per ``span`` of days.

    Squaring the sum over all segments and days captures every covariance term without a pairwise
    join. A fitted trend absorbs some of the low-frequency variation that affects a forecast, so
    each span's comovement is floored at that of the shorter spans.
    """
    ratios_by_length = (
        history.withColumn("length", explode(sequence(lit(1), lit(PLAN_DAYS))))
        .withColumn("end_ds", expr("explode(sequence(ds, date_add(ds, length - 1)))"))
        .groupBy("length", "end_ds")
        .agg(
            F.pow(F.sum("error"), 2).alias("joint"),
            F.sum("squared_errors").alias("apart"),
        )
        .groupBy("length")
        .agg(coalesce(ratio(F.sum("joint"), F.sum("apart")), lit(1.0)).alias("factor"))
    )
    return (
        ratios_by_length.withColumn("span", explode(sequence("length", lit(PLAN_DAYS))))
        .groupBy("span")
        .agg(
            min_by("factor", "length").alias("same_day"),
            F.max("factor").alias("comovement"),
        )
    )
