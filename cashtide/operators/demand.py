"""Historical demand statistics that provide context for a forecast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    lit,
    max_by,
    row_number,
    size,
    struct,
    unix_date,
    weekday,
    when,
    window,
    zeroifnull,
)

from cashtide.functions.dates import (
    day_of_week,
    month_edge,
    month_start,
    utc_day,
    week_start,
)
from cashtide.functions.money import AMOUNT, TOTAL, ratio, total
from cashtide.operators.routing import Router
from cashtide.settings import Period

STRESS_WINDOWS = (1, 3, 7, 14)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The function that merges each metric's partial aggregates within a time window.
WINDOW_MERGE_FUNCTIONS = {"amount": total, "n_rows": F.sum, "largest": F.max}

# A KLL sketch of this size has a rank error of 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# An HLL sketch of 2^14 registers has a standard error of 0.8%.
WALLET_SKETCH_BITS = 14


def find_late_restatements(cashouts: DataFrame, router: Router) -> DataFrame:
    """Return the daily segment totals restated by rows posted after the day ended."""
    is_late = col("posted_ds") > col("ds")
    return router.aggregate(
        cashouts.withColumn("posted_ds", utc_day("dat_posted")),
        ["segment", "ds"],
        y_first=(total(when(~is_late, col("amount_trx"))), total),
        y_final=(total("amount_trx"), total),
        late_rows=(count_if(is_late), F.sum),
        settled_ds=(F.max("posted_ds"), F.max),
    ).filter("late_rows > 0")


def compute_currency_mix(cashouts: DataFrame, router: Router) -> DataFrame:
    """Compute each destination currency's unconverted amount and share per segment and month."""
    month_total = F.sum("amount").over(Window.partitionBy("segment", "month_start"))
    return router.aggregate(
        cashouts.withColumn("month_start", month_start("ds")),
        ["segment", "month_start", "cod_dest_acc_currency"],
        n_rows=(count("*"), F.sum),
        amount=(total("amount_trx"), total),
    ).withColumn("share", ratio("amount", month_total))


def aggregate_trailing_windows(cashouts: DataFrame, router: Router) -> DataFrame:
    """Aggregate each segment's outflow over 24-hour windows sliding every six hours, in UTC.

    Cash-outs are pre-aggregated once into six-hour buckets, which are then merged into windows.
    """
    buckets = router.aggregate(
        cashouts.withColumn("quarter", window("dat_transaction", "6 hours").start),
        ["segment", "quarter"],
        amount=(total("amount_trx"), total),
        n_rows=(count("*"), F.sum),
        largest=(F.max("amount_trx"), F.max),
    )
    return (
        buckets.withColumn(
            "window_start", window("quarter", "24 hours", "6 hours").start
        )
        .groupBy("segment", "window_start")
        .agg(
            *(merge(name).alias(name) for name, merge in WINDOW_MERGE_FUNCTIONS.items())
        )
    )


def compute_calendar_profile(series: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute mean outflow per segment and day type, and its ``lift`` over the segment mean."""
    holiday_dates = holidays.select(
        "segment", "ds", lit(True).alias("is_holiday")
    ).distinct()
    day_type_totals = (
        series.join(holiday_dates, ["segment", "ds"], "left")
        .groupBy(
            "segment",
            day_of_week("ds").alias("dia_num"),
            month_edge("ds").alias("fin_mes"),
            col("is_holiday").isNotNull().alias("is_holiday"),
        )
        .agg(count("*").alias("n_days"), F.sum("y").alias("amount"))
    )
    by_segment = Window.partitionBy("segment")
    mean_y = ratio("amount", "n_days")
    segment_mean = ratio(
        F.sum("amount").over(by_segment), F.sum("n_days").over(by_segment)
    )
    return day_type_totals.withColumns(
        {"mean_y": mean_y, "lift": ratio(mean_y, segment_mean)}
    ).drop("amount")


def compute_holiday_payouts(
    series: DataFrame, calendar: DataFrame, period: Period
) -> DataFrame:
    """Return each calendar row with the total payouts of series that use its country's holidays.

    Payouts are null outside the period. ``usual_amount`` is the mean over observed non-holiday
    dates with the same weekday.
    """
    payouts = series.select(explode("countries").alias("country"), "ds", "y", "n_rows")
    daily_totals = (
        payouts.unionByName(calendar, allowMissingColumns=True)
        .groupBy("country", "ds")
        .agg(
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            total("y").alias("amount"),
            collect_set("holiday").alias("names"),
        )
    )
    by_weekday = Window.partitionBy("country", weekday("ds"))
    non_holiday_y = when(size("names") == 0, col("amount"))
    baseline = ratio(
        F.sum(non_holiday_y).over(by_weekday), count(non_holiday_y).over(by_weekday)
    )
    in_period = (col("ds") >= period.start) & (col("ds") < period.run_date)
    payout_cols = (
        when(in_period, col(name)).alias(name) for name in ("n_rows", "amount")
    )
    return daily_totals.withColumn("usual_amount", baseline).select(
        "country", "ds", explode("names").alias("holiday"), *payout_cols, "usual_amount"
    )


def find_peak_outflow_windows(
    series: DataFrame, keys: Sequence[str], window_days: Sequence[int] = STRESS_WINDOWS
) -> DataFrame:
    """Find the peak-outflow calendar window per series and length; ties go to the earliest."""
    by_day = Window.partitionBy(*keys).orderBy("day")
    window_stats = [
        struct(
            lit(days).alias("window_days"),
            F.sum("y")
            .over(by_day.rangeBetween(0, days - 1))
            .cast(TOTAL)
            .alias("peak_amount"),
            count("*").over(by_day.rangeBetween(0, days - 1)).alias("active_days"),
        )
        for days in window_days
    ]
    peak = max_by(
        struct("peak_amount", col("ds").alias("start_ds"), "active_days"),
        struct("peak_amount", -col("day")),
    )
    return (
        series.withColumn("day", unix_date("ds"))
        .withColumn("windows", array(*window_stats))
        .select(*keys, "ds", "day", inline("windows"))
        .groupBy(*keys, "window_days")
        .agg(peak.alias("peak"))
        .select(*keys, "window_days", "peak.*")
    )


def pivot_outflow_by_segment(series: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Pivot daily outflow to one column per listed segment; the rest go to ``other_segments``."""
    segment, y = col("segment"), col("y")
    amounts = {
        "total": y,
        **{name: when(segment == name, y) for name in segments},
        "other_segments": when(~segment.isin(*segments), y),
    }
    return series.groupBy("ds").agg(
        *(F.sum(amount).cast(TOTAL).alias(name) for name, amount in amounts.items())
    )


def get_top_wallets(cashouts: DataFrame, router: Router, n: int = 10) -> DataFrame:
    """Return the top ``n`` wallets by outflow per segment and month, with their share of the total.

    Spark keeps only each task's top ``n`` before the ranking shuffle, so no single task receives
    all the wallets of a large segment. Cash-outs with a null wallet rank last and are filtered out
    only after ranking, which lets the ranking and the totals share one scan of the ledger.
    """
    keys = ["segment", "month_start"]
    wallet_totals = router.aggregate(
        cashouts.withColumn("month_start", month_start("ds")),
        [*keys, "id_wallet"],
        amount=(total("amount_trx"), total),
    )
    # Doubles compare much faster than wide decimals, so the decimal is only a tie-breaker.
    rank_window = Window.partitionBy(*keys).orderBy(
        isnull("id_wallet"),
        col("amount").cast("double").desc(),
        desc("amount"),
        "id_wallet",
    )
    top_wallets = wallet_totals.withColumn(
        "wallet_rank", row_number().over(rank_window)
    ).filter((col("wallet_rank") <= n) & isnotnull("id_wallet"))
    monthly_totals = wallet_totals.groupBy(*keys).agg(
        F.sum("amount").alias("month_total")
    )
    return top_wallets.join(monthly_totals, keys).select(
        *keys,
        "wallet_rank",
        "id_wallet",
        "amount",
        ratio("amount", "month_total").alias("share"),
    )


def estimate_payout_quantiles(cashouts: DataFrame, router: Router) -> DataFrame:
    """Estimate the ``QUANTILES`` of individual positive payouts per segment and month.

    The sketch stores integer cents, so every estimate exactly matches an actual payout amount.
    """
    cents = (col("amount_trx") * 100).cast("bigint")
    monthly_sketches = router.aggregate(
        cashouts.filter("amount_trx > 0").withColumn("month_start", month_start("ds")),
        ["segment", "month_start"],
        n_rows=(count("*"), F.sum),
        largest=(F.max("amount_trx"), F.max),
        sketch=(
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE),
            kll_merge_agg_bigint,
        ),
    )
    estimates = {
        name: expr(
            f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01 AS {AMOUNT})"
        )
        for name, rank in QUANTILES.items()
    }
    return monthly_sketches.withColumns(estimates).drop("sketch")


def estimate_active_wallets(cashouts: DataFrame, router: Router) -> DataFrame:
    """Estimate distinct wallets per segment at daily, weekly and monthly grain.

    HLL sketches are built once at daily grain, then merged into weeks and months.
    """
    daily_sketches = router.aggregate(
        cashouts,
        ["segment", "ds"],
        n_rows=(count("*"), F.sum),
        wallets=(hll_sketch_agg("id_wallet", WALLET_SKETCH_BITS), hll_union_agg),
    )
    period_starts = {
        "day": col("ds"),
        "week": week_start("ds"),
        "month": month_start("ds"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(
            ["segment", "n_rows", "wallets"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("segment", "grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("wallets")).alias("n_wallets"),
        )
    )
