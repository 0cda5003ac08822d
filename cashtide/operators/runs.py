"""Operating plans, revisions and transfer schedules derived from stored forecast runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    greatest,
    lag,
    nullif,
    struct,
)

from cashtide.functions.dates import is_weekend, week_start, weekday_on_or_before
from cashtide.functions.money import AMOUNT, TOTAL, cash_need, floor_at_zero, total
from cashtide.operators.funding import build_operating_plan
from cashtide.operators.scoring import floor_forecast
from cashtide.operators.series import WALLET_KEYS
from cashtide.settings import PLAN_DAYS

RUN_KEYS = ("run_id",)


def get_current_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each wallet, segment and run date."""
    return runs.groupBy(*WALLET_KEYS, "run_date").agg(F.max("run_id").alias("run_id"))


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate points by run and day. Points with the same key are assumed to be identical.

    Each task deduplicates before the shuffle, so duplicates cannot skew a join or window.
    """
    return points.dropDuplicates(["run_id", "ds"])


def get_upcoming_points(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Return each run's deduplicated points on or after its run date."""
    return runs.join(deduplicate_points(points), "run_id").filter("ds >= run_date")


def build_run_plans(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Build the operating plan for each run."""
    forecast = floor_forecast(get_upcoming_points(runs, points))
    return build_operating_plan(forecast, RUN_KEYS, col("run_date")).select(
        "run_id",
        *WALLET_KEYS,
        "run_date",
        "ds",
        "plan_day",
        "dia_num",
        "nota",
        col("yhat").cast(TOTAL),
        col("yhat_upper").cast(TOTAL),
    )


def _find_bank_closures(holidays: DataFrame) -> DataFrame:
    """Map each segment's weekday holidays to the previous business day.

    Consecutive weekday holidays all map to the business day before the first of them.
    """
    segment_window = Window.partitionBy("segment").orderBy("ds")
    previous_weekday = weekday_on_or_before(date_sub("ds", 1))
    return (
        holidays.filter(~is_weekend("ds"))
        .select("segment", "ds")
        .distinct()
        .withColumn(
            "open_eve", nullif(previous_weekday, lag("ds").over(segment_window))
        )
        .select(
            "segment",
            col("ds").alias("weekday_ds"),
            F.max("open_eve").over(segment_window).alias("business_ds"),
        )
    )


def schedule_business_day_transfers(
    runs: DataFrame, points: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Aggregate forecast points into transfers per run and transfer date.

    Each point is funded once, on the last business day on or before its date, or on the run date
    if that is later.
    """
    transfer_ds = greatest(coalesce("business_ds", "weekday_ds"), "run_date")
    return (
        get_upcoming_points(runs, points)
        .withColumn("weekday_ds", weekday_on_or_before("ds"))
        .join(_find_bank_closures(holidays), ["segment", "weekday_ds"], "left")
        .groupBy("run_id", transfer_ds.alias("transfer_ds"))
        .agg(
            count("*").alias("days_covered"),
            F.max("ds").alias("last_covered_ds"),
            total(cash_need("yhat")).alias("amount"),
            total(cash_need("yhat_upper")).alias("high_amount"),
        )
    )


def aggregate_weekly_cash_call(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Sum the wallets' planned cash needs by segment, run date and week, counting each day once."""
    return (
        get_upcoming_points(runs, points)
        .filter(datediff("ds", "run_date") < PLAN_DAYS)
        .groupBy("segment", "run_date", week_start("ds").alias("week_start"))
        .agg(
            count_distinct("id_wallet").alias("n_wallets"),
            count("*").alias("n_points"),
            total(cash_need("yhat")).alias("amount"),
            total(cash_need("yhat_upper")).alias("high_amount"),
        )
    )


def compute_forecast_revisions(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Compare each of the current ``runs`` with the previous run on the days that both forecast."""
    wallet_window = Window.partitionBy(*WALLET_KEYS).orderBy("run_date")
    run_pairs = runs.withColumn("previous_run_id", lag("run_id").over(wallet_window))
    predictions = points.select("run_id", "ds", floor_at_zero("yhat").alias("yhat"))
    previous = deduplicate_points(predictions).toDF(
        "previous_run_id", "ds", "previous_yhat"
    )
    return (
        get_upcoming_points(run_pairs, predictions)
        .join(previous, ["previous_run_id", "ds"])
        .selectExpr(
            "run_id",
            "previous_run_id",
            "ds",
            "yhat",
            "previous_yhat",
            f"CAST(yhat - previous_yhat AS {AMOUNT}) AS revision",
        )
    )


def get_latest_high_scenarios(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Return the latest non-null upper bound per wallet, segment and day, floored at 0."""
    bounds = points.select("run_id", "ds", "yhat_upper").filter(
        "yhat_upper IS NOT NULL"
    )
    return (
        get_upcoming_points(runs, bounds)
        .groupBy(*WALLET_KEYS, "ds")
        .agg(F.max(struct("run_date", "run_id", "yhat_upper")).alias("latest"))
        .select(
            *WALLET_KEYS,
            "ds",
            "latest.run_id",
            floor_at_zero("latest.yhat_upper").alias("high_scenario"),
        )
    )
