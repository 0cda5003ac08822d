"""Operating plans and accuracy metrics derived from stored forecast runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cashtide.functions.money import TOTAL
from cashtide.jobs.report_archive import publish_reports
from cashtide.operators import hindsight, runs
from cashtide.operators.funding import roll_weekends_into_friday
from cashtide.operators.holidays import holidays_by_segment
from cashtide.operators.runs import RUN_KEYS, get_current_runs, deduplicate_points
from cashtide.operators.scoring import FORECAST_COLUMNS, floor_forecast
from cashtide.operators.series import find_duplicate_days, get_last_n_days
from cashtide.plans.inputs import Inputs
from cashtide.settings import HORIZON_DAYS, Period
from cashtide.sources.workspace import new_scratch_path


def duplicate_day_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the duplicate days in each stored run. With ``strict``, duplicates raise an error."""
    duplicates = find_duplicate_days(Inputs(spark, data_dir).points, RUN_KEYS, strict)
    return duplicates.withColumnsRenamed(
        {"series_rows": "run_rows", "series_days": "run_days"}
    )


def friday_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor stored forecasts at 0 and add each weekend's amounts to the preceding Friday."""
    forecast = floor_forecast(deduplicate_points(Inputs(spark, data_dir).points))
    return roll_weekends_into_friday(forecast, RUN_KEYS).select(
        "run_id",
        "ds",
        "dia_num",
        "nota",
        *(col(name).cast(TOTAL) for name in FORECAST_COLUMNS)
    )


def stored_horizon_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw forecast horizon (last 30 days) of each stored run, floored at 0."""
    horizon = get_last_n_days(
        deduplicate_points(Inputs(spark, data_dir).points),
        RUN_KEYS,
        HORIZON_DAYS,
        "step",
    )
    return floor_forecast(horizon).select("run_id", "ds", "step", *FORECAST_COLUMNS)


def stored_run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 14-day operating plan for every stored run, including reruns."""
    data = Inputs(spark, data_dir)
    return runs.build_run_plans(data.runs, data.points)


def report_archive_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one labelled and formatted report per run date, and return the whole archive."""
    data = Inputs(spark, data_dir)
    output = output or new_scratch_path(spark, "report-archive")
    return publish_reports(data.runs, data.points, data.registry, output).read()


def business_day_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule transfers, funding weekends and bank holidays on the preceding business day."""
    data = Inputs(spark, data_dir)
    holidays = holidays_by_segment(data.registry, data.calendar)
    return runs.schedule_business_day_transfers(
        get_current_runs(data.runs), data.points, holidays
    )


def segment_cash_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wallet forecasts into weekly cash requirements per segment."""
    data = Inputs(spark, data_dir)
    return runs.aggregate_weekly_cash_call(get_current_runs(data.runs), data.points)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast changes between consecutive runs so that transfers can be adjusted."""
    data = Inputs(spark, data_dir)
    return runs.compute_forecast_revisions(get_current_runs(data.runs), data.points)


def stored_forecast_errors(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Return the daily errors of stored forecasts against ledger actuals."""
    return _get_scored_points(Inputs(spark, data_dir, period)).select(
        "run_id", "segment", "ds", "lead_days", "y", "yhat", "error_abs", "error_pct"
    )


def stored_forecast_accuracy(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Compute the MAE, MAPE and RMSE of stored forecasts per segment."""
    return hindsight.accuracy_by_segment(
        _get_scored_points(Inputs(spark, data_dir, period))
    )


def accuracy_by_lead_time(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Compute error, bias and prediction interval coverage by lead time in days."""
    return hindsight.accuracy_by_lead(
        _get_scored_points(Inputs(spark, data_dir, period))
    )


def calibrated_high_scenario(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Return the run date's forecasts with a high scenario calibrated to cover 90% of past days."""
    data = Inputs(spark, data_dir, period)
    current_runs = get_current_runs(
        data.runs.filter(col("run_date") == period.run_date)
    )
    forecast = runs.get_upcoming_points(
        current_runs, data.points.filter(col("ds") >= period.run_date)
    )
    return hindsight.calibrate_upper_bounds(forecast, _get_scored_points(data))


def high_scenario_audit(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Check each segment's stored and recalibrated high scenarios for 90% holdout coverage."""
    return hindsight.audit_high_scenarios(
        _get_scored_points(Inputs(spark, data_dir, period))
    )


def top_up_balances(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Simulate the transfers, idle cash and overdrafts that each past plan would have produced."""
    data = Inputs(spark, data_dir, period)
    plans = runs.build_run_plans(get_current_runs(data.runs), data.points)
    return hindsight.simulate_top_up_balances(
        plans, data.wallet_series, period.run_date
    )


def _get_scored_points(data: Inputs) -> DataFrame:
    return hindsight.join_points_to_actuals(
        get_current_runs(data.runs), data.points, data.wallet_series
    )
