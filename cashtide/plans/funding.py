"""Two-week funding plans per segment, per wallet and company-wide."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from cashtide.configuration import Configuration
from cashtide.jobs.backfill import backfill_plans, read_plans
from cashtide.jobs.funding_report import SECTION_FOLDER, publish_funding_report
from cashtide.jobs.sheet_draft import draft_sheet
from cashtide.operators import funding, sheets
from cashtide.operators.forecasting import fit_and_forecast, build_registered_histories
from cashtide.operators.joint import compute_joint_scenario
from cashtide.operators.series import SEGMENT_KEYS, WALLET_KEYS, segment_series
from cashtide.operators.sheet_audit import funded_by_segment
from cashtide.plans.inputs import Inputs
from cashtide.settings import PLAN_DAYS, ModelSettings, Period
from cashtide.sources.schemas import SHEET_COLUMNS
from cashtide.sources.sheet_files import read_sheet_files
from cashtide.sources.tables import table_path
from cashtide.sources.workspace import materialize, new_scratch_path

BACKFILL_WEEKS = 5


def funding_plan_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
    output: str | None = None,
) -> DataFrame:
    """Write and return the daily report of expected and high-scenario funding per segment."""
    report = publish_funding_report(
        spark,
        table_path(data_dir, "wallet_transactions"),
        output or new_scratch_path(spark, "funding-report"),
        period,
        Configuration.from_folder(spark, data_dir),
        model,
    )
    rename_map = {heading: name for name, heading in funding.REPORT_HEADINGS.items()}
    return report.read().drop(SECTION_FOLDER).withColumnsRenamed(rename_map)


def established_funding_plan(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Build a formatted plan from the ledger alone, using built-in segments and public holidays."""
    config = Configuration.built_in(spark, period.run_date.year)
    series = segment_series(Inputs(spark, data_dir, period).cashouts, config.router)
    plan = funding.build_funding_plan(
        series, SEGMENT_KEYS, config.registry, config.calendar, period.run_date, model
    )
    return funding.with_formatted_amounts(
        funding.build_report_rows(plan, SEGMENT_KEYS, config.registry)
    )


def funding_plan_backfill(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
    run_dates: Sequence[date] = (),
    output: str | None = None,
) -> DataFrame:
    """Backfill point-in-time plans for past run dates, defaulting to five weekly runs."""
    run_dates = run_dates or [
        period.run_date - timedelta(weeks=n) for n in range(BACKFILL_WEEKS)
    ]
    output = output or new_scratch_path(spark, "backfill")
    source = table_path(data_dir, "wallet_transactions")
    config = Configuration.from_folder(spark, data_dir)
    backfill_plans(spark, source, output, run_dates, config, period.start, model)
    return read_plans(spark, output, run_dates)


def segment_run_status(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return each registered segment's forecast status and plan day count for the run date."""
    data = Inputs(spark, data_dir, period)
    status = materialize(
        funding.get_run_status(
            data.segment_series, data.registry, period.run_date, model
        )
    )
    processed_count = status.select(count_if(col("status") == "processed")).scalar()
    return status.withColumn("processed_segments", processed_count)


def plan_funding_gaps(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compute the shortfall of the amounts entered in the funding sheets against the plan."""
    data = Inputs(spark, data_dir, period)
    today = period.run_date
    registry, calendar = data.registry, data.calendar
    histories = build_registered_histories(
        data.segment_series, SEGMENT_KEYS, registry, calendar, model
    )
    funded = funded_by_segment(
        data.current_exports, registry, today, today + timedelta(PLAN_DAYS)
    )
    return funding.compute_funding_gaps(
        fit_and_forecast(histories, calendar, model), funded, today
    )


def funding_sheet_draft(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
    output: str | None = None,
) -> DataFrame:
    """Write the plan as a funding sheet for the next two weeks and load it like the sync job."""
    draft = draft_sheet(
        spark,
        table_path(data_dir, "wallet_transactions"),
        Inputs(spark, data_dir).current_exports,
        output or new_scratch_path(spark, "sheet-draft"),
        period,
        Configuration.from_folder(spark, data_dir),
        model,
    )
    validated = sheets.validate_exports(read_sheet_files(spark, draft.path))
    return sheets.parse_clean_rows(sheets.valid_exports(validated)).select(
        *SHEET_COLUMNS
    )


def wallet_funding_plan(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Build a funding plan with one model per wallet and segment that has enough history."""
    data = Inputs(spark, data_dir, period)
    return funding.build_funding_plan(
        data.wallet_series,
        WALLET_KEYS,
        data.registry,
        data.calendar,
        period.run_date,
        model,
    )


def joint_high_scenario(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compare the daily and cumulative company-wide high scenario with the sum over segments."""
    data = Inputs(spark, data_dir, period)
    return compute_joint_scenario(
        data.cashouts, data.router, data.registry, data.calendar, period.run_date, model
    )
