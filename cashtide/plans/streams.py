"""Streaming jobs that replay a data directory's history. Each returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.configuration import Configuration
from cashtide.operators.sheets import COMMA_ONLY
from cashtide.plans.inputs import Inputs
from cashtide.settings import ModelSettings, Period
from cashtide.sources.landing import replay_table
from cashtide.sources.workspace import new_scratch_path
from cashtide.streaming import alerts, exports, ledger


def stream_segment_daily_series(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    output: str | None = None,
) -> DataFrame:
    """Incrementally aggregate daily outflow per segment, including the current day."""
    output = output or new_scratch_path(spark, "segment-series")
    transactions = replay_table(spark, data_dir, "wallet_transactions", output)
    router = Inputs(spark, data_dir).router
    return (
        ledger.track_segment_series(transactions, router, output, period.start)
        .wait()
        .read()
    )


def stream_trailing_outflow(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    output: str | None = None,
) -> DataFrame:
    """Aggregate outflow per segment over 24-hour windows that slide every six hours."""
    output = output or new_scratch_path(spark, "trailing-outflow")
    transactions = replay_table(spark, data_dir, "wallet_transactions", output)
    router = Inputs(spark, data_dir).router
    return (
        ledger.track_trailing_outflow(transactions, router, output, period.start)
        .wait()
        .read()
    )


def stream_unique_cashouts(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    output: str | None = None,
) -> DataFrame:
    """Write each cash-out exactly once with its segments, deduplicating rows from retried loads."""
    output = output or new_scratch_path(spark, "unique-cashouts")
    transactions = replay_table(spark, data_dir, "wallet_transactions", output)
    job = ledger.append_unique_cashouts(
        transactions, Inputs(spark, data_dir).router, output, period.start
    )
    return job.wait().read().drop("posted_ds", "posted_month")


def stream_high_scenario_alerts(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    output: str | None = None,
) -> DataFrame:
    """Emit an alert when a wallet's daily outflow exceeds its forecast high scenario."""
    output = output or new_scratch_path(spark, "alerts")
    transactions = replay_table(spark, data_dir, "wallet_transactions", output)
    router = Inputs(spark, data_dir).router
    return (
        alerts.watch_high_scenarios(
            transactions, router, data_dir, output, period.start
        )
        .wait()
        .read()
    )


def stream_plan_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    model: ModelSettings = ModelSettings(),
    output: str | None = None,
) -> DataFrame:
    """Refresh the run date's funding plan, refitting when a batch changes a segment's history."""
    output = output or new_scratch_path(spark, "plan-refresh")
    transactions = replay_table(spark, data_dir, "wallet_transactions", output)
    config = Configuration.from_folder(spark, data_dir)
    return (
        ledger.refresh_funding_plan(transactions, config, output, period, model)
        .wait()
        .read()
    )


def stream_csv_provider_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update daily totals per provider and destination as CSV exports arrive."""
    output = output or new_scratch_path(spark, "provider-totals")
    lines = replay_table(spark, data_dir, "payout_csv_lines", output)
    return exports.track_provider_totals(lines, output).wait().read()


def stream_sheet_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each sheet's current rows. Invalid or older exports never overwrite them."""
    output = output or new_scratch_path(spark, "sheet-rows")
    sheet_exports = replay_table(spark, data_dir, "sheet_exports", output)
    return (
        exports.track_sheets(sheet_exports, output, delimiters=COMMA_ONLY).wait().read()
    )
