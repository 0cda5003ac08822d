"""Alerts for wallets whose daily outflow exceeds the high-scenario forecast."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, expr, isnotnull, lit, xxhash64

from cashtide.functions.money import AMOUNT, TOTAL
from cashtide.operators.ledger import cashouts
from cashtide.operators.routing import Router
from cashtide.operators.runs import get_latest_high_scenarios
from cashtide.operators.series import WALLET_KEYS, wallet_series
from cashtide.sources.landing import Landing
from cashtide.sources.ledger import FORECAST_COLUMNS
from cashtide.sources.stored import StoredTable
from cashtide.sources.tables import create_literal_table, read_table, table_path
from cashtide.sources.workspace import materialize
from cashtide.streaming.runner import (
    StreamJob,
    append_batch,
    distinct_days,
    has_batch,
    build_date_filter,
)

_WALLET_DAY_KEYS = [*WALLET_KEYS, "ds"]
_LEDGER_COLUMNS = ("id_wallet", *FORECAST_COLUMNS)
_FORECAST_TABLES = ("forecast_runs", "forecast_points")
_STATE_SCHEMA = f"""
    id_wallet bigint, segment string, ds date, run_id bigint, y {TOTAL}, high_scenario {AMOUNT}
"""


def watch_high_scenarios(
    ledger: Landing,
    router: Router,
    forecast_dir: str,
    output: str,
    start: date,
    interval: str | None = None,
) -> StreamJob:
    """Maintain the table of open alerts, clearing those that a reversal or new forecast resolves.

    Outflow is tracked in ``<output>/watched`` for forecast days only, so wallets without forecasts
    add no state. The job checks ``forecast_dir`` for new runs at startup and before every batch.
    Newly forecast days are backfilled from cash-outs that were already processed, so retain landed
    files for as long as a run can still cover their days.
    """
    job = StreamJob(ledger.spark, output, interval)
    tables = job.table, job.side_table("watched"), job.side_table("files")
    monitor = _HighScenarioMonitor(ledger, router, forecast_dir, start, *tables)
    monitor.follow_forecasts()
    return job.on_batch(
        cashouts(_with_file_path(ledger.stream(_LEDGER_COLUMNS)), start), monitor.add
    )


@dataclass(frozen=True)
class _HighScenarioMonitor:
    """Tracks daily outflow against forecasts and updates the alerts.

    ``watched`` is written last as the commit point. An update not recorded there is reprocessed.
    """

    ledger: Landing
    router: Router
    forecast_dir: str
    start: date
    alerts: StoredTable
    watched: StoredTable
    files: StoredTable

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        self.follow_forecasts()
        if has_batch(self.watched, batch_id):
            return
        files_df = batch_df.select("file", lit(batch_id).alias("batch")).distinct()
        append_batch(self.files, files_df, batch_id)
        delta_df = materialize(
            wallet_series(batch_df, self.router).selectExpr(
                *_WALLET_DAY_KEYS, "y AS added"
            )
        )
        date_filter = build_date_filter("ds", distinct_days(delta_df, "ds"))
        changed_df = self.watched.read(date_filter).join(delta_df, _WALLET_DAY_KEYS)
        changed_df = changed_df.withColumn("y", expr(f"CAST(y + added AS {TOTAL})"))
        self._record(changed_df, date_filter, {"batch": batch_id})

    def follow_forecasts(self) -> None:
        spark = self.ledger.spark
        version = self._forecast_version()
        if self.watched.notes().get("forecasts") == version:
            return
        runs_df, points_df = (
            read_table(spark, self.forecast_dir, name) for name in _FORECAST_TABLES
        )
        state_df = (
            self.watched.read()
            if self.watched.exists()
            else create_literal_table(spark, [], _STATE_SCHEMA)
        )
        state_df = state_df.selectExpr(
            *_WALLET_DAY_KEYS, "y", "struct(run_id, high_scenario) AS before"
        )
        joined_df = get_latest_high_scenarios(runs_df, points_df).join(
            state_df, _WALLET_DAY_KEYS, "full"
        )
        changed_df = materialize(
            joined_df.filter("NOT before <=> struct(run_id, high_scenario)")
        )

        (first_new_day,) = changed_df.filter("before IS NULL").agg(F.min("ds")).first()
        outflow_columns = ["y"]
        if first_new_day and "batch" in self.watched.notes():
            changed_df = changed_df.join(
                self._passed_over(max(first_new_day, self.start)),
                _WALLET_DAY_KEYS,
                "left",
            )
            outflow_columns.append("passed_over")
        changed_df = changed_df.withColumn(
            "y", coalesce(*outflow_columns, lit(0)).cast(TOTAL)
        )
        self._record(changed_df, lit(True), {"forecasts": version})

    def _forecast_version(self) -> str:
        """Hash the forecast files' paths, sizes and modification times without opening them."""
        paths = [table_path(self.forecast_dir, name) for name in _FORECAST_TABLES]
        files_df = self.ledger.spark.read.load(
            paths, "binaryFile", recursiveFileLookup=True
        )
        (digest,) = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        return str(digest)

    def _passed_over(self, since: date) -> DataFrame:
        """Recompute daily outflow from ``since`` onward using the files of committed batches."""
        committed_files_df = self.files.read(
            col("batch") <= self.watched.notes()["batch"]
        )
        df = cashouts(_with_file_path(self.ledger.landed(_LEDGER_COLUMNS)), since)
        series_df = wallet_series(
            df.join(committed_files_df, "file", "left_semi"), self.router
        )
        return series_df.selectExpr(*_WALLET_DAY_KEYS, "y AS passed_over")

    def _record(self, changed_df: DataFrame, date_filter: Column, notes: dict) -> None:
        """Upsert alerts and state for changed days. A null high scenario is a withdrawn forecast."""
        changed_df = materialize(
            changed_df.select(*_WALLET_DAY_KEYS, "run_id", "y", "high_scenario")
        )
        excess = (col("y") - col("high_scenario")).cast(TOTAL)
        alerts_df = changed_df.withColumn("excess", excess).filter("excess > 0")
        resolved_df = None
        if self.alerts.exists():
            no_excess_df = changed_df.filter("(y > high_scenario) IS NOT TRUE")
            resolved_df = self.alerts.read(date_filter).join(
                no_excess_df, _WALLET_DAY_KEYS, "left_semi"
            )
        self.alerts.upsert(alerts_df, _WALLET_DAY_KEYS, resolved_df)

        has_forecast = isnotnull("high_scenario")
        sorted_df = changed_df.filter(has_forecast).sortWithinPartitions("ds")
        self.watched.upsert(
            sorted_df, _WALLET_DAY_KEYS, changed_df.filter(~has_forecast), notes
        )


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn("file", col("_metadata.file_path"))
