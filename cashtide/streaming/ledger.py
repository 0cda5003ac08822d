"""Streaming jobs over a landing folder of ``wallet_transactions``."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashtide.configuration import Configuration
from cashtide.functions.dates import month_start, utc_day
from cashtide.functions.money import TOTAL, total
from cashtide.operators.demand import WINDOW_MERGE_FUNCTIONS, aggregate_trailing_windows
from cashtide.operators.funding import build_plan_with_failures
from cashtide.operators.ledger import cashouts
from cashtide.operators.routing import Router
from cashtide.operators.series import SEGMENT_KEYS, segment_series, with_month_edge
from cashtide.settings import ModelSettings, Period
from cashtide.sources.landing import Landing
from cashtide.sources.workspace import materialize
from cashtide.streaming.runner import (
    StreamJob,
    merge_totals,
    distinct_days,
    build_date_filter,
)

_SERIES_MERGE_AGGREGATES = {"y": total, "n_rows": F.sum}


def track_segment_series(
    ledger: Landing,
    router: Router,
    output: str,
    start: date,
    interval: str | None = None,
) -> StreamJob:
    """Maintain each segment's daily outflow, including today and corrections to past days."""
    job = StreamJob(ledger.spark, output, interval)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        series_df = materialize(with_month_edge(segment_series(batch_df, router)))
        merge_totals(
            job.table,
            series_df,
            {**_SERIES_MERGE_AGGREGATES, "fin_mes": F.max},
            batch_id,
        )

    return job.on_batch(
        cashouts(ledger.stream(router.ledger_columns), start), process_batch
    )


def track_trailing_outflow(
    ledger: Landing,
    router: Router,
    output: str,
    start: date,
    interval: str | None = None,
) -> StreamJob:
    """Maintain each segment's outflow over 24-hour windows that slide every six hours, in UTC."""
    job = StreamJob(ledger.spark, output, interval)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows_df = materialize(aggregate_trailing_windows(batch_df, router))
        merge_totals(
            job.table, windows_df, WINDOW_MERGE_FUNCTIONS, batch_id, "window_start"
        )

    return job.on_batch(
        cashouts(ledger.stream(router.ledger_columns), start), process_batch
    )


def append_unique_cashouts(
    ledger: Landing,
    router: Router,
    output: str,
    start: date,
    interval: str | None = None,
) -> StreamJob:
    """Append cash-outs with their ``segments``, dropping duplicates however late they arrive.

    Each batch is deduplicated against the IDs already in the table, so replays are idempotent.
    Duplicates share the original's posting date, so only the IDs for the batch's posting dates
    are read back.
    """
    job = StreamJob(ledger.spark, output, interval, partition_by=["posted_month"])
    stream_df = cashouts(ledger.stream(), start).withColumn(
        "posted_ds", utc_day("dat_posted")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_df = router.with_segments(batch_df).select(
            "id_transaction",
            "id_wallet",
            "dat_transaction",
            "amount_trx",
            "segments",
            "posted_ds",
            month_start("posted_ds").alias("posted_month"),
        )
        new_df = new_df.dropDuplicates(["id_transaction"])
        if job.table.exists():
            days = distinct_days(batch_df, "posted_ds")
            months = sorted({day.replace(day=1) for day in days})
            date_filter = build_date_filter("posted_month", months) & build_date_filter(
                "posted_ds", days
            )
            new_df = new_df.join(
                job.table.read(date_filter), "id_transaction", "left_anti"
            )
        job.table.append(new_df.sortWithinPartitions("posted_month", "posted_ds"))

    return job.on_batch(stream_df, process_batch)


def refresh_funding_plan(
    ledger: Landing,
    config: Configuration,
    output: str,
    period: Period,
    model: ModelSettings = ModelSettings(),
    interval: str | None = None,
) -> StreamJob:
    """Update the plan in ``<output>/run_date=<date>`` as rows for past days arrive.

    Fitting needs a segment's full history, so the daily series are stored alongside the plan. Only
    segments changed by a batch are refitted. If a fit fails, the failure is logged and the segment
    keeps its previous plan.
    """
    job = StreamJob(ledger.spark, f"{output}/run_date={period.run_date}", interval)
    series_table = job.side_table("series")
    router = config.router

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delta_df = materialize(segment_series(batch_df, router))
        merge_totals(series_table, delta_df, _SERIES_MERGE_AGGREGATES, batch_id)
        history_amount = F.sum("y").over(Window.partitionBy("segment")).cast(TOTAL)
        changed_df = series_table.read().join(delta_df, "segment", "left_semi")
        changed_df = changed_df.withColumn("history_amount", history_amount)
        keys = ["segment", "history_amount"]
        plan_df, _ = build_plan_with_failures(
            changed_df, keys, config.registry, config.calendar, period.run_date, model
        )
        job.table.upsert(
            plan_df.select(
                "segment", "ds", "observed_days", "history_amount", "yhat", "yhat_upper"
            ),
            SEGMENT_KEYS,
        )

    stream_df = cashouts(
        ledger.stream(router.ledger_columns), period.start, period.run_date
    )
    return job.on_batch(stream_df, process_batch)
