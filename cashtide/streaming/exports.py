"""Streaming jobs over CSV payout exports and sheet downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from cashtide.functions.money import total
from cashtide.operators import payouts, sheets
from cashtide.sources.landing import Landing
from cashtide.sources.schemas import SHEET_COLUMNS
from cashtide.sources.workspace import materialize
from cashtide.streaming.runner import StreamJob, merge_totals, append_batch


def track_provider_totals(
    lines: Landing, output: str, interval: str | None = None
) -> StreamJob:
    """Maintain daily totals per provider and country as ``payout_csv_lines`` arrive.

    Lines that cannot be parsed are written exactly once to the table ``<output>/quarantine``.
    """
    job = StreamJob(lines.spark, output, interval)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(payouts.parse_lines(batch_df))
        append_batch(
            job.side_table("quarantine"), payouts.rejected(parsed_df), batch_id
        )
        totals_df = materialize(
            payouts.provider_country_totals(payouts.filter_valid_records(parsed_df))
        )
        merge_totals(
            job.table, totals_df, {"y": total, "num_transacciones": F.sum}, batch_id
        )

    return job.on_batch(lines.stream(), process_batch)


def track_sheets(
    exports: Landing,
    output: str,
    interval: str | None = None,
    delimiters: Sequence[str] = sheets.ANY_DELIMITER,
) -> StreamJob:
    """Maintain the rows of each sheet's latest valid export as ``sheet_exports`` arrive.

    The job tracks the export loaded for each sheet, so an older or invalid export never replaces
    it, regardless of arrival order. Invalid exports go to the table ``<output>/invalid_exports``.
    """
    job = StreamJob(exports.spark, output, interval)
    loaded_table = job.side_table("loaded")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = sheets.validate_exports(batch_df, delimiters)
        outcomes_df = materialize(
            validated_df.select(*sheets.EXPORT_KEYS, "outcome", "bad_row_no")
        )
        append_batch(
            job.side_table("invalid_exports"),
            outcomes_df.filter("outcome != 'ok'"),
            batch_id,
        )

        latest_df = sheets.get_latest_valid_exports(outcomes_df)
        if loaded_table.exists():
            sort_key = struct(*sheets.EXPORT_ORDER)
            loaded_df = loaded_table.read().select("sheet_id", sort_key.alias("known"))
            is_newer = isnull("known") | (sort_key > col("known"))
            latest_df = (
                latest_df.join(loaded_df, "sheet_id", "left")
                .filter(is_newer)
                .drop("known")
            )
        latest_df = materialize(latest_df)
        rows_df = sheets.parse_clean_rows(
            sheets.parse_selected_export_headers(batch_df, latest_df, delimiters)
        )
        rows_df = rows_df.select("sheet_id", "export_id", "row_no", *SHEET_COLUMNS)
        job.table.upsert(rows_df, ["sheet_id"], replaced=latest_df)
        loaded_table.upsert(latest_df, ["sheet_id"])

    return job.on_batch(exports.stream(), process_batch)
