"""Cash-out extraction and data quality checks for the raw ledger."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cashtide.functions.dates import SECONDS_PER_DAY, utc_day, utc_midnight

_POSTING_DELAY = "unix_micros(dat_posted) - unix_micros(dat_transaction)"

# Count distinct IDs exactly with one bitmap per bucket of 64 consecutive IDs. IDs are sequential,
# so this shuffles up to 64 times fewer rows than a distinct count would.
ID_BITMAP_BUCKET = "shiftright(id_transaction, 6)"
ID_BITMAP_AGG = "bit_or(shiftleft(1L, CAST(id_transaction & 63 AS int)))"

QUALITY_CHECKS = {
    "no_time": "dat_transaction IS NULL",
    "no_amount": "amt_transaction IS NULL",
    "odd_flag": "is_cashout IS NULL OR is_cashout NOT IN ('0', '1')",
    "reversals": "is_cashout = '1' AND amt_transaction > 0",
    "late_rows": f"{_POSTING_DELAY} > {SECONDS_PER_DAY * 1_000_000}",
    "future_rows": "dat_transaction > dat_posted",
}


def cashouts(
    ledger: DataFrame, start_date: date, run_date: date | None = None
) -> DataFrame:
    """Return cash-outs on or after ``start_date`` and, if given, before ``run_date``.

    Adds the UTC date ``ds`` and ``amount_trx``, the negated ledger amount, so outflows are positive
    and reversals offset them. Supports both batch and streaming DataFrames.
    """
    transaction_time = col("dat_transaction")
    predicate = (col("is_cashout") == "1") & (
        transaction_time >= utc_midnight(start_date)
    )
    if run_date is not None:
        predicate &= transaction_time < utc_midnight(run_date)
    return (
        ledger.filter(predicate)
        .withColumns(
            {"ds": utc_day(transaction_time), "amount_trx": -col("amt_transaction")}
        )
        .drop("is_cashout", "amt_transaction")
    )


def quality_by_posting_day(ledger: DataFrame) -> DataFrame:
    """Count total rows, duplicates and rows flagged by each of ``QUALITY_CHECKS`` per posting day."""
    bucket_stats = ledger.groupBy(
        utc_day("dat_posted").alias("posted_ds"), expr(ID_BITMAP_BUCKET)
    ).agg(
        expr(ID_BITMAP_AGG).alias("ids_seen"),
        count("*").alias("n_rows"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in QUALITY_CHECKS.items()
        ),
    )
    return bucket_stats.groupBy("posted_ds").agg(
        F.sum("n_rows").alias("n_rows"),
        expr("sum(n_rows - bit_count(ids_seen)) AS repeated_rows"),
        *(F.sum(name).alias(name) for name in QUALITY_CHECKS),
    )
