"""Archive the full ledger partitioned by month, so jobs can prune months outside their period."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    date_format,
    expr,
    lit,
)

from cashtide.functions.dates import utc_day
from cashtide.functions.money import total
from cashtide.jobs.extract import extract_cashouts
from cashtide.operators.ledger import ID_BITMAP_AGG, ID_BITMAP_BUCKET
from cashtide.settings import Period
from cashtide.sources.ledger import (
    LEDGER_MONTH,
    UNDATED,
    LedgerSource,
    read_full_ledger,
)
from cashtide.sources.stored import StoredTable


class MonthlyArchive(NamedTuple):
    """Archive outputs. ``ledger.path`` can be used as the ledger source for any job."""

    ledger: StoredTable
    extract: StoredTable
    control_totals: DataFrame


def archive_ledger(
    spark: SparkSession, source: LedgerSource, output: str, period: Period = Period()
) -> StoredTable:
    """Overwrite the archive with all ledger rows and columns, partitioned by ``ledger_month``.

    The partition value is the transaction's UTC month, or 'undated'. There is no shuffle, so a
    large month is written by as many tasks as read it. The row count and net amount are observed
    during the read. If the written files do not match them, an error is raised and the previous
    archive is left unchanged.
    """
    metrics = count("*").alias("n_rows"), total("amt_transaction").cast("string").alias(
        "net"
    )
    observation = Observation()
    ledger = read_full_ledger(spark, source, period).observe(observation, *metrics)

    def verify_totals(written: DataFrame) -> dict:
        archive_totals = written.agg(*metrics).first().asDict()
        if archive_totals != observation.get:
            raise RuntimeError(
                f"the archive has {archive_totals}, but the ledger has {observation.get}"
            )
        return archive_totals

    rows = ledger.withColumn(LEDGER_MONTH, _month(utc_day("dat_transaction")))
    return StoredTable(spark, output, partition_by=[LEDGER_MONTH]).replace(
        rows, verify=verify_totals
    )


def archive_and_extract(
    spark: SparkSession, source: LedgerSource, output: str, period: Period
) -> MonthlyArchive:
    """Archive the ledger to ``output``, then extract the period's cash-outs from the archive only.

    The extract is written to ``<output>/_extract``. Control totals have one row per archived month.
    """
    archive = archive_ledger(spark, source, output, period)
    extract = extract_cashouts(spark, archive.path, f"{output}/_extract", period)
    return MonthlyArchive(
        archive, extract, _control_totals(archive.read(), extract.read())
    )


def _control_totals(archive: DataFrame, extract: DataFrame) -> DataFrame:
    bucket_totals = archive.groupBy(LEDGER_MONTH, expr(ID_BITMAP_BUCKET)).agg(
        count("*").alias("n_rows"),
        bit_count(expr(ID_BITMAP_AGG)).alias("n_transactions"),
        total("amt_transaction").alias("net_amount"),
    )
    extracted = extract.select(
        _month(col("ds")).alias(LEDGER_MONTH), "ds", "amount_trx"
    )
    return (
        bucket_totals.unionByName(extracted, allowMissingColumns=True)
        .groupBy(LEDGER_MONTH)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_transactions").alias("n_transactions"),
            total("net_amount").alias("net_amount"),
            count("ds").alias("period_rows"),
            total("amount_trx").alias("period_amount"),
        )
    )


def _month(day: Column) -> Column:
    return coalesce(date_format(day, "yyyy-MM"), lit(UNDATED))
