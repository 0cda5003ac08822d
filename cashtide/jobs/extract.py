"""Extract the cash-out history from the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.operators.conditions import ConditionRouter
from cashtide.operators.ledger import cashouts
from cashtide.operators.routing import Router
from cashtide.settings import Period
from cashtide.sources.ledger import FORECAST_COLUMNS, LedgerSource, read_ledger
from cashtide.sources.schemas import ROUTING_CODES
from cashtide.sources.stored import StoredTable


def read_cashouts(
    spark: SparkSession,
    source: LedgerSource,
    period: Period,
    router: Router | ConditionRouter,
    *extra_columns: str,
) -> DataFrame:
    """Read the period's cash-outs with the columns required for routing, plus ``extra_columns``."""
    required_columns = dict.fromkeys([*router.ledger_columns, *extra_columns])
    return cashouts(
        read_ledger(spark, source, period, list(required_columns)),
        period.start,
        period.run_date,
    )


def extract_cashouts(
    spark: SparkSession, source: LedgerSource, output: str, period: Period
) -> StoredTable:
    """Write the period's cash-outs, with outflows positive, overwriting any previous extract.

    Rows are not shuffled. They keep the ledger's order, so readers can skip files by date.
    """
    id_columns = ("id_transaction", "id_wallet")
    ledger = read_ledger(spark, source, period, (*id_columns, *FORECAST_COLUMNS))
    cashouts_df = cashouts(ledger, period.start, period.run_date)
    return StoredTable(spark, output).replace(
        cashouts_df.select(
            *id_columns, "dat_transaction", "ds", "amount_trx", *ROUTING_CODES
        )
    )
