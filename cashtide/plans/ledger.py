"""Queries that transform the ledger into daily segment series and audit each step."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashtide.jobs.extract import extract_cashouts
from cashtide.jobs.ledger_archive import archive_and_extract
from cashtide.jobs.routing_trial import preview_routing_changes
from cashtide.jobs.series_merge import merge_loads
from cashtide.operators import routing_audit
from cashtide.operators.conditions import Conditions
from cashtide.operators.demand import find_late_restatements
from cashtide.operators.ledger import quality_by_posting_day
from cashtide.operators.series import SEGMENT_KEYS, require_unique_days, with_month_edge
from cashtide.plans.inputs import Inputs
from cashtide.settings import Period
from cashtide.sources.stored import StoredTable
from cashtide.sources.tables import table_path
from cashtide.sources.workspace import new_scratch_path

LOAD_BOUNDARIES = (date(2026, 1, 1), date(2026, 2, 1))

# Alternative segmentation by transaction size, desk and operating hours instead of by provider.
PROPOSED_SEGMENTS = {
    "large_bank": "des_transaction_type = 'SENT_TO_BANK' AND amount_trx >= 2000",
    "small_ticket": "amount_trx > 0 AND amount_trx < 500 AND NOT cod_provider = 'MANUAL'",
    "manual_desk": """cod_provider = 'MANUAL'
        AND NOT (des_dest_ent_country = 'GUATEMALA' AND cod_dest_acc_currency = 'GTQ')""",
    "always_on": """endswith(des_transaction_type, '_CRYPTO')
        OR endswith(des_transaction_type, '_CARD') OR weekday(ds) >= 5""",
}


def cashout_extract(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    output: str | None = None,
) -> DataFrame:
    """Write the period's cash-outs with outflows as positive amounts, and return the extract."""
    source = table_path(data_dir, "wallet_transactions")
    return extract_cashouts(
        spark, source, output or new_scratch_path(spark, "extract"), period
    ).read()


def ledger_month_archive(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(date(2025, 10, 15), date(2026, 2, 1)),
    output: str | None = None,
) -> DataFrame:
    """Archive the ledger by month, extract a period from it, and return monthly control totals."""
    source = table_path(data_dir, "wallet_transactions")
    output = output or new_scratch_path(spark, "ledger-archive")
    return archive_and_extract(spark, source, output, period).control_totals


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues that would silently distort a forecast, per posting date."""
    return quality_by_posting_day(Inputs(spark, data_dir).table("wallet_transactions"))


def routed_cashouts(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Return one row per cash-out and matching segment."""
    data = Inputs(spark, data_dir, period)
    routed = data.router.route(data.cashouts)
    return routed.select("id_transaction", "id_wallet", "segment", "ds", "amount_trx")


def segment_daily_series(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Return the models' training series: net outflow per segment and day with activity."""
    series = Inputs(spark, data_dir, period).segment_series
    return with_month_edge(require_unique_days(series, SEGMENT_KEYS))


def daily_series_merge(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    boundaries: Sequence[date] = LOAD_BOUNDARIES,
    output: str | None = None,
) -> DataFrame:
    """Build the stored segment series by merging incremental loads in posting order."""
    data = Inputs(spark, data_dir, period)
    table = StoredTable(spark, output or new_scratch_path(spark, "series"))
    return merge_loads(table, data.cashouts, data.router, boundaries).read()


def late_posting_restatements(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Find daily segment totals restated by postings that arrived after the next morning's run."""
    data = Inputs(spark, data_dir, period)
    return find_late_restatements(data.cashouts, data.router)


def unrouted_cashouts(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Summarize cash-outs matching no segment, separating malformed codes from missing rules."""
    data = Inputs(spark, data_dir, period)
    return routing_audit.unrouted_combinations(data.cashouts, data.router)


def segment_overlap(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Return the monthly amount shared by each segment pair, which would be funded twice."""
    data = Inputs(spark, data_dir, period)
    return routing_audit.monthly_overlap(data.cashouts, data.router)


def routing_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Reconcile the daily total across segments with the ledger total."""
    data = Inputs(spark, data_dir, period)
    return routing_audit.reconcile_daily_totals(data.cashouts, data.router)


def rule_coverage(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Summarize the cash-outs each rule matches and those that would be unrouted without it."""
    data = Inputs(spark, data_dir, period)
    return routing_audit.coverage_by_rule(data.cashouts, data.router)


def routing_change_impact(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    proposed: Conditions = PROPOSED_SEGMENTS,
) -> DataFrame:
    """Preview the amounts moving from current segments to those defined by proposed predicates."""
    source = table_path(data_dir, "wallet_transactions")
    return preview_routing_changes(
        spark, source, proposed, period, Inputs(spark, data_dir).router
    )
