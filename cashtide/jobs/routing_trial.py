"""Dry-run proposed segment routing against the full ledger before replacing the current routing."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.jobs.extract import read_cashouts
from cashtide.operators.conditions import ConditionRouter, Conditions
from cashtide.operators.routing import Router
from cashtide.operators.routing_audit import compute_change_impact
from cashtide.settings import Period
from cashtide.sources.ledger import LedgerSource


def preview_routing_changes(
    spark: SparkSession,
    source: LedgerSource,
    proposed_conditions: Conditions,
    period: Period,
    current_router: Router | ConditionRouter,
) -> DataFrame:
    """Return the amount that would move from each current segment to each proposed segment.

    Invalid conditions are rejected before the ledger is read.
    """
    proposed_router = ConditionRouter(spark, proposed_conditions)
    cashouts = read_cashouts(
        spark, source, period, current_router, *proposed_router.ledger_columns
    )
    return compute_change_impact(cashouts, current_router, proposed_router)
