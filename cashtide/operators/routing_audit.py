"""Routing rule audits that find cash-outs funded more than once or not at all."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    size,
    struct,
    when,
)

from cashtide.functions.dates import month_start
from cashtide.functions.money import total
from cashtide.functions.text import tidy_code
from cashtide.operators.conditions import ConditionRouter
from cashtide.operators.routing import Router
from cashtide.operators.series import daily_totals_by_routing_codes, daily_totals
from cashtide.sources.schemas import ROUTING_CODES


def unrouted_combinations(cashouts: DataFrame, router: Router) -> DataFrame:
    """Return unmatched code combinations, flagged ``fixable`` if they match once normalized."""
    combinations = cashouts.groupBy(*ROUTING_CODES).agg(
        count("*").alias("n_rows"),
        total("amount_trx").alias("amount"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )
    unrouted = router.with_segments(router.pinned(combinations)).filter(
        "size(segments) = 0"
    )
    normalized = unrouted.select(
        struct(*combinations.columns).alias("as_found"),
        *(tidy_code(code_col).alias(code_col) for code_col in ROUTING_CODES),
    )
    return router.with_segments(normalized).selectExpr(
        "as_found.*", "size(segments) > 0 AS fixable"
    )


def monthly_overlap(cashouts: DataFrame, router: Router) -> DataFrame:
    """Aggregate the cash-outs shared by each pair of segments per month.

    Pairs are generated from each code combination's few segments after pre-aggregation, so their
    number depends on the rules rather than on the size of the ledger.
    """
    segmented = router.with_segments(daily_totals_by_routing_codes(cashouts, router))
    return (
        segmented.selectExpr("*", "posexplode(segments) AS (position, segment_a)")
        .selectExpr(
            "*", "explode(slice(segments, position + 2, size(segments))) AS segment_b"
        )
        .groupBy(month_start("ds").alias("month_start"), "segment_a", "segment_b")
        .agg(F.sum("n_rows").alias("n_rows"), total("y").alias("amount"))
    )


def reconcile_daily_totals(cashouts: DataFrame, router: Router) -> DataFrame:
    """Reconcile daily totals: segment_amount = ledger_amount - unrouted_amount + extra_amount."""
    n_segments = size("segments")
    y = col("y")
    n_rows = col("n_rows")
    return (
        router.with_segments(daily_totals_by_routing_codes(cashouts, router))
        .groupBy("ds")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            total(y).alias("ledger_amount"),
            F.sum(when(n_segments == 0, n_rows).otherwise(0)).alias("unrouted_rows"),
            total(when(n_segments == 0, y)).alias("unrouted_amount"),
            F.sum(when(n_segments > 1, n_rows).otherwise(0)).alias("shared_rows"),
            total(when(n_segments > 1, y * (n_segments - 1))).alias("extra_amount"),
            total(y * n_segments).alias("segment_amount"),
        )
    )


def coverage_by_rule(cashouts: DataFrame, router: Router) -> DataFrame:
    """Aggregate each rule's matches. The ``sole_*`` columns cover its exclusive matches."""
    is_exclusive = size("rule_ids") == 1
    matched = router.with_rule_ids(
        daily_totals_by_routing_codes(cashouts, router)
    ).select(
        explode("rule_ids").alias("rule_id"),
        "ds",
        "n_rows",
        "y",
        when(is_exclusive, col("n_rows")).otherwise(0).alias("sole_rows"),
        when(is_exclusive, col("y")).alias("sole_y"),
    )
    all_rules = router.rules.selectExpr(
        "rule_id", "segment", "0L AS n_rows", "0L AS sole_rows"
    )
    return (
        all_rules.unionByName(matched, allowMissingColumns=True)
        .groupBy("rule_id")
        .agg(
            F.max("segment").alias("segment"),
            F.sum("n_rows").alias("n_rows"),
            total("y").alias("amount"),
            F.sum("sole_rows").alias("sole_rows"),
            total("sole_y").alias("sole_amount"),
            F.max("ds").alias("last_ds"),
        )
    )


def compute_change_impact(
    cashouts: DataFrame,
    current_router: Router | ConditionRouter,
    proposed_router: ConditionRouter,
) -> DataFrame:
    """Aggregate cash-outs by current and proposed segment; null means unrouted on that side.

    Cash-outs unrouted on both sides are dropped. Pairs are generated after pre-aggregating by day
    and segment arrays, so their number depends on the rules rather than on the size of the ledger.
    """
    segmented = proposed_router.with_segments(cashouts).withColumnRenamed(
        "segments", "proposed"
    )
    return (
        daily_totals(current_router.with_segments(segmented), ["segments", "proposed"])
        .withColumn("present_segment", explode_outer("segments"))
        .withColumn("proposed_segment", explode_outer("proposed"))
        .dropna("all", subset=["present_segment", "proposed_segment"])
        .groupBy("present_segment", "proposed_segment")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            total("y").alias("amount"),
            count_distinct("ds").alias("observed_days"),
        )
    )
