"""Daily series: one row per key and observed day, with the day's net amount ``y``.

Days without transactions are omitted, not zero-filled. Building a series is the only step that
scans every transaction. Each task partially aggregates before the shuffle, so a skewed wallet or
segment costs no more than any other. Downstream, each key has at most one row per day, which
makes windows and per-series operations safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    lit,
    raise_error,
    row_number,
    struct,
    to_json,
    when,
)

from cashtide.functions.dates import month_edge
from cashtide.functions.money import total
from cashtide.operators.routing import Router
from cashtide.sources.schemas import ROUTING_CODES

SEGMENT_KEYS = ("segment",)
WALLET_KEYS = ("id_wallet", "segment")


def daily_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate rows with ``ds`` and ``amount_trx`` into ``y`` and ``n_rows`` per key and day."""
    return df.groupBy(*keys, "ds").agg(
        total("amount_trx").alias("y"), count("*").alias("n_rows")
    )


def roll_up_daily_totals(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up daily totals to a coarser grain."""
    return daily.groupBy(*keys, "ds").agg(
        total("y").alias("y"), F.sum("n_rows").alias("n_rows")
    )


def daily_totals_by_routing_codes(cashouts: DataFrame, router: Router) -> DataFrame:
    """Compute daily totals per routing code combination, the grain needed to audit rules."""
    return router.pinned(daily_totals(cashouts, ROUTING_CODES))


def routed_totals(
    cashouts: DataFrame, router: Router, keys: Sequence[str]
) -> DataFrame:
    """Route cash-outs and compute their daily totals by ``keys``, which include the segment."""
    y = (total("amount_trx"), total)
    n_rows = (count("*"), F.sum)
    return router.aggregate(cashouts, [*keys, "ds"], y=y, n_rows=n_rows)


def segment_series(cashouts: DataFrame, router: Router) -> DataFrame:
    """Build the daily series for each segment, including unregistered ones."""
    return routed_totals(cashouts, router, SEGMENT_KEYS)


def wallet_series(cashouts: DataFrame, router: Router) -> DataFrame:
    """Build the daily series for each wallet and segment, excluding null wallet IDs."""
    return routed_totals(cashouts.filter("id_wallet IS NOT NULL"), router, WALLET_KEYS)


def with_month_edge(series: DataFrame) -> DataFrame:
    return series.withColumn("fin_mes", month_edge("ds"))


def filter_by_min_history(
    series: DataFrame, keys: Sequence[str], min_days: int
) -> DataFrame:
    """Keep the series that have at least ``min_days`` observed days."""
    with_counts = series.withColumn("_days", count("*").over(Window.partitionBy(*keys)))
    return with_counts.filter(col("_days") >= min_days).drop("_days")


def require_unique_days(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows unchanged, with a lazy check that fails the job on a duplicate key and day.

    The check adds no shuffle when applied directly after grouping by key and day.
    """
    with_counts = series.withColumn(
        "_copies", count("*").over(Window.partitionBy(*keys, "ds"))
    )
    message = concat(lit("a series holds a day twice: "), to_json(struct(*keys, "ds")))
    is_unique = when(col("_copies") == 1, True).otherwise(raise_error(message))
    return with_counts.filter(is_unique).drop("_copies")


def find_duplicate_days(
    series: DataFrame, keys: Sequence[str], strict: bool = False
) -> DataFrame:
    """Return the duplicate days in each series, with the series' row and distinct day counts.

    If ``strict`` is set, raise a ``ValueError`` identifying the first duplicate found.
    """
    series_window = Window.partitionBy(*keys)
    duplicates = (
        series.groupBy(*keys, "ds")
        .agg(count("*").alias("copies"))
        .withColumns(
            {
                "series_rows": F.sum("copies").over(series_window),
                "series_days": count("*").over(series_window),
            }
        )
        .filter("copies > 1")
    )
    if strict and (duplicate := duplicates.first()):
        series_name = ", ".join(f"{key}={duplicate[key]}" for key in keys)
        raise ValueError(
            f"the series {series_name} holds {duplicate.ds} {duplicate.copies} times"
        )
    return duplicates


def get_first_n_days(
    series: DataFrame, keys: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return each series' earliest ``n`` rows, numbered from 1 in ``rank_col``."""
    date_asc = Window.partitionBy(*keys).orderBy("ds")
    return series.withColumn(rank_col, row_number().over(date_asc)).filter(
        col(rank_col) <= n
    )


def get_last_n_days(
    series: DataFrame, keys: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return each series' latest ``n`` rows, numbered chronologically from 1 in ``rank_col``."""
    date_desc = Window.partitionBy(*keys).orderBy(desc("ds"))
    latest = series.withColumn(rank_col, row_number().over(date_desc)).filter(
        f"{rank_col} <= {n}"
    )
    max_rank = F.max(rank_col).over(Window.partitionBy(*keys))
    return latest.withColumn(rank_col, max_rank + 1 - col(rank_col))
