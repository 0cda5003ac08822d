"""Incrementally merge newly posted rows into the stored segment series without a full reload."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cashtide.functions.dates import utc_midnight
from cashtide.functions.money import total
from cashtide.operators.routing import Router
from cashtide.operators.series import segment_series
from cashtide.sources.stored import StoredTable


def filter_by_posting_date(
    cashouts: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return rows posted in ``[start_date, end_date)``. None leaves that side unbounded."""
    if start_date is not None:
        cashouts = cashouts.filter(col("dat_posted") >= utc_midnight(start_date))
    if end_date is not None:
        cashouts = cashouts.filter(col("dat_posted") < utc_midnight(end_date))
    return cashouts


def merge_load(
    table: StoredTable, load_no: int, cashouts: DataFrame, router: Router
) -> bool:
    """Add one load's cash-outs to the series. Returns False if the load was already applied.

    The list of applied loads is stored in the same step as the series, so a stop can neither lose
    a load nor let it count twice.
    """
    applied_loads = table.notes().get("loads", [])
    if load_no in applied_loads:
        return False
    load_col = lit(load_no)
    series = segment_series(cashouts, router).withColumns(
        {"first_load": load_col, "last_load": load_col}
    )
    if table.exists():
        series = (
            series.unionByName(table.read())
            .groupBy("segment", "ds")
            .agg(
                total("y").alias("y"),
                F.sum("n_rows").alias("n_rows"),
                F.min("first_load").alias("first_load"),
                F.max("last_load").alias("last_load"),
            )
        )
    table.replace(series, notes={"loads": [*applied_loads, load_no]})
    return True


def merge_loads(
    table: StoredTable, cashouts: DataFrame, router: Router, boundaries: Sequence[date]
) -> StoredTable:
    """Split cash-outs into loads 1, 2, ... at the given posting dates and merge them in order."""
    date_ranges = zip([None, *boundaries], [*boundaries, None])
    for load_no, (start_date, end_date) in enumerate(date_ranges, start=1):
        merge_load(
            table,
            load_no,
            filter_by_posting_date(cashouts, start_date, end_date),
            router,
        )
    return table
