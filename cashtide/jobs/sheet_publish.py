"""Publish the synced funding rows to a catalog table and reconcile the written data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, zeroifnull

from cashtide.jobs.sheet_sync import PINNED_ROW_CONDITION, refresh_sheets
from cashtide.operators.sheet_loads import SheetLoad, load_exports
from cashtide.operators.sheets import ANY_DELIMITER
from cashtide.sources.catalog_table import CatalogTable
from cashtide.sources.schemas import SHEET_PROVIDERS


class PublishResult(NamedTuple):
    """Row count reconciliation and ``build_load_report`` output, each with one row per sheet."""

    reconciliation: DataFrame
    report: DataFrame


def publish_sheets(
    exports: DataFrame | SheetLoad,
    table: str,
    keep: Column | str = PINNED_ROW_CONDITION,
    folder: str | None = None,
    delimiters: Sequence[str] = ANY_DELIMITER,
) -> PublishResult:
    """Refresh each sheet's rows in the catalog table from its latest valid export.

    The table is created if it does not exist, and its files are stored under ``folder``. ``keep``
    selects the existing rows to retain; see ``refresh_sheets``. Reconciliation counts come from
    querying the table by name before and after the write.
    """
    load = (
        exports if isinstance(exports, SheetLoad) else load_exports(exports, delimiters)
    )
    target = CatalogTable(load.rows.sparkSession, table, folder)
    before = refresh_sheets(target, load, keep)
    return PublishResult(_reconcile(before, target.read(), load.report), load.report)


def _reconcile(before: DataFrame, after: DataFrame, report: DataFrame) -> DataFrame:
    amount_count_sql = " + ".join(
        f"int({name} IS NOT NULL)" for name in SHEET_PROVIDERS
    )
    current_rows = after.selectExpr(
        "sheet_id", "export_id IS NOT NULL AS is_new", f"{amount_count_sql} AS filled"
    )
    return (
        before.selectExpr("sheet_id", "true AS is_old")
        .unionByName(current_rows, allowMissingColumns=True)
        .unionByName(
            report.select("sheet_id", "loaded_export_id"), allowMissingColumns=True
        )
        .groupBy("sheet_id")
        .agg(
            F.max("loaded_export_id").alias("export_id"),
            count("is_old").alias("rows_before"),
            expr("count_if(NOT is_new) AS rows_kept"),
            expr("count(is_old) - count_if(NOT is_new) AS rows_deleted"),
            count_if("is_new").alias("rows_inserted"),
            count("is_new").alias("rows_after"),
            zeroifnull(F.sum("filled")).alias("n_amounts"),
        )
    )
