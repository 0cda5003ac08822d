"""Queries that load, validate and aggregate the treasury desks' funding sheets."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cashtide.jobs.sheet_publish import publish_sheets
from cashtide.jobs.sheet_sync import PINNED_ROW_CONDITION, merge_sheets, reload_sheets
from cashtide.operators import sheet_audit
from cashtide.operators.sheet_loads import build_load_report
from cashtide.operators.sheets import (
    COMMA_ONLY,
    parse_clean_rows,
    repartition_exports,
    valid_exports,
    validate_exports,
)
from cashtide.plans.inputs import Inputs
from cashtide.settings import Period
from cashtide.sources.catalog_table import CatalogTable
from cashtide.sources.schemas import SHEET_COLUMNS
from cashtide.sources.workspace import new_scratch_path


def sheet_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each valid export and the first error of each invalid one."""
    validated = validate_exports(Inputs(spark, data_dir).exports)
    return validated.select(
        "export_id", "sheet_id", "outcome", "bad_row_no", "row_count"
    )


def sheet_rows_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid export into typed rows with the fixed 27-column schema."""
    exports = repartition_exports(Inputs(spark, data_dir).exports)
    return parse_clean_rows(valid_exports(validate_exports(exports)))


def sheet_table_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh each sheet's rows in the funding table from its latest valid export."""
    data = Inputs(spark, data_dir)
    output = output or new_scratch_path(spark, "sheet-reload")
    result = reload_sheets(data.exports, output, data.table("funding_rows"), COMMA_ONLY)
    return result.funding.read()


def funding_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    keep: str = f"{PINNED_ROW_CONDITION} OR date_label IS NULL",
    output: str | None = None,
) -> DataFrame:
    """Publish synced rows to a catalog table; count retained, deleted and inserted rows per sheet.

    A missing table is initialized from ``funding_rows``. If ``table`` is omitted, a unique name is
    generated.
    """
    data = Inputs(spark, data_dir)
    output = output or new_scratch_path(spark, "funding-table")
    target = CatalogTable(spark, table or f"funding_{uuid4().hex[:12]}", output)
    if not target.exists():
        target.replace(data.table("funding_rows"))
    return publish_sheets(
        data.exports, target.name, keep, output, COMMA_ONLY
    ).reconciliation


def sheet_sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the reload, reporting each sheet's insert count and any validation error."""
    return build_load_report(validate_exports(Inputs(spark, data_dir).exports))


def sheet_sync_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sheet's sync outages and report how stale its loaded rows became."""
    return sheet_audit.find_sync_outages(Inputs(spark, data_dir).exports)


def sheet_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert valid exports into the funding table by date, keeping dates later exports omit."""
    data = Inputs(spark, data_dir)
    output = output or new_scratch_path(spark, "sheet-merge")
    table = merge_sheets(data.exports, output, data.table("funding_rows"), COMMA_ONLY)
    return table.read().select("sheet_id", "export_id", *SHEET_COLUMNS)


def sheet_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renamed, missing and duplicate headers, which cause null or dropped columns on load."""
    return sheet_audit.find_header_issues(Inputs(spark, data_dir).valid_exports)


def sheet_rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-empty amount cells in current sheets that parse as null, for their owners to fix."""
    return sheet_audit.find_rejected_cells(Inputs(spark, data_dir).current_exports)


def sheet_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in current sheets whose entered total differs from the sum of provider amounts."""
    return sheet_audit.find_total_mismatches(Inputs(spark, data_dir).current_exports)


def sheet_provider_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the funding in all current sheets by provider and month."""
    return sheet_audit.monthly_provider_totals(Inputs(spark, data_dir).current_exports)


def sheet_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff amounts between consecutive valid exports, since reloads keep no audit trail."""
    return sheet_audit.diff_export_versions(Inputs(spark, data_dir).valid_exports)


def funded_vs_paid_balance(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Compute each segment's running balance of funding minus ledger payouts."""
    data = Inputs(spark, data_dir, period)
    return sheet_audit.compute_running_balance(
        data.current_exports, data.segment_series, data.registry, period
    )
