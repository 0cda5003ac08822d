"""Load funding sheets into the funding table, by full reload or by upserting on the date.

Each export is validated and parsed with the delimiter detected from its header. The default
candidates are comma, tab, pipe and semicolon.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    try_element_at,
)

from cashtide.functions.delimited import DELIMITERS
from cashtide.operators.sheet_loads import (
    SheetLoad,
    control_total_aggregates,
    load_exports,
)
from cashtide.operators.sheets import (
    ANY_DELIMITER,
    EXPORT_ORDER,
    parse_clean_rows,
    is_in_large_sheet,
    parse_selected_export_headers,
    sheet_records,
    valid_exports,
    validate_exports,
    with_amount_columns,
)
from cashtide.sources.catalog_table import CatalogTable
from cashtide.sources.schemas import (
    FUNDING_ROWS,
    SHEET_AMOUNTS,
    SHEET_COLUMNS,
    SHEET_PROVIDERS,
)
from cashtide.sources.stored import StoredTable
from cashtide.sources.tables import create_literal_table
from cashtide.sources.workspace import materialize

# Matches manually entered rows, which are retained on reload.
PINNED_ROW_CONDITION = "id = 0 OR id IS NULL"

_SHEET_DAY_KEYS = ("sheet_id", "date_label")

# Enough bits for monotonically_increasing_id values across up to a million partitions.
_ID_BLOCK_BITS = 53
_ID_BLOCKS = 1 << (63 - _ID_BLOCK_BITS)


class ReloadResult(NamedTuple):
    funding: StoredTable
    report: StoredTable


class ArchiveResult(NamedTuple):
    rows: StoredTable
    log: StoredTable


def reload_sheets(
    exports: DataFrame | SheetLoad,
    output: str,
    initial: DataFrame | None = None,
    delimiters: Sequence[str] = ANY_DELIMITER,
    keep: Column | str = PINNED_ROW_CONDITION,
) -> ReloadResult:
    """Run ``refresh_sheets`` on ``<output>/funding`` and write the load report to ``/report``."""
    load = (
        exports if isinstance(exports, SheetLoad) else load_exports(exports, delimiters)
    )
    spark = load.rows.sparkSession
    funding = StoredTable(spark, f"{output}/funding")
    refresh_sheets(funding, load, keep, initial)
    return ReloadResult(
        funding, StoredTable(spark, f"{output}/report").replace(load.report)
    )


def refresh_sheets(
    target: StoredTable | CatalogTable,
    load: SheetLoad,
    keep: Column | str = PINNED_ROW_CONDITION,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Replace each sheet's rows with its latest valid export and return the table's previous rows.

    Existing rows that match ``keep`` are retained, unless a previous refresh inserted them. Sheets
    without a valid export are left unchanged. ``initial`` seeds the table if it does not exist yet.

    Inserted rows are counted during the write. All sheets are committed atomically, and only if the
    counts match those from validation. A failed or interrupted run leaves the table unchanged.
    """
    before = _read_existing_rows(target, initial)
    is_retained = (expr(keep) if isinstance(keep, str) else keep).eqNullSafe(True)
    if "export_id" in map(str.lower, before.columns):
        is_retained &= isnull("export_id")
    reloaded_ids = load.report.dropna(subset="loaded_export_id").selectExpr(
        "sheet_id AS reloaded_id"
    )
    retained_rows = before.join(
        reloaded_ids,
        (col("sheet_id") == col("reloaded_id")) & ~is_retained,
        "left_anti",
    )
    new_columns = {
        "id": monotonically_increasing_id() + _find_free_id_block(before),
        "_inserted": lit(1),
    }
    columns = [*new_columns, "sheet_id", "export_id", "row_no", *SHEET_COLUMNS]
    new_rows = load.rows.withColumns(new_columns).select(columns)

    observation = Observation()
    after = new_rows.unionByName(retained_rows, allowMissingColumns=True)
    after = after.observe(
        observation, *control_total_aggregates(col("_inserted"))
    ).drop("_inserted")

    def verify_totals(_: DataFrame) -> dict:
        if observation.get != load.validated:
            raise RuntimeError(
                f"validated {load.validated}, but wrote {observation.get}"
            )
        return {"inserted": observation.get["rows"]}

    target.replace(after, verify=verify_totals)
    return before


def archive_exports(
    exports: DataFrame, output: str, delimiters: Sequence[str] = ANY_DELIMITER
) -> ArchiveResult:
    """Write all validation results to ``<output>/log`` and rows of valid exports to ``/rows``."""
    spark = exports.sparkSession
    delimiter_names = map_from_arrays(
        lit(list(DELIMITERS.values())), lit(list(DELIMITERS))
    )
    validation_results = validate_exports(exports, delimiters).select(
        "export_id",
        "sheet_id",
        coalesce(try_element_at(delimiter_names, "delimiter"), "delimiter").alias(
            "delimiter"
        ),
        "outcome",
        "bad_row_no",
        "row_count",
    )
    log = StoredTable(spark, f"{output}/log").replace(validation_results)
    rows = parse_clean_rows(
        parse_selected_export_headers(exports, valid_exports(log.read()), delimiters)
    )
    return ArchiveResult(StoredTable(spark, f"{output}/rows").replace(rows), log)


def control_totals(archive: ArchiveResult) -> DataFrame:
    """Count date labels and provider amounts, and sum the amounts, per valid archived export."""
    amounts = array_compact(array(*SHEET_PROVIDERS))
    totals = (
        archive.rows.read()
        .groupBy("export_id", "sheet_id")
        .agg(
            count("date_label").alias("n_labels"),
            F.sum(size(amounts)).alias("n_amounts"),
            F.sum(aggregate(amounts, lit(0.0), lambda acc, x: acc + x)).alias("amount"),
        )
    )
    loaded_exports = valid_exports(archive.log.read())
    return loaded_exports.join(totals, ["export_id", "sheet_id"], "left").fillna(0)


def merge_sheets(
    exports: DataFrame,
    output: str,
    initial: DataFrame | None = None,
    delimiters: Sequence[str] = ANY_DELIMITER,
) -> StoredTable:
    """Upsert the latest row per sheet and date label across all valid exports.

    Dates no longer present in a sheet are retained. Each merged row tracks its source export, so
    the merge is idempotent and gives the same result however exports are batched or ordered.
    """
    funding = StoredTable(exports.sparkSession, output)
    valid_df = valid_exports(validate_exports(exports, delimiters))
    latest_rows = with_amount_columns(
        _get_latest_records(valid_df, is_in_large_sheet(exports))
    )
    existing_rows = _read_existing_rows(funding, initial).drop("id")
    if funding.exists():
        previously_merged = existing_rows.filter("export_id IS NOT NULL")
        latest_rows = _get_latest_per_day(
            latest_rows.unionByName(previously_merged), SHEET_AMOUNTS
        )
        existing_rows = existing_rows.filter("export_id IS NULL")
    latest_rows = materialize(latest_rows)
    retained_rows = existing_rows.join(latest_rows, list(_SHEET_DAY_KEYS), "left_anti")
    return funding.replace(
        latest_rows.unionByName(retained_rows, allowMissingColumns=True)
    )


def _get_latest_records(valid_df: DataFrame, is_large: Column) -> DataFrame:
    """Return the latest record for each sheet and date label.

    When one task holds all exports of a sheet, it deduplicates the records without shuffling them.
    Only large sheets span multiple tasks and need a second shuffle to merge the partial results.
    """

    def deduplicate(records: DataFrame) -> DataFrame:
        return _get_latest_per_day(records.dropna(subset="date_label"), ["record"])

    small_sheet_records = sheet_records(valid_df.filter(~is_large), whole_sheets=True)
    large_sheet_records = sheet_records(valid_df.filter(is_large))
    return deduplicate(small_sheet_records).unionByName(
        deduplicate(large_sheet_records)
    )


def _get_latest_per_day(rows: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    order_columns = (*EXPORT_ORDER, "row_no")
    latest = max_by(struct(*order_columns, *value_columns), struct(*order_columns))
    return (
        rows.groupBy(*_SHEET_DAY_KEYS)
        .agg(latest.alias("newest"))
        .select(*_SHEET_DAY_KEYS, "newest.*")
    )


def _read_existing_rows(
    table: StoredTable | CatalogTable, initial: DataFrame | None
) -> DataFrame:
    if table.exists():
        return table.read()
    return (
        create_literal_table(table.spark, [], FUNDING_ROWS)
        if initial is None
        else initial
    )


def _find_free_id_block(rows: DataFrame) -> int:
    """Return the start of an unused block of positive IDs, above the maximum ID if possible."""
    max_id, used_blocks = rows.agg(
        F.max("id"), collect_set(shiftright("id", _ID_BLOCK_BITS))
    ).first()
    if _ID_BLOCKS - 1 not in used_blocks:
        return max(max_id or 0, 0) + 1
    free_blocks = set(range(_ID_BLOCKS)) - set(used_blocks)
    if not free_blocks:
        raise ValueError("the funding table has no free block of ids left")
    return (min(free_blocks) << _ID_BLOCK_BITS) + 1
