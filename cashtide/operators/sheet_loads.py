"""Load the latest valid export of each sheet and build the load report."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    struct,
    when,
    zeroifnull,
)

from cashtide.functions.delimited import find_delimiter, get_record_error, split_fields
from cashtide.operators.ordering import with_row_index
from cashtide.operators.sheets import (
    ANY_DELIMITER,
    EXPORT_ORDER,
    MARKER_LINES,
    parse_clean_rows,
    count_data_records,
    header_positions,
    to_typed_rows,
    validate_exports,
    with_record,
)
from cashtide.sources.csv_records import CsvFolder
from cashtide.sources.sheet_files import SHEET_FILES, read_sheet_files
from cashtide.sources.workspace import stage


class SheetLoad(NamedTuple):
    """The load ``report``, the typed ``rows`` to insert, and their ``validated`` control totals."""

    report: DataFrame
    rows: DataFrame
    validated: dict


def build_load_report(validation_results: DataFrame, *extra_cols: str) -> DataFrame:
    """Report each sheet's latest valid export, and the first error in its latest export, if any.

    ``extra_cols`` are additional columns to select from the loaded export. Partial aggregation
    keeps only the latest exports in each task, so a sheet with many exports does not cause skew.
    """
    valid_sort_key = when(col("outcome") == "ok", struct(*EXPORT_ORDER))
    sheets = validation_results.groupBy("sheet_id").agg(
        max_by(struct("export_id", "row_count", *extra_cols), valid_sort_key).alias(
            "loaded"
        ),
        F.max(struct(*EXPORT_ORDER, "outcome", "bad_row_no")).alias("newest"),
    )
    return sheets.selectExpr(
        "sheet_id",
        "loaded.export_id AS loaded_export_id",
        "loaded.row_count AS inserted",
        "newest.export_id AS newest_export_id",
        "nullif(newest.outcome, 'ok') AS error",
        "newest.bad_row_no",
        *(f"loaded.{name}" for name in extra_cols),
    )


def control_total_aggregates(row_count: Column) -> tuple[Column, Column]:
    """Return aggregates for the total row count and a checksum of the per-sheet row counts."""
    weighted = row_count * pmod(F.hash(col("sheet_id").cast("long")), lit(1 << 20))
    return zeroifnull(F.sum(row_count)).alias("rows"), zeroifnull(
        F.sum(weighted)
    ).alias("checksum")


def load_exports(
    exports: DataFrame, delimiters: Sequence[str] = ANY_DELIMITER
) -> SheetLoad:
    """Load ``sheet_exports`` in one scan, counting and parsing only the latest valid exports."""
    csv_cols = ("body", "delimiter", "header")
    validation_results = validate_exports(exports, delimiters).withColumn(
        "row_count", lit(None)
    )
    report = build_load_report(validation_results, *csv_cols).withColumn(
        "inserted", count_data_records()
    )
    staged_report, control_totals = _stage_report_with_totals(report)
    latest_valid = staged_report.selectExpr(
        "loaded_export_id AS export_id", "sheet_id", *csv_cols
    )
    return SheetLoad(
        staged_report.drop(*csv_cols), parse_clean_rows(latest_valid), control_totals
    )


def load_large_files(
    spark: SparkSession, folder: str, delimiters: Sequence[str] = ANY_DELIMITER
) -> SheetLoad:
    """Load ``<sheet_id>-<export_id>.csv`` files that are too large for a single task's memory.

    Equivalent to ``load_exports``, but files are read in splits and validated record by record,
    which takes several more steps.
    """
    files = CsvFolder(spark, folder, True, delimiters, MARKER_LINES, SHEET_FILES)
    raw_records = files.records().selectExpr("file_id", "line_no", "line_text AS text")
    raw_records = stage(raw_records.filter("text != ''"), "sheet-records")
    numbered = with_row_index(raw_records, ["file_id"], ["line_no"], "row_no")
    headers = (
        raw_records.groupBy("file_id")
        .agg(min_by("text", "line_no").alias("text"))
        .withColumn("delimiter", find_delimiter("text", delimiters))
        .withColumn("header", split_fields("text", col("delimiter")))
        .select(
            "file_id", "delimiter", size("header").alias("width"), header_positions()
        )
    )
    records = numbered.join(stage(headers, "sheet-headers"), "file_id")

    record_error = get_record_error("text", col("width"), col("delimiter"))
    checked_records = records.withColumn("fault", record_error).replace(
        "unclosed_quote", "bad_quotes", "fault"
    )
    file_stats = checked_records.groupBy("file_id").agg(
        F.max("row_no").alias("row_count"),
        F.min(when(isnotnull("fault"), struct("row_no", "fault"))).alias("first"),
    )
    file_metadata = read_sheet_files(spark, folder).drop("csv_text")
    validation_results = file_metadata.join(file_stats, "file_id", "left").selectExpr(
        "*",
        "coalesce(first.fault, nvl2(row_count, 'ok', 'no_header')) AS outcome",
        "int(first.row_no) AS bad_row_no",
    )
    staged_report, control_totals = _stage_report_with_totals(
        build_load_report(validation_results, "file_id")
    )
    latest_valid = staged_report.selectExpr(
        "file_id", "loaded_export_id AS export_id", "sheet_id"
    )
    data_records = records.filter("row_no > 0").withColumn(
        "row_no", col("row_no").cast("int")
    )
    typed_rows = to_typed_rows(with_record(data_records.join(latest_valid, "file_id")))
    return SheetLoad(staged_report.drop("file_id"), typed_rows, control_totals)


def _stage_report_with_totals(report: DataFrame) -> tuple[DataFrame, dict]:
    observation = Observation()
    return (
        stage(
            report.observe(observation, *control_total_aggregates(col("inserted"))),
            "sheets",
        ),
        observation.get,
    )
