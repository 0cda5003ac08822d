"""Validate funding sheet CSV exports and parse them into typed rows.

Each export is validated as a single row, without shuffling or splitting it. Records are extracted
and their cells parsed only after the export has been validated and selected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    desc,
    expr,
    get,
    grouping,
    isnull,
    lit,
    octet_length,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from cashtide.functions import delimited
from cashtide.functions.columns import with_columns_no_pushdown
from cashtide.functions.delimited import field_at, first_record, split_fields
from cashtide.functions.money import parse_typed_amounts
from cashtide.functions.text import blank_to_null
from cashtide.session import get_shuffle_partitions
from cashtide.sources.schemas import SHEET_AMOUNTS, SHEET_HEADERS
from cashtide.sources.workspace import stage

# Number of holiday marker lines above the header.
MARKER_LINES = 2

COMMA_ONLY = (",",)
ANY_DELIMITER = tuple(delimited.DELIMITERS.values())

# Sort columns that order a sheet's exports from oldest to latest.
EXPORT_ORDER = ("fetched_at", "export_id")
EXPORT_KEYS = ("export_id", "sheet_id", "fetched_at")

# A sheet is large if fewer than this many sheets of its size fit in an average shuffle partition.
SHEETS_PER_PARTITION = 8


def parse_export_headers(
    exports: DataFrame, delimiters: Sequence[str] = COMMA_ONLY
) -> DataFrame:
    """Extract each export's ``body``, ``delimiter`` and ``header`` fields.

    Marker lines are stripped from the body before quotes are parsed. The delimiter is detected
    among ``delimiters`` using only the header. Failed downloads have a null body.
    """
    text = when(col("http_status").between(200, 299), col("csv_text"))
    body = coalesce(get(split(text, "\n", MARKER_LINES + 1), MARKER_LINES), lit(""))
    with_body = with_columns_no_pushdown(exports, body=when(text.isNotNull(), body))
    delimiter = delimited.find_delimiter("body", delimiters)
    if len(delimiters) > 1:
        with_delimiter = with_columns_no_pushdown(with_body, delimiter=delimiter)
    else:
        # Keep the delimiter a literal so the patterns derived from it are constant too.
        with_delimiter = with_body.withColumn("delimiter", delimiter)
    header = split_fields(first_record("body", col("delimiter")), col("delimiter"))
    return with_columns_no_pushdown(
        with_delimiter.select(*EXPORT_KEYS, "body", "delimiter"), header=header
    )


def validate_exports(
    exports: DataFrame, delimiters: Sequence[str] = COMMA_ONLY
) -> DataFrame:
    """Parse export headers and add ``outcome``, ``bad_row_no`` and ``row_count``.

    The outcome is 'ok', 'fetch_failed', 'no_header', or the error in the first invalid record:
    'bad_quotes', 'too_few_fields' or 'too_many_fields'. The header is record 0.
    """
    parsed = parse_export_headers(exports, delimiters)
    delimiter = col("delimiter")
    remainder = delimited.slice_from_first_invalid_record(
        "body", size("header"), delimiter
    )
    invalid_record = first_record("rest", delimiter)
    outcome = (
        when(isnull("body"), "fetch_failed")
        .when((col("header") == lit([""])) & delimited.is_blank("body"), "no_header")
        .when(col("rest") == "", "ok")
        .when(invalid_record == "", "bad_quotes")
        .when(
            size(split_fields(invalid_record, delimiter)) < size("header"),
            "too_few_fields",
        )
        .otherwise("too_many_fields")
    )
    valid_record_count = delimited.count_records(
        expr("left(body, length(body) - length(rest))")
    )
    return (
        with_columns_no_pushdown(parsed, rest=remainder)
        .withColumn("outcome", outcome)
        .withColumn("bad_row_no", when(col("rest") != "", valid_record_count))
        .withColumn("row_count", when(col("outcome") == "ok", count_data_records()))
        .drop("rest")
    )


def count_data_records() -> Column:
    return delimited.count_records("body").cast("bigint") - 1


def valid_exports(validated: DataFrame) -> DataFrame:
    return validated.filter("outcome = 'ok'").drop("outcome", "bad_row_no")


def get_latest_valid_exports(validated: DataFrame) -> DataFrame:
    """Return the ``EXPORT_KEYS`` of each sheet's latest export with the outcome 'ok'.

    Partial aggregation keeps one row per sheet in each task, so skewed sheets are not a bottleneck.
    """
    latest = F.max(struct(*EXPORT_ORDER)).alias("newest")
    latest_per_sheet = (
        validated.filter("outcome = 'ok'").groupBy("sheet_id").agg(latest)
    )
    return latest_per_sheet.select("sheet_id", "newest.*")


def parse_selected_export_headers(
    exports: DataFrame, selected_keys: DataFrame, delimiters: Sequence[str] = COMMA_ONLY
) -> DataFrame:
    """Parse the headers of exports matching ``selected_keys`` on ``sheet_id`` and ``export_id``."""
    return parse_export_headers(
        exports.join(selected_keys, ["sheet_id", "export_id"], "left_semi"), delimiters
    )


def current_exports(
    exports: DataFrame, delimiters: Sequence[str] = COMMA_ONLY
) -> DataFrame:
    """Return each sheet's latest valid export, if any. Only key columns are compared to find it."""
    latest_keys = stage(
        get_latest_valid_exports(validate_exports(exports, delimiters)),
        "current-exports",
    )
    return parse_selected_export_headers(exports, latest_keys, delimiters)


def repartition_exports(exports: DataFrame, whole_sheets: bool = False) -> DataFrame:
    """Repartition exports across all shuffle partitions. Spark skips a redundant shuffle.

    Parsing an export costs far more than shuffling it, and exports compress so well that a scan
    produces few tasks. ``whole_sheets`` colocates each sheet's exports in one partition.
    Partitioning by sheet is more skewed than by export, so it uses twice as many partitions.
    """
    num_partitions = get_shuffle_partitions(exports.sparkSession)
    if whole_sheets:
        return exports.repartition(2 * num_partitions, "sheet_id")
    return exports.repartition(num_partitions, "sheet_id", "export_id")


def is_in_large_sheet(exports: DataFrame) -> Column:
    """Build a predicate for rows whose sheet is too large for one task. Eagerly scans the exports.

    Regardless of the sheet count, fewer than ``SHEETS_PER_PARTITION`` sheets per shuffle partition
    can be large, which bounds the number of rows collected to the driver.
    """
    max_large_sheets = SHEETS_PER_PARTITION * get_shuffle_partitions(
        exports.sparkSession
    )
    export_sizes = exports.select(
        "sheet_id", zeroifnull(octet_length("csv_text")).alias("bytes")
    )
    sheet_sizes = export_sizes.rollup("sheet_id").agg(
        F.sum("bytes").alias("bytes"), grouping("sheet_id").alias("is_total")
    )
    top_rows = sheet_sizes.orderBy(desc("is_total"), desc("bytes")).take(
        1 + max_large_sheets
    )
    large_ids = {
        row.sheet_id
        for row in top_rows[1:]
        if row.bytes * max_large_sheets > top_rows[0].bytes
    }
    if len(large_ids) == len(top_rows[1:]):
        # A literal lets Spark skip the scan for small sheets when there are none.
        return lit(True)
    is_large = col("sheet_id").isin(list(large_ids - {None}))
    return when(isnull("sheet_id"), None in large_ids).otherwise(is_large)


def sheet_records(exports: DataFrame, whole_sheets: bool = False) -> DataFrame:
    """Explode valid exports into data records with ``row_no``, ``date_label`` and ``record``."""
    with_positions = repartition_exports(exports, whole_sheets).select(
        "*", header_positions()
    )
    raw_records = posexplode(delimited.split_records("body")).alias("row_no", "text")
    return with_record(
        with_positions.select("*", raw_records).filter("row_no > 0")
    ).drop("header", "body")


def header_positions() -> Column:
    """Return the first index in ``header`` of each of the ``SHEET_HEADERS``, as ``places``."""
    return transform(
        lit(list(SHEET_HEADERS)),
        lambda name: array_position("header", name).cast("int") - 1,
    ).alias("places")


def with_record(raw_records: DataFrame) -> DataFrame:
    """Replace the ``text`` and ``places`` columns with ``date_label`` and ``record``.

    The record is still unparsed: a struct of its ``text``, its ``delimiter`` and ``places``, the
    field indices of the ``SHEET_AMOUNTS`` in its export.
    """
    date_label = blank_to_null(field_at("text", get("places", 0), col("delimiter")))
    record = expr("struct(text, delimiter, slice(places, 2, size(places)) AS places)")
    return raw_records.withColumns({"date_label": date_label, "record": record}).drop(
        "places", "text"
    )


def amount_cells(record_col: str) -> Column:
    """Extract a record's raw ``SHEET_AMOUNTS`` cells, with null for each missing header."""

    def select_amount_fields(fields: Column) -> Column:
        return transform(f"{record_col}.places", lambda index: get(fields, index))

    # Wrap the fields in a single-element array so they are split once rather than once per index.
    fields = split_fields(f"{record_col}.text", col(f"{record_col}.delimiter"))
    return get(transform(array(fields), select_amount_fields), 0)


def parse_amounts(record_col: str) -> Column:
    """Parse a record's ``SHEET_AMOUNTS`` cells into an array of amounts."""
    return parse_typed_amounts(amount_cells(record_col))


def with_amounts(records: DataFrame) -> DataFrame:
    """Add the ``amounts`` array column to the output of ``sheet_records``."""
    return with_columns_no_pushdown(records, amounts=parse_amounts("record"))


def with_amount_columns(records: DataFrame) -> DataFrame:
    """Replace ``record`` in the output of ``sheet_records`` with one column per amount."""
    amount_exprs = (f"amounts[{i}] AS {name}" for i, name in enumerate(SHEET_AMOUNTS))
    return with_amounts(records).selectExpr("* EXCEPT (record, amounts)", *amount_exprs)


def to_typed_rows(records: DataFrame) -> DataFrame:
    """Convert records to typed rows with the fixed sheet schema."""
    return with_amount_columns(
        records.select("export_id", "sheet_id", "row_no", "date_label", "record")
    )


def parse_clean_rows(exports: DataFrame) -> DataFrame:
    """Parse valid exports into typed rows."""
    return to_typed_rows(sheet_records(exports))
