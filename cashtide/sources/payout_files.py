"""Read a folder of CSV payout exports as records annotated with their file's column indices.

Indices are resolved from each file's header, so files may have extra or reordered columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    is_valid_utf8,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

from cashtide.functions.columns import with_columns_no_pushdown
from cashtide.functions.delimited import (
    field_at,
    get_record_error,
    split_fields,
    unescape,
)
from cashtide.functions.text import trim_padding
from cashtide.sources.csv_records import CsvFolder
from cashtide.sources.schemas import PAYOUT_HEADER


def read_payout_files(
    csv_folder: CsvFolder, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the records with their column indices (``places``) and any rejection ``reason``.

    Indices are 0-based and cover ``PAYOUT_HEADER`` followed by ``extra_columns``. The reason comes
    from ``get_record_error``, or is 'bad_encoding' if one of those columns contains invalid UTF-8.

    Raises ``ValueError`` naming the file if its header is missing a required column, or if it uses
    bare CR line endings, which would cause the whole file to be parsed as the header.
    """
    columns = [*PAYOUT_HEADER, *extra_columns]
    required_names = lit(columns)
    trimmed_header = regexp_replace(
        "header", r'(?<![^,])\s++(?=")|(?<=")\s++(?![^,])', ""
    )
    header_names = transform(
        split_fields(trimmed_header), lambda name: trim_padding(unescape(name))
    )
    _check_headers(
        csv_folder.headers().withColumn(
            "lacking", array_except(required_names, header_names)
        )
    )
    column_indices = transform(
        required_names, lambda name: array_position(header_names, name).cast("int") - 1
    )
    records = csv_folder.records(
        width=size(header_names), places=column_indices, header_line=col("header_line")
    )
    encoding_error = when(_has_invalid_encoding(len(columns)), "bad_encoding")
    reason = coalesce(get_record_error("line_text", col("width")), encoding_error)
    return with_columns_no_pushdown(records, reason=reason)


def _check_headers(headers: DataFrame) -> None:
    has_bare_cr = (
        regexp_replace("header", '"[^"]*+"', "").contains("\r").alias("has_return")
    )
    checks_df = headers.select("file_id", "lacking", has_bare_cr)
    invalid_header = checks_df.filter("has_return OR size(lacking) > 0").first()
    if invalid_header and invalid_header.has_return:
        raise ValueError(
            f"{invalid_header.file_id} has a bare CR as its line end, not LF or CRLF"
        )
    if invalid_header:
        raise ValueError(
            f"{invalid_header.file_id} lacks the needed columns: {', '.join(invalid_header.lacking)}"
        )


def _has_invalid_encoding(n_columns: int) -> Column:
    """Check required columns for invalid UTF-8. Unused columns, such as a memo, are ignored."""
    required_text = concat(
        *(field_at("line_text", col("places")[i]) for i in range(n_columns))
    )
    return ~is_valid_utf8("line_text") & required_text.contains(
        "\N{REPLACEMENT CHARACTER}"
    )
