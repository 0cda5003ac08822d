"""Column expressions for strict parsing of delimited text (RFC 4180).

``from_csv`` silently repairs malformed quoting, which these loads must reject. All regex
quantifiers are possessive, so matching takes linear time and constant stack space on input of any
length. A comma in a pattern is a placeholder for the delimiter, which can vary by row.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    array_position,
    call_function,
    coalesce,
    concat,
    element_at,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    signum,
    size,
    split,
    transform,
    when,
)

from cashtide.functions.columns import ColumnOrName, as_column

DELIMITERS = {"comma": ",", "tab": "\t", "pipe": "|", "semicolon": ";"}

Delimiter = Column | str

# Bit flags for a line's quoting. OPENS: parsed from outside quotes, it leaves a quoted field open.
# CLOSES: parsed from inside a quoted field, it ends that field's record.
OPENS, CLOSES = 1, 2

_FIELD = r'(?>(?:"[^"]*+")++|[^",\r\n]*+(?:\r(?!\n)[^",\r\n]*+)*+)'
_EMPTY_LINES = r"(?:\r?+\n)*+"
_AT_RECORD_END = r"(?=\r?+\n|\z)"
_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+'
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'


def find_delimiter(text: ColumnOrName, candidates: Sequence[str]) -> Column:
    """Return the most frequent unquoted candidate in the first record, breaking ties by order."""
    if len(candidates) == 1:
        return lit(candidates[0])
    unquoted = regexp_replace(regexp_extract(text, _RECORD, 0), r'"[^"]*+"', "")
    stripped_lengths = transform(
        lit(list(candidates)), lambda candidate: length(replace(unquoted, candidate))
    )
    position = array_position(stripped_lengths, array_min(stripped_lengths)).cast("int")
    return element_at(lit(list(candidates)), coalesce(position, lit(1)))


def is_record(line: ColumnOrName, delimiter: Delimiter = ",") -> Column:
    """Check whether the text is a single record with valid quoting."""
    return rlike(line, _build_pattern(delimiter, rf"\A{_FIELD}(?:,{_FIELD})*+\z"))


def get_record_error(
    record: ColumnOrName, num_fields: Column, delimiter: Delimiter = ","
) -> Column:
    """Validate a record's quoting and field count, returning an error code or null if valid.

    The code is 'unclosed_quote', 'bad_quotes', 'too_few_fields' or 'too_many_fields'.
    """
    record = as_column(record)

    def get_field_count_error(actual_count: Column) -> Column:
        error_codes = lit(["too_few_fields", None, "too_many_fields"])
        return get(error_codes, signum(actual_count - num_fields).cast("int") + 1)

    delimiter_count = octet_length(record) - octet_length(
        replace(record, lit(delimiter))
    )
    return (
        when(~record.contains('"'), get_field_count_error(delimiter_count + 1))
        .when(
            is_record(record, delimiter),
            get_field_count_error(size(split_fields(record, delimiter))),
        )
        .when(is_record(concat(record, lit('"')), delimiter), "unclosed_quote")
        .otherwise("bad_quotes")
    )


def classify_line_quoting(
    line: ColumnOrName, delimiters: Sequence[str] = (",",)
) -> Column:
    """Classify a physical line's position in a multiline record, allowing any of the delimiters.

    Return null if it can be a continuation line, as any line without quotes can. Otherwise return
    a bitmask with ``OPENS`` set if it can be the first line and ``CLOSES`` if it can be the last.
    """
    line, escaped_delimiters = as_column(line), "".join(
        f"\\{delimiter}" for delimiter in delimiters
    )
    record_pattern = rf"\A{_FIELD}(?:[,]{_FIELD})*+\r?+\z".replace(
        ",", escaped_delimiters
    )

    def matches_record(prefix: str, suffix: str) -> Column:
        return concat(lit(prefix), line, lit(suffix)).rlike(record_pattern)

    flags = OPENS * matches_record("", '"').cast("int") + CLOSES * matches_record(
        '"', ""
    ).cast("int")
    return when(line.contains('"') & ~matches_record('"', '"'), flags)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains only empty lines."""
    return as_column(text).rlike(rf"\A{_EMPTY_LINES}\z")


def first_record(text: ColumnOrName, delimiter: Delimiter = ",") -> Column:
    """Return the first record after any empty lines, or '' if it is missing or badly quoted."""
    record_pattern = rf"\A{_EMPTY_LINES}({_FIELD}(?:,{_FIELD})*+){_AT_RECORD_END}"
    return _extract(text, _build_pattern(delimiter, record_pattern))


def slice_from_first_invalid_record(
    text: ColumnOrName, num_fields: Column, delimiter: Delimiter = ","
) -> Column:
    """Return the text starting at the first record with invalid quoting or the wrong field count.

    Return '' if all records are valid. Validation does not copy any records.
    """
    pattern_prefix = rf"\A(?:{_EMPTY_LINES}(?!\z){_FIELD}(?:,{_FIELD}){{"
    pattern_suffix = rf"}}+{_AT_RECORD_END})*+{_EMPTY_LINES}((?s:.*+))"
    return _extract(
        text, _build_pattern(delimiter, pattern_prefix, num_fields - 1, pattern_suffix)
    )


def split_records(text: ColumnOrName) -> Column:
    """Split text with valid quoting into records, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def count_records(text: ColumnOrName) -> Column:
    return regexp_count(text, lit(_RECORD))


def split_fields(record: ColumnOrName, delimiter: Delimiter = ",") -> Column:
    """Split a record with valid quoting into fields and strip their enclosing quotes.

    Embedded quotes stay escaped (doubled), since most fields are numeric; see ``unescape``.
    """
    record = as_column(record)
    field_pattern = _build_pattern(delimiter, rf"\G{_FIELD_CONTENT},")
    extracted_fields = regexp_extract_all(
        concat(record, lit(delimiter)), field_pattern, 1
    )
    return when(record.contains('"'), extracted_fields).otherwise(
        split(record, _build_pattern(delimiter, ","))
    )


def field_at(record: ColumnOrName, index: Column, delimiter: Delimiter = ",") -> Column:
    """Return the field at a zero-based index, or null if negative, without splitting the record."""
    pattern = _build_pattern(
        delimiter, rf"\A(?:{_FIELD},){{", index, f"}}+{_FIELD_CONTENT}"
    )
    return when(index >= 0, unescape(_extract(record, pattern)))


def unescape(field: ColumnOrName) -> Column:
    """Unescape doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))


def _build_pattern(delimiter: Delimiter, *parts: Column | str) -> Column:
    if all(isinstance(part, str) for part in (delimiter, *parts)):
        return lit("".join(parts).replace(",", f"\\{delimiter}"))
    template = concat(*(lit(part).cast("string") for part in parts))
    return replace(template, lit(","), concat(lit("\\"), lit(delimiter)))


def _extract(text: ColumnOrName, pattern: Column) -> Column:
    """Extract group 1 of the first match. ``F.regexp_extract`` only accepts a literal pattern."""
    return call_function("regexp_extract", as_column(text), pattern)
