"""Tests for strict CSV parsing against a character-level parser. All malformed text is synthetic."""

from itertools import product

import pytest

from cashtide.operators.payouts import parse_lines, rejected, parse_valid_payouts
from cashtide.operators.sheets import (
    ANY_DELIMITER,
    parse_clean_rows,
    valid_exports,
    validate_exports,
)
from cashtide.sources.schemas import PAYOUT_LINES
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import make_sheet_export, make_df, table


def all_texts(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return ["".join(chars) for n in lengths for chars in product(alphabet, repeat=n)]


def read_records(text: str) -> list[list[str] | None]:
    """Parse CSV records, appending None and stopping at the first one with invalid quoting."""
    records, fields, state = [], [""], "line start"
    for pos, char in enumerate(text):
        if state == "quoted":
            state = "after quote" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"':
            if state == "plain":
                return [*records, None]
            fields[-1] += char if state == "after quote" else ""
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "field start"
        elif char == "\n":
            records += [] if state == "line start" else [fields]
            fields, state = [""], "line start"
        elif text[pos : pos + 2] != "\r\n":
            if state == "after quote":
                return [*records, None]
            fields[-1] += char
            state = "plain"
    return records + {"line start": [], "quoted": [None]}.get(state, [fields])


def verdict(records: list) -> tuple:
    for row_no, fields in enumerate(records):
        if fields is None:
            return "bad_quotes", row_no, None
        if len(fields) != len(records[0]):
            return (
                f"too_{'few' if len(fields) < len(records[0]) else 'many'}_fields",
                row_no,
                None,
            )
    return ("ok", None, len(records) - 1) if records else ("no_header", None, None)


def validated(spark, bodies: list[str]):
    exports_df = table(
        spark,
        "sheet_exports",
        [make_sheet_export(n, 1, body) for n, body in enumerate(bodies)],
    )
    return validate_exports(exports_df.repartition(8))


def test_validation_matches_reference_for_all_short_exports(spark):
    bodies = all_texts('a,"\r\n', 7)
    actual_df = validated(spark, bodies).select(
        "export_id", "outcome", "bad_row_no", "row_count"
    )
    assert collect_sorted_tuples(actual_df) == [
        (n, *verdict(read_records(body))) for n, body in enumerate(bodies)
    ]


def test_unquoting_matches_reference_for_all_short_cells(spark):
    bodies = ["x,Date/Platform\n" + suffix for suffix in all_texts('a,"\n', 7)]
    expected = [
        (n, row_no, fields[1].strip() or None)
        for n, records in enumerate(map(read_records, bodies))
        if verdict(records)[0] == "ok"
        for row_no, fields in enumerate(records[1:], start=1)
    ]
    parsed_df = parse_clean_rows(valid_exports(validated(spark, bodies)))
    assert (
        collect_sorted_tuples(parsed_df.select("export_id", "row_no", "date_label"))
        == expected
    )


def test_every_short_payout_line_is_parsed_or_rejected(spark):
    lines = dict(enumerate((",," + suffix for suffix in all_texts('a," ', 7)), start=2))
    lines_df = make_df(
        spark, PAYOUT_LINES, [(1, *line) for line in lines.items()]
    ).repartition(8)
    fields_by_line = {n: read_records(text)[0] or [] for n, text in lines.items()}
    valid_df = parse_valid_payouts(lines_df).drop(
        "file_id", "dat_transaction", "amount_trx"
    )
    assert collect_sorted_tuples(valid_df) == [
        (n, *(field.strip() or None for field in fields[2:]))
        for n, fields in fields_by_line.items()
        if len(fields) == 5
    ]
    expected_rejected = [
        (1, n, lines[n]) for n in fields_by_line if len(fields_by_line[n]) != 5
    ]
    assert collect_sorted_tuples(rejected(parse_lines(lines_df))) == expected_rejected


def test_long_wide_and_quote_heavy_exports_are_not_truncated(spark):
    bodies = [
        "Date/Platform,Total\r\n" + 'x,"1,000"\r\n' * 100_000 + "last,7",
        "Total" + ",x" * 50_000 + "\n7" + ',""' * 50_000,
        'x,Total\n"' + 'a""\n' * 200_000 + '",7' + "\n" * 200_000,
        "Total\n" + "1\n" * 100_000 + '"cut off',
    ]
    validated_df = validated(spark, bodies)
    assert collect_sorted_tuples(
        validated_df.select("export_id", "outcome", "bad_row_no", "row_count")
    ) == [
        (0, "ok", None, 100_001),
        (1, "ok", None, 1),
        (2, "ok", None, 1),
        (3, "bad_quotes", 100_001, None),
    ]
    totals_df = (
        parse_clean_rows(valid_exports(validated_df)).groupBy("export_id").sum("total")
    )
    assert collect_sorted_tuples(totals_df) == [(0, 100_000_007), (1, 7), (2, 7)]


@pytest.mark.parametrize("delimiter", ANY_DELIMITER)
def test_validation_and_parsing_are_consistent_across_delimiters(spark, delimiter):
    bodies = ["x,Date/Platform\n" + suffix for suffix in all_texts('a,"\n', 5)]
    exports = [
        make_sheet_export(n, 1, body.replace(",", delimiter))
        for n, body in enumerate(bodies)
    ]
    validated_df = validate_exports(
        table(spark, "sheet_exports", exports).repartition(8), ANY_DELIMITER
    )
    assert collect_sorted_tuples(
        validated_df.select(
            "export_id", "delimiter", "outcome", "bad_row_no", "row_count"
        )
    ) == [(n, delimiter, *verdict(read_records(body))) for n, body in enumerate(bodies)]
    assert collect_sorted_tuples(
        parse_clean_rows(valid_exports(validated_df)).select(
            "export_id", "row_no", "date_label"
        )
    ) == [
        (n, row_no, fields[1].replace(",", delimiter).strip() or None)
        for n, records in enumerate(map(read_records, bodies))
        if verdict(records)[0] == "ok"
        for row_no, fields in enumerate(records[1:], start=1)
    ]


def test_delimiter_is_detected_from_unquoted_header_text_only(spark):
    expected = {
        "Total\n1;2": (",", None),
        '"a,b,c";Total\nx,y;1.234,56': (";", 1.23456),
        "a;b,Total\n;,7": (",", 7),
        "a,b|c|Total\n||1,000": ("|", 1000),
        '\r\n"a\n,"\tTotal\n\t5': ("\t", 5),
    }
    exports_df = table(
        spark,
        "sheet_exports",
        [make_sheet_export(n, 1, body) for n, body in enumerate(expected)],
    )
    valid_df = valid_exports(validate_exports(exports_df, ANY_DELIMITER))
    actual_df = valid_df.join(parse_clean_rows(valid_df), "export_id").select(
        "export_id", "delimiter", "total"
    )
    assert [row[1:] for row in collect_sorted_tuples(actual_df)] == list(
        expected.values()
    )
