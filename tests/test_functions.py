"""Edge-case tests for column functions. All malformed values are synthetic."""

import pytest
from pyspark.sql.functions import array

from cashtide.functions import dates, money, text
from cashtide.functions.columns import sql_literal
from tests.support.compare import records
from tests.support.rows import cents, day, make_df, parse_utc


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(spark, set_conf, request):
    set_conf("spark.sql.ansi.enabled", request.param)

    def assert_cases(column_fn, input_type: str, cases: dict) -> None:
        input_df = make_df(spark, f"given {input_type}", [(value,) for value in cases])
        results = records(input_df.select(column_fn("given").alias("result")))
        assert dict(zip(cases, (row["result"] for row in results))) == cases

    return assert_cases


def test_utc_day_truncates_timestamps_to_utc_dates(check):
    timestamps = [
        "2025-09-07 00:00:00",
        "2025-09-07 23:59:59.999999",
        "1969-12-31 23:59:59.5",
    ]
    check(
        dates.utc_day,
        "timestamp",
        {None: None, **{parse_utc(ts): day(ts[:10]) for ts in timestamps}},
    )


def test_month_edge_covers_both_ends_and_leap_years(check):
    edge_dates = ["2025-01-03", "2025-01-29", "2025-02-26", "2024-02-27"]
    mid_month_dates = ["2025-01-04", "2025-01-28", "2025-02-25", "2024-02-26"]
    check(
        dates.month_edge,
        "date",
        {day(ds): int(ds in edge_dates) for ds in edge_dates + mid_month_dates},
    )


def test_weekends_roll_back_to_friday(check):
    cases = {"02-06": "02-06", "02-07": "02-06", "02-08": "02-06", "02-09": "02-09"}
    cases = {
        day(f"2026-{value}"): day(f"2026-{expected}")
        for value, expected in cases.items()
    }
    check(dates.weekday_on_or_before, "date", cases)


def test_date_and_timestamp_parsing_is_strict(check):
    invalid = [
        "2025-02-29",
        "2025-2-3",
        "0000-01-01",
        " 2025-01-01",
        "2025-01-01\n",
        "2025",
        None,
    ]
    check(
        dates.parse_day,
        "string",
        {"2024-02-29": day("2024-02-29"), **dict.fromkeys(invalid)},
    )
    valid = ["2025-09-07 00:30:00", "1582-10-10 12:00:00"]
    invalid = ["24:00:00", "23:59:60", "1:00:00", "10:00:00.5", "10:00:00Z", "10:00"]
    invalid = dict.fromkeys(f"2025-01-01 {time}" for time in invalid)
    check(
        dates.parse_utc_time,
        "string",
        {**{ts: parse_utc(ts) for ts in valid}, **invalid},
    )


def test_floor_at_zero_preserves_nulls_and_cash_need_fills_them(check):
    check(money.floor_at_zero, "double", {-1.0: 0.0, 2.0: 2.0, None: None})
    check(money.cash_need, "double", {-1.0: 0.0, 2.0: 2.0, None: 0.0})


def test_round_amount_rounds_half_to_even(check):
    check(money.round_amount, "double", {2.5: 2.0, 3.5: 4.0, None: None})


def test_format_amount_right_aligns_without_truncating(check):
    cases = {1234567.5: "      1,234,568", 2.5: " " * 14 + "2"}
    cases |= {1234567890123.0: "1,234,567,890,123"}
    check(money.format_amount, "double", {**cases, None: None})


def test_parses_exported_amounts(check):
    cases = {"1.005": "1.01", "-1.005": "-1.01", "5.": "5", "+.5e1": "5", "0e999": "0"}
    cases |= {
        "1e-999999999": "0",
        "5e-3": "0.01",
        "0" * 60 + "7": "7",
        "1." + "4" * 60: "1.44",
    }
    cases |= {"9999999999999999.994": "9999999999999999.99"}
    cases |= dict.fromkeys(["9999999999999999.995", "1e999999999", "1e99999999999"])
    cases |= dict.fromkeys(["1d", "1e", "."])
    check(
        money.parse_cents,
        "string",
        {value: cents(expected) for value, expected in cases.items()},
    )


def test_parses_manually_entered_amounts(check):
    cases = {
        "1,234.50": 1234.5,
        "-7": -7,
        "1e3": 1000,
        ".5": 0.5,
        "5.": 5,
        "1.234,56": 1.23456,
    }
    cases |= {"\u00a0, 8\ufeff\r\n": 8, " " * 50_000 + "9": 9}
    cases |= dict.fromkeys(
        ["", " ", None, "-", "$5", "(5)", "1d", "NaN", "Infinity", "1e999"]
    )
    cases |= dict.fromkeys(["1 000", "0x10", "\u200b1", "\u0661", "1" * 50_000 + "x"])
    check(lambda cell: money.parse_typed_amounts(array(cell))[0], "string", cases)


def test_blank_to_null_trims_unicode_whitespace(check):
    check(
        text.blank_to_null,
        "string",
        {"\u3000a b\t\ufeff": "a b", " \u2028": None, None: None},
    )


def test_code_normalization_only_trims_spaces_and_uppercases_ascii(check):
    check(text.tidy_code, "string", {" bamboo ": "BAMBOO", "\tperú": "\tPERú"})


def test_section_labels_are_truncated_before_sanitizing(check):
    cases = {"Bamboo/Cobre - Colombia + Mexico": "Bamboo-Cobre - Colombia + Mexic"}
    cases |= {"a/b\\c*d?[e]:f": "a-b-cde:f", "*" * 31 + "x": ""}
    check(text.section_label, "string", cases)


def test_sql_literal_round_trips_values(spark):
    values = ["", "plain text", "it's \\ ${spark.master}", "\x00\n\U0001f4b8", -(2**63)]
    row = spark.range(1).selectExpr(*map(sql_literal, values)).first()
    assert list(row) == values
