"""Tests for rule-based holiday calendars against a pure-Python reference implementation."""

from datetime import date, timedelta

import pytest
from dateutil.easter import easter

from cashtide.configuration import Configuration
from cashtide.operators.holiday_rules import build_rule_calendar
from cashtide.plans.calendars import destination_forecast
from cashtide.plans.ledger_sql import CASHOUTS
from cashtide.presets import DESTINATION_CODES
from cashtide.sources.tables import read_table
from tests.support import plain_inputs
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.support.plain_model import ReferenceModel
from tests.support.rows import table


def resolve_holiday_date(rule: dict, year: int) -> date | None:
    if not (rule["first_year"] or 1) <= year <= (rule["last_year"] or 9999):
        return None
    try:
        anchors = {
            "easter": easter,
            "date": lambda _: date(year, rule["month"], rule["day"]),
        }
        ds = anchors[rule["anchor"]](year) + timedelta(rule["offset_days"] or 0)
    except (KeyError, TypeError, ValueError):
        return None
    while rule["weekday"] not in (None, ds.weekday()):
        ds += timedelta(1)
    return ds


def reference_calendar(
    data_dir: str, years: range, scopes: tuple = ("public",)
) -> list[tuple]:
    holidays = {
        (rule["country"], ds, rule["holiday"], rule["observance"] or "")
        for rule in run_sql(data_dir, "FROM holiday_rules")
        for year in range(years.start - 3, years.stop + 3)
        if rule["scope"] in scopes and (ds := resolve_holiday_date(rule, year))
    }
    calendar = {holiday[:3] for holiday in holidays}
    shifts = {("nearest", 5): -1, ("nearest", 6): 1, ("sunday", 6): 1}
    for country, ds, name, observance in holidays:
        if shift := shifts.get((observance, ds.weekday())):
            calendar.add((country, ds + timedelta(shift), f"{name} (observed)"))
    occupied_dates = {row[:2] for row in calendar}
    for country, ds, name, observance in sorted(holidays):
        if observance == "next_free" and ds.weekday() >= 5:
            while ds.weekday() >= 5 or (country, ds) in occupied_dates:
                ds += timedelta(1)
            occupied_dates.add((country, ds))
            calendar.add((country, ds, f"{name} (observed)"))
    return sorted(row for row in calendar if row[1].year in years)


@pytest.mark.parametrize("scopes", [("public",), ("public", "bank")])
def test_calendar_matches_reference_over_forty_years(spark, data_dir, scopes):
    actual = collect_sorted_tuples(
        build_rule_calendar(
            read_table(spark, data_dir, "holiday_rules"), 2011, 2050, scopes
        )
    )
    assert actual == reference_calendar(data_dir, range(2011, 2051), scopes)
    assert "GT" in {country for country, _, _ in actual}


def test_weekend_holidays_are_observed_on_next_free_weekdays(spark):
    base_rule = {
        "country": "GB",
        "scope": "public",
        "anchor": "date",
        "observance": "next_free",
    }
    rules = [
        base_rule | {"holiday": "Christmas", "month": 12, "day": 25},
        base_rule | {"holiday": "Boxing Day", "month": 12, "day": 26},
        base_rule
        | {
            "holiday": "Far",
            "month": 1,
            "day": 1,
            "offset_days": 1100,
            "last_year": 2019,
        },
    ]
    actual = collect_sorted_tuples(
        build_rule_calendar(table(spark, "holiday_rules", rules), 2021, 2022)
    )
    assert [(str(ds), name) for _, ds, name in actual if ds.day not in (25, 26)] == [
        ("2021-01-05", "Far"),
        ("2021-12-27", "Christmas (observed)"),
        ("2021-12-28", "Boxing Day (observed)"),
        ("2022-01-05", "Far"),
        ("2022-12-27", "Christmas (observed)"),
    ]


def test_with_holiday_rules_overrides_only_countries_with_rules(spark, tiny_dir):
    default_config = Configuration.built_in(spark, 2026)
    rules_df = read_table(spark, tiny_dir, "holiday_rules").filter(
        "country IN ('GT', 'UY', 'CO')"
    )
    expected = [
        row for row in collect_sorted_tuples(default_config.calendar) if row[0] != "CO"
    ] + [
        row
        for row in reference_calendar(tiny_dir, range(2008, 2028))
        if row[0] in ("GT", "UY", "CO")
    ]
    assert collect_sorted_tuples(
        default_config.with_holiday_rules(rules_df, 2026).calendar
    ) == sorted(expected)


def test_each_destination_is_forecast_with_its_own_calendar(spark, data_dir):
    daily_sql = f"""
        SELECT des_dest_ent_country, ds, coalesce(sum(amount_trx), 0) AS y FROM ({CASHOUTS})
        WHERE des_dest_ent_country IS NOT NULL GROUP BY ALL"""
    calendar = reference_calendar(data_dir, range(2025, 2027))
    expected = []
    for (destination,), series in plain_inputs.load_series_by_key(
        data_dir, daily_sql, "des_dest_ent_country"
    ).items():
        holidays = {}
        for _, ds, holiday in (
            row for row in calendar if row[0] == DESTINATION_CODES.get(destination)
        ):
            holidays.setdefault(ds, []).append(holiday)
        if len(series) >= 30:
            model = ReferenceModel(series, holidays)
            expected += [
                {
                    "des_dest_ent_country": destination,
                    "ds": ds,
                    "holiday_names": holidays.get(ds, []),
                }
                | {"holidays": model.components(ds)["holidays"], **model.floored(ds)}
                for ds in model.horizon()
            ]
    assert_same_rows(destination_forecast(spark, data_dir), expected, 0.01)
