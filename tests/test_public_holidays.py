import pytest
from dateutil.easter import easter

from cashtide.operators.public_holidays import easter_sunday, public_holidays
from cashtide.plans import funding, models
from cashtide.presets import SEGMENTS
from tests.support import plain_inputs
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.plain_model import ReferenceModel
from tests.support.rows import RUN_DATE, write_rows

# Published holiday dates (MMDD) for selected countries and years.
PUBLISHED_HOLIDAYS = {
    (
        "CO",
        2025,
    ): "0101 0106 0324 0417 0418 0501 0602 0623 0630 0630 0720 0807 0818 1013 1103 1117"
    " 1208 1225",
    ("MX", 2024): "0101 0205 0318 0501 0916 1001 1118 1225",
    (
        "US",
        2021,
    ): "0101 0118 0215 0531 0618 0619 0704 0705 0906 1011 1111 1125 1224 1225 1231",
    ("BR", 2025): "0101 0418 0421 0501 0907 1012 1102 1115 1120 1225",
    (
        "PE",
        2025,
    ): "0101 0417 0418 0501 0607 0629 0723 0728 0729 0806 0830 1008 1101 1208 1209 1225",
    ("GB", 2020): "0101 0410 0413 0508 0525 0831 1225 1226 1228",
    ("GB", 2022): "0101 0103 0415 0418 0502 0602 0603 0829 0919 1225 1226 1227",
    ("PA", 2025): "0101 0109 0304 0418 0501 1103 1105 1110 1128 1208 1220 1225",
}


@pytest.mark.parametrize(("country", "year"), PUBLISHED_HOLIDAYS)
def test_generated_holidays_match_published_calendar(spark, country, year):
    days = [
        ds
        for code, ds, _ in collect_sorted_tuples(public_holidays(spark, year, year))
        if code == country
    ]
    assert " ".join(f"{ds:%m%d}" for ds in days) == PUBLISHED_HOLIDAYS[country, year]


def test_easter_sunday_matches_dateutil(spark):
    easter_df = (
        spark.range(1600, 4000)
        .selectExpr("int(id) AS year")
        .select(easter_sunday("year"))
    )
    assert collect_sorted_tuples(easter_df) == [
        (easter(year),) for year in range(1600, 4000)
    ]


def test_calendar_covers_registry_countries_without_duplicates(spark, odd_dir):
    calendar_df = models.holiday_calendar_build(spark, odd_dir).filter(
        "status = 'built'"
    )
    rows = collect_sorted_tuples(calendar_df.drop("status"))
    assert len(set(rows)) == len(rows)
    assert {(code, ds.year) for code, ds, _ in rows} == {
        (code, year) for code in ("CO", "GB", "US") for year in range(2024, 2028)
    }


def test_countries_without_rules_are_reported(spark, tmp_path):
    registry = [
        {"segment": name, "holiday_countries": ["UY", "UK", "GT"]} for name in "ab"
    ]
    write_rows(tmp_path / "segment_registry.parquet", "segment_registry", registry)
    calendar_df = models.holiday_calendar_build(spark, str(tmp_path))
    assert collect_sorted_tuples(calendar_df.filter("country != 'GB'")) == [
        ("GT", None, None, "no_rules"),
        ("UY", None, None, "no_rules"),
    ]


def test_funding_plan_requires_only_ledger_input(spark, sample_dir):
    series_by_segment = plain_inputs.segment_series(sample_dir)
    calendar = collect_sorted_tuples(public_holidays(spark, 2025, 2026))
    expected = []
    for segment, _, countries in SEGMENTS:
        holidays = {}
        for code, ds, name in calendar:
            if code == countries[-1].replace("UK", "GB"):
                holidays.setdefault(ds, set()).add(name)
        expected += [
            {"segment": segment, "fecha": str(row["ds"])}
            | {"prediccion_text": f"{row['yhat']:15,.0f}"}
            for row in ReferenceModel(series_by_segment[segment], holidays).plan(
                RUN_DATE
            )
        ]
    plan_df = funding.established_funding_plan(spark, sample_dir)
    assert_same_rows(plan_df.select("segment", "fecha", "prediccion_text"), expected)
