"""Test series validation, the weekend roll-up, error metrics and windows over large groups."""

import math
import random
from datetime import date, timedelta

import pytest

from cashtide.operators import accuracy
from cashtide.operators.funding import (
    roll_weekends_into_friday,
    compute_funding_gaps,
    build_operating_plan,
)
from cashtide.operators.ordering import (
    exact_percentile,
    percentile_before_cutoffs,
    with_row_index,
    with_previous_value,
)
from cashtide.operators.scoring import floor_forecast
from cashtide.operators.series import (
    find_duplicate_days,
    filter_by_min_history,
    require_unique_days,
)
from cashtide.settings import BacktestFolds, ModelSettings, Period
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import get_output_row_counts
from tests.support.rows import RUN_DATE, day, date_range, make_df

KEY = ["name"]
SERIES = "name string, ds date"


def forecast(spark, yhat_by_date: dict[date, float]):
    schema = f"{SERIES}, yhat double, yhat_lower double, yhat_upper double"
    return floor_forecast(
        make_df(spark, schema, [("a", ds, y, y, y) for ds, y in yhat_by_date.items()])
    )


def test_duplicate_day_raises_error_with_key_and_date(spark):
    series_df = make_df(
        spark, SERIES, [("a", RUN_DATE), ("b", RUN_DATE), ("b", RUN_DATE)]
    )
    with pytest.raises(Exception, match='holds a day twice.*"b".*2026-02-02'):
        require_unique_days(series_df, KEY).count()
    with pytest.raises(ValueError, match="name=b holds 2026-02-02 2 times"):
        find_duplicate_days(series_df, KEY, strict=True)
    assert require_unique_days(series_df.distinct(), KEY).count() == 2
    assert find_duplicate_days(series_df.distinct(), KEY, strict=True).isEmpty()


def test_min_history_threshold_is_inclusive(spark):
    series_df = make_df(
        spark,
        SERIES,
        [(str(n), ds) for n in (29, 30) for ds in date_range(RUN_DATE, n)],
    )
    assert collect_sorted_tuples(
        filter_by_min_history(series_df, KEY, 30).groupBy(KEY).count()
    ) == [("30", 30)]


@pytest.mark.parametrize(
    ("given", "folded"),
    [
        ({5: 10, 6: 20, 7: 3, 8: 4, 9: 50}, [10, 27, 3, 4, 50]),
        ({6: 20, 9: 50, 10: 60}, [130, 50, 60]),
        ({5: 10, 6: 20, 7: 3}, [10, 20, 3]),
        ({6: 20, 7: -5, 8: 4}, [24, 0, 4]),
        ({6: 20, 7: None, 8: 4}, [None, None, 4]),
        ({6: 1, 13: 2, 20: 4, 27: 8}, [7, 14, 4, 8]),
    ],
    ids=["weekend", "gap", "near the end", "floored first", "unknown", "only Fridays"],
)
def test_friday_rollup_adds_next_two_rows(spark, given, folded):
    forecast_df = forecast(
        spark, {date(2026, 2, day_of_month): y for day_of_month, y in given.items()}
    )
    assert [
        y
        for _, y in collect_sorted_tuples(
            roll_weekends_into_friday(forecast_df, KEY).select("ds", "yhat_lower")
        )
    ] == folded


def test_friday_at_end_of_plan_includes_weekend(spark):
    forecast_df = forecast(spark, dict.fromkeys(date_range(RUN_DATE, 30), 1))
    plan = collect_sorted_tuples(
        build_operating_plan(forecast_df, KEY, day("2026-02-07")).select(
            "plan_day", "nota", "yhat"
        )
    )
    assert (plan[0], plan[-1]) == (
        (1, "cubierto por viernes", 1),
        (14, "incluye sab + dom", 3),
    )


@pytest.mark.parametrize(
    ("idle_days", "length"), [(1, 14), (17, 14), (18, 13), (30, 1), (31, 0)]
)
def test_stale_forecast_shortens_plan(spark, idle_days, length):
    forecast_df = forecast(
        spark, dict.fromkeys(date_range(RUN_DATE - timedelta(idle_days - 1), 30), 1)
    )
    assert build_operating_plan(forecast_df, KEY, RUN_DATE).count() == length


@pytest.mark.parametrize(
    ("first", "gaps"),
    [
        ("2026-02-05", [0, 25, 25, 25, 35]),
        ("2026-02-07", [5, 5, 15]),
        ("2026-02-06", [5, 5]),
    ],
    ids=["due on Friday", "overdue on Saturday", "ends on Saturday"],
)
def test_funding_gaps_count_every_day_once(spark, first, gaps):
    forecast_df = forecast(spark, dict.fromkeys(date_range(day(first), len(gaps)), 10))
    forecast_df = forecast_df.withColumnRenamed("name", "segment")
    funded_df = make_df(
        spark, "segment string, ds date, funded double", [("a", day(first), 15)]
    )
    actual = collect_sorted_tuples(
        compute_funding_gaps(forecast_df, funded_df, day(first)).select(
            "ds", "expected_gap"
        )
    )
    assert [gap for _, gap in actual] == gaps


def test_error_metrics_aggregate_over_all_days(spark):
    df = make_df(spark, "y double, yhat double", [(100, 90), (200, 230), (50, -10)])
    metrics_df = accuracy.with_forecast_errors(df).agg(
        *accuracy.error_metric_aggregates()
    )
    assert collect_sorted_tuples(metrics_df) == [(33, 48.3, 39, 3)]


def test_percentage_errors_for_zero_and_negative_actuals(spark):
    df = make_df(spark, "y double, yhat double", [(0, 5), (0, 0), (-10, 0)])
    assert collect_sorted_tuples(
        accuracy.with_forecast_errors(df).select("error_pct")
    ) == [(None,), (-100,), (math.inf,)]


@pytest.fixture
def lopsided_groups(set_conf) -> list[tuple]:
    """Return skewed synthetic rows with one hot key that spans many partitions."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    group_keys = ["hot"] * 700 + [f"cold {rng.randrange(60)}" for _ in range(300)]
    return [
        (name, rng.choice([0, rng.randrange(-50, 50)]), n)
        for n, name in enumerate(group_keys)
    ]


def test_previous_value_crosses_partition_boundaries(spark, lopsided_groups):
    df = make_df(spark, "name string, value int, n int", lopsided_groups)
    sorted_rows = sorted(lopsided_groups)
    expected = [
        (*row, previous_row[2] if previous_row[0] == row[0] else None)
        for previous_row, row in zip([(None,), *sorted_rows], sorted_rows)
    ]
    assert (
        collect_sorted_tuples(
            with_previous_value(df, KEY, ["value", "n"], "n", "previous")
        )
        == expected
    )


@pytest.mark.parametrize("percent", [1, 50, 90, 100])
def test_percentiles_are_exact_across_partitions(spark, lopsided_groups, percent):
    df = make_df(
        spark, "name string, value int, n int", [*lopsided_groups, ("hot", None, -1)]
    )
    expected = []
    for name in sorted({row[0] for row in lopsided_groups}):
        values = sorted(row[1] for row in lopsided_groups if row[0] == name)
        expected.append(
            (name, len(values), values[math.ceil(len(values) * percent / 100) - 1])
        )
    assert (
        collect_sorted_tuples(exact_percentile(df, KEY, "value", percent)) == expected
    )


def test_row_indexes_and_sparse_values_propagate_across_partitions(
    spark, lopsided_groups
):
    df = make_df(spark, "name string, value int, n int", lopsided_groups)
    df = df.selectExpr("*", "if(n % 97 = 5, n, NULL) AS rare")
    expected, row_indexes, last_non_null = [], {}, {}
    for name, value, n in sorted(lopsided_groups):
        row_indexes[name] = row_indexes.get(name, -1) + 1
        expected.append((name, value, n, last_non_null.get(name), row_indexes[name]))
        if n % 97 == 5:
            last_non_null[name] = n
    lagged_df = with_previous_value(df, KEY, ["value", "n"], "rare", "previous").drop(
        "rare"
    )
    assert (
        collect_sorted_tuples(
            with_row_index(lagged_df, KEY, ["value", "n"], "position")
        )
        == expected
    )


def test_cutoff_percentile_uses_only_earlier_dates(spark, lopsided_groups):
    dates = date_range(RUN_DATE, 9)
    rows = [
        (name, value + n % 8 * 9, dates[n % 8]) for name, value, n in lopsided_groups
    ]
    cutoffs = sorted({(row[0], ds) for row in rows for ds in dates})
    expected = []
    for name, cutoff in cutoffs:
        if values := sorted(
            value for key, value, ds in rows if key == name and ds < cutoff
        ):
            expected.append(
                (name, cutoff, values[math.ceil(len(values) * 90 / 100) - 1])
            )
    df = make_df(spark, "name string, value int, ds date", rows)
    cutoffs = make_df(spark, "name string, cutoff date", cutoffs)
    assert (
        collect_sorted_tuples(percentile_before_cutoffs(df, KEY, "value", 90, cutoffs))
        == expected
    )


def test_cutoff_percentile_counts_duplicates_and_ignores_nulls(spark):
    day1, day2, day3 = date_range(RUN_DATE, 3)
    rows = [("a", 1, day1)] * 9 + [("a", 2, day1), ("a", 3, day2), ("a", 3, day2)]
    rows += [("a", None, day1), ("a", 9, None), ("b", None, day1), (None, 5, day1)]
    df = make_df(spark, "name string, value int, ds date", rows)
    cutoff_rows = [
        (name, ds) for name in ("a", "b", "c", None) for ds in (day1, day2, day3, None)
    ]
    cutoffs_df = make_df(spark, "name string, cutoff date", cutoff_rows)
    actual_df = percentile_before_cutoffs(df, KEY, "value", 90, cutoffs_df)
    assert collect_sorted_tuples(actual_df) == [("a", day2, 1), ("a", day3, 3)]
    assert (
        collect_sorted_tuples(
            percentile_before_cutoffs(df.limit(0), KEY, "value", 90, cutoffs_df)
        )
        == []
    )


def test_cutoff_percentile_avoids_join_fan_out_for_large_group(spark):
    dates = date_range(RUN_DATE, 101)
    rows = [("a", n * 7919 % 20_011, dates[n % 100]) for n in range(20_000)]
    df = make_df(spark, "name string, value int, ds date", rows)
    cutoffs_df = make_df(
        spark, "name string, cutoff date", [("a", ds) for ds in dates[1:]]
    )
    actual_df = percentile_before_cutoffs(df, KEY, "value", 90, cutoffs_df)
    values_by_cutoff = {
        cutoff: sorted(value for _, value, ds in rows if ds < cutoff)
        for cutoff in dates[1:]
    }
    assert sorted(map(tuple, actual_df.collect())) == [
        ("a", cutoff, values[len(values) * 9 // 10 - 1])
        for cutoff, values in values_by_cutoff.items()
    ]
    assert max(get_output_row_counts(actual_df, "Join")) < 2 * len(rows)


def test_default_cutoffs():
    assert BacktestFolds().cutoffs == date_range(day("2025-07-01"), 7, 30)


@pytest.mark.parametrize(
    "make",
    [
        lambda: Period(RUN_DATE, RUN_DATE),
        lambda: ModelSettings(prior_scale=0),
        lambda: ModelSettings(holiday_mode="first"),
        lambda: ModelSettings(min_history_days=1),
        lambda: BacktestFolds(step_days=0),
        lambda: BacktestFolds(first_cutoff=RUN_DATE),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()
