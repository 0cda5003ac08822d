"""Tests for model fit properties that are independent of the optimiser."""

import math
import subprocess
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cashtide.jobs.model_store import store_models
from cashtide.operators.backtest import score_folds
from cashtide.operators.features import pack_histories
from cashtide.operators.fitting import fit_series
from cashtide.operators.forecasting import predict_history_and_horizon, fit_and_forecast
from cashtide.operators.outliers import peel
from cashtide.operators.scoring import (
    FORECAST_COLUMNS,
    floor_forecast,
    score_saved_models,
)
from cashtide.operators.solver import MIN_SIGMA, find_posterior_mode
from cashtide.settings import BacktestFolds, ModelSettings
from cashtide.sources.schemas import HOLIDAY_CALENDAR
from tests.support.compare import assert_same_rows, records, collect_sorted_tuples
from tests.support.plain_model import month_edge
from tests.support.rows import cents, day, date_range, make_df

KEY = ["name"]
DAYS = date_range(day("2025-01-01"), 427)


def signal(day_index: int) -> float:
    trend = 1000 + 2 * day_index + 3 * max(0, day_index - 200)
    weekly = 150 * math.sin(2 * math.pi * day_index / 7)
    return (
        trend
        + weekly
        + 300 * month_edge(DAYS[day_index])
        - 400 * (DAYS[day_index].day == 15)
    )


@pytest.fixture(scope="module")
def calendar(spark):
    return make_df(
        spark, HOLIDAY_CALENDAR, [("ZZ", ds, "Ides") for ds in DAYS if ds.day == 15]
    )


@pytest.fixture(scope="module")
def series(spark):
    """Return 20 noisy copies of a known signal."""
    rng = np.random.default_rng(3)
    rows = [
        (series_id, ds, cents(signal(day_index) + rng.normal(0, 20)), ["ZZ"])
        for series_id in range(20)
        for day_index, ds in enumerate(DAYS[:-30])
    ]
    return make_df(
        spark, "name int, ds date, y decimal(28,2), countries array<string>", rows
    )


def test_fit_recovers_known_signal_with_calibrated_interval(series, calendar):
    histories_df = pack_histories(series, KEY, calendar)
    predictions_df = predict_history_and_horizon(
        histories_df, calendar, ModelSettings()
    )
    rows = records(
        predictions_df.select("ds", "y", "holidays", "month_edge", *FORECAST_COLUMNS)
    )
    assert (
        max(abs(row["yhat"] - signal((row["ds"] - DAYS[0]).days)) for row in rows) < 30
    )
    assert all(abs(row["holidays"] + 400 * (row["ds"].day == 15)) < 20 for row in rows)
    assert all(
        abs(row["month_edge"] - 300 * month_edge(row["ds"])) < 10 for row in rows
    )
    covered = [
        row["yhat_lower"] <= row["y"] <= row["yhat_upper"] for row in rows if row["y"]
    ]
    assert np.mean(covered) == pytest.approx(0.8, abs=0.02)


def test_forecast_is_independent_of_row_order_and_other_series(series, calendar):
    def forecast_first_series(df):
        forecast_df = fit_and_forecast(
            pack_histories(df, KEY, calendar), calendar, ModelSettings()
        )
        return [
            row
            for row in collect_sorted_tuples(
                forecast_df.select("name", "ds", "yhat_upper")
            )
            if row[0] == 0
        ]

    single_series_df = (
        series.filter("name = 0").repartition(5).sortWithinPartitions(F.hash("ds"))
    )
    assert forecast_first_series(single_series_df) == forecast_first_series(series)


def test_data_after_cutoff_does_not_leak_into_fold(series, calendar):
    cutoff = day("2025-09-29")

    def predict_fold(df):
        histories_df = pack_histories(df, KEY, calendar)
        scored_df = score_folds(histories_df, calendar, BacktestFolds(cutoff, cutoff))
        return collect_sorted_tuples(
            scored_df.select("name", "ds", "yhat", "training_mean")
        )

    inflated_y = when(col("ds") > cutoff, col("y") * 1000).otherwise(col("y"))
    assert predict_fold(series.withColumn("y", inflated_y)) == predict_fold(series)


def test_stored_models_reproduce_original_forecast(
    series, calendar, tmp_path, set_conf
):
    histories_df = pack_histories(series, KEY, calendar)
    columns = ["name", "ds", *FORECAST_COLUMNS]
    expected = records(
        fit_and_forecast(histories_df, calendar, ModelSettings()).select(columns)
    )
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    models_df = store_models(histories_df, KEY, str(tmp_path)).read()
    assert_same_rows(
        floor_forecast(score_saved_models(models_df, calendar)).select(columns),
        expected,
    )


def test_executor_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['cashtide'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps((fit_series, peel))
    subprocess.run(
        [sys.executable, "-c", script], input=payload, check=True, timeout=60
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    n=st.integers(2, 120),
    seed=st.integers(0, 10**6),
    noise=st.sampled_from([0, 1e-4, 0.01, 0.05, 0.5]),
    prior_scale=st.sampled_from([0.001, 0.03, 0.5, 10]),
)
def test_solver_satisfies_optimality_conditions(n, seed, noise, prior_scale):
    rng = np.random.default_rng(seed)
    days = np.sort(rng.choice(400, n, replace=False))
    t = (days - days[0]) / (days[-1] - days[0])
    changepoints = t[1 : n * 4 // 5][:25]
    weekdays = np.eye(7)[days % 7]
    design = np.column_stack(
        [np.ones(n), t, weekdays, np.maximum(t[:, None] - changepoints, 0)]
    )
    precision = np.array([0.04] * 2 + [0.01] * 7 + [0] * len(changepoints))
    y = np.abs(t - rng.random()) + rng.normal(0, noise, n)

    theta, sigma, *_ = find_posterior_mode(
        design, y, precision, prior_scale, max_steps=10_000
    )

    residuals = y - design @ theta
    scaled_gradient = (
        design.T @ residuals / sigma**2 - precision * theta
    ) * prior_scale
    is_changepoint = precision == 0
    is_inactive = is_changepoint & (theta == 0)
    assert np.all(np.abs(scaled_gradient[is_inactive]) <= 1 + 1e-5)
    assert np.allclose(
        (scaled_gradient - np.sign(theta) * is_changepoint)[~is_inactive], 0, atol=1e-5
    )
    log_sigma_gradient = (
        n * sigma**2 + 4 * sigma**4 - residuals @ residuals
    ) / sigma**2
    assert abs(log_sigma_gradient) < 1e-6 or (
        sigma == MIN_SIGMA and log_sigma_gradient > 0
    )
