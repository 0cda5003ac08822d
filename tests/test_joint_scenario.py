"""Tests for the company-wide scenario on synthetic ledgers with known variance."""

from datetime import timedelta

import numpy as np
import pytest

from cashtide.operators.joint import compute_joint_scenario
from cashtide.operators.ledger import cashouts
from cashtide.operators.routing import Router
from cashtide.plans.funding import joint_high_scenario
from cashtide.plans.ledger_sql import MATCHES
from cashtide.settings import Period
from tests.support.compare import records, run_sql
from tests.support.rows import RUN_DATE, make_cashout, day, date_range, table
from tests.support.side_by_side import run_concurrently

DAYS = date_range(day("2025-01-01"), 397)
NOISE = 50
MARGIN = 1.2816 * NOISE


def scenario(
    spark, noise_by_provider: dict[str, np.ndarray], segments: dict[str, str]
) -> list[dict]:
    """Compute the joint scenario for providers that each pay 1,000 a day plus noise.

    ``segments`` maps each segment to its provider. NaN noise means no cash-out on that day.
    """
    ledger = [
        make_cashout(0, ds, 1000 + deviation, cod_provider=provider)
        for provider, deviations in noise_by_provider.items()
        for ds, deviation in zip(DAYS, deviations)
        if not np.isnan(deviation)
    ]
    rules = [
        {"segment": name, "providers": [provider]}
        for name, provider in segments.items()
    ]
    result_df = compute_joint_scenario(
        cashouts(table(spark, "wallet_transactions", ledger), DAYS[0], RUN_DATE),
        Router(table(spark, "segment_rules", rules)),
        table(spark, "segment_registry", [{"segment": name} for name in segments]),
        table(spark, "holiday_calendar", []),
        RUN_DATE,
    )
    return records(result_df.orderBy("ds"))


def noise(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(0, NOISE, len(DAYS))


@pytest.mark.parametrize(("seeds", "margins"), [((1, 2, 3, 4), 2), ((1, 1, 1, 1), 4)])
def test_joint_margin_scales_with_error_correlation(spark, seeds, margins):
    rows = scenario(
        spark, dict(zip("abcd", map(noise, seeds))), dict(zip("abcd", "abcd"))
    )
    first, last = rows[0], rows[-1]
    assert first["added_high"] - first["added_yhat"] == pytest.approx(
        4 * MARGIN, rel=0.15
    )
    assert first["joint_high"] - first["joint_yhat"] == pytest.approx(
        margins * MARGIN, rel=0.15
    )
    cumulative_margin = last["joint_high_to_date"] - last["joint_yhat_to_date"]
    assert cumulative_margin == pytest.approx(margins * MARGIN * 14**0.5, rel=0.25)


def test_autocorrelated_errors_widen_cumulative_margin(spark):
    first, *_, last = scenario(spark, {"a": np.repeat(noise(5), 5)}, {"a": "a"})
    assert first["comovement"] == pytest.approx(1)
    assert last["comovement"] > 3


def test_counts_shared_cashouts_once_and_excludes_inactive_segments(spark):
    rows = scenario(
        spark, {"a": noise(1), "old": noise(2)[:99]}, {"x": "a", "y": "a", "z": "old"}
    )
    assert [row["ds"] for row in rows] == date_range(RUN_DATE, 14)
    for row in rows:
        assert row["n_segments"] == 2
        assert row["joint_high"] == pytest.approx(row["added_high"] / 2, rel=1e-4)


def test_days_without_cashouts_count_as_zero(spark):
    sparse_noise = np.where(np.arange(len(DAYS)) % 2, np.nan, noise(1))
    last = scenario(spark, {"a": sparse_noise}, {"a": "a"})[-1]
    assert last["added_yhat"] == pytest.approx(1000, rel=0.1)
    assert last["joint_yhat_to_date"] == pytest.approx(7 * 1000, rel=0.1)


def test_joint_high_lies_between_forecast_and_summed_highs(spark, data_dir):
    rows = records(joint_high_scenario(spark, data_dir).orderBy("ds"))
    assert [row["plan_day"] for row in rows] == list(range(1, 15))
    assert all(
        0 < row["joint_yhat"] < row["joint_high"] < row["added_high"] for row in rows
    )
    assert rows[-1]["joint_yhat_to_date"] == pytest.approx(
        sum(row["joint_yhat"] for row in rows)
    )


@pytest.fixture(scope="module")
def paid(sample_dir) -> dict:
    daily_totals_sql = f"SELECT ds, sum(amount_trx) AS y FROM ({MATCHES}) WHERE segments != [] GROUP BY ds"
    return {row["ds"]: float(row["y"]) for row in run_sql(sample_dir, daily_totals_sql)}


def compute_past_scenarios(
    spark, data_dir: str, count: int, step_days: int
) -> list[list[dict]]:
    futures = run_concurrently(
        lambda ds: records(
            joint_high_scenario(spark, data_dir, Period(run_date=day(ds)))
        ),
        map(str, date_range(RUN_DATE - timedelta(14), count, -step_days)),
    )
    return [
        sorted(future.result(), key=lambda row: row["ds"])
        for future in futures.values()
    ]


def test_daily_holdout_coverage_is_about_90_percent(spark, sample_dir, paid):
    rows = [
        row for plan in compute_past_scenarios(spark, sample_dir, 5, 35) for row in plan
    ]
    covered = [paid[row["ds"]] <= row["joint_high"] for row in rows]
    assert 0.8 <= np.mean(covered) < 1


@pytest.fixture(scope="module")
def fortnight_errors(spark, sample_dir, paid) -> list[float]:
    """Return (actual - forecast) / margin for the totals of 12 held-out 14-day windows."""
    errors = []
    for plan in compute_past_scenarios(spark, sample_dir, 12, 14):
        expected = plan[-1]["joint_yhat_to_date"]
        high = plan[-1]["joint_high_to_date"]
        errors.append(
            (sum(paid[row["ds"]] for row in plan) - expected) / (high - expected)
        )
    return errors


def test_cumulative_high_scenario_covers_holdout_totals(fortnight_errors):
    # At 90% coverage, the probability of more than 3 misses in 12 is 2.6%.
    assert sum(error > 1 for error in fortnight_errors) <= 3


def test_cumulative_rmse_is_consistent_with_margin(fortnight_errors):
    assert 0.5 < 1.2816 * np.sqrt(np.mean(np.square(fortnight_errors))) < 2
