"""Tests for demand queries with no SQL equivalent, checked against brute-force results."""

import statistics
from bisect import bisect_left, bisect_right
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtide.operators.demand import (
    QUANTILES,
    estimate_active_wallets,
    estimate_payout_quantiles,
)
from cashtide.operators.outliers import peel, peel_batch
from cashtide.operators.routing import Router
from cashtide.plans import demand
from cashtide.plans.ledger_sql import MONTH_START, ROUTED, WALLET_SERIES
from cashtide.sources.schemas import ROUTING_CODES
from tests.support.compare import (
    assert_same_rows,
    records,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.rows import table


def reference_iterative_clipping(values: list) -> list[tuple[int, int, float]]:
    remaining, removed, pass_no = dict(enumerate(map(Fraction, values))), [], 0
    while len(remaining) > 1:
        mean = statistics.mean(remaining.values())
        variance = statistics.variance(remaining.values())
        outlier_indices = [
            i for i, value in remaining.items() if (value - mean) ** 2 > 9 * variance
        ]
        if not outlier_indices:
            break
        pass_no += 1
        removed += [
            (i, pass_no, (remaining.pop(i) - mean) / variance**0.5)
            for i in outlier_indices
        ]
    return removed


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(-3, 3), min_size=1, max_size=60),
    st.lists(st.integers(-(10**20), 10**20), max_size=6),
)
def test_trimming_sorted_tails_matches_reference_sigma_clipping(
    typical_values, extreme_values
):
    values = sorted(typical_values + extreme_values)
    assert sorted(peel(values)) == [
        pytest.approx(outlier)
        for outlier in sorted(reference_iterative_clipping(values))
    ]


def test_value_at_exactly_three_sigma_is_not_an_outlier():
    assert peel([-7] + [0] * 17 + [7]) == []
    assert len(peel([-7] + [0] * 18 + [7])) == 2


@given(
    st.lists(
        st.lists(st.integers(-3, 3) | st.integers(-(10**20), 10**20), min_size=1),
        max_size=5,
    ),
    st.sampled_from([0, 10**6 + 1, 10**25]),
    st.integers(1, 10**12),
)
def test_batch_clipping_matches_per_series_clipping_including_ties(
    extra_series, offset, spread
):
    at_threshold = [-spread] + [0] * 17 + [spread]
    beyond_threshold = [-spread - 1, *at_threshold[1:]]
    batch = [
        at_threshold,
        beyond_threshold,
        [5],
        *(series + [0] * 20 for series in extra_series),
    ]
    batch = [sorted(offset + value for value in series) for series in batch]
    actual = peel_batch(pa.array(batch, pa.list_(pa.decimal128(30)))).to_pylist()
    for outliers, values in zip(actual, batch, strict=True):
        assert [tuple(outlier.values()) for outlier in outliers] == [
            *map(pytest.approx, sorted(peel(values)))
        ]


def test_outlier_day_screen(spark, data_dir):
    long_series_sql = f"""
        SELECT id_wallet, segment, list(ds ORDER BY ds) AS dates, list(y ORDER BY ds) AS amounts
        FROM ({WALLET_SERIES}) GROUP BY ALL HAVING count(*) >= 30"""
    expected = [
        {
            "id_wallet": series["id_wallet"],
            "segment": series["segment"],
            "ds": series["dates"][i],
        }
        | {"y": series["amounts"][i], "round_no": pass_no, "z": z}
        for series in run_sql(data_dir, long_series_sql)
        for i, pass_no, z in reference_iterative_clipping(series["amounts"])
    ]
    assert max(row["round_no"] for row in expected) > 3
    assert_same_rows(demand.outlier_day_screen(spark, data_dir), expected)


def test_payout_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    monthly_amounts_sql = f"""
        SELECT segment, {MONTH_START} AS month_start, list_sort(list(amount_trx)) AS amounts
        FROM ({ROUTED}) WHERE amount_trx > 0 GROUP BY ALL"""
    exact = {
        (row["segment"], row["month_start"]): row
        for row in run_sql(data_dir, monthly_amounts_sql)
    }
    for row in records(demand.payout_size_quantiles(spark, data_dir)):
        amounts = exact.pop((row["segment"], row["month_start"]))["amounts"]
        assert (row["n_rows"], row["largest"]) == (len(amounts), amounts[-1])
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.001 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )
    assert not exact


def test_active_wallet_estimates_are_within_tolerance(spark, data_dir):
    exact_counts_sql = f"""
        SELECT segment, grain, CAST(date_trunc(grain, ds) AS date),
               count(*), count(DISTINCT id_wallet)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({ROUTED})) GROUP BY ALL"""
    exact = sorted(tuple(row.values()) for row in run_sql(data_dir, exact_counts_sql))
    expected = [(*row[:-1], pytest.approx(row[-1], rel=0.05, abs=2)) for row in exact]
    assert (
        collect_sorted_tuples(demand.active_wallet_counts(spark, data_dir)) == expected
    )


def test_sketches_remain_accurate_at_high_cardinality(spark):
    n = 1_000_003
    cashouts_df = spark.range(n, numPartitions=16).selectExpr(
        *(f"'' AS {column}" for column in ROUTING_CODES),
        "id DIV 2 AS id_wallet",
        "DATE '2025-09-01' + int(id DIV 2 % 28) AS ds",
        f"CAST(id * 7919 % {n} + 1 AS decimal(18,2)) AS amount_trx",
    )
    router = Router(table(spark, "segment_rules", [{"rule_id": 1, "segment": "all"}]))
    (estimates,) = records(estimate_payout_quantiles(cashouts_df, router))
    assert all(
        abs(float(estimates[name]) - quantile * n) < 0.001 * n
        for name, quantile in QUANTILES.items()
    )
    for row in records(estimate_active_wallets(cashouts_df, router)):
        assert row["n_wallets"] == pytest.approx(row["n_rows"] / 2, rel=0.05)
