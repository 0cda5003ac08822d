"""Tests for batch and streaming queries with rule counts below and above the router's inline limit."""

import re
import shutil
from importlib import import_module

import pyarrow.parquet as pq
import pytest

from cashtide.plans.catalog import named_queries
from cashtide.sources.schemas import TABLES
from tests.support import plain_inputs
from tests.support.compare import assert_same_rows, records, run_sql
from tests.support.plain_model import ReferenceModel
from tests.support.plans import get_physical_plan, recorded_plans, find_column_scans
from tests.support.rows import RUN_DATE, write_rows
from tests.support.side_by_side import selected_names, run_concurrently

QUERIES = named_queries()

AGGREGATE_QUERIES = [
    "segment_daily_series",
    "late_posting_restatements",
    "segment_currency_mix",
    "wallet_concentration",
    "rule_coverage",
    "routing_reconciliation",
    "unrouted_cashouts",
]
STREAMING_QUERIES = [
    "stream_segment_daily_series",
    "stream_trailing_outflow",
    "stream_unique_cashouts",
    "stream_high_scenario_alerts",
]


@pytest.fixture(scope="module", params=[23, 501, 5000])
def rules_dir(spark, tiny_dir, tmp_path_factory, request) -> str:
    """Copy the sample tables and add synthetic rules, the last few of which match real cash-outs."""
    output_dir = tmp_path_factory.mktemp("rules")
    for name in TABLES:
        shutil.copyfile(f"{tiny_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    rules = pq.read_table(f"{tiny_dir}/segment_rules.parquet").to_pylist()
    for n in range(len(rules), request.param):
        should_match = n >= request.param - 3
        rule = {"rule_id": 1000 + n, "segment": "zamp" if n % 2 else f"added_{n % 40}"}
        rules.append(
            rule
            | ({"countries": ["PERU"]} if should_match else {"providers": [f"P{n}"]})
        )
    write_rows(output_dir / "segment_rules.parquet", "segment_rules", rules)
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, rules_dir, request):
    def run_query(name: str) -> tuple:
        session, plans = new_session()
        result_df = QUERIES[name](session, rules_dir)
        return [*plans, get_physical_plan(result_df)], records(result_df)

    with recorded_plans(spark) as new_session:
        return run_concurrently(run_query, selected_names(request))


@pytest.mark.parametrize(
    "name", ["routed_cashouts", *AGGREGATE_QUERIES, *STREAMING_QUERIES]
)
def test_results_match_reference_sql(results, rules_dir, name):
    sql = getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper())
    assert_same_rows(results[name].result()[1], run_sql(rules_dir, sql))


@pytest.mark.parametrize("name", ["stream_plan_refresh"])
def test_refreshed_plan_matches_reference_model(results, rules_dir, name):
    holidays = plain_inputs.load_segment_holidays(rules_dir)
    series_by_segment = plain_inputs.segment_series(rules_dir)
    expected = {
        (segment, row["ds"]): pytest.approx(row["yhat"], abs=0.01)
        for segment, series in series_by_segment.items()
        if len(series) >= 30
        for row in ReferenceModel(series, holidays[segment]).plan(RUN_DATE)
    }
    _, rows = results[name].result()
    assert {(row["segment"], row["ds"]): row["yhat"] for row in rows} == expected


@pytest.mark.parametrize(
    "name", [*AGGREGATE_QUERIES, "payout_size_quantiles", "active_wallet_counts"]
)
def test_ledger_is_scanned_once_and_aggregated_before_shuffle(results, name):
    plans, _ = results[name].result()
    (scan_plan,) = (plan for plan in plans if find_column_scans("is_cashout", [plan]))
    # In wallet_concentration, the ranking and the totals reuse one exchange at runtime.
    assert (
        len(find_column_scans("is_cashout", plans)) == 1
        or name == "wallet_concentration"
    )
    for above_scan in scan_plan.split("FileScan")[:-1]:
        scan_stage = above_scan.rpartition("Exchange")[2]
        assert "is_cashout" not in scan_stage or re.search(
            "Aggregate.*partial_", scan_stage
        )


@pytest.mark.parametrize("name", ["routed_cashouts"])
def test_row_level_routing_uses_one_scan_and_no_shuffle(results, name):
    plans, _ = results[name].result()
    assert len(find_column_scans("is_cashout", plans)) == 1
    assert "Exchange" not in "".join(plans) and "".join(plans).count("EvalPython") <= 1
