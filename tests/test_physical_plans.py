"""Tests for the physical plan properties that keep jobs fast on large data."""

import re

import pytest

from cashtide.plans.catalog import named_queries
from cashtide.sources import schemas
from tests.support.plans import get_physical_plan, recorded_plans, find_column_scans
from tests.support.rows import write_rows
from tests.support.side_by_side import selected_names, run_concurrently

QUERIES = named_queries()


@pytest.fixture
def final_plan(spark, tiny_dir, capsys):
    def run_and_explain(name: str) -> str:
        result_df = QUERIES[name](spark, tiny_dir)
        result_df.collect()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return run_and_explain


def extract_operators(plan: str) -> list[str]:
    tree = plan.split("\n\n")[0].split("== Initial Plan ==")[0]
    return re.findall(r"([A-Z][\w ]*?) +\(\d+\)", tree)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("routed_cashouts", 1, 0),
        ("segment_daily_series", 1, 1),
        ("late_posting_restatements", 1, 1),
        ("payout_size_quantiles", 1, 1),
        ("active_wallet_counts", 1, 2),
        ("baseline_backtest", 1, 2),
        ("outlier_day_screen", 1, 2),
        ("wallet_concentration", 1, 3),
        ("routing_change_impact", 1, 3),
    ],
)
def test_ledger_is_scanned_once_and_aggregated_before_shuffle(
    final_plan, name, scans, shuffles
):
    operators = extract_operators(final_plan(name))
    assert (operators.count("Scan parquet"), operators.count("Exchange")) == (
        scans,
        shuffles,
    )
    if shuffles:
        above_scan = operators[: operators.index("Scan parquet")]
        first_shuffle_index = len(above_scan) - 1 - above_scan[::-1].index("Exchange")
        assert operators[first_shuffle_index + 1].endswith("HashAggregate")


def test_exports_are_validated_and_exploded_after_one_shuffle(final_plan):
    operators = extract_operators(final_plan("sheet_rows_clean"))
    assert operators.count("Exchange") == 1
    assert "Generate" not in operators[operators.index("Exchange") :]


def test_ledger_scan_uses_predicate_pushdown_and_column_pruning(final_plan):
    plan = final_plan("segment_daily_series")
    for predicate in (
        "EqualTo(is_cashout,1)",
        "GreaterThanOrEqual(dat_",
        "LessThan(dat_transaction",
    ):
        assert predicate in plan
    assert "id_wallet" not in plan and "dat_posted" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "segment_forecast",
        "wallet_funding_plan",
        "wallet_backtest_metrics",
        "prior_scale_tuning",
        "holiday_mode_comparison",
        "all_corridors_forecast",
        "regressor_backtest",
        "band_width_coverage",
        "destination_forecast",
        "outlier_day_screen",
    ],
)
def test_series_are_processed_in_one_arrow_udf_pass(final_plan, name):
    plan = final_plan(name)
    assert [op for op in extract_operators(plan) if "Python" in op] == [
        "ArrowEvalPython"
    ]
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory, request):
    input_dir = tmp_path_factory.mktemp("empty")
    for table in schemas.TABLES:
        write_rows(input_dir / f"{table}.parquet", table, [])

    def run_query(name: str) -> tuple:
        session, plans = new_session()
        result_df = QUERIES[name](session, str(input_dir))
        return [*plans, get_physical_plan(result_df)], result_df.collect()

    with recorded_plans(spark) as new_session:
        return run_concurrently(run_query, selected_names(request))


@pytest.mark.parametrize("name", QUERIES)
def test_queries_handle_empty_tables_and_avoid_cross_joins(on_empty_tables, name):
    plans, rows = on_empty_tables[name].result()
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", "".join(plans))
    if name == "funding_sheet_draft":
        assert [set(row[1:]) for row in rows] == [{0, None}] * 14
    else:
        assert rows == []


@pytest.mark.parametrize(
    ("name", "column", "scans"),
    [
        ("funding_plan_report", "is_cashout", 1),
        ("funding_plan_backfill", "is_cashout", 1),
        ("cashout_extract", "is_cashout", 1),
        ("segment_outflow_wide", "is_cashout", 1),
        ("segment_model_fit", "is_cashout", 1),
        ("saved_model_refresh", "is_cashout", 1),
        ("funding_sheet_draft", "is_cashout", 1),
        ("payout_csv_ingest", "line_text", 1),
        ("custom_model_forecast", "is_cashout", 1),
        ("wallet_fit_health", "is_cashout", 1),
        ("sheet_table_reload", "csv_text", 1),
        ("funding_catalog_publish", "csv_text", 1),
    ],
)
def test_write_jobs_scan_large_input_once(spark, tiny_dir, name, column, scans):
    with recorded_plans(spark) as new_session:
        session, plans = new_session()
        QUERIES[name](session, tiny_dir)
    actual_scans = find_column_scans(column, plans)
    assert len(actual_scans) == scans
    assert column != "is_cashout" or "EqualTo(is_cashout,1)" in actual_scans[0]


def test_reload_deduplicates_exports_map_side_before_exploding(spark, tiny_dir):
    with recorded_plans(spark) as new_session:
        session, plans = new_session()
        QUERIES["sheet_table_reload"](session, tiny_dir)
    (dedup_plan,) = (plan for plan in plans if "csv_text" in plan)
    assert "posexplode" not in dedup_plan and dedup_plan.count("Exchange") == 1
    assert "partial_max_by" in dedup_plan.partition("Exchange")[2]
