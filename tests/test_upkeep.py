"""Tests for saved model refreshes and funding sheet drafts against reference implementations."""

from collections import defaultdict

import pytest

from cashtide.configuration import Configuration
from cashtide.jobs.sheet_draft import draft_sheet
from cashtide.jobs.sheet_sync import reload_sheets
from cashtide.operators.sheets import current_exports
from cashtide.plans import funding, ledger_sql, models, models_sql, sheets_sql
from cashtide.settings import Period
from cashtide.sources.schemas import SHEET_PROVIDERS
from cashtide.sources.sheet_files import read_sheet_files
from cashtide.sources.stored import StoredTable
from tests.support import plain_inputs
from tests.support.compare import (
    assert_same_rows,
    records,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.plain_model import ReferenceModel
from tests.support.rows import (
    RUN_DATE,
    make_cashout,
    day,
    date_range,
    make_sheet_export,
    table,
    write_rows,
)
from tests.support.stops import stopped_at_write

LATEST_FORECASTS_SQL = f"""
SELECT id_wallet, segment, model_id, holiday_country, last_ds,
       list(struct_pack(ds, yhat, yhat_lower, yhat_upper)) AS days
FROM ({models_sql.SAVED_MODEL_FORECAST}) JOIN saved_models USING (model_id, id_wallet, segment)
GROUP BY id_wallet, segment, model_id, holiday_country, last_ds
QUALIFY row_number() OVER (PARTITION BY id_wallet, segment ORDER BY last_ds DESC, model_id DESC) = 1
"""


def test_refresh_refits_only_expired_or_drifted_models(spark, data_dir):
    series_by_key = plain_inputs.load_series_by_key(
        data_dir, ledger_sql.WALLET_SERIES, "id_wallet", "segment"
    )
    holidays = plain_inputs.load_country_holidays(data_dir)
    expected = []
    for saved_model in run_sql(data_dir, LATEST_FORECASTS_SQL):
        series = series_by_key.get(
            (saved_model["id_wallet"], saved_model["segment"]), {}
        )
        scored_days = [row for row in saved_model["days"] if row["ds"] in series]
        interval_misses = sum(
            not row["yhat_lower"] <= series[row["ds"]] <= row["yhat_upper"]
            for row in scored_days
        )
        has_expired = max(row["ds"] for row in saved_model["days"]) < day("2026-02-15")
        reason = (
            "expired"
            if has_expired
            else "drifted" if 2 * interval_misses > len(scored_days) else None
        )
        action = (
            "kept" if not reason else "too_short" if len(series) < 30 else "refitted"
        )
        last_ds, forecast = saved_model["last_ds"], saved_model["days"]
        if action == "refitted":
            refitted_model = ReferenceModel(
                series, holidays[saved_model["holiday_country"]]
            )
            last_ds, forecast = max(series), map(
                refitted_model.floored, refitted_model.horizon()
            )
        expected.append(
            {
                column: saved_model[column]
                for column in ("id_wallet", "segment", "model_id")
            }
            | {
                "observed_days": len(series),
                "days_scored": len(scored_days),
                "days_outside": interval_misses,
            }
            | {"reason": reason, "action": action, "last_ds": last_ds}
            | {"horizon_amount": sum(row["yhat"] for row in forecast)}
        )
    assert expected
    assert_same_rows(models.saved_model_refresh(spark, data_dir), expected, 0.3)


def test_interrupted_refresh_preserves_existing_models(spark, tiny_dir, tmp_path):
    models.saved_model_refresh(spark, tiny_dir, output=str(tmp_path))
    original_models = records(StoredTable(spark, tmp_path).read())
    later_period = Period(run_date=day("2026-03-02"))
    with stopped_at_write(1):
        models.saved_model_refresh(spark, tiny_dir, later_period, output=str(tmp_path))
    assert_same_rows(StoredTable(spark, tmp_path).read(), original_models)


def test_draft_allocates_predictions_by_sheet_provider_weights(spark, data_dir):
    provider_weights = defaultdict(float)
    allocations = defaultdict(lambda: defaultdict(float))
    for row in run_sql(data_dir, sheets_sql.SHEET_PROVIDER_MONTHLY):
        provider_weights[row["provider"]] += row["amount"]
    providers_by_segment = {
        row["segment"]: set(row["sheet_columns"] or ()) & set(SHEET_PROVIDERS)
        for row in run_sql(data_dir, "FROM segment_registry")
    }
    for row in records(funding.funding_plan_report(spark, data_dir).filter("dia < 5")):
        segment_weights = {
            provider: max(provider_weights[provider], 0)
            for provider in providers_by_segment[row["segment"]]
        }
        for provider, weight in segment_weights.items():
            share = (
                weight / sum(segment_weights.values())
                if any(segment_weights.values())
                else 1 / len(segment_weights)
            )
            allocations[row["fecha"]][provider] += share * row["prediccion"]

    draft_rows = records(
        funding.funding_sheet_draft(spark, data_dir).orderBy("date_label")
    )
    assert [row["date_label"] for row in draft_rows] == [
        str(ds) for ds in date_range(RUN_DATE, 14)
    ]
    for row in draft_rows:
        amounts = {
            provider: row[provider]
            for provider in SHEET_PROVIDERS
            if row[provider] is not None
        }
        assert amounts == pytest.approx(
            allocations[row["date_label"]], abs=0.00501, rel=1e-12
        )
        assert row["total"] == pytest.approx(sum(amounts.values()), rel=1e-12)


def test_sync_loads_regenerated_draft_without_duplicates(spark, tmp_path):
    default_config = Configuration.built_in(spark, 2026)
    registry = [
        {
            "segment": "zamp",
            "display_name": "Z",
            "sheet_columns": ["zamp_kbi", "tapi", "tapi"],
        },
        {"segment": "bvnk", "display_name": "B", "sheet_columns": ["BVNK", "total"]},
    ]
    registry = table(spark, "segment_registry", registry)
    config = Configuration(registry, default_config.rules, default_config.calendar)
    exports = current_exports(
        table(spark, "sheet_exports", [make_sheet_export(1, 1, "Tapi\n-5")])
    )
    for amount in (10, 30):
        dates = date_range(day("2025-12-04"), 60)
        rows = [
            make_cashout(0, ds, amount, cod_provider=provider)
            for ds in dates
            for provider in ("ZAMP", "BVNK")
        ]
        source = write_rows(tmp_path / f"{amount}.parquet", "wallet_transactions", rows)
        draft = draft_sheet(
            spark, source, exports, str(tmp_path / "drafts"), Period(), config
        )
    assert draft.left_out == ["bvnk"]
    assert spark.read.text(str(tmp_path / "drafts")).count() == 17
    sync_result = reload_sheets(
        read_sheet_files(spark, str(tmp_path / "drafts")), str(tmp_path)
    )
    expected_week = [(30, 15)] * 4 + [(90, 45)] + [(0, None)] * 2
    actual = collect_sorted_tuples(
        sync_result.funding.read().select("row_no", "total", "tapi")
    )
    assert [row[1:] for row in actual] == expected_week * 2
