"""Tests that every series gets a fit status and that jobs continue when a fit fails."""

from dataclasses import replace

import numpy as np
import pytest

from cashtide.configuration import Configuration
from cashtide.jobs.backfill import backfill_plans, get_plan_table
from cashtide.jobs.forecast import score_models
from cashtide.jobs.funding_report import publish_funding_report
from cashtide.jobs.model_store import store_fits
from cashtide.jobs.sheet_draft import draft_sheet
from cashtide.operators.series import WALLET_KEYS
from cashtide.operators.sheets import current_exports
from cashtide.plans.models import saved_model_refresh, wallet_fit_health
from cashtide.settings import ModelSettings, Period, Regressors
from tests.support import plain_inputs
from tests.support.compare import records, collect_sorted_tuples
from tests.support.plain_model import ReferenceModel
from tests.support.rows import (
    RUN_DATE,
    make_cashout,
    day,
    date_range,
    make_df,
    table,
    write_rows,
)

DAYS = date_range(day("2025-12-04"), 90)


@pytest.fixture(scope="module")
def config(spark):
    empty_calendar_df = table(spark, "holiday_calendar", [])
    return replace(Configuration.built_in(spark, 2026), calendar=empty_calendar_df)


def test_wallet_status_and_residuals_match_reference_model(spark, data_dir):
    series = plain_inputs.wallet_series(data_dir)
    holidays = plain_inputs.load_segment_holidays(data_dir)
    rows = records(wallet_fit_health(spark, data_dir))
    assert sorted((row["id_wallet"], row["segment"]) for row in rows) == sorted(series)
    for wallet, segment, observed_days, status, error, *metrics in map(
        dict.values, rows
    ):
        assert (observed_days, error) == (len(series[wallet, segment]), None)
        if observed_days < 30:
            assert (status, set(metrics)) == ("too_short", {None})
            continue
        y_scale, iterations, objective, rmse, max_residual, worst_ds = metrics
        model = ReferenceModel(series[wallet, segment], holidays[segment])
        abs_residuals = np.abs(model.y - model.x @ model.theta)
        assert (status, y_scale) == ("fitted", model.y_scale) and iterations > 0
        assert objective == pytest.approx(
            model.objective(model.theta, model.sigma), abs=1e-5
        )
        actual = (
            rmse / y_scale,
            max_residual / y_scale,
            abs_residuals[model.days.index(worst_ds)],
        )
        assert actual == pytest.approx(
            (np.mean(abs_residuals**2) ** 0.5, *[abs_residuals.max()] * 2), abs=1e-5
        )


def test_reports_failed_fits_and_stores_and_scores_successful_fits(
    spark, config, tmp_path
):
    noise = np.random.default_rng(1).normal(100, 20, 60).tolist()
    amounts = {
        1: [0.0] * 60,
        2: [7.0] * 59 + [np.inf],
        3: [None] * 60,
        4: noise,
        5: [7.0],
    }
    rows = [
        (wallet, "zamp", ds, y)
        for wallet, values in amounts.items()
        for ds, y in zip(DAYS, values)
    ]
    series_df = make_df(
        spark, "id_wallet bigint, segment string, ds date, y double", rows
    )
    models, status = store_fits(
        series_df, WALLET_KEYS, tmp_path, config, ModelSettings(max_iterations=1)
    )
    assert collect_sorted_tuples(
        status.read().select("id_wallet", "status", "error", "y_scale")
    ) == [
        (1, "fitted", None, 1),
        (2, "failed", "an amount is missing or not finite", None),
        (3, "failed", "an amount is missing or not finite", None),
        (4, "failed", "no convergence by iteration 1", None),
        (5, "too_short", None, None),
    ]
    assert models.notes() == {"fitted": 1, "too_short": 1, "failed": 3}
    scored_df = score_models(
        models.read(), tmp_path / "scored", config.calendar, widths=[80]
    ).read()
    assert (
        collect_sorted_tuples(scored_df.selectExpr("id_wallet", "round(yhat, 3)"))
        == [(1, 0)] * 30
    )


def test_funding_jobs_report_failed_segment_and_plan_remaining_segments(
    spark, config, tmp_path, caplog
):
    rows = [
        make_cashout(0, ds, 100, cod_provider=provider)
        for provider in ("ZAMP", "BVNK")
        for ds in DAYS
    ]
    source = write_rows(tmp_path / "ledger.parquet", "wallet_transactions", rows)
    scales = {"zamp": 1.0, "bvnk": 1e200}
    regressor_values = [
        (segment, ds, scale * ds.day)
        for segment, scale in scales.items()
        for ds in DAYS
    ]
    regressor_values = make_df(
        spark, "segment string, ds date, x double", regressor_values
    )
    model_settings = ModelSettings(
        regressors=Regressors(regressor_values, ["x"], keys=["segment"])
    )

    report = publish_funding_report(
        spark, source, tmp_path / "report", Period(), config, model_settings
    )
    backfill_plans(
        spark, source, tmp_path / "plans", [RUN_DATE], config, model=model_settings
    )
    plan = get_plan_table(spark, tmp_path / "plans", RUN_DATE)
    exports_df = current_exports(table(spark, "sheet_exports", []))
    draft = draft_sheet(
        spark, source, exports_df, tmp_path / "draft", Period(), config, model_settings
    )

    report_failures = [
        entry for entry in report.notes()["skipped"] if entry["status"] == "failed"
    ]
    for (failure,) in (report_failures, plan.notes()["failed"], draft.failed):
        assert failure["segment"] == "bvnk" and "overflow" in failure["error"]
    assert caplog.text.count("skipped bvnk: failed (overflow") == 3
    for output_table in (report, plan):
        assert collect_sorted_tuples(
            output_table.read().groupBy("segment").count()
        ) == [("zamp", 14)]


def test_saved_model_is_retained_when_refit_fails(spark, tiny_dir):
    baseline, unconverged = (
        collect_sorted_tuples(
            saved_model_refresh(spark, tiny_dir, model=model_settings).select(
                "model_id", "action"
            )
        )
        for model_settings in (ModelSettings(), ModelSettings(max_iterations=1))
    )
    assert (
        unconverged
        == [
            (model_id, action.replace("refitted", "failed"))
            for model_id, action in baseline
        ]
        != baseline
    )
