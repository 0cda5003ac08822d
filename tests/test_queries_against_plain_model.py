"""Compare every model-fitting query with reference models fitted sequentially."""

from collections.abc import Callable
from datetime import timedelta
from functools import cache

import numpy as np
import pytest

from cashtide.plans import corridors_sql, ledger_sql, sheets_sql
from cashtide.plans.catalog import named_queries
from cashtide.presets import DESTINATION_CALENDARS
from tests.support import plain_inputs
from tests.support.compare import assert_same_rows, records
from tests.support.plain_model import ReferenceModel, backtest, month_edge
from tests.support.rows import RUN_DATE, cents
from tests.support.side_by_side import run_concurrently

# The production and reference optimisers must agree to within one cent.
CENT = 0.01

FITTING_QUERIES = (
    "segment_model_fit",
    "segment_forecast",
    "segment_components",
    "plan_funding_gaps",
    "funding_plan_report",
    "stream_plan_refresh",
    "funding_plan_backfill",
    "wallet_funding_plan",
    "segment_backtest_metrics",
    "segment_band_coverage",
    "wallet_backtest_metrics",
    "prior_scale_tuning",
    "holiday_mode_comparison",
    "corridor_fitted_vs_actual",
    "corridor_raw_forecast",
    "corridor_components",
    "corridor_backtest_days",
    "all_corridors_forecast",
)


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    queries = named_queries()
    futures = run_concurrently(
        lambda name: records(queries[name](spark, data_dir)), FITTING_QUERIES
    )
    return lambda name: futures[name].result()


@cache
def segment_models(data_dir: str) -> dict[str, ReferenceModel]:
    holidays = plain_inputs.load_segment_holidays(data_dir)
    series_by_segment = plain_inputs.segment_series(data_dir)
    return {
        key: ReferenceModel(series, holidays[key])
        for key, series in series_by_segment.items()
        if len(series) >= 30
    }


@cache
def segment_backtests(
    data_dir: str, prior_scale: float = 0.03, which: str = "in_effect"
) -> dict:
    holidays = plain_inputs.load_segment_holidays(data_dir, which)
    series_by_segment = plain_inputs.segment_series(data_dir)
    backtests = {
        key: backtest(series, holidays[key], prior_scale)
        for key, series in series_by_segment.items()
    }
    return {key: scored for key, scored in backtests.items() if scored}


@cache
def colombia_model(data_dir: str) -> ReferenceModel:
    holidays = plain_inputs.load_country_holidays(data_dir)["CO"]
    return ReferenceModel(plain_inputs.load_colombia_series(data_dir), holidays)


def precision(data_dir: str) -> Callable[[dict], float]:
    """Return a per-row tolerance: one cent, or 1e-5 of the scale for series in the billions.

    Double precision cannot resolve cents for the synthetic segment of that size. Its short folds
    also have a flat optimum, where equally good fits differ in the sixth significant digit.
    """
    series_by_segment = plain_inputs.segment_series(data_dir)
    scales = {
        key: max(map(abs, series.values())) for key, series in series_by_segment.items()
    }
    return lambda row: (
        CENT if scales[row["segment"]] < 1e9 else 1e-5 * scales[row["segment"]]
    )


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def mae(scored: list[dict]) -> float | None:
    return np.mean([row["error_abs"] for row in scored]) if scored else None


def rmse(scored: list[dict]) -> float:
    return np.sqrt(np.mean([row["error_abs"] ** 2 for row in scored]))


def test_stored_coefficients_minimise_objective(result_of, data_dir):
    reference_models = segment_models(data_dir)
    stored_models = result_of("segment_model_fit")
    assert sorted(row["segment"] for row in stored_models) == sorted(reference_models)
    for row in stored_models:
        model = reference_models[row["segment"]]
        deltas = [changepoint["delta"] for changepoint in row["changepoints"]]
        effects = [holiday["effect"] for holiday in row["holidays"]]
        theta = [
            row["m"],
            row["k"],
            *deltas,
            *row["weekly"],
            row["edge_effect"],
            *effects,
        ]
        assert (row["first_ds"], row["last_ds"]) == (model.days[0], model.days[-1])
        assert (row["n_days"], row["y_scale"]) == (len(model.days), model.y_scale)
        assert [
            changepoint["t"] for changepoint in row["changepoints"]
        ] == pytest.approx(model.bends)
        assert [holiday["holiday"] for holiday in row["holidays"]] == model.names
        assert row["sigma"] >= 0.001
        assert row["objective"] == pytest.approx(
            model.objective(np.array(theta), row["sigma"])
        )
        assert row["objective"] == pytest.approx(
            model.objective(model.theta, model.sigma), abs=1e-5
        )


def test_segment_forecast(result_of, data_dir):
    expected = [
        {
            "segment": segment,
            "ds": ds,
            "y": cents(model.series.get(ds)),
            **model.floored(ds),
        }
        for segment, model in segment_models(data_dir).items()
        for ds in model.days + model.horizon()
    ]
    assert_same_rows(result_of("segment_forecast"), expected, precision(data_dir))


def test_segment_components(result_of, data_dir):
    expected = [
        {"segment": segment, "ds": ds, **model.components(ds)}
        for segment, model in segment_models(data_dir).items()
        for ds in model.days + model.horizon()
    ]
    assert_same_rows(result_of("segment_components"), expected, precision(data_dir))


def test_plan_funding_gaps(result_of, data_dir):
    funding_sql = f"""
        SELECT segment, ds, sum(amount) AS y FROM ({sheets_sql.PROVIDER_AMOUNTS})
        JOIN segment_registry ON list_contains(sheet_columns, provider)
        WHERE ds >= DATE '{RUN_DATE}' GROUP BY ALL"""
    funded_by_segment = plain_inputs.segment_series(data_dir, funding_sql)
    expected = []
    for segment, model in segment_models(data_dir).items():
        funded_by_date = funded_by_segment.get(segment, {})
        for row in model.plan(RUN_DATE):
            last_due_date = row["ds"] + timedelta(
                6 - row["dia_num"] if row["dia_num"] >= 4 else 0
            )
            due_forecasts = [
                model.floored(ds)
                for ds in model.horizon()
                if RUN_DATE <= ds <= last_due_date
            ]
            cumulative_funded = sum(
                amount for ds, amount in funded_by_date.items() if ds <= row["ds"]
            )
            gaps = {
                gap_col: max(
                    sum(day[forecast_col] for day in due_forecasts) - cumulative_funded,
                    0,
                )
                for gap_col, forecast_col in {
                    "expected_gap": "yhat",
                    "high_gap": "yhat_upper",
                }.items()
            }
            expected.append(
                {"segment": segment, **select_fields(row, "ds", "yhat", "yhat_upper")}
                | {"funded": funded_by_date.get(row["ds"], 0), **gaps}
            )
    assert_same_rows(result_of("plan_funding_gaps"), expected, precision(data_dir))


def test_funding_plan_report(result_of, data_dir):
    report = result_of("funding_plan_report")
    expected = [
        {
            "segment": segment,
            "fecha": str(row["ds"]),
            "dia": row["dia_num"],
            "nota": row["nota"],
        }
        | {"prediccion": row["yhat"], "escenario_alto": row["yhat_upper"]}
        for segment, model in segment_models(data_dir).items()
        for row in model.plan(RUN_DATE)
    ]
    assert_same_rows(
        [select_fields(row, *expected[0]) for row in report], expected, 0.5 + CENT
    )
    assert all(
        row["prediccion"] % 1 == row["escenario_alto"] % 1 == 0 for row in report
    )


def test_final_streaming_plan_matches_batch_plan(result_of, data_dir):
    expected = [
        {"segment": segment, **select_fields(row, "ds", "observed_days")}
        | {
            "history_amount": cents(sum(model.series.values())),
            **select_fields(row, "yhat", "yhat_upper"),
        }
        for segment, model in segment_models(data_dir).items()
        for row in model.plan(RUN_DATE)
    ]
    assert_same_rows(result_of("stream_plan_refresh"), expected, CENT)


def test_backfill_uses_only_transactions_posted_before_run_date(result_of, data_dir):
    holidays = plain_inputs.load_segment_holidays(data_dir)
    expected = []
    for run_date in (RUN_DATE - timedelta(weeks=n) for n in range(5)):
        point_in_time_sql = f"""
            SELECT segment, ds, coalesce(sum(amount_trx), 0) AS y FROM ({ledger_sql.ROUTED})
            WHERE ds < DATE '{run_date}' AND dat_posted < DATE '{run_date}' GROUP BY ALL"""
        expected += [
            {"run_date": run_date, "segment": segment}
            | select_fields(row, "ds", "observed_days", "dia_num", "yhat", "yhat_upper")
            for segment, series in plain_inputs.segment_series(
                data_dir, point_in_time_sql
            ).items()
            if len(series) >= 30
            for row in ReferenceModel(series, holidays[segment]).plan(run_date)
        ]
    assert_same_rows(result_of("funding_plan_backfill"), expected, precision(data_dir))


def test_wallet_funding_plan(result_of, data_dir):
    holidays = plain_inputs.load_segment_holidays(data_dir)
    expected = [
        {"id_wallet": wallet_id, "segment": segment, **row}
        for (wallet_id, segment), series in plain_inputs.wallet_series(data_dir).items()
        if len(series) >= 30
        for row in ReferenceModel(series, holidays[segment]).plan(RUN_DATE)
    ]
    assert_same_rows(result_of("wallet_funding_plan"), expected, CENT)


def test_segment_backtest_metrics(result_of, data_dir):
    reference_backtests = segment_backtests(data_dir)
    actual = result_of("segment_backtest_metrics")
    assert sorted(row["segment"] for row in actual) == sorted(reference_backtests)
    for row in actual:
        scored = reference_backtests[row.pop("segment")]
        percentage_errors = [
            100 * day["error_abs"] / day["y"] if day["y"] else np.inf
            for day in scored
            if day["y"] or day["error_abs"]
        ]
        expected = {
            "mae": round(mae(scored)),
            "mape": round(np.mean(percentage_errors), 1) if percentage_errors else None,
            "rmse": round(rmse(scored)),
            "days_evaluated": len(scored),
            "folds": len({day["cutoff"] for day in scored}),
        }
        assert row == {
            name: x and pytest.approx(x, rel=1e-7) for name, x in expected.items()
        }


def test_segment_band_coverage(result_of, data_dir):
    expected = []
    for segment, scored in segment_backtests(data_dir).items():
        gaps = [day["y"] - max(day["yhat_upper"], 0) for day in scored]
        within_band = [
            day["yhat_lower"] <= day["y"] <= day["yhat_upper"] for day in scored
        ]
        expected.append(
            {
                "segment": segment,
                "days_evaluated": len(scored),
                "coverage": np.mean(within_band),
            }
            | {"short_days": sum(gap > 0 for gap in gaps)}
            | {"shortfall": np.clip(gaps, 0, None).sum()}
        )
    assert_same_rows(result_of("segment_band_coverage"), expected, CENT)


def test_wallet_backtest_metrics(result_of, data_dir):
    holidays = plain_inputs.load_segment_holidays(data_dir)
    expected = []
    for (wallet_id, segment), series in plain_inputs.wallet_series(data_dir).items():
        if scored := backtest(series, holidays[segment], min_days=30):
            baseline_mae = np.mean(
                [abs(day["y"] - day["training_mean"]) for day in scored]
            )
            expected.append(
                {"id_wallet": wallet_id, "segment": segment}
                | {
                    "folds": len({day["cutoff"] for day in scored}),
                    "days_evaluated": len(scored),
                }
                | {"mae": mae(scored), "baseline_mae": baseline_mae}
            )
    actual = result_of("wallet_backtest_metrics")
    assert all(
        row.pop("model_wins") == (row["mae"] < row["baseline_mae"]) for row in actual
    )
    assert_same_rows(actual, expected, CENT)


def test_prior_scale_tuning(result_of, data_dir):
    expected = [
        {
            "segment": segment,
            "prior_scale": f"{scale:.3f}",
            "days_evaluated": len(scored),
        }
        | {"mae": mae(scored), "rmse": rmse(scored)}
        for scale in (0.001, 0.01, 0.03, 0.1, 0.5)
        for segment, scored in segment_backtests(data_dir, scale).items()
    ]
    actual = result_of("prior_scale_tuning")
    actual.sort(key=lambda row: (row["segment"], row["mae"], row["prior_scale"]))
    assert [row.pop("is_best") for row in actual] == [
        i % 5 == 0 for i in range(len(actual))
    ]
    actual = [{**row, "prior_scale": str(row["prior_scale"])} for row in actual]
    assert_same_rows(actual, expected, precision(data_dir))


def test_holiday_mode_comparison(result_of, data_dir):
    all_holidays = plain_inputs.load_segment_holidays(data_dir, "true")
    expected = []
    for mode, holiday_filter in {
        "last": "in_effect",
        "union": "true",
        "none": "false",
    }.items():
        for segment, scored in segment_backtests(
            data_dir, 0.03, holiday_filter
        ).items():
            holiday_rows = [day for day in scored if day["ds"] in all_holidays[segment]]
            expected.append(
                {
                    "segment": segment,
                    "holiday_mode": mode,
                    "days_evaluated": len(scored),
                }
                | {
                    "holiday_days": len(holiday_rows),
                    "mae": mae(scored),
                    "holiday_mae": mae(holiday_rows),
                }
            )
    actual = result_of("holiday_mode_comparison")
    assert_same_rows(actual, expected, precision(data_dir))


def test_corridor_fit_and_raw_forecast(result_of, data_dir):
    model = colombia_model(data_dir)
    expected_fitted = [
        {"ds": ds, "y": cents(model.series.get(ds)), **model.floored(ds)}
        for ds in model.days + model.horizon()
    ]
    expected_raw = [{"ds": ds, **model.floored(ds)} for ds in model.horizon()]
    assert_same_rows(result_of("corridor_fitted_vs_actual"), expected_fitted, CENT)
    assert_same_rows(result_of("corridor_raw_forecast"), expected_raw, CENT)


def test_corridor_components(result_of, data_dir):
    model = colombia_model(data_dir)
    expected = [
        {"ds": ds, "fin_mes": month_edge(ds), "is_holiday": ds in model.holidays}
        | model.components(ds)
        for ds in model.days + model.horizon()
    ]
    assert_same_rows(result_of("corridor_components"), expected, CENT)


def test_corridor_backtest_days(result_of, data_dir):
    model = colombia_model(data_dir)
    expected = [
        {
            **select_fields(day, "cutoff", "ds"),
            "y": cents(day["y"]),
            **select_fields(day, "yhat", "error_abs"),
        }
        | {"error_pct": 100 * day["error_abs"] / day["y"] if day["y"] else np.inf}
        for day in backtest(model.series, model.holidays)
    ]
    assert_same_rows(result_of("corridor_backtest_days"), expected, CENT)


def test_all_corridors_forecast(result_of, data_dir):
    key_cols = ("cod_provider", "des_dest_ent_country")
    non_null_sql = f"SELECT * FROM ({corridors_sql.PROVIDER_COUNTRY_DAILY}) WHERE COLUMNS(*) IS NOT NULL"
    holidays = plain_inputs.load_country_holidays(data_dir)
    expected = []
    for key, series in plain_inputs.load_series_by_key(
        data_dir, non_null_sql, *key_cols
    ).items():
        if len(series) >= 30:
            model = ReferenceModel(series, holidays[DESTINATION_CALENDARS.get(key[1])])
            expected += [
                {
                    **dict(zip(key_cols, key)),
                    "ds": ds,
                    "observed_days": len(series),
                    **model.floored(ds),
                }
                for ds in model.horizon()
            ]
    assert_same_rows(result_of("all_corridors_forecast"), expected, CENT)
