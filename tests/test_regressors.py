"""Test custom regressors and band widths against synthetic effects and the reference model."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from cashtide.configuration import Configuration
from cashtide.jobs.forecast import forecast_segments, score_models
from cashtide.jobs.funding_report import publish_funding_report
from cashtide.operators.backtest import score_folds
from cashtide.operators.features import pack_histories
from cashtide.operators.forecasting import fit_and_forecast
from cashtide.operators.regressors import with_regressor_values
from cashtide.operators.scoring import band_z_score, with_bands
from cashtide.plans.backtests import band_width_coverage, regressor_backtest
from cashtide.plans.models import custom_model_forecast
from cashtide.settings import BacktestFolds, ModelSettings, Period, Regressors
from tests.support import plain_inputs
from tests.support.compare import assert_same_rows, records, collect_sorted_tuples
from tests.support.plain_model import BAND_Z_SCORES, ReferenceModel, backtest
from tests.support.rows import (
    RUN_DATE,
    make_cashout,
    cents,
    day,
    date_range,
    make_df,
    table,
    write_rows,
)

DAYS = date_range(day("2025-07-17"), 230)
RATES = dict(zip(DAYS, np.random.default_rng(1).normal(4000, 50, 230).tolist()))
OFFERS = {ds: int(n % 11 == 0) for n, ds in enumerate(DAYS)}
SERIES = "name int, ds date, y double, countries array<string>"


def planted(ds) -> float:
    return 1000 + 2 * (RATES[ds] - 4000) + 300 * OFFERS[ds]


@pytest.fixture(scope="module")
def regressors(spark):
    """Return a rate and a flag that affect the target, plus a fee that is constant in training."""
    rows = [(ds, RATES[ds], OFFERS[ds], 5 if ds < RUN_DATE else 9) for ds in DAYS]
    values_df = make_df(
        spark, "ds date, rate double, offer int, fee int", rows + rows[:3]
    )
    return Regressors(values_df, ["rate", "offer", "fee"], flags=["offer"])


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    """Return the ledger path, output directory, period and config for the synthetic series."""
    job_dir = tmp_path_factory.mktemp("planted")
    rows = [make_cashout(0, ds, planted(ds)) for ds in DAYS]
    config = Configuration.built_in(spark, 2026)
    config = replace(config, calendar=table(spark, "holiday_calendar", []))
    return (
        write_rows(job_dir / "in.parquet", "wallet_transactions", rows),
        job_dir,
        Period(),
        config,
    )


@pytest.fixture(scope="module")
def made(spark, job, regressors):
    return forecast_segments(
        spark, *job, ModelSettings(regressors=regressors), widths=[99.5]
    )


def test_synthetic_effects_are_recovered_saved_and_scored(made):
    (model,) = records(made.models.read())
    rate, offer, fee = model["regressors"]
    training_rates = list(RATES.values())[:200]
    assert (rate["mean"], rate["std"]) == pytest.approx(
        (np.mean(training_rates), np.std(training_rates, ddof=1))
    )
    assert rate["coefficient"] * model["y_scale"] / rate["std"] == pytest.approx(
        2, abs=1e-3
    )
    assert (offer["name"], offer["mean"], offer["std"], fee["coefficient"]) == (
        "offer",
        0,
        1,
        0,
    )

    scored_df = made.forecast.read().select(
        "ds", "width", "effects.offer", "effects.fee", "yhat"
    )
    assert collect_sorted_tuples(scored_df) == [
        (
            ds,
            99.5,
            *(pytest.approx(x, abs=0.05) for x in (300 * OFFERS[ds], 0, planted(ds))),
        )
        for ds in DAYS[200:]
    ]


@pytest.mark.parametrize(
    "same_day",
    [
        "TIMESTAMP '2025-01-02 00:00:00Z', TIMESTAMP '2025-01-02 23:59:00Z'",
        "TIMESTAMP_NTZ '2025-01-02 00:00:00', TIMESTAMP_NTZ '2025-01-02 23:59:00'",
        "'2025-01-02', '2025-1-2'",
    ],
    ids=["times", "times without a zone", "text"],
)
def test_regressor_join_keeps_one_row_per_day_for_any_date_type_and_column_name(
    spark, same_day
):
    values_df = spark.sql(
        f"SELECT explode(array({same_day})) AS ds, 1.5 AS `usd.cop rate`"
    )
    dates_df = make_df(spark, "ds date", [(day("2025-01-01"),), (day("2025-01-02"),)])
    joined_df = with_regressor_values(dates_df, Regressors(values_df, ["usd.cop rate"]))
    assert collect_sorted_tuples(joined_df) == [
        (day("2025-01-01"), None),
        (day("2025-01-02"), [1.5]),
    ]


def test_rejects_empty_band_widths(spark):
    with pytest.raises(ValueError, match="at least one band width"):
        with_bands(make_df(spark, "yhat double, deviation double", [(1.0, 1.0)]), [])


def test_stored_models_resolve_new_regressor_values_by_name(
    made, job, regressors, tmp_path
):
    higher_rate_df = regressors.table.withColumn("rate", col("rate") + 100)
    scenario = ModelSettings(
        regressors=Regressors(higher_rate_df, ["fee", "offer", "rate"])
    )
    scored_df = score_models(
        made.models.read(), tmp_path, job[-1].calendar, scenario, [80]
    ).read()
    expected = [(ds, pytest.approx(planted(ds) + 200, abs=0.05)) for ds in DAYS[200:]]
    assert collect_sorted_tuples(scored_df.select("ds", "yhat")) == expected
    with pytest.raises(
        Exception, match="the regressor rate needs one finite value for 2026-02-02"
    ):
        score_models(made.models.read(), tmp_path, job[-1].calendar)


@pytest.mark.parametrize(
    ("value", "ds"),
    [
        ("NULL", "2025-09-09"),
        ("double('nan')", "2026-03-03"),
        ("rand(1)", "2025-07-18"),
    ],
    ids=["in training", "in the horizon", "twice"],
)
def test_invalid_value_error_reports_regressor_and_date(
    spark, job, regressors, value, ds
):
    invalid_df = regressors.table.withColumn(
        "offer", expr(f"if(ds = '{ds}', {value}, offer)")
    )
    settings = ModelSettings(regressors=replace(regressors, table=invalid_df))
    with pytest.raises(
        Exception, match=f"the regressor offer needs one finite value for {ds}"
    ):
        publish_funding_report(spark, *job, settings)


def test_funding_plan_uses_custom_regressors(spark, job, regressors):
    report_df = publish_funding_report(
        spark, *job, ModelSettings(regressors=regressors)
    ).read()
    assert collect_sorted_tuples(
        report_df.filter("Dia != 4").select("Fecha", "Prediccion")
    ) == [
        (str(ds), pytest.approx(planted(ds), abs=0.55))
        for ds in DAYS[200:214]
        if ds.weekday() != 4
    ]


def test_regressors_can_vary_by_series_and_are_standardised_per_fold(spark):
    rows = [(name, ds, planted(ds), []) for name in (1, 2) for ds in DAYS[:200]]
    values = [(name, ds, name * planted(ds)) for name in (1, 2) for ds in DAYS]
    keyed_regressors = Regressors(
        make_df(spark, "name int, ds date, x double", values), ["x"], keys=["name"]
    )
    calendar_df = table(spark, "holiday_calendar", [])
    settings = ModelSettings(regressors=keyed_regressors)
    histories_df = pack_histories(
        make_df(spark, SERIES, rows), ["name"], calendar_df, keyed_regressors
    )

    scored_df = score_folds(
        histories_df,
        calendar_df,
        BacktestFolds(DAYS[49], DAYS[99], step_days=50),
        settings,
    )
    assert collect_sorted_tuples(
        scored_df.selectExpr("name", "cutoff", "fit.regressors[0].mean").distinct()
    ) == [
        (name, DAYS[n - 1], pytest.approx(name * np.mean([*map(planted, DAYS[:n])])))
        for name in (1, 2)
        for n in (50, 100)
    ]
    assert collect_sorted_tuples(
        fit_and_forecast(histories_df, calendar_df, settings).select(
            "name", "ds", "yhat"
        )
    ) == [
        (name, ds, pytest.approx(planted(ds), abs=0.01))
        for name in (1, 2)
        for ds in DAYS[200:]
    ]


def test_rejects_invalid_regressor_settings_and_band_widths(regressors):
    for overrides in (
        {"names": ["absent"]},
        {"names": []},
        {"flags": ["x"]},
        {"keys": ["fee"]},
    ):
        with pytest.raises(ValueError, match="regressors"):
            replace(regressors, **overrides)
    for width in (0, 100, float("nan")):
        with pytest.raises(ValueError, match="percentage"):
            band_z_score(width)


def test_bands_achieve_nominal_coverage_on_holdout_data(spark):
    rng = np.random.default_rng(5)
    calendar_df = table(spark, "holiday_calendar", [])
    dates = date_range(day("2025-01-01"), 730)
    rows = [(name, ds, rng.normal(1000, 50), []) for name in range(100) for ds in dates]
    histories_df = pack_histories(make_df(spark, SERIES, rows), ["name"], calendar_df)
    scored_df = score_folds(
        histories_df, calendar_df, BacktestFolds(dates[669], dates[699])
    )
    coverage_pct = expr("avg(100 * int(y BETWEEN yhat_lower AND yhat_upper))")
    actual = collect_sorted_tuples(
        with_bands(scored_df, [20, 50, 80, 95, 95]).groupBy("width").agg(coverage_pct)
    )
    assert actual == [
        (width, pytest.approx(width, abs=2)) for width in (20, 50, 80, 95)
    ]


def load_payday_and_inflow_regressors(data_dir: str) -> dict:
    deposits_sql = """
        SELECT CAST(dat_transaction AS date) + 30 AS ds, coalesce(sum(amt_transaction), 0) AS y
        FROM wallet_transactions WHERE des_transaction_type = 'PAYMENT_RECEIVED' GROUP BY ds"""
    inflow = defaultdict(
        float, plain_inputs.load_series_by_key(data_dir, deposits_sql).get((), {})
    )
    payday = {ds: int(14 <= ds.day <= 16) for ds in date_range(Period.start, 500)}
    return {"regressors": {"payday": payday, "inflow": inflow}, "flags": ("payday",)}


def test_custom_forecast_matches_reference_model(spark, data_dir):
    model_kwargs = load_payday_and_inflow_regressors(data_dir)
    holidays = plain_inputs.load_segment_holidays(data_dir)
    payday, inflow = model_kwargs["regressors"].values()
    models = {
        segment: ReferenceModel(series, holidays[segment], **model_kwargs)
        for segment, series in plain_inputs.segment_series(data_dir).items()
        if len(series) >= 30
    }
    expected = [
        {"segment": segment, "ds": ds, "width": width}
        | {"payday": payday[ds], "inflow": cents(inflow[ds])}
        | {f"{name}_effect": effect for name, effect in model.effects(ds).items()}
        | model.floored(ds, width)
        for segment, model in models.items()
        for ds in model.horizon()
        for width in BAND_Z_SCORES
    ]
    actual_df = custom_model_forecast(spark, data_dir)
    assert actual_df.dtypes[2:5] == [
        ("width", "int"),
        ("payday", "int"),
        ("inflow", "decimal(28,2)"),
    ]
    assert_same_rows(
        actual_df, expected, lambda row: 1e-5 * models[row["segment"]].y_scale
    )


def test_regressor_ablation_errors_match_reference_model(spark, tiny_dir):
    model_kwargs = load_payday_and_inflow_regressors(tiny_dir)
    holidays = plain_inputs.load_segment_holidays(tiny_dir)
    expected = []
    for segment, series in plain_inputs.segment_series(tiny_dir).items():
        errors = {}
        for excluded in (None, "payday", "inflow"):
            included = {
                name: values
                for name, values in model_kwargs["regressors"].items()
                if name != excluded
            }
            scored = backtest(
                series, holidays[segment], **model_kwargs | {"regressors": included}
            )
            errors[excluded] = [row["error_abs"] for row in scored]
        expected += [
            {"segment": segment, "regressor": name, "days_evaluated": len(errors[name])}
            | {"mae_without": np.mean(errors[name]), "mae": np.mean(errors[None])}
            for name in ("payday", "inflow")
            if errors[name]
        ]
    assert_same_rows(regressor_backtest(spark, tiny_dir).drop("helps"), expected, 0.01)


def test_band_width_coverage_matches_reference_model(spark, tiny_dir):
    holidays = plain_inputs.load_segment_holidays(tiny_dir)
    expected = []
    for segment, series in plain_inputs.segment_series(tiny_dir).items():
        for width in (50, 95):
            scored = backtest(series, holidays[segment], width=width)
            if within_band := [
                row["yhat_lower"] <= row["y"] <= row["yhat_upper"] for row in scored
            ]:
                expected.append(
                    {
                        "segment": segment,
                        "width": width,
                        "coverage": np.mean(within_band),
                    }
                )
    actual_df = band_width_coverage(spark, tiny_dir, widths=[50, 95])
    assert_same_rows(actual_df.select("segment", "width", "coverage"), expected)
