"""Apply the treasury's funding policy to turn a forecast into a transfer plan."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lead,
    least,
    lit,
    weekday,
    when,
)

from cashtide.functions.columns import ColumnOrName
from cashtide.functions.dates import (
    FRIDAY,
    day_of_week,
    format_iso_date,
    is_weekend,
    weekday_on_or_before,
)
from cashtide.functions.money import floor_at_zero, format_amount, round_amount
from cashtide.functions.text import section_label
from cashtide.operators.features import future_days
from cashtide.operators.fitting import fit_models
from cashtide.operators.forecasting import (
    fit_registered_series,
    build_registered_histories,
)
from cashtide.operators.scoring import FORECAST_COLUMNS, floor_forecast, predict
from cashtide.operators.series import get_first_n_days
from cashtide.settings import PLAN_DAYS, ModelSettings
from cashtide.sources.workspace import materialize

logger = logging.getLogger(__name__)

# The notes and column headings that the treasury's reports use.
FRIDAY_NOTE = "incluye sab + dom"
WEEKEND_NOTE = "cubierto por viernes"
REPORT_HEADINGS = {
    "fecha": "Fecha",
    "dia": "Dia",
    "nota": "Nota",
    "prediccion": "Prediccion",
    "escenario_alto": "Escenario Alto",
}


def coverage_note(day: ColumnOrName) -> Column:
    return (
        when(weekday(day) == FRIDAY, FRIDAY_NOTE)
        .when(is_weekend(day), WEEKEND_NOTE)
        .otherwise("")
    )


def roll_weekends_into_friday(
    forecast: DataFrame, keys: Sequence[str], monday: int = 0
) -> DataFrame:
    """Add the next two rows of a floored forecast to each Friday, since banks close on weekends.

    The lookahead is by row, not by date, and a Friday with fewer than two following rows is left
    unchanged. Weekend rows keep their values for reference, so summing a column double-counts
    them. Also adds ``dia_num`` and ``nota``.
    """
    by_day = Window.partitionBy(*keys).orderBy("ds")
    covers_weekend = (weekday("ds") == FRIDAY) & lead("ds", 2).over(by_day).isNotNull()

    def add_weekend_amount(name: str) -> Column:
        weekend_amount = lead(name, 1).over(by_day) + lead(name, 2).over(by_day)
        return col(name) + when(covers_weekend, weekend_amount).otherwise(0)

    return forecast.withColumns(
        {
            **{name: add_weekend_amount(name) for name in FORECAST_COLUMNS},
            "dia_num": day_of_week("ds", monday),
            "nota": coverage_note("ds"),
        }
    )


def build_operating_plan(
    forecast: DataFrame, keys: Sequence[str], run_date: date | Column, monday: int = 0
) -> DataFrame:
    """Return the first ``PLAN_DAYS`` rows per series of a floored forecast from the run date.

    Weekends are rolled into Friday before truncating, so a Friday at the end of the plan still
    covers its weekend.
    """
    upcoming = forecast.filter(col("ds") >= lit(run_date))
    return get_first_n_days(
        roll_weekends_into_friday(upcoming, keys, monday), keys, PLAN_DAYS, "plan_day"
    )


def build_funding_plan(
    series: DataFrame,
    keys: Sequence[str],
    registry: DataFrame,
    calendar: DataFrame,
    run_date: date | Column,
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit, forecast and plan all series with enough history in registered segments, in one query.

    Series that fail to fit are omitted; use ``build_plan_with_failures`` to get their keys and
    errors.
    """
    fits = fit_models(
        build_registered_histories(series, keys, registry, calendar, model), model
    )
    return build_plan_from_fits(fits, keys, calendar, run_date, model)


def build_plan_with_failures(
    series: DataFrame,
    keys: Sequence[str],
    registry: DataFrame,
    calendar: DataFrame,
    run_date: date | Column,
    model: ModelSettings = ModelSettings(),
) -> tuple[DataFrame, list[dict]]:
    """Return the ``build_funding_plan`` result and each failed fit's keys and ``error`` as strings.

    Failures are collected to the driver and logged, so use this only for a small number of series,
    such as one per segment.
    """
    fits = materialize(fit_registered_series(series, keys, registry, calendar, model))
    fit_errors = fits.select(*(col(key).cast("string") for key in keys), "health.error")
    failures = [
        row.asDict() for row in sorted(fit_errors.dropna(subset="error").collect())
    ]
    for failure in failures:
        logger.warning("skipped %s: failed (%s)", failure["segment"], failure["error"])
    return build_plan_from_fits(fits, keys, calendar, run_date, model), failures


def build_plan_from_fits(
    fits: DataFrame,
    keys: Sequence[str],
    calendar: DataFrame,
    run_date: date | Column,
    model: ModelSettings,
) -> DataFrame:
    """Build the funding plan for every successfully fitted series."""
    forecast = floor_forecast(
        predict(fits, future_days(model.horizon_days), calendar, model)
    )
    plan = build_operating_plan(forecast, keys, run_date)
    return plan.selectExpr(
        *keys, "ds", "n_days AS observed_days", "dia_num", "nota", "yhat", "yhat_upper"
    )


def compute_funding_gaps(
    forecast: DataFrame, funded: DataFrame, run_date: date
) -> DataFrame:
    """Return each segment's plan with the cash still required beyond the ``funded`` amounts.

    ``expected_gap`` and ``high_gap`` are cumulative from the run date and floored at 0. Each day
    of the floored forecast is counted once, with weekend amounts due on the preceding Friday.
    """
    by_segment = Window.partitionBy("segment")
    cumulative_funded = coalesce(F.sum("funded").over(by_segment.orderBy("ds")), lit(0))

    def compute_gap(forecast_col: str) -> Column:
        cumulative_due = F.sum(forecast_col).over(
            by_segment.orderBy(weekday_on_or_before("ds"))
        )
        return floor_at_zero(cumulative_due - cumulative_funded)

    upcoming = (
        forecast.filter(col("ds") >= run_date)
        .join(funded, ["segment", "ds"], "left")
        .withColumns(
            {"expected_gap": compute_gap("yhat"), "high_gap": compute_gap("yhat_upper")}
        )
    )
    return (
        build_operating_plan(upcoming, ["segment"], run_date)
        .select(
            "segment", "ds", "yhat", "yhat_upper", "funded", "expected_gap", "high_gap"
        )
        .fillna({"funded": 0.0})
    )


def build_report_rows(
    plan: DataFrame, keys: Sequence[str], registry: DataFrame
) -> DataFrame:
    """Format the plans of registered segments as report rows, rounded to whole currency units."""
    return plan.join(registry, "segment").select(
        *keys,
        "report_order",
        section_label("display_name").alias("section"),
        format_iso_date("ds").alias("fecha"),
        col("dia_num").alias("dia"),
        "nota",
        round_amount("yhat").alias("prediccion"),
        round_amount("yhat_upper").alias("escenario_alto"),
    )


def with_formatted_amounts(report: DataFrame) -> DataFrame:
    """Add both report amounts as aligned strings for printing."""
    return report.withColumns(
        {
            f"{name}_text": format_amount(name)
            for name in ("prediccion", "escenario_alto")
        }
    )


def get_run_status(
    series: DataFrame,
    registry: DataFrame,
    run_date: date,
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return each registered segment's forecast eligibility and expected plan row count."""
    segment_stats = series.groupBy("segment").agg(
        count("*").alias("observed_days"), F.max("ds").alias("last_ds")
    )
    n_days = coalesce("observed_days", lit(0))
    is_eligible = n_days >= model.min_history_days
    status = (
        when(is_eligible, "processed")
        .when(n_days > 0, "too_short")
        .otherwise("no_data")
    )
    remaining_days = model.horizon_days + 1 - datediff(lit(run_date), "last_ds")
    plan_rows = least(greatest(remaining_days, lit(0)), lit(PLAN_DAYS))
    return registry.join(segment_stats, "segment", "left").select(
        "segment",
        "report_order",
        "display_name",
        status.alias("status"),
        n_days.alias("observed_days"),
        "last_ds",
        when(is_eligible, plan_rows).otherwise(0).alias("plan_rows"),
    )
