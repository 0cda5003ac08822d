"""Score fitted or saved models using column expressions."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from cashtide.functions.money import floor_at_zero
from cashtide.operators.features import WEEKLY_TERMS, build_feature_frame, future_days
from cashtide.operators.regressors import with_regressor_effects
from cashtide.settings import ModelSettings

COMPONENTS = ("trend", "weekly", "holidays", "month_edge")
FORECAST_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")


def band_z_score(width: float) -> float:
    """Return the z-score for a central prediction interval of ``width`` percent."""
    if not 0 < width < 100:
        raise ValueError(
            f"a band's width is a percentage between 0 and 100, not {width}"
        )
    return round(NormalDist().inv_cdf(0.5 + width / 200), 4)


def predict(
    models: DataFrame, days: Column, calendar: DataFrame, model: ModelSettings
) -> DataFrame:
    """Return one prediction, in currency units, per fitted model and (ds, y) element of ``days``.

    Adds the day's features, the four ``COMPONENTS``, any regressor ``effects``, their sum ``yhat``,
    its standard ``deviation`` and its prediction interval. Values are not floored. The interval's
    variance is the noise variance plus the trend uncertainty, assuming changepoints continue at
    their historical frequency and magnitude. It is computed in closed form, so it is deterministic.
    """
    # Computed once per model rather than per day: most deltas are exactly 0 and can be skipped.
    prepared = models.selectExpr(
        "*",
        "filter(fit.changepoints, point -> point.delta != 0) AS bends",
        """2 * pow(aggregate(fit.changepoints, 0D, (sum, point) -> sum + abs(point.delta)), 2)
             / greatest(size(fit.changepoints), 1) / 3 AS drift_variance""",
    )
    weekly = " + ".join(
        f"fit.weekly[{i}] * {term}" for i, term in enumerate(WEEKLY_TERMS)
    )
    components = build_feature_frame(
        prepared, when(isnotnull("fit"), days), calendar
    ).selectExpr(
        "*",
        """y_scale * aggregate(bends, fit.m + fit.k * t,
               (sum, bend) -> sum + bend.delta * greatest(t - bend.t, 0)) AS trend""",
        f"y_scale * ({weekly}) AS weekly",
        """if(size(holiday_names) = 0, 0D, y_scale * aggregate(fit.holidays, 0D,
               (sum, known) -> sum + if(array_contains(holiday_names, known.holiday),
                                        known.effect, 0))) AS holidays""",
        "if(fin_mes = 1, y_scale * fit.edge_effect, 0D) AS month_edge",
        """abs(y_scale)
           * sqrt(pow(fit.sigma, 2) + drift_variance * pow(greatest(t - 1, 0), 3)) AS deviation""",
    )
    terms = list(COMPONENTS)
    if "regressors" in models.schema["fit"].dataType.names:
        components = with_regressor_effects(components, model.regressors)
        terms.append(
            "aggregate(map_values(effects), 0D, (sum, effect) -> sum + effect)"
        )
    yhat = " + ".join(terms)
    margin = f"{band_z_score(model.band_width)}D * deviation"
    bounds = f"{yhat} - {margin} AS yhat_lower", f"{yhat} + {margin} AS yhat_upper"
    return components.selectExpr("*", f"{yhat} AS yhat", *bounds)


def with_bands(predictions: DataFrame, widths: Sequence[float]) -> DataFrame:
    """Expand unfloored predictions into nested prediction intervals, one row per ``width``."""
    if not widths:
        raise ValueError("at least one band width is needed")
    z_scores = create_map(
        *(lit(x) for width in set(widths) for x in (width, band_z_score(width)))
    )
    margin = col("deviations") * col("deviation")
    bounds = {"yhat_lower": col("yhat") - margin, "yhat_upper": col("yhat") + margin}
    per_width = predictions.select("*", explode(z_scores).alias("width", "deviations"))
    return per_width.withColumns(bounds).drop("deviations")


def floor_forecast(forecast: DataFrame) -> DataFrame:
    """Floor the prediction and both bounds at 0, since funding cannot be negative."""
    return forecast.withColumns(
        {name: floor_at_zero(name) for name in FORECAST_COLUMNS}
    )


def filter_usable_models(saved_models: DataFrame) -> DataFrame:
    """Return the saved models that can be scored, in the schema that ``predict`` expects.

    Drops failed fits: those with a span of one day or less, the wrong number of weekly terms, or
    any null, NaN or infinite value. The input specifies holiday calendars either in ``countries``
    or in a single ``holiday_country``.
    """
    numeric_params = """concat(array(y_scale, k, m, sigma, edge_effect), weekly, changepoints.t,
                        changepoints.delta, holidays.effect)"""
    usable = saved_models.filter(
        f"""first_ds < last_ds AND size(weekly) = {len(WEEKLY_TERMS)}
            AND forall({numeric_params}, number -> abs(number) < double('infinity'))
            AND forall(holidays.holiday, name -> name IS NOT NULL)"""
    )
    coefficients = [
        "k",
        "m",
        "sigma",
        "edge_effect",
        "changepoints",
        "weekly",
        "holidays",
    ]
    if "regressors" in saved_models.columns:
        coefficients.append("regressors")
        usable = usable.filter(
            """forall(coalesce(regressors, array()), one -> one.name IS NOT NULL AND one.std > 0
                      AND abs(one.coefficient) + abs(one.mean) + one.std < double('infinity'))"""
        )
    if "countries" not in saved_models.columns:
        usable = usable.withColumn("countries", array("holiday_country"))
    return usable.withColumn("fit", struct(*coefficients)).drop(*coefficients)


def score_saved_models(
    saved_models: DataFrame, calendar: DataFrame, model: ModelSettings = ModelSettings()
) -> DataFrame:
    """Score each usable saved model over the forecast horizon. Values are not floored."""
    return predict(
        filter_usable_models(saved_models),
        future_days(model.horizon_days),
        calendar,
        model,
    )
