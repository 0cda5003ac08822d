"""Fit one additive demand model per row of packed histories.

The model follows Taylor and Letham, "Forecasting at Scale" (2018)::

    y / y_scale = m + k t + sum(delta * max(0, t - changepoint))     piecewise linear trend
                  + weekly terms + month-edge effect + one effect per holiday name
                  + sum(coefficient * (regressor - mean) / std) + noise
"""

import logging
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, struct, transform, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cashtide.operators.features import CALENDAR_TERMS, scaled_time, with_trend_basis
from cashtide.operators.regressors import training_values
from cashtide.operators.solver import find_posterior_mode
from cashtide.settings import MIN_FIT_DAYS, ModelSettings
from cashtide.sources.schemas import COEFFICIENTS, FIT_HEALTH, FITTED_REGRESSORS

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

# Standard deviations of the normal priors on the trend's offset and slope, and on all effects.
TREND_PRIOR_SD = 5.0
EFFECT_PRIOR_SD = 10.0


@dataclass(frozen=True)
class TrainingSet:
    """Daily training data for one series.

    ``holiday_rows[i]`` is the row index of the holiday ``holiday_names[i]``. ``bends`` holds the
    trend changepoints in scaled time.
    """

    ds: np.ndarray
    y: np.ndarray
    calendar_terms: np.ndarray
    regressors: np.ndarray
    holiday_rows: np.ndarray
    holiday_names: list[str]
    bends: np.ndarray
    y_scale: float
    prior_scale: float


def fit_models(
    histories: DataFrame, model: ModelSettings, min_days: int = MIN_FIT_DAYS
) -> DataFrame:
    """Fit one model per series, adding the trend basis, ``fit`` and ``health`` columns.

    ``fit`` is a struct of the ``COEFFICIENTS``, the model's ``regressors`` if any, and the
    ``objective``. It is null unless the ``FIT_HEALTH`` status is 'fitted'. Series with fewer than
    ``min_days`` days are 'too_short'. A fit that errors or does not converge is marked 'failed',
    with the reason in ``error``, and does not affect other series. A ``prior_scale`` column
    overrides the model setting.

    Each Arrow batch sends many series to Python, which keeps the overhead for small series low.
    Each fit is deterministic and depends only on its own row.
    """
    regressor_names = model.regressors.names if model.regressors else ()
    is_flag = {name: name in model.regressors.flags for name in regressor_names}
    fields = ", ".join(
        [COEFFICIENTS, *[FITTED_REGRESSORS] * bool(regressor_names), "objective double"]
    )
    result_schema = StructType.fromDDL(
        f"fit struct<{fields}>, health struct<{FIT_HEALTH}>"
    )
    arrow_type = to_arrow_type(result_schema)
    max_iterations = model.max_iterations

    @arrow_udf(result_schema)
    def fit_batch(batch: pa.Array) -> pa.Array:
        results = [
            _try_fit_series(series, is_flag, max_iterations)
            for series in _iter_training_sets(batch)
        ]
        return pa.array(results, arrow_type)

    history = when(col("n_days") >= min_days, col("history")).otherwise(array())
    prior_scale = (
        col("prior_scale") if "prior_scale" in histories.columns else model.prior_scale
    )
    inputs = struct(
        history.alias("history"),
        training_values(history, regressor_names).alias("regressors"),
        transform("changepoint_days", scaled_time).alias("bends"),
        "y_scale",
        lit(prior_scale).cast("double").alias("prior_scale"),
    )
    fitted = with_trend_basis(histories).withColumn("outcome", fit_batch(inputs))
    return fitted.selectExpr("* EXCEPT (outcome)", "outcome.*")


def fit_series(
    days: TrainingSet, is_flag: Mapping[str, bool], max_iterations: int
) -> dict:
    """Fit one series and return its ``fit`` and ``health``.

    The keys of ``is_flag`` must be the regressor names, in column order.
    """
    t = (days.ds - days.ds[0]) / (days.ds[-1] - days.ds[0])
    y = days.y / days.y_scale
    if not np.isfinite(y).all():
        raise ValueError("an amount is missing or not finite")
    regressors, means, stds = _standardise_regressors(
        days.regressors, list(is_flag.values())
    )
    holidays = sorted(set(days.holiday_names))
    regressor_start = 2 + len(CALENDAR_TERMS)
    holiday_start = regressor_start + len(is_flag)
    changepoint_start = holiday_start + len(holidays)
    holiday_columns = {name: holiday_start + i for i, name in enumerate(holidays)}

    design = np.zeros((len(t), changepoint_start + len(days.bends)))
    design[:, 0] = 1
    design[:, 1] = t
    design[:, 2:regressor_start] = days.calendar_terms
    design[:, regressor_start:holiday_start] = regressors
    design[
        days.holiday_rows, [holiday_columns[name] for name in days.holiday_names]
    ] = 1
    design[:, changepoint_start:] = np.maximum(t[:, None] - days.bends, 0)
    precision = np.zeros(design.shape[1])
    precision[:2] = TREND_PRIOR_SD**-2
    precision[2:changepoint_start] = EFFECT_PRIOR_SD**-2

    mode = find_posterior_mode(design, y, precision, days.prior_scale, max_iterations)
    coefficients = mode.coefficients.tolist()
    abs_residuals = np.abs(mode.residuals)
    m, k, *weekly, edge_effect = coefficients[:regressor_start]
    fit = {
        "k": k,
        "m": m,
        "sigma": mode.sigma,
        "edge_effect": edge_effect,
        "changepoints": list(
            zip(days.bends.tolist(), coefficients[changepoint_start:])
        ),
        "weekly": weekly,
        "holidays": list(zip(holidays, coefficients[holiday_start:changepoint_start])),
        "regressors": list(
            zip(is_flag, coefficients[regressor_start:holiday_start], means, stds)
        ),
        "objective": mode.objective,
    }
    worst_index = abs_residuals.argmax()
    health = {
        "status": "fitted",
        "iterations": mode.iterations,
        "rmse": days.y_scale
        * (abs_residuals @ abs_residuals / len(abs_residuals)) ** 0.5,
        "max_residual": days.y_scale * abs_residuals[worst_index],
        "worst_ds": int(days.ds[worst_index]),
    }
    return {"fit": fit, "health": health}


def _standardise_regressors(
    values: np.ndarray, is_flag: list[bool]
) -> tuple[np.ndarray, list, list]:
    """Return the standardised regressors, with the means and standard deviations used.

    Flags are not scaled. A regressor that is constant in the training data is set to 0, so it has
    no effect.
    """
    standardised = np.zeros(values.shape)
    means = []
    stds = []
    for i, (column, skip_scaling) in enumerate(zip(values.T, is_flag)):
        has_variance = column.min() < column.max()
        means.append(0.0 if skip_scaling else column.mean())
        stds.append(column.std(ddof=1) if has_variance and not skip_scaling else 1.0)
        if has_variance:
            standardised[:, i] = (column - means[i]) / stds[i]
    return standardised, means, stds


def _try_fit_series(
    days: TrainingSet, is_flag: Mapping[str, bool], max_iterations: int
) -> dict:
    if not len(days.ds):
        return {"health": {"status": "too_short"}}
    try:
        with np.errstate(over="raise", divide="raise", invalid="ignore"):
            return fit_series(days, is_flag, max_iterations)
    except (ArithmeticError, ValueError) as error:
        logger.warning("a series could not be fitted: %s", error)
        return {"health": {"status": "failed", "error": str(error)}}


def _iter_training_sets(batch: pa.Array) -> Iterator[TrainingSet]:
    histories, regressors, changepoints, y_scales, prior_scales = batch.flatten()
    days = histories.flatten()
    ds = days.field("ds").cast(pa.int32()).to_numpy()
    y = days.field("y").cast(pa.float64()).to_numpy(zero_copy_only=False)
    calendar_terms = np.column_stack(
        [days.field(name).to_numpy() for name in CALENDAR_TERMS]
    )
    values = regressors.flatten().to_numpy()
    values = values.reshape(len(days), len(values) // max(len(days), 1))
    holiday_rows = pc.list_parent_indices(days.field("holiday_names")).to_numpy()
    holiday_names = days.field("holiday_names").flatten().to_numpy(zero_copy_only=False)

    offsets = np.append(0, np.cumsum(histories.value_lengths().to_numpy()))
    holiday_offsets = np.searchsorted(holiday_rows, offsets)
    for i, (y_scale, prior_scale) in enumerate(
        zip(y_scales.to_pylist(), prior_scales.to_pylist())
    ):
        row_slice = slice(offsets[i], offsets[i + 1])
        holiday_slice = slice(holiday_offsets[i], holiday_offsets[i + 1])
        yield TrainingSet(
            ds=ds[row_slice],
            y=y[row_slice],
            calendar_terms=calendar_terms[row_slice],
            regressors=values[row_slice],
            holiday_rows=holiday_rows[holiday_slice] - row_slice.start,
            holiday_names=holiday_names[holiday_slice].tolist(),
            bends=changepoints[i].values.to_numpy(),
            y_scale=y_scale,
            prior_scale=prior_scale,
        )
