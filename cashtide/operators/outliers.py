"""Detection of outlier days that would distort a forecast."""

import sys
from collections.abc import Sequence
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
)

from cashtide.functions.money import TOTAL
from cashtide.operators.series import filter_by_min_history
from cashtide.settings import MIN_HISTORY_DAYS

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_Z_SCORE = 3

# Z-scores this close to the threshold cannot be classified reliably in double precision.
_TIE_TOLERANCE = 1e-7
_OUTLIER_DTYPE = np.dtype(
    [("series", "i8"), ("position", "i4"), ("round_no", "i4"), ("z", "f8")]
)


def find_outlier_days(
    series: DataFrame, keys: Sequence[str], min_days: int = MIN_HISTORY_DAYS
) -> DataFrame:
    """Find outlier days by iterative three-sigma clipping in each series with enough history.

    ``round_no`` is the iteration that removed the day and ``z`` is its z-score in that iteration.
    Each series is clipped to convergence within one task, so iterations add no jobs or shuffles.
    """
    cents = (col("y") * 100).cast("decimal(30,0)").alias("cents")
    sorted_series = (
        filter_by_min_history(series, keys, min_days)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(cents, "ds"))).alias("days"))
    )
    sigma_clip_udf = arrow_udf(
        peel_batch, "array<struct<position: int, round_no: int, z: double>>"
    )
    outliers = sorted_series.select(*keys, "days", inline(sigma_clip_udf("days.cents")))
    y_expr = f"CAST(days[position].cents * 0.01 AS {TOTAL}) AS y"
    return outliers.selectExpr(
        *keys, "days[position].ds AS ds", y_expr, "round_no", "z"
    )


def peel_batch(series: pa.Array) -> pa.Array:
    """Sigma-clip a batch of ascending integer lists; the vectorized equivalent of ``peel``.

    Values are centered on their series' median before being cast to double, so large magnitudes
    lose no precision. The rare series with a z-score within rounding error of the threshold falls
    back to ``peel``.
    """
    lengths = series.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    series_ids = np.repeat(np.arange(len(series)), lengths)
    exact_values = series.flatten()
    centered = pc.subtract(
        exact_values, exact_values.take((starts + lengths // 2)[series_ids])
    )
    centered = centered.cast(pa.float64(), safe=False).to_numpy()

    outliers_by_round = [np.empty(0, _OUTLIER_DTYPE)]
    needs_fallback = np.zeros(len(series), bool)
    active_indices = np.arange(len(centered))
    while len(active_indices):
        active_series_ids = series_ids[active_indices]
        n = np.bincount(active_series_ids)[active_series_ids]
        deviation = (
            centered[active_indices]
            - np.bincount(active_series_ids, centered[active_indices])[
                active_series_ids
            ]
            / n
        )
        stddev = np.sqrt(
            np.bincount(active_series_ids, deviation**2)[active_series_ids]
            / np.maximum(n - 1, 1)
        )
        z = deviation / np.where(stddev > 0, stddev, 1)
        needs_fallback[
            active_series_ids[np.abs(np.abs(z) - MAX_Z_SCORE) < _TIE_TOLERANCE]
        ] = True
        is_outlier = np.abs(z) > MAX_Z_SCORE
        outlier_arrays = (
            active_series_ids[is_outlier],
            (active_indices - starts[active_series_ids])[is_outlier],
            np.full(is_outlier.sum(), len(outliers_by_round)),
            z[is_outlier],
        )
        outliers_by_round.append(np.rec.fromarrays(outlier_arrays, _OUTLIER_DTYPE))
        active_indices = active_indices[
            ~is_outlier & np.isin(active_series_ids, active_series_ids[is_outlier])
        ]

    outliers = np.concatenate(outliers_by_round)
    fallback_outliers = []
    for series_id in np.flatnonzero(needs_fallback):
        fallback_outliers += [
            (series_id, *outlier)
            for outlier in peel([int(value) for value in series[series_id].as_py()])
        ]
    outliers = np.sort(
        np.append(
            outliers[~needs_fallback[outliers["series"]]],
            np.array(fallback_outliers, _OUTLIER_DTYPE),
        )
    )
    fields = _OUTLIER_DTYPE.names[1:]
    outlier_structs = pa.StructArray.from_arrays(
        [outliers[name].copy() for name in fields], fields
    )
    offsets = np.searchsorted(outliers["series"], np.arange(len(series) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), outlier_structs)


def peel(values: Sequence[int]) -> list[tuple[int, int, float]]:
    """Sigma-clip ascending integers and return ``(position, round_no, z)`` for each outlier.

    The input is sorted, so outliers are always at either end. The comparison uses exact integer
    arithmetic, so a value exactly three standard deviations from the mean is retained.
    """
    low, high = 0, len(values)
    total, sum_of_squares = sum(values), sum(value * value for value in values)
    outliers = []
    for round_no in range(1, len(values)):
        n = high - low
        scaled_variance = n * (n * sum_of_squares - total * total)
        threshold = MAX_Z_SCORE**2 * scaled_variance
        outlier_indices = []
        while (n * values[low] - total) ** 2 * (n - 1) > threshold:
            outlier_indices.append(low)
            low += 1
        while (n * values[high - 1] - total) ** 2 * (n - 1) > threshold:
            high -= 1
            outlier_indices.append(high)
        if not outlier_indices:
            break
        scale = sqrt(scaled_variance / (n - 1))
        outliers += [
            (i, round_no, (n * values[i] - total) / scale) for i in outlier_indices
        ]
        total -= sum(values[i] for i in outlier_indices)
        sum_of_squares -= sum(values[i] ** 2 for i in outlier_indices)
    return outliers
