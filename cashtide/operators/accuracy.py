"""Forecast error columns and aggregate accuracy metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, when

from cashtide.functions.money import mean, ratio, round_amount


def with_forecast_errors(df: DataFrame) -> DataFrame:
    """Add ``error_abs`` and ``error_pct`` columns computed from ``y`` and ``yhat``.

    ``error_pct`` has the same sign as ``y``. When ``y`` is 0, it is infinite for a non-zero error
    and null for an exact prediction.
    """
    error_abs = F.abs(col("y") - col("yhat"))
    error_pct = when(col("y") != 0, ratio(100 * error_abs, "y")).when(
        error_abs != 0, float("inf")
    )
    return df.withColumns({"error_abs": error_abs, "error_pct": error_pct})


def days_evaluated() -> Column:
    return count("*").alias("days_evaluated")


def mae() -> Column:
    return mean("error_abs")


def rmse() -> Column:
    return sqrt(avg(F.pow("error_abs", 2)))


def error_metric_aggregates() -> list[Column]:
    """Return aggregate expressions for MAE, MAPE, RMSE and the day count, pooled over all days.

    MAE and RMSE are rounded to whole units, and MAPE to one decimal place.
    """
    return [
        round_amount(mae()).alias("mae"),
        round_amount(avg("error_pct"), 1).alias("mape"),
        round_amount(rmse()).alias("rmse"),
        days_evaluated(),
    ]
