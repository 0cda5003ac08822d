"""Model inputs: calendar features per day, and scales and changepoints per series.

For fitting, each series is packed into one row with a date-sorted ``history`` array. The array's
size is bounded by the number of days, regardless of transaction volume. Folds and parameter grids
replicate that row, and each fitted model stays in the same row as the days it predicts, so nothing
needs to be joined back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    datediff,
    expr,
    first,
    inline,
    sort_array,
    struct,
)

from cashtide.functions.dates import month_edge
from cashtide.functions.money import TOTAL
from cashtide.operators.holidays import with_holiday_names
from cashtide.operators.regressors import with_regressor_values
from cashtide.settings import Regressors

WEEKLY_TERMS = ("sin1", "cos1", "sin2", "cos2", "sin3", "cos3")
CALENDAR_TERMS = (*WEEKLY_TERMS, "fin_mes")
MAX_CHANGEPOINTS = 25


def with_day_features(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the ``CALENDAR_TERMS`` and ``holiday_names`` to rows with ``ds`` and ``countries``."""
    weekly = {
        f"{trig_fn}{order}": expr(
            f"{trig_fn}(2 * pi() * {order} * pmod(unix_date(ds), 7) / 7)"
        )
        for order in (1, 2, 3)
        for trig_fn in ("sin", "cos")
    }
    return with_holiday_names(df, calendar).withColumns(
        {**weekly, "fin_mes": month_edge("ds")}
    )


def collect_history(*fields: str) -> Column:
    """Aggregate a series into ``history``, an array of (ds, y, *fields) sorted by date."""
    return sort_array(collect_list(struct("ds", "y", *fields))).alias("history")


def pack_histories(
    series: DataFrame,
    keys: Sequence[str],
    calendar: DataFrame,
    regressors: Regressors | None = None,
    more: Sequence[str] = (),
) -> DataFrame:
    """Pack each series into one (keys, countries, history) row.

    Each history element includes the day's features and the extra columns listed in ``more``.
    """
    df = with_day_features(series, calendar)
    fields = [*CALENDAR_TERMS, "holiday_names", *more]
    if regressors:
        df = with_regressor_values(df, regressors)
        fields = [*fields, "regressor_values"]
    return df.groupBy(*keys).agg(
        first("countries").alias("countries"), collect_history(*fields)
    )


def with_trend_basis(histories: DataFrame) -> DataFrame:
    """Add ``n_days``, ``first_ds``, ``last_ds``, ``y_scale`` and ``changepoint_days``.

    Changepoints are spaced evenly by row over the first 80% of the history. The last 20% has
    none, so that a few recent days cannot distort the forecast.
    """
    last_index = "(CAST(size(history) * 4 DIV 5 AS int) - 1)"
    count = f"least({MAX_CHANGEPOINTS}, {last_index})"
    return histories.selectExpr(
        "*",
        "CAST(size(history) AS bigint) AS n_days",
        "history[0].ds AS first_ds",
        "element_at(history, -1).ds AS last_ds",
        """coalesce(nullif(CAST(greatest(array_max(history.y), -array_min(history.y)) AS double),
                           0), 1) AS y_scale""",
        f"""if({count} < 1, array(), transform(
                sequence(1, {count}), j -> history[CAST(rint(j * {last_index} / {count}) AS int)].ds
            )) AS changepoint_days""",
    )


def scaled_time(day: Column) -> Column:
    """Scale a date to model time ``t``: 0 on the first observed day and 1 on the last."""
    return datediff(day, "first_ds") / datediff("last_ds", "first_ds")


def observed_days(history_expr: str = "history") -> Column:
    """Project each element of a history array to (ds, y)."""
    return expr(f"transform({history_expr}, day -> struct(day.ds AS ds, day.y AS y))")


def future_days(horizon_days: int) -> Column:
    """Return (ds, null) for the days after ``last_ds``. These are past dates for a stale series."""
    return expr(f"""transform(sequence(1, {horizon_days}), step ->
                struct(date_add(last_ds, step) AS ds, CAST(NULL AS {TOTAL}) AS y))""")


def observed_and_future_days(horizon_days: int) -> Column:
    return concat(observed_days(), future_days(horizon_days))


def build_feature_frame(
    trend_bases: DataFrame, days: Column, calendar: DataFrame
) -> DataFrame:
    """Explode ``days`` to one row per series and day, with ``t`` and the day's features."""
    exploded = trend_bases.select("*", inline(days)).withColumn(
        "t", scaled_time(col("ds"))
    )
    return with_day_features(exploded, calendar)


def explode_changepoints(trend_bases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series and changepoint, with a 1-based index ``j``."""
    exploded = trend_bases.selectExpr(
        "*", "posexplode(changepoint_days) AS (position, ds)"
    )
    return exploded.select(
        *keys,
        expr("position + 1 AS j"),
        "ds",
        scaled_time(col("ds")).alias("t"),
        "y_scale",
    )
