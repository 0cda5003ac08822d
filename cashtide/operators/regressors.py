"""User-supplied daily regressors, plus built-in payday and ledger inflow regressors."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    date_add,
    dayofmonth,
    explode,
    flatten,
    format_string,
    get,
    lit,
    map_from_entries,
    raise_error,
    sequence,
    struct,
    transform,
    when,
)

from cashtide.functions.dates import utc_day, utc_midnight
from cashtide.functions.money import total
from cashtide.settings import HORIZON_DAYS, Period, Regressors
from cashtide.sources.workspace import stage

# Days of the month when mid-month salaries typically arrive, and the deposits' transaction type.
PAYDAYS = (14, 15, 16)
DEPOSIT = "PAYMENT_RECEIVED"


def with_regressor_values(df: DataFrame, regressors: Regressors | None) -> DataFrame:
    """Add ``regressor_values`` for each row's ``ds``: one double per regressor name, in order.

    A value is null unless the regressor table has exactly one distinct value for that day and it is
    finite. The table's ``ds`` may be a date, a string or a timestamp, which maps to its UTC date.
    """
    if regressors is None:
        return df.withColumn("regressor_values", array().cast("array<double>"))

    def get_unique_finite_value(name: str) -> Column:
        value = col(f"`{name.replace('`', '``')}`").cast("double")
        is_valid = (F.min(value) == F.max(value)) & (F.abs(F.max(value)) < float("inf"))
        return when(is_valid, F.max(value))

    join_keys = [*regressors.keys, "ds"]
    values = array(*map(get_unique_finite_value, regressors.names)).alias(
        "regressor_values"
    )
    is_timestamp = ("ds", "timestamp") in regressors.table.dtypes
    day = (utc_day("ds") if is_timestamp else col("ds").cast("date")).alias("ds")
    return df.join(
        regressors.table.groupBy(*regressors.keys, day).agg(values), join_keys, "left"
    )


def training_values(history: Column, names: Sequence[str]) -> Column:
    """Flatten a packed history's regressor values in day order. The job fails if any is missing."""

    def get_daily_values(day: Column) -> Column:
        values = day.regressor_values
        return array(
            *(
                _require_regressor_value(values[i], lit(name), day.ds)
                for i, name in enumerate(names)
            )
        )

    return (
        flatten(transform(history, get_daily_values))
        if names
        else array().cast("array<double>")
    )


def with_regressor_effects(df: DataFrame, regressors: Regressors | None) -> DataFrame:
    """Add ``effects``, mapping each regressor in the row's ``fit`` to its monetary contribution.

    The job fails if a fitted regressor has no value for the row's date or is not in ``regressors``.
    """
    names = lit(list(regressors.names if regressors else ())).cast("array<string>")

    def compute_effect(regressor: Column) -> Column:
        index = array_position(names, regressor["name"]).cast("int") - 1
        value = _require_regressor_value(
            get("regressor_values", index), regressor["name"], col("ds")
        )
        amount = (
            col("y_scale")
            * regressor.coefficient
            * (value - regressor.mean)
            / regressor.std
        )
        return struct(regressor["name"], amount + 0.0)

    fitted_regressors = coalesce("fit.regressors", array())
    effects = map_from_entries(transform(fitted_regressors, compute_effect))
    return with_regressor_values(df, regressors).withColumn("effects", effects)


def build_payday_and_inflow_regressors(
    ledger: DataFrame, period: Period, horizon_days: int = HORIZON_DAYS
) -> Regressors:
    """Build the payday and inflow regressors for every day of the period and the forecast horizon.

    ``payday`` flags the middle of the month. ``inflow`` is the total deposited across all wallets,
    lagged by ``horizon_days``, the shortest lag that is available for every forecast day.
    """
    first_day = period.start
    lag = timedelta(horizon_days)
    transaction_time = col("dat_transaction")
    last_day = period.run_date + lag - timedelta(1)
    deposits = ledger.filter(
        (col("des_transaction_type") == DEPOSIT)
        & (transaction_time >= utc_midnight(first_day - lag))
        & (transaction_time < utc_midnight(period.run_date))
    ).select(
        date_add(utc_day(transaction_time), horizon_days).alias("ds"), "amt_transaction"
    )
    dates = explode(sequence(lit(first_day), lit(last_day))).alias("ds")
    date_spine = ledger.sparkSession.range(1).select(dates)
    table = (
        deposits.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("ds")
        .agg(total("amt_transaction").alias("inflow"))
        .withColumn("payday", dayofmonth("ds").isin(*PAYDAYS).cast("int"))
    )
    return Regressors(
        stage(table, "regressors"), ("payday", "inflow"), flags=("payday",)
    )


def _require_regressor_value(value: Column, name: Column, day: Column) -> Column:
    error_template = "the regressor %s needs one finite value for %s"
    return coalesce(
        value, raise_error(format_string(error_template, name, day.cast("string")))
    )
