"""Historical demand queries: seasonality, peak outflows and wallet activity."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.operators import demand
from cashtide.operators.holidays import holidays_by_segment
from cashtide.operators.outliers import find_outlier_days
from cashtide.operators.series import SEGMENT_KEYS, WALLET_KEYS
from cashtide.plans.inputs import Inputs
from cashtide.presets import SEGMENT_NAMES
from cashtide.settings import Period
from cashtide.sources.exports import export_file
from cashtide.sources.workspace import new_scratch_path


def segment_currency_mix(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Break down each segment's monthly funding needs by destination currency."""
    data = Inputs(spark, data_dir, period)
    return demand.compute_currency_mix(data.cashouts, data.router)


def calendar_demand_profile(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Profile outflow by weekday, month edge and holiday to check the model's assumptions."""
    data = Inputs(spark, data_dir, period)
    holidays = holidays_by_segment(data.registry, data.calendar)
    return demand.compute_calendar_profile(data.segment_series, holidays)


def peak_cash_need(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Find each segment's peak outflow over windows of 1, 3, 7 and 14 days, for stress testing."""
    return demand.find_peak_outflow_windows(
        Inputs(spark, data_dir, period).segment_series, SEGMENT_KEYS
    )


def segment_outflow_wide(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(),
    output: str | None = None,
) -> DataFrame:
    """Export actual outflows in the treasury's CSV layout: a row per day, a column per segment."""
    pivoted = demand.pivot_outflow_by_segment(
        Inputs(spark, data_dir, period).segment_series, SEGMENT_NAMES
    )
    output_dir = output or new_scratch_path(spark, "outflow")
    sorted_by_day = pivoted.repartition(1).sortWithinPartitions("ds")
    return export_file(sorted_by_day, f"{output_dir}/segment_outflow.csv", "csv")


def wallet_concentration(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Return the top ten wallets by outflow per segment and month; any one can skew a forecast."""
    data = Inputs(spark, data_dir, period)
    return demand.get_top_wallets(data.cashouts, data.router)


def outlier_day_screen(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Find each regularly paying wallet's outlier days by iterative removal until none remain."""
    return find_outlier_days(Inputs(spark, data_dir, period).wallet_series, WALLET_KEYS)


def payout_size_quantiles(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Estimate payout amount quantiles per segment and month, to size minimum balances."""
    data = Inputs(spark, data_dir, period)
    return demand.estimate_payout_quantiles(data.cashouts, data.router)


def active_wallet_counts(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Estimate the number of distinct paying wallets in each segment per day, week and month."""
    data = Inputs(spark, data_dir, period)
    return demand.estimate_active_wallets(data.cashouts, data.router)
