"""Input tables of a data directory and the intermediate DataFrames shared across queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cashtide.configuration import Configuration
from cashtide.operators import ledger, payouts, series, sheets
from cashtide.operators.routing import Router
from cashtide.settings import Period
from cashtide.sources.tables import read_table


class Inputs:
    """Lazily loaded inputs, so the data directory only needs the tables that a query reads."""

    def __init__(self, spark: SparkSession, data_dir: str, period: Period = Period()):
        self._spark = spark
        self._data_dir = data_dir
        self._period = period

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    @cached_property
    def registry(self) -> DataFrame:
        return self.table("segment_registry")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.table("holiday_calendar")

    @cached_property
    def router(self) -> Router:
        return Router(self.table("segment_rules"))

    @cached_property
    def config(self) -> Configuration:
        return Configuration(self.registry, self.router.rules, self.calendar)

    @cached_property
    def runs(self) -> DataFrame:
        return self.table("forecast_runs")

    @cached_property
    def points(self) -> DataFrame:
        return self.table("forecast_points")

    @cached_property
    def saved_models(self) -> DataFrame:
        return self.table("saved_models")

    @cached_property
    def cashouts(self) -> DataFrame:
        transactions = self.table("wallet_transactions")
        return ledger.cashouts(transactions, self._period.start, self._period.run_date)

    @cached_property
    def segment_series(self) -> DataFrame:
        return series.segment_series(self.cashouts, self.router)

    @cached_property
    def wallet_series(self) -> DataFrame:
        return series.wallet_series(self.cashouts, self.router)

    @cached_property
    def payout_lines(self) -> DataFrame:
        return self.table("payout_csv_lines")

    @cached_property
    def payouts(self) -> DataFrame:
        return payouts.parse_valid_payouts(self.payout_lines)

    @cached_property
    def exports(self) -> DataFrame:
        return self.table("sheet_exports")

    @cached_property
    def valid_exports(self) -> DataFrame:
        return sheets.valid_exports(sheets.validate_exports(self.exports))

    @cached_property
    def current_exports(self) -> DataFrame:
        return sheets.current_exports(self.exports)
