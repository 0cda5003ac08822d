"""The three small configuration tables that define the segments and how to model them."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from cashtide.operators.conditions import ConditionRouter, Conditions
from cashtide.operators.holiday_rules import build_rule_calendar
from cashtide.operators.public_holidays import FIRST_YEAR, public_holidays
from cashtide.operators.routing import Router
from cashtide.presets import build_default_registry, build_default_rules
from cashtide.sources.tables import create_literal_table, read_table
from cashtide.sources.workspace import stage


@dataclass(frozen=True)
class Configuration:
    registry: DataFrame
    rules: DataFrame | ConditionRouter
    calendar: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Configuration":
        """Read ``segment_registry``, ``segment_rules`` and ``holiday_calendar``."""
        table_names = ("segment_registry", "segment_rules", "holiday_calendar")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    @classmethod
    def built_in(cls, spark: SparkSession, year: int) -> "Configuration":
        """Return a config with the default segments and public holidays through ``year + 1``."""
        calendar = public_holidays(spark, min(FIRST_YEAR, year), year + 1)
        return cls(build_default_registry(spark), build_default_rules(spark), calendar)

    def with_conditions(self, conditions: Conditions) -> "Configuration":
        """Return a copy with the segments replaced by ``conditions``, reported in the given order.

        Segments already in the registry keep their display name, holidays and sheet columns.
        """
        spark = self.registry.sparkSession
        router = ConditionRouter(spark, conditions)
        segment_rows = [
            {"segment": name, "report_order": n}
            for n, name in enumerate(conditions, start=1)
        ]
        registry = (
            create_literal_table(
                spark, segment_rows, "segment string, report_order int"
            )
            .join(self.registry.drop("report_order"), "segment", "left")
            .withColumn("display_name", coalesce("display_name", "segment"))
        )
        return replace(self, registry=registry, rules=router)

    def with_holiday_rules(self, rules: DataFrame, year: int) -> "Configuration":
        """Return a copy with country calendars built from ``rules``, through ``year + 1``.

        Countries for which the rules produce no holidays keep their existing calendar.
        """
        rule_calendar = stage(
            build_rule_calendar(rules, min(FIRST_YEAR, year), year + 1), "calendar"
        )
        fallback_calendar = self.calendar.join(rule_calendar, "country", "left_anti")
        return replace(self, calendar=rule_calendar.unionByName(fallback_calendar))

    @cached_property
    def router(self) -> Router | ConditionRouter:
        return (
            self.rules
            if isinstance(self.rules, ConditionRouter)
            else Router(self.rules)
        )
