"""Segments defined by arbitrary predicates (ranges, patterns, negations) instead of rules.

As with rules, each condition is evaluated independently, so a cash-out can match zero or more
segments.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import BooleanType

from cashtide.functions.columns import with_columns_no_pushdown
from cashtide.functions.predicates import (
    extract_pushdown_predicate,
    to_two_valued_predicate,
)
from cashtide.operators.ledger import cashouts
from cashtide.operators.routing import Measure
from cashtide.settings import Period
from cashtide.sources import schemas
from cashtide.sources.ledger import FORECAST_COLUMNS
from cashtide.sources.tables import create_literal_table

# Maps each segment to a predicate on the cash-out columns, given as a Column or SQL string.
Conditions = Mapping[str, Column | str]

_DERIVED_COLUMNS = ("ds", "amount_trx")


class ConditionRouter:
    """Assigns cash-outs to segments at scan time. Can replace a ``Router`` when building series.

    A predicate on a null evaluates to false, so its negation is true. Conditions are validated on
    construction, before any data is read. A ``ValueError`` naming the segment is raised if one is
    malformed, references an unknown column, or is not a deterministic row-level boolean expression.
    """

    def __init__(self, spark: SparkSession, conditions: Conditions):
        ledger_df = create_literal_table(spark, [], schemas.LEDGER)
        empty_df = cashouts(ledger_df, Period.start)
        predicates = {
            name: _validate_condition(name, conditions[name], empty_df)
            for name in sorted(conditions)
        }
        self._tests = {
            name: to_two_valued_predicate(spark, predicate)
            for name, predicate in predicates.items()
        }
        pushdown_predicates = [
            extract_pushdown_predicate(spark, predicate, _DERIVED_COLUMNS)
            for predicate in predicates.values()
        ]
        self._may_match = _balanced_or(pushdown_predicates)
        optional_columns = [
            name for name in ledger_df.columns if name not in FORECAST_COLUMNS
        ]
        referenced_columns = (
            name
            for name in optional_columns
            if not _can_resolve(predicates.values(), empty_df, without=name)
        )
        self.ledger_columns = (*FORECAST_COLUMNS, *referenced_columns)

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], **measures: Measure
    ) -> DataFrame:
        """Route the rows and aggregate the measures by ``keys``, which include ``segment``."""
        agg_columns = (agg_expr.alias(name) for name, (agg_expr, _) in measures.items())
        return self.route(df).groupBy(*keys).agg(*agg_columns)

    def route(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and matching ``segment``.

        A prefilter is pushed down to the scan to skip rows that cannot match any segment.
        """
        candidates_df = df.filter(self._may_match).withColumn(
            "segment", explode(self._hits())
        )
        return candidates_df.filter(isnotnull("segment"))

    def with_segments(self, df: DataFrame) -> DataFrame:
        """Add a ``segments`` array with each row's matching segments in ascending order."""
        return with_columns_no_pushdown(df, segments=array_compact(self._hits()))

    def _hits(self) -> Column:
        matches = (when(predicate, name) for name, predicate in self._tests.items())
        return array(*matches).cast("array<string>")


def _validate_condition(
    segment: str, condition: Column | str, empty_df: DataFrame
) -> Column:
    def make_error(reason: str) -> ValueError:
        return ValueError(f"the condition of the segment {segment!r} {reason}")

    if not isinstance(condition, Column | str):
        raise make_error("is neither a Column nor SQL text")
    try:
        predicate = expr(condition) if isinstance(condition, str) else condition
        if [field.dataType for field in empty_df.select(predicate).schema] != [
            BooleanType()
        ]:
            raise make_error("is no yes-or-no test")
        # where() rejects aggregates and windows, and agg() rejects non-deterministic expressions.
        empty_df.filter(predicate).agg(count_if(predicate))
    except AnalysisException as error:
        raise make_error(
            f"cannot be used: {error.getMessage().strip().splitlines()[0]}"
        ) from None
    return predicate


def _can_resolve(
    predicates: Iterable[Column], empty_df: DataFrame, without: str
) -> bool:
    try:
        empty_df.drop(without).select(*predicates)
    except AnalysisException:
        return False
    return True


def _balanced_or(predicates: list[Column]) -> Column:
    """Combine predicates into a balanced OR tree. A chain of thousands overflows Spark's stack."""
    if len(predicates) < 2:
        return predicates[0] if predicates else lit(False)
    return _balanced_or(predicates[::2]) | _balanced_or(predicates[1::2])
