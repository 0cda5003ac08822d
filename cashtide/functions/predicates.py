"""Two-valued logic for conditions: a predicate on a null is false, so its negation is true.

In SQL, ``NOT country = 'PERU'`` is null when the country is null, so a filter drops the row, even
though "everything but Peru" is meant to keep it. These functions traverse the AND, OR and NOT nodes
of Spark's parsed expression tree and treat any other node as a leaf predicate. ``!=``, ``NOT IN``
and ``NOT LIKE`` count as negations.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

_CONNECTIVES = {"and": "and", "or": "or", "not": "not", "!": "not"}
# Spark parses NOT LIKE ALL and NOT LIKE ANY as standalone predicates with no parent NOT node.
_NEGATED_TESTS = ("NotLikeAll", "NotLikeAny")


def to_two_valued_predicate(spark: SparkSession, condition: Column) -> Column:
    """Rewrite the condition so that negations are true on nulls. A null result still means false."""
    match _parse_condition(spark, condition):
        case "and", left, right:
            return to_two_valued_predicate(spark, left) & to_two_valued_predicate(
                spark, right
            )
        case "or", left, right:
            return to_two_valued_predicate(spark, left) | to_two_valued_predicate(
                spark, right
            )
        case "not", operand:
            return ~coalesce(to_two_valued_predicate(spark, operand), lit(False))
        case "negated test", _:
            return coalesce(condition, lit(True))
    return condition


def extract_pushdown_predicate(
    spark: SparkSession, condition: Column, derived_columns: Collection[str]
) -> Column:
    """Relax the condition for pushdown by dropping negations and predicates on ``derived_columns``.

    Data sources do not support these, and an OR is pushed down only if every operand is supported.
    """
    match _parse_condition(spark, condition):
        case "and", left, right:
            return extract_pushdown_predicate(
                spark, left, derived_columns
            ) & extract_pushdown_predicate(spark, right, derived_columns)
        case "or", left, right:
            return extract_pushdown_predicate(
                spark, left, derived_columns
            ) | extract_pushdown_predicate(spark, right, derived_columns)
        case "test", text if set(derived_columns).isdisjoint(
            re.findall(r"\w+", text.lower())
        ):
            return condition
    return lit(True)


def _parse_condition(spark: SparkSession, condition: Column) -> tuple:
    """Return the root logical operator and its operands, or a leaf predicate's kind and text."""
    tree = spark._jsparkSession.expression(condition._jc)
    name = (
        tree.nameParts().last()
        if tree.nodeName() == "UnresolvedFunction"
        else tree.nodeName()
    )
    if name.lower() not in _CONNECTIVES:
        return "negated test" if name in _NEGATED_TESTS else "test", tree.toString()
    to_column = getattr(
        spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils"
    ).column
    operands = (
        Column(to_column(tree.children().apply(n)))
        for n in range(tree.children().size())
    )
    return _CONNECTIVES[name.lower()], *operands
