"""Helpers for building column expressions."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def sql_literal(value: str | int) -> str:
    """Render a data value as a SQL literal.

    Strings with special characters are hex-encoded so that the session's escaping rules and
    variable substitution cannot alter them.
    """
    if isinstance(value, int):
        return f"{value}L"
    if re.fullmatch(r"[A-Za-z0-9_ ]*", value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown through a projection duplicates the expressions a filter references. Spark
    does not push down filters on generator output, so a single-row generator adds the columns.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))
