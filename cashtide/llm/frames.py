"""Column expressions and naming helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a null-safe join key that distinguishes different texts with the same id.

    Including the id spreads duplicate texts across partitions to avoid skew.
    """
    digest = xxhash64(text_or_empty(text_column))
    return struct(col(id_column).alias("id"), digest.alias("digest"))
