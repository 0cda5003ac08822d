"""Read input tables and validate them against their declared schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from cashtide.sources import schemas

CATALOG_PREFIX = "table:"

_TIMEZONE_SUFFIX_PATTERN = "[0-9]:[0-9.]+ ?[A-Za-z+-]"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema. Raise if a column is missing."""
    path = table_path(data_dir, name)
    return conform_to_schema(read_source(spark, path), schemas.TABLES[name], path)


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read ``table:NAME`` from the catalog, and anything else as a Parquet path.

    Parquet timestamps without a time zone are read as UTC at scan time to preserve filter pushdown.
    """
    if source.startswith(CATALOG_PREFIX):
        return spark.read.table(source.removeprefix(CATALOG_PREFIX))
    df = spark.read.parquet(source)
    utc_fields = [
        (
            StructField(field.name, TimestampType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in df.schema
    ]
    is_unchanged = utc_fields == df.schema.fields
    return (
        df
        if is_unchanged
        else spark.read.schema(StructType(utc_fields)).parquet(source)
    )


def conform_to_schema(
    df: DataFrame,
    schema: str,
    source: str,
    required: Sequence[str] | None = None,
    keep_others: bool = False,
) -> DataFrame:
    """Cast the required columns (by default, all schema columns) to their declared types.

    Reading with an explicit schema fills missing columns with nulls, which would look like "no
    payouts". This raises an error listing them instead. Boolean flags become '1' or '0', and
    timestamps without a time zone are treated as UTC regardless of the session time zone.
    """
    target_schema = StructType.fromDDL(schema)
    required = required or target_schema.fieldNames()
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    missing = [name for name in required if name not in source_types]
    if missing:
        raise ValueError(f"{source} lacks the needed columns: {', '.join(missing)}")
    casts = {
        name: _build_cast_sql(target_schema[name], source_types[name])
        for name in required
    }
    if keep_others:
        return df.withColumns({name: expr(sql) for name, sql in casts.items()})
    return df.selectExpr(*(f"{sql} AS {name}" for name, sql in casts.items()))


def create_literal_table(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame with size statistics from in-code configuration. Missing keys are null."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def _build_cast_sql(target_field: StructField, source_type: str) -> str:
    """Build the SQL expression that casts a column from ``source_type`` to its declared type."""
    name = target_field.name
    target_type = target_field.dataType.simpleString()
    if (source_type, target_type) == ("boolean", "string"):
        return f"if({name}, '1', if({name} IS NULL, NULL, '0'))"
    if (source_type, target_type) == ("string", "timestamp"):
        tz_sql = f"CASE WHEN {name} RLIKE '{_TIMEZONE_SUFFIX_PATTERN}' THEN '' WHEN {name} LIKE '%:%' THEN 'Z'"
        return f"CAST({name} || {tz_sql} ELSE ' 00:00:00Z' END AS timestamp_ltz)"
    if target_type == "timestamp" and source_type in ("timestamp_ntz", "date"):
        since_epoch = f"CAST({name} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01'"
        return f"timestamp_seconds(CAST({since_epoch} AS decimal(18,6)))"
    return name if source_type == target_type else f"CAST({name} AS {target_type})"
