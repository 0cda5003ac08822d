"""Read funding sheet exports from a table or a folder of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    when,
)

from cashtide.sources import schemas
from cashtide.sources.tables import conform_to_schema, read_source

FILES_PREFIX = "files:"
SHEET_FILES = "*.csv"

_FILE_NAME = r"/(\d{1,18})-(\d{1,18})\.csv\z"


def read_sheet_exports(spark: SparkSession, source: str) -> DataFrame:
    """Read ``sheet_exports`` rows from a Parquet path, ``table:NAME`` or ``files:FOLDER``."""
    if source.startswith(FILES_PREFIX):
        return read_sheet_files(spark, source.removeprefix(FILES_PREFIX)).drop(
            "file_id"
        )
    return conform_to_schema(read_source(spark, source), schemas.SHEET_EXPORTS, source)


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per ``<sheet_id>-<export_id>.csv`` file, using its mtime as ``fetched_at``."""
    reader = spark.read.options(pathGlobFilter=SHEET_FILES, recursiveFileLookup=True)
    files = reader.load(folder, "binaryFile")
    path = col("path")
    error_message = concat(path, lit(" is not named <sheet_id>-<export_id>.csv"))
    validated_path = when(path.rlike(_FILE_NAME), path).otherwise(
        raise_error(error_message)
    )
    return files.select(
        regexp_extract(validated_path, _FILE_NAME, 2).cast("bigint").alias("export_id"),
        regexp_extract(validated_path, _FILE_NAME, 1).cast("bigint").alias("sheet_id"),
        col("modificationTime").alias("fetched_at"),
        lit(200).alias("http_status"),
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
        col("_metadata.file_path").alias("file_id"),
    )
