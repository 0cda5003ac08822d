"""Parquet streaming sources: files arriving in a landing zone, or a replay of a stored table."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    raise_error,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructField, StructType

from cashtide.sources import schemas
from cashtide.sources.files import Location
from cashtide.sources.stored import StoredTable
from cashtide.sources.tables import conform_to_schema, read_source, table_path

REPLAY_BATCHES = 3

# Split each batch into one file per core, unless the files would be much smaller than this.
_MIN_FILE_BYTES = 512 << 10

# Per-type sentinels that never occur in real data. The reader fills missing columns with them.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<column absent from the file>'",
    "int": "-2147483647",
    "bigint": "-9223372036854775783L",
    "decimal(18,2)": "-9876543210987654.32BD",
    "double": "-9.876543210987654E300D",
    "date": "DATE '0001-02-03'",
    "timestamp": "TIMESTAMP_LTZ '0001-02-03 04:05:06.070809Z'",
}


@dataclass(frozen=True)
class Landing:
    """A folder that receives Parquet files for a table.

    All files must store a column with the same type: its type in the existing files, falling back
    to the declared type. Columns are cast as in any batch job.

    Future files cannot be validated up front, so each is validated on read: a missing required
    column fails the job with an error naming the file and the column. The check relies on sentinel
    values, so columns stored in a type without a sentinel, such as boolean, are not validated.
    """

    spark: SparkSession
    folder: str
    table: str
    files_per_batch: int | None = None

    def stream(self, required_columns: Sequence[str] = ()) -> DataFrame:
        """Stream the required columns (all by default) from files as they arrive."""
        reader = self.spark.readStream.schema(self._schema(required_columns))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return self._conformed(_fail_on_missing_columns(reader.parquet(self.folder)))

    def landed(self, required_columns: Sequence[str] = ()) -> DataFrame:
        """Batch-read the same columns from all current files, without the missing-column check."""
        return self._conformed(
            self.spark.read.schema(self._schema(required_columns)).parquet(self.folder)
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(
            df, schemas.TABLES[self.table], self.folder, df.columns
        )

    def _schema(self, required_columns: Sequence[str]) -> StructType:
        declared_schema = StructType.fromDDL(schemas.TABLES[self.table])
        fields = []
        types = {
            field.name.lower(): field.dataType
            for field in [*declared_schema, *self._stored_fields()]
        }
        for name in required_columns or declared_schema.names:
            sentinel = _MISSING_COLUMN_SENTINELS.get(types[name].simpleString(), "NULL")
            fields.append(
                StructField(name, types[name], metadata={"EXISTS_DEFAULT": sentinel})
            )
        return StructType(fields)

    def _stored_fields(self) -> list[StructField]:
        try:
            return read_source(self.spark, self.folder).schema.fields
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return []


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output_dir: str,
    n_batches: int = REPLAY_BATCHES,
) -> Landing:
    """Expose a stored table as a landing zone, to replay its history in several micro-batches.

    The table is streamed in place. If it has fewer files than batches, its rows are first copied
    unchanged into smaller files under ``<output_dir>/replay``, which a resumed job reuses.
    """
    folder = table_path(data_dir, table_name)
    df = read_source(spark, folder)
    if len(df.inputFiles()) < n_batches:
        replay_copy = StoredTable(spark, f"{output_dir}/replay")
        if not replay_copy.exists():
            max_files_per_batch = (
                Location(spark, folder).size() // (n_batches * _MIN_FILE_BYTES) + 1
            )
            n_files = n_batches * min(
                max_files_per_batch, spark.sparkContext.defaultParallelism
            )
            StoredTable(
                spark, replay_copy.path, rows_per_file=ceil(df.count() / n_files)
            ).replace(df)
        folder = replay_copy.folders()[0]
        df = replay_copy.read()
    return Landing(spark, folder, table_name, ceil(len(df.inputFiles()) / n_batches))


def _fail_on_missing_columns(df: DataFrame) -> DataFrame:
    sentinels = {
        name: _MISSING_COLUMN_SENTINELS[dtype]
        for name, dtype in df.dtypes
        if dtype in _MISSING_COLUMN_SENTINELS
    }
    when_clauses = " ".join(
        f"WHEN {name} = {sentinel} THEN '{name}'"
        for name, sentinel in sentinels.items()
    )
    missing_column = expr(f"CASE {when_clauses} END")
    error_message = concat(
        "_metadata.file_path", lit(" lacks the needed column "), missing_column
    )
    # Spark does not combine a filter on the partition ID with other filters. Without this, it would
    # use a downstream "is_cashout = '1'" to optimize away the check on that column.
    always_true = spark_partition_id() >= 0
    return df.filter(
        when(missing_column.isNull(), always_true).otherwise(raise_error(error_message))
    )
