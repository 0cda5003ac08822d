"""A catalog table that other tools query by name and whose data is replaced atomically.

Overwriting a Parquet table deletes its rows before the new ones are written. Instead, each version
is written to its own directory, and the table location is then switched to it. The table keeps its
name, grants and properties, and an interrupted write leaves either the old or the new data. Earlier
versions are never deleted. As with any Parquet table, a Spark session that has already read it sees
a new version after ``REFRESH TABLE``.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cashtide.sources.stored import Verifier


@dataclass(frozen=True)
class CatalogTable:
    """An unpartitioned Parquet table that supports one writer at a time.

    Versions are stored under ``folder``, which defaults to a directory in the database location.
    """

    spark: SparkSession
    name: str
    folder: str | None = None

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def replace(
        self, rows: DataFrame, verify: Verifier | None = None
    ) -> "CatalogTable":
        """Replace the table's contents with ``rows``, unless ``verify`` rejects the staged data.

        An existing table keeps its columns and their types, and new columns are added to its
        schema. Column names are matched case-insensitively, as in a query.
        """
        schema = self._schema() if self.exists() else None
        if schema:
            input_cols = {name.lower() for name in rows.columns}
            types = {f.name: f.dataType for f in schema if f.name.lower() in input_cols}
            rows = rows.withColumns(
                {name: rows[name].cast(dtype) for name, dtype in types.items()}
            )
        version_path = (
            f"{self.folder or self._default_folder()}/version-{uuid4().hex[:12]}"
        )
        rows.write.parquet(version_path)
        if verify:
            verify(self.spark.read.schema(rows.schema).parquet(version_path))
        if not schema:
            self.spark.catalog.createTable(
                self.name, version_path, "parquet", rows.schema
            )
            return self
        table_cols = {name.lower() for name in schema.names}
        if new_fields := StructType(
            [f for f in rows.schema if f.name.lower() not in table_cols]
        ):
            self._alter(f"ADD COLUMNS ({new_fields.toNullable().toDDL()})")
        self._alter("SET LOCATION :version", version=version_path)
        return self

    def _schema(self) -> StructType:
        """Return the table schema, raising unless the table is unpartitioned, unbucketed Parquet.

        Switching versions requires a table whose contents depend only on its location.
        """
        description = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        )
        metadata = {row.col_name: row.data_type for row in description.collect()}
        is_partitioned_or_bucketed = {"# Partition Information", "Num Buckets"} & set(
            metadata
        )
        if (
            is_partitioned_or_bucketed
            or metadata.get("Provider", "").lower() != "parquet"
        ):
            raise ValueError(
                f"{self.name} is not a Parquet table without partitions and buckets"
            )
        return self.spark.table(self.name).schema

    def _default_folder(self) -> str:
        db_name, _, table_name = self.name.replace("`", "").rpartition(".")
        database = self.spark.catalog.getDatabase(
            db_name or self.spark.catalog.currentDatabase()
        )
        return f"{database.locationUri}/{table_name}-versions"

    def _alter(self, clause: str, **params: str) -> None:
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) {clause}", {"name": self.name, **params}
        )
