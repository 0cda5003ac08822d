"""Export small results for users and other tools to a fixed path with only the current version::

    reports/
        run_date=2026-02-02/    any standard Parquet or CSV reader can read this or its parent
        _copies/                staged and replaced versions, which those readers ignore

A new version is written to a staging path and then renamed into place, so the target never holds
mixed or partial output. The target is briefly missing between the two renames; if a job fails at
that point, it stays missing until the job is rerun. The replaced version is retained for auditing.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cashtide.sources.files import Location

FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "csv": {"header": "true", "escape": '"', "multiLine": "true"},
}

_DESCRIPTION = "_description"


@dataclass(frozen=True)
class ExportFolder:
    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return Location(self.spark, f"{self.path}/{_DESCRIPTION}").exists()

    def notes(self) -> dict:
        """Return the notes that ``replace`` stored with the current version."""
        return self._description()["notes"]

    def read(self) -> DataFrame:
        """Read the current version using the schema it was written with."""
        metadata = self._description()
        schema = StructType.fromJson(metadata["schema"])
        file_format = metadata["format"]
        return self.spark.read.load(
            self.path, file_format, schema, **FORMAT_OPTIONS[file_format]
        )

    def replace(
        self,
        rows: DataFrame,
        file_format: str,
        partition_by: Sequence[str],
        notes: Mapping,
    ) -> "ExportFolder":
        def write(staging_path: str) -> str:
            writer = rows.write.partitionBy(*partition_by)
            writer.save(staging_path, file_format, **FORMAT_OPTIONS[file_format])
            metadata = {
                "format": file_format,
                "schema": rows.schema.jsonValue(),
                "notes": notes,
            }
            Location(self.spark, f"{staging_path}/{_DESCRIPTION}").create_text(
                json.dumps(metadata)
            )
            return staging_path

        _write_and_replace(self.spark, self.path, write)
        return self

    def _description(self) -> dict:
        return json.loads(
            Location(self.spark, f"{self.path}/{_DESCRIPTION}").read_text()
        )


def export_file(rows: DataFrame, path: str, file_format: str) -> DataFrame:
    """Write a small DataFrame to a single file at ``path``, preserving order, and read it back."""
    spark = rows.sparkSession
    options = FORMAT_OPTIONS[file_format]

    def write(staging_path: str) -> str:
        rows.coalesce(1).write.save(
            staging_path, file_format, maxRecordsPerFile=0, **options
        )
        (part_file,) = (
            name
            for name in Location(spark, staging_path).names()
            if name.startswith("part-")
        )
        return f"{staging_path}/{part_file}"

    _write_and_replace(spark, path, write)
    return spark.read.load(path, file_format, rows.schema, **options)


def _write_and_replace(
    spark: SparkSession, path: str, write: Callable[[str], str]
) -> None:
    """Replace ``path``. ``write`` populates a staging folder and returns the path to publish."""
    folder, _, name = path.rpartition("/")
    version_prefix = f"{folder}/_copies/{name}.{uuid4().hex[:12]}"
    staged = Location(spark, write(f"{version_prefix}.draft"))
    target = Location(spark, path)
    if target.exists():
        target.rename(Location(spark, f"{version_prefix}.replaced"))
    staged.rename(target)
