"""Output tables with atomic commits.

Overwriting a folder deletes the old rows before the new ones exist, so a failure in between loses
both. Here every write goes to a new subfolder and is committed by publishing a small manifest::

    funding/
        _writes/write=00000001-3f9a61c2/part-....parquet
        _writes/write=00000002-b07d11e4/part-....parquet
        _manifests/00000001.json
        _manifests/00000002.json      the latest manifest lists the folders that make up the table

Plain Parquet readers skip ``_writes``, so they cannot mistake old and new writes for one table.
Nothing is ever deleted; ``stale_folders`` lists the folders that can be removed once earlier
readers have finished. A table supports one writer at a time and any number of readers.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from cashtide.session import get_shuffle_partitions
from cashtide.sources.files import Location
from cashtide.sources.manifests import Manifests

# Once a compaction level has this many folders, they are compacted into one folder at the next
# level. This keeps a streaming table's folder count low while limiting write amplification.
FOLDERS_PER_MERGE = 32

# Validates written rows before the commit. Raises to reject them, or returns notes to store.
Verifier = Callable[[DataFrame], Mapping]

_WRITE = "write"
_IS_ROW = "is_row"
_IS_WANTED = "_is_wanted"

# With more concurrent writers allowed than it needs, a task skips sorting by partition column.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write, split into the ``wanted`` rows in ``folder`` and the ``others``."""

    folder: str
    wanted: DataFrame
    others: DataFrame


@dataclass(frozen=True)
class StoredTable:
    """A manifest-backed Parquet table. The fields after ``path`` control the file layout.

    With ``sort_by``, rows are range-partitioned, so each partition is sorted across its files and
    tasks stay balanced even if partition sizes are skewed.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    rows_per_file: int = 0

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._manifest()["folders"])

    def folders(self) -> list[str]:
        """Return the paths of the folders in the current table version."""
        return [f"{self._writes}/{name}" for name in self._manifest()["folders"]]

    def stale_folders(self) -> list[str]:
        """Return the paths of replaced and orphaned folders, excluding any write in progress."""
        manifest = self._manifest()
        return [
            f"{self._writes}/{name}"
            for name in Location(self.spark, self._writes).names()
            if name not in manifest["folders"]
            and name < _folder_prefix(manifest["version"] + 1)
        ]

    def notes(self) -> dict:
        """Return the metadata committed atomically with the writes since the last ``replace``."""
        return self._manifest()["notes"]

    def read(self, where: Column | None = None) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes.

        ``where`` is pushed down to the scan. In a keyed table it may reference only key columns.
        """
        manifest = self._manifest()
        if not manifest["folders"]:
            raise FileNotFoundError(f"no finished write in {self.path}")
        rows = self._load(manifest, list(manifest["folders"]), where)
        return rows.filter(_IS_ROW).drop(_IS_ROW) if manifest["keys"] else rows

    def read_partitions(
        self, column: str, predicate: Callable[[str], bool]
    ) -> DataFrame:
        """Read the matching partitions of an unkeyed table without listing files in the others."""
        manifest = self._manifest()
        prefix = f"{column}="
        partitions = []
        for folder in manifest["folders"]:
            for name in Location(self.spark, f"{self._writes}/{folder}").names():
                if not name.startswith((prefix, "_", ".")):
                    raise ValueError(f"{self.path} is not divided by {column}")
                if name.startswith(prefix) and predicate(name.removeprefix(prefix)):
                    partitions.append(f"{folder}/{name}")
        return self._load(manifest, partitions)

    def replace(
        self,
        rows: DataFrame,
        notes: Mapping | None = None,
        verify: Verifier | None = None,
    ) -> "StoredTable":
        """Overwrite the table with ``rows``, unless ``verify`` rejects the written data.

        The notes are committed atomically with the rows.
        """
        base_manifest = {
            **self._manifest(),
            "folders": {},
            "keys": [],
            "notes": notes or {},
        }
        self._write(rows, base_manifest, verify=verify)
        return self

    def draft(self, rows: DataFrame, condition: Column) -> StagedWrite:
        """Stage rows in a single pass, so that ``adopt`` can commit those matching ``condition``.

        The remaining rows stay in a folder that becomes stale after the table's next write.
        """
        if self.partition_by or self.sort_by or self.rows_per_file:
            raise ValueError(
                f"{self.path} has a layout of its own, which a draft would not follow"
            )
        folder = f"{self._writes}/{self._next_folder()}"
        flagged_df = rows.select("*", condition.eqNullSafe(True).alias(_IS_WANTED))
        conf = rows.sparkSession.conf
        original_max_writers = int(conf.get(_OPEN_FILES))
        conf.set(_OPEN_FILES, max(original_max_writers, 3))
        try:
            flagged_df.write.partitionBy(_IS_WANTED).parquet(folder)
        finally:
            conf.set(_OPEN_FILES, original_max_writers)
        staged_df = self.spark.read.schema(flagged_df.schema).parquet(folder)
        return StagedWrite(
            f"{folder}/{_IS_WANTED}=true",
            wanted=staged_df.filter(_IS_WANTED).drop(_IS_WANTED),
            others=staged_df.filter(f"NOT {_IS_WANTED}").drop(_IS_WANTED),
        )

    def adopt(
        self, staged: StagedWrite, columns: Sequence[str], notes: Mapping | None = None
    ) -> "StoredTable":
        """Overwrite the table with ``columns`` of ``staged.wanted`` by renaming the staged folder.

        The rows are not reread or rewritten, so the files still contain the other staged columns.
        """
        rows = staged.wanted.drop(
            *(name for name in staged.wanted.columns if name not in columns)
        )
        staged_location = Location(self.spark, staged.folder)
        if not staged_location.exists():
            return self.replace(rows, notes)
        version = self._manifest()["version"] + 1
        folder = self._next_folder()
        staged_location.rename(Location(self.spark, f"{self._writes}/{folder}"))
        manifest = {
            "version": version,
            "folders": {folder: 0},
            "keys": [],
            "notes": notes or {},
        }
        Manifests(self.spark, self.path).publish(
            {**manifest, "schema": rows.schema.jsonValue()}
        )
        return self

    def append(self, rows: DataFrame, notes: Mapping | None = None) -> "StoredTable":
        return self._add(rows, [], notes)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        replaced: DataFrame | None = None,
        notes: Mapping | None = None,
    ) -> "StoredTable":
        """Replace all stored rows that share a key with ``rows``, writing only the new rows.

        Stored rows with a key in ``replaced`` are deleted even if ``rows`` does not contain it.
        """
        changes_df = rows.withColumn(_IS_ROW, lit(True))
        if replaced is not None:
            tombstones_df = replaced.select(*keys, lit(False).alias(_IS_ROW))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._add(changes_df, list(keys), notes)

    def _add(
        self, rows: DataFrame, keys: list[str], notes: Mapping | None
    ) -> "StoredTable":
        manifest = self._manifest()
        if manifest["folders"] and manifest["keys"] != keys:
            raise ValueError(f"{self.path} has the keys {manifest['keys']}, not {keys}")
        manifest["notes"] |= notes or {}
        level = 0
        while True:
            manifest = self._write(rows, {**manifest, "keys": keys}, level)
            level_folders = [
                name for name, lvl in manifest["folders"].items() if lvl == level
            ]
            if len(level_folders) < FOLDERS_PER_MERGE:
                return self
            rows = self._load(manifest, level_folders)
            for name in level_folders:
                del manifest["folders"][name]
            level += 1

    @property
    def _writes(self) -> str:
        return f"{self.path}/_writes"

    def _manifest(self) -> dict:
        latest = Manifests(self.spark, self.path).newest()
        return latest or {"version": 0, "folders": {}, "notes": {}}

    def _next_folder(self) -> str:
        return _folder_prefix(self._manifest()["version"] + 1) + uuid4().hex[:8]

    def _load(
        self, manifest: dict, folders: list[str], where: Column | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        columns = schema.fieldNames()
        reader = self.spark.read.schema(schema.add(_WRITE, "string"))
        paths = [f"{self._writes}/{name}" for name in folders]
        rows = reader.option("basePath", self._writes).parquet(*paths)
        if where is not None:
            rows = rows.filter(where)
        if manifest["keys"] and len(folders) > 1:
            rows = _get_latest_write_per_key(rows, manifest["keys"])
        return rows.select(columns)

    def _write(
        self,
        rows: DataFrame,
        base_manifest: dict,
        level: int = 0,
        verify: Verifier | None = None,
    ) -> dict:
        """Write a folder, then publish and return ``base_manifest`` with that folder added."""
        version = base_manifest["version"] + 1
        folder = _folder_prefix(version) + uuid4().hex[:8]
        if self.sort_by:
            sort_columns = [*self.partition_by, *self.sort_by]
            rows = rows.repartitionByRange(
                get_shuffle_partitions(self.spark), *sort_columns
            )
            rows = rows.sortWithinPartitions(*sort_columns)
        writer = rows.write.partitionBy(*self.partition_by)
        writer.option("maxRecordsPerFile", self.rows_per_file).parquet(
            f"{self._writes}/{folder}"
        )
        manifest = {
            **base_manifest,
            "version": version,
            "folders": {**base_manifest["folders"], folder: level},
            "schema": rows.schema.jsonValue(),
        }
        if verify:
            manifest["notes"] = {
                **base_manifest["notes"],
                **verify(self._load(manifest, [folder])),
            }
        Manifests(self.spark, self.path).publish(manifest)
        return manifest


def _folder_prefix(version: int) -> str:
    return f"{_WRITE}={version:08d}-"


def _get_latest_write_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows from each key's latest write. Using a struct key makes the join null-safe."""
    keyed_df = rows.withColumn("_key", struct(*keys))
    latest_df = keyed_df.groupBy("_key").agg(F.max(_WRITE).alias(_WRITE))
    return keyed_df.join(latest_df, ["_key", _WRITE], "left_semi").drop("_key")
