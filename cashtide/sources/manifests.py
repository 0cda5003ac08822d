"""Versioned JSON manifests that describe a data folder. The latest version is authoritative."""

import json
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cashtide.sources.files import Location


@dataclass(frozen=True)
class Manifests:
    """The manifests under ``<path>/_manifests``. Versions increment from 1 and must all be kept."""

    spark: SparkSession
    path: str

    def newest(self) -> dict | None:
        """Return the latest manifest, or None if there are none.

        Exponential search avoids a directory listing: about 40 lookups for a million versions.
        """
        latest_version, upper_bound = 0, 1
        while self._file(upper_bound).exists():
            latest_version = upper_bound
            upper_bound = 2 * upper_bound
        latest_version += bisect_left(
            range(latest_version + 1, upper_bound),
            True,
            key=lambda version: not self._file(version).exists(),
        )
        return (
            json.loads(self._file(latest_version).read_text())
            if latest_version
            else None
        )

    def publish(self, manifest: dict) -> None:
        """Write a manifest under its ``version``. Fails if another writer already published it."""
        self._file(manifest["version"]).create_text(json.dumps(manifest))

    def _file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_manifests/{version:08d}.json")
