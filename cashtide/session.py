"""A Spark session tuned for these jobs. The library also works in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default, INT96, has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs and micro-batches share most transformations, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the launcher."""
    settings = {**SESSION_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("cashtide").config(map=settings).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
