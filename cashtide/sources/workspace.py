"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cashtide.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below the one named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="cashtide-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def get_working_folder_sizes(spark: SparkSession) -> dict[str, int]:
    """Return the size in bytes of each folder this application has created in the shared folder.

    These folders can be removed once no result that is still needed reads from them.
    """
    root = spark.sparkContext.getCheckpointDir()
    paths = [f"{root}/{name}" for name in Location(spark, root).names()] if root else []
    return {path: Location(spark, path).size() for path in paths}


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder for reuse."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a new staging table in the shared folder and read it back.

    Like a checkpoint, the table survives executor loss. It also supports column pruning and has
    accurate size statistics, so Spark can broadcast it if it is small and split skewed join keys
    otherwise. Spark does not clean it up; ``get_working_folder_sizes`` lists it.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, prefix)
    df.write.partitionBy(*partition_by).parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)
