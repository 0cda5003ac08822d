"""Run streaming jobs and apply each micro-batch to their tables exactly once."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from cashtide.sources.stored import StoredTable

BatchAction = Callable[[DataFrame, int], object]


class StreamJob:
    """A streaming query that maintains ``<output>/table`` and resumes from its checkpoint.

    With an ``interval`` such as "1 minute" it runs until stopped. Without one it processes all
    available files and terminates, which suits scheduled runs.
    """

    query: StreamingQuery

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        interval: str | None,
        partition_by: Sequence[str] = (),
    ):
        self.output = output
        self.table = StoredTable(spark, f"{output}/table", partition_by)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def side_table(self, name: str) -> StoredTable:
        return StoredTable(self.table.spark, f"{self.output}/{name}")

    def on_batch(self, stream_df: DataFrame, action: BatchAction) -> "StreamJob":
        """Start the query, calling ``action`` with each micro-batch and its batch ID.

        Spark replays an unfinished batch after a restart, so the action must be idempotent.
        """
        writer = stream_df.writeStream.foreachBatch(action).trigger(**self._trigger)
        self.query = writer.start(checkpointLocation=f"{self.output}/checkpoints")
        return self

    def wait(self) -> StoredTable:
        """Block until the query terminates, and raise if it failed."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self.table

    def stop(self) -> None:
        self.query.stop()


def has_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether a batch is committed, using the ID stored atomically with the last write."""
    last_id = table.notes().get("batch", -1)
    if batch_id < last_id:
        raise RuntimeError(
            f"{table.path} is at batch {last_id}, but its checkpoint is at {batch_id}"
        )
    return batch_id == last_id


def append_batch(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    if not has_batch(table, batch_id):
        table.append(df, notes={"batch": batch_id})


def merge_totals(
    table: StoredTable,
    totals_df: DataFrame,
    aggregates: Mapping[str, Callable[[str], Column]],
    batch_id: int,
    time_column: str = "ds",
) -> None:
    """Merge a batch's materialized totals into the table, upserting only the affected keys.

    ``aggregates`` maps each measure to the function that combines it. All other columns are keys.
    Only the batch's range of the key ``time_column`` is read back.
    """
    if has_batch(table, batch_id):
        return
    keys = [name for name in totals_df.columns if name not in aggregates]
    if table.exists():
        join_key = struct(*keys).alias("_key")
        time_key = col(time_column)
        (bounds,) = (
            totals_df.agg(F.min(time_key), F.max(time_key)).toArrow().to_pylist()
        )
        time_type = totals_df.schema[time_column].dataType
        lower, upper = (
            lit(bound and bound.isoformat()).cast(time_type)
            for bound in bounds.values()
        )
        stored_df = table.read(time_key.between(lower, upper) | time_key.isNull())
        matched_df = stored_df.select("*", join_key).join(
            totals_df.select(join_key), "_key", "left_semi"
        )
        combined_df = totals_df.unionByName(matched_df.drop("_key"))
        totals_df = combined_df.groupBy(*keys).agg(
            *(fn(name).alias(name) for name, fn in aggregates.items())
        )
    table.upsert(totals_df, keys, notes={"batch": batch_id})


def distinct_days(batch_df: DataFrame, column: str) -> list[date]:
    """Collect a batch's distinct dates. The result is bounded by its date range, not row count."""
    return [day for (day,) in batch_df.select(column).distinct().collect()]


def build_date_filter(column: str, days: list[date]) -> Column:
    """Build a filter on date literals, which lets Spark prune partitions and skip row groups."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"{column} IN ({literals})" if days else "false")
