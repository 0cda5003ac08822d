"""Remove lines repeated across many documents, using an LSM-style index of line hashes.

A sorted run stores line hashes with their document counts. All runs share the same bucketing and
sort order, so a new batch is merge-joined against them without shuffling their rows. Each batch
adds a run at level 0, and a full level is compacted into one run at the next level. This keeps the
number of runs small and rewrites each hash once per level. All processing runs in the JVM.

Lines are split on ``\\n`` and compared by a 128-bit hash, after trimming ASCII whitespace and
lowercasing A to Z. Blank lines are never counted or dropped.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, whitespace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    isnotnull,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
    zeroifnull,
)

from cashtide.llm.frames import document_key, text_or_empty, unique_column_name
from cashtide.session import get_shuffle_partitions
from cashtide.sources.manifests import Manifests
from cashtide.sources.tables import create_literal_table
from cashtide.sources.workspace import new_scratch_path, stage

MIN_DOCUMENTS = 10
RUNS_PER_LEVEL = 3

_RUN_SCHEMA = "line_hash binary, documents bigint"


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents.

    The corpus is hashed once and added to a new index in ``batches`` batches, which bounds the size
    of each shuffle without affecting the result. See ``LineFrequencyIndex.clean`` for the output.
    """
    spark = documents.sparkSession
    index = LineFrequencyIndex(
        spark,
        new_scratch_path(spark, "line-runs"),
        min_documents,
        id_column,
        text_column,
    )
    hashed_df = index.hash_lines(documents)
    hashed_df = hashed_df.withColumn("batch", pmod(F.hash("document"), lit(batches)))
    hashed_df = stage(hashed_df, "line-hashes", "batch")
    for batch_id in range(batches):
        index.add_hashed(hashed_df.filter(col("batch") == batch_id), batch_id)
    return index.clean(documents, hashed_df)


@dataclass(frozen=True)
class LineFrequencyIndex:
    """A persistent index of document counts per line, stored under ``path``.

    The first batch fixes ``min_documents`` and the bucket count, which is taken from the session's
    shuffle partition count. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    min_documents: int = MIN_DOCUMENTS
    id_column: str = "doc_id"
    text_column: str = "text"

    def add(self, documents: DataFrame, batch_id: int) -> None:
        """Add a batch's line counts. Every row counts as a document, including duplicates.

        Batch ids must increase; an id at or below the last committed one is ignored. Commits are
        atomic, so a restarted job or stream can safely replay a batch.
        """
        self.add_hashed(self.hash_lines(documents), batch_id)

    def clean(
        self, documents: DataFrame, hashed_df: DataFrame | None = None
    ) -> DataFrame:
        """Drop the lines that have reached ``min_documents`` in the batches added so far.

        Every row is preserved regardless of its id, with its text rebuilt from the remaining lines.
        Adds or overwrites ``n_lines`` and ``n_dropped``. Null or empty text counts as one empty
        line, text with all lines dropped becomes empty, and empty input returns no rows. The cost
        is linear in text length. Pass ``hashed_df`` to avoid rehashing the documents.
        """
        if hashed_df is None:
            hashed_df = self.hash_lines(documents)
        # Stage as an unbucketed table so Spark can split a join skewed by a very common line.
        repeated_df = stage(self.repeated_lines(), "repeated-lines")

        key_column, dropped_column, lines_column = (
            unique_column_name(documents, name)
            for name in ("document", "gone", "lines")
        )
        dropped_df = (
            hashed_df.select("document", posexplode("hashes"))
            .select("document", "pos", unhex("col").alias("line_hash"))
            .join(repeated_df, "line_hash", "left_semi")
            .groupBy("document")
            .agg(collect_set("pos"))
            .toDF(key_column, dropped_column)
        )
        joined_df = (
            documents.withColumn(
                key_column, document_key(self.id_column, self.text_column)
            )
            .join(dropped_df, key_column, "left")
            .withColumns(
                {
                    dropped_column: coalesce(dropped_column, array()),
                    lines_column: self._lines(),
                }
            )
        )
        retained_positions = array_except(
            sequence(lit(0), size(lines_column) - 1), dropped_column
        )
        output_columns = {
            self.text_column: array_join(
                transform(retained_positions, lambda pos: get(lines_column, pos)), "\n"
            ),
            "n_lines": size(lines_column).cast("long"),
            "n_dropped": size(dropped_column).cast("long"),
        }
        return joined_df.withColumns(output_columns).drop(
            key_column, dropped_column, lines_column
        )

    def repeated_lines(self) -> DataFrame:
        """Return every ``line_hash`` whose total count across runs reaches the threshold.

        Reads only the runs and joins them without a shuffle. An empty index returns no rows.
        """
        state = self._state()
        counts_df = self._candidates(state).withColumn("documents", lit(0))
        for run_name in state["runs"]:
            run_df = (
                self._read_run(run_name, state).toDF("line_hash", "more").hint("merge")
            )
            total = (col("documents") + zeroifnull("more")).alias("documents")
            counts_df = counts_df.join(run_df, "line_hash", "left").select(
                "line_hash", total
            )
        return counts_df.filter(self._is_repeated()).select("line_hash")

    def levels(self) -> dict[str, int]:
        """Map each active run's directory name to its level. Unlisted runs are safe to delete."""
        return self._state()["runs"]

    def hash_lines(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``document`` key and line ``hashes``, with null for blank lines."""
        trimmed_lines = transform(
            self._lines(), lambda line: btrim(line, lit(whitespace))
        )
        hashes = transform(
            trimmed_lines,
            lambda line: when(
                line != "", md5(translate(line, ascii_uppercase, ascii_lowercase))
            ),
        )
        key = document_key(self.id_column, self.text_column)
        return documents.select(key.alias("document"), hashes.alias("hashes"))

    def unsettled_counts(self, hashed_df: DataFrame) -> DataFrame:
        """Count a batch's documents per line, excluding lines that met the threshold in any run."""
        state = self._state()
        counts_df = _count_documents_per_line(hashed_df, state["buckets"])
        for run_name in state["runs"]:
            repeated_df = self._read_run(run_name, state).filter(self._is_repeated())
            counts_df = counts_df.join(
                repeated_df.hint("merge"), "line_hash", "left_anti"
            )
        return counts_df

    def add_hashed(self, hashed_df: DataFrame, batch_id: int) -> None:
        """Add the output of ``hash_lines`` to the index, with the same semantics as ``add``."""
        state = self._state()
        if state["runs"] and batch_id <= state["batch"]:
            return
        runs, counts_df, level = (
            dict(state["runs"]),
            self.unsettled_counts(hashed_df),
            0,
        )
        while True:
            runs[self._write_run(counts_df, state)] = level
            runs_at_level = [
                run_name for run_name, run_level in runs.items() if run_level == level
            ]
            if len(runs_at_level) < RUNS_PER_LEVEL:
                break
            runs = {
                run_name: run_level
                for run_name, run_level in runs.items()
                if run_level != level
            }
            counts_df, level = self._compacted(runs_at_level, state), level + 1
        updates = {"version": state["version"] + 1, "batch": batch_id, "runs": runs}
        Manifests(self.spark, self.path).publish(state | updates)

    def _lines(self) -> Column:
        return split(text_or_empty(self.text_column), "\n")

    def _is_repeated(self) -> Column:
        return col("documents") >= self.min_documents

    def _state(self) -> dict:
        state = Manifests(self.spark, self.path).newest() or {
            "version": 0,
            "runs": {},
            "buckets": get_shuffle_partitions(self.spark),
            "min_documents": self.min_documents,
        }
        if state["min_documents"] != self.min_documents:
            raise ValueError(
                f"{self.path} counts up to {state['min_documents']} documents"
            )
        return state

    def _candidates(self, state: dict) -> DataFrame:
        """Find lines that may have reached the threshold, using a pushed-down filter on each run.

        ``min_documents - 1`` is split into per-run quotas, starting with the largest runs. A line
        must exceed at least one quota to reach the threshold, which prunes nearly all lines.
        """
        run_names = sorted(state["runs"], key=state["runs"].get, reverse=True)
        candidates_df = create_literal_table(self.spark, [], _RUN_SCHEMA)
        for run_index, run_name in enumerate(run_names):
            quota = len(range(run_index, self.min_documents - 1, len(run_names)))
            candidates_df = candidates_df.union(
                self._read_files([run_name]).filter(col("documents") > quota)
            )
        return (
            candidates_df.select("line_hash")
            .repartition(state["buckets"], "line_hash")
            .distinct()
        )

    def _compacted(self, run_names: list[str], state: dict) -> DataFrame:
        partitioned_df = self._read_files(run_names).repartition(
            state["buckets"], "line_hash"
        )
        return partitioned_df.groupBy("line_hash").agg(
            F.sum("documents").alias("documents")
        )

    def _read_files(self, run_names: list[str]) -> DataFrame:
        """Read runs as plain Parquet files.

        Spark 4.1 can aggregate a union of bucketed tables without aligning their partitions.
        """
        return self.spark.read.schema(_RUN_SCHEMA).parquet(
            *(f"{self.path}/{run_name}" for run_name in run_names)
        )

    # Spark keeps bucketing metadata only in its catalog, so each run is temporarily registered as
    # an external table. Dropping an external table does not delete its files.

    def _write_run(self, counts_df: DataFrame, state: dict) -> str:
        run_name = f"run_{uuid4().hex}"
        writer = counts_df.write.bucketBy(state["buckets"], "line_hash").sortBy(
            "line_hash"
        )
        writer.saveAsTable(run_name, "parquet", path=f"{self.path}/{run_name}")
        self.spark.sql(f"DROP TABLE {run_name}")
        return run_name

    def _read_run(self, run_name: str, state: dict) -> DataFrame:
        table_name = f"run_{uuid4().hex}"
        escaped_path = f"{self.path}/{run_name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash)"
            f" SORTED BY (line_hash) INTO {state['buckets']} BUCKETS LOCATION '{escaped_path}'"
        )
        try:
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def _count_documents_per_line(hashed_df: DataFrame, n_buckets: int) -> DataFrame:
    """Count documents per line. Partial aggregation reduces a hot key to one row per task."""
    return (
        hashed_df.select(explode(array_distinct("hashes")).alias("hash"))
        .filter(isnotnull("hash"))
        .groupBy(unhex("hash").alias("line_hash"))
        .agg(count("*").alias("documents"))
        .repartition(n_buckets, "line_hash")
    )
