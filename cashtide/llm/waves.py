"""Exact top-k search over a stored table, one bounded block of queries at a time.

Each query block is sent to the tasks that scan the table, so the table is never shuffled. Files are
searched in waves of increasing size. The kth best score after each wave becomes the threshold for
the next, and tasks prune candidates below it. The number of shuffled hits therefore grows linearly
with the query count and logarithmically with the table size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, row_number

from cashtide.sources.workspace import stage

NO_SCORE_THRESHOLD = -np.iinfo(np.int64).max
WAVE_GROWTH_FACTOR = 16

# Maps a task's batches and per-query score thresholds to hits: (query indices, ids, scores).
TaskSearch = Callable[[Iterator[pa.RecordBatch], np.ndarray], tuple[np.ndarray, ...]]


def search_top_k_in_waves(
    stored_df: DataFrame,
    n_buckets: int,
    search_fn: TaskSearch,
    query_ids: pa.Array,
    k: int,
) -> DataFrame:
    """Return the top k hits per query: ``query_id``, ``rank`` (1-based), ``id`` and ``score``.

    Files are hashed into ``n_buckets`` buckets, and the first wave scans one bucket. Ties are
    broken by ascending id.
    """
    query_lookup = pa.table({"query": np.arange(len(query_ids)), "query_id": query_ids})
    top_k_df = _search_top_hits(
        stored_df if len(query_lookup) else stored_df.filter("false"),
        n_buckets,
        search_fn,
        len(query_lookup),
        k,
    )
    hits_df = top_k_df.join(
        stored_df.sparkSession.createDataFrame(query_lookup), "query"
    )
    return stage(hits_df.select("query_id", "rank", "id", "score"), "hits")


def _search_top_hits(
    stored_df: DataFrame, n_buckets: int, search_fn: TaskSearch, n_queries: int, k: int
) -> DataFrame:
    bucket = pmod(F.hash("_metadata.file_name"), lit(n_buckets))
    rank = row_number().over(Window.partitionBy("query").orderBy(desc("score"), "id"))
    thresholds = np.full(n_queries, NO_SCORE_THRESHOLD)
    top_k_df = None
    n_searched = 0

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            list(search_fn(batches, thresholds)), ["query", "id", "score"]
        )

    while True:
        wave_stop = max(1, n_searched * WAVE_GROWTH_FACTOR)
        wave_df = stored_df.filter(bucket.between(n_searched, wave_stop - 1))
        hits_df = wave_df.mapInArrow(
            search_partition, "query bigint, id bigint, score bigint"
        )
        hits_df = hits_df if top_k_df is None else hits_df.union(top_k_df.drop("rank"))
        top_k_df = stage(
            hits_df.withColumn("rank", rank).filter(f"rank <= {k}"), "hits"
        )
        n_searched = wave_stop
        if n_searched >= n_buckets:
            return top_k_df
        kth_hits = top_k_df.filter(f"rank = {k}").toArrow()
        thresholds[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
