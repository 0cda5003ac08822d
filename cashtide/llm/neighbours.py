"""Exact top-k inner product search, with one k-d tree per vector shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so both stay bounded in
size even with many duplicate vectors. Each shard's tree is built once and persisted. Query blocks
then search the stored trees one block at a time, so vectors are never reshuffled. Each query's kth
best score is carried as a pruning threshold between trees in a task and between waves of tasks.

Bounding-box pruning works well for vectors with low intrinsic dimensionality. For uniformly
distributed high-dimensional vectors, nearly all leaves are scored, as with any exact method.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    forall,
    isnotnull,
    lit,
    log2,
    pmod,
    size,
    transform,
    when,
)

from cashtide.llm.batches import flat_values
from cashtide.llm.kd_tree import TopK, build_tree, pack_tree, search_tree, unpack_tree
from cashtide.llm.waves import NO_SCORE_THRESHOLD, search_top_k_in_waves
from cashtide.sources.workspace import stage

_TREE_SCHEMA = "ids binary, points binary, boxes binary"
_QUERIES_PER_TRAVERSAL = 512


@dataclass(frozen=True)
class SearchSettings:
    """Top-k search settings. Shard, block, leaf and first-wave sizes affect only performance."""

    k: int = 10
    shard_bytes: int = 4 << 20
    block_bytes: int = 16 << 20
    leaf_rows: int = 256
    first_wave_shards: int = 8

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("k and all sizes must be positive")


def quantize_vectors(
    df: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Stage each ``id`` with its ``vector`` quantized to ``floor(scale * x)`` for exact scoring.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    vector = col(vector_column).cast("array<double>")
    is_valid = isnotnull(id_column) & forall(vector, lambda x: F.abs(x) < float("inf"))
    quantized = transform(vector, lambda x: floor(x * scale))
    grouped_by_id = df.filter(is_valid).groupBy(col(id_column).cast("long").alias("id"))
    return stage(grouped_by_id.agg(F.min(quantized).alias("vector")), "vectors")


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each query's top k vectors as ``query_id``, one-based ``rank``, ``id`` and ``score``.

    Both inputs use the output schema of ``quantize_vectors``. A vector with the query's own id is
    excluded, and ties go to the smaller id. If there are fewer than k candidates, all are returned;
    empty input returns no rows. Shorter vectors, including empty ones, are treated as zero-padded.
    A top score that overflows 64 bits raises an error.
    """

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        packed = pack_tree(
            _to_matrix(shard["vector"]), shard["id"].to_numpy(), settings.leaf_rows
        )
        return pa.table(
            [[array.tobytes()] for array in packed], ["ids", "points", "boxes"]
        )

    # Shards are compute-heavy for their size, so Spark must not coalesce these partitions.
    sharded_df, n_shards = _partition_vectors(vectors, settings.shard_bytes)
    trees = (
        sharded_df.repartition(n_shards, "part")
        .groupBy("part")
        .applyInArrow(build_shard_tree, _TREE_SCHEMA)
    )
    trees, n_parts = stage(trees, "trees"), ceil(n_shards / settings.first_wave_shards)
    query_blocks, n_blocks = _partition_vectors(queries, settings.block_bytes)
    query_blocks = stage(query_blocks.repartition("part"), "queries", "part")

    def search_block(block_id: int) -> DataFrame:
        block = query_blocks.filter(col("part") == block_id).toArrow()
        search = partial(
            _search_trees, block["id"].to_numpy(), _to_matrix(block["vector"]), settings
        )
        return search_top_k_in_waves(trees, n_parts, search, block["id"], settings.k)

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def _partition_vectors(
    vectors: DataFrame, partition_bytes: int
) -> tuple[DataFrame, int]:
    """Return the vectors with a partition id (``part``), and the number of partitions.

    Vectors are grouped by similar length, so one very long vector does not force padding on others.
    """
    length = size("vector") + 1
    length_bucket = floor(log2(length))
    partition_id = lit(0)
    n_partitions = 0
    bucket_stats = vectors.groupBy(length_bucket).agg(count("*"), F.max(length))
    for bucket, n_rows, max_length in bucket_stats.collect():
        n_bucket_partitions = min(
            n_rows, ceil(8 * n_rows * max_length / partition_bytes)
        )
        partition_id = when(
            length_bucket == bucket,
            n_partitions + pmod(F.hash("id"), lit(n_bucket_partitions)),
        ).otherwise(partition_id)
        n_partitions += n_bucket_partitions
    return vectors.select("id", "vector", partition_id.alias("part")), max(
        n_partitions, 1
    )


def _search_trees(
    query_ids: np.ndarray,
    queries: np.ndarray,
    settings: SearchSettings,
    batches: Iterator[pa.RecordBatch],
    floors: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the query indices, vector ids and scores of the top-k hits across a task's trees."""
    query_groups = [
        leaf.rows
        for leaf in build_tree(queries, query_ids, _QUERIES_PER_TRAVERSAL).leaves()
    ]
    top_k = TopK(floors, settings.k)
    for packed_tree in (row for batch in batches for row in batch.to_pylist()):
        ids, points, boxes = (
            np.frombuffer(data, np.int64) for data in packed_tree.values()
        )
        n_dims = len(points) // len(ids)
        query_matrix, points, boxes = _cast_for_exact_scoring(
            queries, points.reshape(-1, n_dims), boxes.reshape(-1, n_dims)
        )
        root = unpack_tree(ids, boxes, settings.leaf_rows)
        for query_rows in query_groups:
            thresholds = top_k.scores[query_rows, -1]
            thresholds = np.where(
                thresholds == NO_SCORE_THRESHOLD,
                -np.inf,
                thresholds.astype(points.dtype),
            )
            tree_top_k = TopK(thresholds, settings.k)
            search_tree(
                root,
                points,
                ids,
                query_matrix[query_rows],
                query_ids[query_rows],
                tree_top_k,
            )
            hit_query_rows = np.repeat(query_rows, tree_top_k.filled.sum(axis=1))
            top_k.add(
                hit_query_rows,
                tree_top_k.scores[tree_top_k.filled].astype(np.int64),
                tree_top_k.ids[tree_top_k.filled],
            )
    return (
        np.nonzero(top_k.filled)[0],
        top_k.ids[top_k.filled],
        top_k.scores[top_k.filled],
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = flat_values(vectors.combine_chunks())
    matrix = np.zeros((len(vectors), np.diff(offsets).max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < np.diff(offsets)[:, None]] = values
    return matrix


def _cast_for_exact_scoring(
    queries: np.ndarray, points: np.ndarray, boxes: np.ndarray
) -> list[np.ndarray]:
    """Trim to shared dimensions and cast to doubles, or Python ints if a sum could reach 2**53."""
    n_dims = min(queries.shape[1], points.shape[1])
    score_bound = n_dims * np.abs(queries * 1.0).max() * np.abs(boxes * 1.0).max()
    dtype = float if score_bound < 2**53 else object
    return [matrix[:, :n_dims].astype(dtype) for matrix in (queries, points, boxes)]
