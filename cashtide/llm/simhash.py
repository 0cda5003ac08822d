"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Masks follow Pagh, "Locality-sensitive Hashing without False Negatives", 2016: two fingerprints
within the Hamming radius agree on all bits of at least one mask, so no matching pair is missed.

Fingerprints are deduplicated before the search, so exact duplicates add no search cost. Buckets
with too many near duplicates are subdivided with masks over the bits where members can still
differ, until all fit the size limit. Tasks emit spanning trees of their buckets, not all pairs.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from cashtide.llm.batches import iter_bounded_slices, flat_values, with_batch_columns
from cashtide.llm.components import find_connected_components
from cashtide.llm.frames import document_key, text_or_empty, unique_column_name
from cashtide.sources.workspace import stage

MAX_RADIUS = 7

_SHINGLES_PER_STEP = 1 << 16
_BUCKET_KEYS = ["mask", "bucket"]


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. Fingerprints match if their Hamming distance is at most ``radius``.

    ``bucket_limit`` is the maximum number of fingerprints compared pairwise. It affects
    performance only, not the result.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    bucket_limit: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius <= MAX_RADIUS:
            raise ValueError(
                f"shingles need a word, and the radius must be 0 to {MAX_RADIUS}"
            )
        if self.bucket_limit < 2**self.radius:
            raise ValueError(
                "the bucket limit must be at least 2 to the power of the radius"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed integer.

        ASCII letters are lowercased and words are split on ASCII whitespace. Text with too few
        words is treated as a single shingle, and text with no words has fingerprint 0.
        """
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxh64_intdigest, shingles, repeat(self.seed))
        votes = np.zeros(64, np.int64)
        while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
            bit_counts = (
                np.unpackbits(chunk.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            votes += 2 * bit_counts - len(chunk)
        return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build a covering family of signed 64-bit masks that all include ``fixed_mask``.

    Any ``radius`` other bits are excluded by at least one mask. Each bit is assigned a binary
    vector of length ``radius + 1``, and each non-zero vector selects the bits whose dot product
    with it is odd. ``radius`` vectors cannot span that space, so some non-zero vector is
    orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    masks = set()
    for vector in vectors:
        selected_bits = [
            bit
            for bit, bit_vector in zip(free_bits, cycle(vectors))
            if (bit_vector & vector).bit_count() % 2
        ]
        masks.add(
            fixed_mask
            | sum(-(1 << bit) if bit == 63 else 1 << bit for bit in selected_bits)
        )
    return sorted(masks)


def find_near_duplicate_groups(
    documents: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Null, empty and blank texts have fingerprint 0 and match like any other. Texts are never
    truncated. Duplicate rows are preserved. Rows with a null id join their group but cannot supply
    its id, so a group of only such rows has a null ``component_id``. Other columns are ignored.
    Empty input returns no rows.
    """

    def fingerprint_batch(texts: pa.Array) -> list:
        return [
            [settings.fingerprint(text) for text in texts.cast(pa.binary()).to_pylist()]
        ]

    texts = documents.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    fingerprints = with_batch_columns(
        texts, col("text"), "fingerprint bigint", lambda: fingerprint_batch
    )
    grouped = cluster_fingerprints(
        stage(fingerprints.drop("text"), "fingerprints"), settings
    )
    return grouped.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last, and ties are broken by text hash. Duplicate rows are reduced to one.
    """
    key_column = unique_column_name(documents, "rank")
    sort_key = struct(
        col(id_column).isNull().alias("unnamed"),
        document_key(id_column, text_column).alias("document"),
    )
    keyed = documents.withColumn(key_column, sort_key)
    groups = find_near_duplicate_groups(keyed, settings, key_column, text_column)
    is_canonical = col(key_column) == col("component_id")
    key_counts = (
        groups.groupBy(key_column, is_canonical)
        .count()
        .toDF(key_column, "stays", "rows")
    )
    duplicate_keys = stage(key_counts.filter("NOT stays OR rows > 1"), "copies")
    deduplicated = keyed.join(duplicate_keys, key_column, "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed.join(repeated_canonical_keys, key_column, "left_semi").dropDuplicates(
                [key_column]
            )
        )
    return deduplicated.drop(key_column)


def cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``id`` and ``fingerprint``."""
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct"
    )
    find_edges = partial(_find_spanning_edges, radius=settings.radius)
    edges = _build_candidate_buckets(distinct_fingerprints, settings).mapInArrow(
        find_edges, "a bigint, b bigint"
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    component_ids = stage(
        with_roots.groupBy("root").agg(F.min("first").alias("component_id")), "groups"
    )
    assignments = with_roots.join(component_ids, "root")
    return fingerprints.join(assignments, "fingerprint").select(
        "id", "fingerprint", "component_id"
    )


def _build_candidate_buckets(
    distinct_fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Build buckets of at most ``bucket_limit`` fingerprints that cover every matching pair."""
    pending, masks, bucket_dfs = (
        distinct_fingerprints.select("fingerprint", lit(0).alias("fixed")),
        [0],
        [],
    )
    while masks:
        refined_masks = json.dumps(
            {mask: build_covering_masks(settings.radius, mask) for mask in masks}
        )
        refined_masks = from_json(lit(refined_masks), "map<string, array<bigint>>")
        mask = explode(refined_masks[col("fixed").cast("string")]).alias("mask")
        entries = pending.select("fingerprint", mask).selectExpr(
            "*", "fingerprint & mask AS bucket"
        )
        if len(masks) > 1:
            entries = entries.distinct()
        bucket_sizes = stage(
            entries.groupBy(*_BUCKET_KEYS).count().filter(col("count") > 1), "buckets"
        )
        within_limit = col("count") <= settings.bucket_limit
        members = entries.join(
            bucket_sizes.filter(within_limit), _BUCKET_KEYS, "left_semi"
        )
        # Grouping by a struct forces a separate shuffle, which lets Spark split skewed join keys.
        bucket_dfs.append(
            members.groupBy(struct(*_BUCKET_KEYS))
            .agg(collect_list("fingerprint").alias("members"))
            .select("members")
        )
        oversized_buckets = bucket_sizes.filter(~within_limit)
        pending = entries.join(oversized_buckets, _BUCKET_KEYS, "left_semi")
        pending = pending.select("fingerprint", col("mask").alias("fixed"))
        # Safe to collect: the number of masks is bounded by the settings, not the data size.
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if masks:
            pending = stage(pending, "crowd")
    return reduce(DataFrame.union, bucket_dfs)


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each fingerprint to the smallest in its component, per slice of buckets."""
    for batch in batches:
        for buckets in iter_bounded_slices(batch.column("members")):
            members, offsets = flat_values(buckets)
            fingerprints, nodes = np.unique(members, return_inverse=True)
            bits = members.view(np.uint64)
            roots = np.arange(len(fingerprints))
            left = np.arange(len(members))
            remaining_in_bucket = np.repeat(offsets[1:], np.diff(offsets)) - left - 1
            for gap in range(1, remaining_in_bucket.max(initial=0) + 1):
                left = left[remaining_in_bucket[left] >= gap]
                matches = left[
                    np.bitwise_count(bits[left] ^ bits[left + gap]) <= radius
                ]
                roots = _union_components(roots, nodes[matches], nodes[matches + gap])
            is_non_root = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
            )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union each ``src``/``dst`` pair and return the smallest node in every node's component."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
