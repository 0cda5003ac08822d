"""Detect benchmark contamination, including reordered text, with greedy string tiling.

1. A seed is the hash of ``min_match`` consecutive words, or of a whole item if it is shorter. A
   size-capped Bloom filter of the benchmark's seeds reduces each document to the words that a
   tile could cover.
2. These excerpts are joined to the benchmark on their seeds. Raw text is never shuffled, and the
   benchmark can be any size.
3. Each candidate pair is tiled and reported as a leak if the tiles cover enough of the item.

Prefix filtering excludes each item's most frequent seeds from the join, as long as their combined
coverage stays below the leak threshold. A prompt shared by many items and documents therefore
generates no candidate pairs, and no leaks are missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnotnull,
    posexplode,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from cashtide.llm.batches import Converter, flat_values, list_array, with_batch_columns
from cashtide.llm.bloom import MAX_BYTES, BloomFilter
from cashtide.llm.frames import document_key, text_or_empty, unique_column_name
from cashtide.llm.tiling import find_greedy_tiles, compute_rolling_hashes
from cashtide.llm.words import WordHasher
from cashtide.sources.workspace import stage

_TILING_SCHEMA = "coverage double, tiles array<struct<item_start: int, text_start: int, length: int>>"


@dataclass(frozen=True)
class TilingSettings:
    """Leak thresholds: matches of ``min_match`` or more words must cover ``min_coverage`` of an item.

    Shorter items leak wherever they appear in full, so an item that is a common word or phrase
    flags many documents. ``max_bitmap_bytes`` affects performance only, not results.
    """

    min_match: int = 5
    min_coverage: float = 0.5
    max_bitmap_bytes: int = MAX_BYTES

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "a match needs a word, and the coverage must be above 0 and at most 1"
            )


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``contaminated`` flag and number of leaked items (``n_items``).

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, with ties
    broken by smallest id; clean rows get null, 0 and 0. Duplicate rows and null ids are preserved,
    and other columns are ignored. See ``find_leaks`` for other edge cases.
    """
    leaks = find_leaks(documents, benchmark, settings, id_column, text_column)
    sort_key = struct(
        -col("coverage"), "item_id", "coverage", size("tiles").alias("n_tiles")
    )
    summary = leaks.groupBy("document").agg(
        count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    keys = documents.select(document_key(id_column, text_column).alias("document"))
    return keys.join(summary, "document", "left").select(
        col("document.id").alias(id_column),
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull("best.coverage").alias("coverage"),
        zeroifnull("best.n_tiles").alias("n_tiles"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that leak a benchmark item, preserving all columns."""
    join_key = unique_column_name(documents, "document")
    leaks = find_leaks(documents, benchmark, settings, id_column, text_column)
    contaminated_keys = stage(
        leaks.select(col("document").alias(join_key)).distinct(), "leaks"
    )
    keyed_documents = documents.withColumn(
        join_key, document_key(id_column, text_column)
    )
    return keyed_documents.join(contaminated_keys, join_key, "left_anti").drop(join_key)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per ``document`` key and leaked ``item_id``, with ``coverage`` and ``tiles``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Full texts are compared word by word,
    ignoring case and punctuation, and tile positions are zero-based word offsets. Texts and items
    that are null or have no words never match. Rows are deduplicated by id and text, and null is
    treated as a regular id. The result is empty if either input is empty.
    """
    items = _prepare_benchmark_items(benchmark, settings.min_match)
    occurrences = items.select(
        "item", "width", posexplode("seeds").alias("place", "seed")
    )
    seed_counts = stage(occurrences.groupBy("seed").count(), "seed-counts")
    bloom_filter = BloomFilter.of(seed_counts, "seed", settings.max_bitmap_bytes)
    (widths,) = items.agg(collect_set("width")).first()

    key = document_key(id_column, text_column).alias("document")
    excerpts = with_batch_columns(
        documents.select(key, text_or_empty(text_column).alias("text")),
        col("text"),
        "excerpt array<bigint>, places array<int>, seeds array<bigint>",
        lambda: _make_excerpt_converter(bloom_filter, widths),
    )
    excerpts = (
        excerpts.drop("text").filter(size("seeds") > 0).dropDuplicates(["document"])
    )
    excerpts = stage(excerpts, "excerpts")

    pairs = (
        excerpts.select("document", explode(array_distinct("seeds")).alias("seed"))
        .join(_select_covering_seeds(occurrences, seed_counts, settings), "seed")
        .select("document", "item")
        .distinct()
        .join(items.drop("seeds"), "item")
        .join(excerpts.drop("seeds"), "document")
    )
    sequences = struct("excerpt", "places", "words", "width")
    tiled = with_batch_columns(pairs, sequences, _TILING_SCHEMA, lambda: _tile_pairs)
    leaks = tiled.filter(col("coverage") >= settings.min_coverage)
    return leaks.select(
        "document", col("item.id").alias("item_id"), "coverage", "tiles"
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def make_converter() -> Converter:
        hash_words = WordHasher()

        def convert(texts: pa.Array) -> list:
            words, offsets = hash_words(texts)
            widths = np.diff(offsets).clip(1, min_match)
            seeds = [
                compute_rolling_hashes(words[a:b], n)
                for (a, b), n in zip(pairwise(offsets), widths)
            ]
            return [list_array(words, offsets), widths, seeds]

        return convert

    key = document_key("item_id", "text")
    text = text_or_empty("text")
    texts = benchmark.select(key.alias("item"), text.alias("text")).distinct()
    schema = "words array<bigint>, width bigint, seeds array<bigint>"
    items = with_batch_columns(texts, col("text"), schema, make_converter)
    return stage(items.drop("text").filter(size("words") > 0), "items")


def _make_excerpt_converter(bloom_filter: BloomFilter, widths: list[int]) -> Converter:
    hash_words = WordHasher()

    def convert(texts: pa.Array) -> list:
        words, offsets = hash_words(texts)
        matches = [np.empty((2, 0), np.int64)]
        covered = np.zeros(len(words), bool)
        for width in widths:
            ngram_hashes = compute_rolling_hashes(words, width)
            starts = np.flatnonzero(bloom_filter.may_hold(ngram_hashes))
            starts = starts[
                starts + width
                <= offsets[np.searchsorted(offsets, starts, side="right")]
            ]
            covered[starts[:, None] + np.arange(width)] = True
            matches.append([starts, ngram_hashes[starts]])
        matches = np.hstack(matches)
        covered_indices = np.flatnonzero(covered)
        match_starts, seeds = matches[:, np.argsort(matches[0])]
        excerpt_offsets = np.searchsorted(covered_indices, offsets)
        positions = covered_indices - np.repeat(offsets[:-1], np.diff(excerpt_offsets))
        return [
            list_array(words[covered_indices], excerpt_offsets),
            list_array(positions.astype(np.int32), excerpt_offsets),
            list_array(seeds, np.searchsorted(match_starts, offsets)),
        ]

    return convert


def _select_covering_seeds(
    occurrences: DataFrame, seed_counts: DataFrame, settings: TilingSettings
) -> DataFrame:
    """Select seeds for each item such that any document leaking it contains at least one."""

    def convert(ranked_lists: pa.Array) -> list:
        selected = []
        for ranked in ranked_lists.to_pylist():
            n_words = len(ranked) + ranked[0]["width"] - 1
            covered = set()
            for n_skipped, entry in enumerate(ranked):
                covered.update(range(entry["place"], entry["place"] + entry["width"]))
                if len(covered) / n_words >= settings.min_coverage:
                    break
            selected.append(list({entry["seed"] for entry in ranked[n_skipped:]}))
        return [selected]

    entries = collect_list(struct("count", "place", "seed", "width"))
    by_count_desc = sort_array(entries, asc=False)
    ranked = (
        occurrences.join(seed_counts, "seed")
        .groupBy("item")
        .agg(by_count_desc.alias("ranked"))
    )
    selected = with_batch_columns(
        ranked, col("ranked"), "seeds array<bigint>", lambda: convert
    )
    return stage(
        selected.select("item", explode("seeds").alias("seed")), "telling-seeds"
    )


def _tile_pairs(pairs: pa.Array) -> list:
    coverages, tilings = [], []
    *lists, widths = pairs.flatten()
    for excerpt, positions, item, min_match in zip(
        *map(_iter_lists, lists), widths.to_pylist()
    ):
        # Insert a non-matching sentinel at each gap in the excerpt so tiles cannot span it.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        positions = np.insert(positions, gaps, -1)
        tiles = find_greedy_tiles(item, np.insert(excerpt, gaps, 0), min_match)
        coverages.append(sum(length for _, _, length in tiles) / len(item))
        tilings.append([(i, int(positions[t]), length) for i, t, length in tiles])
    return [coverages, tilings]


def _iter_lists(lists: pa.Array) -> Iterator[np.ndarray]:
    values, offsets = flat_values(lists)
    return (values[start:stop] for start, stop in pairwise(offsets))
