"""Exact top-k BM25 search with integer scores.

Documents are vectors of term impacts and queries are vectors of term frequencies. The score is
their inner product, which ``norm_buckets`` searches. Queries are processed in bounded-size blocks.
Each block scans the texts once and counts only its own query terms, which keeps the vectors short
and their score bounds tight. Neither texts nor postings are shuffled, so a term that appears in
every document does not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, octet_length, pmod

from cashtide.llm.batches import (
    binary_array,
    flat_bytes,
    flat_values,
    list_array,
    with_batch_columns,
)
from cashtide.llm.frames import text_or_empty
from cashtide.llm.norm_buckets import SparseVectors, TopScores
from cashtide.llm.waves import search_top_k_in_waves
from cashtide.sources.workspace import stage

# Byte lookup table that lowercases ASCII letters and maps delimiters (non-alphanumeric ASCII) to 0.
_TERM_BYTES = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalnum() else 0
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)


@dataclass(frozen=True)
class BM25Settings:
    """Settings for top-``k`` BM25 search, with k1 in tenths and b as a percentage.

    The four sizes affect performance only, not results: query text per block, documents in the
    first wave, term count bytes that a task sorts at once, and vectors per bucket.
    """

    k: int = 10
    k1_tenths: int = 8
    b_percent: int = 75
    block_bytes: int = 4 << 20
    first_wave_rows: int = 200_000
    shard_bytes: int = 8 << 20
    bucket_rows: int = 2048

    def __post_init__(self) -> None:
        sizes = (
            self.block_bytes,
            self.first_wave_rows,
            self.shard_bytes,
            self.bucket_rows,
        )
        if (
            min(self.k, *sizes) < 1
            or self.k1_tenths < 0
            or not 0 <= self.b_percent <= 100
        ):
            raise ValueError(
                "k and all sizes must be positive, k1 not negative and b a percentage"
            )


@dataclass(frozen=True)
class CorpusStatistics:
    """Number of documents with at least one term, total term occurrences, and IDF weights."""

    n_documents: int
    n_terms: int
    weights: np.ndarray

    def impacts(
        self, counts: SparseVectors, doc_lengths: np.ndarray, settings: BM25Settings
    ) -> SparseVectors:
        """Compute each term's length-normalized BM25 score contribution, dropping zeros."""
        unique_lengths, inverse = np.unique(doc_lengths, return_inverse=True)
        b = settings.b_percent
        n_terms = max(self.n_terms, 1)
        length_norms = [
            100 - b + b * length * self.n_documents // n_terms
            for length in unique_lengths.tolist()
        ]
        length_norms = np.array(length_norms, np.int64)[inverse[counts.owners()]]
        saturated_tf = (
            10**9
            * counts.values
            // (1000 * counts.values + settings.k1_tenths * length_norms)
        )
        impacts = self.weights[counts.terms] * saturated_tf
        nonzero = np.flatnonzero(impacts)
        offsets = np.searchsorted(nonzero, counts.bounds)
        return SparseVectors(offsets, counts.terms[nonzero], impacts[nonzero])


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    settings: BM25Settings = BM25Settings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the top-k documents per query: ``item_id``, 1-based ``rank``, document id, ``score``.

    ``queries`` must have ``item_id`` and ``text`` columns. The full text is tokenized into runs of
    ASCII alphanumeric and non-ASCII characters, lowercasing only A to Z. A term's IDF weight is
    ``floor(1000 ln((2N + 2) / (2df + 1)))``, where df is its document frequency and N is the number
    of documents with at least one term. Each occurrence in the query adds that weight times the
    saturated term frequency in millionths. Only positive scores are returned, with ties broken by
    smallest id.

    Null and empty texts have no terms. Documents are not deduplicated, so duplicate rows can take
    several ranks. Rows with a null id count toward the statistics but are never returned. Distinct
    texts with the same ``item_id``, including null, are combined into one query. Other columns are
    ignored. The result is empty if either input is empty.
    """
    texts = documents.select(col(id_column).cast("long"), text_or_empty(text_column))
    texts = texts.toDF("id", "text")
    query_texts = queries.select(
        "item_id", text_or_empty("text").alias("text")
    ).distinct()
    (total_bytes,) = query_texts.agg(
        F.sum(octet_length("text") + 16 * settings.k)
    ).first()
    n_blocks = (total_bytes or 0) // settings.block_bytes + 1
    query_texts = query_texts.withColumn(
        "block", pmod(F.hash("item_id"), lit(n_blocks))
    )
    query_texts = stage(query_texts, "queries", "block")
    ranked_blocks = (
        _rank_block(
            texts, query_texts.filter(col("block") == block).toArrow(), settings
        )
        for block in range(n_blocks)
    )
    return reduce(DataFrame.union, ranked_blocks).toDF(
        "item_id", "rank", id_column, "score"
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts and return the flattened terms and the number of terms per text."""
    data, offsets = flat_bytes(texts)
    normalized = _TERM_BYTES[data]
    in_term = normalized != 0
    is_boundary = np.diff(in_term, prepend=False, append=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_term = in_term[boundaries[:-1]]
    term_offsets = np.cumulative_sum(np.diff(boundaries)[is_term], include_initial=True)
    return binary_array(normalized[in_term], term_offsets), np.diff(
        np.searchsorted(boundaries[:-1][is_term], offsets)
    )


def count_terms(
    terms: pa.Array, row_indices: np.ndarray, n_rows: int, vocabulary: pa.Array
) -> SparseVectors:
    """Build a sparse term frequency vector for each row, ignoring out-of-vocabulary terms."""
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    keys, counts = np.unique(
        (row_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(keys >> 32, np.arange(n_rows + 1))
    return SparseVectors(offsets, keys.astype(np.int32), counts)


def _rank_block(
    texts: DataFrame, query_block: pa.Table, settings: BM25Settings
) -> DataFrame:
    encoded_ids = query_block["item_id"].combine_chunks().dictionary_encode("encode")
    item_ids, (terms, lengths) = encoded_ids.dictionary, split_terms(
        query_block["text"].combine_chunks()
    )
    query_indices = np.repeat(encoded_ids.indices.to_numpy().astype(int), lengths)
    vocabulary = terms.unique()
    queries = count_terms(terms, query_indices, len(item_ids), vocabulary)

    term_counts = _count_document_terms(texts, vocabulary)
    statistics = _compute_corpus_statistics(term_counts, len(vocabulary))

    def search(
        batches: Iterator[pa.RecordBatch], thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        top_k = TopScores(queries, thresholds, settings.k)
        for shard in _iter_shards(batches, settings.shard_bytes):
            (term_ids, offsets), (counts, _) = map(
                flat_values, (shard["terms"], shard["counts"])
            )
            counts = SparseVectors(offsets, term_ids, counts.astype(np.int64))
            impacts = statistics.impacts(counts, shard["size"].to_numpy(), settings)
            top_k.search(shard["id"].to_numpy(), impacts, settings.bucket_rows)
        return top_k.hits()

    n_splits = statistics.n_documents // settings.first_wave_rows + 1
    return search_top_k_in_waves(term_counts, n_splits, search, item_ids, settings.k)


def _count_document_terms(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Compute each document's length in terms (``size``) and ``counts`` of vocabulary ``terms``."""

    def convert(batch: pa.Array) -> list:
        terms, doc_lengths = split_terms(batch)
        row_indices = np.repeat(np.arange(len(batch)), doc_lengths)
        counts = count_terms(terms, row_indices, len(batch), vocabulary)
        flat_columns = counts.terms, counts.values.astype(np.int32)
        return [
            doc_lengths,
            *(list_array(values, counts.bounds) for values in flat_columns),
        ]

    schema = "size bigint, terms array<int>, counts array<int>"
    term_counts = with_batch_columns(texts, col("text"), schema, lambda: convert)
    return stage(term_counts.drop("text"), "term-counts")


def _compute_corpus_statistics(
    term_counts: DataFrame, vocabulary_size: int
) -> CorpusStatistics:
    n_docs, n_terms = term_counts.agg(count_if(col("size") > 0), F.sum("size")).first()
    doc_freqs = (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    idf_weights = np.zeros(vocabulary_size, np.int64)
    idf_weights[doc_freqs["term"].to_numpy()] = [
        floor(1000 * log((2 * n_docs + 2) / (2 * freq + 1)))
        for freq in doc_freqs["count"].to_pylist()
    ]
    return CorpusStatistics(n_docs, n_terms or 0, idf_weights)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Drop rows with null ids and combine a task's batches into shards of about ``shard_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch.filter(batch["id"].is_valid()))
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= shard_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
