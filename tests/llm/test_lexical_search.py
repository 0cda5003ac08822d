"""Tests for BM25 ranked search. All documents and queries are synthetic."""

import re
from collections import Counter
from math import floor, log
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtide.llm import queries_sql
from cashtide.llm.lexical_search import BM25Settings, rank_documents, split_terms
from cashtide.llm.norm_buckets import SparseVectors, TopScores
from cashtide.llm.queries import benchmark_search
from tests.llm.support import ascii_lower, documents, generate_text, with_extra_columns
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.support.rows import make_df

QUERIES = "item_id bigint, text string"


def plain_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text or "")
    )


def reference_ranking(
    rows: list[tuple], items: list[tuple], k: int = 10
) -> list[tuple]:
    term_counts = [
        (doc_id, terms)
        for doc_id, text in rows
        if (terms := Counter(plain_terms(text)))
    ]
    n_docs = len(term_counts)
    total_length = sum(terms.total() for _, terms in term_counts)
    doc_freqs = Counter(term for _, terms in term_counts for term in terms)

    def score_term(term: str, terms: Counter) -> int:
        idf = floor(1000 * log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        length_norm = 25 + 75 * terms.total() * n_docs // total_length
        return idf * (10**9 * terms[term] // (1000 * terms[term] + 8 * length_norm))

    ranking = []
    for item_id, text in items:
        scores = sorted(
            (-sum(score_term(term, terms) for term in plain_terms(text)), doc_id)
            for doc_id, terms in term_counts
            if doc_id is not None
        )
        top_k = enumerate(scores[:k], start=1)
        ranking += [
            (item_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k if score
        ]
    return ranking


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(matrix)
    row_offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
    return SparseVectors(row_offsets, terms, matrix[rows, terms])


@given(st.lists(st.text("aZ9 _-\0\x7féÉ \U0001f4b8"), max_size=5))
def test_split_terms_matches_regex_tokenizer(texts):
    terms, sizes = split_terms(pa.array(["cut off", *texts])[1:])
    assert terms.cast(pa.string()).to_pylist() == sum(map(plain_terms, texts), [])
    assert sizes.tolist() == [len(plain_terms(text)) for text in texts]


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    largest=st.sampled_from([1, 3, 2**55]),
    bucket_rows=st.integers(1, 40),
    k=st.integers(1, 6),
)
def test_pruning_preserves_exact_top_k_including_ties(seed, largest, bucket_rows, k):
    rng = np.random.default_rng(seed)
    values = rng.integers(max(1, largest - 2), largest + 1, (60, 8))
    vectors = values * (rng.random((60, 8)) < 0.3)
    queries = rng.integers(-2, 4, (5, 8)).clip(0)
    ids = rng.permutation(60)
    top_k = TopScores(to_sparse_vectors(queries), np.zeros(5, int), k)
    for shard in (slice(0, 25), slice(25, 60)):
        top_k.search(ids[shard], to_sparse_vectors(vectors[shard]), bucket_rows)
    assert list(zip(*top_k.hits())) == [
        (query, ids[row], scores[row])
        for query, scores in enumerate(queries @ vectors.T)
        for row in np.lexsort((ids, -scores))[:k]
        if scores[row]
    ]


def test_norm_and_coordinate_pruning_skip_most_buckets_and_rescoring():
    rng = np.random.default_rng(0)
    scales = rng.lognormal(8, 1.5, (20_000, 1))
    vectors = (
        scales * rng.random((20_000, 50)) * (rng.random((20_000, 50)) < 0.2)
    ).astype(int)
    queries = to_sparse_vectors((rng.random((20, 50)) < 0.2).astype(int))

    def get_search_stats(min_score: int) -> Counter:
        top_k = TopScores(queries, np.full(20, min_score), 10)
        top_k.search(np.arange(len(vectors)), to_sparse_vectors(vectors), 500)
        return top_k.work

    stats = get_search_stats(0)
    assert 0 < 10 * stats["rescored"] < stats["opened"] < stats["offered"] / 10
    assert get_search_stats(10**9)["opened"] == 0


def test_ranking_matches_brute_force_across_blocks_waves_shards_and_buckets(
    spark, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rng = Random(2)
    words = generate_text(0, 150).split()

    def sample_text(max_words: int) -> str:
        zipf_weights = [1 / rank for rank in range(1, 151)]
        return " ".join(
            [
                "everywhere",
                *rng.choices(words, zipf_weights, k=rng.randint(0, max_words)),
            ]
        )

    duplicate_text = sample_text(20)
    rows = [
        (n * 37 % 401, duplicate_text if n % 3 == 0 else sample_text(60))
        for n in range(400)
    ]
    items = list(
        enumerate([duplicate_text, "everywhere", *(sample_text(8) for _ in range(12))])
    )
    bm25_settings = BM25Settings(
        7, block_bytes=1500, first_wave_rows=60, shard_bytes=4000, bucket_rows=8
    )
    docs_df = documents(spark, rows).repartition(9)
    actual_df = rank_documents(docs_df, make_df(spark, QUERIES, items), bm25_settings)
    assert collect_sorted_tuples(actual_df) == reference_ranking(rows, items, 7)


def test_ranking_handles_edge_case_documents_and_queries(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "Apple pie"),
        (4, "apple_PIE"),
        (4, "apple_PIE"),
    ]
    rows += [
        (-5, "ÉCLAIR éclair"),
        (6, f"{generate_text(0, 900_000)} needle"),
        (6, "pie"),
    ]
    items = [
        (None, "éclair"),
        (1, "apple apple"),
        (1, "apple apple"),
        (1, "pie"),
        (2, None),
    ]
    items += [(3, "unheard"), (4, "NEEDLE")]
    docs_df = with_extra_columns(
        documents(spark, rows), "id score rank size terms item_id"
    )
    queries_df = with_extra_columns(
        make_df(spark, QUERIES, items), "block doc_id query"
    )
    merged_items = [(None, "éclair"), (1, "apple apple pie"), (4, "needle")]
    assert collect_sorted_tuples(
        rank_documents(docs_df, queries_df)
    ) == reference_ranking(rows, merged_items)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_returns_no_hits_when_documents_or_queries_have_no_terms(spark, rows, items):
    assert (
        rank_documents(documents(spark, rows), make_df(spark, QUERIES, items)).collect()
        == []
    )


def test_benchmark_search_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.BENCHMARK_SEARCH)
    assert len(expected) == 400
    assert_same_rows(benchmark_search(spark, sample_dir), expected)
