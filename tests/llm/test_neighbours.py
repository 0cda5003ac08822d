import numpy as np
import pytest

from cashtide.llm import queries_sql
from cashtide.llm.kd_tree import TopK, build_tree, search_tree
from cashtide.llm.neighbours import SearchSettings, quantize_vectors, top_inner_products
from cashtide.llm.queries import nearest_embeddings
from tests.llm.support import with_extra_columns
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.support.plans import recorded_plans, find_column_scans
from tests.support.rows import make_df

EMBEDDINGS = "vec_id bigint, embedding array<double>"


def reference_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), candidate_id)
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        rows += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in top_k
        ]
    return rows


@pytest.mark.parametrize("width", [3, 24])
def test_search_matches_brute_force_across_shards_and_blocks(spark, width):
    points = np.random.default_rng(width).integers(-4, 5, (900, width))
    points[::3] = points[0]
    settings = SearchSettings(
        7, 1000 * width, block_bytes=200 * width, leaf_rows=4, first_wave_shards=3
    )
    with recorded_plans(spark) as new_session:
        session, plans = new_session()
        embeddings_df = make_df(
            session, EMBEDDINGS, list(enumerate((points * 1.0).tolist()))
        )
        vectors_df = quantize_vectors(embeddings_df, scale=1)
        actual_df = top_inner_products(
            vectors_df, vectors_df.filter("id % 20 = 0"), settings
        )
    assert collect_sorted_tuples(actual_df) == reference_top_k(
        dict(enumerate(points.tolist())), range(0, 900, 20), 7
    )

    search_plans = [plan for plan in plans if find_column_scans("points", [plan])]
    assert "".join(plans).count("FlatMapGroupsInArrow") == 1 and len(search_plans) >= 4
    assert not any(
        "Exchange" in plan.partition("MapInArrow")[2] for plan in search_plans
    )


def test_bounding_boxes_and_min_score_prune_most_candidates():
    points = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3)) * 1.0
    ids = np.arange(len(points))
    query = np.array([[3.0, -2, 1]])

    def count_scored(points: np.ndarray, min_score: float) -> int:
        top_k = TopK(np.array([min_score]), 10)
        return search_tree(
            build_tree(points, ids, 32), points, ids, query, np.array([-1]), top_k
        )

    assert 0 < count_scored(points, -np.inf) < len(points) / 50
    assert count_scored(points, 6001.0) == 0
    assert count_scored(np.ones_like(points), -np.inf) <= 32


def test_ignores_invalid_vectors_and_scores_large_vectors_exactly(spark):
    valid = {1: [0.3, -0.3], 2: [2.0**30, 0.25], 3: [2.0**25, 0.75]}
    valid |= {4: [], 5: [1.0] * 5000, -6: [0.0]}
    invalid = [
        (None, [9.0]),
        (7, None),
        (8, [9.0, None]),
        (9, [np.nan]),
        (10, [-np.inf]),
    ]
    embeddings_df = make_df(
        spark, EMBEDDINGS, [*valid.items(), *valid.items(), (1, [5.0]), *invalid]
    )
    vectors_df = quantize_vectors(
        with_extra_columns(embeddings_df, "id vector score shard"), scale=4
    )
    quantized = {
        n: [int(np.floor(4 * x)) for x in vector] for n, vector in valid.items()
    }
    assert collect_sorted_tuples(
        top_inner_products(vectors_df, vectors_df)
    ) == reference_top_k(quantized, sorted(quantized), 10)


def test_raises_when_top_score_overflows_int64(spark):
    vectors_df = quantize_vectors(
        make_df(spark, EMBEDDINGS, [(1, [2.0**32]), (2, [2.0**31])]), scale=1
    )
    with pytest.raises(Exception, match="OverflowError"):
        top_inner_products(vectors_df, vectors_df).collect()


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = quantize_vectors(make_df(spark, EMBEDDINGS, rows), scale=1)
    assert top_inner_products(vectors_df, vectors_df).collect() == []


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.NEAREST_EMBEDDINGS)
    assert_same_rows(nearest_embeddings(spark, sample_dir), expected)
