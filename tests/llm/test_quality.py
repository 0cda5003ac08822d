"""Tests for the quality classifier on synthetic prose and spam, and on held-out sample labels."""

import numpy as np
import pytest
from pyspark.sql.functions import isnull, xxhash64

from cashtide.llm.quality import CoTrainingSettings, co_train, build_training_table
from cashtide.llm.quality_views import (
    VIEW_COLUMNS,
    build_design_matrices,
    with_feature_views,
)
from cashtide.llm.queries import document_quality, read_corpus_table
from tests.llm.support import documents, generate_text, with_extra_columns
from tests.support.compare import records, collect_sorted_tuples
from tests.support.rows import make_df

LABELS = "doc_id bigint, quality int"


def test_predicts_held_out_labels_with_calibrated_scores(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    features_df = with_feature_views(read_corpus_table(spark, sample_dir, "documents"))
    model = co_train(
        build_training_table(features_df, labels_df.filter("doc_id % 3 > 0"))
    )
    held_out = records(
        model.score(features_df).join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    )
    y_true, y_pred, y_score = (
        np.array([row[name] for row in held_out])
        for name in ("quality", "keep", "quality_score")
    )
    assert y_pred[y_true == 1].mean() >= 0.98 and y_pred[y_true == 0].mean() <= 0.1
    assert np.mean((y_score - y_true) ** 2) < 0.02


def test_text_view_learns_unlabelled_spam_type_from_metadata_pseudo_labels(spark):
    def generate_spam(n: int) -> str:
        """Return symbol-heavy text for labelled IDs and repetitive text for the rest."""
        return (
            generate_text(n, 60).replace(" ", "$ ")
            if n < 800
            else " ".join([generate_text(n, 15)] * 4)
        )

    rows = [(n, generate_text(n, 60), "en", "library", 1) for n in range(600)]
    rows += [(n, generate_spam(n), "xx", "farm", 1) for n in range(600, 1200)]
    labels_df = make_df(spark, LABELS, [(n, int(n < 600)) for n in range(400, 800)])
    train_df = build_training_table(
        with_feature_views(documents(spark, rows)), labels_df
    )
    texts = {
        n: generate_spam(n) if n % 2 else generate_text(n, 60)
        for n in range(2000, 2060)
    }
    test_df = with_feature_views(
        documents(spark, [(*row, "fr", "new", 1) for row in texts.items()])
    )

    def count_errors(model) -> int:
        return model.score(test_df).filter("keep = (doc_id % 2 = 1)").count()

    baseline = co_train(train_df, CoTrainingSettings(exchanges=0))
    co_trained = co_train(train_df)
    assert (
        len(co_trained.pseudo_labels) == 3
        and min(map(min, co_trained.pseudo_labels)) > 300
    )
    assert count_errors(co_trained) == 0 and count_errors(baseline) >= 20


def reference_logistic_regression(
    x, y, ridge: list, pseudo_x=None, pseudo_y=None, weights=None
) -> np.ndarray:
    """Fit by iteratively reweighted least squares. Pseudo-labelled rows have fixed weights and targets."""
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        blocks = [
            (x, x @ w + (y - p) / (p * (1 - p)), p * (1 - p)),
            (np.eye(len(w)), 0 * w, ridge),
        ]
        blocks += [] if pseudo_x is None else [(pseudo_x, pseudo_y, weights)]
        design, targets, row_weights = (np.concatenate(part) for part in zip(*blocks))
        w = np.linalg.solve(
            design.T * row_weights @ design, design.T * row_weights @ targets
        )
    return w


def reference_co_training(
    views: list, y: np.ndarray, settings: CoTrainingSettings
) -> np.ndarray:
    """Return each row's co-training score without pre-aggregation. Labelled rows must come first."""
    n = len(y)
    base_rate = (y.sum() + 1) / (len(y) + 2)
    holdout_idx = np.sort(
        np.concatenate([np.flatnonzero(y == label)[3::4] for label in (0, 1)])
    )
    train_idx = np.setdiff1d(range(n), holdout_idx)
    smoothing = 1 / (np.bincount(y[holdout_idx]) + 2)[y[holdout_idx]]
    log_odds, pseudo_data = [None, None], [(), ()]
    for _ in range(settings.exchanges + 1):
        margins = []
        for view, (x, ridge) in enumerate(zip(views, settings.ridges)):
            ridges = [1e-6] + [ridge] * (x.shape[1] - 1)
            margins.append(
                x
                @ reference_logistic_regression(
                    x[train_idx], y[train_idx], ridges, *pseudo_data[view]
                )
            )
            platt_x = np.column_stack([np.ones(len(x)), margins[view]])
            log_odds[view] = platt_x @ reference_logistic_regression(
                platt_x[holdout_idx], abs(y[holdout_idx] - smoothing), [1e-6, 1]
            )
        for student, teacher in ((0, 1), (1, 0)):
            probs = 1 / (1 + np.exp(-log_odds[teacher]))
            tolerance = 1 - settings.confidence
            is_confident = (1 - probs <= tolerance * (1 - base_rate)) | (
                probs <= tolerance * base_rate
            )
            confident_idx = n + np.flatnonzero(is_confident[n:])
            curvature = np.tanh(margins[student][confident_idx] / 2) / (
                2 * margins[student][confident_idx]
            )
            weights = curvature * settings.pseudo_weight * n / (len(probs) - n)
            pseudo_data[student] = (
                views[student][confident_idx],
                (probs[confident_idx].round() - 0.5) / curvature,
                weights,
            )
    return 1 / (1 + base_rate / (1 - base_rate) * np.exp(-log_odds[0] - log_odds[1]))


def test_scores_match_single_node_co_training(spark):
    rows = [
        (n, generate_text(n, 40), "en", f"shelf{n % 3}", 1) for n in range(0, 900, 2)
    ]
    rows += [
        (n, generate_text(n, 10 + n % 20) * 3, "xx", f"farm{n % 3}", 1)
        for n in range(1, 900, 2)
    ]
    labels_df = make_df(spark, LABELS, [(n, 1 - n % 2) for n in range(300)])
    train_df = build_training_table(
        with_feature_views(documents(spark, rows)), labels_df
    )
    model = co_train(train_df)
    assert min(map(min, model.pseudo_labels)) > 100

    arrow_table = train_df.orderBy(
        isnull("label"), xxhash64(*train_df.columns)
    ).toArrow()
    views = build_design_matrices(
        *(arrow_table[name].combine_chunks() for name in VIEW_COLUMNS)
    )
    expected = reference_co_training(
        views, arrow_table["label"][:300].to_numpy(), CoTrainingSettings()
    )
    actual = dict(
        collect_sorted_tuples(model.score(train_df).select("doc_id", "quality_score"))
    )
    assert [actual[n] for n in arrow_table["doc_id"].to_pylist()] == pytest.approx(
        expected, abs=2e-6
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rows = [
        (n, generate_text(n, 50) if n % 2 else "buy!! " * (20 + n), "en", "a", 300)
        for n in range(60)
    ]
    edge_cases = [
        (60, None),
        (61, ""),
        (62, "?! ..."),
        (None, generate_text(0, 50)),
        (1, generate_text(1, 50), "en"),
    ]
    edge_cases.append((63, "buy!! " * 1_000_000, None, "é", -1))
    labels = [
        *((n, n % 2) for n in range(40)),
        (1, 1),
        (2, 1),
        (None, 0),
        (41, None),
        (43, 7),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows + edge_cases), "label keep text_view draw"
    )
    features_df = with_feature_views(docs_df)
    train_df = build_training_table(features_df, make_df(spark, LABELS, labels))
    assert train_df.filter("label IS NOT NULL").count() == 40
    model = co_train(train_df)
    scored_df = model.score(features_df)
    single_pass_df = model.score_documents(docs_df).select("doc_id", "quality_score")
    assert collect_sorted_tuples(single_pass_df) == collect_sorted_tuples(
        scored_df.select("doc_id", "quality_score")
    )
    assert collect_sorted_tuples(scored_df.filter("keep").select("doc_id")) == [
        (n,) for n in (None, 1, *range(1, 60, 2))
    ]
    assert (
        collect_sorted_tuples(
            scored_df.filter("doc_id BETWEEN 60 AND 62").select("quality_score")
        )
        == [(0,)] * 3
    )
    assert collect_sorted_tuples(scored_df.groupBy("label").count()) == [("extra", 66)]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    features_df = with_feature_views(
        documents(spark, [(n, generate_text(n, 9)) for n in range(3)])
    )
    scored_df = co_train(
        build_training_table(features_df, make_df(spark, LABELS, labels))
    ).score(features_df)
    assert (
        collect_sorted_tuples(scored_df.select("quality_score", "keep"))
        == [(score, True)] * 3
    )


def test_empty_input_returns_no_scores(spark):
    train_df = build_training_table(
        with_feature_views(documents(spark, [])), make_df(spark, LABELS, [(1, 1)])
    )
    assert co_train(train_df).score(train_df).collect() == []


def test_scores_do_not_depend_on_partitioning(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        repartitioned = read_corpus_table(spark, tiny_dir, name).repartition(5)
        repartitioned.write.parquet(str(tmp_path / f"{name}.parquet"))
    baseline, repartitioned = (
        collect_sorted_tuples(document_quality(spark, path))
        for path in (tiny_dir, str(tmp_path))
    )
    assert repartitioned == [pytest.approx(row, abs=2e-6) for row in baseline]
