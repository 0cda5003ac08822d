"""A document quality classifier, co-trained on a few labels and a large unlabelled corpus.

Follows Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training", 1998. One
logistic regression uses text features and another uses page metadata. In each round, each model
pseudo-labels the unlabelled documents it is confident about, and the other trains on them.

The models are fitted on a bounded sample of the true labels, but pseudo-labels come from all
documents. Tasks reduce them to the sufficient statistics of a quadratic bound on the logistic loss
(Jaakkola and Jordan, 2000), so each round is a single scan with a fixed-size result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when, xxhash64

from cashtide.llm.batches import Converter, with_batch_columns
from cashtide.llm.frames import text_or_empty
from cashtide.llm.quality_views import (
    METADATA_COLUMNS,
    VIEW_COLUMNS,
    build_design_matrices,
    has_words,
    metadata_view,
    text_describer,
)
from cashtide.sources.workspace import stage

# Every Nth labelled document of each class is held out to calibrate the view models.
_CALIBRATION_STRIDE = 4
_SCORE_SCHEMA = (
    "text_score double, metadata_score double, quality_score double, keep boolean"
)


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    ``exchanges`` is the number of rounds, and ``max_labelled`` caps the labelled sample size. A
    view pseudo-labels a document if it reduces the error probability, relative to the base rate,
    by at least the fraction ``confidence``. The total weight of the pseudo-labels is at most
    ``pseudo_weight`` times that of the sample. ``ridges`` holds the L2 penalties of the text and
    metadata models.
    """

    exchanges: int = 3
    max_labelled: int = 20_000
    confidence: float = 0.9
    pseudo_weight: float = 0.5
    ridges: tuple[float, float] = (0.01, 10.0)

    def __post_init__(self) -> None:
        if self.max_labelled < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "the sample needs a row, and the confidence must be within 0 and 1"
            )


@dataclass(frozen=True)
class ViewModel:
    """A logistic regression model, with the intercept and slope that calibrate its margins."""

    weights: np.ndarray
    calibration: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        return self.calibration[0] + self.calibration[1] * (matrix @ self.weights)


@dataclass(frozen=True)
class QualityModel:
    """The co-trained text and metadata models.

    ``pseudo_labels`` holds the number of pseudo-labels each view received in each round.
    """

    views: Sequence[ViewModel]
    base_log_odds: float
    pseudo_labels: Sequence[tuple[int, int]] = ()

    def score(self, features: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Replace the two view columns with per-view scores, ``quality_score`` and ``keep``.

        The views are treated as independent evidence, and the threshold is inclusive. Text that is
        null or has no words scores 0. Rows are scored independently regardless of id, and existing
        columns with the same names as the outputs are overwritten.
        """

        def score_batch(views: pa.Array) -> list:
            return self._scores(*views.flatten(), threshold)

        scored = with_batch_columns(
            features, struct(*VIEW_COLUMNS), _SCORE_SCHEMA, lambda: score_batch
        )
        return scored.drop(*VIEW_COLUMNS)

    def score_documents(
        self,
        documents: DataFrame,
        threshold: float = 0.5,
        text_column: str = "text",
        metadata_columns: Sequence[str] = METADATA_COLUMNS,
    ) -> DataFrame:
        """Add the outputs of ``score`` to raw documents, extracting features in the same pass."""

        def make_converter() -> Converter:
            extract_features = text_describer()
            return lambda rows: self._scores(
                *extract_features(rows.field(0)), rows.field(1), threshold
            )

        inputs = struct(
            text_or_empty(text_column), metadata_view(documents, metadata_columns)
        )
        return with_batch_columns(documents, inputs, _SCORE_SCHEMA, make_converter)

    def _scores(
        self, text_views: pa.Array, metadata_views: pa.Array, threshold: float
    ) -> list:
        matrices = build_design_matrices(text_views, metadata_views)
        text_logits, metadata_logits = (
            view.log_odds(x) for view, x in zip(self.views, matrices)
        )
        text_logits[~has_words(matrices[0])] = -np.inf
        combined_logits = text_logits + metadata_logits - self.base_log_odds
        scores = [
            _sigmoid(logits).round(6)
            for logits in (text_logits, metadata_logits, combined_logits)
        ]
        return [*scores, scores[-1] >= threshold]


def build_training_table(
    features: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "quality",
    more: Sequence[str] = (),
) -> DataFrame:
    """Left-join labels to the output of ``with_feature_views`` and stage the result.

    The table holds the id, both views, ``label`` and the extra columns in ``more``. Valid labels
    are 0 and 1. A row is unlabelled if its id is null, has no valid label or has conflicting ones.
    """
    label = col(label_column).cast("int")
    consistent_label = when(F.min(label) == F.max(label), F.min(label))
    labels_by_id = (
        labels.filter(label.isin(0, 1))
        .groupBy(id_column)
        .agg(consistent_label.alias("label"))
    )
    views = features.select(id_column, *VIEW_COLUMNS, *more)
    return stage(views.join(labels_by_id, id_column, "left"), "quality-views")


def co_train(
    table: DataFrame, settings: CoTrainingSettings = CoTrainingSettings()
) -> QualityModel:
    """Co-train the text and metadata models on the output of ``build_training_table``.

    Unless both classes are present, training is skipped and the model predicts the smoothed base
    rate, which is 0.5 when there are no labels or rows.
    """
    matrices, labels, n_unlabelled = _sample_labelled_rows(table, settings.max_labelled)
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    views = [
        ViewModel(np.zeros(x.shape[1]), np.array([base_log_odds, 0])) for x in matrices
    ]
    if len(np.unique(labels)) < 2:
        return QualityModel(views, base_log_odds)

    weight = settings.pseudo_weight * len(labels) / max(n_unlabelled, len(labels))
    accumulators, pseudo_label_counts = _init_accumulators(views), []
    while True:
        views = [
            _fit_view(
                x, labels, ridge, weight * stats[:-1], view.weights, base_log_odds
            )
            for x, ridge, stats, view in zip(
                matrices, settings.ridges, accumulators, views
            )
        ]
        model = QualityModel(views, base_log_odds, tuple(pseudo_label_counts))
        if len(pseudo_label_counts) >= settings.exchanges or not n_unlabelled:
            return model
        accumulators = _aggregate_pseudo_label_stats(table, model, settings.confidence)
        pseudo_label_counts.append(
            tuple(round(stats[-1, -1]) for stats in accumulators)
        )


def _sample_labelled_rows(
    table: DataFrame, limit: int
) -> tuple[list[np.ndarray], np.ndarray, int]:
    """Sample and order labelled rows by hash, so the result is independent of partitioning."""
    n_rows, n_labelled = table.agg(count("*"), count("label")).first()
    labelled = table.filter(isnotnull("label")).withColumn(
        "draw", xxhash64("*") / 2.0**64 + 0.5
    )
    labelled = labelled.filter(col("draw") <= limit / max(n_labelled, 1))
    sample = (
        labelled.select(*VIEW_COLUMNS, "label", "draw")
        .orderBy("draw")
        .limit(limit)
        .toArrow()
    )
    matrices = build_design_matrices(
        *(sample[name].combine_chunks() for name in VIEW_COLUMNS)
    )
    non_empty = has_words(matrices[0])
    return (
        [x[non_empty] for x in matrices],
        sample["label"].to_numpy()[non_empty],
        n_rows - n_labelled,
    )


def _init_accumulators(views: Sequence[ViewModel]) -> list[np.ndarray]:
    """Return a zeroed statistics matrix per view.

    Each holds the Hessian, the linear term as an extra column, and the count in the last cell.
    """
    return [np.zeros((len(view.weights) + 1,) * 2) for view in views]


def _aggregate_pseudo_label_stats(
    table: DataFrame, model: QualityModel, confidence: float
) -> list:
    n_partitions = table.sparkSession.sparkContext.defaultParallelism
    unlabelled = (
        table.filter(isnull("label")).select(*VIEW_COLUMNS).coalesce(n_partitions)
    )
    accumulate_stats = partial(
        _accumulate_pseudo_label_stats, model=model, confidence=confidence
    )
    cells = unlabelled.mapInArrow(
        accumulate_stats, "view bigint, cell bigint, value double"
    )
    totals = cells.groupBy("view", "cell").agg(F.sum("value")).toArrow()
    view, cell, value = (column.to_numpy() for column in totals.columns)
    accumulators = _init_accumulators(model.views)
    for student, stats in enumerate(accumulators):
        stats.flat[cell[view == student]] = value[view == student]
    return accumulators


def _accumulate_pseudo_label_stats(
    batches: Iterator[pa.RecordBatch], model: QualityModel, confidence: float
) -> Iterator[pa.RecordBatch]:
    base_rate = _sigmoid(model.base_log_odds)
    accumulators = _init_accumulators(model.views)
    for batch in batches:
        matrices = build_design_matrices(*batch.columns)
        for student, teacher in ((0, 1), (1, 0)):
            probs = _sigmoid(model.views[teacher].log_odds(matrices[teacher]))
            is_positive = 1 - probs <= (1 - confidence) * (1 - base_rate)
            is_confident = (
                is_positive | (probs <= (1 - confidence) * base_rate)
            ) & has_words(matrices[0])
            x = matrices[student][is_confident]
            margin = np.abs(x @ model.views[student].weights) + 1e-9
            accumulators[student][:-1, :-1] += (
                x.T * (np.tanh(margin / 2) / (2 * margin))
            ) @ x
            accumulators[student][:, -1] += [
                *(x.T @ (is_positive[is_confident] - 0.5)),
                len(x),
            ]
    for student, stats in enumerate(accumulators):
        cells = np.flatnonzero(stats)
        columns = {
            "view": np.full(len(cells), student),
            "cell": cells,
            "value": stats.flat[cells],
        }
        yield pa.record_batch(columns)


def _fit_view(
    x: np.ndarray,
    y: np.ndarray,
    ridge: float,
    pseudo_stats: np.ndarray,
    initial_weights: np.ndarray,
    base_log_odds: float,
) -> ViewModel:
    """Fit a view model on a training split and calibrate it on the holdout with Platt scaling.

    If a class has too few rows for a holdout, its rows are used for both training and calibration.
    """
    train_mask = np.ones(len(y), bool)
    calibration_mask = np.zeros(len(y), bool)
    for class_indices in (np.flatnonzero(y == 0), np.flatnonzero(y == 1)):
        holdout = class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
        (
            train_mask[holdout],
            calibration_mask[holdout if len(holdout) else class_indices],
        ) = (False, True)

    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)]) + pseudo_stats[:, :-1]
    weights = _fit_logistic_regression(
        x[train_mask], y[train_mask], penalty, pseudo_stats[:, -1], initial_weights
    )

    margins = x[calibration_mask] @ weights
    is_positive = y[calibration_mask] == 1
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    x_calibration = np.column_stack([np.ones(len(margins)), margins])
    calibration = _fit_logistic_regression(
        x_calibration, targets, np.diag([1e-6, 1.0]), np.zeros(2), np.zeros(2)
    )
    return ViewModel(
        weights, calibration if calibration[1] > 0 else np.array([base_log_odds, 0])
    )


def _fit_logistic_regression(
    x: np.ndarray,
    y: np.ndarray,
    penalty: np.ndarray,
    linear_term: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise logistic loss plus ``w'(penalty)w / 2 - w'(linear_term)`` by damped Newton steps."""

    def loss(w: np.ndarray) -> float:
        margins = x @ w
        return (
            np.logaddexp(0, margins).sum()
            - y @ margins
            + w @ penalty @ w / 2
            - w @ linear_term
        )

    weights = initial_weights
    for _ in range(100):
        p = _sigmoid(x @ weights)
        gradient = x.T @ (p - y) + penalty @ weights - linear_term
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
