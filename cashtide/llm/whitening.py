"""Embedding whitening using shifted CholeskyQR (Fukaya et al., 2020).

The centred vectors X are factorised as QR without materialising Q. In each pass, tasks solve their
rows against the triangular factors computed so far and accumulate the Gram matrix of the result.
Its Cholesky decomposition gives the next factor, with a small diagonal shift to prevent numerical
breakdown. The product of the factors has the same singular values and principal axes as X.

Eigendecomposition of the covariance matrix loses all precision once the standard deviations differ
by a factor of 1e8, whereas this method tolerates about 1e13. Typical data needs two passes. Vectors
are never shuffled, and each pass collects only one width-by-width matrix to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, forall, posexplode, size, struct

from cashtide.llm.batches import iter_bounded_slices, list_array, with_batch_columns

_EPSILON = np.finfo(float).eps
# Singular values below this fraction of the largest are treated as rounding error.
_NOISE = 256 * _EPSILON


@dataclass(frozen=True)
class Centre:
    """The mean as an estimate plus a correction, to preserve precision under a large offset."""

    rough: np.ndarray
    correction: np.ndarray

    def subtract_from(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.rough) - self.correction


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening transform fitted on ``n`` vectors in ``passes`` Gram matrix passes.

    Each component has a unit row vector in ``axes``, a population standard deviation in ``spreads``
    and an explained variance ratio in ``explained``. Components are sorted by descending variance,
    and the largest-magnitude entry of each axis is positive.
    """

    n: int
    centre: Centre
    axes: np.ndarray
    spreads: np.ndarray
    explained: np.ndarray
    passes: int

    def whole_sums(self) -> list[int]:
        """Return the exact sum of each dimension, assuming integer-valued vectors."""
        mean_parts = zip(self.centre.rough.tolist(), self.centre.correction.tolist())
        return [
            round(self.n * (Fraction(estimate) + Fraction(correction)))
            for estimate, correction in mean_parts
        ]

    def whiten(self, matrix: np.ndarray) -> np.ndarray:
        return self.centre.subtract_from(matrix) @ self.axes.T / self.spreads

    def apply(self, df: DataFrame, vector_column: str = "embedding") -> DataFrame:
        """Add a ``whitened`` column to any DataFrame, dropping rows with invalid vectors.

        Duplicate rows and input columns are preserved. An existing ``whitened`` column is replaced.
        """

        def whiten_batch(vectors: pa.Array) -> list:
            whitened = self.whiten(_to_matrix(vectors))
            return [
                list_array(
                    whitened.ravel(), np.arange(len(vectors) + 1) * whitened.shape[1]
                )
            ]

        valid_df = _filter_finite_vectors(df, vector_column).filter(
            size(vector_column) == self.axes.shape[1]
        )
        vectors = col(vector_column).cast("array<double>")
        return with_batch_columns(
            valid_df, vectors, "whitened array<double>", lambda: whiten_batch
        )

    def identity_error(self, df: DataFrame, vector_column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        This takes a separate pass over the data. It measures rounding error on the training data
        and drift on any other data. The result is 0 if there are no rows or no components.
        """
        n_components, width = self.axes.shape
        gram, sums, n = _compute_moments(
            _select_valid_vectors(df, vector_column, width), self.whiten, n_components
        )
        if not n:
            return 0.0
        covariance = gram / n - np.outer(sums / n, sums / n)
        return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def fit_whitening(
    df: DataFrame, vector_column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model on the valid vectors, keeping the top ``components`` (default: all).

    The input is scanned once per pass, so it must be deterministic. Vectors are skipped if they are
    null or empty, contain a null or non-finite value, or differ from the most common length (ties
    go to the greatest length). Duplicate rows are all counted, and other columns are ignored.

    Zero-variance directions cannot be scaled and are dropped, so n vectors yield at most n - 1
    components and empty input yields none. Components with equal variance form an arbitrary
    orthonormal basis of their subspace, which is the same for all rows.
    """
    if components is not None and components < 1:
        raise ValueError("at least one component is needed")
    width_counts_df = (
        _filter_finite_vectors(df, vector_column)
        .groupBy(size(vector_column).alias("width"))
        .count()
    )
    n, width = width_counts_df.agg(F.max(struct("count", "width"))).first()[0] or (0, 0)
    vectors_df = _select_valid_vectors(df, vector_column, width)
    centre, radius = _estimate_centre(vectors_df)
    if not radius:
        return WhiteningModel(
            n, centre, np.empty((0, width)), np.empty(0), np.empty(0), passes=0
        )

    centre, factors = _cholesky_qr(vectors_df, centre, radius)
    _, singular_values, axes = np.linalg.svd(reduce(np.matmul, reversed(factors)))
    selected = np.flatnonzero(singular_values > _NOISE * singular_values[0])[
        :components
    ]
    axes = (
        axes[selected]
        * np.sign(axes[selected, np.abs(axes[selected]).argmax(axis=1)])[:, None]
    )
    explained = singular_values[selected] ** 2 / (singular_values @ singular_values)
    return WhiteningModel(
        n,
        centre,
        axes,
        singular_values[selected] / sqrt(n) * radius,
        explained,
        len(factors),
    )


def divide_by_triangle(matrix: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve Q @ upper = matrix by recursive block substitution, so matmul does most of the work."""
    solution = np.array(matrix, order="F")

    def solve_block(start: int, stop: int) -> None:
        if stop - start == 1:
            solution[:, start] /= upper[start, start]
            return
        middle = (start + stop) // 2
        solve_block(start, middle)
        solution[:, middle:stop] -= (
            solution[:, start:middle] @ upper[start:middle, middle:stop]
        )
        solve_block(middle, stop)

    solve_block(0, len(upper))
    return solution


def _cholesky_qr(
    vectors_df: DataFrame, centre: Centre, radius: float
) -> tuple[Centre, list[np.ndarray]]:
    """Return the corrected centre and the triangular factors of the centred rows / ``radius``.

    Iteration stops once the transformed matrix is orthonormal. Linearly dependent dimensions never
    get there, so it also stops when the product of the shifts can only mask rounding error.
    """
    width = len(centre.rough)
    factors = []
    shift_product = 1.0

    def orthogonalise(matrix: np.ndarray) -> np.ndarray:
        return reduce(
            divide_by_triangle, factors, centre.subtract_from(matrix) / radius
        )

    while shift_product > _EPSILON**2:
        gram, sums, n = _compute_moments(vectors_df, orthogonalise, width)
        if not factors:
            centre = replace(centre, correction=sums / n * radius)
        is_orthonormal = factors and np.linalg.norm(gram - np.eye(width)) < 0.5
        shift = 0.0 if is_orthonormal else (sqrt(n) + width) * _EPSILON
        # Rounding can give the Gram matrix negative eigenvalues, which the shift must offset.
        shift += 2 * max(-np.linalg.eigvalsh(gram)[0], 0) / gram.trace()
        factors.append(
            np.linalg.cholesky(gram + shift * gram.trace() * np.eye(width)).T
        )
        shift_product *= shift * width
    return centre, factors


def _compute_moments(
    vectors_df: DataFrame, transform: Callable[[np.ndarray], np.ndarray], width: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute the Gram matrix, column sums and row count of the transformed rows in one pass."""
    upper = np.triu_indices(width + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((width + 1, width + 1))
        for batch in batches:
            for chunk in iter_bounded_slices(batch["vector"]):
                augmented = np.column_stack(
                    [transform(_to_matrix(chunk)), np.ones(len(chunk))]
                )
                partial_gram += augmented.T @ augmented
        cells = partial_gram[np.triu_indices(width + 1)]
        yield pa.record_batch([np.arange(len(cells)), cells], ["cell", "value"])

    partial_sums_df = vectors_df.mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    cell_sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    rows, columns = (indices[cell_sums["cell"].to_numpy()] for indices in upper)
    moments = np.zeros((width + 1, width + 1))
    moments[rows, columns] = moments[columns, rows] = cell_sums["value"].to_numpy()
    return moments[:-1, :-1], moments[-1, :-1], moments[-1, -1]


def _estimate_centre(vectors_df: DataFrame) -> tuple[Centre, float]:
    """Return the double-precision mean and half the largest range of any dimension.

    The mean is exact for constant dimensions.
    """
    by_dimension = vectors_df.select(posexplode("vector")).groupBy("pos")
    stats = (
        by_dimension.agg(avg("col"), F.min("col"), F.max("col"))
        .toArrow()
        .sort_by("pos")
    )
    mean, low, high = (column.to_numpy() for column in stats.columns[1:])
    return Centre(mean.clip(low, high), np.zeros(len(mean))), (high / 2 - low / 2).max(
        initial=0
    )


def _filter_finite_vectors(df: DataFrame, column: str) -> DataFrame:
    is_finite = forall(
        col(column).cast("array<double>"), lambda x: F.abs(x) < float("inf")
    )
    return df.filter((size(column) > 0) & is_finite)


def _select_valid_vectors(df: DataFrame, column: str, width: int) -> DataFrame:
    valid_df = _filter_finite_vectors(df, column).filter(size(column) == width)
    return valid_df.select(col(column).cast("array<double>").alias("vector"))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
