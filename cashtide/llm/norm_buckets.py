"""Top-k inner product search for sparse, positive vectors, based on LEMP (Teflioudi et al., 2015).

Vectors are sorted by descending norm and split into buckets. By Cauchy-Schwarz, a bucket's scores
are bounded by its maximum norm times the query norm, so a query stops at the first bucket whose
bound is below its threshold. Within a bucket, the posting lists of a few focus coordinates give
partial scores, and the remainder is bounded. Only candidates that can still reach the threshold are
scored exactly, using integer arithmetic.
"""

from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Bounds are computed in doubles and widened by this factor to cover any rounding error.
_BOUND_TOLERANCE = 1 + 1e-9


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in compressed sparse row (CSR) format.

    Vector i has the ``terms`` and positive integer ``values`` in ``bounds[i]:bounds[i + 1]``.
    """

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        return self.terms[row_slice], self.values[row_slice]

    def owners(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.owners(), (self.values * 1.0) ** 2, len(self)))

    def take(self, rows: np.ndarray) -> "SparseVectors":
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        entry_indices = _expand_ranges(self.bounds[rows], sizes)
        offsets = np.cumulative_sum(sizes, include_initial=True)
        return SparseVectors(
            offsets, self.terms[entry_indices], self.values[entry_indices]
        )


class Bucket:
    """An inverted index over vectors of similar norm, with one posting list per coordinate."""

    def __init__(self, vectors: SparseVectors):
        order = np.argsort(vectors.terms, kind="stable")
        terms = vectors.terms[order].astype(np.int64)
        self._lengths = vectors.lengths
        self._longest = vectors.lengths.max()
        self._rows = vectors.owners()[order]
        self._values = vectors.values[order]
        self._cells = terms * len(vectors) + self._rows
        self._starts = np.flatnonzero(np.diff(terms, prepend=-1))
        self._sizes = np.diff(self._starts, append=len(terms))
        self._terms = terms[self._starts]
        self._maxima = np.maximum.reduceat(self._values, self._starts)

    def survivors(
        self, terms: np.ndarray, values: np.ndarray, threshold: int, k: int
    ) -> np.ndarray:
        """Return a superset of the bucket's top-k rows that score at least ``threshold``.

        The contribution of non-focus coordinates is bounded both by their maxima in this bucket and
        by the product of the residual query and vector norms. Focus coordinates are chosen by
        descending maximum contribution until the rest cannot contribute half of the threshold.
        """
        term_indices, found = _search_sorted(self._terms, terms)
        term_indices = term_indices[found]
        values = values[found] * 1.0
        order = np.argsort(-values * self._maxima[term_indices])
        term_indices = term_indices[order]
        values = values[order]
        max_score_bounds = _suffix_sums(values * self._maxima[term_indices])
        residual_norms = np.sqrt(_suffix_sums(values**2))
        n_focus = np.count_nonzero(
            2 * np.minimum(max_score_bounds, residual_norms * self._longest)
            >= threshold
        )

        sizes = self._sizes[term_indices[:n_focus]]
        entry_indices = _expand_ranges(self._starts[term_indices[:n_focus]], sizes)
        rows = self._rows[entry_indices]
        posting_values = self._values[entry_indices] * 1.0
        partial_scores = np.bincount(
            rows, posting_values * np.repeat(values[:n_focus], sizes)
        )
        candidates = np.flatnonzero(partial_scores)
        partial_scores = partial_scores[candidates]
        focus_squared_norms = np.bincount(rows, posting_values**2)[candidates]
        if len(partial_scores) > k:
            threshold = max(
                threshold, np.partition(partial_scores, -k)[-k] / _BOUND_TOLERANCE
            )
        norm_bounds = residual_norms[n_focus] * np.sqrt(
            self._lengths[candidates] ** 2 * _BOUND_TOLERANCE - focus_squared_norms
        )
        return candidates[
            (partial_scores + np.minimum(max_score_bounds[n_focus], norm_bounds))
            * _BOUND_TOLERANCE
            >= threshold
        ]

    def exact_scores(
        self, terms: np.ndarray, values: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        term_indices, found = _search_sorted(self._terms, terms)
        term_offsets = self._terms[term_indices[found]] * len(self._lengths)
        scores = []
        for row_chunk in np.array_split(
            rows, len(rows) * len(term_offsets) // len(self._cells) + 1
        ):
            entry_indices, present = _search_sorted(
                self._cells, term_offsets[:, None] + row_chunk
            )
            scores.append(values[found] @ (self._values[entry_indices] * present))
        return np.concatenate(scores)


class TopScores:
    """Track each query's top k positive scores, breaking ties by the smaller id.

    Scores below a query's minimum in ``floors`` are ignored. ``work`` counts query-vector pairs:
    all pairs (``offered``), those in scanned buckets (``opened``), and those scored exactly
    (``rescored``).
    """

    def __init__(self, queries: SparseVectors, floors: np.ndarray, k: int):
        self.work = Counter()
        self._queries = queries
        self._k = k
        self._thresholds = np.maximum(floors, 1)
        self._scores = np.zeros((len(queries), k), np.int64)
        self._ids = np.zeros((len(queries), k), np.int64)

    def search(self, ids: np.ndarray, vectors: SparseVectors, bucket_rows: int) -> None:
        self.work["offered"] += len(self._queries) * len(vectors)
        norm_order = np.argsort(-vectors.lengths, kind="stable")
        for start in range(0, len(vectors), bucket_rows):
            rows = norm_order[start : start + bucket_rows]
            upper_bounds = (
                self._queries.lengths * vectors.lengths[rows[0]] * _BOUND_TOLERANCE
            )
            active_queries = np.flatnonzero(upper_bounds >= self._thresholds)
            if not len(active_queries):
                return
            bucket = Bucket(vectors.take(rows))
            self.work["opened"] += len(active_queries) * len(rows)
            for query_index in active_queries:
                terms, values = self._queries[query_index]
                candidates = bucket.survivors(
                    terms, values, self._thresholds[query_index], self._k
                )
                if len(candidates):
                    self._add(
                        query_index,
                        ids[rows[candidates]],
                        bucket.exact_scores(terms, values, candidates),
                    )

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, vector ids and scores of the current top-k hits."""
        query_indices, ranks = np.nonzero(self._scores >= self._thresholds[:, None])
        return (
            query_indices,
            self._ids[query_indices, ranks],
            self._scores[query_indices, ranks],
        )

    def _add(self, query_index: int, ids: np.ndarray, scores: np.ndarray) -> None:
        self.work["rescored"] += len(ids)
        ids = np.append(self._ids[query_index], ids)
        scores = np.append(self._scores[query_index], scores)
        top_indices = np.lexsort((ids, -scores))[: self._k]
        self._ids[query_index], self._scores[query_index] = (
            ids[top_indices],
            scores[top_indices],
        )
        self._thresholds[query_index] = max(
            self._thresholds[query_index], scores[top_indices[-1]]
        )


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    """Return the suffix sum at each index, followed by a trailing 0."""
    return np.cumulative_sum(values[::-1], include_initial=True)[::-1]


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for each target, returning in-bounds indices and a mask of exact matches."""
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == targets
