"""Per-shard k-d tree for best-first maximum inner product search."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np

NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Node:
    """A tree node with matrix row indices, their bounding box and minimum id, and any children."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_id: int
    children: tuple["Node", ...]

    def walk(self) -> Iterator["Node"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def leaves(self) -> Iterator["Node"]:
        return (node for node in self.walk() if not node.children)


def build_tree(
    points: np.ndarray, ids: np.ndarray, leaf_size: int, rows: np.ndarray | None = None
) -> Node:
    """Build a k-d tree by splitting at the median of the widest dimension, breaking ties by id."""
    rows = np.arange(len(points)) if rows is None else rows
    low = points[rows].min(axis=0)
    high = points[rows].max(axis=0)
    splits = ()
    if len(rows) > leaf_size:
        order = np.lexsort((ids[rows], points[rows, np.argmax(high - low)]))
        splits = np.array_split(rows[order], 2)
    children = tuple(build_tree(points, ids, leaf_size, split) for split in splits)
    return Node(rows, low, high, ids[rows].min(), children)


def pack_tree(
    points: np.ndarray, ids: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, ...]:
    """Build and serialize a tree as ids and points in leaf order, plus bounding box corners."""
    root = build_tree(points, ids, leaf_size)
    rows = np.concatenate([leaf.rows for leaf in root.leaves()])
    return (
        ids[rows],
        points[rows],
        np.vstack([(node.low, node.high) for node in root.walk()]),
    )


def unpack_tree(ids: np.ndarray, boxes: np.ndarray, leaf_size: int) -> Node:
    """Deserialize a packed tree without re-sorting points or recomputing bounding boxes."""
    corners = iter(boxes)

    def build_node(rows: np.ndarray) -> Node:
        splits = np.array_split(rows, 2) if len(rows) > leaf_size else ()
        return Node(
            rows,
            next(corners),
            next(corners),
            ids[rows].min(),
            tuple(map(build_node, splits)),
        )

    return build_node(np.arange(len(ids)))


class TopK:
    """Running top-k scores and ids for each query, in descending score order.

    Unfilled slots hold the query's threshold: a score that k results elsewhere are known to reach.
    """

    def __init__(self, thresholds: np.ndarray, k: int):
        self.scores = np.repeat(thresholds[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, NO_ID)
        self.filled = np.zeros(self.scores.shape, bool)

    def admits(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        kth_score = self.scores[query_indices, -1]
        kth_id = self.ids[query_indices, -1]
        return (scores > kth_score) | ((scores == kth_score) & (ids <= kth_id))

    def add(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        affected = np.unique(query_indices)
        k = self.scores.shape[1]
        filled = np.concatenate(
            [np.ones(len(query_indices), bool), self.filled[affected].ravel()]
        )
        query_indices = np.concatenate([query_indices, np.repeat(affected, k)])
        scores = np.concatenate([scores, self.scores[affected].ravel()])
        ids = np.concatenate([ids, self.ids[affected].ravel()])
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], affected)[:, None] + np.arange(k)
        ]
        self.scores[affected], self.ids[affected] = (
            scores[top_indices],
            ids[top_indices],
        )
        self.filled[affected] = filled[top_indices]


def search_tree(
    root: Node,
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    top_k: TopK,
) -> int:
    """Update ``top_k`` for a batch of similar queries and return the number of scores computed.

    The bounding box corner in a query's direction gives an upper bound on a node's scores. Nodes
    are visited in descending bound order and pruned for queries whose top k they cannot improve.
    """
    positive = np.maximum(queries, 0)
    negative = np.minimum(queries, 0)
    heap, tie_breaker, n_scored = [], count(), 0

    def push_node(node: Node, active: np.ndarray) -> None:
        bounds = positive[active] @ node.high + negative[active] @ node.low
        heappush(
            heap,
            (-bounds.max(), node.first_id, next(tie_breaker), node, active, bounds),
        )

    push_node(root, np.arange(len(queries)))
    while heap:
        *_, node, active, bounds = heappop(heap)
        active = active[top_k.admits(active, bounds, node.first_id)]
        if not len(active):
            continue
        for child in node.children:
            push_node(child, active)
        if not node.children:
            scores = queries[active] @ points[node.rows].T
            leaf_ids = ids[node.rows]
            is_candidate = top_k.admits(active[:, None], scores, leaf_ids)
            query_idx, point_idx = np.nonzero(
                is_candidate & (query_ids[active, None] != leaf_ids)
            )
            top_k.add(
                active[query_idx], scores[query_idx, point_idx], leaf_ids[point_idx]
            )
            n_scored += scores.size
    return n_scored
