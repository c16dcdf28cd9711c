"""KD-tree for exact maximum inner product search over one shard of integer vectors."""

import heapq
from dataclasses import dataclass

import numpy as np

_LEAF_SIZE = 128


@dataclass(frozen=True)
class _Node:
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: tuple["_Node", ...]

    def bound(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score within the bounding box, which is attained at a corner."""
        return np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low


class KDTree:
    """KD-tree that splits at the median of the widest dimension and stores a tight bounding box per node.

    Score precision depends on the array dtype: use floats below 2^53 and Python integers for larger values.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = _LEAF_SIZE
    ):
        self._ids = ids
        self._vectors = vectors
        self._leaf_rows = leaf_rows
        self._root = self._grow(np.arange(len(ids)))
        self.scored_pairs = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k`` matches that score at least its threshold.

        Self-matches are excluded, ties go to the smaller id, and unfilled slots score ``-inf``. All queries share one
        priority queue, which pops the node with the highest upper bound first. A query prunes any node whose bound is
        below its threshold, and the threshold rises to the query's k-th best score so far.
        """
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), -np.inf, queries.dtype)
        query_indices = np.arange(len(queries))
        thresholds = thresholds.astype(queries.dtype)
        self._raise_floors(self._root, query_indices, query_ids, queries, k, thresholds)

        queue = [(0, 0, self._root, query_indices, self._root.bound(queries))]
        push_count = 0
        while queue:
            _, _, node, active, bounds = heapq.heappop(queue)
            active = active[bounds >= thresholds[active]]
            if not len(active):
                continue
            for child in node.children:
                bounds = child.bound(queries[active])
                push_count = push_count + 1
                heapq.heappush(
                    queue, (-bounds.max(), push_count, child, active, bounds)
                )
            if not node.children:
                scores = self._score(node, query_ids[active], queries[active])
                scores[scores < thresholds[active, None]] = -np.inf
                has_candidates = scores.max(axis=1) > -np.inf
                active = active[has_candidates]
                scores = scores[has_candidates]
                ids = np.hstack(
                    [
                        best_ids[active],
                        np.broadcast_to(self._ids[node.rows], scores.shape),
                    ]
                )
                best_ids[active], best_scores[active] = _top_k(
                    ids, np.hstack([best_scores[active], scores]), k
                )
                thresholds[active] = np.maximum(
                    thresholds[active], best_scores[active, -1]
                )
        return best_ids, best_scores

    def _grow(self, rows: np.ndarray) -> _Node:
        vectors = self._vectors[rows]
        low = vectors.min(axis=0)
        high = vectors.max(axis=0)
        if len(rows) <= self._leaf_rows:
            return _Node(rows, low, high, ())
        middle = len(rows) // 2
        halves = np.split(
            rows[np.argpartition(vectors[:, (high - low).argmax()], middle)], [middle]
        )
        return _Node(rows, low, high, tuple(map(self._grow, halves)))

    def _raise_floors(
        self,
        node: _Node,
        active: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray,
    ) -> None:
        """Descend greedily to one leaf per query and seed its threshold with the k-th best score, to prune early."""
        if node.children and len(active):
            left, right = node.children
            go_left = left.bound(queries[active]) >= right.bound(queries[active])
            self._raise_floors(left, active[go_left], query_ids, queries, k, thresholds)
            self._raise_floors(
                right, active[~go_left], query_ids, queries, k, thresholds
            )
        elif len(active) and len(node.rows) >= k:
            kth_scores = np.sort(self._score(node, query_ids[active], queries[active]))[
                :, -k
            ]
            thresholds[active] = np.maximum(thresholds[active], kth_scores)

    def _score(
        self, leaf: _Node, query_ids: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        scores = queries @ self._vectors[leaf.rows].T
        scores[query_ids[:, None] == self._ids[leaf.rows]] = -np.inf
        self.scored_pairs += scores.size
        return scores


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    id_order = np.argsort(ids)
    order = np.take_along_axis(
        id_order,
        np.argsort(-np.take_along_axis(scores, id_order, 1), kind="stable")[:, :k],
        1,
    )
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
