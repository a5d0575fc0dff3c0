"""A vantage-point tree (Yianilos, 1993) for batched k-NN search over one shard's vectors."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Relative tolerance that widens the distance bounds, so rounding error never prunes a neighbour.
_EPSILON = 1e-9


class _Leaf(NamedTuple):
    ids: np.ndarray
    points: np.ndarray


class _Shell(NamedTuple):
    """A subtree whose points lie between an inner and an outer radius of a vantage point."""

    inner: float
    outer: float
    node: "_Leaf | _Fork"


class _InternalNode(NamedTuple):
    vantage: np.ndarray
    shells: tuple[_Shell, _Shell]


@dataclass(eq=False)
class KnnSearchState:
    """Each query's current nearest ``ids`` and ``distances``, plus the total comparison count.

    Unfilled neighbour slots have an infinite distance.
    """

    query_ids: np.ndarray
    queries: np.ndarray
    ids: np.ndarray
    distances: np.ndarray
    n_compared: int = 0

    def offer(self, leaf: _Leaf, query_idx: np.ndarray) -> None:
        """Update the selected queries' top-k neighbours with any closer points in a leaf.

        A matrix product prefilters the candidates, and exact distances are computed only for those.
        """
        queries = self.queries[query_idx]
        k = self.ids.shape[1]
        sq_norms = (queries**2).sum(axis=1)[:, None] + (leaf.points**2).sum(axis=1)
        sq_lower_bound = (1 - _EPSILON) * sq_norms - 2 * queries @ leaf.points.T
        is_candidate = sq_lower_bound <= self.distances[query_idx, -1:] ** 2
        is_candidate &= self.query_ids[query_idx, None] != leaf.ids
        self.n_compared += is_candidate.size

        query_idx = query_idx[is_candidate.any(axis=1)]
        is_candidate = is_candidate[is_candidate.any(axis=1)]
        (row, column), exact_distances = is_candidate.nonzero(), np.full(
            is_candidate.shape, np.inf
        )
        exact_distances[is_candidate] = _euclidean_distances(
            self.queries[query_idx[row]], leaf.points[column]
        )
        ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(leaf.ids, exact_distances.shape)]
        )
        distances = np.hstack([self.distances[query_idx], exact_distances])
        top_k = np.lexsort((ids, distances))[:, :k]
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        self.distances[query_idx] = np.take_along_axis(distances, top_k, axis=1)


class VantagePointTree:
    """A tree that halves each node's points by distance to a vantage point, even if all are equal."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> None:
        self._root = _build_tree(ids, points, leaf_rows)

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> KnnSearchState:
        """Find the ``k`` nearest neighbours of each query, excluding the point with the same id.

        Each query first searches the leaf it falls into. It then prunes every shell that, by the
        triangle inequality, has no point ``relaxation`` times closer than its current k-th neighbour.
        """
        shape = (len(ids), k)
        all_query_idx = np.arange(len(ids))
        state = KnnSearchState(
            ids, queries, np.zeros(shape, np.int64), np.full(shape, np.inf)
        )
        initial_leaf_ids = np.zeros(len(ids), np.int64)

        def search_initial_leaf(
            node: _Leaf | _InternalNode, query_idx: np.ndarray
        ) -> None:
            if isinstance(node, _Leaf):
                initial_leaf_ids[query_idx] = node.ids[0]
                state.offer(node, query_idx)
            elif len(query_idx):
                is_inside = (
                    _euclidean_distances(queries[query_idx], node.vantage)
                    <= node.shells[0].outer
                )
                search_initial_leaf(node.shells[0].node, query_idx[is_inside])
                search_initial_leaf(node.shells[1].node, query_idx[~is_inside])

        def search_remaining_leaves(
            node: _Leaf | _InternalNode, query_idx: np.ndarray
        ) -> None:
            if isinstance(node, _Leaf):
                state.offer(node, query_idx[initial_leaf_ids[query_idx] != node.ids[0]])
            elif len(query_idx):
                distances = _euclidean_distances(queries[query_idx], node.vantage)
                for inner, outer, child in node.shells:
                    lower_bound = np.maximum(
                        inner - distances, distances - outer
                    ) - _EPSILON * (distances + outer)
                    search_remaining_leaves(
                        child,
                        query_idx[
                            lower_bound * relaxation <= state.distances[query_idx, -1]
                        ],
                    )

        search_initial_leaf(self._root, all_query_idx)
        search_remaining_leaves(self._root, all_query_idx)
        return state


def _build_tree(
    ids: np.ndarray, points: np.ndarray, leaf_rows: int
) -> _Leaf | _InternalNode:
    if len(ids) <= leaf_rows:
        return _Leaf(ids, points)
    # An outlying vantage point gives the widest spread of distances.
    vantage = points[_euclidean_distances(points, points[0]).argmax()].copy()
    distances = _euclidean_distances(points, vantage)
    shells = (
        _Shell(
            distances[half[0]],
            distances[half[-1]],
            _build_tree(ids[half], points[half], leaf_rows),
        )
        for half in np.array_split(distances.argsort(kind="stable"), 2)
    )
    return _InternalNode(vantage, tuple(shells))


def _euclidean_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - others).sum(axis=1))
