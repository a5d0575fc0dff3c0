"""A BK-tree over one shard's 64-bit fingerprints, built and searched breadth-first."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

_N_DISTANCES = 65


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the element-wise Hamming distance between arrays of signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.intp)


@dataclass(frozen=True, eq=False)
class BKTree:
    """An array-backed BK-tree where node ``i`` has value ``fingerprints[i]`` and parent ``parents[i]``.

    Node 0 is the root. Each child is keyed by its Hamming distance to the parent, and every node in
    the child's subtree is at that same distance from the parent.
    """

    fingerprints: np.ndarray
    parents: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> Self:
        """Build a tree from distinct fingerprints, equivalent to inserting them in order."""
        parents = np.zeros(len(fingerprints), np.int32)
        pending = np.arange(1, len(fingerprints))
        while len(pending):
            parent_ids = parents[pending]
            edge_keys = parent_ids * _N_DISTANCES + hamming(
                fingerprints[pending], fingerprints[parent_ids]
            )
            _, first_indices, inverse_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            child_ids = pending[first_indices][inverse_indices]
            pending, child_ids = (
                pending[pending != child_ids],
                child_ids[pending != child_ids],
            )
            parents[pending] = child_ids
        return cls(fingerprints, parents)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Find all (query, fingerprint) pairs with a Hamming distance of at most ``radius``.

        By the triangle inequality, a query at distance d from a node can only match in subtrees
        with edge keys from d - radius to d + radius. All other subtrees are pruned.
        """
        node_ids = np.zeros(len(queries), np.intp)
        matches = [(queries[:0], queries[:0])]
        while len(queries):
            distances = hamming(queries, self.fingerprints[node_ids])
            matches.append(
                (
                    queries[distances <= radius],
                    self.fingerprints[node_ids[distances <= radius]],
                )
            )
            edge_keys = distances[:, None] + np.arange(-radius, radius + 1)
            children = self._children[
                node_ids[:, None], edge_keys.clip(0, _N_DISTANCES)
            ]
            queries = queries[children.nonzero()[0]]
            node_ids = children[children > 0]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    @cached_property
    def _children(self) -> np.ndarray:
        """Child ids by node and distance, or 0 if none. The first and last columns are always 0."""
        children = np.zeros((len(self.parents), _N_DISTANCES + 1), np.int32)
        distances = hamming(self.fingerprints, self.fingerprints[self.parents])
        children[self.parents, distances] = np.arange(len(self.parents))
        return children
