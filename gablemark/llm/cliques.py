"""Detect large cliques of near-duplicate vectors and count their edges without comparing all pairs.

Two vectors within half the threshold angle of the same centroid are within the threshold angle of
each other, so a clique costs one exact cosine similarity per member. Centroids are estimated from a
bounded sample. This is only an optimization: a vector outside every clique is still compared with
all vectors that share a bucket with it.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from gablemark.llm.vectors import group_by_column, as_unit_vectors

NO_CLIQUE = -1

# Minimum number of sampled vectors that a cluster needs to get a centroid.
MIN_SAMPLED_MEMBERS = 8

# Safety margin for clique membership, so rounding errors cannot create an edge below the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True, eq=False)
class Cliques:
    """Clique centroids per scope, largest cluster first, and the cosine similarity threshold."""

    centres: Mapping[str, np.ndarray]
    cosine: float

    @classmethod
    def in_sample(cls, sample: DataFrame, threshold: float) -> Self:
        """Find centroids in a bounded sample with columns ``scope``, ``node`` and ``embedding``."""
        centroids = {}
        for batch in sample.toArrow().sort_by("node").combine_chunks().to_batches():
            for scope, scope_rows in group_by_column(batch, "scope"):
                if scope_centroids := list(
                    _find_centroids(as_unit_vectors(scope_rows["embedding"]), threshold)
                ):
                    centroids[scope] = np.array(scope_centroids)
        return cls(centroids, threshold)

    def numbers(self, scopes: np.ndarray, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's first nearby centroid in its scope, or ``NO_CLIQUE``."""
        clique_ids = np.full(len(scopes), NO_CLIQUE)
        half_angle_cosine = math.sqrt((1 + self.cosine) / 2)
        for scope in self.centres.keys() & scopes:
            in_scope = scopes == scope
            is_near = (
                unit_vectors[in_scope] @ self.centres[scope].T
                >= half_angle_cosine + _EPSILON
            )
            clique_ids[in_scope] = np.where(
                is_near.any(axis=1), is_near.argmax(axis=1), NO_CLIQUE
            )
        return clique_ids


def build_clique_edges(vectors: DataFrame) -> DataFrame:
    """Return an edge from each clique member (``node``) to its clique's smallest node (``parent``).

    ``n_links`` counts the member's edges to the rest of the clique. The per-clique totals are safe
    to broadcast because there are fewer cliques than sampled rows.
    """
    members = vectors.filter(col("clique") != NO_CLIQUE)
    totals = members.groupBy("scope", "clique").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("size")
    )
    n_links = (col("size") - col("copies")).alias("n_links")
    return members.join(broadcast(totals), ["scope", "clique"]).select(
        "node", "parent", n_links
    )


def _find_centroids(unit_vectors: np.ndarray, threshold: float) -> Iterator[np.ndarray]:
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    is_unassigned = np.ones(len(unit_vectors), bool)
    for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        in_cluster = adjacency[row] & is_unassigned
        if in_cluster.sum() >= MIN_SAMPLED_MEMBERS:
            is_unassigned &= ~in_cluster
            vector_sum = unit_vectors[in_cluster].sum(axis=0)
            yield vector_sum / np.linalg.norm(vector_sum)
