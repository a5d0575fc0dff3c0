"""One model's work in a training pass: the partial aggregates to compute and their finalization."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain
from typing import Any

import numpy as np

from gablemark.valuation.splits import compute_leaf_values, split_leaves
from gablemark.valuation.trees import (
    FeatureSpec,
    Loss,
    Sums,
    Tree,
    histogram,
    compute_leaf_sums,
    encode_counts_and_gradients,
)

# A request's aggregates are keyed by the ID of a growing tree or by one of these two sentinels.
ERRORS, VALUES = -1, -2

_SEED = 42


@dataclass(frozen=True)
class TreeParams:
    """Boosting hyperparameters, including the tree size limits and the learning rate."""

    num_leaves: int = 63
    learning_rate: float = 0.05
    min_leaf_rows: int = 40
    max_trees: int = 600
    # Stop early after this many consecutive trees without a lower validation error.
    patience: int = 64
    # Trees grow level-wise until they reach the leaf limit or no split has enough gain. Each level
    # samples this fraction of the features and splits a node into at most `branches` children.
    feature_share: float = 0.4
    branches: int = 6
    # Number of trees started in each pass. This does not affect the step size, only the staleness
    # of the residuals used to choose splits.
    trees_per_pass: int = 16

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value <= (name in ("num_leaves", "branches")):
                raise ValueError(f"{name} is too small")

    def open_leaves(self, tree: Tree) -> np.ndarray:
        """Return the leaves that are eligible for splitting at the tree's next level."""
        return tree.open_leaves(self.min_leaf_rows, self.num_leaves)


@dataclass(frozen=True)
class PassRequest:
    """A request to add a level to each ``growing`` tree and compute leaf values for ``grown`` ones.

    An early-stopping model (``is_scout``) holds out the validation rows and also reports its mean
    training and validation errors.
    """

    features: Sequence[FeatureSpec]
    settings: TreeParams
    loss: Loss
    is_scout: bool
    growing: Mapping[int, Tree]
    grown: Sequence[Tree]

    def sums(
        self, bins: np.ndarray, raw_residual: np.ndarray, is_validation: np.ndarray
    ) -> Iterator[tuple[int, Sums]]:
        """Yield one block's partial aggregates as ``(key, sums)`` pairs."""
        residual = raw_residual - self.loss.start
        if self.is_scout:
            n_train = len(residual) - np.count_nonzero(is_validation)
            if not is_validation[n_train:].all():
                order = is_validation.argsort(kind="stable")
                bins = bins.take(order, axis=1)
                residual = residual[order]
            train = residual[:n_train]
            val = residual[n_train:]
            yield ERRORS, [
                np.array([self.loss.error(rows), len(rows)]) for rows in (train, val)
            ]
            bins, residual = bins[:, :n_train], train
        if self.grown:
            yield VALUES, compute_leaf_sums(self.grown, self.loss, bins, residual)
        gradient_stats = encode_counts_and_gradients(self.loss.gradient(residual))
        ids_by_structure = defaultdict(list)
        for tree_id, tree in self.growing.items():
            structure = tuple(
                (level.feature.tobytes(), level.child.tobytes())
                for level in tree.levels
            )
            ids_by_structure[structure].append(tree_id)
        for tree_ids in ids_by_structure.values():
            yield from self._histograms(tree_ids, bins, gradient_stats)

    def outcome(self, key: int, sums: Sums) -> Any:
        """Finalize a key's merged sums into two mean errors, leaf values, or an updated tree."""
        params = self.settings
        if key == ERRORS:
            return [total / max(n_rows, 1) for total, n_rows in sums]
        if key == VALUES:
            return compute_leaf_values(sums, self.loss.quantile, params.learning_rate)
        tree = self.growing[key]
        features = self._features_of(key)
        limits = params.min_leaf_rows, params.branches, params.num_leaves
        return split_leaves(tree, sums, features, *limits)

    def _histograms(
        self, tree_ids: Sequence[int], bins: np.ndarray, gradient_stats: np.ndarray
    ) -> Iterator[tuple[int, Sums]]:
        """Yield histograms for trees with identical structure, such as all new trees.

        Each feature is aggregated only once and shared by the trees that sampled it.
        """
        tree = self.growing[tree_ids[0]]
        sampled = list(map(self._features_of, tree_ids))
        features = list(dict.fromkeys(chain(*sampled)))
        sums = histogram(
            tree, self.settings.open_leaves(tree), features, bins, gradient_stats
        )
        ends = accumulate(feature.n_bins for feature in features)
        slices = {
            spec: slice(end - spec.n_bins, end)
            for spec, end in zip(features, ends, strict=True)
        }
        for tree_id, tree_features in zip(tree_ids, sampled, strict=True):
            yield tree_id, [
                np.hstack([hist[:, slices[spec]] for spec in tree_features])
                for hist in sums
            ]

    def _features_of(self, number: int) -> list[FeatureSpec]:
        permutation = _feature_permutation(
            len(self.features), number, len(self.growing[number].levels)
        )
        n_sampled = max(1, round(len(self.features) * self.settings.feature_share))
        return [self.features[i] for i in permutation[:n_sampled]]


@lru_cache(maxsize=1024)
def _feature_permutation(n_features: int, number: int, depth: int) -> np.ndarray:
    return np.random.default_rng([_SEED, number, depth]).permutation(n_features)
