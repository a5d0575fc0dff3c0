"""Reducer-side split finding and leaf value computation from aggregated statistics."""

from collections.abc import Sequence
from itertools import batched

import numpy as np

from gablemark.valuation.trees import (
    RESIDUAL_GRID,
    FIXED_POINT_UNIT,
    FeatureSpec,
    TreeLevel,
    Sums,
    Tree,
    downcast_integers,
)

# Pseudo-count that shrinks each category's mean towards its node's mean before sorting categories.
_CATEGORY_SMOOTHING = 10


def split_leaves(
    tree: Tree,
    sums: Sums,
    features: Sequence[FeatureSpec],
    min_rows: int,
    max_branches: int,
    size: int,
) -> Tree:
    """Grow the tree by one level from its ``histogram``, to at most ``size`` leaves.

    Each open leaf is split up to ``max_branches`` ways on the feature of its best split. The tree
    is returned unchanged if no split has a positive gain.
    """
    n_bins = np.array([feature.n_bins for feature in features])
    offsets = n_bins.cumsum() - n_bins
    bin_to_feature = np.arange(len(features)).repeat(n_bins)
    bin_order, (cum_counts, cum_sums) = _cumulative_bin_sums(
        sums, features, offsets, bin_to_feature
    )
    best_feature = bin_to_feature[
        _compute_split_gains(
            cum_counts, cum_sums, cum_counts[:, -1:], cum_sums[:, -1:], min_rows
        ).argmax(axis=1)
    ]

    node_idx = np.arange(len(best_feature))[:, None]
    best_n_bins = n_bins[best_feature, None]
    bin_idx = offsets[best_feature, None] + np.minimum(
        np.arange(best_n_bins.max()), best_n_bins - 1
    )
    cum_counts = cum_counts[node_idx, bin_idx]
    cum_sums = cum_sums[node_idx, bin_idx]
    split_bins, gains = _find_best_splits(
        cum_counts, cum_sums, min_rows, max_branches - 1, size - len(tree.rows)
    )
    if not gains.any():
        return tree

    open_leaves = tree.open_leaves(min_rows, size)
    n_leaves = len(tree.rows)
    bin_to_branch = np.zeros((n_leaves, best_n_bins.max()), int)
    n_splits_before = sum(
        np.arange(best_n_bins.max()) > split_bin[:, None] for split_bin in split_bins.T
    )
    bin_to_branch[
        open_leaves[:, None], bin_order[node_idx, bin_idx] - offsets[best_feature, None]
    ] = n_splits_before
    cum_child_counts = tree.rows[:, None].repeat(split_bins.shape[1] + 1, axis=1)
    cum_child_counts[open_leaves] = np.hstack(
        [np.sort(cum_counts[node_idx, split_bins]), cum_counts[:, -1:]]
    )
    child_counts = np.diff(cum_child_counts, prepend=0)
    n_children = np.count_nonzero(child_counts, axis=1)

    split_feature = np.full(n_leaves, n_bins.argmin())
    gain = np.zeros(n_leaves)
    split_feature[open_leaves], gain[open_leaves] = (
        best_feature,
        gains.sum(axis=1) * FIXED_POINT_UNIT**2,
    )
    bin_to_child = bin_to_branch + (n_children.cumsum() - n_children)[:, None]
    level = TreeLevel(
        feature=np.array([feature.line for feature in features])[split_feature],
        offset=n_bins[split_feature].cumsum() - n_bins[split_feature],
        child=downcast_integers(
            bin_to_child[np.arange(best_n_bins.max()) < n_bins[split_feature, None]]
        ),
        gain=gain,
    )
    return Tree((*tree.levels, level), child_counts[child_counts > 0])


def compute_leaf_values(
    sums: Sums, quantile: float | None, learning_rate: float
) -> list[tuple[np.ndarray, ...]]:
    """Return leaf row counts and values for a sequence of trees, from ``compute_leaf_sums`` output.

    A leaf's value is ``learning_rate`` times the difference between its mean (or quantile) residual
    and the mean prediction of the preceding trees for its rows. For squared error, this is
    equivalent to updating the residuals after every tree.
    """
    results, previous_values = [], np.zeros(0)
    for counts, residual_stats, overlap_counts in batched(sums, 3):
        n_rows = np.maximum(counts, 1)
        if quantile is None:
            leaf_residuals = residual_stats / n_rows
        else:
            cum_counts = residual_stats.reshape(len(counts), -1).cumsum(axis=1)
            leaf_residuals = RESIDUAL_GRID[
                (cum_counts >= quantile * counts[:, None]).argmax(axis=1)
            ] * (counts > 0)
        leaf_values = learning_rate * (
            leaf_residuals
            - overlap_counts.reshape(len(counts), len(previous_values))
            @ previous_values
            / n_rows
        )
        results.append((counts, leaf_values))
        previous_values = np.concatenate([previous_values, leaf_values])
    return results


def _cumulative_bin_sums(
    sums: Sums,
    features: Sequence[FeatureSpec],
    offsets: np.ndarray,
    bin_to_feature: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each node's categories by smoothed mean; return the bin order and per-feature prefix sums."""
    histogram = np.array(sums, float)
    node_idx = np.arange(len(sums[0]))[:, None]
    node_totals = histogram[:, :, : features[0].n_bins].sum(axis=2, keepdims=True)
    bin_order = np.tile(np.arange(len(bin_to_feature)), (len(node_idx), 1))
    for feature, offset in zip(features, offsets, strict=True):
        if feature.is_categorical:
            feature_bins = slice(offset, offset + feature.n_bins)
            counts, residual_sums = histogram[:, :, feature_bins]
            centered_sums = residual_sums - counts * (
                node_totals[1] / np.maximum(node_totals[0], 1)
            )
            bin_order[:, feature_bins] = offset + np.argsort(
                centered_sums / (counts + _CATEGORY_SMOOTHING), kind="stable"
            )
            histogram[:, :, feature_bins] = histogram[
                :, node_idx, bin_order[:, feature_bins]
            ]
    return bin_order, histogram.cumsum(axis=2) - bin_to_feature * node_totals


def _find_best_splits(
    cum_counts: np.ndarray,
    cum_sums: np.ndarray,
    min_rows: int,
    max_splits_per_node: int,
    max_total_splits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bins after which to split each node, best first, and the gain of each split.

    Unused splits are placed after the last bin and have zero gain.
    """
    (node_idx, bin_idx), last_bin = (
        np.indices(cum_counts.shape, sparse=True),
        cum_counts.shape[1] - 1,
    )
    cum_stats = np.array([cum_counts, cum_sums])
    split_bins = []
    gains = []
    segment_start = np.zeros_like(cum_stats)
    segment_end = cum_stats[:, :, -1:].repeat(last_bin + 1, axis=2)
    while True:
        candidate_gains = _compute_split_gains(
            *(cum_stats - segment_start), *(segment_end - segment_start), min_rows
        )
        split_bins.append(candidate_gains.argmax(axis=1, keepdims=True))
        gains.append(candidate_gains[node_idx, split_bins[-1]])
        if len(split_bins) == max_splits_per_node or not gains[-1].any():
            break
        in_segment = (
            segment_start[0] == segment_start[0, node_idx, split_bins[-1]]
        ) & (gains[-1] > 0)
        np.copyto(
            segment_start,
            cum_stats[:, node_idx, split_bins[-1]],
            where=in_segment & (bin_idx > split_bins[-1]),
        )
        np.copyto(
            segment_end,
            cum_stats[:, node_idx, split_bins[-1]],
            where=in_segment & (bin_idx <= split_bins[-1]),
        )

    gains = np.hstack(gains)
    # A split may depend on earlier splits of its node, so it must not rank above them.
    ranking = np.argsort(
        -np.minimum.accumulate(gains, axis=1), axis=None, kind="stable"
    )
    gains.flat[ranking[max_total_splits:]] = 0
    return np.where(gains > 0, np.hstack(split_bins), last_bin), gains


def _compute_split_gains(
    left_count: np.ndarray,
    left_sum: np.ndarray,
    parent_count: np.ndarray,
    parent_sum: np.ndarray,
    min_rows: int,
) -> np.ndarray:
    """Return each split's reduction in squared error, or zero if a side is below ``min_rows``."""
    right_count = parent_count - left_count
    gains = (left_sum * parent_count - parent_sum * left_count) ** 2 / np.maximum(
        left_count * right_count * parent_count, 1
    )
    return gains * (np.minimum(left_count, right_count) >= min_rows)
