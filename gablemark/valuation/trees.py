"""Regression trees on binned rows, and the statistics that a task aggregates per block for them.

``bins`` has shape (n_features, n_rows).
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sums of multiples of this are exact, so trees don't depend on how the rows are partitioned.
FIXED_POINT_UNIT = 2.0**-18
_MAX_EXACT_INT = 2**53

# The values that a leaf's quantile can take: from -15 to 15, about 6% apart.
RESIDUAL_GRID = np.sinh(np.linspace(-8, 8, 257)) / 100

# Working arrays of this length fit in the CPU cache, regardless of the block size.
_CHUNK_SIZE = 2**16

# NumPy casts indices to 64 bits before a lookup. Arrow doesn't, but has a higher call overhead.
_MIN_ARROW_SIZE = 2**14
_TAKE = pc.get_function("array_take")
_UNCHECKED = pc.TakeOptions(boundscheck=False)
_UINT_TYPES = {1: pa.uint8(), 2: pa.uint16(), 4: pa.uint32(), 8: pa.uint64()}

# With fewer rows per cell, marginalizing a joint histogram costs more than bundling saves.
_ROWS_PER_CELL = 4

# Adding a tree to a joint leaf index takes one counter per (cell, leaf) pair. That pays off only
# while the counters fit in the CPU cache and don't far outnumber the rows.
_MOST_COUNTERS, _COUNTERS_PER_ROW = 2**19, 4

type Sums = list[np.ndarray]

# An integer code per row, and the number of possible codes.
type _Codes = tuple[np.ndarray, int]


class _JointLeafIndex(NamedTuple):
    """A grouping of rows into cells by their combination of leaves across several trees.

    Holds each row's ``cell``, each cell's ``n_rows``, and per tree the ``leaves`` of the cells.
    """

    cell: np.ndarray
    n_rows: np.ndarray
    leaves: dict[int, np.ndarray]


class FeatureSpec(NamedTuple):
    """A feature's index in ``bins``, its number of bins, and whether it is categorical."""

    line: int
    n_bins: int
    is_categorical: bool


class TreeLevel(NamedTuple):
    """The nodes at one depth. A node routes bin b of its ``feature`` to ``child[offset + b]``.

    A node that isn't worth splitting has a single child and zero ``gain``.
    """

    feature: np.ndarray
    offset: np.ndarray
    child: np.ndarray
    gain: np.ndarray


class Tree(NamedTuple):
    """A tree's ``levels``, root first, and each leaf's training ``rows`` and output ``value``."""

    levels: tuple[TreeLevel, ...] = ()
    rows: np.ndarray = np.array([np.inf])
    value: np.ndarray = np.zeros(1)

    def open_leaves(self, min_rows: int, max_leaves: int) -> np.ndarray:
        """Return the largest leaves with enough rows to split, within the ``max_leaves`` budget."""
        largest = np.argsort(-self.rows, kind="stable")[: max_leaves - len(self.rows)]
        return largest[self.rows[largest] >= 2 * min_rows]


class Loss(NamedTuple):
    """Squared error, or pinball loss if ``quantile`` is set. ``start`` is the base prediction."""

    start: float
    quantile: float | None = None

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        """Return the negative gradient of each row's loss with respect to its prediction."""
        return _quantize(
            residuals if self.quantile is None else self.quantile - (residuals <= 0)
        )

    def error(self, residuals: np.ndarray) -> float:
        """Return the evaluation metric summed over the rows: absolute error or pinball loss."""
        errors = (
            np.abs(residuals)
            if self.quantile is None
            else self.gradient(residuals) * residuals
        )
        return _quantize(errors).sum()


def downcast_integers(counts: np.ndarray) -> np.ndarray:
    """Cast integer values to the smallest dtype that holds them all."""
    low = int(counts.min(initial=0))
    high = int(counts.max(initial=0))
    return counts.astype(np.min_scalar_type(min(low, -high - 1) if low else high))


def route(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index of each row."""
    return _lookup_leaf_values(downcast_integers(np.arange(len(tree.rows))), tree, bins)


def predict(trees: Iterable[Tree], bins: np.ndarray) -> np.ndarray:
    """Return the sum of the trees' outputs for each row."""
    total = np.zeros(bins.shape[1])
    for tree in trees:
        for batch, outputs in _iter_leaf_value_batches(tree.value, tree, bins):
            total[batch] += outputs
    return total


def encode_counts_and_gradients(gradient: np.ndarray) -> np.ndarray:
    """Pack each row's count and gradient into one number, so a single sum aggregates both.

    The integer part is the fixed-point gradient. The count is a fraction small enough that its
    total stays below 1. If a double could not hold every such sum exactly, fall back to a complex
    number with 1 as the real part and the gradient as the imaginary part.
    """
    units = gradient / FIXED_POINT_UNIT
    radix = _radix(len(gradient))
    largest_sum = (np.abs(units).sum() + abs(units.sum())) / 2
    return (
        units + 1 / radix
        if (largest_sum + 1) * radix <= _MAX_EXACT_INT
        else 1 + 1j * gradient
    )


def histogram(
    tree: Tree,
    leaves: np.ndarray,
    features: Sequence[FeatureSpec],
    bins: np.ndarray,
    packed_stats: np.ndarray,
) -> Sums:
    """Return row counts and gradient sums for the given leaves, each of shape (leaves, bins).

    ``packed_stats`` is the output of ``encode_counts_and_gradients``. Gradient sums are returned
    as multiples of ``FIXED_POINT_UNIT``.
    """
    leaf_slots = np.full(len(tree.rows), len(leaves))
    leaf_slots[leaves] = np.arange(len(leaves))
    slot_codes = (
        _lookup_leaf_values(downcast_integers(leaf_slots), tree, bins),
        int(leaf_slots.max()) + 1,
    )
    columns = [(bins[feature.line], feature.n_bins) for feature in features]
    cells = _build_histograms(slot_codes, columns, packed_stats)[: len(leaves)]
    if np.iscomplexobj(cells):
        return [
            downcast_integers(cells.real),
            downcast_integers(cells.imag / FIXED_POINT_UNIT),
        ]
    units = np.floor(cells)
    return [
        downcast_integers((cells - units) * _radix(len(packed_stats))),
        downcast_integers(units),
    ]


def compute_leaf_sums(
    trees: Sequence[Tree], loss: Loss, bins: np.ndarray, residuals: np.ndarray
) -> Sums:
    """Compute the statistics needed to fit the leaf values of consecutive trees.

    Returns three arrays per tree, holding for each leaf: its row count; its residual sum, or for
    quantile loss a histogram of residuals over ``RESIDUAL_GRID``; and its co-occurrence counts
    with each leaf of each earlier tree.
    """
    leaf_counts = [len(tree.rows) for tree in trees]
    leaves = [(route(tree, bins), len(tree.rows)) for tree in trees]
    similarity_order = sorted(
        range(len(trees)), key=lambda tree_id: _top_feature_per_level(trees[tree_id])
    )
    overlays = _build_overlays(
        {tree_id: leaves[tree_id] for tree_id in similarity_order}
    )
    cooccurrences = dict(_leaf_cooccurrence_tables(overlays, leaf_counts))

    def sum_by_leaf(
        get_cell_weights: Callable[[_JointLeafIndex], np.ndarray],
    ) -> dict[int, np.ndarray]:
        return {
            tree_id: np.bincount(leaf, weights, leaf_counts[tree_id])
            for overlay, weights in zip(
                overlays, map(get_cell_weights, overlays), strict=True
            )
            for tree_id, leaf in overlay.leaves.items()
        }

    row_counts = sum_by_leaf(lambda overlay: overlay.n_rows)
    if loss.quantile is None:
        gradient = loss.gradient(residuals)
        residual_stats = sum_by_leaf(
            lambda overlay: _sum_by_cell(overlay.cell, len(overlay.n_rows), gradient)
        )
    else:
        residual_codes = downcast_integers(
            ((RESIDUAL_GRID[:-1] + RESIDUAL_GRID[1:]) / 2).searchsorted(residuals)
        ), len(RESIDUAL_GRID)
        residual_stats = [
            _build_histograms(leaf, [residual_codes]).ravel() for leaf in leaves
        ]
    sums = []
    for tree_id, n_leaves in enumerate(leaf_counts):
        tables = [cooccurrences.pop((tree_id, earlier)) for earlier in range(tree_id)]
        overlap_counts = np.hstack([np.zeros((n_leaves, 0), np.int32), *tables])
        sums += [
            row_counts[tree_id].astype(int),
            residual_stats[tree_id],
            downcast_integers(overlap_counts.ravel()),
        ]
    return sums


def _top_feature_per_level(tree: Tree) -> list[int]:
    """Return the feature with the highest total gain at each level."""
    return [np.bincount(level.feature, level.gain).argmax() for level in tree.levels]


def _build_overlays(leaves: dict[int, _Codes]) -> list[_JointLeafIndex]:
    """Merge trees in order into joint leaf indexes, starting a new one at the cell limit."""
    overlays = []
    for tree_id, (leaf, n_leaves) in leaves.items():
        n_cells = len(overlays[-1].n_rows) * n_leaves if overlays else math.inf
        if n_cells >= min(_COUNTERS_PER_ROW * len(leaf), _MOST_COUNTERS):
            overlays.append(
                _JointLeafIndex(
                    leaf, _sum_by_cell(leaf, n_leaves), {tree_id: np.arange(n_leaves)}
                )
            )
            continue
        base = overlays.pop()
        cell = base.cell.astype(np.min_scalar_type(n_cells)) * n_leaves + leaf
        n_rows = _sum_by_cell(cell, n_cells)
        nonempty = np.flatnonzero(n_rows != 0)
        dense_ids = np.zeros(n_cells, np.min_scalar_type(len(nonempty)))
        dense_ids[nonempty] = np.arange(len(nonempty))
        base_cells = nonempty // n_leaves
        cell_leaves = {
            earlier: base_leaves.take(base_cells)
            for earlier, base_leaves in base.leaves.items()
        }
        cell_leaves[tree_id] = nonempty - base_cells * n_leaves
        overlays.append(
            _JointLeafIndex(
                _make_unchecked_lookup(dense_ids, len(leaf))(cell),
                n_rows[nonempty],
                cell_leaves,
            )
        )
    return overlays


def _leaf_cooccurrence_tables(
    overlays: Sequence[_JointLeafIndex], leaf_counts: Sequence[int]
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield a table of row counts per leaf pair for each (later, earlier) pair of trees.

    A cell overlaps few cells of another index, so one sort of the rows serves all trees of both.
    """
    dtype = np.min_scalar_type(max(leaf_counts, default=0) ** 2)

    def iter_tables(
        pairs: Iterable, leaves: dict[int, np.ndarray], n_rows: np.ndarray
    ) -> Iterator:
        for earlier, later in map(sorted, pairs):
            flat_indices = leaves[later] * leaf_counts[earlier] + leaves[earlier]
            table = _sum_by_cell(
                flat_indices, leaf_counts[later] * leaf_counts[earlier], n_rows
            )
            yield (later, earlier), table.reshape(leaf_counts[later], -1)

    for overlay in overlays:
        yield from iter_tables(
            combinations(overlay.leaves, 2), overlay.leaves, overlay.n_rows
        )
    for left, right in combinations(overlays, 2):
        *paired_cells, n_rows = _count_cell_pairs(left, right)
        leaves = {
            tree_id: _make_unchecked_lookup(leaf.astype(dtype), len(cells))(cells)
            for overlay, cells in zip((left, right), paired_cells, strict=True)
            for tree_id, leaf in overlay.leaves.items()
        }
        yield from iter_tables(product(left.leaves, right.leaves), leaves, n_rows)


def _count_cell_pairs(
    one: _JointLeafIndex, other: _JointLeafIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the co-occurring cell pairs of two indexes and the row count of each pair."""
    n_bits = len(other.n_rows).bit_length()
    # Use at least 32 bits: only some CPUs sort narrower integers quickly.
    dtype = np.promote_types(np.min_scalar_type(len(one.n_rows) << n_bits), np.uint32)
    pairs = np.left_shift(one.cell, n_bits, dtype=dtype)
    pairs |= other.cell
    pairs.sort()
    is_first = np.ones(len(pairs) + 1, bool)
    np.not_equal(pairs[1:], pairs[:-1], out=is_first[1:-1])
    bounds = np.flatnonzero(is_first)
    unique_pairs = pairs.take(bounds[:-1])
    return (
        unique_pairs >> n_bits,
        unique_pairs & (2**n_bits - 1),
        np.diff(bounds).astype(np.int32),
    )


def _sum_by_cell(
    cell: np.ndarray, n_cells: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """Sum the weights, or count the rows, per cell. ``bincount`` would first copy ``cell``."""
    weights = np.int32(1) if weights is None else weights
    np.add.at(sums := np.zeros(n_cells, weights.dtype), cell, weights)
    return sums


def _lookup_leaf_values(values: np.ndarray, tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return the value of each row's leaf."""
    result = np.empty(bins.shape[1], values.dtype)
    for batch, batch_values in _iter_leaf_value_batches(values, tree, bins):
        result[batch] = batch_values
    return result


def _iter_leaf_value_batches(
    values: np.ndarray, tree: Tree, bins: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice and the leaf values of each batch of rows.

    A level splits on few features, so masking their narrow-dtype arrays is faster than gathering
    each row's split feature. That leaves one lookup per level: the next node's offset and feature,
    packed into a single integer.
    """
    if not tree.levels:
        yield slice(None), values
        return
    steps = []
    for parent_level, level in pairwise(tree.levels):
        split_features = np.flatnonzero(np.bincount(level.feature, level.gain))
        feature_slots = np.where(
            level.gain > 0,
            split_features.searchsorted(level.feature),
            len(split_features),
        )
        n_bits = int(feature_slots.max()).bit_length()
        nodes = level.offset << n_bits | feature_slots
        nodes = nodes.astype(np.min_scalar_type(len(level.child) << n_bits))
        steps.append(
            (
                _make_unchecked_lookup(nodes[parent_level.child], bins.shape[1]),
                n_bits,
                split_features.tolist(),
            )
        )
    leaf_lookup = _make_unchecked_lookup(values[tree.levels[-1].child], bins.shape[1])
    for batch in _batch_slices(bins.shape[1]):
        child_index = bins[tree.levels[0].feature[0], batch]
        for nodes, n_bits, split_features in steps:
            node = nodes(child_index)
            if n_bits:
                feature_slots = node.astype(np.min_scalar_type(len(split_features))) & (
                    2**n_bits - 1
                )
                split_bins = np.zeros(len(node), bins.dtype)
                for slot, feature in enumerate(split_features):
                    split_bins += bins[feature, batch] * (feature_slots == slot).view(
                        np.uint8
                    )
                child_index = (node >> n_bits) + split_bins
            else:
                child_index = node + bins[split_features[0], batch]
        yield batch, leaf_lookup(child_index)


def _build_histograms(
    groups: _Codes, columns: Sequence[_Codes], weights: np.ndarray | None = None
) -> np.ndarray:
    """Build per-group histograms of weights or row counts, concatenated across ``columns``.

    Low-cardinality columns are bundled into a joint histogram, which is then marginalized. That
    scans the rows once per bundle rather than once per column.
    """
    (group_ids, n_groups), widths = groups, [width for _, width in columns]
    tables = {}
    for bundle in _bundle_columns(
        widths, min(len(group_ids) // _ROWS_PER_CELL, _CHUNK_SIZE - 1) // n_groups
    ):
        dtype = np.min_scalar_type(n_groups * math.prod(widths[i] for i in bundle))
        cell, n_cells = group_ids.astype(dtype), n_groups
        for i in reversed(bundle):
            cell += np.multiply(columns[i][0], n_cells, dtype=dtype, casting="unsafe")
            n_cells *= widths[i]
        cells = _sum_by_cell(cell, n_cells, weights)
        for i in bundle[:-1]:
            cells = cells.reshape(widths[i], -1, n_groups)
            tables[i], cells = np.einsum("ijk->ik", cells), cells.sum(axis=0)
        tables[bundle[-1]] = cells.reshape(-1, n_groups)
        if weights is None:
            tables |= {i: downcast_integers(tables[i]) for i in bundle}
    return np.concatenate([tables[i] for i in range(len(columns))]).T


def _bundle_columns(widths: Sequence[int], max_cells: int) -> list[list[int]]:
    """Greedily pack column indices into bundles whose widths multiply to at most ``max_cells``.

    A column that exceeds the limit by itself gets its own bundle.
    """
    bundles, cell_counts = [], []
    for i in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        for bundle_id, n_cells in enumerate(cell_counts):
            if n_cells * widths[i] <= max_cells:
                bundles[bundle_id].append(i)
                cell_counts[bundle_id] *= widths[i]
                break
        else:
            bundles.append([i])
            cell_counts.append(widths[i])
    return bundles


def _batch_slices(n_rows: int) -> list[slice]:
    """Split the rows into even batches of one to two times ``_CHUNK_SIZE``, or one smaller one."""
    n_batches = max(n_rows // _CHUNK_SIZE, 1)
    return [
        slice(*bounds)
        for bounds in pairwise(n_rows * i // n_batches for i in range(n_batches + 1))
    ]


def _make_unchecked_lookup(
    values: np.ndarray, n_indices: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup for indices known to be valid. Skipping bounds checks is about 2x faster."""
    if n_indices < _MIN_ARROW_SIZE:
        return partial(values.take, mode="wrap")
    table = _viewed(values)

    def lookup(indices: np.ndarray) -> np.ndarray:
        result = _TAKE.call([table, _viewed(indices)], _UNCHECKED)
        return np.frombuffer(result.buffers()[1], values.dtype, len(indices))

    return lookup


def _viewed(numbers: np.ndarray) -> pa.Array:
    """Reinterpret the array's bytes as an Arrow array of unsigned integers."""
    data = pa.py_buffer(np.ascontiguousarray(numbers))
    return pa.Array.from_buffers(
        _UINT_TYPES[numbers.itemsize], len(numbers), [None, data], 0
    )


def _radix(n_rows: int) -> int:
    return 2 ** n_rows.bit_length()


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values / FIXED_POINT_UNIT) * FIXED_POINT_UNIT
