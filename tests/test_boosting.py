"""Test tree computations against brute-force references, and check boosting invariants."""

import gc
import pickle
import tracemalloc
from dataclasses import replace
from itertools import batched, combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from gablemark.valuation import blocks, passes, trees
from gablemark.valuation.binning import MAX_BINS, Binning
from gablemark.valuation.blocks import BlockDataset
from gablemark.valuation.boosting import (
    FitSpec,
    FitResult,
    fit_boosted_trees,
    fit_residual_quantiles,
)
from gablemark.valuation.orders import PassRequest, TreeParams
from gablemark.valuation.passes import PassRunner
from gablemark.valuation.splits import split_leaves
from gablemark.valuation.trees import Loss, Tree
from tests.helpers import physical_plan

BINNING = Binning([[step + 0.5 for step in range(1, 30)], 6, [1.5], [1.5]])
FEATURES = BINNING.layout()
SETTINGS = TreeParams(num_leaves=20, learning_rate=0.15, min_leaf_rows=25, max_trees=70)
ZERO_START_LOSS = Loss(start=0.0)


def make_synthetic_data(n_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate binned features and labels from a sine of feature 0 plus a per-category offset.

    Feature 1 is the category, feature 2 sets the noise level, and feature 3 is constant.
    """
    rng = np.random.default_rng(seed)
    bins = np.array(
        [rng.integers(*bounds, n_rows) for bounds in [(1, 31), (0, 6), (1, 3), (1, 2)]]
    )
    signal = np.sin(bins[0] / 5) + np.array([0, 2, -1, 2, 0, -1])[bins[1]]
    return bins, signal + rng.normal(0, np.where(bins[2] == 2, 0.4, 0.1))


def pack_examples(
    spark, bins: np.ndarray, labels: np.ndarray, binning: Binning = BINNING
) -> BlockDataset:
    rows = pa.table(
        {"id": range(len(labels)), "values": (1.0 * bins).T.tolist(), "label": labels}
    )
    return BlockDataset.pack(spark.createDataFrame(rows), binning, "id", len(labels))


def fit_single_level_tree(bins, labels, features, branches: int, min_rows: int) -> Tree:
    row_stats = 1 + 1j * ZERO_START_LOSS.gradient(labels)
    sums = trees.histogram(Tree(), np.array([0]), features, bins, row_stats)
    return split_leaves(Tree(), sums, features, min_rows, branches, size=100)


def squared_error(labels: np.ndarray, groups: np.ndarray) -> float:
    return sum(
        labels[groups == group].var() * (groups == group).sum() for group in set(groups)
    )


@pytest.mark.parametrize("min_rows", [1, 90, 301])
def test_numeric_splits_match_greedy_search(min_rows):
    bins, labels = make_synthetic_data(600, seed=1)
    splits = []
    for _ in range(3):
        groupings = {
            split: np.digitize(bins[0], sorted([*splits, split]))
            for split in range(2, 31)
        }
        candidates = [
            split
            for split, groups in groupings.items()
            if np.bincount(groups, minlength=len(splits) + 2).min() >= min_rows
        ]
        splits += sorted(
            candidates,
            key=lambda split, by_split=groupings: squared_error(
                labels, by_split[split]
            ),
        )[:1]
    expected = np.digitize(bins[0], sorted(splits))

    tree = fit_single_level_tree(
        bins, labels, FEATURES[:1], branches=4, min_rows=min_rows
    )
    assert trees.route(tree, bins).tolist() == expected.tolist()
    assert tree.rows.tolist() == (
        np.bincount(expected).tolist() if splits else [np.inf]
    )
    gain = sum(level.gain.sum() for level in tree.levels)
    assert gain == pytest.approx(600 * labels.var() - squared_error(labels, expected))


def test_categorical_split_matches_exhaustive_search():
    bins, labels = make_synthetic_data(600, seed=2)
    subsets = [subset for size in (1, 2, 3) for subset in combinations(range(6), size)]
    min_error = min(
        squared_error(labels, np.isin(bins[1], subset)) for subset in subsets
    )
    tree = fit_single_level_tree(bins, labels, FEATURES, branches=2, min_rows=1)
    assert tree.levels[0].feature.tolist() == [1]
    assert squared_error(labels, trees.route(tree, bins)) == pytest.approx(min_error)


def test_fitted_bins_preserve_outliers_and_separate_nulls(spark):
    sizes = np.random.default_rng(0).lognormal(4.4, 0.3, 5_000).tolist()
    rare_values = [
        [None, None],
        [-3.0, 10.0],
        [6.0, 88.0],
        [55.0, 92.0],
        [100.0, 500.0],
        [120.0, 800.0],
    ]
    rows = pa.table({"values": [*rare_values, *[[6.0, size] for size in sizes]]})
    binning = Binning.fit(spark.createDataFrame(rows), [None, None])
    for feature_bins in binning.bins(pa.array(rare_values)).tolist():
        assert feature_bins == sorted({0, *feature_bins})
    assert MAX_BINS / 2 < binning.layout()[1].n_bins <= MAX_BINS + 1


@pytest.fixture(scope="module")
def fit(spark) -> FitSpec:
    return FitSpec(
        pack_examples(spark, *make_synthetic_data(6_000, seed=3)),
        SETTINGS,
        ZERO_START_LOSS,
    )


@pytest.fixture(scope="module")
def model(fit) -> FitResult:
    return fit_boosted_trees([fit])[0]


def test_holdout_error_is_near_noise_floor(model):
    bins, labels = make_synthetic_data(6_000, seed=4)
    noise_variance = (0.4**2 + 0.1**2) / 2
    assert (
        np.mean((trees.predict(model.trees, bins) - labels) ** 2) < 1.1 * noise_variance
    )


def test_trees_respect_params_and_cover_all_rows(model):
    bins, _ = make_synthetic_data(6_000, seed=3)
    leaf_counts = [
        np.bincount(trees.route(tree, bins)).tolist() for tree in model.trees
    ]
    assert leaf_counts == [tree.rows.tolist() for tree in model.trees]
    assert SETTINGS.trees_per_pass < len(model.trees) <= SETTINGS.max_trees
    assert max(map(len, leaf_counts)) == SETTINGS.num_leaves
    assert min(map(min, leaf_counts)) >= SETTINGS.min_leaf_rows


def test_leaf_values_are_mean_residuals_scaled_by_learning_rate(model):
    bins, residual = make_synthetic_data(6_000, seed=3)
    for tree in model.trees:
        leaf_ids = trees.route(tree, bins)
        step = (
            SETTINGS.learning_rate
            * np.bincount(leaf_ids, residual)
            / np.bincount(leaf_ids)
        )
        assert tree.value == pytest.approx(step, abs=1e-6)
        residual = residual - tree.value[leaf_ids]


def test_first_update_scales_with_learning_rate_and_depth_is_unlimited(fit):
    deep_params = replace(SETTINGS, max_trees=1, branches=2, feature_share=1)
    param_grid = [replace(deep_params, learning_rate=rate) for rate in (0.1, 0.05)]
    full_rate, half_rate = fit_boosted_trees(
        [replace(fit, settings=params) for params in param_grid]
    )
    assert half_rate.trees[0].value == pytest.approx(full_rate.trees[0].value / 2)
    assert len(full_rate.trees[0].levels) == 5


def test_stops_early_when_validation_error_plateaus(spark):
    bins, labels = make_synthetic_data(2_000, seed=7)
    noise_dataset = pack_examples(
        spark, bins, np.random.default_rng(0).permutation(labels)
    )
    [fitted] = fit_boosted_trees(
        [FitSpec(noise_dataset, replace(SETTINGS, max_trees=600), Loss(labels.mean()))]
    )
    assert len(fitted.trees) < 3 * SETTINGS.trees_per_pass


def test_category_ids_beyond_16_bits_do_not_collide(spark):
    bins = np.tile([[3, 65_539, 69_999]], 300)
    dataset = pack_examples(
        spark, bins, np.tile([0.0, 1.0, 2.0], 300), Binning([70_000])
    )
    [fitted] = fit_boosted_trees(
        [FitSpec(dataset, TreeParams(learning_rate=1, max_trees=1), ZERO_START_LOSS)]
    )
    assert trees.predict(fitted.trees, bins[:, :3]) == pytest.approx([0, 1, 2])


def test_model_is_independent_of_block_layout_and_concurrent_fits(
    spark, model, monkeypatch
):
    monkeypatch.setattr(blocks, "_ROWS_PER_BLOCK", (500, 1_000))
    monkeypatch.setattr(passes, "_FAN_IN", 2)
    bins, labels = make_synthetic_data(6_000, seed=3)
    multi_block = pack_examples(spark, bins, labels)
    tiny = pack_examples(spark, bins[:, :3], labels[:3])
    stump_params = replace(SETTINGS, num_leaves=2, learning_rate=1)
    fits = [(tiny, stump_params), (multi_block, stump_params), (multi_block, SETTINGS)]
    tiny_model, _, refitted = fit_boosted_trees(
        [FitSpec(*fit, ZERO_START_LOSS) for fit in fits]
    )
    assert (
        trees.predict(refitted.trees, bins).tolist()
        == trees.predict(model.trees, bins).tolist()
    )
    assert trees.predict(tiny_model.trees, bins) == pytest.approx(
        labels[:3].mean(), abs=1e-4
    )


def test_residual_join_does_not_reshuffle_bins(fit, model):
    with PassRunner([fit.examples] * 3) as runner:
        for tree in model.trees[:4]:
            runner.subtract(dict.fromkeys(range(3), [tree]))
        plan_above_cache = physical_plan(runner._rows).split("InMemoryRelation")[0]
        assert "Join" in plan_above_cache
        assert "Exchange" not in plan_above_cache
        assert runner._rows.count() == fit.examples.n_blocks


def test_blocks_are_reloaded_after_cache_eviction(spark, fit, model, monkeypatch):
    def clear_cache_and_run(*args, run=PassRunner.run):
        spark.catalog.clearCache()
        return run(*args)

    monkeypatch.setattr(PassRunner, "run", clear_cache_and_run)
    [refitted] = fit_boosted_trees([fit])
    bins, _ = make_synthetic_data(100, seed=6)
    assert (
        trees.predict(refitted.trees, bins).tolist()
        == trees.predict(model.trees, bins).tolist()
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_quantile_models_respect_params_and_are_calibrated_per_noise_level(fit, model):
    quantiles = {"low": 0.1, "high": 0.9}
    bins, labels = make_synthetic_data(6_000, seed=5)
    residuals = labels - trees.predict(model.trees, bins)
    for name, quantile_trees in fit_residual_quantiles(fit, model, quantiles).items():
        assert max(len(tree.rows) for tree in quantile_trees) == SETTINGS.num_leaves
        assert (
            1
            <= min(min(tree.rows) for tree in quantile_trees) / SETTINGS.min_leaf_rows
            < 2
        )
        is_below = residuals <= trees.predict(quantile_trees, bins)
        coverage = [is_below[bins[2] == noise_level].mean() for noise_level in (1, 2)]
        assert coverage == pytest.approx([quantiles[name]] * 2, abs=0.03)


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_routing_matches_level_traversal_with_bounded_memory(model):
    bins = make_synthetic_data(300_000, seed=8)[0].astype(np.uint8)
    row_indices = np.arange(bins.shape[1])
    for tree in model.trees:
        node = np.zeros_like(row_indices)
        for level in tree.levels:
            node = level.child[
                level.offset[node] + bins[level.feature[node], row_indices]
            ]
        assert np.array_equal(trees.route(tree, bins), node)
    assert measure_peak_memory(lambda: trees.route(model.trees[0], bins)) < 8 * len(
        row_indices
    )


def test_joint_histogram_matches_per_feature_histograms(model):
    bins, labels = make_synthetic_data(20_000, seed=9)
    tree = model.trees[0]
    leaves = np.array([4, 0, 2])
    gradient = ZERO_START_LOSS.gradient(labels)
    sums = trees.histogram(tree, leaves, FEATURES, bins, 1 + 1j * gradient)
    for histogram, weights in zip(
        sums, [1, gradient / trees.FIXED_POINT_UNIT], strict=True
    ):
        for leaf_histogram, leaf in zip(histogram, leaves, strict=True):
            leaf_weights = weights * (trees.route(tree, bins) == leaf)
            expected = [
                np.bincount(bins[feature.line], leaf_weights, feature.n_bins)
                for feature in FEATURES
            ]
            assert np.array_equal(leaf_histogram, np.concatenate(expected))


def test_leaf_cooccurrence_counts_use_bounded_memory(model):
    bins, labels = make_synthetic_data(300_000, seed=9)
    ensemble, sums = model.trees[:16], []
    peak = measure_peak_memory(
        lambda: sums.extend(
            trees.compute_leaf_sums(ensemble, ZERO_START_LOSS, bins, labels)
        )
    )
    assert peak < 64 * len(labels)
    expected = [
        np.zeros((len(ensemble[-1].rows), len(tree.rows)), int)
        for tree in ensemble[:-1]
    ]
    for counts, tree in zip(expected, ensemble[:-1], strict=True):
        np.add.at(counts, (trees.route(ensemble[-1], bins), trees.route(tree, bins)), 1)
    assert np.array_equal(sums[-1], np.hstack(expected).ravel())


def test_trees_with_same_structure_compute_each_feature_histogram_once(monkeypatch):
    bins, labels = make_synthetic_data(600, seed=10)
    aggregated_features = []

    def compute_sums(tree_ids) -> dict:
        request = PassRequest(
            FEATURES,
            SETTINGS,
            ZERO_START_LOSS,
            False,
            dict.fromkeys(tree_ids, Tree()),
            [],
        )
        return dict(request.sums(bins, labels, np.zeros(600, bool)))

    def spy_histogram(tree, leaves, features, *args):
        aggregated_features.extend(features)
        return trees.histogram(tree, leaves, features, *args)

    monkeypatch.setattr("gablemark.valuation.orders.histogram", spy_histogram)
    batched_sums = compute_sums(range(16))
    assert sorted(aggregated_features) == FEATURES
    assert all(
        np.array_equal(batched_sums[tree_id], compute_sums([tree_id])[tree_id])
        for tree_id in range(16)
    )


def test_rows_are_binned_before_shuffle_into_blocks(spark, set_conf, monkeypatch):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    monkeypatch.setattr(blocks, "scratch_table", lambda df: df)
    bins, labels = make_synthetic_data(600, seed=11)
    blocks_df = pack_examples(spark, bins, labels).blocks
    assert "values" not in physical_plan(blocks_df).split("Exchange")[0]
    [block] = blocks_df.collect()
    label_order = blocks.from_bytes(block.labels).argsort()
    assert np.array_equal(
        blocks.from_bytes(block.bins)[:, label_order], bins[:, labels.argsort()]
    )


def test_pass_sends_one_large_block_per_arrow_batch(fit):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    with PassRunner([fit.examples]) as runner:
        large_df = runner._rows.selectExpr(
            "explode(array_repeat(repeat(hex(labels), 30), 4))"
        )
        assert [
            row.n for row in large_df.mapInArrow(get_batch_sizes, "n bigint").collect()
        ] == [1] * 4


def test_many_fits_on_few_blocks_are_distributed_across_tasks(fit, model, monkeypatch):
    monkeypatch.setattr(passes, "_ROWS_PER_TASK", 12_000)
    with PassRunner([fit.examples] * 6) as runner:
        fits_by_partition = runner._rows.selectExpr(
            "spark_partition_id()", "fits"
        ).collect()
    assert dict(fits_by_partition) == {0: [0, 3], 1: [1, 4], 2: [2, 5]}
    bins, _ = make_synthetic_data(100, seed=6)
    for refitted in fit_boosted_trees([fit, fit]):
        assert np.array_equal(
            trees.predict(refitted.trees, bins), trees.predict(model.trees, bins)
        )


def test_large_fits_materialize_residuals_earlier_with_same_result(
    fit, model, monkeypatch
):
    def run_after_two_updates() -> tuple[bool, dict]:
        with PassRunner([fit.examples]) as runner:
            for tree in model.trees[:2]:
                runner.subtract({0: [tree]})
            validation_request = PassRequest(
                FEATURES, SETTINGS, ZERO_START_LOSS, True, {}, []
            )
            return "residuals" in runner._rows.columns, runner.run(
                {0: validation_request}
            )

    is_materialized, errors = run_after_two_updates()
    assert not is_materialized
    monkeypatch.setattr(passes, "_MANY_ROWS_PER_CORE", 6_000)
    assert run_after_two_updates() == (True, errors)


def test_tree_params_must_be_positive():
    with pytest.raises(ValueError, match="min_leaf_rows"):
        TreeParams(min_leaf_rows=0)


@pytest.mark.parametrize(
    ("scale", "n_bytes"), [(0.01, 8), (100, 8), (-100, 8), (3_000, 16)]
)
def test_count_and_gradient_pack_into_one_double_when_sums_stay_exact(scale, n_bytes):
    bins, labels = make_synthetic_data(4_096, seed=12)
    gradient = ZERO_START_LOSS.gradient(scale * labels)
    row_stats = trees.encode_counts_and_gradients(gradient)
    assert row_stats.itemsize == n_bytes
    sums = trees.histogram(Tree(), np.array([0]), FEATURES, bins, row_stats)
    for [leaf_histogram], weights in zip(
        sums, [None, gradient / trees.FIXED_POINT_UNIT], strict=True
    ):
        expected = [
            np.bincount(bins[feature.line], weights, feature.n_bins)
            for feature in FEATURES
        ]
        assert np.array_equal(leaf_histogram, np.concatenate(expected))


def test_sparse_encoding_shrinks_payloads_and_preserves_totals():
    rng = np.random.default_rng(13)
    shapes = [(2,), (60, 700), (90_001,)]
    partial_sums = [
        [rng.integers(-999, 999, shape) * (rng.random(shape) < 0.2) for shape in shapes]
        for _ in range(3)
    ]
    payloads = [
        pickle.dumps(passes._pack_sparse(sums), pickle.HIGHEST_PROTOCOL)
        for sums in partial_sums
    ]
    assert 4 * len(payloads[0]) < len(pickle.dumps(partial_sums[0]))
    [(_, totals)] = passes._reduce_sums_by_key(
        [pa.record_batch({"fit": [0] * 3, "payload": payloads})]
    )
    for total, *arrays in zip(totals, *partial_sums, strict=True):
        assert np.array_equal(total, sum(arrays))


def test_small_reduce_uses_single_partition(fit, monkeypatch):
    partition_counts = []

    def spy_mapped(df, stage, original=passes._mapped):
        partition_counts.append(df.rdd.getNumPartitions())
        return original(df, stage)

    monkeypatch.setattr(passes, "_mapped", spy_mapped)
    with PassRunner([fit.examples]) as runner:
        results = runner.run(
            {
                0: PassRequest(
                    FEATURES, SETTINGS, ZERO_START_LOSS, False, {7: Tree()}, []
                )
            }
        )
    assert (partition_counts[-1], list(results[0])) == (1, [7])


def test_tree_is_converted_to_arrow_once_regardless_of_row_count(model, monkeypatch):
    bins = make_synthetic_data(300_001, seed=14)[0].astype(np.uint8)
    tree, dtypes = model.trees[0], []
    expected = np.hstack(
        [trees.predict([tree], chunk) for chunk in np.array_split(bins, 30, axis=1)]
    )

    def spy_viewed(array, original=trees._viewed):
        dtypes.append(array.dtype)
        return original(array)

    monkeypatch.setattr(trees, "_viewed", spy_viewed)
    assert np.array_equal(trees.predict([tree], bins), expected)
    assert dtypes.count(tree.value.dtype) == 1


def test_worker_excludes_loaded_modules_from_gc_scans(fit):
    def stage(batches):
        is_scanned = any(obj is vars(np) for obj in gc.get_objects())
        return ((0, 0, 0, is_scanned) for _ in batches)

    [row] = passes._mapped(fit.examples.blocks, stage).collect()
    assert pickle.loads(row.payload) is False


def test_validation_pass_aggregates_training_rows_without_copying(
    fit, model, monkeypatch
):
    [block] = fit.examples.blocks.select("bins", "labels", "validates").collect()
    bins, labels, is_validation = map(blocks.from_bytes, block)
    validation_request = PassRequest(
        FEATURES, SETTINGS, ZERO_START_LOSS, True, {0: Tree()}, model.trees[:2]
    )
    reversed_sums = dict(
        validation_request.sums(bins[:, ::-1], labels[::-1], is_validation[::-1])
    )

    def spy_histogram(tree, leaves, features, train_bins, row_stats):
        assert np.shares_memory(train_bins, bins)
        assert np.array_equal(train_bins, bins[:, ~is_validation])
        return trees.histogram(tree, leaves, features, train_bins, row_stats)

    monkeypatch.setattr("gablemark.valuation.orders.histogram", spy_histogram)
    np.testing.assert_equal(
        dict(validation_request.sums(bins, labels, is_validation)), reversed_sums
    )


def test_block_read_is_zero_copy():
    bins, labels = make_synthetic_data(100_000, seed=15)
    columns = {"bins": [blocks.to_bytes(bins)], "labels": [blocks.to_bytes(labels)]}
    batch = pa.record_batch({"fits": [[3]], **columns})
    decoded = []
    assert (
        measure_peak_memory(lambda: decoded.extend(passes._read_blocks([batch])))
        < labels.nbytes / 4
    )
    np.testing.assert_equal(decoded[0][1:], (bins, {3: labels}))


@pytest.mark.parametrize("n_bins", [63, 127, 256, 257])
def test_leaf_sums_avoid_full_scan_per_tree_pair(n_bins, monkeypatch):
    bins = np.random.default_rng(16).integers(0, n_bins, (2, 100_000), np.uint16)
    ensemble = [Tree()]
    for i, n_leaves in enumerate(range(n_bins - 14, n_bins + 1)):
        child = trees.downcast_integers(np.arange(n_bins) * n_leaves // n_bins)
        level = trees.TreeLevel(np.array([i % 2]), np.zeros(1, int), child, np.ones(1))
        ensemble.append(Tree((level,), np.ones(n_leaves)))
    scan_sizes = []

    def spy_bincount(indices, *args, bincount=np.bincount, **kwargs):
        scan_sizes.append(len(indices))
        return bincount(indices, *args, **kwargs)

    monkeypatch.setattr(np, "bincount", spy_bincount)
    sums = trees.compute_leaf_sums(ensemble, ZERO_START_LOSS, bins, np.zeros(100_000))
    assert scan_sizes.count(100_000) < len(list(combinations(ensemble, 2))) / 2
    leaf_ids_by_tree = [trees.route(tree, bins) for tree in ensemble]
    for i, tree in enumerate(ensemble[1:], start=1):
        expected = [
            np.zeros((len(tree.rows), len(other.rows)), int) for other in ensemble[:i]
        ]
        for counts, leaf_ids in zip(expected, leaf_ids_by_tree[:i], strict=True):
            np.add.at(counts, (leaf_ids_by_tree[i], leaf_ids), 1)
        assert np.array_equal(sums[3 * i], np.bincount(leaf_ids_by_tree[i]))
        assert np.array_equal(sums[3 * i + 2], np.hstack(expected).ravel())


def test_similar_trees_are_aggregated_together_regardless_of_order(monkeypatch):
    rng = np.random.default_rng(17)
    bins = rng.integers(0, 250, (2, 100_000), np.uint8)
    residuals = rng.normal(size=100_000)
    ensemble, scan_sizes = [], []
    for i, n_leaves in enumerate(range(48, 64)):
        child = trees.downcast_integers(np.arange(250) * n_leaves // 250)
        level = trees.TreeLevel(np.array([i % 2]), np.zeros(1, int), child, np.ones(1))
        ensemble.append(Tree((level,), np.ones(n_leaves)))

    def spy_bincount(indices, *args, bincount=np.bincount, **kwargs):
        scan_sizes.append(len(indices))
        return bincount(indices, *args, **kwargs)

    def spy_add_at(totals, indices, values, add_at=np.add.at):
        scan_sizes.append(len(indices))
        add_at(totals, indices, values)

    with monkeypatch.context() as patch:
        patch.setattr(np, "bincount", spy_bincount)
        patch.setattr(np, "add", SimpleNamespace(at=spy_add_at))
        sums = trees.compute_leaf_sums(ensemble, ZERO_START_LOSS, bins, residuals)
    assert scan_sizes.count(100_000) < 1.5 * len(ensemble)
    for tree, (row_counts, gradient_sums, _) in zip(
        ensemble, batched(sums, 3), strict=True
    ):
        leaf_ids = trees.route(tree, bins)
        assert np.array_equal(row_counts, np.bincount(leaf_ids))
        assert np.array_equal(
            gradient_sums, np.bincount(leaf_ids, ZERO_START_LOSS.gradient(residuals))
        )


@pytest.mark.parametrize("n_rows", [0, 1, 40, 3_000])
@pytest.mark.parametrize("loss", [ZERO_START_LOSS, Loss(0.0, quantile=0.9)])
def test_leaf_cooccurrence_counts_are_exact_for_any_block_size(model, n_rows, loss):
    (bins, labels), ensemble = make_synthetic_data(n_rows, seed=18), [
        *model.trees[:7],
        Tree(),
    ]
    one_hot_leaves = [
        np.eye(len(tree.rows))[trees.route(tree, bins)] for tree in ensemble
    ]
    sums = trees.compute_leaf_sums(ensemble, loss, bins, labels)
    for i, one_hot in enumerate(one_hot_leaves[1:], start=1):
        assert np.array_equal(sums[3 * i], one_hot.sum(axis=0))
        assert np.array_equal(
            sums[3 * i + 2], (one_hot.T @ np.hstack(one_hot_leaves[:i])).ravel()
        )


def test_predict_does_not_allocate_second_full_size_buffer(model):
    bins = make_synthetic_data(500_000, seed=19)[0].astype(np.uint8)
    assert (
        measure_peak_memory(lambda: trees.predict(model.trees[:3], bins))
        < 12 * bins.shape[1]
    )


def test_sparse_sums_are_reduced_without_densifying():
    rng, actual = np.random.default_rng(20), []
    arrays = [rng.normal(size=500_000) * (rng.random(500_000) < 0.01) for _ in range(4)]
    payloads = [pickle.dumps(passes._pack_sparse([array])) for array in arrays]
    batch = pa.record_batch({"fit": [0] * 4, "payload": payloads})
    assert (
        measure_peak_memory(lambda: actual.extend(passes._reduce_sums_by_key([batch])))
        < 1.5 * arrays[0].nbytes
    )
    np.testing.assert_equal(actual, [((0,), [sum(arrays)])])


@pytest.mark.parametrize("shares", [(0.9, 0.1), (0.1, 0.9)])
def test_dense_and_sparse_arrays_reduce_in_either_order(shares):
    rng = np.random.default_rng(21)
    arrays = [np.uint8(200) * (rng.random((90, 70)) < density).T for density in shares]
    payloads = [pickle.dumps(passes._pack_sparse([array])) for array in arrays]
    [(_, [total])] = passes._reduce_sums_by_key(
        [pa.record_batch({"fit": [0] * 2, "payload": payloads})]
    )
    assert np.array_equal(total, np.sum(arrays, axis=0))
