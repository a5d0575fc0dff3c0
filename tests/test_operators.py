"""Test generic operators against brute-force references on data with hot keys, ties and nulls."""

import random
from collections import Counter
from itertools import count

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, when

from gablemark.operators import quantiles
from gablemark.operators.joins import lookup, as_scalar_subquery
from gablemark.operators.nearest import find_nearest_neighbours
from gablemark.operators.ordering import (
    magnitude_block,
    with_running_totals,
    with_global_position,
)
from gablemark.operators.ranking import top_k_per_group
from gablemark.operators.sizes import ensure_size_estimate, repartition_across_cores
from gablemark.operators.votes import propagate_labels
from tests.helpers import (
    assert_same_rows,
    evaluate_column_function,
    index_by_key,
    physical_plan,
    records,
    table,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of the rows have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 301)
    return spark.range(6_000, numPartitions=3).withColumn("key", key)


@pytest.fixture
def labels(spark):
    return spark.range(200).select(
        col("id").alias("key"), (col("id") * 7).alias("label")
    )


def test_small_lookup_table_is_broadcast(skewed, labels):
    joined_df = lookup(skewed, labels, ["key"], spread_by="id")
    assert "Exchange hashpartitioning" not in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(labels, "key", "left"))


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, labels, no_broadcast, how):
    assert_same_rows(
        lookup(skewed, labels, ["key"], "id", how), skewed.join(labels, "key", how)
    )


def test_salted_lookup_spreads_hot_key_across_partitions(
    skewed, labels, no_broadcast, set_conf
):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "16")
    joined_df = lookup(skewed, labels, ["key"], spread_by="id")
    row_counts = Counter(
        pid for pid, _ in joined_df.select(spark_partition_id(), "label").collect()
    )
    assert max(row_counts.values()) < 0.2 * row_counts.total()


def test_ensure_size_estimate_materializes_at_most_once(labels, no_broadcast):
    materialized_df = ensure_size_estimate(labels)
    assert materialized_df.inputFiles()
    assert ensure_size_estimate(materialized_df) is materialized_df


def test_repartitions_only_when_cores_would_be_idle(spark):
    def is_shuffled(size_mb: float) -> bool:
        df = spark.range(int(size_mb * 2**20 / 8), numPartitions=1)
        return "Exchange" in physical_plan(repartition_across_cores(df, "id"))

    assert is_shuffled(2) == (spark.sparkContext.defaultParallelism > 2)
    assert not is_shuffled(0.1)
    assert not is_shuffled(10_000)


def test_scalar_subquery_of_empty_dataframe_is_null(spark):
    assert spark.range(1).select(as_scalar_subquery(spark.range(0))).first()[0] is None


def test_magnitude_block_is_non_decreasing(spark):
    values = [-1e300, -2.0, -1.0, -5e-324, 0.0, 5e-324, 0.5, 1.0, 1.0001, 1.01, 1e300]
    blocks = evaluate_column_function(spark, magnitude_block, values, "double")
    assert [blocks[value] for value in values] == sorted(blocks.values())
    assert blocks[1.0] < blocks[1.01]


def test_running_totals_match_window_sums(skewed):
    weight = col("id") % 3
    window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {
            "w_before": F.sum(weight).over(window.orderBy("id")) - weight,
            "w_total": F.sum(weight).over(window),
        }
    )
    block = floor(col("id") / 100)
    assert_same_rows(
        with_running_totals(skewed, ["key"], ["id"], block, {"w": weight}), expected_df
    )


def test_global_position_follows_sort_order(skewed, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = records(with_global_position(skewed.fillna(-1), ["key", "id"]))
    rows.sort(key=lambda row: (row["key"], row["id"]))
    assert [row["position"] for row in rows] == list(range(6_000))
    assert {row["n_rows"] for row in rows} == {6_000}


def test_top_k_per_group_limits_rows_before_shuffle(skewed):
    plan = physical_plan(top_k_per_group(skewed, ["key"], ["id"], 3, "rank"))
    assert "Partial" in plan.split("Exchange hashpartitioning")[1]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_exact_quantiles_match_numpy(spark, set_conf, broadcast_limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.normal(0, 1e4, 2_001).tolist(),
        "tied": [7.0] * 900 + rng.integers(0, 15, 100).astype(float).tolist(),
        "two": [-1.0, 1e9],
        "one": [0.0],
        None: [3.0, 1.0, 2.0, 4.0],
    }
    rows = [
        {"name": name, "x": x}
        for name, values in groups.items()
        for x in [*values, None]
    ]
    levels = {"least": 0.0, "low": 0.07, "middle": 0.5, "high": 0.99, "greatest": 1.0}
    positions = {
        name: quantiles.quantile_position(level) for name, level in levels.items()
    }
    actual_df = quantiles.exact_quantiles(
        table(spark, "name string, x double", [*rows, {"name": "no value"}]),
        ["name"],
        col("x"),
        positions | {"upper": quantiles.upper_median},
    )
    expected = [
        {
            "name": name,
            **{
                column: float(np.quantile(values, level))
                for column, level in levels.items()
            },
            "upper": sorted(values)[len(values) // 2],
        }
        for name, values in groups.items()
    ]
    assert_same_rows(actual_df, expected)


def test_exact_medians_apply_frequency_weights(spark):
    rows = [
        {"a": 1, "b": 5, "times": 3},
        {"a": 2, "times": 1},
        {"a": 9, "b": 6, "times": 2},
    ]
    counts_df = table(spark, "a int, b int, times bigint", rows)
    medians_df = quantiles.exact_medians(
        counts_df, [], {"a": col("a"), "b": col("b")}, "times"
    )
    assert records(medians_df) == [{"a": 1.5, "b": 5.0}]


def test_nearest_neighbours_match_brute_force(spark, no_broadcast):
    rng = random.Random(2)
    samples = [("hot", 50.0)] * 200 + [
        ("few", 1.0),
        ("few", 9.0),
        ("few", None),
        (None, 1.0),
    ]
    samples += [("hot", float(rng.randint(-20, 80))) for _ in range(60)]
    rng.shuffle(samples)
    points = [{"id": n, "group": group, "x": x} for n, (group, x) in enumerate(samples)]
    queries = [
        {"group": group, "x": x}
        for group in ("hot", "few", "none", None)
        for x in (None, -1e300, -1e6, 1e6, 1e17, *[i / 2 for i in range(-50, 170, 3)])
    ]
    schema = "id int, group string, x double"
    neighbours_df = find_nearest_neighbours(
        table(spark, schema, queries * 2),
        table(spark, schema, points),
        ["group"],
        "x",
        "id",
        k=4,
    )

    def rank_by_distance(group: str, x: float) -> list[int]:
        candidates = [
            point
            for point in points
            if point["group"] == group and point["x"] is not None
        ]
        return [
            point["id"]
            for point in sorted(candidates, key=lambda p: (abs(p["x"] - x), p["id"]))
        ]

    expected = [
        query | {"id": rank_by_distance(**query)[:4]}
        for query in queries
        if query["group"] in ("hot", "few") and query["x"] is not None
    ]
    assert_same_rows(neighbours_df.select("group", "x", "neighbours.id"), expected)


def reference_alternating_vote(
    rows: list[dict], keys: list[str]
) -> dict[int, tuple[int, str]]:
    """Propagate labels by majority vote, grouping by the next key in each round.

    Return the round number and label of each newly labelled row, keyed by row ID.
    """
    labels = {row["id"]: row["label"] for row in rows}
    assignments = {}
    unchanged_rounds = 0
    for round_no in count(1):
        key, prev_labels = keys[(round_no - 1) % len(keys)], dict(labels)
        for row in rows:
            peers = [
                peer for peer in rows if row[key] is not None and peer[key] == row[key]
            ]
            votes = Counter(
                prev_labels[peer["id"]] for peer in peers if prev_labels[peer["id"]]
            )
            if votes and prev_labels[row["id"]] is None:
                labels[row["id"]] = min(
                    votes, key=lambda label, counts=votes: (-counts[label], label)
                )
                assignments[row["id"]] = (round_no, labels[row["id"]])
        unchanged_rounds = unchanged_rounds + 1 if labels == prev_labels else 0
        if unchanged_rounds == len(keys):
            return assignments


def test_label_propagation_matches_brute_force(spark):
    rng = random.Random(3)
    key_values = [None, "", *map(str, range(90))]
    rows = [
        {
            "id": n,
            "a": rng.choice(key_values),
            "b": rng.choice(key_values),
            "label": rng.choice("xyz") if rng.random() < 0.12 else None,
        }
        for n in range(170)
    ]
    df = table(spark, "id int, a string, b string, label string", rows)
    result = propagate_labels(df, ["a", "b"], "label")
    actual = index_by_key(
        result.attach(df.filter("label IS NULL"), "id").dropna(subset="vote"), "id"
    )

    expected = reference_alternating_vote(rows, ["a", "b"])
    assert max(expected.values())[0] > 3
    assert {
        n: (row["vote"]["round"], row["vote"]["label"]) for n, row in actual.items()
    } == expected
    assert result.n_settled == len(expected)
    assert (
        result.n_unsettled
        == sum(row["label"] is None for row in rows) - len(expected)
        > 0
    )
