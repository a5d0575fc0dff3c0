"""Test distributed connected components against an in-memory reference implementation."""

import os
import random
from urllib.parse import urlparse

import pytest

from gablemark.llm.components import EDGES_SCHEMA, connected_components
from gablemark.session import get_shared_dir
from tests.helpers import index_by_key, table
from tests.llm.corpus import reference_connected_components


def compute_component_roots(spark, edges, **options) -> dict:
    edges_df = table(
        spark, EDGES_SCHEMA, [{"node": a, "parent": b} for a, b in edges]
    ).repartition(6)
    rows_by_node = index_by_key(connected_components(edges_df, **options), "node")
    return {node: row["root"] for node, row in rows_by_node.items()}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_resolves_chain_and_hubs_spanning_partitions(spark, set_conf, broadcast_limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    chain = random.Random(1).sample(range(-60, 60), 120)
    edges = [*zip(chain, chain[1:], strict=False)]
    edges += [(999, leaf) for leaf in range(200, 260)] + [
        (leaf, 300) for leaf in range(301, 360)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = compute_component_roots(spark, edges, links_per_task=30)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_ignores_self_loops_nulls_and_duplicate_edges(spark):
    assert compute_component_roots(
        spark, [(1, 1), (2, None), (4, 3), (3, 4), (4, 3)]
    ) == {4: 3}
    assert compute_component_roots(spark, []) == {}


def test_removes_intermediate_outputs_from_shared_dir(spark):
    shared_dir = urlparse(get_shared_dir(spark)).path
    entries_before = set(os.listdir(shared_dir))
    chain = [(node, node + 1) for node in range(5)]
    assert compute_component_roots(spark, chain, links_per_task=1) == dict.fromkeys(
        range(1, 6), 0
    )
    assert len(set(os.listdir(shared_dir)) - entries_before) == 1
