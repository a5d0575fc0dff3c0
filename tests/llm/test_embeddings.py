"""Test embedding deduplication and nearest neighbour search against brute-force results."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from gablemark.llm import queries
from gablemark.llm.cliques import NO_CLIQUE, Cliques
from gablemark.llm.embedding_dedup import (
    LshSettings,
    find_embedding_duplicates,
    explode_to_tiles,
)
from gablemark.llm.hyperplanes import PLANES_PER_TABLE
from gablemark.llm.neighbours import SearchSettings, find_nearest_neighbours, recall
from gablemark.llm.vp_tree import VantagePointTree
from tests.helpers import assert_same_rows, index_by_key, records, table
from tests.llm.corpus import make_corpus_df, reference_connected_components, stored_rows

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def make_embedding_rows(vectors, labels=None, first_id=0) -> list[dict]:
    return [
        {
            "vec_id": first_id + i,
            "embedding": vector,
            "label": labels[i] if labels else 0,
        }
        for i, vector in enumerate(vectors)
    ]


def make_clustered_vectors(
    sizes: list[int], spread: float, dimensions: int = 32
) -> list[list[float]]:
    rng = np.random.default_rng(len(sizes))
    centres = rng.standard_normal((len(sizes), dimensions)).repeat(sizes, axis=0)
    points = centres + spread * rng.standard_normal(centres.shape)
    return rng.permutation(points).astype(np.float32).tolist()


def brute_force_duplicates(rows: list[dict]) -> list[dict]:
    vectors = np.array([row["embedding"] for row in rows])
    labels, ids = (
        np.array([row[name] for row in rows]) for name in ("label", "vec_id")
    )
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.93) & (
        labels[:, None] == labels
    )
    components = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        {
            "vec_id": vec_id,
            "n_links": n - 1,
            "component_id": components[vec_id],
            "kept": components[vec_id] == vec_id,
        }
        for vec_id, n in zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    ]


def brute_force_neighbours(
    rows: list[dict], query_stride: int, distance_col: str = "distance"
) -> list[dict]:
    vectors = np.array([row["embedding"] for row in rows])
    ids = [row["vec_id"] for row in rows]
    neighbours = []
    for query_id, vector in zip(ids, vectors, strict=True):
        if query_id % query_stride == 0:
            pairs = zip(
                np.linalg.norm(vectors - vector, axis=1).tolist(), ids, strict=True
            )
            nearest = sorted(pair for pair in pairs if pair[1] != query_id)[:10]
            neighbours += [
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": neighbour_id,
                    distance_col: distance,
                }
                for rank, (distance, neighbour_id) in enumerate(nearest, start=1)
            ]
    return neighbours


def run_embedding_duplicates(spark, rows: list[dict], **options):
    return find_embedding_duplicates(
        make_corpus_df(spark, "embeddings", rows), LshSettings(**options)
    )


def run_neighbour_search(spark, rows: list[dict], query_stride: int, **options):
    embeddings_df = make_corpus_df(spark, "embeddings", rows)
    query_df = embeddings_df.filter(col("vec_id") % query_stride == 0)
    return find_nearest_neighbours(query_df, embeddings_df, SearchSettings(**options))


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_groups_are_tiled_without_double_counting_edges(spark):
    vectors = make_clustered_vectors([300, 40, 5, 2, *[1] * 100], spread=0.04)
    vectors += vectors[:3] * 50
    rows = make_embedding_rows(vectors, [i % 2 for i in range(len(vectors))])
    assert_same_rows(
        run_embedding_duplicates(spark, rows, tile_rows=32),
        brute_force_duplicates(rows),
    )


def test_finds_edges_near_threshold_without_false_positives(spark):
    rows = make_embedding_rows(make_clustered_vectors([6] * 150, spread=0.28))
    actual = index_by_key(run_embedding_duplicates(spark, rows), "vec_id")
    expected = brute_force_duplicates(rows)
    counts = np.array(
        [(actual[row["vec_id"]]["n_links"], row["n_links"]) for row in expected]
    )
    assert (counts[:, 0] <= counts[:, 1]).all()
    assert 1000 < 0.99 * counts[:, 1].sum() <= counts[:, 0].sum() < 4000


@pytest.mark.parametrize("n_vectors", [0, 10**4, 10**7, 10**10])
def test_lsh_meets_recall_target_at_every_corpus_size(n_vectors):
    tables = LshSettings().tables(n_vectors)
    p_same_bit = 1 - np.arccos(0.93) / np.pi
    p_collision_in_cell = 1 - (1 - p_same_bit**PLANES_PER_TABLE) ** tables.n_tables
    assert (
        1
        - (1 - p_same_bit**tables.n_shared_planes * p_collision_in_cell)
        ** tables.n_families
        >= 0.995
    )
    assert n_vectors / 2 ** (tables.n_shared_planes + PLANES_PER_TABLE) <= 256

    axes, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((5000, 64, 2)))
    left = axes[..., 0]
    right = axes @ [0.93, np.sqrt(1 - 0.93**2)]
    collisions = [
        tables.buckets(left, i) == tables.buckets(right, i)
        for i in range(tables.n_families)
    ]
    assert np.vstack(collisions).any(axis=0).mean() >= 0.99


@pytest.mark.parametrize("tile_rows", [64, 32_768])
def test_preserves_edges_between_cliques_and_to_non_members(spark, tile_rows):
    rng = np.random.default_rng(0)
    angles = np.concatenate([[0.0] * 300, [0.36] * 100, rng.uniform(-1, 1.5, 200)])
    circle_points = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 14)]
    )
    vectors = (
        (circle_points + 0.02 * rng.standard_normal((600, 16)))
        .astype(np.float32)
        .tolist()
    )
    rows = make_embedding_rows(vectors + vectors[:5] * 3)
    actual_df = run_embedding_duplicates(
        spark, rows, tile_rows=tile_rows, block_rows=32, recall=1 - 1e-9
    )
    assert_same_rows(actual_df, brute_force_duplicates(rows))


def test_all_clique_member_pairs_meet_similarity_threshold(spark):
    vectors = np.array(make_clustered_vectors([400, *[1] * 50], spread=0.19))
    sample = [
        {"scope": "a", "node": i, "embedding": vectors[i].tolist()} for i in range(60)
    ]
    schema = "scope string, node bigint, embedding array<float>"
    cliques = Cliques.in_sample(table(spark, schema, sample), 0.93)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    members = unit_vectors[cliques.numbers(np.full(450, "a"), unit_vectors) == 0]
    assert 50 < len(members) < 400
    assert (members @ members.T).min() >= 0.93
    assert set(cliques.numbers(np.full(450, "b"), unit_vectors)) == {NO_CLIQUE}


def test_large_clique_is_tiled_without_self_join(spark):
    hashed_df = spark.range(100_050).selectExpr(
        "'a' AS scope",
        "id AS node",
        "1L AS copies",
        "array(1.0F) AS embedding",
        f"IF(id < 100000, 0, {NO_CLIQUE}) AS clique",
        "array(0L) AS cells",
    )
    sizes = [
        row["count"]
        for row in records(
            explode_to_tiles(hashed_df, 100).groupBy("low", "high").count()
        )
    ]
    assert (len(sizes), sum(sizes)) == (1001, 100_000 + 1001 * 50)
    assert max(sizes) <= 200


def test_invalid_embeddings_have_no_edges(spark):
    rows = make_embedding_rows(INVALID_EMBEDDINGS * 2) + make_embedding_rows(
        [[1.0, 2.0]] * 2, [None, None], first_id=20
    )
    rows += (
        make_embedding_rows([[1.0, 2.0], [1e30, 2e30], [1.0, 2.0, 0.0]], first_id=30)
        * 2
    )
    rows.append({"vec_id": None, "embedding": [1.0, 2.0], "label": 0})
    rows_by_id = index_by_key(run_embedding_duplicates(spark, rows), "vec_id")
    singletons = {vec_id: (0, vec_id) for vec_id in [*range(12), 20, 21, 32]}
    actual = {
        vec_id: (row["n_links"], row["component_id"])
        for vec_id, row in rows_by_id.items()
    }
    assert actual == singletons | {30: (1, 30), 31: (1, 30)}
    assert run_embedding_duplicates(spark, []).isEmpty()


def test_search_without_relaxation_is_exact_with_ties(spark):
    grid = np.random.default_rng(0).integers(1, 7, (900, 3)) / 10 + 1000
    rows = make_embedding_rows(grid.astype(np.float32).tolist() + [[1000.25] * 3] * 450)
    actual_df = run_neighbour_search(
        spark, rows, 7, relaxation=1, leaf_rows=4, min_shards=3, block_queries=64
    )
    assert_same_rows(actual_df, brute_force_neighbours(rows, 7))


@pytest.mark.parametrize("dimensions", [4, 16, 64])
def test_default_relaxation_meets_recall_target(spark, dimensions):
    rows = make_embedding_rows(
        make_clustered_vectors([300] * 20, spread=0.5, dimensions=dimensions)
    )
    schema = "query_id bigint, rank int, vec_id bigint, distance double"
    exact_df = table(spark, schema, brute_force_neighbours(rows, 50))
    assert recall(run_neighbour_search(spark, rows, 50, min_shards=1), exact_df) >= 0.95


def test_relaxation_prunes_more_within_approximation_bound():
    points = np.random.default_rng(0).standard_normal((4000, 6))
    ids = np.arange(4000)
    tree = VantagePointTree(ids, points, leaf_rows=8)
    exact, relaxed = (
        tree.nearest(ids[:100], points[:100], 10, factor) for factor in (1, 3)
    )
    assert 2 * relaxed.n_compared < exact.n_compared < 0.6 * 100 * len(points)
    assert (relaxed.distances <= 3 * exact.distances).all()


def test_search_excludes_invalid_embeddings(spark):
    rows = (
        make_embedding_rows(INVALID_EMBEDDINGS)
        + make_embedding_rows([[3.0, 0.0], [0.0, 4.0], [1.0] * 3], first_id=10) * 2
    )
    rows.append({"vec_id": None, "embedding": [3.0, 0.0], "label": None})
    actual = [
        tuple(row.values()) for row in records(run_neighbour_search(spark, rows, 1))
    ]
    assert sorted(actual) == [(10, 1, 11, 5.0), (11, 1, 10, 5.0)]
    assert run_neighbour_search(spark, [], 1).isEmpty()


def test_embedding_queries_on_sample_data(spark, sample_dir):
    rows = stored_rows(sample_dir, "embeddings")
    assert_same_rows(
        queries.embedding_groups(spark, sample_dir), brute_force_duplicates(rows)
    )
    neighbours_df = queries.embedding_neighbours(spark, sample_dir)
    assert_same_rows(neighbours_df, brute_force_neighbours(rows, 100, "score"))
