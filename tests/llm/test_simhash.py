"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gablemark.llm import bk_tree, queries
from gablemark.llm.bk_tree import BKTree, hamming
from gablemark.llm.simhash import (
    SimHashSettings,
    fingerprint,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.helpers import index_by_key, records, table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    reference_connected_components,
    stored_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = [
        2 * column.count("1") > len(hash_bits)
        for column in zip(*hash_bits, strict=True)
    ]
    return sum(bit << (63 - position) for position, bit in enumerate(majority_bits))


def reference_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def make_clustered_fingerprints(n: int) -> list[int]:
    """Generate fingerprints, most a few bit flips from an earlier one and some exact duplicates."""
    rng, fingerprints = random.Random(2), [0]
    while len(fingerprints) < n:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([0, 1, 2, 3, 4, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    "text",
    [
        "",
        "One",
        "two Words",
        "a b c d",
        "É é x\x1cy\x0bZ\r\nw",
        "a a a a b",
        prose(1, 40_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3, 42) % 2**64 == reference_fingerprint(text)


def test_bk_tree_keys_children_by_distance_to_parent():
    tree = BKTree.of(np.unique(make_clustered_fingerprints(500)))
    distances = hamming(tree.fingerprints, tree.fingerprints[tree.parents])
    assert len({*zip(tree.parents, distances, strict=True)}) == len(distances)


@pytest.mark.parametrize("radius", [0, 2, 5, 63])
def test_bk_tree_finds_all_matches_within_radius(radius):
    fingerprints = np.unique([*make_clustered_fingerprints(300), -1])
    rows, columns = np.nonzero(hamming(fingerprints[:, None], fingerprints) <= radius)
    actual = zip(*BKTree.of(fingerprints).within(fingerprints, radius), strict=True)
    assert sorted(actual) == sorted(
        zip(fingerprints[rows], fingerprints[columns], strict=True)
    )


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 4096)
    tree, visit_counts = BKTree.of(fingerprints), []
    monkeypatch.setattr(
        bk_tree, "hamming", lambda a, b: visit_counts.append(len(a)) or hamming(a, b)
    )
    tree.within(fingerprints[:100], 2)
    assert sum(visit_counts) < 0.06 * 100 * len(fingerprints)


@pytest.mark.parametrize(
    ("radius", "broadcast_limit"), [(2, "10m"), (3, "-1"), (0, "10m")]
)
def test_skewed_shards_do_not_drop_edges(spark, set_conf, radius, broadcast_limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    fingerprints = dict(enumerate(make_clustered_fingerprints(600)[::-1] + [7] * 300))
    rows = [
        {"doc_id": doc_id, "fingerprint": value}
        for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = table(spark, "doc_id bigint, fingerprint bigint", rows)
    groups_df = group_fingerprints(
        fingerprints_df, SimHashSettings(max_distance=radius, tree_nodes=16)
    )
    actual = {
        doc_id: row["component_id"]
        for doc_id, row in index_by_key(groups_df, "doc_id").items()
    }
    assert actual == reference_components(fingerprints, radius)


def test_handles_edge_case_documents(spark):
    actual = records(find_near_duplicate_groups(documents(spark, EDGE_CASE_DOCUMENTS)))
    assert len(actual) == len(EDGE_CASE_DOCUMENTS)
    expected = {row["doc_id"]: row["doc_id"] for row in EDGE_CASE_DOCUMENTS} | {
        1002: 1001,
        1003: 1001,
    }
    assert {row["doc_id"]: row["component_id"] for row in actual} == expected
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_simhash_query_on_sample_data(spark, sample_dir):
    docs = stored_rows(sample_dir, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in docs}
    components = reference_components(fingerprints, 2)
    assert len(set(components.values())) < len(docs)
    assert index_by_key(queries.simhash_groups(spark, sample_dir), "doc_id") == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": components[doc_id],
        }
        for doc_id in fingerprints
    }
