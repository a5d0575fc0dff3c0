"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Two fingerprints within Hamming distance r match in at least one of r + 1 bands. Each distinct
fingerprint is therefore assigned to one shard per band, and only those shards need to be searched.
Each shard is indexed as a BK-tree, or as several if it is oversized, and the trees are distributed
to the tasks that probe them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_digest

from gablemark.llm.batches import Batches, Columns, map_batches, map_texts, runs
from gablemark.llm.bk_tree import BKTree
from gablemark.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    build_local_star_edges,
)
from gablemark.operators.joins import lookup
from gablemark.operators.lineage import observed, scratch_table

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 2**15
_PROBE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprinting parameters and the maximum Hamming distance between near duplicates."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    # Target tree size. A shard with at least twice this many fingerprints is split.
    tree_nodes: int = 4096

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tree_nodes < 1
            or not 0 <= self.max_distance < _FINGERPRINT_BITS
        ):
            raise ValueError(
                "shingle_words, tree_nodes or max_distance is out of range"
            )


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Compute a text's signed 64-bit SimHash by a bitwise majority vote of its shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_digest, map(b" ".join, zip(*shifted, strict=False)), repeat(seed)
    )
    votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0), signed=True)


def fingerprints(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row."""

    def fingerprint_batch(texts: pa.Array) -> Columns:
        encoded = texts.cast(pa.binary()).to_pylist()
        return [
            [
                fingerprint(text, settings.shingle_words, settings.seed)
                for text in encoded
            ]
        ]

    return map_texts(docs, fingerprint_batch, "fingerprint bigint")


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and the
    search finds every such link. Each connected component is identified by its smallest ``doc_id``.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Long texts are
    not truncated. Duplicate rows are preserved. Rows with a null id are linked too, but never
    supply the ``component_id``, which is null for a group of only such rows. Empty input produces
    empty output.
    """
    return group_fingerprints(scratch_table(fingerprints(docs, settings)), settings)


def group_fingerprints(
    doc_fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Like ``find_near_duplicate_groups``, for materialized ``doc_id`` and ``fingerprint`` rows."""
    distinct = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct, metrics = observed(distinct, n_distinct=count("*"))
    distinct = scratch_table(distinct)
    trees = scratch_table(
        _build_shard_trees(distinct, metrics.get["n_distinct"], settings)
    )
    non_roots = connected_components(_find_edges(trees, settings.max_distance)).toDF(
        "fingerprint", "root"
    )

    roots = non_roots.select(col("root").alias("fingerprint"), "root").distinct()
    members = scratch_table(non_roots.union(roots).join(distinct, "fingerprint"))
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled_members = lookup(members, component_ids, ["root"], spread_by="fingerprint")
    components = (
        labelled_members.select("fingerprint", "component_id")
        .union(distinct)
        .groupBy("fingerprint")
        .agg(F.min("component_id").alias("component_id"))
    )
    grouped = lookup(doc_fingerprints, components, ["fingerprint"], spread_by="doc_id")
    return grouped.select("doc_id", "fingerprint", "component_id")


def _build_shard_trees(
    distinct: DataFrame, n_distinct: int, settings: SimHashSettings
) -> DataFrame:
    """Build one ``BKTree`` per ``shard`` and ``part``, and return each tree's fields as a row."""
    n_bands = settings.max_distance + 1
    n_shards = math.ceil(n_distinct / settings.tree_nodes) or 1
    shards = []
    for band, (low, high) in enumerate(
        pairwise(_FINGERPRINT_BITS * i // n_bands for i in range(n_bands + 1))
    ):
        bits = shiftrightunsigned(
            shiftleft("fingerprint", _FINGERPRINT_BITS - high),
            _FINGERPRINT_BITS - high + low,
        )
        shards.append(band * n_shards + pmod(xxhash64(bits), n_shards))
    sharded = distinct.select("fingerprint", explode(F.array(*shards)).alias("shard"))

    n_parts = floor(count("*") / settings.tree_nodes).alias("n_parts")
    oversized_shards = sharded.groupBy("shard").agg(n_parts).filter(col("n_parts") > 1)
    part = pmod(xxhash64("fingerprint", "shard"), coalesce("n_parts", lit(1)))

    def build_trees(batches: Batches) -> Iterator[Columns]:
        for run in runs(batches, ["shard", "part"]):
            rows = pa.concat_batches(list(run))
            tree = BKTree.of(rows["fingerprint"].to_numpy())
            yield rows["shard"][:1], rows["part"][:1], [tree.fingerprints], [
                tree.parents
            ]

    partitioned = (
        lookup(sharded, oversized_shards, ["shard"], spread_by="fingerprint")
        .select("shard", part.alias("part"), "fingerprint")
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", xxhash64("fingerprint"))
    )
    schema = "shard bigint, part bigint, fingerprints array<bigint>, parents array<int>"
    return map_batches(partitioned, build_trees, schema)


def _find_edges(trees: DataFrame, radius: int) -> DataFrame:
    """Probe each tree with its own fingerprints and those of later parts of the same shard.

    The trees are broadcast if their materialized size allows, and shuffle-joined to their probes
    otherwise. Matches are reduced to star edges after each probe batch, so a dense cluster does
    not emit all of its pairs.
    """
    target_part = explode(sequence(lit(0), "part")).alias("earlier")
    probes = trees.select("shard", target_part, "part", "fingerprints")
    probes = probes.toDF("shard", "part", "own", "probes").repartition(
        "shard", "part", "own"
    )

    def probe_trees(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                queries, *tree_fields = (array.values.to_numpy() for array in row)
                tree = BKTree(*tree_fields)
                star_edges = (queries[:0], queries[:0])
                for start in range(0, len(queries), _PROBE_BATCH_SIZE):
                    left, right = tree.within(
                        queries[start : start + _PROBE_BATCH_SIZE], radius
                    )
                    matches = left[left != right], right[left != right]
                    star_edges = build_local_star_edges(
                        *map(np.concatenate, zip(star_edges, matches, strict=True))
                    )
                yield star_edges

    joined = lookup(probes, trees, ["shard", "part"], spread_by="own", how="inner")
    return map_batches(
        joined.select("probes", "fingerprints", "parents"), probe_trees, EDGES_SCHEMA
    )
