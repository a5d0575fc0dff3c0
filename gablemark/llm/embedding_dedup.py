"""Near-duplicate detection for embeddings using multi-table random-hyperplane LSH.

Candidate pairs that share a bucket are verified by exact cosine similarity, and the resulting edges
are merged into connected components. A task receives one cell of a hash table family and searches
all of that family's buckets within it. Exact duplicates are compared only once, oversized cells are
split into tiles, and members of a large near-duplicate clique are compared only with non-members.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gablemark.llm.batches import Batches, Columns, map_batches, runs
from gablemark.llm.cliques import (
    NO_CLIQUE,
    MIN_SAMPLED_MEMBERS,
    Cliques,
    build_clique_edges,
)
from gablemark.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    find_local_roots,
)
from gablemark.llm.hyperplanes import HashTables
from gablemark.llm.sampling import uniform
from gablemark.llm.tables import deduplicate_by_id
from gablemark.llm.vectors import group_by_column, as_unit_vectors, is_valid_vector
from gablemark.operators.joins import lookup
from gablemark.operators.lineage import scratch_table

_CELL_KEY = ("scope", "family", "cell")
_TILE_KEY = (*_CELL_KEY, "low", "high")


@dataclass(frozen=True)
class LshSettings:
    """The cosine similarity threshold for duplicates and the target recall at that threshold.

    Recall is higher for more similar pairs, and exact duplicates are always found.
    """

    threshold: float = 0.93
    recall: float = 0.995
    # Larger cells are split into parts of this size. A task holds two parts in memory at a time.
    tile_rows: int = 32_768
    # Number of vectors on each side of a blockwise comparison within a bucket.
    block_rows: int = 1024
    # Maximum number of vectors sampled to find the centroids of cliques larger than a block.
    sample_rows: int = 2048
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if min(self.tile_rows, self.block_rows) < 1 or self.sample_rows < 0:
            raise ValueError(
                "tile_rows and block_rows must be above 0, sample_rows not below"
            )

    def tables(self, n_vectors: int) -> HashTables:
        """Return hash tables that meet the recall, with a mean cell size of at most half a part."""
        n_cells = math.ceil(2 * n_vectors / self.tile_rows)
        return HashTables.cheapest(n_cells, self.threshold, self.recall, self.seed)


def find_embedding_duplicates(
    embeddings: DataFrame, settings: LshSettings = LshSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Only vectors with the same ``label`` and dimension are compared. Each component is identified by
    its smallest id, and that vector is the one kept. Every edge meets the similarity threshold.

    A vector has no edges if its label is null, or if it is null, empty, zero or has a null or
    non-finite element. Rows are deduplicated by id, rows with a null id are dropped, and an empty
    input returns no rows.
    """
    content_hash = array(
        *[xxhash64(lit(seed), "label", "embedding") for seed in range(2)]
    )
    is_valid = col("label").isNotNull() & is_valid_vector("embedding")
    keyed_df = deduplicate_by_id(
        embeddings.select("vec_id", "label", "embedding"), "vec_id"
    ).select(
        when(is_valid, content_hash).alias("content"),
        concat_ws(":", size("embedding"), "label").alias("scope"),
        col("vec_id").alias("node"),
        "embedding",
    )
    nodes = scratch_table(keyed_df.drop("embedding"))
    valid_nodes = nodes.dropna(subset="content")
    scope_stats = (
        valid_nodes.groupBy("scope").count().agg(F.max("count"), F.sum("count"))
    )
    max_scope_size, n_vectors = scope_stats.fillna(0).first()

    tables = settings.tables(max_scope_size)
    vectors = keyed_df.dropna(subset="content")
    hashed_df = _hash_distinct_vectors(
        vectors, tables, _find_cliques_in_sample(vectors, n_vectors, settings)
    )
    verified_edges = _verify_candidates(
        explode_to_tiles(hashed_df, settings.tile_rows), tables, settings
    )
    edges = scratch_table(verified_edges.union(build_clique_edges(hashed_df)))

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    content_results = (
        hashed_df.join(degrees, "node", "left")
        .join(connected_components(edges), "node", "left")
        .select(
            "content",
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
            coalesce("root", "node").alias("component_id"),
        )
    )
    valid_results = lookup(
        valid_nodes.select("node", "content"), content_results, ["content"], "node"
    )
    invalid_results = nodes.filter(col("content").isNull()).select(
        "node", lit(0), "node"
    )
    results = valid_results.select(
        col("node").alias("vec_id"), "n_links", "component_id"
    ).union(invalid_results)
    return results.withColumn("kept", col("vec_id") == col("component_id"))


def explode_to_tiles(hashed_df: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each vector to every tile containing its ``part`` of a cell, sorted by tile.

    A tile pairs the parts ``low`` and ``high`` of one cell. The largest clique in an oversized cell
    gets dedicated parts that are never paired with each other, so its tile count grows linearly
    rather than quadratically with its size.
    """

    def count_parts(n_rows: Column) -> Column:
        return ceil(n_rows / tile_rows).cast("int")

    exploded_df = hashed_df.select("*", posexplode("cells").alias("family", "cell"))
    largest_clique = F.max(when(col("clique") != NO_CLIQUE, struct("count", "clique")))
    n_rows = col("n_rows")
    n_members = zeroifnull("largest.count")
    oversized_cells = (
        exploded_df.groupBy(*_CELL_KEY, "clique")
        .count()
        .groupBy(*_CELL_KEY)
        .agg(F.sum("count").alias("n_rows"), largest_clique.alias("largest"))
        .filter(n_rows > tile_rows)
        .select(
            *_CELL_KEY,
            col("largest.clique").alias("set_apart"),
            count_parts(n_members).alias("n_apart"),
            count_parts(n_rows - n_members).alias("n_mixed"),
        )
    )
    in_largest_clique = col("clique") == col("set_apart")
    salt = F.hash("node")
    n_clique_parts = zeroifnull("n_apart")
    n_mixed_parts = greatest("n_mixed", lit(1))
    part = when(
        in_largest_clique, n_mixed_parts + pmod(salt, n_clique_parts)
    ).otherwise(pmod(salt, n_mixed_parts))
    n_paired_parts = n_mixed_parts + when(in_largest_clique, 0).otherwise(
        n_clique_parts
    )
    return (
        lookup(exploded_df, oversized_cells, _CELL_KEY, spread_by="node")
        .withColumn("part", part)
        .withColumn("other", explode(sequence(lit(0), n_paired_parts - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .select(*_TILE_KEY, "part", "clique", "node", "copies", "embedding")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "clique", "node")
    )


def _find_cliques_in_sample(
    vectors: DataFrame, n_vectors: int, settings: LshSettings
) -> Cliques:
    """Sample just enough vectors to detect block-sized cliques, capped at ``sample_rows``."""
    required_rate = 2 * MIN_SAMPLED_MEMBERS / settings.block_rows
    sample_rate = min(required_rate, settings.sample_rows / max(n_vectors, 1))
    sample_key = uniform(col("node"), f"cliques:{settings.seed}")
    sample = (
        vectors.filter(sample_key < sample_rate)
        .orderBy(sample_key)
        .limit(settings.sample_rows)
    )
    return Cliques.in_sample(sample.drop("content"), settings.threshold)


def _hash_distinct_vectors(
    vectors: DataFrame, tables: HashTables, cliques: Cliques
) -> DataFrame:
    """Return distinct vectors with their smallest ``node``, ``copies``, ``clique`` and ``cells``."""

    def hash_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for _, group in group_by_column(batch, "length"):
                unit_vectors = as_unit_vectors(group["embedding"])
                clique_ids = cliques.numbers(
                    group["scope"].to_numpy(zero_copy_only=False), unit_vectors
                )
                cells = tables.cells(unit_vectors).T.ravel()
                cells = pa.FixedSizeListArray.from_arrays(cells, tables.n_families)
                yield *group.columns, clique_ids, cells

    distinct_df = (
        vectors.groupBy("content", "scope", "embedding")
        .agg(F.min("node").alias("node"), count("*").alias("copies"))
        .withColumn("length", size("embedding"))
    )
    extra_fields = StructType.fromDDL("clique bigint, cells array<bigint>")
    return scratch_table(
        map_batches(
            distinct_df,
            hash_partition,
            StructType([*distinct_df.schema, *extra_fields]),
        )
    )


def _verify_candidates(
    tiles: DataFrame, tables: HashTables, settings: LshSettings
) -> DataFrame:
    """Return each matched vector's per-tile ``n_links`` and local component root (``parent``)."""

    def verify_partition(batches: Batches) -> Iterator[Columns]:
        for tile in map(pa.concat_batches, map(list, runs(batches, _TILE_KEY))):
            if len(tile) > 1:
                yield _find_tile_edges(tile, tables, settings)

    return map_batches(tiles, verify_partition, f"{EDGES_SCHEMA}, n_links bigint")


def _find_tile_edges(
    tile: pa.RecordBatch, tables: HashTables, settings: LshSettings
) -> Columns:
    """Find the edges within a tile.

    Each pair is counted only once: in its shared clique, or else in the first table it collides in.
    """
    nodes, copies, clique_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "clique")
    )
    unit_vectors = as_unit_vectors(tile["embedding"])
    row_indices = np.arange(len(tile))
    clique_ids = np.where(clique_ids == NO_CLIQUE, NO_CLIQUE - row_indices, clique_ids)
    families = range(tile["family"][0].as_py() + 1)
    bucket_ids = np.vstack(
        [clique_ids, *(tables.buckets(unit_vectors, family) for family in families)]
    )

    n_links = np.zeros(len(tile), np.int64)
    roots = row_indices
    for table in range(len(bucket_ids) - tables.n_tables, len(bucket_ids)):
        star_edges = [(row_indices, roots)]
        for left, right in _iter_block_pairs(
            tile, bucket_ids[table], settings.block_rows
        ):
            if (
                clique_ids[left[0]]
                == clique_ids[left[-1]]
                == clique_ids[right[0]]
                == clique_ids[right[-1]]
            ):
                continue
            is_match = unit_vectors[left] @ unit_vectors[right].T >= settings.threshold
            if left is right:
                is_match &= left[:, None] < right
            if not is_match.any():
                continue
            for earlier_buckets in bucket_ids[:table]:
                is_match &= earlier_buckets[left, None] != earlier_buckets[right]
            n_links[left] += is_match @ copies[right]
            n_links[right] += copies[left] @ is_match
            pair_rows, (left_idx, right_idx) = (
                np.concatenate([left, right]),
                is_match.nonzero(),
            )
            star_edges.append(
                (
                    pair_rows,
                    pair_rows[
                        find_local_roots(
                            len(pair_rows), left_idx, len(left) + right_idx
                        )
                    ],
                )
            )
        roots = find_local_roots(
            len(tile), *map(np.concatenate, zip(*star_edges, strict=True))
        )
    return nodes[n_links > 0], nodes[roots[n_links > 0]], n_links[n_links > 0]


def _iter_block_pairs(
    tile: pa.RecordBatch, buckets: np.ndarray, block_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of row blocks in the same bucket, one each from the tile's low and high parts."""

    def split_into_blocks(part: int) -> dict[int, list[np.ndarray]]:
        rows = np.flatnonzero(tile["part"].to_numpy() == part)
        rows = rows[buckets[rows].argsort(kind="stable")]
        bucket_ids, starts = np.unique(buckets[rows], return_index=True)
        return {
            bucket_id: [
                rows[i : min(i + block_rows, end)]
                for i in range(start, end, block_rows)
            ]
            for bucket_id, (start, end) in zip(
                bucket_ids, pairwise([*starts, len(rows)]), strict=True
            )
        }

    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    if low == high:
        for blocks in split_into_blocks(low).values():
            yield from combinations_with_replacement(blocks, 2)
    else:
        high_blocks = split_into_blocks(high)
        for bucket_id, blocks in split_into_blocks(low).items():
            yield from product(blocks, high_blocks.get(bucket_id, []))
