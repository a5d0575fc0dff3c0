"""Euclidean nearest-neighbour search using one vantage-point tree per shard."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from gablemark.llm.batches import Batches, Columns, map_batches, runs
from gablemark.llm.tables import deduplicate_by_id
from gablemark.llm.vectors import as_matrix, is_valid_vector
from gablemark.llm.vp_tree import VantagePointTree
from gablemark.operators.ranking import top_k_per_group

_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the number of neighbours, pruning aggressiveness and per-task data size."""

    k: int = 10
    # Approximation factor; 1 is exact. The i-th neighbour returned is at most this many times as
    # far away as the true i-th neighbour.
    relaxation: float = 1.5
    shard_rows: int = 32_768
    min_shards: int = 16
    block_queries: int = 32_768
    leaf_rows: int = 64

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("every setting must be at least 1")


def find_nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact ``distance`` of each query's neighbours.

    Both inputs need ``vec_id`` and ``embedding`` columns. Every row is indexed, and rows are
    sharded by a hash of their id so that duplicate vectors cannot cause skew. Each query block
    searches every shard, and the results are merged into a global top ``k``.

    A query never matches its own id or a vector of a different dimension, and gets fewer than ``k``
    rows only if there are no more candidates. Ties go to the smaller id. Vectors are ignored if
    they are null, empty or zero, have a null or non-finite component, or have a null id. Rows are
    deduplicated by id. The result is empty if either input is empty.
    """
    n_shards = max(
        math.ceil(embeddings.count() / settings.shard_rows), settings.min_shards
    )
    n_blocks = math.ceil(queries.count() / settings.block_queries) or 1

    def replicate(
        df: DataFrame, hash_axis: tuple[str, int], copy_axis: tuple[str, int]
    ) -> DataFrame:
        valid_df = df.select("vec_id", "embedding").filter(is_valid_vector("embedding"))
        return deduplicate_by_id(valid_df, "vec_id").select(
            "*",
            pmod(xxhash64("vec_id"), hash_axis[1]).alias(hash_axis[0]),
            explode(sequence(lit(0), lit(copy_axis[1] - 1))).alias(copy_axis[0]),
            size("embedding").alias("length"),
        )

    def search(batches: Batches) -> Iterator[Columns]:
        for group in runs(batches, ["shard", "block", "length"]):
            yield from _search_shard(pa.concat_batches(list(group)), settings)

    shard_axis = ("shard", n_shards)
    block_axis = ("block", n_blocks)
    partitioned = (
        replicate(embeddings, shard_axis, block_axis)
        .withColumn("is_query", lit(False))
        .unionByName(
            replicate(queries, block_axis, shard_axis).withColumn("is_query", lit(True))
        )
        .repartitionById(*_assign_tasks(embeddings, n_shards, n_blocks))
        .sortWithinPartitions("shard", "block", "length", "vec_id")
    )
    candidates = map_batches(
        partitioned, search, "query_id bigint, vec_id bigint, distance double"
    )
    ranked = top_k_per_group(
        candidates, ["query_id"], ["distance", "vec_id"], settings.k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "distance")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _assign_tasks(df: DataFrame, n_shards: int, n_blocks: int) -> tuple:
    """Return the task count and a column that assigns (shard, block) pairs to tasks round-robin."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(n_shards * n_blocks, max(n_partitions, n_shards))
    return n_tasks, ((col("block") * n_shards + col("shard")) % n_tasks).cast("int")


def _search_shard(rows: pa.RecordBatch, settings: SearchSettings) -> Iterator[Columns]:
    queries = rows.filter(rows["is_query"])
    points = rows.filter(pc.invert(rows["is_query"]))
    if not (len(queries) and len(points)):
        return
    ids = points["vec_id"].to_numpy()
    vectors = as_matrix(points["embedding"])
    tree = VantagePointTree(ids, vectors, settings.leaf_rows)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        ids = batch["vec_id"].to_numpy()
        vectors = as_matrix(batch["embedding"])
        result = tree.nearest(ids, vectors, settings.k, settings.relaxation)
        is_found = np.isfinite(result.distances)
        yield ids[is_found.nonzero()[0]], result.ids[is_found], result.distances[
            is_found
        ]
