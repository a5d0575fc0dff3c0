"""The Spark job behind each boosting pass: aggregate the requested statistics and finalize them.

Models with the same training set share its cached bins. Blocks are replicated only when there are
too few to occupy the cores, with each replica serving a subset of the models. Per-model residuals
are stored in a second, co-partitioned table.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import cache, reduce
from itertools import accumulate, batched, groupby
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from gablemark.operators.lineage import (
    drop_scratch_table,
    reopen_in_session,
    scratch_table,
)
from gablemark.operators.unions import union_all
from gablemark.session import get_large_row_session
from gablemark.valuation.blocks import BlockDataset, from_bytes, to_bytes
from gablemark.valuation.orders import PassRequest
from gablemark.valuation.trees import Sums, Tree, predict

Batches = Iterator[pa.RecordBatch]

# An array of sums, either dense or sparse-encoded as (shape, nonzero bitmask, nonzero values).
type _Packed = np.ndarray | tuple[tuple[int, ...], np.ndarray, np.ndarray]

# Smaller arrays are cheaper to shuffle dense than to sparse-encode.
_MIN_SPARSE_SIZE = 4096

# Between checkpoints, every pass reapplies the pending trees to the stored residuals. At this many
# rows per active core, counted once per fit, that costs more than checkpointing twice as often.
_CHECKPOINT_INTERVAL = 4
_MANY_ROWS_PER_CORE = 400_000

_TASKS_PER_CORE = 4

# Minimum rows, counted once per fit, that justify an additional map task.
_ROWS_PER_TASK = 150_000

# Partial sums (one per tree and block) that justify an additional reduce task.
_SUMS_PER_TASK = 64

# Maximum number of blocks whose sums are merged at once. More blocks are reduced in several stages.
_FAN_IN = 32
_SUMS_PER_BATCH = 16
_SUMS_SCHEMA = "fit bigint, subject bigint, part bigint, payload binary"
_SUMS_KEY = ("fit", "subject", "part")


class PassRunner:
    """Run aggregation passes for several fits, each identified by its index in ``examples``.

    The block and residual tables are cached and backed by files in shared storage, so recovering
    from a lost executor only requires rereading its blocks.
    """

    def __init__(self, examples: Sequence[BlockDataset]) -> None:
        datasets = list(dict.fromkeys(examples))
        self._n_blocks = [dataset.n_blocks for dataset in examples]
        # AQE has nothing to optimize here, and would lose track of the tables' co-partitioning.
        self._spark = get_large_row_session(datasets[0].blocks.sparkSession)
        self._spark.conf.set("spark.sql.adaptive.enabled", "false")
        # Residuals are effectively random noise and do not compress.
        self._spark.conf.set("spark.sql.parquet.compression.codec", "uncompressed")
        self._cores = self._spark.sparkContext.defaultParallelism
        replicated_dfs, n_block_replicas = [], 0
        max_replicas = (
            _TASKS_PER_CORE
            * self._cores
            // sum(dataset.n_blocks for dataset in datasets)
        )
        for dataset in datasets:
            fits_by_replica = _assign_fits_to_replicas(
                dataset,
                [
                    fit
                    for fit, fit_dataset in enumerate(examples)
                    if fit_dataset is dataset
                ],
                max_replicas,
            )
            replicated_dfs.append(
                reopen_in_session(dataset.blocks, self._spark)
                .select("*", posexplode(lit(fits_by_replica)).alias("place", "fits"))
                .withColumn(
                    "place",
                    col("place") * dataset.n_blocks + col("block") + n_block_replicas,
                )
            )
            n_block_replicas += len(fits_by_replica) * dataset.n_blocks
        self._n_tasks = min(max(n_block_replicas, 2), _TASKS_PER_CORE * self._cores)
        self._blocks = self._rows = self._cached(union_all(replicated_dfs))
        self._loads = [
            dataset.n_rows / min(n_block_replicas, self._cores) for dataset in examples
        ]
        self._stored = self._residuals = None
        self._pending: dict[int, list[bytes]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._drop_residuals()
        self._blocks.unpersist()

    def run(self, requests: Mapping[int, PassRequest]) -> dict[int, dict[int, Any]]:
        """Run one pass and return the results of the requests, keyed by fit and then subject."""
        # Pickle each fit's payload separately so that a task deserializes only the ones it needs.
        payloads = {
            fit: (pickle.dumps(requests[fit]), self._pending.get(fit, []))
            for fit in requests
        }
        payloads_bc = self._spark.sparkContext.broadcast(payloads)

        def compute_partial_sums(batches: Batches) -> Iterator[tuple]:
            for block, bins, residuals in _read_blocks(batches):
                validation_mask = from_bytes(block["validates"])
                for fit in residuals.keys() & payloads_bc.value.keys():
                    pickled_request, pending_trees = payloads_bc.value[fit]
                    residual = _update_residuals(residuals[fit], pending_trees, bins)
                    for subject, sums in pickle.loads(pickled_request).sums(
                        bins, residual, validation_mask
                    ):
                        yield fit, subject, block["block"] // _FAN_IN, _pack_sparse(
                            sums
                        )

        def merge_partial_sums(batches: Batches) -> Iterator[tuple]:
            for (fit, subject, part), sums in _reduce_sums_by_key(batches):
                yield fit, subject, part // _FAN_IN, _pack_sparse(sums)

        def finalize(batches: Batches) -> Iterator[tuple]:
            load_request = cache(lambda fit: pickle.loads(payloads_bc.value[fit][0]))
            for (fit, subject, part), sums in _reduce_sums_by_key(batches):
                yield fit, subject, part, load_request(fit).outcome(subject, sums)

        n_merge_stages = max(math.ceil(math.log(max(self._n_blocks), _FAN_IN)) - 1, 0)
        n_partial_sums = sum(
            (len(requests[fit].growing) + 1) * self._n_blocks[fit] for fit in requests
        )
        n_reducers = min(math.ceil(n_partial_sums / _SUMS_PER_TASK), self._cores)
        sums_df = _mapped(self._rows, compute_partial_sums)
        for stage in [*[merge_partial_sums] * n_merge_stages, finalize]:
            shuffled_df = sums_df.repartition(
                n_reducers, *_SUMS_KEY
            ).sortWithinPartitions(*_SUMS_KEY)
            sums_df = _mapped(shuffled_df, stage)
        results = {fit: {} for fit in requests}
        for row in sums_df.toArrow().to_pylist():
            results[row["fit"]][row["subject"]] = pickle.loads(row["payload"])
        payloads_bc.destroy()
        return results

    def subtract(self, trees: Mapping[int, Sequence[Tree]]) -> None:
        """Subtract new trees' predictions from their fits' residuals, and drop all other fits."""
        self._pending = {
            fit: self._pending.get(fit, [])
            + [pickle.dumps(new_trees)] * bool(new_trees)
            for fit, new_trees in trees.items()
        }
        is_large = sum(self._loads[fit] for fit in trees) >= _MANY_ROWS_PER_CORE
        checkpoint_interval = (
            _CHECKPOINT_INTERVAL // 2 if is_large else _CHECKPOINT_INTERVAL
        )
        if any(
            len(pending_trees) >= checkpoint_interval
            for pending_trees in self._pending.values()
        ):
            self._store_residuals(self._pending)
            self._pending = {}

    def _store_residuals(self, pending_trees: Mapping[int, Sequence[bytes]]) -> None:
        def apply_pending_trees(batches: Batches) -> Batches:
            for block, bins, residuals in _read_blocks(batches):
                updated_residuals = {
                    fit: _update_residuals(residuals[fit], pending_trees[fit], bins)
                    for fit in residuals.keys() & pending_trees.keys()
                }
                join_key = pa.array([block["place"]], pa.int32())
                yield pa.record_batch(
                    {"place": join_key, "residuals": [pickle.dumps(updated_residuals)]}
                )

        residuals_df = scratch_table(
            self._rows.mapInArrow(apply_pending_trees, "place int, residuals binary")
        )
        self._drop_residuals()
        self._stored, self._residuals = residuals_df, self._cached(residuals_df)
        self._rows = self._blocks.drop("labels").join(
            self._residuals.hint("merge"), "place"
        )

    def _cached(self, df: DataFrame) -> DataFrame:
        return (
            df.repartitionById(self._n_tasks, "place")
            .sortWithinPartitions("place")
            .persist()
        )

    def _drop_residuals(self) -> None:
        if self._stored is not None:
            self._residuals.unpersist()
            drop_scratch_table(self._stored)


def with_residuals_as_labels(
    examples: BlockDataset, trees: Sequence[Tree], scale: float
) -> BlockDataset:
    """Return the dataset with its labels replaced by the trees' residuals times ``scale``."""

    def relabel(batches: Batches) -> Batches:
        for batch in batches:
            rows = zip(
                batch["labels"].to_pylist(), batch["bins"].to_pylist(), strict=True
            )
            residuals = [
                from_bytes(labels) - predict(trees, from_bytes(bins))
                for labels, bins in rows
            ]
            labels = pa.array(
                [to_bytes(scale * residual) for residual in residuals], pa.binary()
            )
            yield batch.set_column(
                batch.schema.get_field_index("labels"), "labels", labels
            )

    blocks_df = reopen_in_session(
        examples.blocks, get_large_row_session(examples.blocks.sparkSession)
    )
    return replace(
        examples, blocks=scratch_table(blocks_df.mapInArrow(relabel, blocks_df.schema))
    )


def _assign_fits_to_replicas(
    dataset: BlockDataset, fits: list[int], max_replicas: int
) -> list[list[int]]:
    """Distribute fits evenly over up to ``max_replicas`` replicas, each with enough work per task."""
    replica_limit = min(
        max_replicas, len(fits) * dataset.n_rows // (dataset.n_blocks * _ROWS_PER_TASK)
    )
    n_replicas = max(
        (n for n in range(1, replica_limit + 1) if len(fits) % n == 0), default=1
    )
    return [fits[replica::n_replicas] for replica in range(n_replicas)]


def _read_blocks(
    batches: Batches,
) -> Iterator[tuple[dict, np.ndarray, dict[int, np.ndarray]]]:
    """Yield each block with its bins and per-fit residuals, which are initially its labels.

    Large binary values are read zero-copy from the Arrow batch.
    """
    for row in (row for batch in batches for row in batch.to_struct_array()):
        block = {
            name: (
                value.as_buffer()
                if isinstance(value, pa.BinaryScalar)
                else value.as_py()
            )
            for name, value in row.items()
        }
        if "residuals" in block:
            residuals = pickle.loads(block["residuals"])
        else:
            residuals = dict.fromkeys(block["fits"], from_bytes(block["labels"]))
        yield block, from_bytes(block["bins"]), residuals


def _update_residuals(
    residual: np.ndarray, pending_trees: Sequence[bytes], bins: np.ndarray
) -> np.ndarray:
    return reduce(
        np.subtract,
        (predict(pickle.loads(trees), bins) for trees in pending_trees),
        residual,
    )


def _mapped(rows: DataFrame, stage: Callable[[Batches], Iterator[tuple]]) -> DataFrame:
    def run_stage(batches: Batches) -> Batches:
        _freeze_worker_gc()
        for chunk in batched(stage(batches), _SUMS_PER_BATCH):
            *keys, payloads = map(list, zip(*chunk, strict=True))
            pickled = [
                pickle.dumps(payload, pickle.HIGHEST_PROTOCOL) for payload in payloads
            ]
            yield pa.record_batch([*keys, pickled], [*_SUMS_KEY, "payload"])

    return rows.mapInArrow(run_stage, _SUMS_SCHEMA)


@cache
def _freeze_worker_gc() -> None:
    """Exclude imported modules from the garbage collection that runs after each short task."""
    gc.collect()
    gc.freeze()


def _pack_sparse(sums: Sums) -> list[_Packed]:
    """Sparse-encode arrays that are mostly zero, such as the leaf co-occurrence counts."""

    def pack(array: np.ndarray) -> _Packed:
        if array.size < _MIN_SPARSE_SIZE or 2 * np.count_nonzero(array) > array.size:
            return array
        is_nonzero = array.ravel() != 0
        return array.shape, np.packbits(is_nonzero), array.compress(is_nonzero)

    return list(map(pack, sums))


def _add_packed(total: np.ndarray | None, packed: _Packed) -> np.ndarray:
    """Add a packed array to the running total, if any, without densifying sparse input."""
    if isinstance(packed, np.ndarray):
        return (
            packed.astype(float, order="C")
            if total is None
            else np.add(total, packed, total)
        )
    shape, bitmask, values = packed
    total = np.zeros(shape) if total is None else total
    indices = np.flatnonzero(np.unpackbits(bitmask).view(bool))
    np.add.at(total.reshape(-1), indices, values.astype(float))
    return total


def _reduce_sums_by_key(batches: Batches) -> Iterator[tuple[tuple, Sums]]:
    def merge(acc: Sums, partial_sums: list[_Packed]) -> Sums:
        return [
            _add_packed(*pair)
            for pair in zip(
                acc or [None] * len(partial_sums), partial_sums, strict=True
            )
        ]

    rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
    for key, group in groupby(rows, lambda row: row[:-1]):
        yield key, reduce(merge, (pickle.loads(row[-1]) for row in group), [])
