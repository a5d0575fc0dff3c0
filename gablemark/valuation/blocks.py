"""Training rows packed into NumPy blocks to avoid per-row overhead in each training pass."""

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from gablemark.functions.digests import seeded_hash32
from gablemark.operators.lineage import scratch_table
from gablemark.session import distribute_package
from gablemark.valuation.binning import Binning
from gablemark.valuation.trees import FeatureSpec

_VALIDATION_MODULUS = 10

# Each block emits a full set of histograms, so it needs enough rows to amortize that cost.
_ROWS_PER_BLOCK = (28_000, 500_000)


@dataclass(frozen=True, eq=False)
class BlockDataset:
    """A materialized table of ``bins``, ``labels`` and a ``validates`` mask for each ``block``."""

    blocks: DataFrame
    features: Sequence[FeatureSpec]
    n_blocks: int
    n_rows: int

    @classmethod
    def pack(cls, rows: DataFrame, binning: Binning, key: str, n_rows: int) -> Self:
        """Hash-partition rows with ``values`` and ``label`` into blocks and materialize them.

        Rows are binned in small batches before the shuffle, as raw values are eight times larger.
        Validation rows are sorted last in each block, so the early-stopping model can slice out
        the training rows without copying them.
        """
        distribute_package(rows.sparkSession)
        min_rows, max_rows = _ROWS_PER_BLOCK
        n_blocks = math.ceil(max(math.sqrt(n_rows / min_rows), n_rows / max_rows))
        features = binning.layout()
        dtype = np.min_scalar_type(max(feature.n_bins for feature in features) - 1)

        def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bins = binning.bins(batch["values"]).astype(dtype).T.tobytes()
                row_type = pa.binary(len(features) * dtype.itemsize)
                packed = pa.Array.from_buffers(
                    row_type, len(batch), [None, pa.py_buffer(bins)]
                )
                yield batch.drop_columns("values").append_column(
                    "bins", packed.cast(pa.binary())
                )

        def pack_block(table: pa.Table) -> pa.Table:
            table = table.sort_by("validates")
            data = table["bins"].combine_chunks().buffers()[-1]
            bins = np.frombuffer(data, dtype, len(table) * len(features)).reshape(
                len(table), -1
            )
            arrays = {
                "bins": np.ascontiguousarray(bins.T),
                "labels": table["label"].to_numpy(),
                "validates": table["validates"].to_numpy(),
            }
            serialized = {name: [to_bytes(array)] for name, array in arrays.items()}
            return pa.table({"block": table["block"][:1], **serialized})

        block_id = pmod(xxhash64(key), n_blocks).cast("int")
        is_validation = seeded_hash32("validation", col(key)) % _VALIDATION_MODULUS == 0
        blocks_df = (
            rows.select(
                block_id.alias("block"),
                "values",
                "label",
                is_validation.alias("validates"),
            )
            .mapInArrow(
                bin_batches, "block int, label double, validates boolean, bins binary"
            )
            .groupBy("block")
            .applyInArrow(
                pack_block, "block int, bins binary, labels binary, validates binary"
            )
        )
        return cls(scratch_table(blocks_df), features, n_blocks, n_rows)


def to_bytes(array: np.ndarray) -> bytes:
    """Serialize an array in ``.npy`` format for storage in a binary column."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def from_bytes(cell: bytes | pa.Buffer) -> np.ndarray:
    """Deserialize an array written by ``to_bytes`` as a zero-copy view of ``cell``."""
    reader = pa.BufferReader(cell)
    np.lib.format.read_magic(reader)
    shape, is_fortran, dtype = np.lib.format.read_array_header_1_0(reader)
    flat_array = np.frombuffer(cell, dtype, offset=reader.tell())
    return flat_array.reshape(shape, order="F" if is_fortran else "C")
