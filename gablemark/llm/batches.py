"""Run NumPy and Arrow code over each partition in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gablemark.operators.sizes import estimate_size_bytes
from gablemark.session import distribute_package

type Batches = Iterable[pa.RecordBatch]
type Columns = Sequence[pa.Array | np.ndarray | list]

# Estimated size of a row excluding its text, so that a byte limit also caps the row count.
ROW_OVERHEAD_BYTES = 256

_BATCH_BYTES = 4 * 1024 * 1024

# Tables in this size range are worth parallelizing, but are often a single Parquet row group.
_UNSPLITTABLE_BYTES = range(1024 * 1024, 24 * 1024 * 1024)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields column arrays in ``schema`` order."""
    distribute_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        # Python workers are reused, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to the ``text`` column and return ``keep_columns`` plus its output columns.

    ``func`` receives a few megabytes of complete texts at a time. Null texts become empty strings,
    including in the output when ``text`` is in ``keep_columns``.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches):
            yield [*batch.select(keep_columns).columns, *func(batch["text"])]

    output_schema = StructType(
        [*docs.select(*keep_columns).schema, *StructType.fromDDL(schema)]
    )
    return map_batches(
        repartition_if_small(select_texts(docs, *keep_columns), like=docs),
        process_partition,
        output_schema,
    )


def select_texts(docs: DataFrame, *keep_columns: str) -> DataFrame:
    """Select ``keep_columns`` and ``text``, replacing null texts with empty strings."""
    other_columns = [name for name in keep_columns if name != "text"]
    return docs.select(*other_columns, coalesce("text", lit("")).alias("text"))


def repartition_if_small(df: DataFrame, like: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if its source table, ``like``, is likely read by one task."""
    if estimate_size_bytes(like) in _UNSPLITTABLE_BYTES:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    """Estimate each row's size as its text length in bytes plus a fixed overhead."""
    return pc.binary_length(texts).to_numpy() + np.int64(ROW_OVERHEAD_BYTES)


def rebatch_by_bytes(
    batches: Batches, n_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``n_bytes``, to within one row, based on ``text`` size."""

    def assign_batch_ids() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        byte_offset = 0
        for batch in batches:
            sizes = estimate_row_bytes(batch["text"])
            yield from _split_by_keys(
                batch, [(byte_offset + sizes.cumsum() - sizes) // n_bytes]
            )
            byte_offset += sizes.sum()

    return _concat_by_key(assign_batch_ids())


def runs(batches: Batches, keys: Sequence[str]) -> Iterator[Iterator[pa.RecordBatch]]:
    """Return one iterator of batches per key. Rows must be sorted by the non-null ``keys`` columns."""
    keyed_slices = (
        keyed_slice
        for batch in batches
        for keyed_slice in _split_by_keys(
            batch, [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        )
    )
    return (
        map(itemgetter(1), group) for _, group in groupby(keyed_slices, itemgetter(0))
    )


def _split_by_keys(
    batch: pa.RecordBatch, keys: Sequence[np.ndarray]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    boundaries = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    for start, end in pairwise([0, *boundaries, len(batch)]):
        yield tuple(key[start] for key in keys), batch.slice(start, end - start)


def _concat_by_key(
    keyed_slices: Iterable[tuple[tuple, pa.RecordBatch]],
) -> Iterator[pa.RecordBatch]:
    for _, group in groupby(keyed_slices, itemgetter(0)):
        yield pa.concat_batches([batch for _, batch in group])
