"""Row positions and running totals that scale to groups of any size.

A window function sorts each group in a single task. These operators instead split a group into
contiguous blocks of its sort order. Blocks are sorted in parallel, and only their totals (one row
per block) are shuffled to a single task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    lit,
    log,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from gablemark.operators.lineage import checkpoint
from gablemark.operators.ranking import SortOrder
from gablemark.operators.sizes import fits_broadcast, ensure_size_estimate

_BLOCKS_PER_LOG_UNIT = 1024
_LOG_OF_SMALLEST_DOUBLE = -745
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    block: Column,
    weights: Mapping[str, Column],
    only_blocks: Column | None = None,
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add each weight's exclusive running sum (``<name>_before``) and group sum (``<name>_total``).

    With a weight of 1, ``<name>_before`` is the row's zero-based position in its group.

    ``block`` must be non-decreasing along ``order``. ``only_blocks`` is a predicate on a block's
    ``<name>_start``, ``<name>_end`` and ``<name>_total``: blocks that fail it still count towards
    the totals, but their rows are dropped, before any shuffle if possible. ``condense`` can
    pre-aggregate duplicate rows before the sort. The input is read twice, so it must be
    deterministic.
    """
    keyed = df.withColumn("_cell", struct(*by, block.alias("_block")))
    bounds = _compute_block_bounds(keyed, by, weights)
    if only_blocks is not None:
        bounds = ensure_size_estimate(bounds.filter(only_blocks))
    if only_blocks is not None and fits_broadcast(bounds):
        keyed = condense(keyed.join(broadcast(bounds), "_cell"))
    else:
        keyed = condense(keyed).join(bounds, "_cell")
    block_window = (
        Window.partitionBy("_cell").orderBy(*order).rowsBetween(*_CUMULATIVE_FRAME)
    )
    running_totals = [
        (col(f"{name}_start") + F.sum(weight).over(block_window) - weight).alias(
            f"{name}_before"
        )
        for name, weight in weights.items()
    ]
    total_cols = [f"{name}_total" for name in weights]
    return keyed.select(*df.columns, *running_totals, *total_cols)


def magnitude_block(value: Column) -> Column:
    """Map a number to a log-scale block ID. Each block spans about 0.1% of its magnitude."""
    log_bucket = ceil(
        (log(F.abs(value)) - _LOG_OF_SMALLEST_DOUBLE) * _BLOCKS_PER_LOG_UNIT
    )
    return when(value > 0, log_bucket).when(value < 0, -log_bucket).otherwise(0)


def with_global_position(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add each row's zero-based global ``position`` and the total row count ``n_rows``.

    Range partitioning gives balanced blocks for any sort order. Its boundaries are sampled, so a
    checkpoint pins them before the data is read twice. One row per partition is broadcast.
    """
    id_cols = {
        "_cell": struct(spark_partition_id().alias("_block")),
        "_id": monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    checkpointed = checkpoint(sorted_df.withColumns(id_cols))
    bounds = _compute_block_bounds(checkpointed, [], {"n": lit(1)})
    # The lower 33 bits of monotonically_increasing_id are the row index within the partition.
    position = col("n_start") + col("_id").bitwiseAND(2**33 - 1)
    return checkpointed.join(broadcast(bounds), "_cell").select(
        *df.columns, position.alias("position"), col("n_total").alias("n_rows")
    )


def _compute_block_bounds(
    df: DataFrame, by: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    block_totals = df.groupBy("_cell").agg(
        *[F.sum(weights[name]).alias(name) for name in weights]
    )
    group_window = Window.partitionBy(*[col("_cell")[name] for name in by])
    bounds = []
    for name in weights:
        end = F.sum(name).over(
            group_window.orderBy("_cell._block").rowsBetween(*_CUMULATIVE_FRAME)
        )
        bounds.append((end - col(name)).alias(f"{name}_start"))
        bounds.append(end.alias(f"{name}_end"))
        bounds.append(F.sum(name).over(group_window).alias(f"{name}_total"))
    return block_totals.select("_cell", *bounds)
