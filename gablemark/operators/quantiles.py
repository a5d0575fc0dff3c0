"""Exact and approximate quantiles per group.

Spark's ``percentile`` and ``median`` collect all of a group's distinct values in one task. The
exact quantiles here use two passes instead: one to count rows per block, and one to fetch the few
blocks that contain a target position. Only those blocks are shuffled and sorted.

The optional ``weight`` argument names a frequency column (the number of rows each row represents),
which allows pre-aggregated input.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    when,
)

from gablemark.operators.ordering import magnitude_block, with_running_totals

# Maps a group's value count to a zero-based, possibly fractional, position in its sorted values.
PositionFn = Callable[[Column], Column]

_SKETCH_ACCURACY = 10_000


def quantile_position(level: float) -> PositionFn:
    """Return the position function for the quantile ``level``, from 0 (minimum) to 1 (maximum)."""
    return lambda n: level * (n - 1)


def median(n: Column) -> Column:
    """Return the median position, halfway between the two middle values if ``n`` is even."""
    return (n - 1) / 2


def upper_median(n: Column) -> Column:
    """Return the median position, taking the upper of the two middle values if ``n`` is even."""
    return floor(n / 2)


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    positions: Mapping[str, PositionFn],
    weight: str | None = None,
) -> DataFrame:
    """Compute exact quantiles: one row per group with a non-null value, one column per position.

    Fractional positions are linearly interpolated between the adjacent values. If ``by`` is empty,
    the result always has one row.
    """
    targets = {
        name: position_fn(col("n_total")) for name, position_fn in positions.items()
    }
    in_block = [
        (pos > col("n_start") - 1) & (pos < col("n_end")) for pos in targets.values()
    ]
    frequency = lit(1) if weight is None else col(weight)
    values = df.select(*by, value.cast("double").alias("value"), frequency.alias("n"))
    candidates = with_running_totals(
        values.dropna(subset="value"),
        by,
        order=["value"],
        block=magnitude_block(col("value")),
        weights={"n": col("n")},
        only_blocks=reduce(or_, in_block),
        condense=_merge_value_counts,
    )

    def value_at(index: Column) -> Column:
        return F.max(when(col("n_before") <= index, col("value")))

    def interpolate(pos: Column) -> Column:
        low = value_at(floor(pos))
        high = value_at(ceil(pos))
        return low + (high - low) * F.max(pos - floor(pos))

    return candidates.groupBy(*by).agg(
        *[interpolate(pos).alias(name) for name, pos in targets.items()]
    )


def exact_medians(
    df: DataFrame,
    by: Sequence[str],
    values: Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Compute the exact per-group medians of several columns at once."""
    stacked = posexplode(array(*[value.cast("double") for value in values.values()]))
    unpivoted = df.select("*", stacked.alias("_measure", "_value"))
    group_cols = [*by, "_measure"]
    medians = exact_quantiles(
        unpivoted, group_cols, col("_value"), {"median": median}, weight
    )
    return medians.groupBy(*by).agg(
        *[
            F.max(when(col("_measure") == index, col("median"))).alias(name)
            for index, name in enumerate(values)
        ]
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per group and ``pct`` in a single pass, with rank error <= 0.01% of ``n``."""
    sketch = percentile_approx(
        value_col, [pct / 100 for pct in percentiles], _SKETCH_ACCURACY
    )
    aggregated = (
        df.dropna(subset=value_col)
        .groupBy(*by)
        .agg(count("*").alias("n"), sketch.alias("at"))
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), "at")).alias(
        "pct", value_col
    )
    return aggregated.select(*by, "n", estimates).select(*by, "pct", "n", value_col)


def _merge_value_counts(values: DataFrame) -> DataFrame:
    """Group by every column except ``n``, and sum ``n``."""
    return values.groupBy(*values.drop("n").columns).agg(F.sum("n").alias("n"))
