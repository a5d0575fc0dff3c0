"""Helpers for joining a lookup table or a single-row summary to a large DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from gablemark.operators.lineage import scratch_table
from gablemark.operators.sizes import fits_broadcast, ensure_size_estimate

_SALTS_PER_PARTITION = 4


def as_scalar_subquery(summary: DataFrame) -> Column:
    """Return a single-row DataFrame as a struct-valued scalar subquery, null if it is empty."""
    return summary.select(struct(*summary.columns)).scalar()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most a few rows per join key.

    The table goes through ``ensure_size_estimate`` and is broadcast only if it fits within
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise a shuffle join is used, with hot keys salted
    by ``spread_by``, a column that varies among rows with the same key. If ``spread_by`` is part of
    the join key, no key can be hot and salting is skipped.

    When chaining lookups, pass the first DataFrame as ``count_on`` so that hot key detection does
    not recompute the upstream joins.
    """
    table = ensure_size_estimate(table)
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    if spread_by in on:
        return rows.join(table, list(on), how)
    hot_keys = _allocate_hot_key_salts(rows if count_on is None else count_on, on)
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key", struct(*on)).join(
            broadcast(hot_keys), "_key", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    salted_rows = add_salt(rows, pmod(xxhash64(spread_by), n_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table, [*on, "_salt"], how).drop("_salt")


def _allocate_hot_key_salts(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Allocate a fixed salt budget to the most frequent keys, in proportion to their row counts.

    A key outside the top ``budget`` holds less than 1 / budget of the rows, a fraction of one
    shuffle partition, so it is joined unsalted. The budget also bounds the broadcast size.
    """
    budget = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key = struct(*on).alias("_key")
    top_keys = scratch_table(
        rows.groupBy(key).count().orderBy(desc("count")).limit(budget)
    )
    total = top_keys.agg(F.sum("count")).scalar()
    return top_keys.select("_key", ceil(col("count") / total * budget).alias("_salts"))
