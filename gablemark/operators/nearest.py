"""Exact k-nearest-neighbour search on one numeric column, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)

from gablemark.operators.joins import lookup
from gablemark.operators.lineage import checkpoint, observed, scratch_table
from gablemark.operators.ordering import magnitude_block, with_running_totals
from gablemark.operators.ranking import top_k_per_group

_WINDOW_GROWTH_FACTOR = 16


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    by: Sequence[str],
    value_col: str,
    tie_break: str,
    k: int,
) -> DataFrame:
    """Find the ``k`` nearest points in the same group for each distinct query group and value.

    ``neighbours`` is an array of point structs ordered by distance, then by ``tie_break``. Queries
    whose group has no points are dropped.

    Points are bucketed by distinct value within each group (a "stop" in the column names), keeping
    the first ``k`` per bucket. Queries are sorted together with the buckets, so each only needs to
    scan ``k`` buckets on either side: any point beyond them has ``k`` closer ones, regardless of
    group size. One extra bucket per side detects distances that round to the same double, in which
    case the query is retried with a wider window.
    """
    keys = [*by, value_col]
    buckets = (
        top_k_per_group(points.dropna(subset=keys), keys, [tie_break], k, "_rank")
        .groupBy(*keys)
        .agg(collect_list(struct(*points.columns)).alias("_points"))
    )
    distinct_queries = queries.select(*keys).dropna().distinct()
    is_bucket = col("_points").isNotNull()
    bucket_index = col("stops_before")
    indexed = scratch_table(
        with_running_totals(
            checkpoint(buckets.unionByName(distinct_queries, allowMissingColumns=True)),
            by,
            order=[value_col, is_bucket],
            block=magnitude_block(col(value_col)),
            weights={"stops": is_bucket.cast("int")},
        )
    )
    indexed_buckets = indexed.filter(is_bucket).select(
        *by, bucket_index.alias("stop_no"), "_points"
    )
    distance = F.abs(col("point")[value_col] - col(value_col))
    is_outermost = col("is_outermost")
    closest_first = [distance, is_outermost.desc(), col("point")[tie_break]]
    sorted_points = sort_array(collect_list(struct("_rank", "point")))["point"]

    def search(pending: DataFrame, radius: int) -> DataFrame:
        query_cols = [*keys, "stops_before"]
        offset = col("step")
        offsets = explode(sequence(lit(-radius), lit(radius - 1))).alias("step")
        expanded = pending.select(*query_cols, offsets).withColumns(
            {
                "stop_no": bucket_index + offset,
                "is_outermost": offset.isin(-radius, radius - 1),
            }
        )
        joined = lookup(
            expanded,
            indexed_buckets,
            [*by, "stop_no"],
            spread_by=value_col,
            how="inner",
        )
        candidates = joined.select(
            *query_cols, is_outermost, explode("_points").alias("point")
        )
        result, observation = observed(
            top_k_per_group(candidates, keys, closest_first, k, "_rank")
            .groupBy(*query_cols)
            .agg(
                sorted_points.alias("neighbours"),
                bool_or(is_outermost).alias("in_doubt"),
            ),
            doubts=count_if("in_doubt"),
        )
        result = scratch_table(result)
        if not observation.get["doubts"]:
            return result
        return result.filter("NOT in_doubt").union(
            search(result.filter("in_doubt"), radius * _WINDOW_GROWTH_FACTOR)
        )

    return search(indexed.filter(~is_bucket), k + 1).select(*keys, "neighbours")
