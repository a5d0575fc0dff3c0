"""Depth-first ordering of a match graph, so that each node closely follows its one match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    get,
    monotonically_increasing_id,
    reverse,
    size,
    spark_partition_id,
    struct,
    zeroifnull,
)

from gablemark.operators.joins import lookup
from gablemark.operators.lineage import drop_scratch_table, observed, scratch_table


def linearize_match_graph(edges: DataFrame, *leading_sort_columns: str) -> DataFrame:
    """Return a scratch table of the rows with an increasing ``turn`` and partition id ``part``.

    Each ``node`` has one row, and its parent is its ``match``, or itself if that is null.
    Following the matches always ends in a cycle, which is broken at its highest ``score`` to form
    a tree. Rows are sorted by ``leading_sort_columns``, then depth-first within each tree, with
    siblings in descending score order. Each iteration doubles the paths toward the roots (pointer
    jumping), so even deep trees need few iterations.
    """
    path = col("path")
    ancestor = col("ahead")
    ancestor_path = col("further")
    path_entry = struct((-zeroifnull("score")).alias("cost"), "node")
    paths = edges.withColumns(
        {"path": array(path_entry), "ahead": coalesce("match", "node")}
    )
    current = None
    while True:
        paths, metrics = observed(
            paths, n_open=count_if(~array_contains(path["node"], ancestor))
        )
        previous, current = current, scratch_table(paths)
        if previous is not None:
            drop_scratch_table(previous)
        if not metrics.get["n_open"]:
            break
        ancestors = current.select("node", "path", "ahead").toDF(
            "ahead", "further", "beyond"
        )
        first_revisited = get(array_intersect(ancestor_path["node"], path["node"]), 0)
        n_new = coalesce(
            array_position(ancestor_path["node"], first_revisited) - 1,
            size(ancestor_path),
        )
        paths = lookup(current, ancestors, ["ahead"], spread_by="node").select(
            *edges.columns,
            concat(path, F.slice(ancestor_path, 1, n_new)).alias("path"),
            coalesce(first_revisited, "beyond").alias("ahead"),
        )
    cycle = F.slice(path, array_position(path["node"], ancestor), size(path))
    path_from_root = reverse(F.slice(path, 1, array_position(path, array_min(cycle))))
    ordered = current.select(*edges.columns, path_from_root.alias("route")).orderBy(
        *leading_sort_columns, "route"
    )
    position_columns = {
        "turn": monotonically_increasing_id(),
        "part": spark_partition_id(),
    }
    linearized = scratch_table(ordered.withColumns(position_columns).drop("route"))
    drop_scratch_table(current)
    return linearized
