"""Per-visitor experiment exposures and conversions.

A visitor is exposed at their first successful estimate and is assigned the variant logged on that
event. They convert if they request another estimate or view the analysis strictly after exposure
and within 24 hours.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from gablemark.experiments.design import ARMS
from gablemark.monitoring.latency import has_failed, is_estimate
from gablemark.operators.joins import lookup
from gablemark.operators.lineage import scratch_table

VISITOR_KEY = ["experiment", "visitor_id"]


def get_exposures(events_df: DataFrame) -> DataFrame:
    """Return the ``variant`` and ``exposed_at`` timestamp of each exposed visitor."""
    results_df = _filter_engagements(events_df).filter(_result_struct().isNotNull())
    return (
        results_df.groupBy(*VISITOR_KEY)
        .agg(F.min(_result_struct()).alias("result"))
        .select(*_exposure_columns())
    )


def aggregate_visitor_days(events_df: DataFrame) -> DataFrame:
    """Return the first and last engagement and first successful estimate per visitor and day.

    This is sufficient for ``conversions``: the 24-hour conversion window covers the rest of the
    exposure day and the start of the next, so if it contains any engagement, it also contains a
    day's first or last one. This is a single aggregation, so it also supports streaming input.
    """
    by_visitor_day = _filter_engagements(events_df).groupBy(
        *VISITOR_KEY, col("ts").cast("date").alias("day")
    )
    return by_visitor_day.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(_result_struct()).alias("result"),
    )


def conversions(visitor_days_df: DataFrame) -> DataFrame:
    """Derive each visitor's exposure and ``converted`` flag from ``aggregate_visitor_days``."""
    first_result = F.min("result").over(Window.partitionBy(*VISITOR_KEY))
    has_conversion = _in_conversion_window(col("first_ts")) | _in_conversion_window(
        col("last_ts")
    )
    return (
        visitor_days_df.withColumn("result", first_result)
        .dropna(subset="result")
        .select(*_exposure_columns(), "first_ts", "last_ts")
        .groupBy(*VISITOR_KEY, "variant", "exposed_at")
        .agg(bool_or(has_conversion).alias("converted"))
    )


def compute_visitor_outcomes(events_df: DataFrame) -> DataFrame:
    """Return the ``conversions`` columns plus ``returned_at``, which requires a second pass."""
    exposures_df = scratch_table(get_exposures(events_df))
    first_conversions_df = (
        lookup(
            _filter_engagements(events_df),
            exposures_df,
            VISITOR_KEY,
            spread_by="event_id",
            how="inner",
        )
        .filter(_in_conversion_window(col("ts")))
        .groupBy(*VISITOR_KEY)
        .agg(F.min("ts").alias("returned_at"))
    )
    has_conversion = col("returned_at").isNotNull()
    return exposures_df.join(first_conversions_df, VISITOR_KEY, "left").withColumn(
        "converted", has_conversion
    )


def count_by_arm(
    conversions_df: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Count visitors and conversions per arm, and visitors in neither arm, from ``conversions``."""
    count_cols = []
    for arm in ARMS:
        in_arm = col("variant") == arm
        count_cols.append(count_if(in_arm).alias(f"n_{arm}"))
        count_cols.append(count_if(in_arm & col("converted")).alias(f"conv_{arm}"))
    n_unknown = count("*") - count_if(col("variant").isin(*ARMS))
    return conversions_df.groupBy(*group_cols).agg(
        *count_cols, n_unknown.alias("n_unknown")
    )


def _filter_engagements(events_df: DataFrame) -> DataFrame:
    is_engagement = col("event_type").isin("estimate", "view_analysis")
    return events_df.filter(is_engagement & col("visitor_id").isNotNull())


def _result_struct() -> Column:
    """Return a struct that sorts by timestamp for successful estimates, or null for other events."""
    return when(is_estimate() & ~has_failed(), struct("ts", "event_id", "variant"))


def _exposure_columns() -> list[Column | str]:
    return [*VISITOR_KEY, "result.variant", col("result.ts").alias("exposed_at")]


def _in_conversion_window(ts: Column) -> Column:
    return (ts > col("exposed_at")) & (ts <= col("exposed_at") + timedelta(hours=24))
