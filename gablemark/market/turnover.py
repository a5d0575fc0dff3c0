"""Listing turnover between consecutive crawls of a city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_diff,
    first,
    inline,
    lag,
    lead,
    lit,
    median,
    struct,
    when,
)

from gablemark.functions.columns import alias_columns
from gablemark.operators.joins import lookup
from gablemark.operators.lineage import scratch_table

# A crawl is incomplete if its row count is below both this and 10% of the city's largest crawl.
MIN_CRAWL_ROWS = 5_000

_CRAWL_KEYS = ["city", "snapshot_date"]


def get_complete_crawls(
    history: DataFrame, min_rows: int = MIN_CRAWL_ROWS
) -> DataFrame:
    """Return the complete crawls, with the ``prev_date`` and ``next_date`` within each city."""
    city_window = Window.partitionBy("city")
    n_rows = col("count")
    adjacent_dates = {
        "prev_date": lag("snapshot_date"),
        "next_date": lead("snapshot_date"),
    }
    return (
        history.groupBy(*_CRAWL_KEYS)
        .count()
        .withColumn("largest", F.max(n_rows).over(city_window))
        .filter((n_rows >= min_rows) | (10 * n_rows >= col("largest")))
        .select(*_CRAWL_KEYS)
        .withColumns(
            {
                k: v.over(city_window.orderBy("snapshot_date"))
                for k, v in adjacent_dates.items()
            }
        )
    )


def compute_listing_turnover(
    history: DataFrame, min_rows: int = MIN_CRAWL_ROWS
) -> DataFrame:
    """Count the new, retained, relisted and delisted listings in each complete crawl.

    ``median_days_listed`` is the median days from first seen to last seen for delisted listings.

    Each observation emits an event for its own crawl, plus a delisting event for the next crawl if
    the listing is missing from it. A listing's window partition has one row per date, and the
    median buffers one entry per distinct day count, so neither grows with the input row count.
    """
    crawls = scratch_table(get_complete_crawls(history, min_rows))
    observations = lookup(
        history.select(*_CRAWL_KEYS, "hhid").distinct(),
        crawls,
        _CRAWL_KEYS,
        "hhid",
        how="inner",
    )
    listing_window = Window.partitionBy("city", "hhid").orderBy("snapshot_date")
    prev_seen_date, next_seen_date = (
        offset_fn("snapshot_date").over(listing_window) for offset_fn in (lag, lead)
    )
    listing_status = (
        when(prev_seen_date.isNull(), "new")
        .when(prev_seen_date == col("prev_date"), "stayed")
        .otherwise("returned")
    )
    transitions = observations.withColumns(
        {
            "move": listing_status,
            "gone_on": when(
                ~next_seen_date.eqNullSafe(col("next_date")), col("next_date")
            ),
            "days": date_diff(
                "snapshot_date", first("snapshot_date").over(listing_window)
            ),
        }
    )
    delisting_event = struct(
        *alias_columns({"snapshot_date": col("gone_on"), "move": lit("gone")})
    )
    events = inline(array(struct("snapshot_date", "move"), delisting_event))
    event_type = col("move")
    aggs = {
        "n_listings": count_if(event_type != "gone"),
        **{
            f"n_{status}": count_if(event_type == status)
            for status in ("new", "stayed", "returned", "gone")
        },
        "median_days_listed": median(when(event_type == "gone", col("days"))),
    }
    turnover_stats = (
        transitions.select("city", "days", events)
        .dropna()
        .groupBy(*_CRAWL_KEYS)
        .agg(*alias_columns(aggs))
    )
    return crawls.drop("next_date").join(turnover_stats, _CRAWL_KEYS)
