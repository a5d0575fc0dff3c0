"""Average asking price trends across snapshots.

The history is aggregated to one row per location and date first, so window partitions grow with
the number of dates rather than the number of listings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    year,
)

from gablemark.domain import MAIN_CITY, OTHER
from gablemark.functions.numbers import percent_change
from gablemark.market.rankings import count_and_avg_price_aggs
from gablemark.warehouse.listings import filter_by_city

# A crawl is incomplete if its row count is below both this and 10% of the location's largest crawl.
MIN_COMPLETE_CRAWL_ROWS = 5_000


def city_trends(history: DataFrame) -> DataFrame:
    """Compute average price per city and date, with the change from the previous snapshot."""
    snapshot_stats = history.groupBy("city", "snapshot_date").agg(
        *count_and_avg_price_aggs()
    )
    price = col("avg_unit_price")
    prev_price = lag(price).over(Window.partitionBy("city").orderBy("snapshot_date"))
    return snapshot_stats.withColumn(
        "mom_pct", F.round(percent_change(prev_price, price), 2)
    )


def city_trend(history: DataFrame, city: str = MAIN_CITY) -> DataFrame:
    """Compute ``city_trends`` for a single city."""
    return city_trends(filter_by_city(history, city)).drop("city")


def district_trends(history: DataFrame, city: str = MAIN_CITY) -> DataFrame:
    """Compute a city's average price per district and date, excluding unknown districts."""
    known_district_df = filter_by_city(history, city).filter(col("district") != OTHER)
    return known_district_df.groupBy("district", "snapshot_date").agg(
        *count_and_avg_price_aggs()
    )


def summarize_city_trends(city_trends_df: DataFrame) -> DataFrame:
    """Summarize ``city_trends`` per city and period: total change, extremes and longest decline."""
    date = col("snapshot_date")
    price = col("avg_unit_price")
    step_pct = col("step")
    series_window = Window.partitionBy("city", "period").orderBy(date)
    prev_price = lag(price).over(series_window)
    price_changes = _explode_periods(city_trends_df, "city").withColumns(
        {
            "point_no": row_number().over(series_window),
            "step": percent_change(prev_price, price),
            "falls": coalesce(price < prev_price, lit(False)),
        }
    )
    decline_start = F.max(when(~col("falls"), col("point_no"))).over(series_window)
    return (
        price_changes.withColumn("decline", col("point_no") - decline_start)
        .groupBy("city", "period")
        .agg(
            count("*").alias("n_points"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            percent_change(min_by(price, date), max_by(price, date)).alias("cum_pct"),
            min_by(date, struct(-price, date)).alias("high_date"),
            F.max(price).alias("high_price"),
            min_by(date, struct(price, date)).alias("low_date"),
            F.min(price).alias("low_price"),
            min_by(date, when(step_pct.isNotNull(), struct(step_pct, date))).alias(
                "worst_step_date"
            ),
            F.min(step_pct).alias("worst_step_pct"),
            F.max("decline").alias("longest_decline"),
        )
        .filter(col("n_points") >= 2)
    )


def compute_district_spread(district_trends_df: DataFrame) -> DataFrame:
    """Compute each district's price change per period from ``district_trends``.

    Flags the best and worst district of each period and adds the spread between them.
    """
    change_pct = col("change_pct")
    price_changes = (
        _explode_periods(district_trends_df, "district")
        .groupBy("period", "district")
        .agg(
            count("*").alias("n_points"),
            min_by("avg_unit_price", "snapshot_date").alias("first_price"),
            max_by("avg_unit_price", "snapshot_date").alias("last_price"),
        )
        .filter(col("n_points") >= 2)
        .drop("n_points")
        .withColumn("change_pct", percent_change(col("first_price"), col("last_price")))
    )
    period_window = Window.partitionBy("period")
    desc_window = period_window.orderBy(change_pct.desc_nulls_last(), "district")
    asc_window = period_window.orderBy(change_pct.asc_nulls_last(), "district")
    spread = F.max(change_pct).over(period_window) - F.min(change_pct).over(
        period_window
    )
    return price_changes.withColumns(
        {
            "is_best": (row_number().over(desc_window) == 1) & change_pct.isNotNull(),
            "is_worst": (row_number().over(asc_window) == 1) & change_pct.isNotNull(),
            "spread_pp": when(count("*").over(period_window) > 1, spread),
        }
    )


def _explode_periods(trends_df: DataFrame, group_col: str) -> DataFrame:
    """Drop incomplete crawls and explode each row into two ``period`` values: 'all' and its year."""
    n_listings = col("n_listings")
    periods = array(lit("all"), year("snapshot_date").cast("string"))
    return (
        trends_df.withColumn(
            "largest", F.max(n_listings).over(Window.partitionBy(group_col))
        )
        .filter(
            (n_listings >= MIN_COMPLETE_CRAWL_ROWS)
            | (n_listings * 10 >= col("largest"))
        )
        .select(
            group_col,
            explode(periods).alias("period"),
            "snapshot_date",
            "avg_unit_price",
        )
    )
