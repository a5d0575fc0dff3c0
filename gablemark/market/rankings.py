"""Price rankings by location. Listings are aggregated first, so only groups are ever ranked."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, avg, col, count, desc, when

from gablemark.domain import MAIN_CITY
from gablemark.functions.listing_fields import building_age
from gablemark.functions.numbers import round_float_noise, percent_change, rounded_mean
from gablemark.operators.ranking import top_k_per_group
from gablemark.warehouse.listings import filter_by_city

# Minimum sample size for a group's average price to be reliable enough to rank.
MIN_LISTINGS = 30


def count_and_avg_price_aggs() -> list[Column]:
    """Return the ``n_listings`` and ``avg_unit_price`` aggregates shared by most analyses."""
    return [
        count("*").alias("n_listings"),
        rounded_mean("unit_price").alias("avg_unit_price"),
    ]


def districts_rank(listings: DataFrame, city: str = MAIN_CITY) -> DataFrame:
    """Rank a city's districts by average price, with average area and age. Ties share a rank."""
    return _rank_districts(filter_by_city(listings, city), min_listings=1).drop("city")


def districts_rank_all(
    listings: DataFrame, min_listings: int = MIN_LISTINGS
) -> DataFrame:
    """Rank districts by average price within each city, excluding those below ``min_listings``."""
    return _rank_districts(listings, min_listings).drop("avg_age")


def top_bizcircles(
    listings: DataFrame,
    city: str = MAIN_CITY,
    k: int = 3,
    min_listings: int = MIN_LISTINGS,
) -> DataFrame:
    """Return the ``k`` most expensive business circles in each district."""
    bizcircle_stats = (
        filter_by_city(listings, city)
        .groupBy("district", "bizcircle")
        .agg(*count_and_avg_price_aggs())
        .filter(col("n_listings") >= min_listings)
    )
    sort_order = [desc("avg_unit_price"), asc_nulls_first("bizcircle")]
    top_k = top_k_per_group(bizcircle_stats, ["district"], sort_order, k, "price_rank")
    return top_k.select(
        "district", "price_rank", "bizcircle", "n_listings", "avg_unit_price"
    )


def layout_crosstab(listings: DataFrame, city: str = MAIN_CITY) -> DataFrame:
    """Pivot average price by district and room count; cells with no listings are null."""
    rooms = col("rooms")
    layout_conditions = {
        "avg_1room": rooms <= 1,
        "avg_2room": rooms == 2,
        "avg_3room": rooms == 3,
        "avg_4plus": rooms >= 4,
    }
    price_aggs = [
        rounded_mean(when(has_layout, col("unit_price"))).alias(name)
        for name, has_layout in layout_conditions.items()
    ]
    return filter_by_city(listings, city).groupBy("district").agg(*price_aggs)


def city_compare(listings: DataFrame) -> DataFrame:
    """Rank cities by unrounded average price, with the percent difference from the main city."""
    mean_price = round_float_noise(avg("unit_price")).alias("mean")
    city_stats = listings.groupBy("city").agg(*count_and_avg_price_aggs(), mean_price)
    price = col("avg_unit_price")
    main_city_price = F.max(when(col("city") == MAIN_CITY, price)).over(
        Window.partitionBy()
    )
    return city_stats.select(
        "city",
        "n_listings",
        "avg_unit_price",
        F.rank().over(Window.orderBy(desc("mean"))).alias("rank_by_price"),
        F.round(percent_change(main_city_price, price), 1).alias("vs_bj_pct"),
    )


def _rank_districts(listings: DataFrame, min_listings: int) -> DataFrame:
    district_stats = listings.groupBy("city", "district").agg(
        *count_and_avg_price_aggs(),
        rounded_mean("area_sqm", 1).alias("avg_area"),
        rounded_mean(building_age(col("build_year")), 1).alias("avg_age"),
    )
    rank = F.rank().over(Window.partitionBy("city").orderBy(desc("avg_unit_price")))
    return district_stats.filter(col("n_listings") >= min_listings).withColumn(
        "price_rank", rank
    )
