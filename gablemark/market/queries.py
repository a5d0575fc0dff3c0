"""Entry points that run the market analyses on the history table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gablemark.market import (
    catalog,
    dashboard,
    profiles,
    rankings,
    trends,
    turnover,
)
from gablemark.session import new_scratch_dir
from gablemark.warehouse.state import Warehouse

_PRICE_COLUMNS = (
    "city",
    "district",
    "unit_price",
    "total_price_wan",
    "area_sqm",
    "build_year",
)


def districts_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the main city's districts by average asking price."""
    return rankings.districts_rank(Warehouse.from_tables(spark, data_dir).listings)


def districts_rank_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every city's districts by average asking price, skipping those with too few listings."""
    return rankings.districts_rank_all(Warehouse.from_tables(spark, data_dir).listings)


def top_bizcircle_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most expensive business circles in each district of the main city."""
    return rankings.top_bizcircles(Warehouse.from_tables(spark, data_dir).listings)


def layout_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the main city's average asking price by district and room count."""
    return rankings.layout_crosstab(Warehouse.from_tables(spark, data_dir).listings)


def city_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by average asking price, including each one's price gap to the main city."""
    return rankings.city_compare(Warehouse.from_tables(spark, data_dir).listings)


def city_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main city's average asking price per snapshot."""
    return trends.city_trend(Warehouse.from_tables(spark, data_dir).history)


def city_price_trend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average asking price per city and snapshot."""
    return trends.city_trends(Warehouse.from_tables(spark, data_dir).history)


def district_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main city's average asking price per district and snapshot."""
    return trends.district_trends(Warehouse.from_tables(spark, data_dir).history)


def city_trend_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's total change, peak, trough, largest drop and longest decline, also by year."""
    return trends.summarize_city_trends(city_price_trend_all(spark, data_dir))


def district_trend_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best- and worst-performing districts, overall and by year."""
    return trends.compute_district_spread(district_price_trend(spark, data_dir))


def district_typical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medians and modes of listing attributes for each district of the main city."""
    return profiles.build_district_profiles(
        Warehouse.from_tables(spark, data_dir).main_city_listings
    )


def district_median_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five listings closest to the median unit price in each district of the main city."""
    warehouse = Warehouse.from_tables(spark, data_dir).with_stored_listings(
        catalog.LISTING_COLUMNS
    )
    return profiles.get_median_listings(warehouse.main_city_listings)


def export_analysis_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new cache of all analyses and return its records."""
    warehouse = Warehouse.from_tables(spark, data_dir).with_stored_listings(
        catalog.LISTING_COLUMNS
    )
    return catalog.read_cache_records(
        catalog.export_cache(warehouse, new_scratch_dir(spark, "cache"))
    )


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the market overviews from the warehouse and from its exported cache."""
    warehouse = Warehouse.from_tables(spark, data_dir).with_stored_listings(
        _PRICE_COLUMNS
    )
    cache_dir = new_scratch_dir(spark, "cache")
    catalog.export_cache(warehouse, cache_dir, dashboard.OVERVIEW_ANALYSES)
    cached = catalog.Analyses.open(spark, warehouse=None, cache=cache_dir)
    return dashboard.overview(catalog.Analyses(warehouse)).unionByName(
        dashboard.overview(cached)
    )


def market_insight_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's headline metrics as one row."""
    warehouse = Warehouse.from_tables(spark, data_dir).with_stored_listings(
        _PRICE_COLUMNS
    )
    return dashboard.insight_cards(catalog.Analyses(warehouse))


def price_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's price change panel as one row: summary, largest drops and city ranking."""
    warehouse = Warehouse.from_tables(spark, data_dir).with_stored_price_changes()
    return dashboard.price_change_report(catalog.Analyses(warehouse))


def listing_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl's new, retained, relisted and delisted listings, with time to delisting."""
    return turnover.compute_listing_turnover(
        Warehouse.from_tables(spark, data_dir).history
    )
