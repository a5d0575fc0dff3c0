"""Warehouse jobs over the tables in a data directory. Outputs go to the shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from gablemark.session import new_scratch_dir
from gablemark.sources.store import Store
from gablemark.sources.tables import read_table, table_path
from gablemark.warehouse import listings, repricing


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each listing's latest state and first and last seen dates."""
    current = listings.current_listings(read_table(spark, data_dir, "listings_all"))
    return Store(spark, new_scratch_dir(spark, "current")).replace("listings", current)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings whose asking price changed between their last two snapshots."""
    return repricing.price_changes(read_table(spark, data_dir, "listings_all"))


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change of every listing."""
    return repricing.price_change_history(read_table(spark, data_dir, "listings_all"))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the freshness of each city's history."""
    return listings.summarize_freshness(read_table(spark, data_dir, "listings_all"))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct listings and communities per city, by month and overall."""
    return listings.estimate_distinct_counts(
        read_table(spark, data_dir, "listings_all")
    )
