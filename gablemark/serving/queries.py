"""Serving queries over the requests in a data directory. Outputs go to shared scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.market.catalog import LISTING_COLUMNS, Analyses, export_cache
from gablemark.market.profiles import build_district_profiles
from gablemark.monitoring.ledger import Ledger
from gablemark.operators.lineage import scratch_table
from gablemark.serving import comparables, explanations
from gablemark.serving.market import SERVING_ANALYSES, MarketContext
from gablemark.session import run_concurrently, new_scratch_dir
from gablemark.sources.store import Store
from gablemark.sources.tables import read_table
from gablemark.valuation import training
from gablemark.valuation.encodings import Encodings
from gablemark.valuation.features import build_feature_matrix
from gablemark.warehouse.state import Warehouse


def request_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts and average prices for each request's district and business circle."""
    market_stats = comparables.Comparables.of(_load_listings(spark, data_dir))
    enriched_df = market_stats.attach(_read_requests(spark, data_dir))
    return enriched_df.select("request_id", *comparables.COMPARABLE_COLUMNS)


def similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five listings in each request's district that are closest in floor area."""
    return comparables.find_similar_listings(
        _read_requests(spark, data_dir), _load_listings(spark, data_dir)
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "valuation_requests")


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.from_tables(spark, data_dir).main_city_listings


def _load_materialized_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    columns = [*LISTING_COLUMNS, *training.LISTING_COLUMNS]
    return Warehouse.from_tables(spark, data_dir).with_stored_listings(columns)
