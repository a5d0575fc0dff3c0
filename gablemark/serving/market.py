"""Market context returned with each valuation response, loaded from the warehouse or the cache."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gablemark.market.catalog import Analyses
from gablemark.market.profiles import build_district_profiles
from gablemark.operators.lineage import scratch_table
from gablemark.serving.comparables import BIZCIRCLE_STATS_SCHEMA, Comparables
from gablemark.session import run_concurrently
from gablemark.sources.tables import create_literal_df

# Analyses that must be cached in order to serve requests without a warehouse.
SERVING_ANALYSES = ("districts_rank", "district_stats", "similar_sample")


@dataclass(frozen=True)
class MarketContext:
    """Market averages, district profiles and example listings for the modelled city."""

    comparables: Comparables
    typical_homes: DataFrame
    examples: DataFrame

    @classmethod
    def of(cls, analyses: Analyses) -> Self:
        """Build the context from the warehouse if available, falling back to the cache."""
        if analyses.warehouse is None:
            return cls.from_cache(analyses)
        return cls.from_listings(analyses.warehouse.main_city_listings)

    @classmethod
    def from_listings(cls, listings_df: DataFrame) -> Self:
        """Build the full context. The input is scanned several times, so materialize it first."""
        comparables, profiles_df = run_concurrently(
            listings_df.sparkSession,
            [
                lambda: Comparables.of(listings_df),
                lambda: scratch_table(build_district_profiles(listings_df)),
            ],
        )
        return cls(comparables, profiles_df, examples=listings_df)

    @classmethod
    def from_cache(cls, analyses: Analyses) -> Self:
        """Build the context from the cache, for deployments without a warehouse.

        The cache has no business circle statistics and only five example listings per district.
        """
        district_stats_df = analyses["districts_rank"].select(
            "district",
            col("n_listings").alias("district_n"),
            col("avg_unit_price").alias("district_avg_price"),
            col("avg_area").alias("district_avg_area"),
        )
        empty_bizcircle_df = create_literal_df(
            district_stats_df.sparkSession, [], BIZCIRCLE_STATS_SCHEMA
        )
        comparables = Comparables(district_stats_df, empty_bizcircle_df)
        return cls(
            comparables, analyses["district_stats"], get_example_listings(analyses)
        )


def get_example_listings(analyses: Analyses) -> DataFrame:
    """Return similar-listing candidates from the warehouse, falling back to the cached sample."""
    if analyses.warehouse is None:
        return analyses["similar_sample"]
    return analyses.warehouse.main_city_listings
