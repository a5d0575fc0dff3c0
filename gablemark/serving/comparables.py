"""Comparable listings and local market statistics for valuation requests."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode

from gablemark.functions.numbers import round_float_noise
from gablemark.market.profiles import CARD_COLUMNS
from gablemark.operators.joins import lookup
from gablemark.operators.lineage import scratch_table
from gablemark.operators.nearest import find_nearest_neighbours

NUM_SIMILAR_LISTINGS = 5

COMPARABLE_COLUMNS = (
    "district_n",
    "district_avg_price",
    "district_avg_area",
    "bizcircle_n",
    "bizcircle_avg_price",
)
BIZCIRCLE_STATS_SCHEMA = (
    "district string, bizcircle string, bizcircle_n bigint, bizcircle_avg_price double"
)

_BIZCIRCLE_KEYS = ["district", "bizcircle"]


@dataclass(frozen=True)
class Comparables:
    """Listing counts and averages per district and per business circle."""

    districts: DataFrame
    circles: DataFrame

    @classmethod
    def of(cls, listings: DataFrame) -> Self:
        """Compute both aggregation levels in one pass over the listings."""

        def mean(sum_col: str, decimals: int = 0) -> Column:
            return F.round(round_float_noise(F.sum(sum_col) / F.sum("n")), decimals)

        totals = scratch_table(
            listings.groupBy(*_BIZCIRCLE_KEYS).agg(
                count("*").alias("n"),
                F.sum("unit_price").alias("prices"),
                F.sum("area_sqm").alias("areas"),
            )
        )
        district_stats = totals.groupBy("district").agg(
            F.sum("n").alias("district_n"),
            mean("prices").alias("district_avg_price"),
            mean("areas", 1).alias("district_avg_area"),
        )
        bizcircle_stats = (
            totals.filter(col("bizcircle") != "")
            .groupBy(*_BIZCIRCLE_KEYS)
            .agg(
                F.sum("n").alias("bizcircle_n"),
                mean("prices").alias("bizcircle_avg_price"),
            )
        )
        return cls(district_stats, bizcircle_stats)

    def attach(self, requests: DataFrame) -> DataFrame:
        """Left-join the district and business circle statistics to each request."""
        with_district_stats = lookup(
            requests, self.districts, ["district"], spread_by="request_id"
        )
        return lookup(
            with_district_stats, self.circles, _BIZCIRCLE_KEYS, spread_by="request_id"
        )


def with_similar_listings(
    requests: DataFrame, listings: DataFrame, k: int = NUM_SIMILAR_LISTINGS
) -> DataFrame:
    """Add ``similar``: the ``k`` listings in the request's district closest in floor area."""
    candidates = listings.select("district", "hhid", *CARD_COLUMNS)
    nearest = find_nearest_neighbours(
        requests, candidates, ["district"], "area_sqm", tie_break="hhid", k=k
    )
    similar = nearest.withColumnRenamed("neighbours", "similar")
    return lookup(requests, similar, ["district", "area_sqm"], spread_by="request_id")


def find_similar_listings(
    requests: DataFrame, listings: DataFrame, k: int = NUM_SIMILAR_LISTINGS
) -> DataFrame:
    """Return the ``with_similar_listings`` result exploded to one row per request and listing."""
    request_areas = requests.select("request_id", "district", "area_sqm")
    pairs = with_similar_listings(request_areas, listings, k).select(
        "request_id", "area_sqm", posexplode("similar").alias("index", "listing")
    )
    return pairs.select(
        "request_id",
        (col("index") + 1).alias("similar_rank"),
        "listing.hhid",
        F.abs(col("listing.area_sqm") - col("area_sqm")).alias("area_gap"),
        *[f"listing.{name}" for name in CARD_COLUMNS],
    )
