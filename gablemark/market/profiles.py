"""District profiles and representative listings. Both functions expect a single city's listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gablemark.operators.joins import lookup
from gablemark.operators.lineage import checkpoint
from gablemark.operators.quantiles import exact_medians, exact_quantiles, median
from gablemark.operators.ranking import top_k_per_group
from gablemark.operators.votes import majority_vote

# Map each listing field to the profile column that holds its median or mode.
MEDIAN_COLUMNS = {
    "area_sqm": "median_area",
    "build_year": "median_build_year",
    "total_floors": "median_total_floors",
}
MODE_COLUMNS = {
    field: f"mode_{field}" for field in ("rooms", "halls", "renovation", "floor_pos")
}

# Columns displayed for an example listing.
CARD_COLUMNS = (
    "community",
    "bizcircle",
    "area_sqm",
    "unit_price",
    "rooms",
    "halls",
    "build_year",
    "floor_pos",
    "renovation",
    "total_floors",
)


def build_district_profiles(listings: DataFrame) -> DataFrame:
    """Compute each district's medians and modes. Ties go to the smallest value.

    The listings are scanned once, to build per-district value counts for each field.
    """
    fields = [*MEDIAN_COLUMNS, *MODE_COLUMNS]
    grouped = listings.groupingSets(
        [["district", name] for name in fields], "district", *fields
    )
    value_counts = checkpoint(grouped.agg(count("*").alias("homes")))
    modes = value_counts.groupBy("district").agg(
        (F.sum("homes") / len(fields)).cast("long").alias("n"),
        *[
            majority_vote(field, "homes").alias(name)
            for field, name in MODE_COLUMNS.items()
        ],
    )
    numeric_columns = {name: col(field) for field, name in MEDIAN_COLUMNS.items()}
    medians = exact_medians(value_counts, ["district"], numeric_columns, weight="homes")
    profile = modes.join(medians, "district", "left")
    return profile.select(
        "district", "n", *MEDIAN_COLUMNS.values(), *MODE_COLUMNS.values()
    )


def get_median_listings(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` listings per district that are closest to its median unit price.

    The listings are scanned twice, so pass a materialized table.
    """
    medians = exact_quantiles(
        listings, ["district"], col("unit_price"), {"median_price": median}
    )
    with_median = lookup(listings, medians, ["district"], spread_by="hhid")
    distance = F.abs(col("unit_price") - col("median_price"))
    closest = top_k_per_group(
        with_median, ["district"], [distance, "hhid"], k, "pick_rank"
    )
    return closest.select(
        "district", "pick_rank", "median_price", "hhid", *CARD_COLUMNS
    )
