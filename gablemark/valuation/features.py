"""Feature definitions shared by training and serving to prevent training-serving skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from gablemark.domain import DIRECTION_COLUMNS, RARE_CATEGORY
from gablemark.functions import listing_fields
from gablemark.valuation.encodings import CATEGORICAL, TARGET_ENCODED, Encodings

NUMERIC = (
    "area_sqm",
    "rooms",
    "halls",
    "halls_per_room",
    "total_floors",
    "floor_ordinal",
    "building_age",
    "age_missing",
    *DIRECTION_COLUMNS,
    "dir_count",
)
FEATURE_SETS = {
    "core": (*NUMERIC, "district", "renovation"),
    "full": (*NUMERIC, *CATEGORICAL),
    "full+te": (*NUMERIC, *CATEGORICAL, *[f"te_{name}" for name in TARGET_ENCODED]),
}

# Listing columns from which the features are derived.
SOURCE_COLUMNS = (
    "area_sqm",
    "rooms",
    "halls",
    "total_floors",
    "floor_ordinal",
    "build_year",
    *DIRECTION_COLUMNS,
    "dir_count",
    *CATEGORICAL,
    "community",
)

# Maps each feature to its source field on the valuation form, where the names differ.
FEATURE_TO_FIELD = {
    "halls_per_room": "halls",
    "floor_ordinal": "floor_pos",
    **dict.fromkeys(["building_age", "age_missing"], "build_year"),
    **dict.fromkeys([*DIRECTION_COLUMNS, "dir_count"], "dir_main"),
    **{f"te_{name}": name for name in TARGET_ENCODED},
}


def with_numeric_features(homes: DataFrame) -> DataFrame:
    """Add the derived numeric features.

    Valuation forms supply floor position and orientation as text; listings have them pre-parsed.
    """
    derived_cols = {
        "halls_per_room": col("halls") / greatest("rooms", lit(1)),
        "building_age": listing_fields.building_age(col("build_year")),
        "age_missing": col("build_year").isNull().cast("int"),
    }
    if "floor_ordinal" not in homes.columns:
        derived_cols["floor_ordinal"] = listing_fields.floor_ordinal(col("floor_pos"))
    if "dir_count" not in homes.columns:
        derived_cols |= listing_fields.direction_flags(col("dir_main"))
    return homes.withColumns(derived_cols)


def build_feature_matrix(
    homes: DataFrame, encodings: Encodings, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns followed by one column per feature. ``keep[0]`` is the key."""

    def to_feature_column(name: str) -> Column:
        if name not in CATEGORICAL:
            return col(name)
        is_rare = col(f"{name}_index") == encodings.rare_index(name)
        return when(is_rare, RARE_CATEGORY).otherwise(col(name)).alias(name)

    features = FEATURE_SETS["full+te"]
    encoded_df = encodings.apply(with_numeric_features(homes), features, keep[0])
    return encoded_df.select(*keep, *map(to_feature_column, features))
