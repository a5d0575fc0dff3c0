"""Per-factor attribution of price predictions.

The district's typical home is scored as a baseline, then rescored with one factor at a time taken
from the request. Each difference from the baseline is that factor's contribution. Factors interact,
so the contributions need not add up to the estimate.
"""

from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bround,
    coalesce,
    col,
    explode,
    lit,
    nvl2,
    posexplode,
    sort_array,
    struct,
    when,
)

from gablemark.domain import UNKNOWN
from gablemark.market.profiles import MEDIAN_COLUMNS, MODE_COLUMNS
from gablemark.operators.joins import lookup
from gablemark.operators.lineage import with_column_no_pushdown
from gablemark.valuation.features import FEATURE_TO_FIELD
from gablemark.valuation.model import BoostedModel

BASELINE = "baseline"

# User-facing factor labels (area, age, floor, layout, renovation, location) and their fields.
FACTORS = {
    "面积": ("area_sqm",),
    "房龄": ("build_year",),
    "楼层": ("floor_pos", "total_floors"),
    "户型": ("rooms", "halls"),
    "装修": ("renovation",),
    "商圈/小区": ("bizcircle", "community"),
}
_FIELD_TO_FACTOR = {
    field: factor for factor, fields in FACTORS.items() for field in fields
}


def build_scenarios(requests: DataFrame, district_profiles: DataFrame) -> DataFrame:
    """Expand each accepted request into a baseline row and one row per provided factor."""
    baseline_fields = _baseline_fields()
    scenario_names = array(
        lit(BASELINE),
        *[when(_is_factor_provided(factor), factor) for factor in FACTORS],
    )

    def scenario_value(field: str) -> Column:
        override = when(col("scenario") == _FIELD_TO_FACTOR[field], col(field))
        return coalesce(override, baseline_fields[field]).alias(field)

    return (
        lookup(
            requests,
            district_profiles,
            ["district"],
            spread_by="request_id",
            how="inner",
        )
        .withColumn("scenario", explode(scenario_names))
        .dropna(subset="scenario")
        .select(
            "request_id",
            "scenario",
            "district",
            *map(scenario_value, baseline_fields),
            "dir_main",
        )
    )


def explain_predictions(
    requests: DataFrame, district_profiles: DataFrame, model: BoostedModel
) -> DataFrame:
    """Add ``baseline_p50`` and ``factors``, sorted by descending absolute ``delta``.

    Each scenario from ``build_scenarios`` combines just two feature vectors, the request's and the
    baseline's. All scenarios are therefore scored within the request's row, avoiding an explode and
    re-aggregation. Both columns are null for a district without a profile.
    """
    baseline_requests = district_profiles.withColumns(
        {**_baseline_fields(), "dir_main": lit(UNKNOWN)}
    )
    encoded_baselines = model.inputs.with_values(
        baseline_requests, key="district"
    ).select("district", col("values").alias("typical_values"))
    encoded_requests = model.inputs.with_values(requests, key="request_id")
    joined = lookup(
        encoded_requests, encoded_baselines, ["district"], spread_by="request_id"
    )
    has_baseline = col("typical_values").isNotNull()
    baseline_price = col("prices")[0]

    def build_sortable_effect(index: int, factor: str) -> Column:
        delta = bround(col("prices")[index] - baseline_price).cast("long")
        effect = struct(lit(factor).alias("factor"), delta.alias("delta")).alias(
            "effect"
        )
        return when(
            _is_factor_provided(factor), struct(-F.abs(delta), lit(index), effect)
        )

    effects = array_compact(
        array(*starmap(build_sortable_effect, enumerate(FACTORS, start=1)))
    )
    return with_column_no_pushdown(
        joined, "prices", _predict_scenario_prices(model)
    ).select(
        *requests.columns,
        when(has_baseline, bround(baseline_price).cast("long")).alias("baseline_p50"),
        when(has_baseline, sort_array(effects)["effect"]).alias("factors"),
    )


def explode_factors(explanations: DataFrame) -> DataFrame:
    """Explode the output of ``explain_predictions`` to one row per request and factor."""
    effects = explanations.select("*", posexplode("factors").alias("index", "effect"))
    rank = (col("index") + 1).alias("factor_rank")
    return effects.select(
        "request_id", "effect.factor", "baseline_p50", "effect.delta", rank
    )


def _baseline_fields() -> dict[str, Column]:
    null_location = dict.fromkeys(["bizcircle", "community"], lit(None).cast("string"))
    return null_location | {
        field: col(name) for field, name in (MEDIAN_COLUMNS | MODE_COLUMNS).items()
    }


def _is_factor_provided(factor: str) -> Column:
    return reduce(or_, [col(field).isNotNull() for field in FACTORS[factor]])


def _predict_scenario_prices(model: BoostedModel) -> Column:
    """Predict the baseline price, then one per factor, from ``values`` and ``typical_values``."""
    fields = {
        feature: FEATURE_TO_FIELD.get(feature, feature)
        for feature in model.inputs.features
    }
    request_values = col("values")
    baseline_values = coalesce("typical_values", "values")
    imputed_values = [
        nvl2(field, request_values[i], baseline_values[i])
        for i, field in enumerate(fields.values())
    ]
    # Features that belong to no factor use the request's value in every scenario.
    scenario_overrides = [
        {
            feature
            for feature, field in fields.items()
            if _FIELD_TO_FACTOR.get(field) in (None, scenario)
        }
        for scenario in (BASELINE, *FACTORS)
    ]
    return model.price_blends(
        baseline_values, array(*imputed_values), scenario_overrides
    )
