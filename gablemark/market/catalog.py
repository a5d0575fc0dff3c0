"""Catalog of named analyses, served from the warehouse or from a JSON cache of their results."""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, row_number
from pyspark.sql.types import StructType

from gablemark.market import distribution, price_cuts, profiles, rankings, trends
from gablemark.session import run_concurrently
from gablemark.sources import files
from gablemark.sources.store import Store, Version
from gablemark.warehouse.listings import filter_by_city
from gablemark.warehouse.state import Warehouse

# Listing columns required by the analyses.
LISTING_COLUMNS = (
    "hhid",
    "city",
    "district",
    "total_price_wan",
    *profiles.CARD_COLUMNS,
)


def _snapshot_metadata(warehouse: Warehouse) -> DataFrame:
    return filter_by_city(warehouse.history).agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        count_distinct("snapshot_date").alias("n_snapshots"),
        lit(datetime.now(UTC).isoformat(timespec="seconds")).alias("generated_at"),
    )


ANALYSES: dict[str, Callable[[Warehouse], DataFrame]] = {
    "districts_rank": lambda state: rankings.districts_rank(state.listings),
    "districts_rank_all": lambda state: rankings.districts_rank_all(state.listings),
    "top_bizcircle_per_district": lambda state: rankings.top_bizcircles(state.listings),
    "layout_crosstab": lambda state: rankings.layout_crosstab(state.listings),
    "city_compare": lambda state: rankings.city_compare(state.listings),
    "price_deciles": lambda state: distribution.price_deciles(state.listings),
    "pareto_value": lambda state: distribution.pareto_value(state.listings),
    "district_stats": lambda state: profiles.build_district_profiles(
        state.main_city_listings
    ),
    "similar_sample": lambda state: profiles.get_median_listings(
        state.main_city_listings
    ),
    "price_change_summary": lambda state: price_cuts.summary(state.price_changes),
    "biggest_price_drops": lambda state: price_cuts.biggest_drops(state.price_changes),
    "city_price_trend": lambda state: trends.city_trend(state.history),
    "city_price_trend_all": lambda state: trends.city_trends(state.history),
    "district_price_trend": lambda state: trends.district_trends(state.history),
    "_meta": _snapshot_metadata,
}

# These analyses share the price changes, which take two shuffles of the history to compute.
_PRICE_CHANGE_ANALYSES = ("price_change_summary", "biggest_price_drops")


def export_cache(
    warehouse: Warehouse, location: str, names: Iterable[str] = ANALYSES
) -> Version:
    """Run the analyses on a single warehouse state and publish the results as a new cache version."""
    with Store(warehouse.history.sparkSession, location).publish(full=True) as version:
        write_cache(warehouse, version, names)
    return version


def write_cache(
    warehouse: Warehouse, version: Version, names: Iterable[str] = ANALYSES
) -> None:
    """Write each analysis as JSON Lines under ``cache/section=<name>``, plus a file of schemas."""
    spark, names, schemas = version.spark, list(names), {}

    def write_sections(state: Warehouse, sections: Iterable[str]) -> None:
        run_concurrently(
            spark, [partial(write_section, state, name) for name in sections]
        )

    def write_section(state: Warehouse, name: str) -> None:
        df = ANALYSES[name](state)
        df.write.json(f"{version.path}/cache/section={name}", ignoreNullFields=False)
        schemas[name] = df.schema.jsonValue()

    jobs = [
        partial(
            write_sections,
            warehouse,
            [name for name in names if name not in _PRICE_CHANGE_ANALYSES],
        )
    ]
    if price_change_names := [name for name in names if name in _PRICE_CHANGE_ANALYSES]:
        jobs.append(
            lambda: write_sections(
                warehouse.with_stored_price_changes(), price_change_names
            )
        )
    run_concurrently(spark, jobs)
    schemas_json = json.dumps(schemas, sort_keys=True)
    files.create_text(spark, f"{version.path}/cache_schemas.json", schemas_json)


def read_cache_records(cache: Version) -> DataFrame:
    """Read all JSON records in a cache, numbered per section. Sections contain only aggregates."""
    records = cache.spark.read.schema("value string, section string").text(
        f"{cache.path}/cache"
    )
    row_no = (
        row_number().over(Window.partitionBy("section").orderBy("value")).cast("long")
    )
    return records.select(
        "section", row_no.alias("row_no"), col("value").alias("record")
    )


@dataclass(frozen=True)
class Analyses:
    """Looks up analyses by name, computing them from the warehouse or falling back to the cache."""

    warehouse: Warehouse | None = None
    cache: Version | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, warehouse: str | None, cache: str | None
    ) -> Self:
        """Open a catalog over whichever of the two locations has a published version."""
        has_warehouse = (
            warehouse is not None and Store(spark, warehouse).latest() is not None
        )
        return cls(
            warehouse=Warehouse.open(spark, warehouse) if has_warehouse else None,
            cache=Store(spark, cache).latest() if cache is not None else None,
        )

    @property
    def backend(self) -> str:
        """The backend that serves the analyses: 'warehouse' or 'cache'."""
        return "cache" if self.warehouse is None else "warehouse"

    def __getitem__(self, name: str) -> DataFrame:
        if self.warehouse is not None and name in ANALYSES:
            return ANALYSES[name](self.warehouse)
        if self.cache is not None:
            spark, path = self.cache.spark, self.cache.path
            schemas = json.loads(files.read_text(spark, f"{path}/cache_schemas.json"))
            if name in schemas:
                reader = spark.read.schema(StructType.fromJson(schemas[name]))
                return reader.json(f"{path}/cache/section={name}", mode="FAILFAST")
        raise LookupError(
            f"the analysis {name} is neither in a warehouse nor in a cache"
        )
