"""A consistent, read-only view of the warehouse."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from gablemark.operators.lineage import scratch_table
from gablemark.operators.unions import union_all
from gablemark.sources import files, schemas
from gablemark.sources.store import Store, Version
from gablemark.sources.tables import read_table
from gablemark.warehouse import repricing
from gablemark.warehouse.listings import filter_by_city, latest_observations

# If a load imported an existing history table in place, this file holds that table's path.
HISTORY_LINK = "history.link"


@dataclass(frozen=True)
class Warehouse:
    """The full observation ``history`` and the current ``listings`` of all cities."""

    history: DataFrame
    listings: DataFrame
    stored_price_changes: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, location: str, as_of: int | None = None) -> Self:
        """Open a warehouse at its latest or ``as_of`` version. Later loads are not visible."""
        loads = Store(spark, location).state(as_of)
        if not loads:
            raise FileNotFoundError(f"no warehouse at {location}")
        return cls(
            history=union_all(build_history_rows(load) for load in loads),
            listings=loads[-1].read("listings", schemas.CURRENT_LISTINGS),
        )

    @classmethod
    def from_history(cls, history: DataFrame) -> Self:
        """Create a warehouse from a history table alone. Its listings are computed on read."""
        return cls(history, latest_observations(history))

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a warehouse from the history table in a data directory."""
        return cls.from_history(read_table(spark, data_dir, "listings_all"))

    def with_stored_listings(self, columns: Iterable[str]) -> Self:
        """Materialize the given listing columns for reuse across analyses."""
        return replace(
            self, listings=scratch_table(self.listings.select(*sorted(set(columns))))
        )

    def with_stored_price_changes(self) -> Self:
        """Materialize the price changes for reuse across analyses."""
        return replace(self, stored_price_changes=scratch_table(self.price_changes))

    @property
    def main_city_listings(self) -> DataFrame:
        """The listings that were last seen in the modelled city."""
        return filter_by_city(self.listings)

    @property
    def price_changes(self) -> DataFrame:
        """The listings whose price differs between their last two snapshot dates."""
        if self.stored_price_changes is not None:
            return self.stored_price_changes
        return repricing.price_changes(self.history)

    def create_views(self) -> None:
        """Register the temp views listings_all, listings and price_changes for ``spark.sql``."""
        self.history.createOrReplaceTempView("listings_all")
        self.listings.createOrReplaceTempView("listings")
        self.price_changes.createOrReplaceTempView("price_changes")


def build_history_rows(load: Version) -> DataFrame:
    """Return the history rows added by one load.

    Their ``row_id`` sorts by load and then by source file, which avoids a global counter across
    tasks. Rows imported from another history table have no source file and keep their order.
    """
    spark = load.spark
    link = f"{load.path}/{HISTORY_LINK}"
    path = (
        files.read_text(spark, link)
        if files.exists(spark, link)
        else f"{load.path}/history"
    )
    df = spark.read.schema(f"row_id bigint, {schemas.CLEAN_LISTINGS}").parquet(path)
    sort_key = struct(lit(load.number).alias("load"), "source_file", "row_id")
    return df.select(
        sort_key.alias("row_id"), *schemas.column_names(schemas.CLEAN_LISTINGS)
    )
