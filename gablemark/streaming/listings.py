"""Streaming jobs that update the warehouse tables as crawls arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline
from pyspark.sql.streaming import DataStreamReader

from gablemark.ingest import cleaning
from gablemark.ingest.snapshots import write_raw_layer
from gablemark.sources import schemas
from gablemark.sources.lines import assemble_csv_records, read_lines_with_offsets
from gablemark.sources.store import Version
from gablemark.streaming.job import StreamJob
from gablemark.streaming.upserts import UpsertJob
from gablemark.warehouse.listings import current_listings
from gablemark.warehouse.repricing import (
    DATED_PRICE_SCHEMA,
    OBSERVATION_SCHEMA,
    compute_price_changes,
    last_two_observations,
)


class SnapshotIngest(StreamJob):
    """Cleans raw rows and appends them to the history table.

    All rows of a crawl file must arrive in the same micro-batch.
    """

    schema = schemas.RAW_LISTINGS

    def write(self, batch_df: DataFrame, version: Version) -> None:
        cleaned_df = version.write("history", cleaning.clean(batch_df))
        version.write("load_stats", cleaning.load_stats_of_kept(batch_df, cleaned_df))

    def result(self) -> DataFrame:
        return self.store.read("history", schemas.CLEAN_LISTINGS)

    def load_stats(self) -> DataFrame:
        """Return the raw and cleaned row counts for each ingested file."""
        return self.store.read("load_stats", schemas.LOAD_STATS)


class CrawlIngest(SnapshotIngest):
    """A ``SnapshotIngest`` that reads CSV files directly.

    Move each file into the input directory only after it is fully written.
    """

    def read(self, source: DataStreamReader, input_dir: str) -> DataFrame:
        return read_lines_with_offsets(source, input_dir, "*.csv")

    def write(self, batch_df: DataFrame, version: Version) -> None:
        super().write(write_raw_layer(assemble_csv_records(batch_df), version), version)


class CurrentListings(UpsertJob):
    """Maintains each listing's current state from a stream of history rows."""

    schema = schemas.HISTORY
    output_mode = "update"
    keys = ["hhid"]
    filed_by = "hhid"
    table_schema = schemas.CURRENT_LISTINGS

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return current_listings(stream_df)

    def result(self) -> DataFrame:
        return self.stored_rows()


class PriceChanges(UpsertJob):
    """Maintains the latest price changes from a stream of history rows.

    Each listing's last two observations are stored, since a late row can replace either. If the
    two prices become equal, the listing stays in the state table but is excluded from the result.
    """

    schema = f"hhid bigint, {OBSERVATION_SCHEMA}"
    keys = ["hhid"]
    filed_by = "hhid"
    table_schema = f"hhid bigint, last struct<{OBSERVATION_SCHEMA}>, previous struct<{DATED_PRICE_SCHEMA}>"

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        # The previous observation can never become the latest again, so its location fields aren't
        # stored and can be filled in from ``last``.
        previous = col("last")
        for field_name in schemas.column_names(DATED_PRICE_SCHEMA):
            previous = previous.withField(field_name, col("previous")[field_name])
        existing_df = (
            self.stored_rows(matching=batch_df.select("hhid"))
            .select("hhid", inline(array("last", previous)))
            .dropna(subset="row_id")
        )
        return last_two_observations(existing_df.unionByName(batch_df))

    def result(self) -> DataFrame:
        return compute_price_changes(self.stored_rows())
