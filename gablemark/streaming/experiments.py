"""Streaming conversion metrics for A/B experiments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gablemark.experiments.design import ARMS
from gablemark.experiments.outcomes import (
    VISITOR_KEY,
    conversions,
    aggregate_visitor_days,
)
from gablemark.operators.lineage import checkpoint
from gablemark.operators.unions import union_all
from gablemark.sources import schemas
from gablemark.sources.store import Version
from gablemark.sources.tables import create_literal_df
from gablemark.streaming.upserts import UpsertJob

_COUNTS_SCHEMA = "experiment string, arm string, n_visitors bigint, n_converted bigint"


class Conversions(UpsertJob):
    """Maintains exposed and converted visitor counts per experiment arm.

    A late event can move an exposure earlier, changing a visitor's arm or outcome. Each micro-batch
    therefore retracts the affected visitors' previous contributions and adds their updated ones.
    Duplicate events don't affect min/max aggregates, so no deduplication is needed.
    """

    schema = schemas.VISITOR_EVENTS
    output_mode = "update"
    keys = [*VISITOR_KEY, "day"]
    filed_by = "visitor_id"
    table_schema = (
        "experiment string, visitor_id string, day date, first_ts timestamp_ntz, "
        "last_ts timestamp_ntz, result struct<ts timestamp_ntz, event_id bigint, variant string>"
    )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_visitor_days(stream_df)

    def write(self, batch_df: DataFrame, version: Version) -> None:
        updates_df = checkpoint(batch_df)
        super().write(updates_df, version)
        before_df = checkpoint(
            self.stored_rows(matching=updates_df.select(*VISITOR_KEY))
        )
        after_df = before_df.join(updates_df, self.keys, "left_anti").unionByName(
            updates_df
        )
        count_dfs = [
            self._counts(),
            _visitor_count_deltas(before_df, -1),
            _visitor_count_deltas(after_df, 1),
        ]
        counts_df = (
            union_all(count_dfs)
            .groupBy("experiment", "arm")
            .agg(
                F.sum("n_visitors").alias("n_visitors"),
                F.sum("n_converted").alias("n_converted"),
            )
        )
        version.write("counts", counts_df.filter(col("n_visitors") > 0))

    def result(self) -> DataFrame:
        return self._counts().withColumn("rate", col("n_converted") / col("n_visitors"))

    def _counts(self) -> DataFrame:
        latest = self.store.latest()
        return (
            latest.read("counts", _COUNTS_SCHEMA)
            if latest
            else create_literal_df(self.spark, [], _COUNTS_SCHEMA)
        )


def _visitor_count_deltas(visitor_days_df: DataFrame, sign: int) -> DataFrame:
    return conversions(visitor_days_df).select(
        "experiment",
        when(col("variant").isin(*ARMS), col("variant"))
        .otherwise("unknown")
        .alias("arm"),
        lit(sign).alias("n_visitors"),
        (sign * col("converted").cast("int")).alias("n_converted"),
    )
