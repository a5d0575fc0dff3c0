"""Streaming jobs that upsert a small number of keys into a large table in each micro-batch."""

from collections.abc import Collection
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, xxhash64

from gablemark.operators.ranking import first_per_group
from gablemark.sources import files
from gablemark.sources.store import Version
from gablemark.streaming.job import StreamJob


class UpsertJob(StreamJob):
    """Merge-on-read upserts: batches write only changed rows, and reads take the latest per key.

    Periodic compaction rewrites the whole table to limit the number of versions that readers scan.
    Rows are hash-bucketed and sorted by ``filed_by``, so key lookups can prune buckets and skip
    row groups outside the key range.
    """

    keys: ClassVar[list[str]]
    table_schema: ClassVar[str]
    filed_by: ClassVar[str]
    compact_every: ClassVar[int] = 20
    # Must not change once data has been written to a location.
    n_buckets: ClassVar[int] = 16

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the new row for each key in the batch. In update mode, this is the batch as is."""
        return batch_df

    def is_full(self, batch_id: int) -> bool:
        return batch_id > 0 and batch_id % self.compact_every == 0

    def write(self, batch_df: DataFrame, version: Version) -> None:
        df = self.changed_rows(batch_df).withColumn("batch_no", lit(version.number))
        if version.full:
            df = self._newest(self._written().unionByName(df))
        bucketed_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        version.write(
            "rows",
            bucketed_df.sortWithinPartitions("bucket", self.filed_by),
            ["bucket"],
        )

    def stored_rows(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last committed batch, optionally only the ``matching`` keys."""
        if matching is None:
            return self._newest(self._written()).drop("batch_no")
        key = col(self.filed_by)
        buckets, *key_range = matching.agg(
            collect_set(self._bucket()), F.min(key), F.max(key)
        ).first()
        df = self._written(buckets).filter(key.between(*key_range))
        df = df.join(matching.distinct(), matching.columns, "left_semi")
        return self._newest(df).drop("batch_no")

    def _written(self, buckets: Collection[int] | None = None) -> DataFrame:
        paths = [f"{version.path}/rows" for version in self.store.state()]
        if buckets is not None and len(buckets) < self.n_buckets:
            bucket_dirs = (
                f"{path}/bucket={bucket}" for path in paths for bucket in buckets
            )
            paths = [
                bucket_dir
                for bucket_dir in bucket_dirs
                if files.exists(self.spark, bucket_dir)
            ]
        reader = self.spark.read.schema(f"{self.table_schema}, batch_no int")
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.filed_by), self.n_buckets)

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.keys, [desc("batch_no")])
