"""Versioned output directories with atomic commits.

Each run writes to a new numbered subdirectory and publishes it with a commit marker once all writes
finish. Readers see only published versions, so a failed run has no effect and a retry creates no
duplicates. Files are never renamed or deleted, which also suits object stores. Each location
supports only one writer at a time.

    <location>/00000001-full-3fa1c2d4/<table>/   full version, replaces all earlier versions
    <location>/00000002-part-9be07a11/<table>/   incremental version, appends to them
    <location>/00000003-part-51d0e2b7-<label>/   incremental version, labelled with its unit of work
    <location>/_published/<version name>
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gablemark.session import run_concurrently
from gablemark.sources import files


@dataclass(frozen=True)
class Version:
    """The output of a single run."""

    spark: SparkSession
    path: str
    number: int
    full: bool
    label: str = ""

    def holds(self, table: str) -> bool:
        """Return whether this version contains the table."""
        return files.exists(self.spark, f"{self.path}/{table}")

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a table from this version."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        path = f"{self.path}/{table}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple tables concurrently."""
        write_jobs = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_jobs), strict=True))


@dataclass(frozen=True)
class Store:
    """A storage location containing published versions."""

    spark: SparkSession
    location: str

    def versions(self) -> list[Version]:
        """Return all published versions, oldest first."""
        return [
            self._version(name) for name in files.list_names(self.spark, self._markers)
        ]

    def latest(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        return next(reversed(self.versions()), None)

    def state(self, as_of: int | None = None) -> list[Version]:
        """Return the active versions: the last full one and all later ones, up to ``as_of``."""
        versions = [
            version
            for version in self.versions()
            if as_of is None or version.number <= as_of
        ]
        return versions[_last_full_version_index(versions) :]

    def read(self, table: str, schema: str, as_of: int | None = None) -> DataFrame:
        """Read an unpartitioned table across all active versions; empty if there are none."""
        paths = [f"{version.path}/{table}" for version in self.state(as_of)]
        return self.spark.read.schema(schema).parquet(*paths)

    def superseded(self) -> list[Version]:
        """Return the versions replaced by a later full version. The owner may delete these."""
        versions = self.versions()
        return versions[: _last_full_version_index(versions)]

    def has(self, number: int) -> bool:
        """Return whether a version with this number is published."""
        return bool(files.list_names(self.spark, self._markers, f"{number:08d}-*"))

    def has_label(self, label: str) -> bool:
        """Return whether a version with this label is published."""
        return bool(files.list_names(self.spark, self._markers, f"*-{label}"))

    @contextmanager
    def publish(
        self, *, full: bool, number: int | None = None, label: str = ""
    ) -> Iterator[Version]:
        """Yield a new version and publish it if the block exits without an exception."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 1
        name = f"{number:08d}-{'full' if full else 'part'}-{uuid.uuid4().hex[:8]}"
        name += f"-{label}" if label else ""
        yield self._version(name)
        if self.has(number):
            raise RuntimeError(
                f"another job has published version {number} of {self.location}"
            )
        files.create_text(self.spark, f"{self._markers}/{name}")

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish one table as a full version, replacing all earlier data, and read it back."""
        with self.publish(full=True) as version:
            return version.write(table, df, partition_by)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Atomically publish multiple tables as one full version, and read them back."""
        with self.publish(full=True) as version:
            return version.write_all(tables)

    @property
    def _markers(self) -> str:
        return f"{self.location}/_published"

    def _version(self, name: str) -> Version:
        number, kind, _, *label = name.split("-", maxsplit=3)
        return Version(
            self.spark, f"{self.location}/{name}", int(number), kind == "full", *label
        )


def _last_full_version_index(versions: Sequence[Version]) -> int:
    return max(
        (index for index, version in enumerate(versions) if version.full), default=0
    )
