"""Select the crawl files to fetch from a listing of the upstream directory."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    lit,
    split,
    struct,
)

from gablemark.domain import MAIN_CITY
from gablemark.functions.text import parse_filename_date
from gablemark.sources.tables import create_literal_df

# Files of this size or smaller are treated as incomplete crawls.
MIN_CRAWL_BYTES = 1_000_000

# Snapshots required for a quick rebuild of the warehouse, about six months apart.
QUICK_REBUILD_DATES = (
    "2022-09-23",
    "2023-04-01",
    "2023-10-27",
    "2024-05-01",
    "2024-09-26",
)


def list_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the files in an upstream directory with one subdirectory per city. No file is opened."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(source_dir)
    )
    segments = split("path", "/")
    return files_df.select(
        element_at(segments, -1).alias("file_name"),
        element_at(segments, -2).alias("city"),
        col("length").alias("size_bytes"),
    )


def select_files_to_fetch(source_files: DataFrame, history: DataFrame) -> DataFrame:
    """Select the largest complete crawl per city and date, and flag snapshots already loaded."""
    largest_files = _select_largest_files(
        source_files.filter(col("size_bytes") > MIN_CRAWL_BYTES)
    )
    loaded_snapshots = (
        history.select("city", "snapshot_date")
        .distinct()
        .withColumn("loaded", lit(True))
    )
    return largest_files.join(
        loaded_snapshots, ["city", "snapshot_date"], "left"
    ).select(
        *largest_files.columns,
        concat_ws("__", "city", "file_name").alias("local_name"),
        col("loaded").isNotNull().alias("already_loaded"),
    )


def find_required_files(
    source_files: DataFrame,
    dates: Sequence[str] = QUICK_REBUILD_DATES,
    city: str = MAIN_CITY,
) -> DataFrame:
    """Return each required date with its largest file (no minimum size) or ``is_missing`` set."""
    spark = source_files.sparkSession
    required_dates = create_literal_df(
        spark, [[day] for day in dates], "snapshot_date date"
    )
    largest_files = _select_largest_files(source_files.filter(col("city") == city))
    return required_dates.join(largest_files, "snapshot_date", "left").select(
        "snapshot_date",
        coalesce("n_candidates", lit(0)).alias("n_candidates"),
        "file_name",
        "size_bytes",
        col("file_name").isNull().alias("is_missing"),
    )


def get_missing_dates(required_files: DataFrame) -> list[datetime.date]:
    """Return the sorted dates for which ``find_required_files`` found no file."""
    return sorted(
        row.snapshot_date for row in required_files.filter("is_missing").collect()
    )


def _select_largest_files(source_files: DataFrame) -> DataFrame:
    sort_key = struct(-col("size_bytes"), "file_name")
    return (
        source_files.filter(col("file_name").endswith(".csv"))
        .withColumn("snapshot_date", parse_filename_date(col("file_name")))
        .dropna(subset="snapshot_date")
        .groupBy("city", "snapshot_date")
        .agg(
            F.min(sort_key)["file_name"].alias("file_name"),
            F.max("size_bytes").alias("size_bytes"),
            count("*").alias("n_candidates"),
        )
    )
