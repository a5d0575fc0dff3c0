"""Ingest queries over the tables in a data directory. Outputs go to the shared scratch space."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.domain import MAIN_CITY
from gablemark.ingest import manifest
from gablemark.operators.lineage import checkpoint
from gablemark.session import new_scratch_dir
from gablemark.sources.store import Store
from gablemark.sources.tables import read_table

log = logging.getLogger(__name__)


def select_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the crawl file to fetch for each city and date, and flag snapshots already loaded."""
    source_files = read_table(spark, data_dir, "source_files")
    return manifest.select_files_to_fetch(
        source_files, read_table(spark, data_dir, "listings_all")
    )


def check_required_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file for each date that a quick rebuild needs, and warn about missing dates."""
    required_files = checkpoint(
        manifest.find_required_files(read_table(spark, data_dir, "source_files"))
    )
    if missing_dates := manifest.get_missing_dates(required_files):
        log.warning(
            "no crawl file for the required dates %s",
            ", ".join(map(str, missing_dates)),
        )
    return required_files
