"""Monitoring jobs over the logs in a data directory. Outputs go to the shared scratch space."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gablemark.market.catalog import Analyses, export_cache
from gablemark.monitoring import drift, ledger, releases, usage
from gablemark.operators.lineage import checkpoint
from gablemark.session import new_scratch_dir
from gablemark.sources.tables import read_table
from gablemark.warehouse.state import Warehouse

log = logging.getLogger(__name__)


def prediction_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of usage statistics for the valuation service."""
    return usage.compute_log_stats(read_table(spark, data_dir, "predictions"))


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently logged predictions."""
    return usage.get_latest_entries(read_table(spark, data_dir, "predictions"))


def predictions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily prediction count, mean estimate and mean interval width."""
    return usage.by_day(read_table(spark, data_dir, "predictions"))


def approx_interval_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of prediction interval width per district."""
    return usage.approx_interval_widths(read_table(spark, data_dir, "predictions"))


def district_mix_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's share of the training listings and of the logged predictions."""
    return drift.compare_distributions(
        drift.get_training_distribution(
            Warehouse.from_tables(spark, data_dir).main_city_listings
        ),
        drift.get_prediction_distribution(read_table(spark, data_dir, "predictions")),
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a drift report on the district distribution of predictions; return its summary."""
    analyses = Analyses(Warehouse.from_tables(spark, data_dir))
    return _publish_drift_report(spark, data_dir, analyses)["summary"]


def drift_report_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift summary and per-district shares, with the exported cache as the baseline."""
    cache_dir = new_scratch_dir(spark, "cache")
    export_cache(Warehouse.from_tables(spark, data_dir), cache_dir)
    report = _publish_drift_report(
        spark, data_dir, Analyses.open(spark, None, cache_dir)
    )
    return drift.get_summary_with_districts(report)


def drift_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by their contribution to the drift statistic, with the overall test result."""
    return drift.compute_drift_drivers(
        drift.get_training_distribution(
            Warehouse.from_tables(spark, data_dir).main_city_listings
        ),
        drift.get_prediction_distribution(read_table(spark, data_dir, "predictions")),
    )


def ledger_mae_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout MAE per deployment and training run."""
    return ledger.mae_history(read_table(spark, data_dir, "ledger_lines"))


def ledger_time_split_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each time-split run's MAE with that of the preceding comparable random-split run."""
    return ledger.compute_time_split_gaps(read_table(spark, data_dir, "ledger_lines"))


def model_release_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model release's key metadata and whether it can be loaded."""
    return releases.build_release_catalog(read_table(spark, data_dir, "model_releases"))


def deployment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployment's served model, whether it can be loaded, and data freshness."""
    analyses = Analyses(Warehouse.from_tables(spark, data_dir))
    return releases.check_deployment_health(
        read_table(spark, data_dir, "model_releases"), analyses
    )


def _publish_drift_report(
    spark: SparkSession, data_dir: str, analyses: Analyses
) -> dict[str, DataFrame]:
    predictions, ledger_lines = (
        read_table(spark, data_dir, t) for t in ("predictions", "ledger_lines")
    )
    return drift.write_drift_report(
        predictions, analyses, ledger_lines, new_scratch_dir(spark, "drift")
    )
