"""Evaluation and calibration queries over the holdout predictions in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gablemark.evaluation import calibration, metrics
from gablemark.session import new_scratch_dir
from gablemark.sources.tables import read_table
from gablemark.warehouse.state import Warehouse


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics, R-squared and interval coverage on the holdout set."""
    return metrics.compute_holdout_metrics(
        read_table(spark, data_dir, "holdout_predictions")
    )


def conformal_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 80% interval's calibration offsets and its coverage before and after."""
    return calibration.compute_conformal_calibration(
        read_table(spark, data_dir, "holdout_predictions")
    )


def apply_interval_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's calibrated interval as it would be served."""
    return calibration.apply_calibration(
        read_table(spark, data_dir, "holdout_predictions")
    )
