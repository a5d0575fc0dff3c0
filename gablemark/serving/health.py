"""Health check reporting whether a site can serve requests, and with which model and data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gablemark.evaluation.metrics import METRICS
from gablemark.market.catalog import Analyses
from gablemark.valuation.model import find_missing_artifacts, read_metadata


def check_site_health(catalog: Analyses, model_location: str) -> DataFrame:
    """Return one row with the model version, holdout metrics, missing artifacts and freshness."""
    freshness = catalog["_meta"].drop("generated_at")
    spark = freshness.sparkSession
    missing = find_missing_artifacts(spark, model_location)
    metadata = (
        {} if "metadata.json" in missing else read_metadata(spark, model_location)
    )
    id_fields = ("model_version", "exp_id")
    holdout = metadata.get("holdout", {})
    return freshness.select(
        lit("unloadable" if missing else "ok").alias("status"),
        lit(missing).cast("array<string>").alias("missing"),
        *[lit(metadata.get(name)).cast("string").alias(name) for name in id_fields],
        *[
            lit(holdout.get(name)).cast("double").alias(f"holdout_{name}")
            for name in METRICS
        ],
        lit(catalog.backend).alias("backend"),
        *freshness.columns,
    )
