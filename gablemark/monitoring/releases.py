"""Model release metadata and deployment health checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    array_size,
    coalesce,
    col,
    lit,
    size,
    struct,
    when,
)

from gablemark.domain import RARE_CATEGORY
from gablemark.functions.checks import failed_checks
from gablemark.functions.documents import json_object, utc_timestamp
from gablemark.market.catalog import Analyses
from gablemark.monitoring.gate import gate_releases
from gablemark.operators.joins import as_scalar_subquery
from gablemark.operators.lineage import with_column_no_pushdown
from gablemark.operators.sizes import repartition_across_cores

_METADATA_SCHEMA = (
    "model_version string, exp_id string, trained_at string, feature_cols array<string>, "
    "cat_maps struct<bizcircle array<string>>, te map<string, string>, "
    "encodings struct<n_categories struct<bizcircle int>>, "
    "conformal struct<q_lo_adj double, q_hi_adj double>, holdout struct<mae double>"
)


def build_release_catalog(releases: DataFrame) -> DataFrame:
    """Return each release's key metadata and any ``missing`` artifacts required for serving."""
    metadata = json_object(col("metadata_json"), _METADATA_SCHEMA)
    artifact_checks = {
        name: array_contains("artifacts", name) for name in ("main", "q10", "q90")
    }
    uses_target_encoding = coalesce(size("meta.te") > 0, lit(False))
    missing_artifacts = failed_checks(
        {
            **artifact_checks,
            "metadata": col("meta").isNotNull(),
            "te_maps": ~uses_target_encoding | array_contains("artifacts", "te_maps"),
        }
    )
    # Older metadata lists the categories; newer metadata stores only a count that includes RARE.
    n_bizcircles = coalesce(
        array_size(array_remove("meta.cat_maps.bizcircle", RARE_CATEGORY)),
        col("meta.encodings.n_categories.bizcircle") - 1,
    )
    return with_column_no_pushdown(
        repartition_across_cores(releases, "release_id"), "meta", metadata
    ).select(
        "release_id",
        "deployment",
        "meta.model_version",
        "meta.exp_id",
        utc_timestamp(col("meta.trained_at")).alias("trained_at"),
        array_size("meta.feature_cols").alias("n_features"),
        n_bizcircles.alias("n_bizcircles"),
        col("meta.holdout.mae").alias("holdout_mae"),
        "meta.conformal.*",
        missing_artifacts.alias("missing"),
        (size(missing_artifacts) == 0).alias("loadable"),
    )


def check_deployment_health(releases: DataFrame, analyses: Analyses) -> DataFrame:
    """Return each deployment's served model, health status and data freshness.

    The served model is the latest release that passed the release gate. ``status`` is 'no_model'
    if none passed, 'unloadable' if the release is missing required artifacts, and 'ok' otherwise.
    """
    gate_results = gate_releases(releases).select("release_id", "passed")
    release_cols = ["release_id", "model_version", "exp_id", "holdout_mae"]
    status = (
        when(col("served").isNull(), "no_model")
        .when(col("served.loadable"), "ok")
        .otherwise("unloadable")
    )
    return (
        build_release_catalog(releases)
        .join(gate_results, "release_id")
        .groupBy("deployment")
        .agg(
            F.max(when(col("passed"), struct(*release_cols, "loadable"))).alias(
                "served"
            )
        )
        .withColumn("data", as_scalar_subquery(analyses["_meta"].drop("generated_at")))
        .select(
            "deployment",
            status.alias("status"),
            *[f"served.{name}" for name in release_cols],
            lit(analyses.backend).alias("backend"),
            "data.*",
        )
    )
