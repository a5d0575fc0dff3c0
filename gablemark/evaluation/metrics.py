"""Regression error metrics for prices in yuan per m²."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from gablemark.functions.numbers import share
from gablemark.operators.joins import as_scalar_subquery
from gablemark.operators.quantiles import exact_medians, exact_quantiles, median

METRICS = ("mae", "rmse", "mape_pct", "r2", "median_ae")


def error() -> Column:
    """Return the signed error: predicted price minus true price."""
    return col("y_pred") - col("y_true")


def error_pct() -> Column:
    """Return the error as a percentage of the true price, or null if the true price is 0."""
    return try_divide(error(), col("y_true")) * 100


def is_within_interval(lower_bound: Column, upper_bound: Column) -> Column:
    """Return whether the true price is within the bounds, or null if either bound is null."""
    return when(
        lower_bound.isNotNull() & upper_bound.isNotNull(),
        col("y_true").between(lower_bound, upper_bound),
    )


def error_aggregates() -> list[Column]:
    """Return the single-pass aggregates: ``n``, ``mae``, ``rmse``, ``mape_pct`` and ``r2``."""
    mse = avg(error() * error())
    variance = when(F.max("y_true") > F.min("y_true"), var_pop("y_true"))
    return [
        count("*").alias("n"),
        avg(F.abs(error())).alias("mae"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error_pct())).alias("mape_pct"),
        (1 - try_divide(mse, variance)).alias("r2"),
    ]


def compute_group_metrics(
    predictions_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the ``error_aggregates``, ``bias`` and exact ``median_ae`` for each group."""
    aggregates_df = predictions_df.groupBy(*group_cols).agg(
        *error_aggregates(), avg(error()).alias("bias")
    )
    medians_df = exact_quantiles(
        predictions_df, group_cols, F.abs(error()), {"median_ae": median}
    )
    return aggregates_df.join(medians_df, list(group_cols), "left")


def compute_holdout_metrics(predictions_df: DataFrame) -> DataFrame:
    """Return one row with error metrics, R-squared, within-tolerance rates and interval coverage."""
    abs_error_pct = F.abs(error_pct())
    is_covered = is_within_interval(col("p10"), col("p90"))
    aggregates_df = predictions_df.agg(
        *error_aggregates(),
        share(abs_error_pct <= 10).alias("within_10pct"),
        share(abs_error_pct <= 20).alias("within_20pct"),
        count(is_covered).alias("n_interval"),
        share(is_covered).alias("interval_coverage"),
    )
    abs_errors = {"median_ae": F.abs(error()), "median_ape_pct": abs_error_pct}
    return aggregates_df.withColumn(
        "medians", as_scalar_subquery(exact_medians(predictions_df, [], abs_errors))
    ).select(
        "n",
        "mae",
        "rmse",
        "medians.median_ae",
        "r2",
        "mape_pct",
        "medians.median_ape_pct",
        "within_10pct",
        "within_20pct",
        "n_interval",
        "interval_coverage",
    )


def compute_fold_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute metrics per ``fold``, followed by 'mean' and population 'std' rows across folds."""
    fold_metrics_df = compute_group_metrics(predictions_df, ["fold"])

    def summary_row(label: str, agg_func: Callable[[str], Column]) -> Column:
        metric_cols = [agg_func(metric).alias(metric) for metric in METRICS]
        return struct(lit(label).alias("fold"), F.sum("n").alias("n"), *metric_cols)

    fold_rows = collect_list(
        struct(col("fold").cast("string").alias("fold"), "n", *METRICS)
    )
    summary_rows = array(summary_row("mean", avg), summary_row("std", stddev_pop))
    return fold_metrics_df.agg(
        concat(sort_array(fold_rows), summary_rows).alias("rows")
    ).select(inline("rows"))
