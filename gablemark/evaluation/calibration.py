"""Conformal calibration of the 80% price interval (Romano, Patterson and Candès, 2019).

Learned quantiles tend to undercover on new data. The holdout is therefore split in half: each
bound is shifted by the offset needed to reach 90% one-sided coverage on the calibration set, and
the resulting coverage is measured on the evaluation set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from gablemark.evaluation.metrics import is_within_interval
from gablemark.functions.digests import seeded_digest
from gablemark.functions.numbers import percent, share
from gablemark.operators.joins import as_scalar_subquery
from gablemark.operators.lineage import checkpoint
from gablemark.operators.ordering import with_running_totals
from gablemark.operators.quantiles import exact_quantiles

CALIBRATION_SEED = 7
_DIGEST_DIGITS_PER_BLOCK = 4


def compute_conformal_calibration(predictions_df: DataFrame) -> DataFrame:
    """Return one row with offsets ``q_lo_adj`` and ``q_hi_adj`` and coverage before and after."""
    split_df = _split_calibration_set(predictions_df)
    is_evaluation = ~col("calibrates")
    lower_bound = least(col("p10") - col("offsets.q_lo_adj"), "y_pred")
    upper_bound = greatest(col("p90") + col("offsets.q_hi_adj"), "y_pred")
    n_calibration = count_if("calibrates")

    def coverage(is_covered: Column) -> Column:
        return when(n_calibration > 0, share(when(is_evaluation, is_covered)))

    return split_df.withColumn(
        "offsets", as_scalar_subquery(_compute_offsets(split_df))
    ).agg(
        n_calibration.alias("n_calibration"),
        count_if(is_evaluation).alias("n_evaluation"),
        _conformal_quantile_level(n_calibration).alias("quantile_level"),
        F.max("offsets.q_lo_adj").alias("q_lo_adj"),
        F.max("offsets.q_hi_adj").alias("q_hi_adj"),
        coverage(is_within_interval(col("p10"), col("p90"))).alias("coverage_before"),
        coverage(is_within_interval(lower_bound, upper_bound)).alias("coverage_after"),
    )


def calibrated_interval(
    lower_offset: Column, upper_offset: Column
) -> tuple[Column, Column, Column]:
    """Return the lower bound, price and upper bound after ordering, offsetting and clipping at 0."""
    price = greatest("y_pred", lit(0.0))
    lower_bound = greatest(least("p10", price) - lower_offset, lit(0.0))
    upper_bound = greatest("p90", price) + upper_offset
    return (
        when(col("p10").isNotNull(), lower_bound),
        price,
        when(col("p90").isNotNull(), upper_bound),
    )


def apply_calibration(predictions_df: DataFrame) -> DataFrame:
    """Return each prediction's ``calibrated_interval``, with offsets fitted on the same data."""
    lower_bound, price, upper_bound = calibrated_interval(
        zeroifnull("offsets.q_lo_adj"), zeroifnull("offsets.q_hi_adj")
    )
    return predictions_df.withColumn(
        "offsets",
        as_scalar_subquery(_compute_offsets(_split_calibration_set(predictions_df))),
    ).select(
        "hhid",
        lower_bound.alias("price_low"),
        price.alias("p50"),
        upper_bound.alias("price_high"),
        percent(upper_bound - lower_bound, price).alias("interval_width_pct"),
    )


def _split_calibration_set(predictions_df: DataFrame) -> DataFrame:
    """Flag exactly the first half of the predictions with intervals, by hash, as ``calibrates``.

    Only the median digest is computed. Each row is then assigned by comparing its digest to it.
    """
    intervals_df = predictions_df.dropna(subset=["p10", "p90"]).select(
        seeded_digest(CALIBRATION_SEED, col("hhid")).alias("digest"),
        "y_true",
        "y_pred",
        "p10",
        "p90",
    )
    split_index = floor(col("n_total") / 2)
    median_block_df = with_running_totals(
        intervals_df.select("digest"),
        by=[],
        order=["digest"],
        block=substring("digest", 1, _DIGEST_DIGITS_PER_BLOCK),
        weights={"n": lit(1)},
        only_blocks=(col("n_start") <= split_index) & (split_index < col("n_end")),
    )
    median_digest = (
        median_block_df.filter(col("n_before") == split_index).select("digest").scalar()
    )
    return checkpoint(
        intervals_df.withColumn("calibrates", col("digest") < median_digest).drop(
            "digest"
        )
    )


def _conformal_quantile_level(n: Column) -> Column:
    """Return the 90% quantile level with a finite-sample correction for ``n`` calibration rows."""
    return when(n > 0, least(try_divide(ceil(9 * (n + 1) / 10), n), lit(1.0)))


def _compute_offsets(split_df: DataFrame) -> DataFrame:
    conformity_scores = {
        "q_lo_adj": col("p10") - col("y_true"),
        "q_hi_adj": col("y_true") - col("p90"),
    }
    calibration_df = split_df.filter("calibrates").withColumns(conformity_scores)
    scores_df = calibration_df.unpivot([], list(conformity_scores), "side", "miss")
    offsets_df = exact_quantiles(
        scores_df,
        ["side"],
        col("miss"),
        {"offset": lambda n: _conformal_quantile_level(n) * (n - 1)},
    )
    return offsets_df.agg(
        *[
            F.max(when(col("side") == side, col("offset"))).alias(side)
            for side in conformity_scores
        ]
    )
