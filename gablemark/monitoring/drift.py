"""Data drift detection: compare the district distributions of predictions and training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from gablemark.functions.numbers import round_half_even, percent
from gablemark.functions.statistics import SIGNIFICANCE, chi2_upper_tail
from gablemark.market.catalog import Analyses
from gablemark.monitoring import usage
from gablemark.monitoring.ledger import mae_history
from gablemark.operators.joins import as_scalar_subquery
from gablemark.operators.lineage import checkpoint, scratch_table
from gablemark.sources.store import Store
from gablemark.sources.tables import create_literal_df
from gablemark.warehouse.listings import filter_by_city


def get_training_distribution(listings: DataFrame) -> DataFrame:
    """Count listings per district as ``n_train`` and materialize the result."""
    return scratch_table(listings.groupBy("district").agg(count("*").alias("n_train")))


def get_reference_distribution(spark: SparkSession, analyses: Analyses) -> DataFrame:
    """Return the training distribution from the warehouse, falling back to the cache.

    The result is empty if neither is available. The cache contains only the districts that have
    enough listings to be ranked.
    """
    if analyses.warehouse is not None:
        return get_training_distribution(analyses.warehouse.main_city_listings)
    if analyses.cache is None:
        return create_literal_df(spark, [], "district string, n_train bigint")
    ranked_districts = filter_by_city(analyses["districts_rank_all"])
    return ranked_districts.select("district", col("n_listings").alias("n_train"))


def get_prediction_distribution(predictions: DataFrame) -> DataFrame:
    """Count predictions per district (including null) as ``n_pred`` and checkpoint the result."""
    return checkpoint(predictions.groupBy("district").agg(count("*").alias("n_pred")))


def compare_distributions(train_counts: DataFrame, pred_counts: DataFrame) -> DataFrame:
    """Return each district's count and share in both distributions, with 0 where it is absent."""
    shares = {
        "train_pct": percent(
            col("n_train"), train_counts.agg(F.sum("n_train")).scalar()
        ),
        "pred_pct": percent(col("n_pred"), pred_counts.agg(F.sum("n_pred")).scalar()),
    }
    joined = train_counts.join(
        pred_counts.dropna(subset="district"), "district", "full"
    )
    return joined.withColumns(shares).fillna(0)


def build_contingency_table(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum ``n_pred`` per group and district, given counts joined to the training distribution.

    Districts unseen in training are free text with unbounded cardinality, so they share one cell.
    """
    is_known = col("n_train").isNotNull()
    is_unseen = ~is_known & col("district").isNotNull()
    return counts.groupBy(
        *group_cols, when(is_known, col("district")).alias("known"), "n_train"
    ).agg(
        F.sum(when(is_known, col("n_pred"))).alias("observed"),
        F.sum(when(is_unseen, col("n_pred"))).alias("unseen"),
    )


def run_chi_square_test(
    contingency_table: DataFrame,
    train_counts: DataFrame,
    group_cols: Sequence[str] = (),
    alpha: float = SIGNIFICANCE,
) -> DataFrame:
    """Run a chi-square goodness-of-fit test per group against the training distribution.

    Takes the output of ``build_contingency_table``. Districts unseen in training have no expected
    count, so their predictions are reported separately as ``n_unseen``.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1")
    train_totals = as_scalar_subquery(
        train_counts.agg(F.sum("n_train").alias("n"), count("*").alias("districts"))
    )
    n_tested = F.sum("observed").over(Window.partitionBy(*group_cols))
    residual = col("observed") - col("expected")
    group_stats = (
        contingency_table.withColumn(
            "expected", n_tested * (col("n_train") / train_totals["n"])
        )
        .groupBy(*group_cols)
        .agg(
            zeroifnull(F.sum("observed")).alias("n_tested"),
            zeroifnull(F.sum("unseen")).alias("n_unseen"),
            F.sum(residual * residual / col("expected")).alias("chi2_of_requested"),
            F.sum("n_train").alias("train_of_requested"),
        )
        .withColumn("training", train_totals)
    )
    # A district with no predictions contributes exactly its expected count to the statistic.
    unobserved_chi2 = col("n_tested") * (
        1 - col("train_of_requested") / col("training.n")
    )
    is_testable = (col("n_tested") > 0) & (col("training.districts") >= 2)
    p_value = chi2_upper_tail(col("chi2"), col("dof"))
    return group_stats.select(
        *group_cols,
        "n_tested",
        "n_unseen",
        when(is_testable, col("chi2_of_requested") + unobserved_chi2).alias("chi2"),
        when(is_testable, col("training.districts") - 1).cast("int").alias("dof"),
    ).withColumns(
        {
            "p_value": F.round(p_value, 4),
            "significant": coalesce(p_value < alpha, lit(False)),
        }
    )


def compute_drift_drivers(
    train_counts: DataFrame, pred_counts: DataFrame, alpha: float = SIGNIFICANCE
) -> DataFrame:
    """Compute each training district's expected and observed counts and chi-square contribution.

    Every row also includes the overall test result. Contributions and ranks are null if there is
    not enough data to run the test.
    """
    test_result = as_scalar_subquery(
        _compute_overall_drift(train_counts, pred_counts, alpha)
    )
    train_share = col("n_train") / train_counts.agg(F.sum("n_train")).scalar()
    residual = col("observed") - col("expected")
    contribution = col("chi2_part")
    is_tested = col("verdict.chi2").isNotNull()
    rank = row_number().over(Window.orderBy(contribution.desc(), "district"))
    return (
        train_counts.join(pred_counts, "district", "left")
        .withColumns(
            {
                "observed": zeroifnull("n_pred"),
                "share": train_share,
                "verdict": test_result,
            }
        )
        .withColumn("expected", col("share") * col("verdict.n_tested"))
        .withColumn("chi2_part", when(is_tested, residual * residual / col("expected")))
        .select(
            "district",
            "n_train",
            "observed",
            round_half_even(col("share"), 4).alias("expected_share"),
            "expected",
            contribution,
            when(is_tested, rank).alias("driver_rank"),
            lit(alpha).alias("alpha"),
            "verdict.p_value",
            "verdict.significant",
        )
    )


def write_drift_report(
    predictions: DataFrame,
    analyses: Analyses,
    ledger_lines: DataFrame,
    location: str,
    alpha: float = SIGNIFICANCE,
) -> dict[str, DataFrame]:
    """Publish and return ``by_day``, ``district_mix``, ``drivers``, ``mae_history``, ``summary``.

    The baseline comes from ``get_reference_distribution``, so a cache can replace the warehouse.
    """
    spark = predictions.sparkSession
    train_counts = get_reference_distribution(spark, analyses)
    pred_counts = get_prediction_distribution(predictions)
    with Store(spark, location).publish(full=True) as version:
        report = version.write_all(
            {
                "by_day": usage.by_day(predictions),
                "district_mix": compare_distributions(train_counts, pred_counts),
                "drivers": compute_drift_drivers(train_counts, pred_counts, alpha),
                "mae_history": mae_history(ledger_lines),
            }
        )
        day_stats = report["by_day"].agg(
            count("*").alias("n_days"), F.max("log_day").alias("last_day")
        )
        test_result = _compute_overall_drift(train_counts, pred_counts, alpha)
        summary = test_result.withColumn("days", as_scalar_subquery(day_stats)).select(
            zeroifnull(train_counts.agg(F.sum("n_train")).scalar()).alias("n_train"),
            zeroifnull(pred_counts.agg(F.sum("n_pred")).scalar()).alias(
                "n_predictions"
            ),
            *test_result.columns,
            "days.*",
            report["mae_history"].agg(count("*")).scalar().alias("n_runs"),
        )
        return report | {"summary": version.write("summary", summary)}


def get_summary_with_districts(report: Mapping[str, DataFrame]) -> DataFrame:
    """Return the report summary with each training district's observed count and expected share."""
    district_struct = struct("district", "observed", "expected_share")
    districts = (
        report["drivers"].agg(sort_array(collect_list(district_struct))).scalar()
    )
    columns = report["summary"].columns
    chi2_index = columns.index("chi2")
    return report["summary"].select(
        *columns[:chi2_index], districts.alias("districts"), *columns[chi2_index:]
    )


def _compute_overall_drift(
    train_counts: DataFrame, pred_counts: DataFrame, alpha: float
) -> DataFrame:
    return run_chi_square_test(
        build_contingency_table(pred_counts.join(train_counts, "district", "left")),
        train_counts,
        alpha=alpha,
    )
