"""Usage metrics for the valuation service, computed from its prediction log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    collect_list,
    count,
    desc,
    max_by,
    sort_array,
    struct,
    when,
)

from gablemark.functions.numbers import round_half_even
from gablemark.operators.joins import as_scalar_subquery
from gablemark.operators.quantiles import (
    exact_quantiles,
    approx_quantiles,
    upper_median,
)
from gablemark.operators.ranking import top_k_rows
from gablemark.sources import schemas


def compute_log_stats(predictions: DataFrame, k: int = 5) -> DataFrame:
    """Return one row with the count, estimate and interval stats, and the top ``k`` districts."""
    median_df = exact_quantiles(predictions, [], col("p50"), {"p50": upper_median})
    with_district = predictions.dropna(subset="district")
    district_counts = with_district.groupBy("district").agg(count("*").alias("n"))
    entry = struct("rank", struct("district", "n").alias("entry"))
    top_districts = top_k_rows(district_counts, [desc("n"), "district"], k, "rank").agg(
        sort_array(collect_list(entry))["entry"]
    )
    last_ts = max_by("ts", when(col("ts").isNotNull(), col("log_id")))
    return predictions.agg(*_count_and_mean_aggs(), last_ts.alias("last_ts")).select(
        col("n").alias("n_total"),
        "avg_p50",
        bround(as_scalar_subquery(median_df)["p50"]).alias("median_p50"),
        "avg_interval_width_pct",
        top_districts.scalar().alias("top_districts"),
        "last_ts",
    )


def get_latest_entries(predictions: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most recently inserted entries, regardless of their timestamps."""
    latest = top_k_rows(predictions, [desc("log_id")], k, "recency_rank")
    return latest.select(
        "log_id", "recency_rank", *schemas.column_names(schemas.PREDICTION_FIELDS)
    )


def by_day(predictions: DataFrame) -> DataFrame:
    """Compute the daily count, mean estimate and mean interval width. Supports streaming input."""
    by_date = predictions.dropna(subset="ts").groupBy(
        col("ts").cast("date").alias("log_day")
    )
    return by_date.agg(*_count_and_mean_aggs())


def approx_interval_widths(predictions: DataFrame) -> DataFrame:
    """Approximate the p50, p95 and p99 interval width per district to spot uncertain estimates."""
    widths = predictions.select(
        "district", col("interval_width_pct").alias("width_pct")
    )
    return approx_quantiles(widths.dropna(), ["district"], "width_pct", [50, 95, 99])


def _count_and_mean_aggs() -> list[Column]:
    return [
        count("*").alias("n"),
        round_half_even(avg("p50")).alias("avg_p50"),
        avg("interval_width_pct").alias("avg_interval_width_pct"),
    ]
