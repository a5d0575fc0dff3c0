"""Dashboard summary tables. They use only catalog analyses, so they can be served from a cache."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from gablemark.market.catalog import Analyses
from gablemark.market.trends import summarize_city_trends
from gablemark.operators.joins import as_scalar_subquery
from gablemark.warehouse.listings import filter_by_city

OVERVIEW_ANALYSES = ("districts_rank", "pareto_value")


def overview(analyses: Analyses, k: int = 8) -> DataFrame:
    """Return the main city's top ``k`` districts by price, with its market size and concentration."""
    return (
        analyses["districts_rank"]
        .orderBy("price_rank", "district")
        .limit(k)
        .withColumn("market", as_scalar_subquery(analyses["pareto_value"]))
        .select(
            lit(analyses.backend).alias("backend"),
            "district",
            "n_listings",
            "avg_unit_price",
            "price_rank",
            "market.n_all",
            "market.top20_value_share",
        )
    )


def insight_cards(analyses: Analyses) -> DataFrame:
    """Return one row of headline metrics, with nulls where there is not enough data."""
    top_city = analyses["city_compare"].orderBy("rank_by_price", "city").limit(1)
    top_district = analyses["districts_rank"].orderBy("price_rank", "district").limit(1)
    trend = summarize_city_trends(
        filter_by_city(analyses["city_price_trend_all"])
    ).filter(col("period") == "all")
    market = analyses["pareto_value"]
    sources = {
        "city": top_city,
        "district": top_district,
        "trend": trend,
        "market": market,
    }
    return (
        analyses["price_change_summary"]
        .withColumns(
            {name: as_scalar_subquery(source) for name, source in sources.items()}
        )
        .select(
            col("city.city").alias("top_city"),
            col("city.avg_unit_price").alias("top_city_price"),
            col("district.district").alias("top_district"),
            col("district.avg_unit_price").alias("top_district_price"),
            "trend.first_date",
            "trend.last_date",
            "trend.cum_pct",
            "n_changed",
            "avg_pct_change",
            "pct_reduced",
            "market.top20_value_share",
        )
    )


def price_change_report(analyses: Analyses) -> DataFrame:
    """Return the one-row price change summary with rank-ordered ``top_drops`` and ``cities`` arrays."""
    return analyses["price_change_summary"].withColumns(
        {
            "top_drops": _collect_ranking(analyses["biggest_price_drops"], "drop_rank"),
            "cities": _collect_ranking(analyses["city_compare"], "rank_by_price"),
        }
    )


def _collect_ranking(ranking: DataFrame, rank_column: str) -> Column:
    """Collect a small ranking into a single array of structs, sorted by rank."""
    ranked_row = struct(rank_column, struct(*ranking.columns).alias("row"))
    return ranking.agg(sort_array(collect_list(ranked_row))["row"]).scalar()
