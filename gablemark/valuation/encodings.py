"""Category indexes and target encodings, fitted before tree training.

Both derive from one aggregation of listing counts and price sums per category. The number of
communities is unbounded, so both stay DataFrames that are joined, never collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from gablemark.domain import RARE_CATEGORY
from gablemark.operators.joins import lookup
from gablemark.operators.lineage import observed, scratch_scope, scratch_table
from gablemark.operators.sizes import ensure_size_estimate
from gablemark.sources.tables import create_literal_df

CATEGORICAL = ("district", "bizcircle", "renovation")
TARGET_ENCODED = ("community", "bizcircle")
ENCODED_COLUMNS = sorted({*CATEGORICAL, *TARGET_ENCODED})

# Categories with fewer listings than this are grouped into RARE_CATEGORY.
MIN_CATEGORY_ROWS = 30

# Weight of the global mean price in each category's smoothed mean, as a number of listings.
SMOOTHING = 20

CATEGORIES_SCHEMA = "feature string, category string, category_index int, n bigint"
TARGET_ENCODINGS_SCHEMA = (
    "feature string, category string, n bigint, encoded double, prior double"
)


def aggregate_price_stats(listings: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``price_sum`` per ``feature`` and ``category``, including null."""
    unpivoted_df = listings.unpivot("unit_price", list(features), "feature", "category")
    return unpivoted_df.groupBy("feature", "category").agg(*_count_and_sum_aggs())


def category_lists(stats_df: DataFrame) -> DataFrame:
    """Index each feature's frequent categories from 0 in name order, with RARE_CATEGORY last."""
    category = (
        when(_is_frequent_category(), col("category"))
        .otherwise(RARE_CATEGORY)
        .alias("category")
    )
    rare_placeholder_df = create_literal_df(
        stats_df.sparkSession,
        [(feature, RARE_CATEGORY, 0) for feature in CATEGORICAL],
        "feature string, category string, n bigint",
    )
    window = Window.partitionBy("feature").orderBy(
        col("category") == RARE_CATEGORY, "category"
    )
    index = (row_number().over(window) - 1).alias("category_index")
    return (
        stats_df.filter(col("feature").isin(*CATEGORICAL))
        .select("feature", category, "n")
        .unionByName(rare_placeholder_df)
        .groupBy("feature", "category")
        .agg(F.sum("n").alias("n"))
        .select("feature", "category", index, "n")
    )


def fit_target_encodings(stats_df: DataFrame, prior: Column) -> DataFrame:
    """Compute the mean price of each non-null category, smoothed towards ``prior``."""
    encoded = _smoothed_mean(col("price_sum"), col("n")).alias("encoded")
    non_null_df = stats_df.dropna(subset="category").withColumn(
        "prior", prior.cast("double")
    )
    return non_null_df.select("feature", "category", "n", encoded, "prior")


def global_mean_price() -> Column:
    """Return the global mean price as an aggregate over ``aggregate_price_stats`` output.

    Each feature counts every listing exactly once, so summing across features preserves the mean.
    """
    return try_divide(F.sum("price_sum"), F.sum("n"))


def compute_out_of_fold_encodings(train_df: DataFrame) -> DataFrame:
    """Target-encode each listing using only the other folds, to prevent target leakage.

    Out-of-fold statistics are the totals minus the fold's own, which avoids a separate fit per
    fold. The input is scanned several times, so pass a materialized DataFrame.
    """

    def aggregate_out_of_fold(group_cols: Sequence[str]) -> DataFrame:
        stats_df = train_df.groupBy(*group_cols, "fold").agg(*_count_and_sum_aggs())
        window = Window.partitionBy(*group_cols)
        return stats_df.withColumns(
            {name: F.sum(name).over(window) - col(name) for name in ("n", "price_sum")}
        )

    priors_df = aggregate_out_of_fold([]).select(
        "fold", try_divide("price_sum", "n").alias("prior")
    )
    encoded_df = lookup(train_df, priors_df, ["fold"], spread_by="hhid")
    for feature in TARGET_ENCODED:
        encoded_df = (
            lookup(
                encoded_df,
                aggregate_out_of_fold([feature]),
                [feature, "fold"],
                spread_by="hhid",
            )
            .withColumn(
                f"te_{feature}",
                _smoothed_mean(zeroifnull("price_sum"), zeroifnull("n")),
            )
            .drop("n", "price_sum")
        )
    return encoded_df.select(
        "hhid", "fold", "prior", *[f"te_{name}" for name in TARGET_ENCODED]
    )


@dataclass(frozen=True)
class Encodings:
    """Category indexes and target encodings fitted on one set of ``n_listings`` listings."""

    categories: DataFrame
    targets: DataFrame
    prior: float | None
    n_listings: int
    n_categories: Mapping[str, int]
    _tables: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def fit(cls, listings: DataFrame) -> Self:
        """Fit the category indexes and target encodings in a single pass over the listings."""
        frequent_counts = {
            name: count_if(_is_frequent_category() & (col("feature") == name))
            for name in CATEGORICAL
        }
        stats_df, observation = observed(
            aggregate_price_stats(listings, ENCODED_COLUMNS),
            prior=global_mean_price(),
            n=F.sum("n"),
            **frequent_counts,
        )
        stats_df = scratch_table(stats_df)
        metrics = observation.get
        return cls(
            categories=scratch_table(category_lists(stats_df)),
            targets=fit_target_encodings(stats_df, lit(metrics["prior"])),
            prior=metrics["prior"],
            n_listings=(metrics["n"] or 0) // len(ENCODED_COLUMNS),
            n_categories={name: metrics[name] + 1 for name in CATEGORICAL},
        )

    def apply(self, homes: DataFrame, features: Sequence[str], key: str) -> DataFrame:
        """Add the ``te_<name>`` and ``<name>_index`` columns required by ``features``.

        Null and unseen categories fall back to the prior and the RARE_CATEGORY index.
        ``key`` is the column that uniquely identifies a home.
        """
        join_lookup = partial(lookup, spread_by=key, count_on=homes)
        defaults = {}
        for name in ENCODED_COLUMNS:
            if f"te_{name}" in features:
                homes = join_lookup(homes, self._entries(name, f"te_{name}"), [name])
                defaults[f"te_{name}"] = self.prior
            if name in features:
                homes = join_lookup(homes, self._entries(name, f"{name}_index"), [name])
                defaults[f"{name}_index"] = self.rare_index(name)
        return homes.withColumns(
            {
                column: coalesce(column, lit(default))
                for column, default in defaults.items()
            }
        )

    def rare_index(self, feature: str) -> int:
        """Return the index of RARE_CATEGORY, which is always last."""
        return self.n_categories[feature] - 1

    def _entries(self, feature: str, column: str) -> DataFrame:
        """Return an encoded column's lookup table, memoized so its size is estimated only once."""
        if column not in self._tables:
            is_target_encoded = column == f"te_{feature}"
            source_df = self.targets if is_target_encoded else self.categories
            lookup_df = source_df.filter(col("feature") == feature).select(
                "category", "encoded" if is_target_encoded else "category_index"
            )
            with scratch_scope(lasting=True):
                self._tables[column] = ensure_size_estimate(
                    lookup_df.toDF(feature, column)
                )
        return self._tables[column]


def _count_and_sum_aggs() -> list[Column]:
    return [count("*").alias("n"), F.sum("unit_price").alias("price_sum")]


def _is_frequent_category() -> Column:
    return (col("n") >= MIN_CATEGORY_ROWS) & (col("category") != RARE_CATEGORY)


def _smoothed_mean(price_sum: Column, n: Column) -> Column:
    return (price_sum + SMOOTHING * col("prior")) / (n + SMOOTHING)
