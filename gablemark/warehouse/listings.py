"""Derive each listing's current state from its observation history.

``hhid`` alone is the listing key, even if a listing appears in two cities. Of two observations on
the same date, the one loaded later takes precedence: the one with the greater ``row_id``, which
may be of any orderable type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    max_by,
    struct,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from gablemark.domain import MAIN_CITY
from gablemark.operators.ranking import first_per_group
from gablemark.sources import schemas

STATE_COLUMNS = ["city", *schemas.column_names(schemas.HOME_FIELDS)]


def filter_by_city(df: DataFrame, city: str = MAIN_CITY) -> DataFrame:
    """Filter to one city, by default the modelled one."""
    return df.filter(col("city") == city)


def latest_observations(history: DataFrame) -> DataFrame:
    """Return each listing's latest row, with its date as ``last_seen``.

    Analyses use this rather than ``current_listings`` because it allows column pruning: only the
    columns they need are read and shuffled.
    """
    latest = first_per_group(history, ["hhid"], [desc("snapshot_date"), desc("row_id")])
    return latest.withColumnRenamed("snapshot_date", "last_seen").drop("row_id")


def current_listings(history: DataFrame) -> DataFrame:
    """Return each listing's latest row, first and last date, and observation count.

    This is a single aggregation, so it also works on a streaming DataFrame.
    """
    latest = max_by(struct(*STATE_COLUMNS), struct("snapshot_date", "row_id"))
    return (
        history.groupBy("hhid")
        .agg(
            latest.alias("state"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            count("*").alias("n_snapshots"),
        )
        .select("hhid", "state.*", "first_seen", "last_seen", "n_snapshots")
    )


def merge_observations(listings: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert newly loaded history rows into the output of ``current_listings``.

    ``merge_action`` records the outcome for each listing. It is 'backfilled' if all its new
    observations predate its stored state: they are counted, but don't overwrite that state.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        state = struct(*STATE_COLUMNS).alias("state")
        record = struct(state, "first_seen", "last_seen", "n_snapshots")
        return df.select("hhid", record.alias(name))

    joined = pack_as_struct(listings, "old").join(
        pack_as_struct(current_listings(observations), "new"), "hhid", "full"
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "unchanged")
        .when(col("new.last_seen") >= col("old.last_seen"), "updated")
        .otherwise("backfilled")
    )
    state = when(action.isin("inserted", "updated"), col("new.state"))
    return joined.withColumn("state", state.otherwise(col("old.state"))).select(
        "hhid",
        "state.*",
        least("old.first_seen", "new.first_seen").alias("first_seen"),
        greatest("old.last_seen", "new.last_seen").alias("last_seen"),
        (zeroifnull("old.n_snapshots") + zeroifnull("new.n_snapshots")).alias(
            "n_snapshots"
        ),
        action.alias("merge_action"),
    )


def summarize_freshness(history: DataFrame) -> DataFrame:
    """Return each city's first and last snapshot date, snapshot count and row count."""
    snapshots = history.groupBy("city", "snapshot_date").count()
    return snapshots.groupBy("city").agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        count("*").alias("n_snapshots"),
        F.sum("count").alias("n_rows"),
    )


def estimate_distinct_counts(history: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the distinct listings and communities per city, by month and overall ('all').

    A single scan builds monthly HyperLogLog sketches, which are merged for 'all'. The default
    precision has a standard error below 1%.
    """
    # HLL sketches ignore empty strings, so hash the names first.
    community = when(col("community").isNotNull(), xxhash64("community"))
    monthly_sketches = history.groupBy(
        "city", trunc("snapshot_date", "month").alias("month")
    ).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("hhid", precision_bits).alias("listings"),
        hll_sketch_agg(community, precision_bits).alias("communities"),
    )
    periods = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("city", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("listings")).alias("n_listings"),
            hll_sketch_estimate(hll_union_agg("communities")).alias("n_communities"),
        )
    )
