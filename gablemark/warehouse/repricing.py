"""Detect asking price changes between a listing's snapshots.

The history is first deduplicated to one row per listing and date. Each listing's window partition
is then bounded by the number of dates, no matter how many duplicates a crawl produced.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, row_number, struct

from gablemark.functions.numbers import percent_change
from gablemark.operators.ranking import first_per_group, top_k_per_group
from gablemark.sources.schemas import column_names

_LOCATION_SCHEMA = "city string, district string, bizcircle string, community string"
DATED_PRICE_SCHEMA = "snapshot_date date, row_id bigint, unit_price double"
OBSERVATION_SCHEMA = f"{DATED_PRICE_SCHEMA}, {_LOCATION_SCHEMA}"


def price_changes(history: DataFrame) -> DataFrame:
    """Return the listings whose price differs between their last two snapshot dates."""
    return compute_price_changes(last_two_observations(history))


def last_two_observations(history: DataFrame) -> DataFrame:
    """Return each listing's ``last`` observation and its price on the ``previous`` date, if any."""
    latest_first = [desc("snapshot_date")]
    observation = struct(*column_names(OBSERVATION_SCHEMA))
    price = struct(*column_names(DATED_PRICE_SCHEMA))
    previous = lead(price).over(Window.partitionBy("hhid").orderBy(*latest_first))
    return (
        top_k_per_group(_daily_prices(history), ["hhid"], latest_first, 2, "rank")
        .withColumns({"last": observation, "previous": previous})
        .filter(col("rank") == 1)
        .select("hhid", "last", "previous")
    )


def compute_price_changes(pairs: DataFrame) -> DataFrame:
    """Compute ``price_changes`` from the output of ``last_two_observations``."""
    last, previous = col("last"), col("previous")
    return pairs.filter(last["unit_price"] != previous["unit_price"]).select(
        "hhid",
        *[last[name].alias(name) for name in column_names(_LOCATION_SCHEMA)],
        previous["snapshot_date"].alias("prev_date"),
        previous["unit_price"].alias("prev_price"),
        last["snapshot_date"].alias("last_date"),
        last["unit_price"].alias("last_price"),
        _pct_change(previous["unit_price"], last["unit_price"]),
    )


def price_change_history(history: DataFrame) -> DataFrame:
    """Return every price change between a listing's consecutive snapshots, numbered by date."""
    by_date = Window.partitionBy("hhid").orderBy("snapshot_date")
    lagged = _daily_prices(history).select(
        "hhid",
        "snapshot_date",
        "city",
        "unit_price",
        lag("snapshot_date").over(by_date).alias("prev_date"),
        lag("unit_price").over(by_date).alias("prev_price"),
    )
    old = col("prev_price")
    new = col("unit_price")
    change_no = row_number().over(by_date).alias("change_no")
    return lagged.filter(new != old).select("*", _pct_change(old, new), change_no)


def _daily_prices(history: DataFrame) -> DataFrame:
    observations = history.select("hhid", *column_names(OBSERVATION_SCHEMA))
    return first_per_group(observations, ["hhid", "snapshot_date"], [desc("row_id")])


def _pct_change(old: Column, new: Column) -> Column:
    return F.round(percent_change(old, new), 2).alias("pct_change")
