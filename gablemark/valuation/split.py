"""Train/test splits and cross-validation folds for listings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, when

from gablemark.domain import UNKNOWN
from gablemark.functions.digests import seeded_hash32
from gablemark.warehouse.listings import filter_by_city

SPLIT_SEED = 42
NUM_FOLDS = 5
_HOLDOUT_MODULUS = 5


def assign_splits(listings: DataFrame) -> DataFrame:
    """Return the main city's listings with ``is_holdout`` and, for training rows, ``fold``.

    The assignment depends only on a hash of the listing ID, so it is stable as the warehouse grows.
    """
    id_hash = seeded_hash32(SPLIT_SEED, col("hhid"))
    is_holdout = id_hash % _HOLDOUT_MODULUS == 0
    fold = when(~is_holdout, floor(id_hash / _HOLDOUT_MODULUS) % NUM_FOLDS).cast("int")
    city_listings = filter_by_city(listings).fillna({"bizcircle": UNKNOWN})
    return city_listings.withColumns({"is_holdout": is_holdout, "fold": fold})


@dataclass(frozen=True)
class TimeSplit:
    """A temporal train/test split on ``last_seen``. The test set excludes incomplete crawls."""

    train_until: str = "2024-03-21"
    test_from: str = "2024-04-04"
    incomplete_crawls: tuple[str, ...] = ("2024-09-26",)
    min_test_rows: int = 1_000

    def side(self, last_seen: Column) -> Column:
        """Return the split label: 'train', 'test' or 'unused'."""
        is_test = (last_seen >= self.test_from) & ~last_seen.isin(
            list(self.incomplete_crawls)
        )
        is_train = last_seen <= self.train_until
        return when(is_train, "train").when(is_test, "test").otherwise("unused")
