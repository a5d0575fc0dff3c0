"""Deterministic, hash-based pseudo-random values.

Each value is a hash of a seed and a row's key. Unlike ``rand()``, it doesn't change when data is
repartitioned, rows are added or a failed task is retried.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring


def seeded_digest(seed: Column | int | str, key: Column) -> Column:
    """Return the lowercase hex MD5 of ``seed:key``. Sorting by it gives a pseudo-random order."""
    return md5(concat(lit(seed).cast("string"), lit(":"), key.cast("string")))


def seeded_hash32(seed: Column | int | str, key: Column) -> Column:
    """Return a uniform 32-bit integer from the first eight hex digits of ``seeded_digest``."""
    return conv(substring(seeded_digest(seed, key), 1, 8), 16, 10).cast("long")
