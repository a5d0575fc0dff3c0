"""Top-k selection, globally or per group.

Each task keeps only its local top-k rows before the shuffle, so a skewed group costs no more than a
small one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based rank in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_group(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, by, order, 1, "_rank").drop("_rank")


def top_k_rows(df: DataFrame, order: SortOrder, k: int, rank_col: str) -> DataFrame:
    """Return the first ``k`` rows overall, with a one-based rank in ``rank_col``."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).withColumn(rank_col, row_number)
