"""Rounding, percentage and binning helpers for reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, coalesce, lit, try_divide, when

_SIGNIFICANT_DECIMALS = 9


def round_float_noise(value: Column) -> Column:
    """Round off floating-point error in a sum of doubles, which depends on the order of addition.

    Without this, a mean that lies exactly on a rounding tie could round either way between runs.
    """
    return F.round(value, _SIGNIFICANT_DECIMALS)


def rounded_mean(value: Column | str, decimals: int = 0) -> Column:
    """Aggregate function: return the mean, with ties rounded away from zero."""
    return F.round(round_float_noise(avg(value)), decimals)


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round an aggregated value half to even (banker's rounding)."""
    return bround(round_float_noise(value), decimals)


def share(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows where a condition is true, ignoring nulls."""
    return avg(condition.cast("int"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100, total)


def percent_change(old: Column, new: Column) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is 0."""
    return percent(new - old, old)


def band(
    value: Column, bands: Mapping[str, tuple[float, float]], default: str
) -> Column:
    """Return the label of the half-open bin ``[low, high)`` containing the value, or ``default``."""
    labels = [
        when((value >= low) & (value < high), name)
        for name, (low, high) in bands.items()
    ]
    return coalesce(*labels, lit(default))
