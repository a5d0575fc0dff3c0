"""Helpers for mappings of names to column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]
