"""Helpers for building small test tables and comparing results."""

import math
import re
from collections.abc import Callable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from gablemark.sources import schemas


def arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dicts. Missing columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def table(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a data directory of Parquet tables. Tables that aren't given are empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(df: DataFrame, key: str) -> dict:
    """Collect the rows into a dict by ``key``, asserting that the key is unique."""
    rows = records(df)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values,
    data_type: str = "string",
) -> dict:
    """Apply a column function to the values and return a dict from input to result."""
    inputs = table(spark, f"value {data_type}", [{"value": value} for value in values])
    results = inputs.withColumn("result", function(col("value")))
    return {row["value"]: row["result"] for row in records(results)}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a plan that only scans and filters, and return the file scan's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def parametrize_query_sql_pairs(pairs: Mapping[Callable, str]):
    """Parametrize a test over each ``query`` and its equivalent SQL ``statement``."""
    names = [query.__name__ for query in pairs]
    return pytest.mark.parametrize(
        ("query", "statement"), list(pairs.items()), ids=names
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert equal columns and rows, ignoring row order and tiny floating-point differences."""
    actual, expected = [
        sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_near_quantile(estimate: float, values: list[float], quantile: float) -> None:
    """Assert that the estimate's rank is within 0.1% of the quantile, plus or minus one row."""
    tolerance = 0.001 * len(values) + 1
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values) <= quantile * len(values) + tolerance
    )
    assert (
        sum(value <= estimate for value in values) >= quantile * len(values) - tolerance
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [value for value in row.values() if isinstance(value, float)]
