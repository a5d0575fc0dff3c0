"""Read and write tables, and create small DataFrames from literal values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, to_json
from pyspark.sql.types import StructType

from gablemark.sources.schemas import TABLE_SCHEMAS

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory. Schema columns missing from its files are null."""
    return read_rows(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV, JSON Lines or Parquet (the default) by file extension, matching columns by name."""
    if path.endswith((".json", ".jsonl")):
        return spark.read.schema(schema).json(path, mode="FAILFAST")
    if path.endswith(".csv"):
        raw_df = spark.read.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
        target_schema = StructType.fromDDL(schema)
        missing_cols = {
            name: lit(None)
            for name in target_schema.names
            if name not in raw_df.columns
        }
        typed_cols = [col(field.name).cast(field.dataType) for field in target_schema]
        return raw_df.withColumns(missing_cols).select(*typed_cols)
    return spark.read.schema(schema).parquet(path)


def write_rows(df: DataFrame, path: str) -> None:
    """Write to a new directory, choosing the format by file extension as ``read_rows`` does."""
    if path.endswith((".json", ".jsonl")):
        df.write.option("timestampNTZFormat", _TIME_FORMAT).json(
            path, ignoreNullFields=False
        )
    elif path.endswith(".csv"):
        json_cols = {name: to_json(name) for name, dtype in df.dtypes if "<" in dtype}
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        writer = df.withColumns(json_cols).write.option(
            "timestampNTZFormat", _TIME_FORMAT
        )
        writer.csv(path, header=True, escape='"', **whitespace_options)
    else:
        df.write.parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small literal DataFrame. Unlike ``createDataFrame``, it needs no Python workers."""
    structs = array(*[struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows])
    typed_structs = structs.cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(typed_structs))
