"""Computing an intermediate result once, in a way that outlives any executor."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, explode

from gablemark.functions.columns import alias_columns
from gablemark.session import new_scratch_dir, get_shared_dir
from gablemark.sources import files

# The folders that ``scratch_table`` has made in this process. No others are ever removed.
_SCRATCH_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch_scope", default=None
)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute the rows now and keep them in the shared folder."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but as Parquet: later plans prune its columns and know its size."""
    path = new_scratch_dir(rows.sparkSession, "table")
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _SCRATCH_PATHS[table] = path
    if (scope := _SCRATCH_SCOPE.get()) is not None:
        scope.append(table)
    return table


def reopen_in_session(table: DataFrame, session: SparkSession) -> DataFrame:
    """A ``scratch_table`` in another session of the same application. Both share their files."""
    again = session.read.schema(table.schema).parquet(_SCRATCH_PATHS[table])
    _SCRATCH_PATHS[again] = _SCRATCH_PATHS[table]
    return again


def drop_scratch_table(table: DataFrame) -> None:
    """Free the files of a ``scratch_table``. Any other table is left alone."""
    if folder := _SCRATCH_PATHS.pop(table, None):
        files.remove(table.sparkSession, folder)


@contextmanager
def scratch_scope(*, lasting: bool = False) -> Iterator[None]:
    """Free the scratch tables made in a block when it ends, so store its results elsewhere.

    Those made in a ``lasting`` block are kept instead, even if it lies within another.
    """
    tables: list[DataFrame] = []
    outer = _SCRATCH_SCOPE.set(None if lasting else tables)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(outer)
        for table in tables:
            drop_scratch_table(table)


def observed(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Have the next action on the rows work out some aggregates too, saving a second pass.

    Store the rows right away. Only in a job's last stage does a retried task not count twice.
    """
    figures = Observation()
    return rows.observe(figures, *alias_columns(aggregates)), figures


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    A filter on a plain derived column is pushed below it, and then repeats the whole expression
    for each mention. Filters on a generated column stay where they are.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))
