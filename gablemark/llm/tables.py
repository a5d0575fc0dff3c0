"""Corpus table schemas, with helpers to read the tables and deduplicate them by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from gablemark.operators.ranking import first_per_group
from gablemark.sources.tables import read_rows, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return read_rows(spark, table_path(data_dir, table_name), CORPUS_TABLES[table_name])


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and keep the first row per id, ordering by all columns.

    The id column is checked first, so texts and vectors are shuffled only if there are duplicates.
    """
    non_null_df = df.filter(col(id_column).isNotNull())
    if non_null_df.groupBy(id_column).count().filter(col("count") > 1).isEmpty():
        return non_null_df
    return first_per_group(
        non_null_df, [id_column], [asc_nulls_last(name) for name in df.columns]
    )
