"""Read text files as numbered lines or CSV records.

Deduplication and run ordering depend on line order, but Spark's readers don't expose line numbers,
and its multiline CSV reader processes each file in a single task. This module reads files in
splits and offsets each split's line numbers by the line count of the preceding splits. Only the
splits are sorted, not the lines.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    sort_array,
    struct,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from gablemark.functions.text import strip_byte_order_mark
from gablemark.operators.joins import lookup
from gablemark.operators.lineage import scratch_table
from gablemark.operators.ordering import with_running_totals
from gablemark.sources import files, schemas
from gablemark.sources.tables import create_literal_df

MAX_RECORD_LINES = 1_000

_LINES_PER_BLOCK = 100_000

# Match zero or more complete fields followed by an unterminated quoted field. A quote only opens
# a quoted field at the start of the field; elsewhere it is literal text.
_UNCLOSED_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTED_FIELD_PATTERN = (
    rf'\A(?:(?:{_UNCLOSED_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTE_PATTERN}\z'
)


def read_lines_with_offsets(
    reader: DataFrameReader | DataStreamReader, path: str, pattern: str
) -> DataFrame:
    """Read matching files as ``line_text`` rows with their file name and split start offset."""
    # Spark URL-encodes the file name but leaves "+" literal, so escape it before decoding.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return reader.text(path, lineSep="\n", pathGlobFilter=pattern).select(
        file_name.alias("file_name"),
        "_metadata.file_block_start",
        col("value").alias("line_text"),
    )


def read_log_lines(
    spark: SparkSession, path: str, deployment: str | None = None
) -> DataFrame:
    """Read numbered lines from a ``.jsonl`` file or directory. A missing path yields no rows.

    By default, each file's stem is its deployment name. If ``deployment`` is given, all files are
    treated as parts of that deployment's log, ordered by file name.
    """
    if not files.exists(spark, path):
        return create_literal_df(spark, [], schemas.DEPLOYMENT_LINES)
    stem = regexp_replace("file_name", r"\.jsonl\z", "")
    source_expr = stem if deployment is None else lit(deployment)
    return _assign_line_numbers(
        read_lines_with_offsets(spark.read, path, "*.jsonl"), source_expr, "deployment"
    )


def read_csv_records(spark: SparkSession, directory: str) -> DataFrame:
    """Read the CSV records in a directory, which must contain a non-empty CSV file."""
    text_df = (
        read_lines_with_offsets(spark.read, directory, "*.csv")
        if files.exists(spark, directory)
        else None
    )
    if text_df is None or text_df.isEmpty():
        raise FileNotFoundError(f"no CSV file in {directory}")
    return assemble_csv_records(text_df)


def assemble_csv_records(text_df: DataFrame) -> DataFrame:
    """Assemble the output of ``read_lines_with_offsets`` into one row per CSV record.

    Returns ``source_file``, ``line_no`` and ``line_text``. A record with a multiline quoted field
    is merged into one row and takes the number of its first line. If the quote is not closed within
    ``MAX_RECORD_LINES``, it is treated as malformed and the lines remain separate records.
    """
    lines_df = _assign_line_numbers(text_df, col("file_name"), "source_file")
    join_keys = ["source_file", "line_no"]
    fragments_df = scratch_table(_find_multiline_fragments(lines_df))
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    multiline_df = scratch_table(
        lookup(lines_df, fragments_df, join_keys, spread_by="line_no", how="inner")
        .groupBy("source_file", "opens")
        .agg(array_join(sorted_lines, "\n").alias("line_text"))
        .withColumnRenamed("opens", "line_no")
    )
    records_df = lookup(
        lines_df, fragments_df, join_keys, "line_no", how="left_anti"
    ).unionByName(multiline_df)
    return records_df.withColumn("line_text", rtrim("line_text", lit("\r")))


def with_preceding_count(
    lines_df: DataFrame, source_col: str, condition: Column
) -> DataFrame:
    """Add ``n_before``, the count of preceding lines per ``source_col`` matching ``condition``."""
    block = floor(col("line_no") / _LINES_PER_BLOCK)
    return with_running_totals(
        lines_df, [source_col], ["line_no"], block, {"n": condition.cast("int")}
    )


def _find_multiline_fragments(lines_df: DataFrame) -> DataFrame:
    """Return the line numbers of multiline records, with each record's first line as ``opens``."""
    return (
        with_preceding_count(
            scratch_table(_find_multiline_boundaries(lines_df)),
            "source_file",
            lit(True),
        )
        .groupBy("source_file", floor(col("n_before") / 2))
        .agg(F.min("line_no").alias("opens"), F.max("line_no").alias("closes"))
        .filter(col("closes") - col("opens") < MAX_RECORD_LINES)
        .select(
            "source_file",
            explode(sequence("opens", "closes")).alias("line_no"),
            "opens",
        )
    )


def _find_multiline_boundaries(lines_df: DataFrame) -> DataFrame:
    """Return the lines that start outside a quoted field and end inside one, or vice versa.

    Each line is evaluated for both initial states, outside and inside quotes. It either preserves
    the state, flips it, or resets it to a fixed value. A line's actual initial state is therefore
    the value of the last reset, toggled by each flip since. Two running totals compute this
    without a sequential scan of the file.
    """
    line_text = strip_byte_order_mark(col("line_text"))
    transition_exprs = {
        "opens": line_text.rlike(_ENDS_IN_QUOTED_FIELD_PATTERN),
        "closes": ~concat(lit('"'), line_text).rlike(_ENDS_IN_QUOTED_FIELD_PATTERN),
    }
    opens, closes = col("opens"), col("closes")
    transitions_df = (
        lines_df.filter(col("line_text").contains('"'))
        .withColumns(transition_exprs)
        .drop("line_text")
    )
    totals_df = with_running_totals(
        scratch_table(transitions_df),
        ["source_file"],
        ["line_no"],
        block=floor(col("line_no") / _LINES_PER_BLOCK),
        weights={
            "resets": (opens != closes).cast("int"),
            "flips": (opens & closes).cast("int"),
        },
    )
    totals_df = scratch_table(totals_df)
    segment_keys = ["source_file", "resets_before"]
    resets_df = totals_df.filter(opens != closes).select(
        "source_file",
        (col("resets_before") + 1).alias("resets_before"),
        (col("flips_before") + opens.cast("int")).alias("turned"),
    )
    starts_in_quotes = (col("flips_before") + zeroifnull("turned")) % 2 == 1
    joined_df = lookup(totals_df, resets_df, segment_keys, spread_by="line_no")
    return joined_df.filter(when(starts_in_quotes, closes).otherwise(opens)).select(
        "source_file", "line_no"
    )


def _assign_line_numbers(
    text_df: DataFrame, source_expr: Column, source_col: str
) -> DataFrame:
    """Number the lines of each source, returning ``source_col``, ``line_no`` and ``line_text``.

    Lines within a split are always read in file order, but split boundaries depend on the current
    executor count. The lines are scanned twice, so they are materialized first.
    """
    split_keys = [source_col, "file_name", "file_block_start"]
    lines_df = scratch_table(
        text_df.withColumns(
            {source_col: source_expr, "id": monotonically_increasing_id()}
        )
    )
    last_line_no = F.sum("n").over(Window.partitionBy(source_col).orderBy(*split_keys))
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("n"), F.max("id").alias("last_id"))
        .select(*split_keys, (last_line_no - col("last_id")).alias("shift"))
    )
    line_no = (col("id") + col("shift")).alias("line_no")
    return lookup(lines_df, offsets_df, split_keys, spread_by="id").select(
        source_col, line_no, "line_text"
    )
