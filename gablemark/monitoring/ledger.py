"""The training run ledger: a JSON Lines log whose keys vary between runs.

The analyses expect the columns ``deployment``, ``line_no`` and ``line_text``. Runs are ordered by
line number because timestamps are not reliable for ordering.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, min_by

from gablemark.functions.documents import json_object, utc_timestamp
from gablemark.functions.numbers import percent_change
from gablemark.functions.text import strip_byte_order_mark, trim
from gablemark.operators.joins import lookup
from gablemark.operators.lineage import (
    checkpoint,
    scratch_table,
    with_column_no_pushdown,
)
from gablemark.operators.sizes import repartition_across_cores
from gablemark.sources import files
from gablemark.sources.lines import with_preceding_count, read_log_lines

_RUN_SCHEMA = (
    "exp_id string, ts string, features string, split string, holdout_mae double"
)


@dataclass(frozen=True)
class Ledger:
    """One deployment's ledger. Object stores can't append, so each run is a single-line file."""

    spark: SparkSession
    location: str
    deployment: str = "local"

    def append(self, record: Mapping[str, Any]) -> None:
        """Append a run record with the current UTC timestamp."""
        now = datetime.now(UTC)
        line = json.dumps(
            {"ts": now.isoformat(timespec="seconds"), **record}, ensure_ascii=False
        )
        filename = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.jsonl"
        files.create_text(self.spark, f"{self.location}/{filename}", line + "\n")

    def lines(self) -> DataFrame:
        """Read the ledger lines in run order; empty if no runs have been recorded."""
        return read_log_lines(self.spark, self.location, self.deployment)


def mae_history(lines: DataFrame) -> DataFrame:
    """Return each deployment's runs that have a holdout MAE, with the change from the first one."""
    runs = checkpoint(_parse_runs(lines).dropna(subset="mae").drop("features", "split"))
    baselines = runs.groupBy("deployment").agg(
        min_by("mae", "line_no").alias("first_mae")
    )
    numbered_runs = with_preceding_count(runs, "deployment", lit(True))
    return lookup(numbered_runs, baselines, ["deployment"], spread_by="line_no").select(
        "deployment",
        "line_no",
        (col("n_before") + 1).cast("int").alias("run_no"),
        utc_timestamp(col("ts")).alias("ts"),
        "exp_id",
        "mae",
        percent_change(col("first_mae"), col("mae")).alias("vs_first_pct"),
    )


def compute_time_split_gaps(
    lines: DataFrame, feature_set: str = "full+te"
) -> DataFrame:
    """Compare each time-split run with the latest preceding random-split run of ``feature_set``.

    The running count of preceding random-split runs serves as the join key, which turns the as-of
    join into an equi-join.
    """
    is_time_split = col("split").eqNullSafe("time")
    is_random_split = _is_random_split_run(feature_set)
    runs = checkpoint(
        _parse_runs(lines).filter(is_time_split | is_random_split).drop("ts")
    )
    runs = scratch_table(with_preceding_count(runs, "deployment", is_random_split))
    reference_runs = runs.filter(is_random_split).select(
        "deployment",
        (col("n_before") + 1).alias("n_before"),
        *[col(name).alias(f"ref_{name}") for name in ("line_no", "exp_id", "mae")],
    )
    return lookup(
        runs.filter(is_time_split),
        reference_runs,
        ["deployment", "n_before"],
        "line_no",
    ).select(
        "deployment",
        "line_no",
        "exp_id",
        col("mae").alias("time_mae"),
        "ref_line_no",
        "ref_exp_id",
        "ref_mae",
        percent_change(col("ref_mae"), col("mae")).alias("gap_pct"),
    )


def get_latest_random_split_run(lines: DataFrame, feature_set: str) -> DataFrame:
    """Return ``ref_exp_id`` and ``ref_mae`` of a single ledger's latest random-split run.

    The result is always one row, with nulls if there is no such run.
    """
    runs = _parse_runs(lines).filter(_is_random_split_run(feature_set))
    return runs.agg(
        *[max_by(name, "line_no").alias(f"ref_{name}") for name in ("exp_id", "mae")]
    )


def _parse_runs(lines: DataFrame) -> DataFrame:
    """Parse ledger lines into runs, dropping any that are not a single complete JSON object."""
    parsed_run = json_object(trim(strip_byte_order_mark(col("line_text"))), _RUN_SCHEMA)
    valid_df = with_column_no_pushdown(
        repartition_across_cores(lines, "line_no"), "run", parsed_run
    ).dropna(subset="run")
    return valid_df.select("deployment", "line_no", "run.*").withColumnRenamed(
        "holdout_mae", "mae"
    )


def _is_random_split_run(feature_set: str) -> Column:
    return col("features").eqNullSafe(feature_set) & ~col("split").eqNullSafe("time")
