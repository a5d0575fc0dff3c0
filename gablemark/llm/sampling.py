"""Deterministic sampling, and size-limited training samples for classifiers."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from gablemark.operators.joins import lookup


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes of a classifier's training sample."""

    max_rows: int
    max_bytes: int = 32 * 1024 * 1024


def uniform(key: Column, seed: str) -> Column:
    """Hash the key and seed to a uniform value in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2.0**53


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, seed: int
) -> pa.Table:
    """Return a stratified sample of ``text`` and ``label`` in random order, within ``limits``.

    ``labels`` has ``doc_id`` and ``label`` columns. Classes are roughly balanced, and a class with
    too few rows contributes all of them. Texts are never truncated. Rows with a missing id, label
    or text are skipped, and duplicate rows count once. Ids are sampled first, so only the sampled
    texts are shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    labels_with_counts = lookup(
        labels, labels.groupBy("label").count(), ["label"], spread_by="doc_id"
    )
    sort_key = uniform(col("doc_id"), f"sample:{seed}") * col("count")
    sampled_ids = labels_with_counts.select(
        sort_key.alias("turn"), "doc_id", "label"
    ).distinct()
    sampled_ids = sampled_ids.orderBy(*sampled_ids.columns).limit(limits.max_rows)

    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    texts = docs.select("doc_id", "text", n_bytes, xxhash64("text").alias("digest"))
    candidates = texts.join(broadcast(sampled_ids), "doc_id").select(
        *sampled_ids.columns, "n_bytes", "digest"
    )
    candidates = candidates.filter(
        col("n_bytes").between(1, limits.max_bytes)
    ).distinct()
    sizes = candidates.orderBy(*candidates.columns).limit(limits.max_rows).toArrow()
    within_limit = sizes[
        : sizes["n_bytes"].to_numpy().cumsum().searchsorted(limits.max_bytes, "right")
    ]

    selected = broadcast(
        docs.sparkSession.createDataFrame(within_limit, candidates.schema)
    )
    sample = texts.join(selected, ["doc_id", "n_bytes", "digest"]).distinct().toArrow()
    return sample.sort_by([(name, "ascending") for name in candidates.columns]).select(
        ["text", "label"]
    )
