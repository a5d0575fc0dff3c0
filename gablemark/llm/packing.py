"""Pack documents into training sequences so that related documents share a context window.

Each document is linked to its best BM25 match, regardless of shard. The corpus is then partitioned
along those links into shards of bounded size, each with its own BM25 index. A window starts with a
seed document, whose terms form the query, and is filled with the shard's best unused matches. The
last match is split at the window boundary, and its remainder seeds the next window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from gablemark.llm.batches import (
    ROW_OVERHEAD_BYTES,
    Batches,
    Columns,
    map_batches,
    runs,
    repartition_if_small,
    rebatch_by_bytes,
    select_texts,
)
from gablemark.llm.bm25 import ShardIndex, compute_corpus_stats
from gablemark.llm.matches import best_matches
from gablemark.llm.ragged import RaggedArray
from gablemark.llm.routes import linearize_match_graph
from gablemark.llm.sampling import uniform
from gablemark.llm.tokenizing import load_encoder
from gablemark.llm.words import Segments, TokenizedTexts
from gablemark.operators.lineage import drop_scratch_table, scratch_table
from gablemark.operators.ordering import with_running_totals

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, token_ids binary"
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_AFFINITY_GROUPS = 4096
_SEQUENCES_PER_SHARD = 2**32
_MAX_SHARDS_PER_TASK = 16

# A band is a length bucket: the rows in one group that have similar text length.
_BANDS_PER_GROUP = 64
_BANDS_PER_DOUBLING = 4


@dataclass(frozen=True)
class PackingSettings:
    """Settings for the sequence length, end-of-document token id and text size per shard."""

    window: int = 1024
    end_id: int = 0
    # A task needs about 30 times this much memory. Larger shards yield closer neighbours.
    shard_bytes: int = 8 * 1024 * 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if self.window < 1 or self.shard_bytes < 1:
            raise ValueError("window and shard_bytes must be above 0")


def pack_related_documents(
    docs: DataFrame,
    tokenizer_path: str,
    affinity: Column | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack documents into sequences and return one row per piece, following ``PIECES_SCHEMA``.

    Each document is tokenized with the vocabulary at ``tokenizer_path`` and terminated with
    ``end_id``. A piece holds ``length`` tokens from position ``start``, stored in ``token_ids`` as
    little-endian 32-bit integers. Every sequence is full except the last of each shard. Documents
    with the same ``affinity``, such as a language or topic, are co-located, and each value gets
    shards in proportion to its share of the text. The best-match search covers all of those shards,
    so its cost is quadratic in their number.

    Null text is treated as empty and packs as just the end id. Long texts span as many sequences
    as needed. Ties go to the smaller id. Every row is packed, even if its id is null or duplicated.
    Null is treated as a regular affinity value. Empty input gives empty output.
    """
    group = pmod(xxhash64(lit(0) if affinity is None else affinity), _AFFINITY_GROUPS)
    texts = select_texts(
        docs.select("doc_id", "text", group.alias("group")), "doc_id", "group"
    )
    banded = repartition_if_small(texts.select("text", _band_id().alias("group")), docs)
    stats, band_bytes = compute_corpus_stats(
        banded, _AFFINITY_GROUPS * _BANDS_PER_GROUP
    )
    corpus_stats = docs.sparkSession.sparkContext.broadcast(stats)

    def pack_shard(rows: pa.RecordBatch, first_sequence_id: int) -> Columns:
        segments = Segments.of(rows["text"])
        token_ids = load_encoder(tokenizer_path).ids_within(segments)
        index = ShardIndex(TokenizedTexts.within(segments), corpus_stats.value)
        order = compute_packing_order(index, token_ids.lengths + 1, settings.window)
        return _split_into_pieces(
            rows["doc_id"], token_ids, order, first_sequence_id, settings
        )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        next_sequence_id = 0
        for shard in runs(batches, ["shard"]):
            # Duplicate rows or a long text can make a shard oversized. If so, pack it in chunks.
            for rows in rebatch_by_bytes(shard, 2 * settings.shard_bytes):
                first_sequence_id = max(
                    rows["shard"][0].as_py() * _SEQUENCES_PER_SHARD, next_sequence_id
                )
                *_, sequence_ids, _, _ = pieces = pack_shard(rows, first_sequence_id)
                next_sequence_id = sequence_ids[-1] + 1
                yield pieces

    sharded = _assign_packing_shards(texts, corpus_stats, band_bytes, settings)
    return map_batches(
        sharded.sortWithinPartitions("shard", "doc_id", "text"),
        pack_partition,
        PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``doc_ids``, ``n_tokens``, ``n_padding`` and ``token_ids``.

    Each sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    n_tokens = col("n_tokens")
    n_padding = col("n_padding")
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    n_bytes = ((n_tokens + n_padding) * _TOKEN_ID_DTYPE.itemsize).cast("int")
    padded = rpad(
        token_ids, n_bytes, lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    ).alias("token_ids")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .withColumn(
            "n_padding", when(bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens)
        )
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            n_tokens,
            n_padding,
            padded,
        )
    )


def compute_packing_order(
    index: ShardIndex, n_tokens: np.ndarray, window: int
) -> np.ndarray:
    """Return the order in which a shard's documents are packed into windows."""
    is_used = np.zeros(len(n_tokens), bool)
    order = []
    n_filled = 0
    while len(order) < len(n_tokens):
        # If no document carries over into this window, seed it with the first unused one.
        candidates = (
            index.neighbours(order[-1], is_used)
            if n_filled
            else [(is_used.argmin(), 0)]
        )
        for doc, _ in candidates:
            order.append(doc)
            is_used[doc], n_filled = True, n_filled + n_tokens[doc]
            if n_filled >= window:
                break
        n_filled %= window
    return np.array(order)


def _assign_packing_shards(
    texts: DataFrame,
    corpus_stats: Broadcast,
    band_bytes: np.ndarray,
    settings: PackingSettings,
) -> DataFrame:
    """Order rows by group, each following its best match, and split them into equal-size shards."""
    n_shards = max(math.ceil(band_bytes.sum() / settings.shard_bytes), 1)
    if n_shards == 1:
        return _repartition_by_shard(
            texts.select(lit(0).alias("shard"), "doc_id", "text"), n_shards
        )

    # Ids may be null or duplicated, so key each row by a hash of all its columns.
    keyed = texts.withColumn("node", xxhash64("doc_id", "text", "group"))
    search_shards = _repartition_by_shard(
        _assign_search_shards(keyed, band_bytes, n_shards, settings), n_shards
    )
    matches = best_matches(search_shards, corpus_stats, 2 * settings.shard_bytes)
    node_bytes = F.sum(octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias(
        "n_bytes"
    )
    edges = keyed.groupBy("node", "group").agg(node_bytes).join(matches, "node", "left")
    ordered = linearize_match_graph(edges, "group")
    # A node is never split, so cap its weight at one shard and leave the extra capacity to others.
    weight = least("n_bytes", lit(settings.shard_bytes))
    totals = with_running_totals(ordered, [], ["turn"], col("part"), {"bytes": weight})
    position = col("bytes_before") / col("bytes_total") * n_shards
    node_shards = scratch_table(
        totals.select("node", position.cast("int").alias("shard"))
    )
    for table in (matches, ordered):
        drop_scratch_table(table)
    return _repartition_by_shard(
        keyed.join(node_shards, "node").select("shard", "doc_id", "text"), n_shards
    )


def _assign_search_shards(
    texts: DataFrame, band_bytes: np.ndarray, n_shards: int, settings: PackingSettings
) -> DataFrame:
    """Assign balanced search shards by hashing each band's rows over a proportional shard range."""
    bands = np.flatnonzero(band_bytes)
    widths = band_bytes[bands] * (n_shards / band_bytes.sum())
    ranges = {"band": bands, "low": widths.cumsum() - widths, "width": widths}
    position = col("low") + col("width") * uniform(
        col("node"), f"shard:{settings.seed}"
    )
    shard = least(position.cast("int"), lit(n_shards - 1)).alias("shard")
    ranges_df = broadcast(texts.sparkSession.createDataFrame(pa.table(ranges)))
    return texts.join(ranges_df, _band_id() == col("band")).select(
        shard, "group", "node", "text"
    )


def _band_id() -> Column:
    log_length = log2(octet_length("text") / ROW_OVERHEAD_BYTES + 1)
    bucket = least(floor(log_length * _BANDS_PER_DOUBLING), lit(_BANDS_PER_GROUP - 1))
    return col("group") * _BANDS_PER_GROUP + bucket


def _repartition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        n_shards, max(math.ceil(n_shards / _MAX_SHARDS_PER_TASK), 4 * n_cores)
    )
    return df.repartitionById(n_tasks, "shard")


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: RaggedArray,
    order: np.ndarray,
    first_sequence_id: int,
    settings: PackingSettings,
) -> Columns:
    """Concatenate the documents and split them into windows numbered from ``first_sequence_id``."""
    end_token = np.array([settings.end_id], _TOKEN_ID_DTYPE)
    tokens = np.concatenate(
        [part for doc in order for part in (token_ids[doc], end_token)],
        dtype=_TOKEN_ID_DTYPE,
    )
    docs = RaggedArray.of_lengths(tokens, token_ids.lengths[order] + 1)
    piece_bounds = np.union1d(docs.bounds, np.arange(0, len(tokens), settings.window))
    doc_indices = docs.bounds.searchsorted(piece_bounds[:-1], "right") - 1
    sequence_indices, offsets = np.divmod(piece_bounds[:-1], settings.window)
    return (
        doc_ids.take(order[doc_indices]),
        piece_bounds[:-1] - docs.bounds[doc_indices],
        np.diff(piece_bounds),
        docs.lengths[doc_indices],
        first_sequence_id + sequence_indices,
        offsets,
        RaggedArray(tokens, piece_bounds).as_bytes,
    )
