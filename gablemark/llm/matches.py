"""Find each document's best BM25 match within its group, across any number of shards.

Each shard is indexed once and queried by every shard in its group, then the hits are merged. The
search is exhaustive (no terms or documents are pruned), so its cost is quadratic in group size. It
is fastest when each shard holds texts of similar length, because the dense or sparse scoring
strategy chosen for a term in a pair of shards then suits all of their texts.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from gablemark.llm.batches import Batches, Columns, map_batches, runs, rebatch_by_bytes
from gablemark.llm.bm25 import K1, POSTING_DTYPE, TERM_BITS, B, CorpusStats
from gablemark.llm.ragged import RaggedArray
from gablemark.llm.words import TokenizedTexts
from gablemark.operators.lineage import (
    drop_scratch_table,
    reopen_in_session,
    scratch_table,
)
from gablemark.session import get_large_row_session

_INDEX_SCHEMA = (
    "group bigint, nodes binary, terms binary, having binary, docs binary, gains binary"
)

# Cost model: accumulating one posting takes as long as this many multiply-adds in a matrix
# product, or as populating this many cells of its two input matrices.
_PRODUCTS_PER_POSTING = 128
_CELLS_PER_POSTING = 2

_MOST_DENSE_CELLS = 2**23
_SCORES_AT_ONCE = 2**20


class _Postings(NamedTuple):
    """A shard's inverted index: ``nodes``, sorted ``terms`` and per-term indices of ``docs``."""

    nodes: np.ndarray
    terms: np.ndarray
    docs: RaggedArray

    @classmethod
    def read(
        cls, nodes: pa.Buffer, terms: pa.Buffer, doc_freqs: pa.Buffer, docs: pa.Buffer
    ) -> Self:
        node_ids = np.frombuffer(nodes, np.int64)
        doc_indices = np.frombuffer(docs, np.min_scalar_type(len(node_ids)))
        by_term = RaggedArray.of_lengths(
            doc_indices, np.frombuffer(doc_freqs, doc_indices.dtype)
        )
        return cls(node_ids, np.frombuffer(terms, np.uint64), by_term)


def best_matches(
    shards: DataFrame, corpus_stats: Broadcast, max_bytes: int
) -> DataFrame:
    """Return a scratch table with each ``node``'s best ``match`` in its group and the ``score``.

    ``shards`` must be partitioned by ``shard``. Each index covers up to ``max_bytes`` of ``text``,
    and ``corpus_stats`` is a broadcast ``CorpusStats``. Rows with the same node must be identical
    and are treated as one. Ties go to the smaller node. Nodes that share no term with any other
    node in their ``group`` are omitted.
    """

    def build_indexes(batches: Batches) -> Iterator[Columns]:
        for shard in runs(batches, ["shard", "group"]):
            for rows in rebatch_by_bytes(shard, max_bytes):
                blobs = (
                    [array.tobytes()]
                    for array in _build_index_arrays(rows, corpus_stats.value)
                )
                yield rows["group"][:1], *blobs

    def search(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for pair in zip(*batch.columns, strict=True):
                *buffers, weights = (value.as_buffer() for value in pair)
                queries = _Postings.read(*buffers[:4])
                shard = _Postings.read(*buffers[4:])
                yield _find_best_matches(
                    queries, shard, np.frombuffer(weights, np.float32)
                )

    sorted_shards = shards.sortWithinPartitions("shard", "group", "node")
    indexes = scratch_table(map_batches(sorted_shards, build_indexes, _INDEX_SCHEMA))
    # Each task reads one pair of files. A shuffle join on group would send an entire language to
    # a single task.
    stored = reopen_in_session(indexes, get_large_row_session(shards.sparkSession))
    stored = stored.coalesce(max(len(indexes.inputFiles()), 1))
    pairs = (
        stored.drop("gains")
        .join(stored.hint("shuffle_replicate_nl"), "group")
        .drop("group")
    )
    pairs = pairs.toDF(*(f"{name}_{i}" for i, name in enumerate(pairs.columns)))
    hits = map_batches(pairs, search, "node bigint, match bigint, score float")
    best_match = min_by("match", struct(-col("score"), "match")).alias("match")
    matches = scratch_table(
        hits.groupBy("node").agg(best_match, F.max("score").alias("score"))
    )
    drop_scratch_table(indexes)
    return reopen_in_session(matches, shards.sparkSession)


def _build_index_arrays(
    rows: pa.RecordBatch, corpus_stats: CorpusStats
) -> list[np.ndarray]:
    """Build the arrays for the binary columns of ``_INDEX_SCHEMA``."""
    nodes, first_indices = np.unique(rows["node"].to_numpy(), return_index=True)
    tokenized = TokenizedTexts.of(rows["text"].take(first_indices))
    terms, term_freqs = tokenized.of_texts.tally()
    docs = terms.owners()
    index_dtype = np.min_scalar_type(len(nodes))
    length_norm = K1 * (
        1 - B + B * tokenized.of_texts.lengths / max(corpus_stats.mean_words, 1)
    )
    weights = corpus_stats.weights[tokenized.slots(TERM_BITS)].take(terms.values)
    weights *= term_freqs * (K1 + 1) / (term_freqs + length_norm.take(docs))

    hashes, term_ids = np.unique_inverse(tokenized.hashes)
    term_ids = term_ids.take(terms.values)
    order = _sort_by_key(term_ids, np.arange(len(docs)))
    doc_freqs = np.bincount(term_ids, minlength=len(hashes))
    return [
        nodes,
        hashes,
        doc_freqs.astype(index_dtype),
        docs[order].astype(index_dtype),
        weights[order],
    ]


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the values sorted by key, then by value. Both must fit in 31 bits."""
    packed = np.left_shift(keys, 32, dtype=np.int64)
    packed |= values
    packed.sort()
    return packed.astype(np.int32)


def _find_best_matches(
    queries: _Postings, shard: _Postings, weights: np.ndarray
) -> Columns:
    """Return the node, best match and score of each query that has a non-self match in the shard."""
    self_indices = shard.nodes.searchsorted(queries.nodes).clip(
        max=len(shard.nodes) - 1
    )
    best_docs = np.zeros(len(self_indices), np.intp)
    best_scores = np.zeros(len(self_indices), np.float32)
    for batch, scores in _iter_score_batches(queries, shard, weights):
        self_rows = np.flatnonzero(
            shard.nodes[self_indices[batch]] == queries.nodes[batch]
        )
        scores[self_rows, self_indices[batch][self_rows]] = 0
        best_docs[batch] = scores.argmax(axis=1)
        best_scores[batch] = scores[np.arange(len(scores)), best_docs[batch]]
    return (
        queries.nodes[best_scores > 0],
        shard.nodes[best_docs[best_scores > 0]],
        best_scores[best_scores > 0],
    )


def _iter_score_batches(
    queries: _Postings, shard: _Postings, weights: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch of queries as a slice, along with its scores for every document.

    The score buffer is reused, so each batch overwrites the previous one.
    """
    n_queries = len(queries.nodes)
    n_docs = len(shard.nodes)
    _, query_terms, shard_terms = np.intersect1d(
        queries.terms, shard.terms, assume_unique=True, return_indices=True
    )
    term_weights = RaggedArray(weights, shard.docs.bounds)
    is_dense = _dense_term_mask(
        queries.docs.lengths[query_terms] * term_weights.lengths[shard_terms],
        n_queries,
        n_docs,
    )
    dense = shard_terms[is_dense]
    sparse = shard_terms[~is_dense]

    # Queries reference their terms' posting lists, which are only copied for one query at a time.
    sparse_terms = _transpose_postings(
        queries.docs.take(query_terms[~is_dense]), n_queries
    )
    postings = _serialize_postings(
        shard.docs.take(sparse), term_weights.take(sparse).values
    )
    dense_terms = _to_dense_matrix(
        queries.docs.take(query_terms[is_dense]), np.True_, n_queries
    )
    dense_weights = _to_dense_matrix(
        shard.docs.take(dense), term_weights.take(dense).values, n_docs
    )

    batch_size = max(_SCORES_AT_ONCE // max(dense_weights.shape), 1)
    buffer = np.empty((min(batch_size, n_queries), n_docs), np.float32)
    for start in range(0, n_queries, batch_size):
        batch = slice(start, start + batch_size)
        scores = buffer[: n_queries - start]
        np.matmul(dense_terms[:, batch].astype(np.float32).T, dense_weights, out=scores)
        for query, query_scores in enumerate(scores, start):
            hits = np.frombuffer(
                b"".join(postings.take(sparse_terms[query]).tolist()), POSTING_DTYPE
            )
            np.add.at(query_scores, hits["doc"].astype(np.intp), hits["gain"])
        yield batch, scores


def _dense_term_mask(n_pairs: np.ndarray, n_queries: int, n_docs: int) -> np.ndarray:
    """Flag the terms that score faster by matrix product than by postings, up to the size limit.

    ``n_pairs`` is the number of query-document pairs that share each term.
    """
    n_cells = n_queries + n_docs
    break_even = (
        n_queries * n_docs / _PRODUCTS_PER_POSTING + n_cells / _CELLS_PER_POSTING
    )
    overflow = np.sort(n_pairs[n_pairs > break_even])[::-1][
        _MOST_DENSE_CELLS // n_cells :
    ]
    return n_pairs > (overflow[0] if len(overflow) else break_even)


def _transpose_postings(docs: RaggedArray, n_docs: int) -> RaggedArray:
    """Convert per-term document lists to per-document term lists."""
    terms = _sort_by_key(
        docs.values, np.arange(len(docs), dtype=np.int32).repeat(docs.lengths)
    )
    return RaggedArray.of_lengths(terms, np.bincount(docs.values, minlength=n_docs))


def _serialize_postings(docs: RaggedArray, weights: np.ndarray) -> np.ndarray:
    """Serialize each term's posting list to a byte string."""
    entries = np.empty(len(weights), POSTING_DTYPE)
    entries["doc"], entries["gain"] = docs.values, weights
    return RaggedArray(entries, docs.bounds).as_bytes.to_numpy(zero_copy_only=False)


def _to_dense_matrix(
    docs: RaggedArray, values: np.ndarray | np.generic, n_docs: int
) -> np.ndarray:
    """Build a dense term-document matrix with ``values`` at the positions of the postings."""
    matrix = np.zeros((len(docs), n_docs), values.dtype)
    matrix[docs.owners(), docs.values] = values
    return matrix
