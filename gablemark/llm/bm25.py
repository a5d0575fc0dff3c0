"""BM25 retrieval using corpus-wide statistics and a per-shard inverted index."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablemark.llm.batches import (
    Batches,
    Columns,
    map_batches,
    estimate_row_bytes,
    rebatch_by_bytes,
)
from gablemark.llm.ragged import RaggedArray
from gablemark.llm.words import TokenizedTexts

# Terms are hashed into 2**TERM_BITS slots, so the IDF weights always take 4 MB.
TERM_BITS = 20

# Standard BM25 parameters for term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Terms that occur in more than 1/N of the documents are stored as dense rows, because summing whole
# rows is faster than scatter-adding that many postings.
_COMMON_TERM_DIVISOR = 8

POSTING_DTYPE = np.dtype([("doc", np.int32), ("gain", np.float32)])

# Used documents are purged from the postings once they exceed this fraction of those still indexed.
_PURGE_FRACTION = 0.25


class CorpusStats(NamedTuple):
    """Corpus-wide statistics: the IDF weight per term slot and the mean document length in words."""

    weights: np.ndarray
    mean_words: float


def compute_corpus_stats(
    texts: DataFrame, n_groups: int
) -> tuple[CorpusStats, np.ndarray]:
    """Compute corpus statistics and the bytes per ``group`` index in one pass over ``text``.

    Each task fills the same fixed-size counter array, so the collected result does not grow with
    the row count.
    """

    def allocate_counters() -> list[np.ndarray]:
        counters = np.zeros(2**TERM_BITS + n_groups + 2, np.int64)
        return [counters, *np.split(counters, [2**TERM_BITS, -2])]

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counters, doc_freqs, group_bytes, doc_and_word_counts = allocate_counters()
        for batch in rebatch_by_bytes(batches):
            tokens = TokenizedTexts.of(batch["text"])
            terms, _ = tokens.of_texts.tally()
            np.add.at(doc_freqs, tokens.slots(TERM_BITS), np.bincount(terms.values))
            np.add.at(
                group_bytes,
                batch["group"].to_numpy(),
                estimate_row_bytes(batch["text"]),
            )
            doc_and_word_counts += len(batch), len(tokens.of_texts.values)
        nonzero_indices = np.flatnonzero(counters)
        yield nonzero_indices, counters[nonzero_indices]

    partial_counts = map_batches(texts, count_partition, "counter int, n bigint")
    totals = partial_counts.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counters, doc_freqs, group_bytes, doc_and_word_counts = allocate_counters()
    counters[totals["counter"].to_numpy()] = totals["n"].to_numpy()
    n_docs, n_words = doc_and_word_counts
    # Hash collisions can count a document more than once in the same slot.
    doc_freqs = doc_freqs.clip(max=n_docs)
    idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return CorpusStats(idf.astype(np.float32), n_words / max(n_docs, 1)), group_bytes


class ShardIndex:
    """Inverted index of one shard, mapping terms to documents and their BM25 term scores."""

    def __init__(self, tokens: TokenizedTexts, corpus_stats: CorpusStats) -> None:
        n_docs = len(tokens.of_texts)
        doc_lengths = tokens.of_texts.lengths
        # Postings refer to documents by their position in this array.
        self._listed = np.arange(n_docs)
        terms, term_counts = tokens.of_texts.tally()
        doc_freqs = np.bincount(terms.values, minlength=len(tokens.hashes))
        length_norms = K1 * (1 - B + B * doc_lengths / max(corpus_stats.mean_words, 1))

        def build_postings(
            term_mask: np.ndarray,
        ) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
            """Return each document's selected terms, reindexed, with document indices and scores."""
            indices = np.flatnonzero(term_mask.take(terms.values))
            selected = RaggedArray(
                terms.values.take(indices), indices.searchsorted(terms.bounds)
            )
            docs = selected.owners()
            term_freqs = term_counts.take(indices)
            scores = corpus_stats.weights[tokens.slots(TERM_BITS)].take(selected.values)
            scores *= term_freqs * (K1 + 1) / (term_freqs + length_norms.take(docs))
            return (
                RaggedArray(
                    (term_mask.cumsum() - 1).take(selected.values), selected.bounds
                ),
                docs,
                scores,
            )

        is_common = doc_freqs > max(n_docs // _COMMON_TERM_DIVISOR, 1)
        self._common_terms, docs, scores = build_postings(is_common)
        self._common_gains = np.zeros((is_common.sum(), n_docs), np.float32)
        self._common_gains[self._common_terms.values, docs] = scores

        is_rare = (doc_freqs > 1) & ~is_common
        self._rare_terms, docs, scores = build_postings(is_rare)
        term_order = (
            np.sort(self._rare_terms.values << 32 | np.arange(len(docs))) & 0xFFFFFFFF
        )
        entries = np.empty(len(docs), POSTING_DTYPE)
        entries["doc"], entries["gain"] = docs, scores
        self._rare_postings = RaggedArray.of_lengths(
            entries.take(term_order), doc_freqs[is_rare]
        )

    def neighbours(
        self, seed_doc: int, is_used: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Yield unused documents and their scores, using all terms of ``seed_doc`` as the query.

        Results are ordered by descending score, with ties broken by document order.
        """
        if np.count_nonzero(is_used[self._listed]) > _PURGE_FRACTION * len(
            self._listed
        ):
            self._purge(~is_used[self._listed])
        entries = self._rare_postings.take(self._rare_terms[seed_doc]).values
        scores = self._common_gains.take(self._common_terms[seed_doc], axis=0).sum(
            axis=0
        )
        np.add.at(scores, entries["doc"].astype(np.intp), entries["gain"])
        scores[is_used[self._listed]] = -1
        while len(scores) and scores[best := scores.argmax()] >= 0:
            yield int(self._listed[best]), scores[best]
            scores[best] = -1

    def _purge(self, keep_mask: np.ndarray) -> None:
        postings = self._rare_postings
        kept_indices = np.flatnonzero(keep_mask.take(postings.values["doc"]))
        entries = postings.values.take(kept_indices)
        entries["doc"] = (keep_mask.cumsum() - 1).take(entries["doc"])
        self._rare_postings = RaggedArray(
            entries, kept_indices.searchsorted(postings.bounds)
        )
        self._common_gains = self._common_gains.compress(keep_mask, axis=1)
        self._listed = self._listed[keep_mask]
