"""Toxicity scoring with a GRU over overlapping sliding windows of each text.

Each word is represented by its character n-gram embedding concatenated with its word embedding, so
misspelled and inflected insults are still detected. A text's score is the maximum over its windows.
Training on document-level labels uses the same max pooling: each step backpropagates through the
highest-scoring window.
"""

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gablemark.llm import gru
from gablemark.llm.batches import Columns, map_texts
from gablemark.llm.ragged import RaggedArray
from gablemark.llm.sampling import SampleLimits, sample_labelled_documents
from gablemark.llm.words import TokenizedTexts

_WINDOW_BATCH_SIZE = 512
_DOC_COUNT_BATCH_SIZE = 128

# Smoothing pseudo-count, in documents, that shrinks a feature's toxic rate toward the overall rate.
_PRIOR_DOCS = 8


@dataclass(frozen=True)
class ToxicitySettings:
    """Windowing, network size and training hyperparameters."""

    sample: SampleLimits = SampleLimits(max_rows=6000)
    window_words: int = 64
    stride_words: int = 48
    subword_sizes: tuple[int, ...] = (4, 5, 6, 7, 8)
    slot_bits: int = 19
    dimensions: int = 4
    n_units: int = 16
    steps: int = 300
    batch_docs: int = 32
    learning_rate: float = 0.03
    embedding_rate: float = 0.05
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.stride_words < self.window_words:
            raise ValueError(
                "windows must overlap: stride_words lies between 0 and window_words"
            )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Hashed embedding tables for character n-grams and words, plus the GRU parameters."""

    settings: ToxicitySettings
    of_subwords: np.ndarray
    of_words: np.ndarray
    network: gru.Parameters

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's score, the word offset of its most toxic window and its window count."""
        tokenized = TokenizedTexts.of(texts)
        settings = self.settings
        subwords = tokenized.subwords(settings.subword_sizes, settings.slot_bits)
        vectors = self.vectors(subwords, tokenized.slots(settings.slot_bits))
        logits, starts, n_windows = self.worst_windows(tokenized.of_texts, vectors)
        return gru.sigmoid(logits), starts, n_windows

    def vectors(self, subwords: RaggedArray, word_buckets: np.ndarray) -> np.ndarray:
        """Return each word's input vector: its subword and word embeddings, concatenated."""
        subword_vectors = subwords.sums(self.of_subwords) * _subword_weights(subwords)
        return np.hstack([subword_vectors, self.of_words[word_buckets]])

    def worst_windows(
        self, docs: RaggedArray, vectors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each document's maximum window logit, that window's start and the window count."""
        starts = compute_window_starts(docs.lengths, self.settings)
        doc_indices = starts.owners()
        logits = np.empty(len(starts.values))
        for offset in range(0, len(doc_indices), _WINDOW_BATCH_SIZE):
            batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
            word_ids, mask = _gather_windows(
                docs, doc_indices[batch], starts.values[batch], self.settings
            )
            logits[batch], _ = gru.forward(
                self.network, _build_inputs(vectors, word_ids, mask), mask
            )

        argmax = np.lexsort((-logits, doc_indices))[
            starts.bounds[:-1][starts.lengths > 0]
        ]
        max_logits = np.full(len(docs), -np.inf)
        max_starts = np.zeros(len(docs), np.int64)
        max_logits[doc_indices[argmax]], max_starts[doc_indices[argmax]] = (
            logits[argmax],
            starts.values[argmax],
        )
        return max_logits, max_starts, starts.lengths


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on documents with a ``toxic`` label of 0 or 1, sampled up to ``settings.sample``.

    Rows with a null id, label or text are ignored. If the sample has fewer than two classes, the
    model gives every text the same score: the smoothed fraction of toxic documents.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").alias("label")
    )
    sample = sample_labelled_documents(
        docs, valid_labels, settings.sample, settings.seed
    )
    return fit_toxicity_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), settings
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``worst_window`` (a word offset) and ``n_windows`` for each row.

    Windows cover the whole text regardless of length, and ties go to the earliest window. A null,
    empty or wordless text has no windows and scores 0. Rows are scored independently, including
    those with a null or duplicate id.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        return broadcast_model.value.predict(texts)

    return map_texts(
        docs, predict, "score double, worst_window bigint, n_windows bigint"
    )


def compute_window_starts(
    n_words: np.ndarray, settings: ToxicitySettings
) -> RaggedArray:
    """Return each text's window start offsets. The last window is aligned to the end of the text."""
    last_start = np.maximum(n_words - settings.window_words, 0)
    counts = np.where(n_words > 0, -(-last_start // settings.stride_words) + 1, 0)
    window_indices = np.arange(counts.sum()) - (counts.cumsum() - counts).repeat(counts)
    starts = np.minimum(
        window_indices * settings.stride_words, last_start.repeat(counts)
    )
    return RaggedArray.of_lengths(starts, counts)


def fit_toxicity_model(
    texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Train on class-balanced batches, using Adam for the network and SGD for the embeddings."""
    rng = np.random.default_rng(settings.seed)
    tokenized = TokenizedTexts.of(texts)
    tables = np.zeros(
        (2, settings.dimensions, 2**settings.slot_bits), np.float32
    ).swapaxes(1, 2)
    network = gru.init_parameters(2 * settings.dimensions, settings.n_units, rng)
    model = ToxicityModel(settings, *tables, network)
    train_rows = _drop_near_duplicates(tokenized)
    clean = train_rows[labels[train_rows] == 0]
    toxic = train_rows[labels[train_rows] == 1]
    if not (len(clean) and len(toxic)):
        network["offset"] += np.log((len(toxic) + 1) / (len(clean) + 1))
        return model

    subwords = tokenized.subwords(settings.subword_sizes, settings.slot_bits)
    word_buckets = tokenized.slots(settings.slot_bits)
    word_features = RaggedArray(word_buckets, np.arange(len(word_buckets) + 1))
    for table, features in zip(tables, (subwords, word_features), strict=True):
        table[:, 0] = _compute_toxicity_priors(
            tokenized.of_texts, features, clean, toxic, len(table)
        )

    optimiser = gru.Adam(network)
    for step in range(settings.steps):
        batch = np.ravel(
            [
                rng.choice(class_rows, settings.batch_docs // 2)
                for class_rows in (clean, toxic)
            ]
        )
        docs = tokenized.of_texts.take(batch)
        batch_vocab, local_ids = np.unique_inverse(docs.values)
        docs = RaggedArray(local_ids, docs.bounds)
        gradients = _train_step(
            model,
            docs,
            subwords.take(batch_vocab),
            word_buckets[batch_vocab],
            labels[batch],
        )
        optimiser.step(
            gradients, settings.learning_rate * min(1, 2 - 2 * step / settings.steps)
        )
    return model


def _train_step(
    model: ToxicityModel,
    docs: RaggedArray,
    subwords: RaggedArray,
    word_buckets: np.ndarray,
    labels: np.ndarray,
) -> gru.Parameters:
    """Update the embeddings on each text's highest-scoring window and return the network gradients."""
    settings = model.settings
    vectors = model.vectors(subwords, word_buckets)
    _, starts, _ = model.worst_windows(docs, vectors)
    word_ids, mask = _gather_windows(docs, np.arange(len(docs)), starts, settings)
    inputs = _build_inputs(vectors, word_ids, mask)
    logits, backward = gru.forward(model.network, inputs, mask, learning=True)
    gradients, d_inputs = backward(
        ((gru.sigmoid(logits) - labels) / len(docs)).astype(np.float32)
    )

    window_subwords = subwords.take(word_ids[mask])
    d_pooled, d_word = np.hsplit(settings.embedding_rate * d_inputs[mask], 2)
    d_subwords = (d_pooled * _subword_weights(window_subwords)).repeat(
        window_subwords.lengths, axis=0
    )
    for table, indices, updates in (
        (model.of_subwords, window_subwords.values, d_subwords),
        (model.of_words, word_buckets[word_ids[mask]], d_word),
    ):
        for column, update in zip(table.T, updates.T, strict=True):
            np.subtract.at(column, indices, update)
    return gradients


def _drop_near_duplicates(tokenized: TokenizedTexts) -> np.ndarray:
    """Return the indices of texts that have words, deduplicated by minimum word-trigram hash.

    Near-duplicates of a toxic text would make its harmless words look toxic too.
    """
    docs, row_by_minhash = tokenized.of_texts, {}
    for row in np.flatnonzero(docs.lengths):
        hashes = tokenized.hashes[docs[row]]
        row_by_minhash.setdefault(
            (hashes + 3 * np.roll(hashes, 1) + 9 * np.roll(hashes, 2)).min(), row
        )
    return np.array([*row_by_minhash.values()], np.intp)


def _compute_toxicity_priors(
    docs: RaggedArray,
    features: RaggedArray,
    clean: np.ndarray,
    toxic: np.ndarray,
    n_buckets: int,
) -> np.ndarray:
    """Score how specific each feature is to toxic texts, from 0 to 1, to initialise the embeddings."""

    def compute_doc_frequencies(rows: np.ndarray) -> np.ndarray:
        counts = np.zeros(n_buckets)
        for batch in batched(rows, _DOC_COUNT_BATCH_SIZE):
            distinct_words, _ = docs.take(np.array(batch)).tally()
            counts += np.bincount(
                distinct_words.expand(features).tally()[0].values, minlength=n_buckets
            )
        return counts

    # Discount one toxic document per feature, since a single occurrence does not generalise.
    toxic_freq = np.maximum(compute_doc_frequencies(toxic) - 1, 0)
    clean_freq = compute_doc_frequencies(clean)
    excess = np.maximum(toxic_freq - clean_freq * len(toxic) / len(clean), 0)
    return (excess / (toxic_freq + clean_freq + _PRIOR_DOCS)) ** 2


def _gather_windows(
    docs: RaggedArray,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows' word ids, shaped (step, window), and a mask of the non-padding steps."""
    positions = (
        docs.bounds[doc_indices] + starts + np.arange(settings.window_words)[:, None]
    )
    return (
        docs.values.take(positions, mode="clip"),
        positions < docs.bounds[doc_indices + 1],
    )


def _build_inputs(
    vectors: np.ndarray, word_ids: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    inputs = vectors.take(word_ids, axis=0)
    inputs[~mask] = 0
    return inputs


def _subword_weights(subwords: RaggedArray) -> np.ndarray:
    return np.maximum(subwords.lengths, 1).astype(np.float32)[:, None] ** -0.5
