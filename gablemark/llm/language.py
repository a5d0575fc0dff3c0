"""Language identification using averaged subword embeddings and a softmax (Joulin et al., 2017).

The model is trained on a bounded sample, using stochastic gradient descent on passages of varying
length. Its probabilities are then calibrated on held-out passages, and a text is rejected if the
probability of its top language is below a threshold (Chow, 1970). The threshold is fitted on the
full documents that the held-out passages come from.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gablemark.llm.batches import Columns, map_texts
from gablemark.llm.ragged import RaggedArray
from gablemark.llm.sampling import SampleLimits, sample_labelled_documents
from gablemark.llm.words import TokenizedTexts

UNDETERMINED = "und"

_PASSAGE_LENGTHS = (1, 2, 4, 8, 16, 32, 64)
_CALIBRATION_STRIDE = 5
_MIN_DOCS_FOR_HOLDOUT = 10

# Pairs of (softmax inverse temperature for long texts, subword count at which it is halved).
_SHARPNESS_GRID = tuple(product(np.geomspace(0.25, 8, 11), (0, 8, 32, 128, 512)))
_NOISE_GRID = (0.0001, 0.003, 0.01, 0.03, 0.1, 0.3)
_NOISE_EM_STEPS = 30

# Smaller log-likelihood differences are not significant in a likelihood-ratio test at the 5% level.
_LIKELIHOOD_MARGIN = 1.92


@dataclass(frozen=True)
class LanguageSettings:
    """Model and training hyperparameters, and the target precision for accepted texts.

    The rejection threshold is fitted to ``precision`` but is never below ``min_confidence``.
    """

    sample: SampleLimits = SampleLimits(max_rows=3000)
    subword_sizes: tuple[int, ...] = (1, 2, 3, 4)
    slot_bits: int = 17
    dimensions: int = 16
    steps: int = 800
    batch_passages: int = 64
    learning_rate: float = 0.5
    min_confidence: float = 0.5
    seed: int = 42
    precision: float = 0.99


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Hashed subword embeddings, per-language softmax ``weights`` and calibration parameters."""

    settings: LanguageSettings
    languages: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: tuple[float, float] = (1, 0)
    reject_below: float = 1

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its calibrated probability.

        The softmax only compares known languages, so the probability is scaled towards 0 when fewer
        than half of a text's words consist mostly of subwords seen in training.
        """
        if not len(self.languages):
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        tokens = TokenizedTexts.of(texts)
        subwords = _extract_subwords(tokens, self.settings)
        logits, n_subwords = self.logits(tokens.of_texts, subwords)
        predictions = np.where(
            n_subwords > 0, self.languages[logits.argmax(axis=1)], UNDETERMINED
        )

        n_known_subwords = subwords.sums(self.embeddings.any(axis=1).astype(np.int32))
        word_flags = np.column_stack(
            [2 * n_known_subwords > subwords.lengths, subwords.lengths > 0]
        )
        n_known_words, n_words = tokens.of_texts.sums(word_flags.astype(np.int64)).T
        coverage_factor = np.minimum(2 * n_known_words / np.maximum(n_words, 1), 1)
        return (
            predictions,
            _calibrated_probabilities(logits, n_subwords, self.sharpness).max(axis=1)
            * coverage_factor,
        )

    def logits(
        self, texts: RaggedArray, subwords: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits of each tokenized text's mean embedding, and its subword count.

        Pooling and projection are both linear, so they run in the order that needs fewer additions.
        """
        if len(self.languages) < self.settings.dimensions:
            word_logits = subwords.sums(
                np.asfortranarray(self.embeddings @ self.weights)
            )
            logit_sums = texts.sums(word_logits.astype(np.float64))
        else:
            logit_sums = (
                texts.sums(subwords.sums(self.embeddings).astype(np.float64))
                @ self.weights
            )
        n_subwords = texts.sums(subwords.lengths)
        return logit_sums / np.maximum(n_subwords, 1)[:, None], n_subwords


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of a sample bounded by ``settings.sample``.

    Rows with a null id, language or text are ignored. If no rows remain, the model has no languages
    and rejects every text.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = sample_labelled_documents(docs, labels, settings.sample, settings.seed)
    return fit_language_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), settings
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns of each row with ``lang_pred``, ``score`` and ``rejected``.

    Each text is classified as a whole. Texts that are null, empty or contain no letters are
    labelled ``und`` with a score of 0 and rejected. Ties are broken by language name. Rows are
    scored independently, including those with null or duplicate ids.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        languages, scores = broadcast_model.value.predict(texts)
        return languages, scores, scores < broadcast_model.value.reject_below

    return map_texts(
        docs, predict, "lang_pred string, score double, rejected boolean", keep
    )


def fit_language_model(
    texts: pa.Array, labels: np.ndarray, settings: LanguageSettings
) -> LanguageModel:
    """Train the model and calibrate it on a holdout set, or on all texts if there are too few."""
    rng, (languages, classes) = np.random.default_rng(settings.seed), np.unique_inverse(
        labels
    )
    embeddings = np.zeros((2**settings.slot_bits, settings.dimensions), np.float32)
    weights = rng.standard_normal((settings.dimensions, len(languages)), np.float32)
    model = LanguageModel(settings, languages, embeddings, weights)
    tokens = TokenizedTexts.of(texts)
    subwords = _extract_subwords(tokens, settings)
    passages = _split_into_passages(tokens.of_texts, rng)

    is_holdout = np.zeros(len(texts), bool)
    for class_docs in (
        np.flatnonzero(classes == class_id) for class_id in range(len(languages))
    ):
        is_holdout[class_docs[::_CALIBRATION_STRIDE]] = (
            len(class_docs) >= _MIN_DOCS_FOR_HOLDOUT
        )
    doc_idx = tokens.of_texts.bounds.searchsorted(passages.bounds[:-1], "right") - 1
    has_subwords = passages.sums(subwords.lengths) > 0
    train_idx = np.flatnonzero(has_subwords & ~is_holdout[doc_idx])
    holdout_idx = np.flatnonzero(has_subwords & is_holdout[doc_idx])
    if not len(train_idx):
        return replace(model, languages=languages[:0])

    _run_sgd(
        model, passages.take(train_idx), subwords, classes[doc_idx[train_idx]], rng
    )
    holdout_idx = holdout_idx if len(holdout_idx) else train_idx
    model = _calibrate_model(
        model,
        *model.logits(passages.take(holdout_idx), subwords),
        classes[doc_idx[holdout_idx]]
    )

    holdout_docs = np.unique(doc_idx[holdout_idx])
    _, scores = model.predict(texts.take(holdout_docs))
    correctness = _estimate_correctness(
        *model.logits(tokens.of_texts.take(holdout_docs), subwords),
        classes[holdout_docs]
    )
    return replace(model, reject_below=_fit_threshold(scores, correctness, settings))


def _extract_subwords(
    tokens: TokenizedTexts, settings: LanguageSettings
) -> RaggedArray:
    """Return the subwords of each word. Words without letters, such as numbers, have none."""
    subwords = tokens.subwords(settings.subword_sizes, settings.slot_bits)
    has_letters = tokens.have_letters()
    values = subwords.values[has_letters.repeat(subwords.lengths)]
    return RaggedArray.of_lengths(values, subwords.lengths * has_letters)


def _split_into_passages(texts: RaggedArray, rng: np.random.Generator) -> RaggedArray:
    """Split texts into passages of random length, so the model also learns from short inputs."""
    split_points = rng.choice(_PASSAGE_LENGTHS, len(texts.values)).cumsum()
    return RaggedArray(
        texts.values,
        np.union1d(texts.bounds, split_points[split_points < len(texts.values)]),
    )


def _run_sgd(
    model: LanguageModel,
    passages: RaggedArray,
    subwords: RaggedArray,
    classes: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy in place, with a learning rate that decays linearly to zero."""
    settings = model.settings
    one_hot = np.eye(len(model.languages), dtype=np.float32)
    n_samples = settings.steps * settings.batch_passages
    epochs = [
        rng.permutation(len(passages))
        for _ in range(math.ceil(n_samples / len(passages)))
    ]
    for step, batch in enumerate(
        np.concatenate(epochs)[:n_samples].reshape(settings.steps, -1)
    ):
        bags = passages.take(batch).expand(subwords)
        encoded = pa.array(bags.values).dictionary_encode()
        slots = encoded.dictionary.to_numpy()
        bag_sizes = bags.lengths[:, None].astype(np.float32)
        flat_indices = bags.owners() * len(slots) + encoded.indices.to_numpy()
        counts = np.bincount(flat_indices, minlength=len(batch) * len(slots)).reshape(
            len(batch), -1
        )
        frequencies = counts.astype(np.float32) / bag_sizes

        mean_embeddings = frequencies @ model.embeddings[slots]
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        errors = learning_rate * (
            _softmax(mean_embeddings @ model.weights) - one_hot[classes[batch]]
        )
        model.embeddings[slots] -= frequencies.T @ (errors @ model.weights.T)
        model.weights[:] -= mean_embeddings.T @ errors / len(batch)


def _calibrate_model(
    model: LanguageModel,
    logits: np.ndarray,
    n_subwords: np.ndarray,
    classes: np.ndarray,
) -> LanguageModel:
    """Grid-search the ``sharpness`` that maximizes the likelihood of the passage labels.

    A fraction of the labels is assumed to be noise, such as foreign quotations or mislabelled
    documents. The noise rate is fitted too, so these passages don't make the model underconfident.
    """

    def log_likelihood(sharpness: tuple[float, float]) -> float:
        label_probs = _calibrated_probabilities(logits, n_subwords, sharpness)[
            np.arange(len(classes)), classes
        ]
        uniform_prob = 1 / len(model.languages)
        return max(
            np.log((1 - noise) * label_probs + noise * uniform_prob).sum()
            for noise in _NOISE_GRID
        )

    return replace(model, sharpness=max(_SHARPNESS_GRID, key=log_likelihood))


def _estimate_correctness(
    logits: np.ndarray, n_subwords: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each prediction is correct, given noisy labels.

    The label confusion matrix is fitted by expectation maximization. Disagreement is attributed to
    label noise unless it is significantly more common among low-confidence predictions.
    """
    identity = np.eye(logits.shape[1])
    predictions = logits.argmax(axis=1)

    def fit_noise_model(sharpness: tuple[float, float]) -> tuple[float, np.ndarray]:
        probs = _calibrated_probabilities(logits, n_subwords, sharpness)
        joint = probs
        for _ in range(_NOISE_EM_STEPS):
            counts = (
                identity[classes].T @ (joint / joint.sum(axis=1, keepdims=True))
                + identity
            )
            joint = probs * (counts / counts.sum(axis=0))[classes]
        label_probs = joint.sum(axis=1)
        predicted_joint = joint[np.arange(len(classes)), predictions]
        return np.log(label_probs).sum(), predicted_joint / label_probs

    fits = [fit_noise_model(sharpness) for sharpness in _SHARPNESS_GRID]
    cutoff = max(log_likelihood for log_likelihood, _ in fits) - _LIKELIHOOD_MARGIN
    return max(
        (
            correctness
            for log_likelihood, correctness in fits
            if log_likelihood >= cutoff
        ),
        key=np.sum,
    )


def _fit_threshold(
    scores: np.ndarray, correctness: np.ndarray, settings: LanguageSettings
) -> float:
    """Return the score threshold that accepts the most texts while meeting the target precision.

    It lies halfway between the lowest accepted score and the next lower one, or ``min_confidence``
    if all eligible texts are accepted.
    """
    eligible = np.flatnonzero(scores >= settings.min_confidence)
    negated_scores, ranks = np.unique_inverse(-scores[eligible])
    precision_margin = np.bincount(
        ranks, correctness[eligible] - settings.precision
    ).cumsum()
    n_accepted = np.flatnonzero(precision_margin >= 0).max(initial=-1) + 1
    boundaries = np.concatenate([[1], -negated_scores, [settings.min_confidence]])
    return float(boundaries[n_accepted : n_accepted + 2].mean())


def _calibrated_probabilities(
    logits: np.ndarray, n_subwords: np.ndarray, sharpness: tuple
) -> np.ndarray:
    """Apply a temperature-scaled softmax that is flatter for short texts, which are less reliable."""
    max_scale, half_saturation = sharpness
    return _softmax(
        logits
        * (max_scale * n_subwords / np.maximum(n_subwords + half_saturation, 1))[
            :, None
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
