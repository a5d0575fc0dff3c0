"""Compute the per-document token counts and topics used for corpus mixing."""

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gablemark.llm.batches import Columns, map_texts
from gablemark.llm.tokenizing import load_encoder

GENERAL_TOPIC = "general"

# Keywords used to infer a topic for corpora that have no topic column.
TOPIC_KEYWORDS = {
    "legal": (
        "license",
        "licensed",
        "copyright",
        "rights",
        "court",
        "contract",
        "liability",
    ),
    "software": (
        "token",
        "api",
        "function",
        "import",
        "server",
        "database",
        "compiler",
    ),
    "science": (
        "theorem",
        "experiment",
        "hypothesis",
        "protein",
        "equation",
        "molecule",
    ),
    "commerce": ("price", "discount", "shipping", "invoice", "checkout", "revenue"),
    "health": ("patient", "symptoms", "diagnosis", "therapy", "vaccine", "hospital"),
}


def profile_documents(
    docs: DataFrame,
    tokenizer_path: str,
    topics: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``topic`` and ``n_tokens`` for each row.

    The topic is the one with the most keyword matches in the full text, or ``general`` if there are
    no matches. Ties go to the first topic listed. Null or empty text has no tokens.
    """

    def profile_batch(texts: pa.Array) -> Columns:
        return _classify_topics(texts, topics), load_encoder(tokenizer_path).counts(
            texts
        )

    return map_texts(
        docs,
        profile_batch,
        "topic string, n_tokens bigint",
        ("doc_id", "source", "lang"),
    )


def with_topics(
    docs: DataFrame,
    keep: Sequence[str],
    topics: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
) -> DataFrame:
    """Return the ``keep`` columns plus a ``topic``, assigned as in ``profile_documents``."""
    return map_texts(
        docs, lambda texts: [_classify_topics(texts, topics)], "topic string", keep
    )


def _classify_topics(
    texts: pa.Array, topics: Mapping[str, Sequence[str]]
) -> np.ndarray:
    patterns = [
        rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b" for words in topics.values()
    ]
    counts = [pc.count_substring_regex(texts, pattern) for pattern in patterns]
    return np.array([GENERAL_TOPIC, *topics])[
        np.argmax([np.zeros(len(texts)), *counts], axis=0)
    ]
