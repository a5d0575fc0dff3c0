"""Test the array helpers shared by the text operators."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from gablemark.llm.batches import ROW_OVERHEAD_BYTES, runs, rebatch_by_bytes
from gablemark.llm.ragged import RaggedArray
from gablemark.llm.words import Segments, TokenizedTexts

TEXTS = st.lists(st.text("abAÉé北ि7 \n\t.' 　😀", max_size=30), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_segmentation_is_lossless(texts):
    segments = Segments.of(pa.array(["skipped", *texts])[1:])
    distinct = segments.distinct.to_pylist()
    assert [
        "".join(distinct[segment_id] for segment_id in row) for row in segments.of_texts
    ] == texts


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenization_matches_reference_regex(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()))
    vocab = ["".join(map(chr, code_points)) for code_points in tokenized.spellings]
    expected = [regex.findall(r"[\pL\pM\pN]+", text.lower()) for text in texts]
    assert [
        [vocab[word_id] for word_id in row] for row in tokenized.of_texts
    ] == expected
    assert len(set(vocab)) == len(vocab)
    assert tokenized.have_letters().tolist() == [
        any(map(str.isalpha, word)) for word in vocab
    ]


def test_subword_hash_buckets_are_consistent_across_batches():
    bucket_by_ngram = {}
    for word in ("banana", "bandana", "a"):
        [buckets] = TokenizedTexts.of(pa.array([word])).subwords((2, 4), 30)
        padded = f" {word} "
        spans = [
            (start, start + size) for start in range(len(padded)) for size in (2, 4)
        ]
        ngrams = [padded[start:end] for start, end in spans if end <= len(padded)]
        for ngram, bucket in zip(ngrams, buckets, strict=True):
            assert bucket_by_ngram.setdefault(ngram, bucket) == bucket
    assert len(set(bucket_by_ngram.values())) == len(bucket_by_ngram)


def test_ragged_array_supports_empty_rows():
    rows = RaggedArray.of_lengths(np.array([2, 0, 2, 1]), [0, 3, 0, 1, 0])
    assert rows.sums(np.array([1, 10, 100])).tolist() == [0, 201, 0, 10, 0]
    assert [row.tolist() for row in rows.take(np.array([3, 0, 1]))] == [
        [1],
        [],
        [2, 0, 2],
    ]
    distinct, counts = rows.tally()
    assert [row.tolist() for row in distinct] == [[], [0, 2], [], [1], []]
    assert counts.tolist() == [1, 2, 1]


def test_key_runs_and_rebatching_span_batch_boundaries():
    batches = pa.table({"key": [1, 1, 1, 2, 3, 3], "text": ["abcd"] * 6}).to_batches(2)
    assert [sum(map(len, run)) for run in runs(batches, ["key"])] == [3, 1, 2]
    assert [
        len(batch) for batch in rebatch_by_bytes(batches, 3 * (4 + ROW_OVERHEAD_BYTES))
    ] == [3, 3]
