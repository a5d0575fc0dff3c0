"""Test chunked and cached tokenization against the libraries' full-text encodings."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gablemark.llm import queries, tokenizing
from gablemark.llm.splicing import ChunkingSettings, encode_in_chunks
from gablemark.llm.token_counts import count_tokens
from gablemark.llm.tokenizing import (
    DEFAULT_TOKENIZER,
    load_encoder,
    resolve_tokenizer_path,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose, stored_rows

EDGE_CASE_FRAGMENTS = [
    *(
        "the",
        " of",
        "we'll",
        "'",
        "ll",
        "'s",
        "1234567",
        ".",
        ",",
        "!!!<|",
        "<|endoftext|>",
    ),
    *(" ", "   ", "\n", "\n\n", "\t", "\r\n", " ", "　", " ", "\x85", "\x1c", "\x00"),
    *("é", "é", "ß", "北京市", "😀", "a" * 70, " " * 50, "ha" * 30),
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=40, max_size=120
).map("".join)


@cache
def whole_encoder(name: str = DEFAULT_TOKENIZER):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def expected_counts(rows: list[dict]) -> list[dict]:
    texts = [(row["doc_id"], row["text"] or "") for row in rows]
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": len(whole_encoder()(text)),
        }
        for doc_id, text in texts
    ]


@pytest.mark.parametrize(
    "name", [DEFAULT_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@given(text=EDGE_CASE_TEXTS, chunk_chars=st.integers(8, 90), overlap=st.integers(1, 8))
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
def test_chunked_encoding_matches_full_text_encoding(name, text, chunk_chars, overlap):
    [ids] = load_encoder(resolve_tokenizer_path(name)).ids(
        pa.array([text]), ChunkingSettings(chunk_chars, overlap)
    )
    assert ids.tolist() == whole_encoder(name)(text)


@given(st.lists(EDGE_CASE_TEXTS | st.text(max_size=20), max_size=5))
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
def test_cached_encoding_matches_full_text_encoding(texts):
    encoder = load_encoder(resolve_tokenizer_path())
    column = pa.array(texts, pa.string())
    expected = [whole_encoder()(text) for text in texts]
    assert [ids.tolist() for ids in encoder.ids(column)] == expected
    assert encoder.counts(column).tolist() == [len(ids) for ids in expected]


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_SEGMENTS", 10)
    for seed in range(3):
        [ids] = load_encoder(resolve_tokenizer_path()).ids(pa.array([prose(seed, 100)]))
        assert ids.tolist() == whole_encoder()(prose(seed, 100))


def test_overlap_grows_only_when_chunk_tokens_mismatch():
    encoder = load_encoder(resolve_tokenizer_path())
    chunking = ChunkingSettings(500, 100)

    def get_chunk_lengths(text: str) -> list[int]:
        lengths = []

        def encode(chunk: str):
            lengths.append(len(chunk))
            return encoder.chunk(chunk)

        encoded_chunks = encode_in_chunks(text, encode, encoder.margin, chunking)
        assert [token for ids in encoded_chunks for token in ids] == whole_encoder()(
            text
        )
        return lengths

    assert max(get_chunk_lengths(prose(1, 2000))) == 600
    assert (
        1500 < max(get_chunk_lengths(prose(1, 60) + "x" * 1500 + prose(2, 2000))) < 4000
    )


def test_edge_case_documents(spark):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_DOCUMENTS), resolve_tokenizer_path()
    )
    assert_same_rows(counts_df, expected_counts(EDGE_CASE_DOCUMENTS))
    assert count_tokens(documents(spark, []), resolve_tokenizer_path()).isEmpty()


def test_token_counts_query_on_sample_data(spark, sample_dir):
    counts = expected_counts(stored_rows(sample_dir, "documents"))
    expected = [row | {"over_limit": row["n_tokens"] > 512} for row in counts]
    assert_same_rows(queries.document_token_counts(spark, sample_dir), expected)
