"""Executor-side wrappers for tokenizers (``.json``) and SentencePiece (``.model``) files."""

import os
import re
from abc import ABC, abstractmethod
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gablemark.llm.ragged import RaggedArray
from gablemark.llm.splicing import Chunk, ChunkingSettings, encode_in_chunks
from gablemark.llm.words import (
    Segments,
    from_utf8_bytes,
    find_segment_starts,
    to_utf8_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Conservative upper bound on the pre-tokenizer's lookahead, in characters.
_LOOKAHEAD = 8

# Visible ASCII except commas and periods. No segment can start inside an added token of this form.
_UNSPLIT_TOKEN_PATTERN = re.compile(r"[!-+\-/-~]+")

_REMEMBERED_SEGMENTS = 1_000_000
_SEGMENTS_PER_CALL = 64

# Roughly the most text a task can tokenize in one call without using too much memory.
_MAX_CHUNKING = ChunkingSettings(chunk_chars=500_000)


def resolve_tokenizer_path(
    name: str = DEFAULT_TOKENIZER, directory: str | None = None
) -> str:
    """Return the path executors read a vocabulary file from, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder(ABC):
    """Encodes full texts to token ids, without BOS or EOS tokens, truncation or padding."""

    margin = _LOOKAHEAD

    def ids(
        self, texts: pa.Array, chunking: ChunkingSettings = _MAX_CHUNKING
    ) -> RaggedArray:
        """Return the token ids of each text."""
        short_texts, long_indices = _separate_long_texts(texts, chunking)
        rows = list(self._short_ids(short_texts))
        for index in long_indices:
            text = texts[index].as_py()
            rows[index] = np.concatenate(
                [*encode_in_chunks(text, self.chunk, self.margin, chunking)]
            )
        return _as_ragged(rows)

    def ids_within(self, segments: Segments) -> RaggedArray:
        """Return the token ids of texts that are already split into segments."""
        return self.ids(segments.texts)

    def counts(
        self, texts: pa.Array, chunking: ChunkingSettings = _MAX_CHUNKING
    ) -> np.ndarray:
        """Count each text's tokens, without holding all of a long text's ids in memory."""
        short_texts, long_indices = _separate_long_texts(texts, chunking)
        counts = self._short_counts(short_texts)
        for index in long_indices:
            text = texts[index].as_py()
            counts[index] = sum(
                map(len, encode_in_chunks(text, self.chunk, self.margin, chunking))
            )
        return counts

    @abstractmethod
    def chunk(self, text: str) -> Chunk:
        """Encode a text and return its token ids and word offsets."""

    @abstractmethod
    def _short_ids(self, texts: pa.Array) -> RaggedArray: ...

    def _short_counts(self, texts: pa.Array) -> np.ndarray:
        return self._short_ids(texts).lengths


class SentencePieceEncoder(Encoder):
    """Encoder for SentencePiece models whose pieces never cross the start of a word."""

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_file=path)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        self._opens = np.array([piece.startswith("▁") for piece in pieces])
        self._closes = np.array([not piece.endswith("▁") for piece in pieces])

    def chunk(self, text: str) -> Chunk:
        encoding = self._model.encode(text, return_type="offset_mapping")
        ids = np.array(encoding["ids"], np.uint32)
        word_starts = np.flatnonzero(self._closes[ids[:-1]] & self._opens[ids[1:]]) + 1
        return Chunk(ids, _start_offsets(encoding["offsets"])[word_starts], word_starts)

    def _short_ids(self, texts: pa.Array) -> RaggedArray:
        return _as_ragged([self._model.encode(text) for text in texts.to_pylist()])


class JsonEncoder(Encoder):
    """Encoder for any JSON file supported by the ``tokenizers`` library."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.margin = _LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def chunk(self, text: str) -> Chunk:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_starts = np.flatnonzero(np.diff(encoding.word_ids)) + 1
        return Chunk(
            np.array(encoding.ids, np.uint32),
            _start_offsets(encoding.offsets)[word_starts],
            word_starts,
        )

    def _short_ids(self, texts: pa.Array) -> RaggedArray:
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([text], add_special_tokens=False)[0] for text in texts.to_pylist()
        )
        return _as_ragged([np.array(encoding.ids, np.uint32) for encoding in encodings])


class ByteLevelEncoder(JsonEncoder):
    """Byte-level encoder that caches token ids per segment and only tokenizes cache misses.

    Its words never extend from a visible character into whitespace, so a text's ids are the
    concatenated ids of its ``Segments``.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._n_bytes = np.array([len(token or "") for token in tokens])
        self._forget()

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Check that the tokenizer preserves every byte and uses standard byte-level splitting."""
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
            and all(
                _UNSPLIT_TOKEN_PATTERN.fullmatch(token.content)
                for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )

    def ids_within(self, segments: Segments) -> RaggedArray:
        if (
            to_utf8_bytes(segments.distinct).lengths.max(initial=0)
            > _MAX_CHUNKING.chunk_chars
        ):
            return super().ids_within(segments)
        return self._remembered(segments).expand(self._ids)

    def _short_ids(self, texts: pa.Array) -> RaggedArray:
        return self._remembered(Segments.of(texts)).expand(self._ids)

    def _short_counts(self, texts: pa.Array) -> np.ndarray:
        return self._remembered(Segments.of(texts)).sums(self._ids.lengths)

    def _forget(self) -> None:
        self._segments, self._ids = pa.array([], pa.large_string()), _as_ragged([])

    def _remembered(self, segments: Segments) -> RaggedArray:
        """Encode and cache any new segments, and return each text as a row of cache indices."""
        if len(self._segments) > _REMEMBERED_SEGMENTS:
            self._forget()
        batch_indices = (
            pc.index_in(self._segments, segments.distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(segments.distinct), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_segments = segments.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(
            len(new_segments)
        )

        cached_ids = self._ids
        new_ids = self._segment_ids(new_segments)
        bounds = np.concatenate(
            [cached_ids.bounds, cached_ids.bounds[-1] + new_ids.bounds[1:]]
        )
        self._segments, self._ids = (
            pa.concat_arrays([self._segments, new_segments]),
            RaggedArray(np.concatenate([cached_ids.values, new_ids.values]), bounds),
        )
        return RaggedArray(
            cache_indices.take(segments.of_texts.values), segments.of_texts.bounds
        )

    def _segment_ids(self, segments: pa.Array) -> RaggedArray:
        """Encode segments in concatenated batches, then split the ids by segment byte offsets."""
        data = to_utf8_bytes(segments)
        is_batch_start = ~find_segment_starts(data.values)[data.bounds]
        is_batch_start[::_SEGMENTS_PER_CALL] = True
        ids = (
            super()
            ._short_ids(
                from_utf8_bytes(RaggedArray(data.values, data.bounds[is_batch_start]))
            )
            .values
        )
        return RaggedArray(
            ids, self._n_bytes.take(ids).cumsum().searchsorted(data.bounds, "right")
        )


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Load the encoder for a vocabulary file. Each worker caches it across tasks."""
    if path.endswith(".model"):
        return SentencePieceEncoder(path)
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (ByteLevelEncoder if ByteLevelEncoder.suits(tokenizer) else JsonEncoder)(
        tokenizer
    )


def _separate_long_texts(
    texts: pa.Array, chunking: ChunkingSettings
) -> tuple[pa.Array, np.ndarray]:
    """Return the texts with any that may exceed a chunk set to empty, and those texts' indices."""
    is_long = pc.binary_length(texts).to_numpy() > chunking.chunk_chars
    return pc.if_else(is_long, "", texts) if is_long.any() else texts, np.flatnonzero(
        is_long
    )


def _start_offsets(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(spans), np.int64)[::2]


def _as_ragged(rows: list) -> RaggedArray:
    values = np.concatenate([[], *rows], dtype=np.uint32, casting="unsafe")
    return RaggedArray.of_lengths(values, [len(row) for row in rows])
