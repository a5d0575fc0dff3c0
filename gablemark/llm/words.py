"""Word tokenization for batches of texts. Per-word features are computed once per distinct word."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gablemark.llm.ragged import RaggedArray

_GAP, _DIGIT_OR_MARK, _LETTER = range(3)
_MAX_MARK_CODE_POINT = 0x1FFFF
_WORD_BATCH_SIZE = 4096

# Fibonacci hashing multipliers (odd, well-mixed bits): 2**64 and 2**32 divided by the golden ratio.
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the texts' UTF-8 bytes. The texts must not be null."""
    _, offsets, data = (strings := texts.cast(pa.large_string())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def from_utf8_bytes(rows: RaggedArray) -> pa.Array:
    """Convert rows of UTF-8 bytes to an Arrow string array. The inverse of ``to_utf8_bytes``."""
    buffers = pa.py_buffer(rows.bounds), pa.py_buffer(rows.values)
    return pa.LargeStringArray.from_buffers(len(rows), *buffers)


def find_segment_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets in UTF-8 text that are guaranteed word boundaries.

    An offset is marked where a space or line feed follows a visible character, or where a comma or
    period follows a-z. Non-ASCII whitespace has the lead byte C2 or E1 to E3, so no character with
    one of those lead bytes counts as visible.
    """
    before = data[:-1]
    after = data[1:]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (before > ord(" "))
    starts[2:] &= before != 0xC2
    starts[3:] &= ~_is_between(data[:-2], b"\xe1\xe3")
    starts[1:-1] |= ((after == ord(",")) | (after == ord("."))) & _is_between(
        before, b"az"
    )
    return starts


@dataclass(frozen=True, eq=False)
class Segments:
    """Texts split by ``find_segment_starts``, dictionary-encoded as indices into ``distinct``."""

    texts: pa.Array
    distinct: pa.Array
    of_texts: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split the texts into segments, preserving every byte."""
        data = to_utf8_bytes(texts)
        starts = find_segment_starts(data.values)
        starts[data.bounds] = True
        offsets = np.flatnonzero(starts)
        encoded = from_utf8_bytes(RaggedArray(data.values, offsets)).dictionary_encode()
        segment_ids = RaggedArray(
            encoded.indices.to_numpy(), offsets.searchsorted(data.bounds)
        )
        return cls(texts, encoded.dictionary, segment_ids)


@dataclass(frozen=True, eq=False)
class TokenizedTexts:
    """Texts tokenized into words: lowercased runs of letters, digits and combining marks.

    Each row of ``of_texts`` holds one text's word ids. For each word id, ``spellings`` holds the
    code points and ``hashes`` a 64-bit hash that is stable across batches.
    """

    spellings: RaggedArray
    hashes: np.ndarray
    of_texts: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize the texts, which must not be null."""
        return cls.within(Segments.of(texts))

    @classmethod
    def within(cls, segments: Segments) -> Self:
        """Tokenize texts that are already split into segments."""
        lowered = pc.utf8_lower(segments.distinct)
        code_points = np.frombuffer(
            str(to_utf8_bytes(lowered).values, "utf-8").encode("utf-32-le"), np.uint32
        )
        bounds = RaggedArray.of_lengths(
            code_points, pc.utf8_length(lowered).to_numpy()
        ).bounds
        is_word_char = _build_char_class_table().take(code_points) != _GAP
        follows_word_char = np.concatenate([[False], is_word_char])
        follows_word_char[bounds] = False
        is_word_start = is_word_char & ~follows_word_char[:-1]

        tokens = RaggedArray(
            code_points[is_word_char],
            np.flatnonzero(np.append(is_word_start[is_word_char], True)),
        )
        encoded = pa.array(_hash_words(tokens)).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        token_idx_by_word = np.zeros(len(encoded.dictionary), np.int64)
        token_idx_by_word[word_ids] = np.arange(len(word_ids))
        segment_word_ids = RaggedArray(
            word_ids, np.flatnonzero(is_word_start).searchsorted(bounds)
        )
        text_word_ids = segments.of_texts.expand(segment_word_ids)
        return cls(
            tokens.take(token_idx_by_word), encoded.dictionary.to_numpy(), text_word_ids
        )

    def slots(self, bits: int) -> np.ndarray:
        """Return each word's bucket index in a hash table of ``2**bits`` rows."""
        return (self.hashes >> np.uint64(64 - bits)).astype(np.intp)

    def have_letters(self) -> np.ndarray:
        """Return a mask of the words that contain at least one letter."""
        is_letter = _build_char_class_table().take(self.spellings.values) == _LETTER
        return np.logical_or.reduceat(is_letter, self.spellings.bounds[:-1])

    def subwords(self, sizes: Sequence[int], bits: int) -> RaggedArray:
        """Return the hash buckets of each word's character n-grams, space-padding both word ends."""
        word_ids = np.arange(len(self.spellings))
        batches = np.array_split(word_ids, len(word_ids) // _WORD_BATCH_SIZE + 1)
        batch_buckets = [
            _subword_buckets(self.spellings.take(batch), sizes, bits)
            for batch in batches
        ]
        counts = sum(np.maximum(self.spellings.lengths + 3 - size, 0) for size in sizes)
        return RaggedArray.of_lengths(np.concatenate(batch_buckets), counts)


def _subword_buckets(words: RaggedArray, sizes: Sequence[int], bits: int) -> np.ndarray:
    widths = words.lengths + 2
    total = int(widths.sum())
    remaining = (widths.cumsum().repeat(widths) - np.arange(total)).astype(np.int32)
    padded = np.full(total + max(sizes), ord(" "), np.uint32)
    padded[:total][(remaining > 1) & (remaining < widths.repeat(widths))] = words.values

    buckets = np.empty((total, len(sizes)), np.int32)
    hashes = np.zeros(total, np.uint32)
    for size in range(1, max(sizes) + 1):
        hashes = (
            (hashes ^ hashes >> 15) + padded[size - 1 : size - 1 + total]
        ) * _HASH_MULTIPLIER_32
        if size in sizes:
            buckets[:, sizes.index(size)] = hashes >> (32 - bits)
    return buckets[np.stack([remaining >= size for size in sizes], axis=1)]


def _is_between(data: np.ndarray, byte_range: bytes) -> np.ndarray:
    low, high = byte_range
    return data - np.uint8(low) <= high - low


def _hash_words(words: RaggedArray) -> np.ndarray:
    """Hash each word by summing the hashes of its (position, code point) pairs."""
    pairs = (
        np.arange(len(words.values)) - words.bounds[:-1].repeat(words.lengths)
    ).view(np.uint64)
    pairs <<= np.uint64(32)
    pairs |= words.values
    for _ in range(2):
        pairs *= _HASH_MULTIPLIER_64
        pairs ^= pairs >> np.uint64(29)
    return np.add.reduceat(pairs, words.bounds[:-1])


@cache
def _build_char_class_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    classes = np.where(np.strings.isalnum(characters), _DIGIT_OR_MARK, _GAP).astype(
        np.uint8
    )
    marks = [
        code
        for code in range(_MAX_MARK_CODE_POINT)
        if unicodedata.category(chr(code))[0] == "M"
    ]
    classes[marks] = _DIGIT_OR_MARK
    classes[np.strings.isalpha(characters)] = _LETTER
    return classes
