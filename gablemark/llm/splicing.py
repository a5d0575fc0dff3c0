"""Tokenize a long text in overlapping chunks, producing the same ids as encoding it in one pass.

A tokenizer first splits a text into words, with a few characters of lookahead and no lookbehind,
and then encodes each word independently. A chunk that starts at a true word boundary therefore has
correct boundaries up to a margin before its end. If the next chunk, which may start anywhere,
shares one of those boundaries, the two are aligned there and its later boundaries are correct too.
By induction from the start of the text, splicing at such shared boundaries is exact.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Chunk(NamedTuple):
    """A chunk's token ``ids``, with the character offset and token index where each word starts."""

    ids: np.ndarray
    word_offsets: np.ndarray
    word_tokens: np.ndarray


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunk size and initial overlap for encoding texts longer than ``chunk_chars``."""

    chunk_chars: int = 16_384
    overlap_chars: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.overlap_chars <= self.chunk_chars:
            raise ValueError("overlap_chars must lie between 1 and chunk_chars")


def encode_in_chunks(
    text: str, encode: Callable[[str], Chunk], margin: int, chunking: ChunkingSettings
) -> Iterator[np.ndarray]:
    """Yield the text's token ids, one chunk at a time.

    Word boundaries within ``margin`` characters of a chunk edge are unreliable and ignored. If two
    chunks have no splice point, as inside a very long word, their overlap doubles until one is
    found or the text ends.
    """

    def encode_span(start: int, end: int) -> Chunk:
        chunk = encode(text[start:end])
        return chunk._replace(word_offsets=chunk.word_offsets + start)

    start, first_token, split_offset, overlap = (
        0,
        0,
        chunking.chunk_chars,
        chunking.overlap_chars,
    )
    left = encode_span(start, split_offset + overlap)
    while split_offset + overlap < len(text):
        next_split_offset = split_offset + max(overlap, chunking.chunk_chars)
        right = encode_span(split_offset, next_split_offset + chunking.overlap_chars)
        if splice_point := _find_splice_point(
            left, right, split_offset + margin, split_offset + overlap - margin
        ):
            yield left.ids[first_token : splice_point[0]]
            left, start, first_token = right, split_offset, splice_point[1]
            split_offset = next_split_offset
            overlap = chunking.overlap_chars
        else:
            overlap *= 2
            left = encode_span(start, split_offset + overlap)
    yield left.ids[first_token:]


def _find_splice_point(
    left: Chunk, right: Chunk, min_offset: int, max_offset: int
) -> tuple[int, int] | None:
    """Return each chunk's token index at their last shared word boundary in the offset range.

    As a sanity check on the tokenizer, both chunks must have the same ids between the last two
    shared boundaries. Return ``None`` if they differ or there are fewer than two such boundaries.
    """
    offsets, left_indices, right_indices = np.intersect1d(
        left.word_offsets, right.word_offsets, return_indices=True
    )
    last_shared = np.flatnonzero((min_offset <= offsets) & (offsets <= max_offset))[-2:]
    if len(last_shared) < 2:
        return None
    left_start, left_end = left.word_tokens[left_indices[last_shared]]
    right_start, right_end = right.word_tokens[right_indices[last_shared]]
    is_aligned = np.array_equal(
        left.ids[left_start:left_end], right.ids[right_start:right_end]
    )
    return (left_end, right_end) if is_aligned else None
