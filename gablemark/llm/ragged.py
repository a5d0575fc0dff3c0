"""A ragged array: variable-length rows stored as one flat array with row offsets."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True, eq=False)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.

    The rows must cover all of ``values``.
    """

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Build a ragged array by splitting ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @cached_property
    def as_bytes(self) -> pa.Array:
        """The rows as an Arrow binary array, so Arrow copies whole rows instead of each value."""
        offsets = self.bounds * self.values.itemsize
        data = np.ascontiguousarray(self.values)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.arange(len(self)).repeat(self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at the given indices, in that order."""
        _, offsets, data = self.as_bytes.take(indices).buffers()
        bounds = (
            np.frombuffer(offsets, np.int64, len(indices) + 1) // self.values.itemsize
        )
        return type(self)(np.frombuffer(data, self.values.dtype, bounds[-1]), bounds)

    def expand(self, mapping: Self) -> Self:
        """Replace each value with ``mapping[value]``, concatenating the results within each row."""
        expanded = mapping.take(self.values)
        return type(self)(expanded.values, expanded.bounds[self.bounds])

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Return the sum of ``table[value]`` over each row's values. Empty rows sum to zero."""
        nonempty_rows = np.flatnonzero(self.lengths)
        indices = self.values.astype(np.intp)
        columns = np.atleast_2d(table.T)
        starts = self.bounds[nonempty_rows]
        sums = np.zeros((len(columns), len(self)), table.dtype)
        for column, total in zip(columns, sums, strict=True):
            total[nonempty_rows] = np.add.reduceat(column[indices], starts)
        return sums.T if table.ndim > 1 else sums[0]

    def tally(self) -> tuple[Self, np.ndarray]:
        """Return each row's distinct values and their counts. Values must fit in 32 bits."""
        pairs, counts = np.unique(self.owners() << 32 | self.values, return_counts=True)
        bounds = pairs.searchsorted(np.arange(len(self) + 1) << 32)
        return type(self)(pairs & 0xFFFFFFFF, bounds), counts
