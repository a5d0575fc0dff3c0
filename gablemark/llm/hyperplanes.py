"""Random-hyperplane LSH tables (Charikar, 2002), grouped into families that share a hash prefix.

A vector's bucket in a table encodes which side of each of the table's hyperplanes it lies on. The
hyperplanes shared by a family partition the space into cells, and each of the family's buckets lies
within a single cell. A vector is therefore shuffled only once per family instead of once per table.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np

# Number of hyperplanes per table, in addition to those shared by its family.
PLANES_PER_TABLE = 8

# Assumed cost of shuffling a vector for one more family, relative to searching one table.
_SHUFFLE_COST = 8
_MAX_TABLES = 32

# Vectors and hyperplanes are quantized to integers at this scale. This makes their dot products
# exact, so every task computes the same hash bits.
_SCALE = 2.0**18


@dataclass(frozen=True)
class HashTables:
    """``n_families`` families of ``n_tables`` tables each, with hyperplanes derived from the seed."""

    n_families: int
    n_tables: int
    n_shared_planes: int
    seed: int

    @classmethod
    def cheapest(cls, n_cells: int, threshold: float, recall: float, seed: int) -> Self:
        """Return the lowest-cost configuration that has at least ``n_cells`` cells.

        It achieves ``recall`` for pairs whose cosine similarity equals ``threshold``.
        """
        n_shared = max(n_cells - 1, 0).bit_length()
        bit_match_prob = 1 - math.acos(threshold) / math.pi

        def build_candidate(n_tables: int) -> Self:
            family_recall = bit_match_prob**n_shared * (
                1 - (1 - bit_match_prob**PLANES_PER_TABLE) ** n_tables
            )
            min_families = math.log1p(-recall) / math.log1p(-min(family_recall, recall))
            return cls(math.ceil(min_families), n_tables, n_shared, seed)

        candidates = map(build_candidate, range(1, _MAX_TABLES + 1))
        return min(
            candidates,
            key=lambda config: config.n_families * (_SHUFFLE_COST + config.n_tables),
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id, with one row per family."""
        buckets = (
            self.buckets(unit_vectors, family) for family in range(self.n_families)
        )
        return np.array(
            [first_table >> PLANES_PER_TABLE for first_table, *_ in buckets]
        )

    def buckets(self, unit_vectors: np.ndarray, family: int) -> np.ndarray:
        """Return each vector's bucket id, with one row per table in the family."""
        bits = (
            np.rint(_SCALE * unit_vectors)
            @ _generate_hyperplanes(self, family, unit_vectors.shape[1])
            > 0
        )
        shared_bits, table_bits = np.hsplit(bits, [self.n_shared_planes])
        table_bits = table_bits.reshape(len(bits), self.n_tables, PLANES_PER_TABLE)
        return _pack_bits(shared_bits) << PLANES_PER_TABLE | _pack_bits(table_bits).T


@lru_cache(maxsize=64)
def _generate_hyperplanes(
    tables: HashTables, family: int, dimensions: int
) -> np.ndarray:
    shape = dimensions, tables.n_shared_planes + tables.n_tables * PLANES_PER_TABLE
    return np.rint(
        _SCALE * np.random.default_rng([tables.seed, family]).standard_normal(shape)
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return bits @ (1 << np.arange(bits.shape[-1]))
