"""MinHash and SuperMinHash signatures, LSH banding, and exact set intersection sizes."""

import math
from typing import NamedTuple

import numpy as np

from linkloom.llm.kernels.arrays import (
    LOW_32_BITS_MASK,
    duplicate_run_mask,
    mix64,
    parent_indices,
    run_start_mask,
    seeds,
)

_EMPTY = np.iinfo(np.uint64).max
_MATRIX_CELLS = 1 << 22


class Bands(NamedTuple):
    """An LSH scheme with ``count`` bands of ``rows`` values each. Two sets collide if any whole band matches."""

    count: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, hashes: int, miss_rate: float) -> "Bands":
        """Return the most selective banding within ``hashes`` values that meets ``miss_rate`` at ``similarity``."""
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        for rows in range(hashes, 0, -1):
            for count in range(1, hashes // rows + 1):
                if cls(count, rows).miss_rate(similarity) <= miss_rate:
                    return cls(count, rows)
        raise ValueError(
            f"{hashes} hashes can't keep the misses at similarity {similarity} under {miss_rate}"
        )

    @property
    def hashes(self) -> int:
        """The length of the signature."""
        return self.count * self.rows

    def miss_rate(self, similarity: float) -> float:
        """Return the false negative rate: the probability that no band matches at this Jaccard similarity."""
        return (1 - similarity**self.rows) ** self.count

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key per signature and band. Different bands have different keys."""
        return (
            mix64(signatures + seeds(self.hashes))
            .reshape(-1, self.count, self.rows)
            .sum(axis=2)
        )


def minhash(elements: np.ndarray, offsets: np.ndarray, hashes: int) -> np.ndarray:
    """Compute each set's MinHash signature using ``hashes`` independent permutations. Sets must be non-empty."""
    signatures = np.empty((hashes, len(offsets) - 1), np.uint32)
    low = elements.astype(np.uint32)
    high = (elements >> 32).astype(np.uint32)
    for row, multiplier in zip(signatures, seeds(hashes).astype(np.uint32)):
        np.minimum.reduceat(low * multiplier + high, offsets[:-1], out=row)
    return signatures.T


def super_minhash(elements: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """Compute the SuperMinHash signature of each set of distinct elements (Ertl, 2017).

    Each element generates its own permutation of the slots and assigns the candidate value
    ``rank + a random fraction`` to the slot at each rank; each slot keeps its minimum. A single element can't
    supply the minimum for many slots, which lowers the variance of the estimate. All sets advance one rank at a
    time, and a set stops early once every slot is filled, since later ranks only produce larger values.
    """
    signatures = np.full((len(offsets) - 1, slots), _EMPTY, np.uint64)
    set_indices = parent_indices(np.diff(offsets))
    is_incomplete = np.diff(offsets) > 0
    permutations = row_offsets = None
    for rank, seed in enumerate(seeds(slots)):
        random_bits = mix64(elements + seed)
        swap_indices = rank + (
            (random_bits & LOW_32_BITS_MASK) * (slots - rank) >> 32
        ).view(np.int64)
        slot = permutations[row_offsets + swap_indices] if rank else swap_indices
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * slots + slot,
            (rank << 48) | (random_bits >> 16),
        )
        is_incomplete[is_incomplete] = signatures[is_incomplete].max(axis=1) == _EMPTY
        active = np.flatnonzero(is_incomplete[set_indices])
        if not len(active):
            break
        elements = elements[active]
        set_indices = set_indices[active]
        if rank:
            row_offsets = row_offsets[active]
        else:
            # Large sets are complete after the first rank, so permutations are only materialized for small ones.
            permutations = np.tile(
                np.arange(slots, dtype=np.min_scalar_type(slots - 1)), len(active)
            )
            row_offsets = np.arange(len(active)) * slots
        permutations[row_offsets + swap_indices[active]] = permutations[
            row_offsets + rank
        ]
    return signatures


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets indexed by ``left`` and ``right``."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_run_start = run_start_mask(elements[order])
    shared = duplicate_run_mask(is_run_start)
    row = parent_indices([len(members) for members in sets])[order[shared]]
    column = is_run_start[shared].cumsum() - 1
    num_columns = np.count_nonzero(is_run_start[shared])
    chunk_width = math.ceil(_MATRIX_CELLS / len(sets))
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_columns, chunk_width):
        chunk = slice(*np.searchsorted(column, [start, start + chunk_width]))
        membership = np.zeros(
            (len(sets), min(chunk_width, num_columns - start)), np.float32
        )
        membership[row[chunk], column[chunk] - start] = 1
        sizes += (membership[left] @ membership[right].T).astype(np.int64)
    return sizes
