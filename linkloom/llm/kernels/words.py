"""Word tokenization and shingling for batches of texts, with words stored as byte ranges and 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from linkloom.llm.kernels.arrays import (
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    sliding_integers,
)

# Lookup tables marking which bytes count as word characters. Non-ASCII bytes always do.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256))

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class TokenizedTexts:
    """A batch of texts split into ASCII-lowercased words, indexed consecutively across the batch.

    Text ``t`` has ``counts[t]`` words, starting at index ``first[t]``. Word ``w`` is ``data[starts[w]:ends[w]]``,
    and text ``t`` starts at byte ``text_starts[t]`` of ``data``.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = NOT_SPACE):
        data, offsets = flatten_bytes(texts)
        self.data = data.tobytes().lower()
        self.text_starts = offsets[:-1]
        is_word_byte = np.frombuffer(self.data.translate(alphabet), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        bounds = np.searchsorted(self.starts, offsets)
        self.first = bounds[:-1]
        self.counts = np.diff(bounds)
        self._sums = _prefix_sums(
            self._word_hashes() * np.full(len(self), _HASH_BASE, np.uint64).cumprod()
        )
        self._unshift = np.full(len(self), _HASH_BASE_INVERSE, np.uint64).cumprod()

    def __len__(self) -> int:
        return len(self.starts)

    def _word_hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks, mixing in each chunk's distance from the end of the word."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        bounds = lengths_to_offsets(chunk_counts)
        offsets = (self.starts - 8 * bounds[:-1]).repeat(chunk_counts) + 8 * np.arange(
            bounds[-1]
        )
        remaining = (self.ends.repeat(chunk_counts) - offsets).view(np.uint64)
        chunks = sliding_integers(np.frombuffer(self.data, np.uint8), "<u8")[
            offsets
        ] << (64 - 8 * np.minimum(remaining, 8))
        return np.diff(_prefix_sums(mix64(mix64(chunks) + remaining))[bounds])

    def hashes(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash the ``length`` words beginning at each word index in ``starts``, ignoring separators."""
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts]
        )

    def grams(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` words, including those that cross text boundaries."""
        return self.hashes(np.arange(len(self) - length + 1), length)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that lies within a single text."""
        return concat_ranges(self.first, np.maximum(self.counts - length + 1, 0))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def shingles(
        self, starts: np.ndarray, counts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of word spans and per-span offsets.

        A non-empty span shorter than ``size`` produces a single shingle.
        """
        num_shingles = np.maximum(counts - size + 1, counts > 0)
        return self.hashes(
            concat_ranges(starts, num_shingles),
            np.minimum(counts, size).repeat(num_shingles),
        ), lengths_to_offsets(num_shingles)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), values.cumsum()])


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes, deduplicated within each text, and per-text offsets."""
    words = TokenizedTexts(texts)
    hashes, offsets = words.shingles(words.first, words.counts, size)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = run_start_mask(hashes)
    is_run_start[offsets[offsets < len(hashes)]] = True
    return hashes[is_run_start], lengths_to_offsets(is_run_start)[offsets]
