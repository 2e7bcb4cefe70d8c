"""Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

import numpy as np


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return each point's Hilbert index. ``coordinates`` has shape (dimension, point) and values below ``2**bits``."""
    axes = coordinates.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            # Within the sub-cube containing a point, the curve is either reflected or has two axes swapped.
            in_upper_half = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_bits_mask * (1 - in_upper_half)
            axes[0] ^= swap_bits | low_bits_mask * in_upper_half
            axis ^= swap_bits
    # The interleaved bits are the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
