"""Stream VByte codec: byte-aligned varints whose lengths are stored separately, four per control byte."""

import numpy as np

from linkloom.llm.kernels.arrays import lengths_to_offsets, sliding_integers

# Lookup tables indexed by control byte: the four value lengths (1 to 4 bytes) and their corresponding masks.
_LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1).astype(np.uint8)
_MASKS = np.array([(1 << 8 * length) - 1 for length in range(5)], np.uint32)[_LENGTHS]
_STORED = (np.arange(4) < _LENGTHS[..., None]).reshape(256, 16)
# Values processed per chunk. A multiple of four, so chunks align with control bytes.
_CHUNK_SIZE = 1 << 18


def encode(values: np.ndarray) -> bytes:
    """Encode values as all control bytes followed by the little-endian data, omitting high-order zero bytes.

    The input is zero-padded to a multiple of four values.
    """
    control_bytes, data = [], []
    for start in range(0, len(values), _CHUNK_SIZE):
        chunk = values[start : start + _CHUNK_SIZE].astype("<u4")
        groups = np.pad(chunk, (0, -len(chunk) % 4)).reshape(-1, 4)
        len_codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
        control_bytes.append(
            len_codes[:, 0]
            | len_codes[:, 1] << 2
            | len_codes[:, 2] << 4
            | len_codes[:, 3] << 6
        )
        data.append(
            groups.view(np.uint8)
            .ravel()
            .compress(_STORED.take(control_bytes[-1], axis=0).ravel())
        )
    return b"".join(control_bytes + data)


def decode(encoded: np.ndarray, count: int) -> np.ndarray:
    """Decode the ``count`` values from bytes produced by :func:`encode`."""
    values = np.empty((-(-count // 4), 4), np.uint32)
    control_bytes, data = np.split(encoded, [len(values)])
    for start in range(0, len(control_bytes), _CHUNK_SIZE // 4):
        control_chunk = control_bytes[start : start + _CHUNK_SIZE // 4]
        offsets = lengths_to_offsets(_LENGTHS.take(control_chunk, axis=0).ravel())
        data_chunk, data = np.split(data, [offsets[-1]])
        unmasked = sliding_integers(data_chunk, "<u4").take(offsets[:-1]).reshape(-1, 4)
        values[start : start + len(control_chunk)] = unmasked & _MASKS.take(
            control_chunk, axis=0
        )
    return values.ravel()[:count]
