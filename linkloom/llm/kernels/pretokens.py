"""Pre-tokenization and cached encoding. Pre-tokens are text spans that a tokenizer never merges across."""

import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from linkloom.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTE_MASK = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

# A batch of this size has few distinct pre-tokens relative to its length.
TOKEN_BATCH_BYTES = 4 << 20

_PRETOKENS_PER_CALL = 256


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pretoken_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts over all byte offsets, including the end offset.

    A pre-token starts at a space or newline after a character known not to be whitespace, and at a full stop or
    comma after an ASCII letter.
    """
    previous = data[:-1]
    current = data[1:]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_start[1:] & (data >= 0x80)) + 1
    is_start[after_multibyte] = ~_UNICODE_SPACE_BYTE_MASK[data[after_multibyte - 2]]
    is_start[1:-1] |= ((current == ord(".")) | (current == ord(","))) & (
        (previous | 0x20) - ord("a") < 26
    )
    return is_start


def split_pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens (mostly words with leading whitespace) and return them with per-text offsets."""
    data, offsets = flatten_bytes(texts)
    is_start = _pretoken_start_mask(data)
    is_start[offsets] = True
    split_points = np.flatnonzero(is_start)
    return binary_array(data, split_points).view(pa.string()), np.searchsorted(
        split_points, offsets
    )


class CachingEncoder:
    """Wraps a byte-level tokenizer with a per-task cache, so only uncached pre-tokens are tokenized."""

    def __init__(self, definition: str, remembered: int = 1_000_000):
        self._tokenizer = load_tokenizer(definition)
        self._remembered = remembered
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._known = pa.array([], pa.string())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and per-text offsets."""
        pretokens, bounds = split_pretokens(texts)
        dict_encoded = pretokens.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        indices = dict_encoded.indices.to_numpy()
        # Gather this batch's token ids first: they fit in the CPU cache, unlike the full pre-token cache.
        batch_ids = self._ids[concat_ranges(starts, lengths)]
        starts = lengths_to_offsets(lengths)[indices]
        lengths = lengths[indices]
        offsets = lengths_to_offsets(lengths)[bounds]
        return np.insert(
            batch_ids[concat_ranges(starts, lengths)], offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _entries(self, distinct_pretokens: pa.Array) -> np.ndarray:
        """Return the cache index of each pre-token, encoding and caching any misses."""
        if len(self._known) > self._remembered:
            # Frequent pre-tokens appear early, so evict the newer half of the cache.
            self._known = self._known[: self._remembered // 2]
            self._offsets = self._offsets[: len(self._known) + 1]
            self._ids = self._ids[: self._offsets[-1]]
        indices = np.full(len(distinct_pretokens) + 1, -1)
        indices[
            pc.index_in(self._known, distinct_pretokens).fill_null(-1).to_numpy()
        ] = np.arange(len(self._known))
        misses = np.flatnonzero(indices[:-1] < 0)
        indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(distinct_pretokens.take(misses))
        return indices[:-1]

    def _learn(self, pretokens: pa.Array) -> None:
        """Encode pre-tokens and add them to the cache.

        Pre-tokens are concatenated into longer strings wherever this preserves their boundaries. The resulting
        token ids are mapped back to pre-tokens by byte length.
        """
        data, offsets = flatten_bytes(pretokens)
        can_concat = _pretoken_start_mask(data)[offsets]
        can_concat[::_PRETOKENS_PER_CALL] = False
        strings = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets[~can_concat].tolist())
        )
        encoded = (
            self._tokenizer.encode_batch_fast([string], add_special_tokens=False)[0].ids
            for string in strings
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        ends = np.searchsorted(token_offsets, offsets[1:])
        if token_offsets[-1] != len(data) or not np.array_equal(
            token_offsets[ends], offsets[1:]
        ):
            raise ValueError(
                "the tokens don't spell out each pre-token, as those of a byte-level tokenizer do"
            )
        self._known = pa.concat_arrays([self._known, pretokens])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
