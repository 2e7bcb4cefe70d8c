"""Suffix array and LCP array construction by external induced sorting (after Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* if it sorts before the next one, and *L-type* otherwise. An *LMS* (leftmost S-type) suffix,
or *seed*, is an S-type suffix that follows an L-type one. Once the LMS suffixes are sorted, an ascending scan
induces all L-type suffixes and a descending scan all S-type ones: each suffix popped from a priority queue pushes
its predecessor in the text. The LMS suffixes are sorted by naming each LMS substring with its rank and recursively
sorting the suffixes of the resulting reduced text.

Queues hold (key, position, LCP) tuples, where LCP is the length of the longest common prefix with the previous
tuple's suffix. Queues and arrays spill to disk and are processed in blocks, so memory doesn't grow with the text.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from linkloom.llm.kernels.arrays import (
    duplicate_run_mask,
    run_start_mask,
    stable_argsort,
)
from linkloom.llm.kernels.spill import PriorityQueue, SpillManager, SpillableBuffer

# Suffix positions, and the LCP of each suffix with the previous one.
Suffixes = tuple[np.ndarray, np.ndarray]


def suffix_array(
    text: np.ndarray, alphabet: int, limit: int, spill: SpillManager
) -> Suffixes:
    """Return the suffix array and LCP array of ``text``, with LCP values capped at ``limit``.

    Symbols must be less than ``alphabet``. The text must end with the sentinel 0, which may not occur elsewhere.
    """
    if len(text) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.uint8)
    level = _RecursionLevel(text, alphabet, spill)
    reduced_text, num_distinct = level.name_seeds()
    if num_distinct < len(reduced_text):
        order, common = suffix_array(reduced_text, num_distinct, limit, spill)
    else:
        order = spill.zeros(num_distinct, level.index)
        common = spill.zeros(num_distinct, np.uint8)
        for block in spill.blocks(num_distinct):
            order[reduced_text[block]] = np.arange(block.start, block.stop)
    return level.induce(level.sorted_seeds(order, common, limit), limit)


class _RecursionLevel:
    """State for one recursion level. A position's code is twice its symbol, plus 1 if its suffix is S-type."""

    def __init__(self, text: np.ndarray, alphabet: int, spill: SpillManager):
        self.text = text
        self.spill = spill
        self.top_code = 2 * alphabet - 1
        self.index = np.int32 if max(len(text), self.top_code) < 2**31 else np.int64
        self.codes = spill.zeros(
            len(text), np.int16 if self.top_code < 2**15 else self.index
        )
        self.codes[-1] = 1
        for block in reversed(spill.blocks(len(text) - 1)):
            symbols = text[block]
            next_symbols = text[1:][block]
            mismatches = np.where(
                symbols != next_symbols, np.arange(len(symbols)), len(symbols)
            )
            next_mismatch = np.minimum.accumulate(mismatches[::-1])[::-1]
            is_s_type = np.append(symbols < next_symbols, self.codes[block.stop] & 1)[
                next_mismatch
            ]
            self.codes[block] = 2 * symbols.astype(self.codes.dtype) + is_s_type
        seeds = SpillableBuffer(spill, self.index)
        for block in spill.blocks(len(text) - 1):
            seeds.append(
                block.start
                + 1
                + np.flatnonzero(self.codes[1:][block] & ~self.codes[block] & 1)
            )
        self.seeds = seeds.finish()
        self.bounds = self._page_bounds()

    def _page_bounds(self) -> np.ndarray:
        """Partition the codes into pages, isolating each code at which the running count crosses a block boundary."""
        counts = self.spill.zeros(self.top_code + 1, np.int64)
        for block in self.spill.blocks(len(self.codes)):
            np.add.at(counts, self.codes[block], 1)
        bounds, total = [[0, len(counts)]], 0
        for block in self.spill.blocks(len(counts)):
            cumulative = total + counts[block].cumsum()
            crosses_boundary = (
                cumulative // self.spill.block
                > (cumulative - counts[block]) // self.spill.block
            )
            bounds += [
                block.start + np.flatnonzero(crosses_boundary) + side for side in (0, 1)
            ]
            total = cumulative[-1]
        return np.unique(np.concatenate(bounds)).astype(self.index)

    def compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        min_lcp: np.ndarray,
        limit: np.ndarray | int,
    ) -> np.ndarray:
        """Return the LCP of each suffix pair, up to ``limit``, given that the first ``min_lcp`` symbols match."""
        common = min_lcp.astype(np.int64)
        limit = np.broadcast_to(limit, min_lcp.shape)
        active = np.flatnonzero((common < limit) & (left != right))
        while len(active):
            depth = common[active]
            active = active[
                self.text[left[active] + depth] == self.text[right[active] + depth]
            ]
            common[active] += 1
            active = active[common[active] < limit[active]]
        return common

    def name_seeds(self) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct LMS substrings."""
        blocks = self.spill.blocks(len(self.seeds))
        seed_lookup = self.spill.zeros(len(self.text) // 2 + 1, self.index)
        for block in blocks:
            seed_lookup[self.seeds[block] >> 1] = np.arange(block.start, block.stop)
        # Inducing from seeds in any order sorts them by their LMS substrings.
        order, _ = self.induce(
            ((self.seeds[block], np.zeros_like(self.seeds[block])) for block in blocks),
            0,
        )
        ranks = self.spill.zeros(len(self.seeds), self.index)
        rank = 0
        last_seed = order[:1]
        for block in self.spill.blocks(len(order) - 1):
            positions = order[1:][block]
            positions = np.append(
                last_seed,
                positions[self.codes[positions] & ~self.codes[positions - 1] & 1 == 1],
            )
            seed_indices = seed_lookup[positions >> 1]
            lengths = self.seeds.take(seed_indices + 1, mode="clip") - positions + 1
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            is_distinct = (
                self.compare(
                    positions[:-1], positions[1:], np.zeros_like(limits), limits
                )
                < lengths[1:]
            )
            ranks[seed_indices[1:]] = rank + is_distinct.cumsum()
            rank = rank + int(is_distinct.sum())
            last_seed = positions[-1:]
        return ranks, rank + 1

    def sorted_seeds(
        self, order: np.ndarray, reduced_lcp: np.ndarray, limit: int
    ) -> Iterator[Suffixes]:
        """Map the reduced text's suffix array and LCP array back to seed positions and LCPs in this text."""
        last_seed = self.seeds[-1:]
        for block in self.spill.blocks(len(order)):
            positions = self.seeds[order[block]]
            min_lcp = np.minimum(
                self.seeds[order[block] + reduced_lcp[block]] - positions, limit
            )
            yield positions, self.compare(
                np.append(last_seed, positions[:-1]), positions, min_lcp, limit
            )
            last_seed = positions[-1:]

    def induce(self, seeds: Iterable[Suffixes], limit: int) -> Suffixes:
        """Induce the order and LCPs of all suffixes from the given order of the seeds."""
        lcp_dtype = np.min_scalar_type(limit)
        order = self.spill.zeros(len(self.text), self.index)
        common = self.spill.zeros(len(self.text) + 1, lcp_dtype)
        end = 0
        for positions, block_lcp in _InductionScan(self, limit, descending=False).run(
            seeds
        ):
            l_type = np.flatnonzero(self.codes[positions] & 1 == 0)
            start, end = end, end + len(l_type)
            order[start:end], common[start:end] = positions[l_type], block_lcp[l_type]
        # In reverse, each LCP is relative to the next suffix. The scan enqueues all its input before yielding.
        l_suffixes = (
            (order[block][::-1], common[1:][block][::-1])
            for block in reversed(self.spill.blocks(end))
        )
        start = len(order)
        for positions, block_lcp in _InductionScan(self, limit, descending=True).run(
            l_suffixes
        ):
            start, end = start - len(positions), start
            order[start:end], common[1:][start:end] = positions[::-1], block_lcp[::-1]
        return order, common[:-1]


class _InductionScan:
    """A single induction pass over a priority queue. In both directions, induced suffixes have even keys.

    An LCP of 0 means the tuple had no neighbour with the same key when pushed, so its LCP is computed when popped.
    """

    def __init__(self, level: _RecursionLevel, limit: int, descending: bool):
        self.level = level
        self.limit = limit
        self.descending = descending
        bounds = level.top_code + 1 - level.bounds[::-1] if descending else level.bounds
        self.queue = PriorityQueue(level.spill, bounds, level.index, fields=3)

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        codes = self.level.codes.take(positions)
        return self.level.top_code - codes if self.descending else codes

    def _push(self, *fields: np.ndarray) -> None:
        self.queue.push(np.stack(fields, axis=1, dtype=self.level.index))

    def run(self, suffixes: Iterable[Suffixes]) -> Iterator[Suffixes]:
        """Yield the input suffixes and all suffixes induced from them, in scan order."""
        for positions, common in suffixes:
            keys = self._keys(positions)
            order = stable_argsort(keys)
            self._push(keys[order], positions[order], common[order])
        last_position = len(self.level.text) - 1
        for tuples, page in self.queue.drain():
            keys, positions, common = tuples.T
            if len(page) > 1:
                positions, common = self._settle_page(
                    keys, positions, common, page.stop
                )
            if self.limit:
                missing = np.flatnonzero(common == 0)
                neighbours = np.where(
                    missing > 0, positions[missing - 1], last_position
                )
                common = common.astype(np.min_scalar_type(self.limit + 1))
                common[missing] = self.level.compare(
                    neighbours, positions[missing], common[missing], self.limit
                )
            self._push_preceding(
                positions, common, page.stop if len(page) > 1 else page.start
            )
            last_position = positions[-1]
            yield positions, common

    def _push_preceding(
        self, positions: np.ndarray, common: np.ndarray, min_key: int
    ) -> None:
        """Push induced predecessors. For equal keys, the LCP is 1 plus the minimum LCP between the source suffixes."""
        keys = self._keys(positions - 1)
        sources = np.flatnonzero((keys & 1 == 0) & (keys >= min_key))
        sources = sources[stable_argsort(keys[sources])]
        keys = keys[sources]
        induced_lcp = np.zeros(len(sources), common.dtype)
        if self.limit and len(repeats := np.flatnonzero(~run_start_mask(keys))):
            source_lcp = _range_minima(
                common, sources[repeats - 1] + 1, sources[repeats] + 1
            )
            induced_lcp[repeats] = np.minimum(source_lcp + 1, self.limit)
        self._push(keys, (positions[sources] - 1) % len(self.level.text), induced_lcp)

    def _settle_page(
        self, keys: np.ndarray, positions: np.ndarray, common: np.ndarray, stop_key: int
    ) -> Suffixes:
        """Sort a multi-key page in memory, including the suffixes induced within the same page."""
        num_queued, start = len(keys), 0
        chains = [(keys, positions, np.arange(num_queued))]
        while len(frontier := chains[-1][1]):
            keys = self._keys(frontier - 1)
            in_page = np.flatnonzero((keys & 1 == 0) & (keys < stop_key))
            chains.append(
                (
                    keys[in_page],
                    (frontier[in_page] - 1) % len(self.level.text),
                    start + in_page,
                )
            )
            start += len(frontier)
        keys, positions, sources = map(np.concatenate, zip(*chains))
        order = _order_by_source(keys, sources, num_queued)
        return positions[order], np.pad(common, (0, len(order) - num_queued))[order]


def _order_by_source(
    keys: np.ndarray, sources: np.ndarray, num_queued: int
) -> np.ndarray:
    """Argsort tuples by key. On ties, the first ``num_queued`` keep their order and the rest follow by source rank."""
    order = stable_argsort(keys)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    unresolved = np.flatnonzero(order >= num_queued)
    keys = keys[order[unresolved]]
    while len(unresolved):
        is_run_start = run_start_mask(keys)
        rank[order[unresolved]] = np.maximum.accumulate(unresolved * is_run_start)
        unresolved = unresolved[duplicate_run_mask(is_run_start)]
        tied = order[unresolved]
        keys = rank[tied] * len(order) + rank[sources[tied]]
        key_order = np.argsort(keys)
        order[unresolved], keys = tied[key_order], keys[key_order]
        # Pointer doubling: the next iteration compares remaining ties twice as far along their source chains.
        sources[tied] = sources[sources[tied]]
    return order


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over ``[start, end)`` using a sparse table."""
    powers = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty((powers.max() + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(len(table) - 1):
        half = 1 << power
        np.minimum(
            table[power, :-half], table[power, half:], out=table[power + 1, :-half]
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << powers))
    )
