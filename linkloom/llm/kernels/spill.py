"""Arrays and a priority queue that spill to disk when they exceed their memory budget within a task."""

import os
import tempfile
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np


class SpillManager(NamedTuple):
    """Limits each array or queue to ``memory_bytes`` in memory, processed ``block`` elements at a time.

    The rest spills to anonymous temporary files in ``folder``, which are removed even if the task fails or is killed.
    If ``folder`` is None, everything stays in memory.
    """

    folder: str | None
    memory_bytes: int = 16 << 20
    block: int = 1 << 16

    def fits(self, size: int) -> bool:
        """Return whether ``size`` bytes can stay in memory without spilling."""
        return self.folder is None or size <= self.memory_bytes

    def file(self) -> BinaryIO:
        """Create an anonymous temporary file."""
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, length: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the memory budget."""
        if self.fits(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def blocks(self, length: int) -> list[slice]:
        """Return slices that split an array of ``length`` elements into blocks."""
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


class SpillableBuffer:
    """An append-only array of unknown final length that spills to disk as needed."""

    def __init__(self, spill: SpillManager, dtype: np.dtype | type):
        self._spill, self._dtype = spill, dtype
        self._held, self._file = bytearray(), None

    def append(self, values: np.ndarray) -> None:
        """Append values to the buffer."""
        self._held += np.asarray(values, self._dtype).tobytes()
        if not self._spill.fits(len(self._held)):
            self._file = self._file or self._spill.file()
            self._file.write(self._held)
            self._held.clear()

    def finish(self) -> np.ndarray:
        """Return all values as an array. Nothing may be appended afterwards."""
        buffered, self._held = self._held, None
        if self._file is None:
            return np.frombuffer(buffered, self._dtype)
        with self._file as file:
            file.write(buffered)
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class PriorityQueue:
    """A stable, monotone min-priority queue of integer tuples. Callers must never push below the current key.

    The key is the first field. ``bounds`` partitions the keys into pages, each covering either a single key or
    several keys with less than one block of tuples in total. Each page is a list of runs in memory or on disk.
    """

    def __init__(
        self, spill: SpillManager, bounds: np.ndarray, dtype: type, fields: int
    ):
        self._spill = spill
        self._bounds = bounds
        self._dtype = dtype
        self._fields = fields
        self._held = [deque() for _ in bounds[1:]]
        self._stored = [deque() for _ in bounds[1:]]
        self._pushed_bytes, self._file = 0, None

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue tuples, which must already be sorted by key."""
        offsets = np.searchsorted(tuples[:, 0], self._bounds)
        pages = np.flatnonzero(np.diff(offsets))
        for page, start, end in zip(
            pages.tolist(), offsets[pages].tolist(), offsets[pages + 1].tolist()
        ):
            self._held[page].append(tuples[start:end])
        self._pushed_bytes += tuples.nbytes
        if not self._spill.fits(self._pushed_bytes):
            self._write_out()

    def _write_out(self) -> None:
        self._file = self._file or self._spill.file()
        for buffered, spilled in zip(self._held, self._stored):
            while buffered:
                spilled.append(
                    (self._file.tell(), self._file.write(self._take(buffered)))
                )
        self._file.flush()
        self._pushed_bytes = 0

    def _take(self, buffered: deque, spilled: deque | tuple = ()) -> np.ndarray:
        """Pop and concatenate a page's oldest runs until they fill a block or the page is empty."""
        runs, count = [], 0
        while (spilled or buffered) and count < self._spill.block:
            if spilled:
                offset, size = spilled.popleft()
                data = os.pread(self._file.fileno(), size, offset)
                runs.append(np.frombuffer(data, self._dtype).reshape(-1, self._fields))
            else:
                runs.append(buffered.popleft())
            count += len(runs[-1])
        return np.concatenate(runs)

    def drain(self) -> Iterator[tuple[np.ndarray, range]]:
        """Pop each page's tuples in FIFO blocks, along with its key range. Pushing while draining is allowed."""
        try:
            for page, (buffered, spilled) in enumerate(zip(self._held, self._stored)):
                while spilled or buffered:
                    yield self._take(buffered, spilled), range(
                        *self._bounds[page : page + 2]
                    )
        finally:
            if self._file:
                self._file.close()
