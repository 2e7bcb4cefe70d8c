"""Array routines that the graph operators run inside a task, on one block of edges of bounded size."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

BLOCK_BYTES = 128 * 1024 * 1024

# The routines travel with their tasks, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """For vertices numbered below ``size``, the smallest number that each is connected to."""
    label = np.arange(size)
    while len(src):
        np.minimum.at(label, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(shortcut := label[label], label):
            label = shortcut
        apart = label[src] != label[dst]
        src, dst = label[src[apart]], label[dst[apart]]
    return label


def block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each vertex to the lowest-ranked vertex it is connected to, within blocks of ``BLOCK_BYTES``."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield _find_component_roots(pa.Table.from_batches(held))
            held, size = [], 0
    if held:
        yield _find_component_roots(pa.Table.from_batches(held))


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    src, dst, names = _encode_vertices(edges)
    rank = np.empty(len(names), np.int64)
    rank[src], rank[dst] = edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()
    by_rank = np.argsort(rank, kind="stable")
    place = np.argsort(by_rank)
    names = names.take(by_rank)
    roots = label_components(place[src], place[dst], len(names))
    return pa.record_batch({"vertex": names, "root": names.take(roots)})


def _encode_vertices(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Both ends of the edges as positions in an array of the distinct vertices, and that array."""
    ends = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    return *np.split(ends.indices.to_numpy(), 2), ends.dictionary


class _AdjacencyIndex:
    """An index of undirected edges, so that a step costs only as much as the vertices it starts from."""

    def __init__(self, src: np.ndarray, dst: np.ndarray):
        tails = np.concatenate([src, dst])
        heads = np.concatenate([dst, src])
        self.degree = np.bincount(tails)
        self._heads = heads[np.argsort(tails)]
        self._past_last = np.cumsum(self.degree)

    def of(self, vertices: np.ndarray) -> np.ndarray:
        """The neighbours of the first vertex, then those of the second, and so on."""
        fanout = self.degree[vertices]
        shift = (self._past_last[vertices] - fanout.cumsum()).repeat(fanout)
        return self._heads[shift + np.arange(len(shift))]


def spread_origins(edges: pa.Table) -> pa.Table:
    """Search breadth first from the ends with a ``src_origin`` or ``dst_origin``; the smallest origin wins a tie."""
    src, dst, names = _encode_vertices(edges)
    neighbours = _AdjacencyIndex(src, dst)
    given = pa.concat_arrays(edges["src_origin"].chunks + edges["dst_origin"].chunks)
    origins = given.drop_null().unique().sort()
    best = np.empty(len(names), np.int64)
    best[np.concatenate([src, dst])] = (
        pc.index_in(given, origins).fill_null(len(origins)).to_numpy()
    )
    distance = np.where(best < len(origins), 0, -1).astype(np.int32)

    frontier, step = np.flatnonzero(distance == 0), 0
    while len(frontier):
        step += 1
        heads = neighbours.of(frontier)
        offers = best[frontier].repeat(neighbours.degree[frontier])
        fresh = distance[heads] < 0
        np.minimum.at(best, heads[fresh], offers[fresh])
        frontier = np.unique(heads[fresh])
        distance[frontier] = step
    found = np.flatnonzero(distance > 0)
    return pa.table(
        {
            "vertex": names.take(found),
            "origin": origins.take(best[found]),
            "distance": distance[found],
        }
    )


def prune_to_k_core(edges: pa.Table, min_degree: int) -> pa.Table:
    """Drop the edges of vertices with fewer than ``min_degree`` edges, until none is left to drop."""
    src, dst, _ = _encode_vertices(edges)
    neighbours = _AdjacencyIndex(src, dst)
    degree = neighbours.degree.copy()
    kept = degree >= min_degree
    dropped = np.flatnonzero(~kept)
    while len(dropped):
        losers = neighbours.of(dropped)
        np.subtract.at(degree, losers, 1)
        dropped = np.unique(losers[kept[losers] & (degree[losers] < min_degree)])
        kept[dropped] = False
    return edges.select(["src", "dst"]).filter(kept[src] & kept[dst])
