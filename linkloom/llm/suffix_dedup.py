"""Exact substring deduplication using per-shard suffix arrays built by external induced sorting.

A *window* is a substring of ``min_bytes`` bytes. To sort shards independently, identical windows must be
co-located in the same shard:

1. A window's *anchor* is a long, content-defined substring, so identical windows have identical anchors. Anchors
   are counted across the corpus, and windows whose anchor occurs in only one document are known to be unique.
2. Every other anchor gets a *route*, a partition key derived from one text that contains it. Adjacent windows
   usually share a route, so they are shuffled together as a *piece* of text. Identical pieces are deduplicated.
3. Each shard sorts the suffixes of its pieces. Identical windows are then adjacent and share a long common prefix,
   which identifies the first document containing each window.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from linkloom.llm.corpus import (
    select_binary_text,
    deduplicate_and_measure,
    deduplicate_by_id,
)
from linkloom.llm.kernels.arrays import (
    LOW_32_BITS_MASK,
    binary_array,
    flatten_bytes,
    list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    seeds,
    split_batches,
    sliding_integers,
    sliding_argmin,
)
from linkloom.llm.kernels.induced_sort import suffix_array
from linkloom.llm.kernels.parcels import MESSAGE_SCHEMA, pack_records, unpack_records
from linkloom.llm.kernels.spill import SpillManager, SpillableBuffer
from linkloom.llm.shuffles import salted_join
from linkloom.llm.spans import remove_spans, merge_spans
from linkloom.operators.skew import skew_join
from linkloom.sources import filesystem
from linkloom.sources.workspace import keeping_only_result, materialize, shared_folder

# About one in this many anchors starts a new piece. Boundaries are content-defined, so near-duplicates share
# most of their pieces.
ANCHORS_PER_PIECE = 16
LONG_PIECE_BYTES = 1024

# The lowest bit of a route flags an anchor that occurs in at least two documents.
_ANCHOR_ROUTE_DTYPE = np.dtype([("anchor", "<u4"), ("route", "<u4")])
_RUNS_SCHEMA = "piece binary, copies long, runs array<struct<start: long, end: long, first_doc: long>>"
# In a shard's text, 0 is the end sentinel and 1 terminates a piece. Byte values are shifted past both.
_PIECE_END, _SHIFT = 1, 2


class PartitionSizes(NamedTuple):
    """Bytes of text per document ``chunk``, ``block`` of chunks and ``shard``. These do not affect the result."""

    chunk: int = 256 << 10
    block: int = 4 << 20
    shard: int = 4 << 20


def create_shared_spill(spark: SparkSession) -> SpillManager:
    """Spill to the shared folder if it is mounted. With an object store, the size-bounded shards stay in memory."""
    folder = filesystem.qualify_path(spark, shared_folder(spark))
    if not folder.startswith("file:"):
        return SpillManager(None)
    filesystem.make_folder(spark, folder)
    return SpillManager(filesystem.strip_scheme(spark, folder))


@keeping_only_result
def repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    sizes: PartitionSizes = PartitionSizes(),
    spill: SpillManager | None = None,
) -> DataFrame:
    """Return the sorted, maximal ``spans`` of duplicate UTF-8 bytes for each document that repeats earlier text.

    A byte is a duplicate if it lies in a substring of ``min_bytes`` bytes that also occurs in a document with a
    smaller ``doc_id``. Substrings never cross document boundaries and are matched against the original input.
    The first of several identical texts is therefore preserved, as are repeats within a single document. Texts
    that are null, empty or shorter than ``min_bytes`` have no spans.

    Long texts are not truncated, rows are deduplicated by id, rows with a null id are dropped, other columns are
    ignored, and empty input gives an empty result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    corpus = deduplicate_and_measure(docs)
    spill = spill or create_shared_spill(docs.sparkSession)
    occurrences = materialize(
        _find_candidate_pieces(
            select_binary_text(corpus.rows),
            corpus.parts(sizes.block),
            min_bytes,
            sizes.chunk,
        )
    )
    pieces = materialize(_deduplicate_pieces(occurrences))
    route_sizes = pieces.groupBy("route").agg(F.sum(length("piece")).alias("bytes"))
    total_bytes, max_route_bytes = (
        route_sizes.agg(F.sum("bytes"), F.max("bytes")).fillna(0).first()
    )
    find_runs = partial(
        _find_first_occurrences,
        min_bytes=min_bytes,
        shard_bytes=sizes.shard,
        spill=spill,
    )
    if max_route_bytes <= sizes.shard:
        runs = find_runs(pieces, total_bytes)
    else:
        # A passage that occurs in many different contexts skews its route. Partition such routes by window instead.
        skewed_routes = route_sizes.filter(col("bytes") > sizes.shard)
        windows = _explode_windows(
            skew_join(pieces, skewed_routes, "route", "semi"), min_bytes
        )
        unique_windows = materialize(_deduplicate_pieces(windows))
        skewed_runs = _locate_runs(
            windows, find_runs(unique_windows, unique_windows.count() * min_bytes)
        ).groupBy("whole", "whole_copies")
        runs = find_runs(skew_join(pieces, skewed_routes, "route", "anti"), total_bytes)
        runs = runs.union(
            skewed_runs.agg(collect_list(struct("start", "end", "first_doc")))
        )
    return merge_spans(
        _locate_runs(occurrences, runs).filter(col("first_doc") < col("doc_id"))
    )


def remove_repeated_substrings(docs: DataFrame, **options) -> DataFrame:
    """Remove the spans found by :func:`repeated_substrings` from the documents, preserving all columns.

    Partially duplicated characters are kept, and fully duplicated documents are dropped.
    """
    return remove_spans(deduplicate_by_id(docs), repeated_substrings(docs, **options))


def _find_candidate_pieces(
    texts: DataFrame, num_blocks: int, min_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Find pieces that may contain a duplicate window, as ``doc_id``, ``offset``, ``route`` and ``piece``."""
    offsets = sequence(lit(0), length("text") - min_bytes, lit(chunk_bytes))
    chunks = (
        texts.filter(length("text") >= min_bytes)
        .withColumn("offset", explode(offsets))
        .withColumn(
            "text", substring("text", col("offset") + 1, chunk_bytes + min_bytes - 1)
        )
        .withColumn("block", pmod(xxhash64("doc_id", "offset"), lit(num_blocks)))
    )
    anchor_messages = chunks.groupBy("block").applyInArrow(
        lambda block: _bucket_anchors(block, min_bytes, num_blocks), MESSAGE_SCHEMA
    )
    route_messages = anchor_messages.groupBy("destination").applyInArrow(
        _route_shared_anchors, MESSAGE_SCHEMA
    )
    cogrouped = (
        chunks.toDF(*chunks.columns)
        .groupBy("block")
        .cogroup(route_messages.groupBy("destination"))
    )
    schema = "doc_id long, offset long, route long, piece binary"
    return cogrouped.applyInArrow(
        lambda block, routes: _extract_pieces(block, routes, min_bytes, num_blocks),
        schema,
    )


def _deduplicate_pieces(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("piece", "route").agg(
        F.min("doc_id").alias("first_doc"), count("*").alias("copies")
    )


def _explode_windows(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Explode the distinct pieces into one piece per window, with its ``offset`` in the parent piece ``whole``."""
    parent_pieces = pieces.select("piece", "copies", "first_doc").toDF(
        "whole", "whole_copies", "doc_id"
    )
    return (
        materialize(parent_pieces)
        .withColumn("offset", explode(sequence(lit(0), length("whole") - min_bytes)))
        .withColumn("piece", substring("whole", col("offset") + 1, min_bytes))
        .withColumn("route", xxhash64("piece"))
    )


def _find_first_occurrences(
    pieces: DataFrame, total: int, min_bytes: int, shard_bytes: int, spill: SpillManager
) -> DataFrame:
    """Return each distinct piece with its ``runs``: byte ranges whose windows all first occur in the same document."""
    num_shards = max(
        math.ceil(total / shard_bytes),
        pieces.sparkSession.sparkContext.defaultParallelism,
    )
    ordered = pieces.repartition(num_shards, "route").sortWithinPartitions("first_doc")
    return ordered.mapInArrow(
        partial(_suffix_sort_shard, min_bytes=min_bytes, spill=spill), _RUNS_SCHEMA
    )


def _locate_runs(occurrences: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per run for each piece occurrence, with ``start`` and ``end`` shifted by its ``offset``."""
    joined = salted_join(
        occurrences.drop("route"), materialize(runs), "piece", "copies"
    ).select("*", inline("runs"))
    return joined.withColumns(
        {name: col("offset") + col(name) for name in ("start", "end")}
    )


class _AnchoredRuns(NamedTuple):
    """Runs of windows that share an anchor: chunk row index, first and last window start offsets, and the anchor."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def _anchor_starts(words: np.ndarray, min_bytes: int, step: int) -> np.ndarray:
    """Return the start offset of each window's anchor, using mod-sampling (Groot Koerkamp and Pibiri, 2024).

    Find the t-mer (short substring) with the minimum hash in the window, then move back by the largest multiple of
    ``step`` that stays inside the window. An anchor can then cover all but one step of the window and still be
    shared by nearly ``step`` windows.
    """
    tmer_bytes = min_bytes + 1 - 3 * step
    hashes = (words[: len(words) - tmer_bytes + 1] << (64 - 8 * tmer_bytes)) * seeds(1)
    min_positions = sliding_argmin(hashes, 3 * step)
    return (
        min_positions - (min_positions - np.arange(len(min_positions))) // step * step
    )


def _anchor_windows(chunks: pa.Table, min_bytes: int, buckets: int) -> _AnchoredRuns:
    """Group windows into runs by anchor. A 64-bit anchor holds its bucket in the high half and a hash in the low."""
    step = (min_bytes - 5) // 3
    results = []
    row_offset = 0
    last_word_offset = min_bytes + 1 - step - 8
    word_offsets = [*range(0, last_word_offset, 8), last_word_offset]
    for batch in split_batches(chunks.to_batches(), 1 << 16):
        data, offsets = flatten_bytes(batch["text"])
        words = sliding_integers(data, "<u8").copy()
        anchor_starts = _anchor_starts(words, min_bytes, step)
        anchor_starts[
            concat_ranges(
                offsets[1:-1] - min_bytes + 1, np.full(len(batch) - 1, min_bytes - 1)
            )
        ] = -1
        bounds = np.append(
            np.flatnonzero(run_start_mask(anchor_starts)), len(anchor_starts)
        )
        valid_runs = np.flatnonzero(anchor_starts[bounds[:-1]] >= 0)
        first = bounds[valid_runs]
        last = bounds[valid_runs + 1] - 1
        row, starts = (
            parent_indices(np.diff(np.searchsorted(first, offsets))),
            anchor_starts[first],
        )
        hashes = reduce(
            lambda acc, word_offset: mix64(acc + words[word_offset:][starts]),
            word_offsets,
            0,
        )
        # In periodic text the same anchor shifts with nearly every window, so merge those runs.
        is_run_start = (
            run_start_mask(hashes)
            | run_start_mask(row)
            | run_start_mask(first // LONG_PIECE_BYTES)
        )
        row = row[is_run_start]
        first = first[is_run_start]
        last = last[np.roll(is_run_start, -1)]
        results.append(
            (
                row_offset + row,
                first - offsets[row],
                last - offsets[row],
                hashes[is_run_start],
            )
        )
        row_offset += len(batch)
    row, first, last, anchor = map(np.concatenate, zip(*results))
    return _AnchoredRuns(
        row,
        first,
        last,
        ((anchor >> 32) * buckets & ~LOW_32_BITS_MASK) | (anchor & LOW_32_BITS_MASK),
    )


def _bucket_anchors(chunks: pa.Table, min_bytes: int, buckets: int) -> pa.Table:
    """Send each distinct anchor in a block to its bucket, with the minimum route of the chunks that contain it."""
    windows = _anchor_windows(chunks, min_bytes, buckets)
    doc_ids = chunks["doc_id"].to_numpy()
    routes = (
        mix64(
            mix64(doc_ids.view(np.uint64))
            + chunks["offset"].to_numpy().astype(np.uint64)
        ).astype(np.uint32)
        << 1
    )
    order = np.argsort(windows.anchor)
    anchors = windows.anchor[order]
    rows = windows.row[order]
    is_run_start = run_start_mask(anchors)
    records = np.empty(np.count_nonzero(is_run_start), _ANCHOR_ROUTE_DTYPE)
    records["anchor"] = anchors[is_run_start] & LOW_32_BITS_MASK
    records["route"] = np.minimum.reduceat(routes[rows], np.flatnonzero(is_run_start))
    records["route"][
        (is_run_start.cumsum() - 1)[run_start_mask(doc_ids[rows]) & ~is_run_start]
    ] |= 1
    return pa.table(
        pack_records(records, anchors[is_run_start] >> 32, chunks["block"][0].as_py())
    )


def _route_shared_anchors(parcels: pa.Table) -> pa.Table:
    """Reply to each block with its anchors that occur in multiple documents and the minimum route of each."""
    records, blocks = unpack_records(parcels, _ANCHOR_ROUTE_DTYPE)
    order = np.argsort(records["anchor"].astype(np.uint64) << 32 | records["route"])
    records = records.take(order)
    run_starts = np.flatnonzero(run_start_mask(records["anchor"]))
    counts = np.diff(run_starts, append=len(order))
    min_routes = records["route"][run_starts]
    records["route"] = (min_routes | 1).repeat(counts)
    shared = np.flatnonzero(((counts > 1) | (min_routes & 1 == 1)).repeat(counts))
    return pa.table(
        pack_records(
            records.take(shared),
            blocks[order[shared]],
            parcels["destination"][0].as_py(),
        )
    )


def _extract_pieces(
    chunks: pa.Table, route_messages: pa.Table, min_bytes: int, buckets: int
) -> pa.Table:
    """Merge adjacent windows with the same route into pieces. Windows without a route are unique and are skipped."""
    row, first, last, anchor = _anchor_windows(chunks, min_bytes, buckets)
    shared, senders = unpack_records(route_messages, _ANCHOR_ROUTE_DTYPE)
    match_indices = pc.index_in(
        anchor, pa.array(senders.view(np.uint64) << 32 | shared["anchor"])
    )
    route = np.append(shared["route"], 0)[match_indices.fill_null(-1).to_numpy()]
    is_piece_start = (
        run_start_mask(route) | run_start_mask(row) | (anchor % ANCHORS_PER_PIECE == 0)
    )
    is_piece_start |= run_start_mask(
        (first - first[is_piece_start][is_piece_start.cumsum() - 1]) // LONG_PIECE_BYTES
    )
    first_runs, last_runs = (
        np.flatnonzero(mask & (route > 0))
        for mask in (is_piece_start, np.roll(is_piece_start, -1))
    )
    row, starts = row[first_runs], first[first_runs]
    lengths = last[last_runs] + min_bytes - starts
    data, offsets = flatten_bytes(chunks["text"])
    return pa.table(
        {
            "doc_id": chunks["doc_id"].to_numpy()[row],
            "offset": chunks["offset"].to_numpy()[row] + starts,
            "route": route[first_runs],
            "piece": binary_array(
                data[concat_ranges(offsets[row] + starts, lengths)],
                lengths_to_offsets(lengths),
            ),
        }
    )


def _suffix_sort_shard(
    batches: Iterator[pa.RecordBatch], min_bytes: int, spill: SpillManager
) -> Iterator[pa.RecordBatch]:
    """Compute each piece's runs. Input must be sorted by ``first_doc``, so a window's leftmost copy is its earliest."""
    text, starts, first_docs, copies = _concat_shard_pieces(batches, spill)
    leftmost = _find_leftmost_occurrences(text, min_bytes, spill)
    for block in spill._replace(block=1024).blocks(len(first_docs)):
        lengths = starts[1:][block] - starts[block] - 1
        windows = concat_ranges(starts[block], lengths - min_bytes + 1)
        piece_indices = parent_indices(lengths - min_bytes + 1)
        source_docs = first_docs[
            np.searchsorted(starts, leftmost[windows], "right") - 1
        ]
        is_run_start = run_start_mask(piece_indices) | run_start_mask(source_docs)
        local_offsets = windows - starts[block][piece_indices]
        fields = (
            local_offsets[is_run_start],
            local_offsets[np.roll(is_run_start, -1)] + min_bytes,
            source_docs[is_run_start],
        )
        runs = pa.StructArray.from_arrays(fields, ["start", "end", "first_doc"])
        content = (text[concat_ranges(starts[block], lengths)] - _SHIFT).astype(
            np.uint8
        )
        yield pa.record_batch(
            {
                "piece": binary_array(content, lengths_to_offsets(lengths)),
                "copies": copies[block],
                "runs": list_array(
                    runs, lengths_to_offsets(np.bincount(piece_indices[is_run_start]))
                ),
            }
        )


def _concat_shard_pieces(
    batches: Iterator[pa.RecordBatch], spill: SpillManager
) -> list[np.ndarray]:
    """Return a shard's concatenated text, piece offsets (including the end), first document ids and copy counts."""
    text, starts, first_docs, copies = buffers = [
        SpillableBuffer(spill, dtype) for dtype in (np.uint16, *[np.int64] * 3)
    ]
    total = 0
    for batch in split_batches(batches, column="piece"):
        data, offsets = flatten_bytes(batch["piece"])
        text.append(np.insert(data.astype(np.uint16) + _SHIFT, offsets[1:], _PIECE_END))
        starts.append(total + offsets[:-1] + np.arange(len(batch)))
        first_docs.append(batch["first_doc"].to_numpy())
        copies.append(batch["copies"].to_numpy())
        total += len(data) + len(batch)
    text.append([0])
    starts.append([total])
    return [buffer.finish() for buffer in buffers]


def _find_leftmost_occurrences(
    text: np.ndarray, min_bytes: int, spill: SpillManager
) -> np.ndarray:
    """For each position, return the leftmost position where the same ``min_bytes`` symbols start."""
    suffixes, lcp = suffix_array(text, 256 + _SHIFT, min_bytes, spill)
    group_at = spill.zeros(len(text), suffixes.dtype)
    min_positions = spill.zeros(len(text), suffixes.dtype)
    last_group = -1
    for block in spill.blocks(len(text)):
        is_group_start = lcp[block] < min_bytes
        positions = suffixes[block]
        groups = last_group + is_group_start.cumsum()
        group_at[positions], min_positions[groups[is_group_start]], last_group = (
            groups,
            positions[is_group_start],
            groups[-1],
        )
        np.minimum.at(min_positions, groups, positions)
    for block in spill.blocks(len(text)):
        group_at[block] = min_positions[group_at[block]]
    return group_at
