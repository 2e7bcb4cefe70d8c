"""Detect duplicate passages at arbitrary positions, regardless of line breaks.

Similar passages share a run of words, and every such run contains a *seed* (minimizer): a shorter run whose position
is content-defined, so it starts at the same word in every copy. Only the text around shared seeds is compared.

Passages overlap their neighbours, so they are never clustered: transitive links would reach non-duplicate text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, greatest, lag, struct

from linkloom.llm.kernels.arrays import (
    coalesce_batches,
    list_array,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    split_batches,
    sliding_argmin,
)
from linkloom.llm.kernels.parcels import MESSAGE_SCHEMA, pack_records, unpack_records
from linkloom.llm.kernels.words import TokenizedTexts
from linkloom.llm.linking import PASSAGE_SCHEMA, SimilarityConfig, find_shared_postings
from linkloom.llm.shuffles import salted_join
from linkloom.sources.workspace import keeping_only_result, materialize

_SPAN_SCHEMA = "doc_id long, start int, end int"
_RUN_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("copied", "?"),
    ]
)


def min_exact_match_words(passage_words: int, rule: SimilarityConfig) -> int:
    """Return how many consecutive words are guaranteed to match in an edited passage that still satisfies ``rule``."""
    n_shingles = max(passage_words - rule.shingle_words + 1, 1)
    min_shared = next(
        count
        for count in range(1, n_shingles + 1)
        if rule.reached(count, 2 * n_shingles - count)
    )
    max_runs = 1 + (n_shingles - min_shared) // max(rule.shingle_words - 1, 1)
    return min(-(-min_shared // max_runs) + rule.shingle_words - 1, passage_words)


def find_shared_seeds(
    texts: DataFrame, run_words: int, buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the repeated seeds with their word offsets, and the texts containing them with a ``seeds`` column.

    Every repeated run of ``run_words`` words contains one of these seeds.
    """
    all_seeds = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(_extract_seeds, run_words=run_words), PASSAGE_SCHEMA
    )
    seeds = materialize(find_shared_postings(all_seeds, buckets).drop("end"))
    seeded_texts = texts.join(
        seeds.groupBy("doc_id").agg(collect_list("start").alias("seeds")), "doc_id"
    )
    return seeds, materialize(seeded_texts, "zstd")


def _seed_length(run_words: int) -> int:
    """Return the seed length in words. Shorter seeds could be sparser, but would match more common phrases."""
    return max(2 * run_words // 3, 1)


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], run_words: int
) -> Iterator[pa.RecordBatch]:
    length = _seed_length(run_words)
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        seed_positions = sliding_argmin(words.grams(length), run_words - length + 1)[
            words.window_starts(run_words)
        ]
        seed_positions = seed_positions[run_start_mask(seed_positions)]
        rows = words.text_of(seed_positions)
        start = (seed_positions - words.first[rows]).astype(np.int32)
        keys = list_array(
            words.hashes(seed_positions, length).view("<i8"),
            np.arange(len(seed_positions) + 1),
        )
        doc_ids = batch["doc_id"].take(rows)
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": start, "end": start + length, "keys": keys}
        )


def to_byte_spans(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    counts: np.ndarray | int,
) -> pa.RecordBatch:
    """Convert word ranges in the batch to ``doc_id`` and the byte offsets ``start`` and ``end``."""
    rows = words.text_of(starts)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "start": (words.starts[starts] - words.text_starts[rows]).astype(np.int32),
            "end": (words.ends[starts + counts - 1] - words.text_starts[rows]).astype(
                np.int32
            ),
        }
    )


@keeping_only_result
def verbatim_passages(
    holders: DataFrame, length: int, run_words: int, buckets: int
) -> DataFrame:
    """Return byte spans of all ``length``-word runs found in an earlier document. Requires ``run_words <= length``."""
    bucket_runs = partial(
        _bucket_runs, length=length, run_words=run_words, buckets=buckets
    )

    def route_copies_by_doc(parcels: pa.Table) -> pa.Table:
        runs = _mark_copied_runs(unpack_records(parcels, _RUN_DTYPE)[0])
        runs = runs[runs["copied"]]
        runs["key"] = _hash_doc_ids(runs)
        return pa.table(pack_records(runs, runs["key"] % buckets))

    return (
        holders.sortWithinPartitions("doc_id")
        .mapInArrow(bucket_runs, MESSAGE_SCHEMA)
        .groupBy("destination")
        .applyInArrow(route_copies_by_doc, MESSAGE_SCHEMA)
        .groupBy("destination")
        .applyInArrow(_runs_to_spans, _SPAN_SCHEMA)
    )


def _find_candidate_runs(
    batches: Iterator[pa.RecordBatch], length: int, run_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs with a shared seed in both their first and last ``run_words`` words. Every repeated run qualifies."""
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        seeds = (
            words.first[batch["seeds"].value_parent_indices().to_numpy()]
            + batch["seeds"].flatten().to_numpy()
        )
        prefix_counts = lengths_to_offsets(np.bincount(seeds, minlength=len(words)))
        window_size = run_words - _seed_length(run_words) + 1
        has_seed = prefix_counts[window_size:] > prefix_counts[:-window_size]
        starts = words.window_starts(length)
        starts = starts[has_seed[starts] & has_seed[starts + length - run_words]]
        keys = pa.array(words.hashes(starts, length).view("<i8"))
        yield to_byte_spans(batch, words, starts, length).append_column("key", keys)


def _bucket_runs(
    batches: Iterator[pa.RecordBatch], length: int, run_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Route runs to buckets by key. Runs already known to be copies can go to any bucket."""
    for batch in coalesce_batches(
        _find_candidate_runs(batches, length, run_words), 4 << 20
    ):
        runs = np.zeros(len(batch), _RUN_DTYPE)
        for name in batch.schema.names:
            runs[name] = batch[name].to_numpy()
        runs = _mark_copied_runs(runs)
        copies = runs[runs["copied"]]
        copies["key"] = _hash_doc_ids(copies)
        runs = np.concatenate(
            [
                _merge_overlapping_runs(runs[~runs["copied"]]),
                _merge_overlapping_runs(_sort_by_position(copies)),
            ]
        )
        yield pack_records(runs, runs["key"] % buckets)


def _mark_copied_runs(runs: np.ndarray) -> np.ndarray:
    """Sort runs by key and flag them as ``copied`` if an earlier document has the same key."""
    runs = runs.take(np.argsort(runs["key"].copy(), kind="stable"))
    is_first = run_start_mask(runs["key"])
    runs["copied"] |= (
        runs["doc_id"]
        > np.minimum.reduceat(runs["doc_id"], np.flatnonzero(is_first))[
            is_first.cumsum() - 1
        ]
    )
    return runs


def _hash_doc_ids(runs: np.ndarray) -> np.ndarray:
    return mix64(runs["doc_id"].astype(np.uint64)).view("<i8")


def _sort_by_position(runs: np.ndarray) -> np.ndarray:
    return runs.take(np.lexsort((runs["start"], runs["doc_id"])))


def _merge_overlapping_runs(runs: np.ndarray) -> np.ndarray:
    """Merge consecutive runs that overlap or touch and have the same key and document."""
    is_first = (
        run_start_mask(runs["key"])
        | run_start_mask(runs["doc_id"])
        | (runs["start"] > np.roll(runs["end"], 1))
    )
    merged = runs[is_first]
    merged["end"] = np.maximum.reduceat(runs["end"], np.flatnonzero(is_first))
    return merged


def _runs_to_spans(parcels: pa.Table) -> pa.Table:
    runs = _merge_overlapping_runs(
        _sort_by_position(unpack_records(parcels, _RUN_DTYPE)[0])
    )
    return pa.table({name: runs[name].copy() for name in ("doc_id", "start", "end")})


@keeping_only_result
def edited_passages(
    seeds: DataFrame, holders: DataFrame, passage_words: int, rule: SimilarityConfig
) -> DataFrame:
    """Return byte spans of passages similar to one in the earliest document containing any of their seeds."""
    texts = holders.drop("seeds")
    regions = materialize(_group_seeds_into_regions(seeds, passage_words))
    # Extract each source excerpt only once, even if many documents copy it.
    source_regions = (
        regions.groupBy("theirs").count().groupBy(col("theirs.source").alias("doc_id"))
    )
    source_regions = source_regions.agg(
        collect_list(struct("theirs.first", "theirs.past", "theirs", "count")).alias(
            "stretches"
        )
    )
    schema = (
        "theirs struct<first: int, past: int, source: long>, count long, excerpt binary"
    )
    excerpts = materialize(
        texts.join(source_regions, "doc_id").mapInArrow(_extract_excerpts, schema),
        "zstd",
    )
    regions_by_doc = (
        salted_join(regions, excerpts, "theirs", "count")
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    regions_by_doc = regions_by_doc.agg(
        collect_list(struct("own.*", "excerpt")).alias("stretches")
    )
    compare = partial(_compare_excerpts, passage_words=passage_words, rule=rule)
    return texts.join(regions_by_doc, "doc_id").mapInArrow(compare, _SPAN_SCHEMA)


def _group_seeds_into_regions(seeds: DataFrame, margin: int) -> DataFrame:
    """Group seeds that are close together in both a document and its source into a padded word range in each."""
    earliest = F.min(
        struct(col("doc_id").alias("source"), col("start").alias("origin"))
    ).alias("earliest")
    sources = (
        seeds.groupBy("key")
        .agg(earliest, F.count("*").alias("size"))
        .select("key", "size", "earliest.*")
    )
    copied_seeds = salted_join(seeds, materialize(sources), "key", "size").filter(
        col("source") < col("doc_id")
    )
    window = Window.partitionBy("doc_id", "source").orderBy("start")
    gap = greatest(
        *(F.abs(col(name) - lag(name).over(window)) for name in ("start", "origin"))
    )
    target_range, source_range = (
        struct(
            (F.min(name) - margin).alias("first"),
            (F.max(name) + 2 * margin).alias("past"),
        )
        for name in ("start", "origin")
    )
    return (
        copied_seeds.withColumn("after_gap", gap > 2 * margin)
        .withColumn("stretch", count_if("after_gap").over(window))
        .groupBy("doc_id", "source", "stretch")
        .agg(
            target_range.alias("own"),
            source_range.withField("source", col("source")).alias("theirs"),
        )
        .select("doc_id", "own", "theirs")
    )


def _locate_regions(
    batch: pa.RecordBatch, words: TokenizedTexts
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the regions in ``stretches`` with their first word indices and word counts, clipped to each text."""
    regions = pa.RecordBatch.from_struct_array(batch["stretches"].flatten())
    rows = batch["stretches"].value_parent_indices().to_numpy()
    starts, ends = (
        np.clip(regions[name].to_numpy(), 0, words.counts[rows])
        for name in ("first", "past")
    )
    return regions, words.first[rows] + starts, ends - starts


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        regions, starts, counts = _locate_regions(batch, words)
        byte_ranges = zip(
            words.starts[starts].tolist(), words.ends[starts + counts - 1].tolist()
        )
        excerpts = pa.array(
            [words.data[start:end] for start, end in byte_ranges], pa.binary()
        )
        yield regions.select(["theirs", "count"]).append_column("excerpt", excerpts)


def _compare_excerpts(
    batches: Iterator[pa.RecordBatch], passage_words: int, rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, matches = TokenizedTexts(batch["text"]), []
        regions, starts, counts = _locate_regions(batch, words)
        source_words = TokenizedTexts(regions["excerpt"])
        target, target_offsets = words.shingles(starts, counts, rule.shingle_words)
        source, source_offsets = source_words.shingles(
            source_words.first, source_words.counts, rule.shingle_words
        )
        for region_start, *pair in zip(
            starts,
            np.split(target, target_offsets[1:-1]),
            np.split(source, source_offsets[1:-1]),
        ):
            matches += [
                (region_start + start, end - start)
                for start, end in _find_similar_ranges(*pair, passage_words, rule)
            ]
        yield to_byte_spans(batch, words, *np.array(matches, np.int64).reshape(-1, 2).T)


def _find_similar_ranges(
    target: np.ndarray, source: np.ndarray, passage_words: int, rule: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the word ranges in which ``target`` repeats ``source``, given both as ordered arrays of shingles.

    A passage extends from one run of shared shingles to the same or a later run. Edits up to one shingle long are
    included in the match; longer edits count as new text and are excluded.
    """
    distinct, source_positions = np.unique(source, return_index=True)
    lookup_indices = np.minimum(distinct.searchsorted(target), len(distinct) - 1)
    is_shared = np.zeros(len(target) + 2, bool)
    is_shared[1:-1] = distinct[lookup_indices] == target
    starts, ends = np.flatnonzero(is_shared[1:] != is_shared[:-1]).reshape(-1, 2).T
    tail_words = rule.shingle_words - 1
    if not len(starts) or ends[-1] + tail_words - starts[0] < passage_words:
        return
    # A shingle may also occur earlier in the source, so use the largest shift within a run as its alignment.
    shifts = np.maximum.reduceat(
        np.where(
            is_shared[1:-1],
            source_positions[lookup_indices] - np.arange(len(target)),
            -len(target),
        ),
        starts,
    )
    prefix_counts = lengths_to_offsets(ends - starts)
    last_emitted = -1
    for first_run, start in enumerate(starts):
        sizes = ends - start
        shared_counts = prefix_counts[1:] - prefix_counts[first_run]
        union = np.maximum(
            2 * sizes + shifts - shifts[first_run] - shared_counts, sizes
        )
        candidates = np.flatnonzero(
            (sizes + tail_words >= passage_words) & rule.reached(shared_counts, union)
        )
        for last_run in candidates[candidates > max(last_emitted, first_run - 1)][::-1]:
            target_set = set(target[start : ends[last_run]].tolist())
            source_set = set(
                source[
                    start + shifts[first_run] : ends[last_run] + shifts[last_run]
                ].tolist()
            )
            intersection = len(target_set & source_set)
            if rule.reached(
                intersection, len(target_set) + len(source_set) - intersection
            ):
                for run in range(first_run, last_run + 1):
                    include_gap = (
                        run < last_run
                        and starts[run + 1] - ends[run] - tail_words
                        <= rule.shingle_words
                    )
                    yield starts[run], (
                        starts[run + 1] + 1 if include_gap else ends[run]
                    ) + tail_words
                last_emitted = last_run
                break
