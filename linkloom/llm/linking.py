"""Group similar passages by their MinHash band keys without enumerating the pairs in each LSH bucket.

1. Passages that share no key with another are dropped. The rest are deduplicated to one *item* per distinct text.
2. Each bucket selects a *leader*, and buckets with the same leader form a *candidate group*, so texts that collide on
   many bands are compared once. Groups are compared in tiles of bounded size, each yielding a spanning forest.
3. Groups with many tiles are pruned first. Comparing each member with the leader resolves a cluster of near
   duplicates in one comparison per member, and counting shingles rules out texts that only share boilerplate.

Every colliding pair is therefore compared, already connected or provably below the threshold, so no link is lost.
All comparisons use the full shingle sets, where each shingle is a 64-bit hash.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from linkloom.functions.blocks import label_components
from linkloom.llm.kernels.arrays import (
    duplicate_run_mask,
    coalesce_batches,
    list_array,
    run_start_mask,
    split_batches,
)
from linkloom.llm.kernels.minhash import intersection_sizes
from linkloom.llm.kernels.parcels import MESSAGE_SCHEMA, pack_records, unpack_records
from linkloom.llm.kernels.words import shingle_sets
from linkloom.llm.shuffles import salted_join, smallest_reachable
from linkloom.operators.skew import skew_join
from linkloom.sources.workspace import materialize

PASSAGE_SCHEMA = "doc_id long, start int, end int, keys array<long>"
KEYS_PER_BUCKET = 500_000
SLICE_BYTES = 2 << 20
SLICE_ITEMS = 1024
# Each text is replicated to one tile per slice of its candidate group. Above this limit, pruning first is cheaper.
MAX_SLICES = 6

_POSTING_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("repeated", "?"),
    ]
)


class SimilarityConfig(NamedTuple):
    """The minimum ``jaccard`` similarity for linking two texts, measured on shingles of ``shingle_words`` words."""

    jaccard: float
    shingle_words: int

    def reached(
        self, intersection: Column | np.ndarray, union: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether ``intersection / union`` meets the threshold, using integer arithmetic so that ties count."""
        threshold = Fraction(self.jaccard).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator


def group_passages(
    texts: DataFrame,
    passages: DataFrame,
    expected_keys: int,
    similarity: SimilarityConfig,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the colliding passages with ``first_doc``, the smallest document id in their connected component.

    ``passages`` holds byte ranges of the binary ``texts`` and their band ``keys``, about ``expected_keys`` in total.
    A task compares two slices at a time, each with about ``slice_bytes`` of text.
    """
    candidates = materialize(
        _find_colliding_passages(
            passages, max(1, math.ceil(expected_keys / KEYS_PER_BUCKET))
        )
    )
    extracted = texts.join(candidates, "doc_id").mapInArrow(
        _extract_passages, f"{PASSAGE_SCHEMA}, text binary"
    )
    occurrences = materialize(
        extracted.withColumn("digest", unhex(substring(sha2("text", 256), 1, 32))),
        "zstd",
    )
    items = materialize(_index_distinct_texts(occurrences, slice_bytes), "zstd")
    first_docs = materialize(
        _with_first_doc(items, _find_components(items, similarity))
    )
    joined = salted_join(
        occurrences.select("doc_id", "start", "end", "digest"),
        first_docs,
        "digest",
        "copies",
    )
    return joined.select("doc_id", "start", "end", "first_doc")


def _index_distinct_texts(occurrences: DataFrame, slice_bytes: int) -> DataFrame:
    """Deduplicate texts and assign ``item`` ids. ``load`` is the slice capacity a text uses, out of ``SLICE_ITEMS``."""
    distinct = occurrences.groupBy("digest").agg(
        first("text").alias("text"),
        max_by("keys", F.size("keys")).alias("keys"),
        F.min("doc_id").alias("first_doc"),
        count("*").alias("copies"),
    )
    slice_fraction = least(
        greatest(length("text") / slice_bytes, lit(1 / SLICE_ITEMS)), lit(1)
    )
    return distinct.withColumns(
        {
            "item": monotonically_increasing_id(),
            "load": ceil(slice_fraction * SLICE_ITEMS),
        }
    )


def _find_components(items: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each linked item as a ``vertex`` with its connected ``component``."""
    members = materialize(_assign_candidate_groups(items)).withColumn(
        "loose", lit(True)
    )
    groups = materialize(_summarize_candidate_groups(members))
    links = []
    large_groups = groups.filter(col("loose_slices") > MAX_SLICES)
    if not large_groups.isEmpty():
        large_group_members = salted_join(
            members, large_groups, "leader", "size"
        ).select(*members.columns)
        leader_links, unresolved = _prune_by_leader(
            materialize(large_group_members), items, similarity
        )
        links = [
            leader_links,
            _verify_candidate_links(
                unresolved, _summarize_candidate_groups(unresolved), items, similarity
            ),
        ]
    small_group_links = _verify_candidate_links(
        members, groups.filter(col("loose_slices") <= MAX_SLICES), items, similarity
    )
    return smallest_reachable(reduce(DataFrame.union, links, small_group_links))


def _with_first_doc(items: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each item's ``digest`` and ``copies`` with the minimum ``first_doc`` of its component."""
    linked = items.select("digest", "first_doc", col("item").alias("vertex")).join(
        labels, "vertex"
    )
    component_stats = linked.groupBy("component").agg(
        F.min("first_doc").alias("earliest"), count("*").alias("size")
    )
    earliest_by_digest = salted_join(
        linked.select("digest", "component"), component_stats, "component", "size"
    )
    first_doc = coalesce("earliest", "first_doc").alias("first_doc")
    return items.join(earliest_by_digest, "digest", "left").select(
        "digest", "copies", first_doc
    )


def find_shared_postings(passages: DataFrame, buckets: int) -> DataFrame:
    """Return one row for each ``key`` that a passage shares with another passage."""
    parcels = passages.mapInArrow(
        partial(_bucket_keys, buckets=buckets), MESSAGE_SCHEMA
    )
    return parcels.groupBy("destination").applyInArrow(
        _filter_shared_keys, "key long, doc_id long, start int, end int"
    )


def _find_colliding_passages(passages: DataFrame, buckets: int) -> DataFrame:
    """Collect each document's ``passages`` that share a key with another passage, along with the shared keys."""
    return (
        find_shared_postings(passages, buckets)
        .repartition("doc_id")
        .groupBy("doc_id", "start", "end")
        .agg(collect_list("key").alias("keys"))
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end", "keys")).alias("passages"))
    )


def _bucket_keys(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Route each key to its bucket once per batch. Duplicates are known collisions, so they can go to any bucket."""
    for batch in coalesce_batches(batches, 4 << 20):
        keys = batch["keys"].flatten().to_numpy()
        order = np.argsort(keys)
        keys = keys[order]
        rows = batch["keys"].value_parent_indices().to_numpy()[order]
        postings = np.empty(len(keys), _POSTING_DTYPE)
        is_first = run_start_mask(keys)
        postings["key"], postings["repeated"] = keys, duplicate_run_mask(is_first)
        for name in ("doc_id", "start", "end"):
            postings[name] = batch[name].to_numpy()[rows]
        yield pack_records(
            postings,
            np.where(is_first, keys, keys ^ postings["doc_id"] ^ postings["start"])
            % buckets,
        )


def _filter_shared_keys(parcels: pa.Table) -> pa.Table:
    postings, _ = unpack_records(parcels, _POSTING_DTYPE)
    order = np.argsort(postings["key"].copy())
    shared = postings.take(
        order[
            postings["repeated"][order]
            | duplicate_run_mask(run_start_mask(postings["key"][order]))
        ]
    )
    return pa.table(
        {name: shared[name].copy() for name in ("key", "doc_id", "start", "end")}
    )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts, rows = (
            batch["text"].to_pylist(),
            batch["passages"].value_parent_indices(),
        )
        passages = pa.RecordBatch.from_struct_array(batch["passages"].flatten())
        positions = (
            column.to_numpy().tolist()
            for column in (rows, passages["start"], passages["end"])
        )
        passage_texts = pa.array(
            [texts[row][start:end] for row, start, end in zip(*positions)], pa.binary()
        )
        yield passages.add_column(
            0, "doc_id", batch["doc_id"].take(rows)
        ).append_column("text", passage_texts)


def _assign_candidate_groups(items: DataFrame) -> DataFrame:
    """Pair items with each bucket's leader: the item with the most collisions, which is likely the most central."""
    candidate = struct(F.size("keys").alias("collisions"), "item").alias("candidate")
    entries = items.select("item", "load", candidate, explode("keys").alias("key"))
    buckets = entries.groupBy("key").agg(
        F.max("candidate")["item"].alias("leader"), count("*").alias("size")
    )
    members = salted_join(
        entries.drop("candidate"), buckets.filter(col("size") > 1), "key", "size"
    )
    return members.select("leader", "item", "load").distinct()


def _summarize_candidate_groups(members: DataFrame) -> DataFrame:
    """Compute each group's size and slice counts. Only pairs with at least one ``loose`` member need comparing."""
    loose, load = col("loose"), col("load")
    return members.groupBy("leader").agg(
        ceil(F.sum(when(loose, load).otherwise(0)) / SLICE_ITEMS).alias("loose_slices"),
        ceil(F.sum(when(loose, 0).otherwise(load)) / SLICE_ITEMS).alias("other_slices"),
        count("*").alias("size"),
    )


def _prune_by_leader(
    members: DataFrame, items: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return leader links and unresolved members, flagging those outside a group's largest component as ``loose``."""
    leaders_flagged = members.withColumn("loose", col("item") == col("leader"))
    labels = smallest_reachable(
        _verify_candidate_links(
            leaders_flagged,
            _summarize_candidate_groups(leaders_flagged),
            items,
            similarity,
        )
    )
    labelled = members.join(labels.withColumnRenamed("vertex", "item"), "item", "left")
    labelled = labelled.select(
        "leader", "item", "load", coalesce("component", "item").alias("component")
    )
    candidates = materialize(_drop_unlinkable_items(labelled, items, similarity))
    component_sizes = (
        candidates.groupBy("leader", "component").count().groupBy("leader")
    )
    largest_components = component_sizes.agg(
        F.max(struct("count", "component")).alias("main"), F.sum("count").alias("size")
    )
    loose = (col("component") != col("main.component")).alias("loose")
    return labels, materialize(
        salted_join(candidates, largest_components, "leader", "size").select(
            "leader", "item", "load", loose
        )
    )


def _drop_unlinkable_items(
    members: DataFrame, items: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop items that share too few shingles with all other components combined to link to any of them."""
    texts = items.select("item", "text").join(
        members.select("item", "component").distinct(), "item"
    )
    schema = "item long, component long, shingles array<long>"
    sets = materialize(
        texts.mapInArrow(partial(_add_shingles, size=similarity.shingle_words), schema)
    )
    shingles = sets.select(
        "item",
        "component",
        F.size("shingles").alias("own"),
        explode("shingles").alias("shingle"),
    )
    is_cross_component = (F.min("component") != F.max("component")).alias("spread")
    shared = materialize(
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"), is_cross_component)
        .filter("spread")
    )
    shared_counts = (
        salted_join(shingles.drop("component"), shared, "shingle", "holders")
        .groupBy("item", "own")
        .count()
    )
    return members.join(
        shared_counts.filter(similarity.reached(col("count"), col("own").cast("long"))),
        "item",
        "semi",
    )


def _add_shingles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], size)
        yield batch.select(["item", "component"]).append_column(
            "shingles", list_array(shingles.view("<i8"), offsets)
        )


def _verify_candidate_links(
    members: DataFrame,
    groups: DataFrame,
    items: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare each group's ``loose`` members with all of its members and return a spanning forest of the links.

    Members are hash-partitioned into slices, with loose slices numbered first. A tile pairs a loose slice with any slice.
    """
    loose = col("loose")
    loose_slices = col("loose_slices")
    other_slices = col("other_slices")
    item_hash = xxhash64("item")
    own_slice = when(loose, pmod(item_hash, loose_slices)).otherwise(
        loose_slices + pmod(item_hash, other_slices)
    )
    partner_slices = sequence(
        lit(0), loose_slices + when(loose, other_slices).otherwise(0) - 1
    )
    own, partner = col("own"), col("partner")
    tile_assignments = (
        salted_join(members, groups.filter(loose_slices > 0), "leader", "size")
        .select(
            "item",
            "leader",
            own_slice.alias("own"),
            explode(partner_slices).alias("partner"),
        )
        .select(
            "item",
            "leader",
            least(own, partner).alias("row"),
            greatest(own, partner).alias("column"),
            "own",
        )
    )
    tile_cols = ["leader", "row", "column"]
    tile_members = (
        skew_join(tile_assignments, items.select("item", "text"), "item", "inner")
        .repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols)
    )
    return tile_members.mapInArrow(
        partial(_compare_tiles, similarity=similarity), "vertex long, component long"
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    tiles = groupby(
        _iter_tile_members(batches, similarity.shingle_words), itemgetter(0)
    )
    for forests in batched(
        (_build_tile_forest(*zip(*members), similarity) for _, members in tiles), 1000
    ):
        yield pa.record_batch(list(np.hstack(forests)), ["vertex", "component"])


def _iter_tile_members(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple]:
    """Yield the tile key, slice id, item id and shingle set of each row."""
    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        *tile_cols, slice_ids, item_ids = (
            batch[name].to_numpy().tolist()
            for name in ("leader", "row", "column", "own", "item")
        )
        yield from zip(
            zip(*tile_cols), slice_ids, item_ids, np.split(shingles, offsets[1:-1])
        )


def _build_tile_forest(
    tile_keys: tuple,
    slice_ids: tuple,
    item_ids: tuple,
    sets: tuple,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return one tile's spanning forest as two rows: non-root items, and the root (first item) of their component."""
    left, right = (
        np.flatnonzero(np.equal(slice_ids, slice_id)) for slice_id in tile_keys[0][1:]
    )
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = intersection_sizes(sets, left, right)
    rows, columns = np.nonzero(
        similarity.reached(
            intersections, sizes[left, None] + sizes[right] - intersections
        )
    )
    roots = label_components(left[rows], right[columns], len(item_ids))
    non_roots = np.flatnonzero(roots != np.arange(len(item_ids)))
    return np.array(item_ids)[np.stack([non_roots, roots[non_roots]])]
