"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Vectors with the same label are sorted so that similar ones tend to be adjacent, then partitioned into cells of
bounded size, each with its own cover tree. The tree roots are bounding balls, which are recursively partitioned and
indexed until one cell remains. Traversing one level's trees gives the candidate cell pairs for the level below, so
whole cells are pruned by covering radius just as nodes are, and no label has to fit in a single task.
Neighbouring cell pairs are grouped into a *tile*, and each tree is shuffled once per tile that needs it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    expr,
    first,
    forall,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from linkloom.functions.blocks import label_components
from linkloom.llm.corpus import deduplicate_by_id
from linkloom.llm.kernels.arrays import coalesce_batches
from linkloom.llm.kernels.cover_tree import (
    CoverTree,
    cosine_to_distance,
    find_close_pairs,
)
from linkloom.llm.shuffles import running_total, salted_join, smallest_reachable
from linkloom.operators.skew import get_shuffle_partitions
from linkloom.sources.workspace import keeping_only_result, materialize

# A tile pairs two ranges of this many cells, so a task holds at most twice this many trees at a time.
TILE_CELLS = 8

_CELL_SCHEMA = "family string, place long, vector array<double>, extent double, tree binary, members binary"
_SIGN_BITS = 62


@keeping_only_result
def embedding_groups(
    embeddings: DataFrame, min_cosine: float = 0.93, cell_size: int = 1024
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept`` per ``vec_id``.

    Two rows are linked if they have the same ``label`` and their ``embedding`` vectors have equal length and a
    double-precision cosine similarity of at least ``min_cosine``. Identical vectors are linked, and are deduplicated
    before the search. Links are counted and merged within each task, so the full edge list is never materialized.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite
    element. Rows are deduplicated by ``vec_id``, keeping the greatest vector, and rows with a null id are
    dropped. Other columns are ignored, and an empty table gives an empty result.
    """
    if cell_size < 2:
        raise ValueError("cell_size must be 2 or more")
    deduplicated = deduplicate_by_id(
        embeddings.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    vectors = _prepare_vectors(deduplicated)
    first_value_aggs = [first(name).alias(name) for name in ("family", "vector")]
    distinct_vectors = vectors.groupBy("digest").agg(
        *first_value_aggs, F.min("vec_id").alias("id"), count("*").alias("copies")
    )
    points = materialize(
        distinct_vectors.withColumn(
            "sides", arrow_udf(_hyperplane_signatures, "long")("vector")
        )
    )
    balls = running_total(
        points.drop("digest"), ["family", "sides", "id"], lit(1), "place"
    )
    tiles = _build_tiles(
        balls.withColumn("extent", lit(0.0)),
        points.count(),
        cosine_to_distance(min_cosine),
        cell_size,
    )
    link_summaries = materialize(
        tiles.mapInArrow(
            partial(_link_cells, min_cosine=min_cosine),
            "id long, links long, root long",
        )
    )

    degrees = link_summaries.groupBy("id").agg(F.sum("links").alias("links"))
    components = smallest_reachable(
        link_summaries.select("id", "root")
    ).withColumnRenamed("vertex", "id")
    results_by_digest = (
        points.select("digest", "id", "copies")
        .join(degrees, "id", "left")
        .join(components, "id", "left")
    )
    results_by_id = salted_join(
        vectors.select("vec_id", "digest"),
        materialize(results_by_digest),
        "digest",
        "copies",
    )
    return (
        deduplicated.select(col("vec_id").cast("long"))
        .join(results_by_id, "vec_id", "left")
        .fillna({"links": 0, "copies": 1})
        .withColumn("n_links", col("links") + col("copies") - 1)
        .select(
            "vec_id",
            "n_links",
            coalesce("component", "id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the valid rows with their ``vector``, a ``family`` key (length and label) and a digest of both."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_rows = embeddings.filter(
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    group_key = concat_ws(":", size(vector), col("label").cast("string")).alias(
        "family"
    )
    digest = unhex(sha2(concat(vector.cast("string"), group_key), 256)).alias("digest")
    return valid_rows.select(
        col("vec_id").cast("long"), group_key, vector.alias("vector"), digest
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hyperplane_signatures(vectors: pa.Array) -> pa.Array:
    """Compute each vector's LSH signature: one sign bit for each of a fixed set of random hyperplanes."""
    lengths = vectors.value_lengths().to_numpy()
    signatures = np.zeros(len(vectors), np.int64)
    for length in np.unique(lengths):
        hyperplanes = np.random.default_rng(0).normal(size=(length, _SIGN_BITS))
        sign_bits = (
            _normalize_vectors(vectors.filter(lengths == length)) @ hyperplanes > 0
        )
        signatures[lengths == length] = sign_bits @ (1 << np.arange(_SIGN_BITS))
    return pa.array(signatures)


def _build_tiles(
    balls: DataFrame, num_positions: int, reach: float, cell_size: int
) -> DataFrame:
    """Index balls into cells, and co-locate the cells that may be within distance ``reach`` of each other.

    Every ball's ``place`` must be less than ``num_positions``. The cells of a ``tile`` are returned as consecutive
    rows, each listing the ``partners`` to traverse it against.
    """
    grouped = balls.withColumn("cell", expr(f"place div {cell_size:d}")).groupBy(
        "family", "cell"
    )
    cells = materialize(grouped.applyInArrow(_index_cell, _CELL_SCHEMA))
    trees = cells.select("family", "place", "tree", "members")
    if num_positions <= cell_size:
        return trees.withColumns(dict.fromkeys(["tile", "partners"], array("place")))
    roots = cells.drop("tree", "members").withColumns(
        {"id": col("place"), "copies": lit(1)}
    )
    parent_tiles = _build_tiles(roots, -(-num_positions // cell_size), reach, cell_size)
    cell_pairs = parent_tiles.mapInArrow(
        partial(_pair_cells, reach=reach), "family string, place long, partner long"
    )
    # An assignment is only a few bytes until it is joined to its tree, so these partitions must not be coalesced.
    assignments = _assign_cells_to_tiles(cell_pairs).repartition(
        get_shuffle_partitions(balls.sparkSession), "family", "place"
    )
    return (
        assignments.join(trees, ["family", "place"])
        .repartition("family", "tile")
        .sortWithinPartitions("family", "tile")
    )


def _assign_cells_to_tiles(cell_pairs: DataFrame) -> DataFrame:
    """Return one row per cell and ``tile`` that needs it. Each pair is listed in one of its cells' ``partners``."""
    tile = sort_array(
        array(*[expr(f"{column} div {TILE_CELLS}") for column in ("place", "partner")])
    )
    partner_endpoint = struct(
        col("partner").alias("place"), lit(None).cast("long").alias("partner")
    )
    endpoints = cell_pairs.select(
        "family",
        tile.alias("tile"),
        inline(array(struct("place", "partner"), partner_endpoint)),
    )
    return endpoints.groupBy("family", "tile", "place").agg(
        collect_list("partner").alias("partners")
    )


def _index_cell(balls: pa.Table) -> pa.Table:
    """Index a cell as one row: its bounding ball, its serialized cover tree, and each point's id and copy count."""
    balls = balls.sort_by("place")
    tree = CoverTree.build(
        _normalize_vectors(balls["vector"].combine_chunks()), balls["extent"].to_numpy()
    )
    members = np.stack(
        [balls["id"].to_numpy(), balls["copies"].to_numpy()], dtype=np.int64
    )
    bounding_ball = {"vector": [tree.points[tree.centre[0]]], "extent": tree.radius[:1]}
    serialized = {"tree": [tree.to_bytes()], "members": [members.tobytes()]}
    return pa.table(
        {
            "family": balls["family"][:1],
            "place": balls["cell"][:1],
            **bounding_ball,
            **serialized,
        }
    )


def _traverse_cell_pairs(
    batches: Iterator[pa.RecordBatch], reach: float
) -> Iterator[tuple]:
    """Yield each cell pair's ``family`` key, its combined members, and the indices and cosines of its close pairs."""
    rows = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )
    for (group_key, _), tile_rows in groupby(rows, itemgetter("family", "tile")):
        trees, members, cell_pairs = {}, {}, []
        for row in tile_rows:
            trees[row["place"]] = CoverTree.from_bytes(row["tree"])
            members[row["place"]] = np.frombuffer(row["members"], np.int64).reshape(
                2, -1
            )
            cell_pairs.extend((row["place"], partner) for partner in row["partners"])
        for left_cell, right_cell in cell_pairs:
            left, right, cosines = find_close_pairs(
                trees[left_cell], trees[right_cell], reach
            )
            if left_cell == right_cell:
                upper_triangle = left <= right
                yield group_key, members[left_cell], left[upper_triangle], right[
                    upper_triangle
                ], cosines[upper_triangle]
            else:
                yield group_key, np.hstack(
                    [members[left_cell], members[right_cell]]
                ), left, right + len(trees[left_cell].points), cosines


def _pair_cells(
    batches: Iterator[pa.RecordBatch], reach: float
) -> Iterator[pa.RecordBatch]:
    for group_key, (cell_ids, _), left, right, _ in _traverse_cell_pairs(
        batches, reach
    ):
        group_keys = pa.repeat(group_key, len(left))
        yield pa.record_batch(
            {"family": group_keys, "place": cell_ids[left], "partner": cell_ids[right]}
        )


def _link_cells(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and local component root of every linked point in each cell pair."""

    def summarize_links() -> Iterator[pa.RecordBatch]:
        for _, (ids, copy_counts), left, right, cosines in _traverse_cell_pairs(
            batches, cosine_to_distance(min_cosine)
        ):
            is_linked = (cosines >= min_cosine) & (left != right)
            left, right = left[is_linked], right[is_linked]
            link_counts = np.bincount(left, copy_counts[right], len(ids)) + np.bincount(
                right, copy_counts[left], len(ids)
            )
            roots = ids[label_components(left, right, len(ids))]
            yield pa.record_batch(
                {"id": ids, "links": link_counts.astype(np.int64), "root": roots}
            ).filter(link_counts > 0)

    return coalesce_batches(summarize_links(), 1 << 20)
