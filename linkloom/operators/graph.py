"""Graph algorithms on a DataFrame of undirected edges with string ids in ``src`` and ``dst``.

An identity graph has a very large number of tiny components, some of them long chains, and possibly one
giant component. Traversing it one hop per shuffle would take one iteration per hop of the longest chain.
Instead, components up to a size limit are packed into blocks and solved locally within tasks. Only larger
components are processed with distributed joins, until they split into components within the limit.
Each iteration is materialized to shared storage, so losing an executor costs at most part of one iteration.
Intermediate results are deleted once they are no longer needed.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from linkloom.functions.blocks import block_roots, prune_to_k_core, spread_origins
from linkloom.operators.skew import skew_join, get_shuffle_partitions
from linkloom.sources.workspace import keeping_only_result, materialize, release


class BlockSize(NamedTuple):
    """Edge limits per task: the default, and the maximum for components that joins failed to split."""

    usual: int
    largest: int

    def at(self, attempt: int) -> int:
        """Return the edge limit for the given zero-based attempt."""
        return self.largest if attempt else self.usual


# About 30 MB and 250 MB with 50-character ids.
BLOCK_SIZE = BlockSize(usual=250_000, largest=2_000_000)

_EDGES_SCHEMA = "src string, dst string"
_REACHED_SCHEMA = "vertex string, origin string, distance int"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``vertex`` that has an edge with a ``component``, which is the id of one of its vertices.

    Each iteration ranks the vertices by a reseeded hash and contracts them onto their lowest-ranked
    neighbours. That removes a constant fraction of the vertices regardless of topology, so the iteration
    count is logarithmic in the size of the largest component. Fully contracted components drop out.
    Labels are then propagated back through the contraction levels.
    """
    levels = []
    representative = get("roots", 0).alias("component")
    for seed in count():
        roots = materialize(_contract(edges, seed))
        levels.append(roots)
        edges = roots.select(
            representative.alias("src"),
            explode(F.slice("roots", 2, F.size("roots"))).alias("dst"),
        )
        if edges.isEmpty():
            break
    parent_level = levels.pop()
    labels = parent_level.select("vertex", representative)
    for level in reversed(levels):
        joined = skew_join(
            level.select("vertex", representative),
            labels.toDF("component", "merged_into"),
            "component",
        )
        labels = materialize(
            joined.select(
                "vertex", coalesce("merged_into", "component").alias("component")
            )
        )
        release(level, parent_level)
        parent_level = labels
    return labels


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Run one contraction step and return each vertex's sorted ``roots``, at most one per block it occurs in."""
    src_rank, dst_rank = (xxhash64(lit(seed), endpoint) for endpoint in ("src", "dst"))
    is_descending = src_rank >= dst_rank
    return (
        edges.select(
            when(is_descending, col("src")).otherwise(col("dst")).alias("src"),
            when(is_descending, col("dst")).otherwise(col("src")).alias("dst"),
        )
        # Rebalancing spreads a skewed vertex across tasks; sorting keeps block boundaries deterministic on retry.
        .hint("rebalance", "src")
        .sortWithinPartitions("src", "dst")
        .withColumns({"src_rank": src_rank, "dst_rank": dst_rank})
        .mapInArrow(block_roots, "vertex string, root string")
        .groupBy("vertex")
        .agg(sort_array(collect_set("root")).alias("roots"))
    )


@keeping_only_result
def _with_components(edges: DataFrame) -> DataFrame:
    return skew_join(
        edges,
        connected_components(edges.select("src", "dst")).toDF("src", "component"),
        "src",
        "inner",
    )


def _solve_small_components(
    edges: DataFrame,
    edges_per_block: int,
    solve_block: Callable[[pa.Table], pa.Table],
    output_schema: str,
) -> tuple[DataFrame, DataFrame | None]:
    """Pack components of up to ``edges_per_block`` edges into blocks and run ``solve_block`` on each in a task.

    Returns the result and the edges of the larger components, or ``None`` if there are none. Releases ``edges``.
    """
    labelled = _with_components(edges)
    sizes = labelled.groupBy("component").agg(F.count("*").alias("edges"))
    total_edges, max_component_edges = (
        sizes.agg(F.sum("edges"), F.max("edges")).fillna(0).first()
    )
    small_edges, oversized_edges = labelled, None
    if max_component_edges > edges_per_block:
        oversized_components = sizes.filter(col("edges") > edges_per_block)
        small_edges = skew_join(labelled, oversized_components, "component", "anti")
        oversized_edges = materialize(
            skew_join(labelled, oversized_components, "component", "semi").select(
                "src", "dst"
            )
        )
    num_blocks = max(
        math.ceil(total_edges / edges_per_block),
        get_shuffle_partitions(edges.sparkSession),
    )
    packed = small_edges.select(
        *edges.columns, pmod(xxhash64("component"), lit(num_blocks)).alias("block")
    )
    solved = materialize(
        packed.groupBy("block").applyInArrow(solve_block, output_schema)
    )
    release(edges, labelled)
    return solved, oversized_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit every edge in both directions, in a single scan."""
    endpoints = stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    return edges.select(endpoints, *edges.drop("src", "dst").columns)


def _filter_by_endpoints(edges: DataFrame, vertices: DataFrame, how: str) -> DataFrame:
    """Keep edges with both endpoints (``semi``) or neither endpoint (``anti``) in ``vertices``."""
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges, vertices.select(col("vertex").alias(endpoint)), endpoint, how
        )
    return edges


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def find_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, size: BlockSize = BLOCK_SIZE
) -> DataFrame:
    """Return each reachable ``vertex`` with the ``distance`` and ``origin`` of its nearest seed (multi-source BFS).

    ``seeds`` has one row per ``vertex`` with its ``origin``; ties go to the smallest origin. In an oversized
    component, each step materializes only its frontier. Traversed edges are dropped after each batch of steps,
    so the component shrinks and splits. The number of steps doubles each time it is still too large.
    """
    frontier = materialize(seeds.select("vertex", "origin"))
    results = [frontier.withColumn("distance", lit(0))]
    distance = 0
    oversized_edges = None
    for attempt in count():
        marked = _mark_frontier_endpoints(edges, frontier)
        release(oversized_edges)
        solved, oversized_edges = _solve_small_components(
            marked, size.at(attempt), spread_origins, _REACHED_SCHEMA
        )
        results.append(solved.withColumn("distance", col("distance") + distance))
        if oversized_edges is None:
            return _union(results)
        levels = [frontier]
        for _ in range(4 * 2**attempt):
            frontier_edges = skew_join(
                _symmetrize_edges(oversized_edges),
                frontier.toDF("src", "origin"),
                "src",
                "inner",
            )
            neighbours = frontier_edges.groupBy(col("dst").alias("vertex")).agg(
                F.min("origin").alias("origin")
            )
            # Any neighbour that was already visited is in one of the last two frontiers.
            frontier = materialize(
                neighbours.join(_union(levels[-2:]), "vertex", "anti")
            )
            if frontier.isEmpty():
                release(oversized_edges)
                return _union(results)
            distance += 1
            levels.append(frontier)
            results.append(frontier.withColumn("distance", lit(distance)))
        edges = _filter_by_endpoints(oversized_edges, _union(levels[:-1]), "anti")


def _mark_frontier_endpoints(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Add the origin of any endpoint on the frontier, and drop edges with both endpoints on it."""
    marked = edges.select("src", "dst")
    for endpoint in ("src", "dst"):
        marked = skew_join(
            marked, frontier.toDF(endpoint, f"{endpoint}_origin"), endpoint
        )
    return materialize(
        marked.filter(col("src_origin").isNull() | col("dst_origin").isNull())
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its edge count as ``degree``."""
    endpoints = edges.select(explode(array("src", "dst")).alias("vertex"))
    return endpoints.groupBy("vertex").agg(F.count("*").alias("degree"))


def k_core_edges(
    edges: DataFrame, min_degree: int, size: BlockSize = BLOCK_SIZE
) -> DataFrame:
    """Return the edges of the k-core: the largest subgraph in which every vertex has at least ``min_degree`` edges.

    ``edges`` must be deduplicated and materialized. The first peeling steps remove most of a sparse graph.
    The remainder is solved block by block, and oversized components get more peeling steps on each attempt.
    """
    results = []
    remaining_edges = edges.select("src", "dst")
    for attempt in count():
        peeled = _peel(remaining_edges, min_degree, steps=2 * 4**attempt - 1)
        release(remaining_edges)
        solved, remaining_edges = _solve_small_components(
            peeled,
            size.at(attempt),
            lambda block: prune_to_k_core(block, min_degree),
            _EDGES_SCHEMA,
        )
        results.append(solved)
        if remaining_edges is None:
            return _union(results)
        if degrees(remaining_edges).agg(F.min("degree")).first()[0] >= min_degree:
            return _union([*results, remaining_edges])


@keeping_only_result
def _peel(edges: DataFrame, min_degree: int, steps: int) -> DataFrame:
    """Remove vertices below ``min_degree`` and cascade the removals for up to ``steps`` iterations.

    Each step materializes only the vertices that have lost edges so far. The edges are rewritten once, at the end.
    """
    vertex_degrees = materialize(degrees(edges))
    remaining_degree = col("degree") - col("lost")
    core_candidates = vertex_degrees.filter(col("degree") >= min_degree)
    newly_pruned = vertex_degrees.filter(col("degree") < min_degree)
    affected = core_candidates.withColumn("lost", lit(0)).limit(0)
    for _ in range(steps):
        removed_edges = skew_join(
            _symmetrize_edges(edges),
            newly_pruned.select(col("vertex").alias("src")),
            "src",
            "semi",
        )
        decrements = removed_edges.select(
            col("dst").alias("vertex"), lit(1).alias("lost"), lit(1).alias("just_lost")
        )
        totals = (
            decrements.union(affected.select("vertex", "lost", lit(0)))
            .groupBy("vertex")
            .sum()
            .toDF(*decrements.columns)
        )
        previous_affected = affected
        affected = materialize(totals.join(core_candidates, "vertex"))
        release(previous_affected)
        newly_pruned = affected.filter(
            (remaining_degree < min_degree)
            & (remaining_degree + col("just_lost") >= min_degree)
        )
        if newly_pruned.isEmpty():
            break
    return _filter_by_endpoints(
        edges,
        core_candidates.join(
            affected.filter(remaining_degree < min_degree), "vertex", "anti"
        ),
        "semi",
    )


@keeping_only_result
def bounded_communities(ties: DataFrame, max_size: int) -> DataFrame:
    """Assign each ``vertex`` a ``community`` of at most ``max_size`` by cutting the lowest-``strength`` edges.

    Runs bottom-up: in each iteration every group selects its strongest outgoing edge, and two groups merge if
    they select the same edge and their combined size is within the limit. This takes at most ``max_size - 1``
    iterations regardless of graph size, and yields the same groups as cutting edges one at a time. Edges of
    equal strength are ordered by a hash of their endpoints.
    """
    sort_key = struct("strength", xxhash64("src", "dst").alias("tie_break")).alias(
        "order"
    )
    ties = materialize(
        ties.filter(col("src") != col("dst")).select("src", "dst", sort_key)
    )
    members = degrees(ties).select(
        "vertex", col("vertex").alias("community"), lit(1).alias("community_size")
    )
    group_edges = ties.withColumns({"src_size": lit(1), "dst_size": lit(1)})
    for _ in range(max_size - 1):
        merges = materialize(_find_mutual_matches(group_edges, max_size))
        if merges.isEmpty():
            break
        superseded = members, group_edges, merges
        members = materialize(_apply_group_merges(members, merges, "community"))
        group_edges = materialize(
            _apply_group_merges(
                _apply_group_merges(group_edges, merges, "src"), merges, "dst"
            ).filter("src != dst")
        )
        release(*superseded)
    return _assign_singletons(members, ties, max_size)


def _find_mutual_matches(group_edges: DataFrame, max_size: int) -> DataFrame:
    """Return each ``group`` that merges in this iteration, with the name and size of the merged group."""
    edge = struct(
        "order", "src", "dst", (col("src_size") + col("dst_size")).alias("size")
    ).alias("tie")
    strongest_edges = (
        group_edges.select(explode(array("src", "dst")).alias("group"), edge)
        .groupBy("group")
        .agg(F.max("tie"))
    )
    eligible_edges = strongest_edges.toDF("group", "tie").filter(
        col("tie.size") <= max_size
    )
    mutual_matches = (
        eligible_edges.groupBy("tie.src", "tie.dst", "tie.size")
        .count()
        .filter(col("count") == 2)
    )
    return mutual_matches.select(
        explode(array("src", "dst")).alias("group"),
        least("src", "dst").alias("name"),
        "size",
    )


def _apply_group_merges(
    rows: DataFrame, merges: DataFrame, group_column: str
) -> DataFrame:
    """Update ``group_column`` and its size column with the merges from one iteration."""
    size_column = f"{group_column}_size"
    joined = skew_join(
        rows, merges.withColumnRenamed("group", group_column), group_column
    )
    return joined.withColumns(
        {
            group_column: coalesce("name", group_column),
            size_column: coalesce("size", size_column),
        }
    ).select(*rows.columns)


def _assign_singletons(members: DataFrame, ties: DataFrame, max_size: int) -> DataFrame:
    """Assign singletons to their most strongly connected group with capacity, strongest edges first until it is full."""
    size = col("community_size")
    singletons = members.filter(size == 1).select(col("vertex").alias("src"))
    target_members = members.filter(size.between(2, max_size - 1)).withColumnRenamed(
        "vertex", "dst"
    )
    assignments = (
        skew_join(
            skew_join(_symmetrize_edges(ties), singletons, "src", "semi"),
            target_members,
            "dst",
            "inner",
        )
        .groupBy(col("src").alias("vertex"))
        .agg(
            F.max(
                struct(
                    "order",
                    col("community").alias("host"),
                    (max_size - size).alias("room"),
                )
            ).alias("best")
        )
        .select("vertex", "best.*")
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("host").orderBy(desc("order"), "vertex")
            ),
        )
        # The constant bound lets Spark apply a window group limit before the shuffle.
        .filter((col("place") < max_size) & (col("place") <= col("room")))
    )
    return members.join(assignments, "vertex", "left").select(
        "vertex", coalesce("host", "community").alias("community")
    )
