"""Tests that compare block-local and join-based graph algorithms with brute-force results."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from linkloom.functions import blocks
from linkloom.operators import graph
from linkloom.schema import TEXT, layout
from linkloom.session import settings
from linkloom.sources.tables import create_metadata_df
from tests import brute_force
from tests.support import rows

EDGE_LIST_SCHEMA = layout(src=TEXT, dst=TEXT)
SEED_SCHEMA = layout(vertex=TEXT, origin=TEXT)
BLOCK_SIZES = [graph.BLOCK_SIZE, graph.BlockSize(60, 60), graph.BlockSize(60, 1000)]


@pytest.fixture
def scattered(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def build_mixed_graph(chain: int) -> list[tuple[str, str]]:
    rng = random.Random(7)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(chain)]
    edges += [("hub", f"leaf{n}") for n in range(200)]
    edges += [(f"pair{n}", f"pair{n}'") for n in range(50)]
    edges += [
        (f"rung{n}", f"rail{n + offset}") for n in range(30) for offset in range(3)
    ]
    edges += {
        tuple(sorted(f"mesh{n}" for n in rng.sample(range(120), 2))) for _ in range(220)
    }
    return sorted([*edges, ("", "📱"), ("📱", "￮"), ("mesh0", "chain0")])


def collect_components(labels: list[tuple]) -> set[frozenset]:
    vertices_by_label = defaultdict(set)
    for vertex, label in labels:
        vertices_by_label[label].add(vertex)
    assert (
        sum(map(len, vertices_by_label.values()))
        == len(labels)
        == len({vertex for vertex, _ in labels})
    )
    return set(map(frozenset, vertices_by_label.values()))


def test_connected_components_handles_long_chains_hubs_self_loops_and_duplicates(
    spark, scattered
):
    edges = build_mixed_graph(chain=3000) + [
        ("self", "self"),
        ("hub", "leaf1"),
        ("leaf2", "hub"),
    ]
    labels = rows(
        graph.connected_components(create_metadata_df(spark, edges, EDGE_LIST_SCHEMA))
    )
    expected = brute_force.find_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    assert collect_components(labels) == set(map(frozenset, expected))


def test_splitting_edges_into_blocks_preserves_connectivity(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    edges = build_mixed_graph(chain=100)
    src, dst = zip(*edges)
    table = pa.table(
        {
            "src": src,
            "dst": dst,
            "src_rank": list(map(hash, src)),
            "dst_rank": list(map(hash, dst)),
        }
    )
    output_batches = list(blocks.block_roots(iter(table.to_batches(max_chunksize=25))))
    root_edges = [
        (row["vertex"], row["root"])
        for batch in output_batches
        for row in batch.to_pylist()
    ]
    vertices = {*src, *dst}
    assert len(output_batches) > 5
    assert {
        *map(frozenset, brute_force.find_connected_components(vertices, root_edges))
    } == {*map(frozenset, brute_force.find_connected_components(vertices, edges))}


@pytest.mark.parametrize("size", BLOCK_SIZES, ids=str)
def test_nearest_seeds(spark, size):
    edges = build_mixed_graph(chain=36)
    origins = {
        "mesh5": "b",
        "mesh9": "a",
        "mesh70": "c",
        "pair3": "📱",
        "": "📱",
        "￮": "￮",
        "alone": "z",
    }
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    input_dfs = create_metadata_df(spark, edges, EDGE_LIST_SCHEMA), create_metadata_df(
        spark, origins.items(), SEED_SCHEMA
    )
    actual = rows(
        graph.find_nearest_seeds(*input_dfs, size), "vertex", "distance", "origin"
    )
    assert actual == sorted(
        (vertex, *nearest)
        for vertex, nearest in brute_force.find_nearest_origins(
            neighbours, origins
        ).items()
    )


@pytest.mark.parametrize("size", BLOCK_SIZES, ids=str)
@pytest.mark.parametrize("min_degree", [2, 3])
def test_k_core_edges(spark, min_degree, size):
    edges = build_mixed_graph(chain=12)
    actual = rows(
        graph.k_core_edges(
            create_metadata_df(spark, edges, EDGE_LIST_SCHEMA), min_degree, size
        )
    )
    assert actual == brute_force.compute_k_core(edges, min_degree) != []


def create_weighted_edge_df(spark, weighted_edges):
    return spark.createDataFrame(
        pa.table(list(zip(*weighted_edges)), names=["src", "dst", "strength"])
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_bounded_communities_match_iterative_weakest_edge_removal(
    spark, scattered, partitions
):
    rng = random.Random(3)
    weighted_edges = [(a, b, 1 + rng.random()) for a, b in build_mixed_graph(chain=40)]
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        actual = collect_components(
            rows(
                graph.bounded_communities(
                    create_weighted_edge_df(spark, weighted_edges).repartition(
                        partitions
                    ),
                    max_size=6,
                )
            )
        )
    assert actual == brute_force.split_oversized_components(weighted_edges, max_size=6)


def test_giant_component_splits_into_communities_at_equally_weak_bridges(spark):
    communities = [[f"{n}{member}" for member in "abc"] for n in range(60)]
    weighted_edges = [
        (community[a], community[b], 9.0)
        for community in communities
        for a, b in ((0, 1), (1, 2), (0, 2))
    ]
    weighted_edges += [
        (left[2], right[0], 1.0) for left, right in zip(communities, communities[1:])
    ]
    actual = collect_components(
        rows(
            graph.bounded_communities(
                create_weighted_edge_df(spark, weighted_edges), max_size=4
            )
        )
    )
    assert actual == set(map(frozenset, communities))
