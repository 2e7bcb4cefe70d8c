"""Brute-force reference implementations of the graph algorithms."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable


def find_connected_components(
    vertices: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    """Return the connected components as sets of vertices."""
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            larger, smaller = sorted(
                (components[a], components[b]), key=len, reverse=True
            )
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return list({id(members): members for members in components.values()}.values())


def get_individuals_by_private_node(
    links: Iterable[tuple[str, str]],
) -> dict[str, set[str]]:
    """Map each node to its linked individuals, excluding nodes with more than ten."""
    individuals_by_node = defaultdict(set)
    for individual, node in links:
        individuals_by_node[node].add(individual)
    return {
        node: individuals
        for node, individuals in individuals_by_node.items()
        if len(individuals) <= 10
    }


def assign_cluster_ids(
    individuals: Iterable[str], linked_groups: Iterable[set[str]]
) -> dict[str, str]:
    """Merge overlapping groups into clusters and map each individual to the smallest ID in its cluster."""
    edges = [(min(group), member) for group in linked_groups for member in group]
    return {
        member: min(component)
        for component in find_connected_components(individuals, edges)
        for member in component
    }


def compute_identity_clusters(links: list[tuple[str, str]]) -> dict[str, str]:
    """Return the cluster ID of each linked individual."""
    return assign_cluster_ids(
        {individual for individual, _ in links},
        get_individuals_by_private_node(links).values(),
    )


def find_nearest_origins(
    neighbours: dict[str, set[str]], origins: dict[str, str]
) -> dict[str, tuple[int, str]]:
    """Return (distance, nearest origin) for each reachable vertex, breaking ties by smallest origin."""
    visited = {vertex: (0, origin) for vertex, origin in origins.items()}
    frontier = dict(visited)
    while frontier:
        candidates = defaultdict(list)
        for vertex, (distance, origin) in frontier.items():
            for neighbour in neighbours.get(vertex, set()) - visited.keys():
                candidates[neighbour].append((distance + 1, origin))
        frontier = {
            vertex: min(vertex_candidates)
            for vertex, vertex_candidates in candidates.items()
        }
        visited.update(frontier)
    return visited


def compute_k_core(edges: list[tuple], min_degree: int) -> list[tuple]:
    """Return the k-core's edges by repeatedly removing vertices with degree below ``min_degree``."""
    while True:
        degree = Counter(vertex for edge in edges for vertex in edge)
        remaining_edges = [
            edge
            for edge in edges
            if all(degree[vertex] >= min_degree for vertex in edge)
        ]
        if remaining_edges == edges:
            return edges
        edges = remaining_edges


def split_oversized_components(
    weighted_edges: list[tuple[str, str, float]], max_size: int
) -> set[frozenset]:
    """Remove the weakest edges until no component exceeds ``max_size``, then try once to reattach each singleton."""
    sorted_edges = [
        (a, b) for a, b, _ in sorted(weighted_edges, key=lambda edge: edge[2])
    ]
    vertices = {vertex for edge in sorted_edges for vertex in edge}

    def find_oversized_component(edges: list[tuple]) -> set | None:
        return next(
            (
                component
                for component in find_connected_components(vertices, edges)
                if len(component) > max_size
            ),
            None,
        )

    remaining_edges = list(sorted_edges)
    while component := find_oversized_component(remaining_edges):
        remaining_edges.remove(
            next(edge for edge in remaining_edges if edge[0] in component)
        )
    sizes = {
        vertex: len(component)
        for component in find_connected_components(vertices, remaining_edges)
        for vertex in component
    }
    singletons = {vertex for vertex, size in sizes.items() if size == 1}
    for edge in reversed(sorted_edges):
        if singletons.intersection(edge) and 1 < max(map(sizes.get, edge)) < max_size:
            singletons.difference_update(edge)
            if not find_oversized_component([*remaining_edges, edge]):
                remaining_edges.append(edge)
    return set(map(frozenset, find_connected_components(vertices, remaining_edges)))
