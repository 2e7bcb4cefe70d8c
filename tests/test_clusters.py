"""Tests for the cluster and reachability queries against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import chain
from operator import attrgetter

import pytest

from linkloom.operators.clusters import carry_over_person_ids, split_oversized_clusters
from linkloom.operators.links import get_active_links
from linkloom.plans.graph_load import ClusterTable
from linkloom.queries import clusters, optouts
from linkloom.queries.common import HOUSED_SQL, PERSON_SQL, active_links_sql
from linkloom.queries.links import LAST_LOADED
from linkloom.schema import INDIVIDUAL, LINK_KEY, TEXT, layout
from linkloom.sources.tables import create_metadata_df
from tests import brute_force
from tests.support import create_edge_df, rows, fetch_sql_rows

CLUSTER_COLUMNS = [INDIVIDUAL, "cluster_id"]


def fetch_live_links(data_dir: str, condition: str = "true") -> list[tuple]:
    return fetch_sql_rows(
        data_dir,
        f"SELECT node_x_id_val, node_y_id_val FROM {active_links_sql(condition)}",
    )


def test_identity_clusters(spark, data_dir):
    links = fetch_live_links(data_dir)
    assignment = brute_force.compute_identity_clusters(links)
    sizes = Counter(assignment.values())
    node_counts = Counter(
        assignment[min(individuals)]
        for individuals in brute_force.get_individuals_by_private_node(links).values()
    )
    expected = sorted(
        (individual, cluster_id, sizes[cluster_id], node_counts[cluster_id])
        for individual, cluster_id in assignment.items()
    )
    assert rows(clusters.identity_clusters(spark, data_dir)) == expected


def test_identity_cluster_changes(spark, data_dir):
    old = brute_force.compute_identity_clusters(
        fetch_live_links(data_dir, f"edge_date <= DATE '{LAST_LOADED}'")
    )
    new = brute_force.compute_identity_clusters(fetch_live_links(data_dir))
    change_types = {
        (False, True): "entered",
        (True, False): "left",
        (True, True): "moved",
    }
    expected = [
        (
            individual,
            old.get(individual),
            new.get(individual),
            change_types[individual in old, individual in new],
        )
        for individual in sorted(old | new)
        if old.get(individual) != new.get(individual)
    ]
    assert rows(clusters.identity_cluster_changes(spark, data_dir)) == expected


def test_incremental_update_matches_rebuild_when_node_becomes_public_then_private(
    spark, tmp_path
):
    history = [(f"LV{n}", "NMshared", 1) for n in "abcdefghij"] + [
        ("LVj", "NMj", 1),
        ("LVz", "NMj", 1),
    ]
    table = ClusterTable(spark, str(tmp_path / "updated"))
    rebuilt = ClusterTable(spark, str(tmp_path / "rebuilt"))
    table.rebuild(create_edge_df(spark, history))
    over_threshold_batch = [("LVk", "NMshared", 2)]
    detach_and_relink_batch = [
        ("LV0", "NMshared", 3),
        ("LVb", "NMshared", 4),
        ("LVz", "NMshared", 4),
    ]
    for batch in (over_threshold_batch, detach_and_relink_batch):
        history += batch
        table.apply(create_edge_df(spark, batch))
        rebuilt.rebuild(create_edge_df(spark, history))
        assert rows(table.assignment.read(), *CLUSTER_COLUMNS) == rows(
            rebuilt.assignment.read(), *CLUSTER_COLUMNS
        )
    assert rows(table.assignment.read(), *CLUSTER_COLUMNS) == [
        ("LVb", "LVb"),
        ("LVj", "LVb"),
        ("LVz", "LVb"),
    ]


@pytest.mark.parametrize("stopped_at", ["assignment", "graph.links"])
def test_interrupted_update_completes_on_retry(
    spark, tmp_path, monkeypatch, stopped_at
):
    def fail_merge(_):
        raise OSError("stopped")

    table = ClusterTable(spark, str(tmp_path))
    table.rebuild(
        create_edge_df(
            spark, [("LVa", "NMab", 1), ("LVb", "NMab", 1), ("LVc", "NMc", 1)]
        )
    )
    batch_df = create_edge_df(spark, [("LV0", "NMab", 2), ("LVb", "NMc", 2)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(attrgetter(stopped_at)(table), "merge", fail_merge)
        table.apply(batch_df)
    table.apply(batch_df)
    assert rows(table.assignment.read(), *CLUSTER_COLUMNS) == [
        ("LVb", "LVb"),
        ("LVc", "LVb"),
    ]
    assert rows(table.graph.links.read(), *LINK_KEY) == [("LVb", "NMc"), ("LVc", "NMc")]


def test_larger_cluster_keeps_person_id_after_split_or_merge(spark):
    before = dict(
        a="split", b="split", c="split", d="small", e="large", f="large", gone="gone"
    )
    after = dict(a="a", b="b", c="b", d="d", e="d", f="d", new="new")
    previous_df = create_metadata_df(
        spark, before.items(), layout(node_x_id_val=TEXT, person_id=TEXT)
    )
    assignment_df = create_metadata_df(
        spark, after.items(), layout(node_x_id_val=TEXT, cluster_id=TEXT)
    )
    result_df = carry_over_person_ids(previous_df, assignment_df, "second")
    person_ids = dict(rows(result_df, INDIVIDUAL, "person_id"))
    assert [person_ids[individual] for individual in "bcdef"] == [
        "split",
        "split",
        "large",
        "large",
        "large",
    ]
    assert len({person_ids["a"], person_ids["new"]} - set(before.values())) == 2


def test_stored_person_ids_are_stable_across_loads_and_rebuild(spark, tmp_path):
    def read_person_ids() -> dict[str, str]:
        return dict(
            rows(
                ClusterTable(spark, str(tmp_path)).assignment.read(),
                INDIVIDUAL,
                "person_id",
            )
        )

    history = [
        ("LVc", "NMcd", 1),
        ("LVd", "NMcd", 1),
        ("LVb", "NMb", 1),
        ("LVz", "NMz", 1),
    ]
    ClusterTable(spark, str(tmp_path)).rebuild(create_edge_df(spark, history))
    initial_ids = read_person_ids()
    stable_ids = {
        "LVc": initial_ids["LVc"],
        "LVd": initial_ids["LVc"],
        "LVz": initial_ids["LVz"],
    }
    # Merge a smaller cluster into {LVc, LVd}, add a member with a new minimum id, then split both off.
    loads = {
        ("LVc", "NMb", 2): ["LVb"],
        ("LVa", "NMb", 3): ["LVa", "LVb"],
        ("LV0", "NMb", 4): [],
    }
    for new_edge, added_members in loads.items():
        history.append(new_edge)
        ClusterTable(spark, str(tmp_path)).apply(create_edge_df(spark, [new_edge]))
        assert read_person_ids() == stable_ids | dict.fromkeys(
            added_members, initial_ids["LVc"]
        )
    ClusterTable(spark, str(tmp_path)).rebuild(
        create_edge_df(spark, [*history, ("LVb", "NMb", 5)])
    )
    final_ids = read_person_ids()
    assert final_ids.pop("LVb") not in initial_ids.values() and final_ids == stable_ids


def test_person_ids_map_one_to_one_to_clusters_and_follow_largest_overlap(
    spark, data_dir
):
    old = brute_force.compute_identity_clusters(
        fetch_live_links(data_dir, f"edge_date <= DATE '{LAST_LOADED}'")
    )
    new = brute_force.compute_identity_clusters(fetch_live_links(data_dir))
    result = rows(clusters.stable_person_ids(spark, data_dir))
    assert [row[:2] for row in result] == sorted(new.items())
    old_ids = {
        (old[individual], previous_id)
        for individual, _, _, previous_id in result
        if individual in old
    }
    new_ids = {(cluster_id, current_id) for _, cluster_id, current_id, _ in result}
    for ids in (old_ids, new_ids):
        assert len(ids) == len(dict(ids)) == len(set(dict(ids).values()))

    overlaps = Counter(
        (previous_id, cluster_id)
        for _, cluster_id, _, previous_id in result
        if previous_id
    )
    successors, inherited_ids = {}, {}
    for previous_id, cluster_id in sorted(
        overlaps, key=lambda pair: (-overlaps[pair], pair)
    ):
        if successors.setdefault(previous_id, cluster_id) == cluster_id:
            inherited_ids.setdefault(cluster_id, previous_id)
    assert {
        cluster_id: current_id
        for cluster_id, current_id in new_ids
        if current_id in successors
    } == inherited_ids


def test_household_clusters(spark, data_dir):
    sql = f"SELECT individual_id, device_id, if({HOUSED_SQL}, household_id, NULL) FROM feed_rows WHERE {PERSON_SQL}"
    feed_rows = fetch_sql_rows(data_dir, sql)
    devices = brute_force.get_individuals_by_private_node(
        (individual, device) for individual, device, _ in feed_rows if device
    )
    households = defaultdict(set)
    for individual, _, household in feed_rows:
        if household:
            households[household].add(individual)
    assignment = brute_force.assign_cluster_ids(
        {individual for individual, _, _ in feed_rows},
        [*devices.values(), *households.values()],
    )
    household_counts, device_counts = (
        Counter(assignment[min(members)] for members in groups.values())
        for groups in (households, devices)
    )
    expected = [
        (cluster_id, size, household_counts[cluster_id], device_counts[cluster_id])
        for cluster_id, size in Counter(assignment.values()).items()
    ]
    assert rows(clusters.household_clusters(spark, data_dir)) == sorted(expected)


def test_dense_identity_core(spark, data_dir):
    edges = [
        (("X", individual), ("Y", node))
        for individual, node in fetch_live_links(data_dir)
    ]
    degrees = Counter(chain(*edges))
    core_degrees = Counter(chain(*brute_force.compute_k_core(edges, 3)))
    expected = sorted(
        (*vertex, core_degree, degrees[vertex])
        for vertex, core_degree in core_degrees.items()
    )
    assert rows(clusters.dense_identity_core(spark, data_dir)) == expected


def test_optout_reach(spark, data_dir):
    links = fetch_sql_rows(
        data_dir,
        "SELECT node_x_id_val, node_y_id_val FROM stored_edges WHERE edge_type = 'merge'",
    )
    sources = fetch_sql_rows(
        data_dir, "SELECT node_y_id_val FROM stored_edges WHERE edge_type = 'detach'"
    )
    individuals_by_node = brute_force.get_individuals_by_private_node(links)
    nodes_by_individual = defaultdict(set)
    for individual, node in links:
        if node in individuals_by_node:
            nodes_by_individual[individual].add(node)
    neighbours = {
        node: set().union(*(nodes_by_individual[member] for member in members))
        for node, members in individuals_by_node.items()
    }
    expected = brute_force.find_nearest_origins(
        neighbours, {node: node for (node,) in sources}
    )
    assert rows(optouts.optout_reach(spark, data_dir)) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_every_oversized_cluster_is_split_into_small_connected_communities(
    spark, data_dir
):
    links = fetch_live_links(data_dir)
    assignment = brute_force.compute_identity_clusters(links)
    sizes = Counter(assignment.values())
    result = rows(clusters.oversized_cluster_split(spark, data_dir))
    oversized = [
        (individual, cluster_id, sizes[cluster_id])
        for individual, cluster_id in assignment.items()
        if sizes[cluster_id] > 10
    ]
    assert [row[:3] for row in result] == sorted(oversized)

    communities = defaultdict(set)
    for individual, _, _, community_id, community_size in result:
        communities[community_id, community_size].add(individual)
    linked_groups = brute_force.get_individuals_by_private_node(links).values()
    for (community_id, community_size), members in communities.items():
        assert community_size == len(members) <= 10
        internal_groups = [
            group & members for group in linked_groups if group & members
        ]
        assert set(
            brute_force.assign_cluster_ids(members, internal_groups).values()
        ) == {community_id}


def test_oversized_cluster_is_split_at_weakest_link(spark):
    device_edges = [
        (f"LV{family}{n}", f"MB{family}", day)
        for family in "ab"
        for n in range(3)
        for day in range(1, 6)
    ]
    edges_df = create_edge_df(
        spark, [*device_edges, ("LVa2", "NMonce", 1), ("LVb0", "NMonce", 1)]
    )
    result = rows(
        split_oversized_clusters(get_active_links(edges_df), max_individuals=4)
    )
    assert result == [
        (f"LV{family}{n}", "LVa0", 6, f"LV{family}0", 3)
        for family in "ab"
        for n in range(3)
    ]
