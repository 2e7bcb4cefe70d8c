"""Tests against hand-computed results, covering ties, same-day detaches, cycles, nulls and duplicates. All IDs are synthetic."""

from datetime import datetime

from linkloom.operators import (
    audit,
    feed_quality,
    households,
    individuals,
    lineage,
    links,
    optouts,
    snapshots,
)
from linkloom.schema import PROCESS_DETAIL_LOG_SCHEMA, PROCESS_LOG_SCHEMA
from linkloom.sources.tables import create_metadata_df
from tests.odd_tables import make_household_id
from tests.support import day, create_edge_df, create_feed_df, rows

NONE = "UNMATCHED"
HOME_A = make_household_id("a")
HOME_B = make_household_id("b")
NOON = datetime(2024, 3, 10, 12)


def make_cookie_filename(day_number: int) -> str:
    return f"m_Incr_Cookie_{day(day_number):%Y%m%d}_1.tsv"


def make_audit_entry(process_log_id: int, **overrides) -> tuple:
    """Build a valid, successful audit entry with optional field overrides."""
    defaults = dict(
        zip(
            PROCESS_LOG_SCHEMA.names,
            (
                process_log_id,
                f"file{process_log_id}",
                "",
                0,
                0,
                NOON,
                NOON,
                NOON,
                2,
                2,
                0,
                0,
            ),
        )
    )
    return tuple((defaults | overrides).values())


def test_ingest_funnel_accounts_for_every_node(spark):
    records = [
        ("a", "XY1", HOME_A),
        ("a", "XY1", NONE),
        ("", "XY1", NONE),
        ("b::", None, NONE),
        ("c", "0", None),
    ]
    funnel_df = feed_quality.compute_ingest_funnel(
        create_feed_df(spark, [("f", *record) for record in records])
    )
    # Nodes: a (twice), a household, b (no individual), an empty ID, and c and null from the opt-out row.
    assert rows(funnel_df) == [("f", 5, 1, 7, 1, 2, 1, 3, 2)]


def test_redelivery_ignores_order_and_duplicates_and_treats_nulls_as_equal(spark):
    devices_by_file = {
        "whole": "abc",
        "shuffled": "cbaa",
        "part": "b",
        "overlapping": "cd",
    }
    feed_df = create_feed_df(
        spark,
        [
            (filename, device, None, NONE)
            for filename, devices in devices_by_file.items()
            for device in devices
        ],
    )
    assert rows(feed_quality.find_redelivered_files(feed_df)) == [
        ("part", "shuffled", 1, 2, False),
        ("part", "whole", 1, 2, False),
        ("shuffled", "whole", 3, 0, True),
        ("whole", "shuffled", 3, 0, True),
    ]


def test_edge_novelty_uses_only_stored_merges_for_known_links_and_nodes(spark):
    stored_edges_df = create_edge_df(
        spark, [("LVXY1", "NMa", 9), ("LVXY1", "NMa", 1), ("LV0", "NMb", 1)]
    )
    pending_records = [
        (2, "a", "XY1"),
        (2, "a", "XY1"),
        (2, "a", "XY2"),
        (2, "b", "XY1"),
        (3, "b", "XY1"),
        (4, "a", "0"),
    ]
    feed_df = create_feed_df(
        spark,
        [
            (make_cookie_filename(day_number), *ids, NONE)
            for day_number, *ids in pending_records
        ],
    )
    assert rows(feed_quality.compute_edge_novelty(feed_df, stored_edges_df)) == [
        (day(2), 3, 1, 1, 1),
        (day(3), 1, 0, 0, 1),
    ]


def test_household_moves_rank_by_row_count_then_lowest_household_id(spark):
    households_by_day = {
        1: [HOME_B, HOME_A],
        2: [NONE, "hYcut"],
        4: [HOME_B, HOME_B, HOME_A],
        5: [HOME_B],
    }
    records = [
        (make_cookie_filename(n), "d", individual, household)
        for n in households_by_day
        for household in households_by_day[n]
        for individual in ("XY1", "0")
    ]
    assert rows(households.find_household_moves(create_feed_df(spark, records))) == [
        ("XY1", day(4), day(1), HOME_A, HOME_B)
    ]


def test_household_inference_counts_each_private_device_once_per_household(spark):
    matched_records = [
        ("d1", "b", HOME_B),
        ("d2", "b", HOME_B),
        ("d2", "a", HOME_A),
        ("d2", "a", HOME_A),
        ("d1", "a", NONE),
    ]
    unmatched_records = [
        ("d1", "most", NONE),
        ("d2", "most", None),
        ("d2", "tied", "hYcut"),
        ("d2", "0", NONE),
    ]
    kiosk_records = [("kiosk", f"guest{n}", NONE if n else HOME_A) for n in range(11)]
    inferred_df = households.infer_households(
        create_feed_df(
            spark,
            [
                ("f", *record)
                for record in matched_records + unmatched_records + kiosk_records
            ],
        )
    )
    assert rows(inferred_df) == [("most", HOME_B, 2, 2), ("tied", HOME_A, 1, 2)]


def test_detach_closes_links_merged_on_or_before_detach_date(spark):
    edges = [("LVa", "NMa", n) for n in (1, 2, 2, 5, 7, 8)] + [
        ("LV0", "NMa", n) for n in (3, 4, 5, 5)
    ]
    assert rows(links.build_link_periods(create_edge_df(spark, edges))) == [
        ("LVa", "NMa", day(1), day(3), day(2), False),
        ("LVa", "NMa", day(5), day(5), day(5), False),
        ("LVa", "NMa", day(7), None, day(8), True),
    ]


def test_current_owner_ranks_by_recency_then_confirmation_count_then_lowest_id(spark):
    edge_days_by_node = {
        "NMlatest": {"LVa": [1, 2], "LVb": [3]},
        "NMmost": {"LVa": [3, 3], "LVb": [2, 3]},
        "NMreset": {"LVa": [3], "LVb": [1, 2, 3], "LVc": [2], "LV0": [2]},
        "NMcut": {"LVa": [2], "LV0": [2]},
    }
    edges = [
        (individual, node, n)
        for node, days_by_individual in edge_days_by_node.items()
        for individual in days_by_individual
        for n in days_by_individual[individual]
    ]
    assert rows(links.resolve_current_owners(create_edge_df(spark, edges))) == [
        ("NMlatest", "LVb", day(3), 2, False),
        ("NMmost", "LVb", day(3), 2, True),
        ("NMreset", "LVa", day(3), 2, True),
    ]


def test_owner_change_requires_no_overlap_with_previous_merge_day(spark):
    owners_by_day = {1: "a", 2: "ab", 3: "bc", 4: "0", 6: "da", 9: "c"}
    edges = [
        (f"LV{owner}", "NMa", n)
        for n, owners in owners_by_day.items()
        for owner in owners
    ]
    assert rows(links.find_owner_changes(create_edge_df(spark, edges))) == [
        ("NMa", day(6), day(3), "LVb", "LVa", 1),
        ("NMa", day(9), day(6), "LVa", "LVc", 2),
    ]


def test_similar_individuals_share_two_private_nodes_and_meet_jaccard_threshold(spark):
    nodes_by_individual = {
        "a": "112k",
        "b": "1234k",
        "c": "3456",
        "d": "7k",
        "e": "7k",
    } | dict.fromkeys("tuvwxyz", "k")
    edges = [
        (f"LV{individual}", f"NM{node}", 1)
        for individual, nodes in nodes_by_individual.items()
        for node in nodes
    ]
    similar_df = individuals.find_similar_individuals(
        create_edge_df(spark, [*edges, ("LV0", "NM1", 2)])
    )
    assert rows(similar_df) == [("LVa", "LVb", 2, 0.5)]


def test_optout_detaches_links_merged_since_previous_optout(spark):
    merge_edges = [
        ("LVa", "NMa", 1),
        ("LVc", "NMa", 2),
        ("LVb", "NMa", 2),
        ("LVb", "NMa", 1),
        ("LVd", "NMa", 6),
    ]
    detach_edges = [("LV0", "NMa", n) for n in (2, 2, 4, 7)] + [("LV0", "NMnever", 1)]
    assert rows(
        optouts.attribute_optouts(create_edge_df(spark, merge_edges + detach_edges))
    ) == [
        ("NMa", day(2), 3, "LVb", day(2), day(6)),
        ("NMa", day(4), 0, None, None, day(6)),
        ("NMa", day(7), 1, "LVd", day(6), None),
        ("NMnever", day(1), 0, None, None, None),
    ]


def test_snapshot_diff_compares_only_latest_two_snapshots(spark):
    # Individuals linked to each device in the snapshots for days 1, 2 and 3, with days separated by "|".
    history_by_device = {
        "same": "a|bb|b",
        "new": "a||a",
        "gone": "|a|",
        "out": "|a|a0",
        "moved": "|0|0b",
        "born": "||0",
    }
    records = [
        (make_cookie_filename(day_number), device, individual_id, NONE)
        for device, history in history_by_device.items()
        for day_number, individual_ids in enumerate(history.split("|"), 1)
        for individual_id in [*individual_ids, None]
    ]
    assert rows(snapshots.diff_latest_snapshots(create_feed_df(spark, records))) == [
        ("Cookie", "born", "opted_out", 0, 1),
        ("Cookie", "gone", "removed", 1, 0),
        ("Cookie", "moved", "relinked", 1, 2),
        ("Cookie", "new", "added", 0, 1),
        ("Cookie", "out", "opted_out", 1, 2),
    ]


def test_lineage_resolves_roots_and_returns_nulls_for_cycles(spark):
    parent_by_id = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 7, 7: 6, 8: 7, 9: 9}
    failed_ids = {1, 3, 4}
    entries = [
        make_audit_entry(
            n,
            parent_process_log_id=parent_by_id[n],
            process_status_id=3 if n in failed_ids else 2,
        )
        for n in parent_by_id
    ]
    assert rows(
        lineage.trace_lineage(create_metadata_df(spark, entries, PROCESS_LOG_SCHEMA))
    ) == [
        (1, 1, 0, "file1", 0),
        (2, 1, 1, "file1", 1),
        (3, 1, 2, "file1", 1),
        (4, 1, 3, "file1", 2),
        (5, 5, 0, "file5", 0),
        *((n, None, None, None, None) for n in (6, 7, 8, 9)),
    ]


def test_each_audit_violation_is_reported_once(spark):
    before_noon = datetime(2024, 3, 10, 11, 59, 59)
    entries = [
        make_audit_entry(1, process_status_id=1),
        make_audit_entry(
            2, process_status_id=1, start_time_utc=before_noon, end_time_utc=None
        ),
        make_audit_entry(
            3, process_id=5, end_time_utc=before_noon, parent_process_log_id=1
        ),
        make_audit_entry(4, process_status_id=3, parent_process_log_id=77),
        make_audit_entry(5, process_status_id=3, parent_process_log_id=None),
    ]
    details = [
        (1, 4, 2, "only a warning"),
        (2, 5, 3, None),
        (3, 5, 3, "again"),
        (4, 88, 3, "lost"),
        (5, 88, 3, "lost"),
    ]
    audit_dfs = create_metadata_df(
        spark, entries, PROCESS_LOG_SCHEMA
    ), create_metadata_df(spark, details, PROCESS_DETAIL_LOG_SCHEMA)
    assert rows(
        audit.find_audit_violations(*audit_dfs, now=datetime(2024, 3, 11, 12))
    ) == [
        (2, "missing_value"),
        (2, "never_closed"),
        (3, "end_before_start"),
        (3, "unknown_code"),
        (4, "failure_without_error"),
        (4, "unknown_parent"),
        (5, "several_errors"),
        (88, "unknown_entry"),
    ]
