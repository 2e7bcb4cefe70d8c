"""Tests for the full refresh, graph loads and other jobs that write tables."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from linkloom.operators.edges import derive_edges, filter_detaches, filter_through_date
from linkloom.operators.individuals import build_cross_device_pairs
from linkloom.operators.lineage import find_unloaded_files
from linkloom.operators.links import get_active_links, resolve_events
from linkloom.operators.snapshots import (
    get_latest_snapshot_dates,
    derive_repair_edges,
    get_snapshot_rows,
)
from linkloom.plans.audit_upkeep import consolidate_trail
from linkloom.plans.graph_load import (
    LinkTable,
    validate_endpoints,
    export_graph,
    ingest_and_load,
    load_increment,
    load_ingested,
    load_rebased,
)
from linkloom.plans.nightly import NightlyJob
from linkloom.plans.refresh import refresh, read_refreshed_edges, repair_store
from linkloom.plans.side_outputs import bucket_by_individual, quarantine_lines
from linkloom.queries.deliveries import JUDGED_LINES_SQL
from linkloom.queries.individuals import CROSS_DEVICE_PAIRS_SQL
from linkloom.schema import (
    DATE,
    EDGE_DATE,
    EDGE_KEY,
    FEED_ROWS_SCHEMA,
    LINK_KEY,
    NODE,
    PROCESS_LOG_SCHEMA,
    STATUS_UPDATES_SCHEMA,
    TEXT,
    layout,
)
from linkloom.sources.audit_trail import AuditTrail
from linkloom.sources.edge_store import EdgeStore
from linkloom.sources.result_tables import get_published_folder, read_published
from linkloom.sources.tables import create_metadata_df, read_table
from tests.support import (
    assert_matches_sql,
    day,
    write_feed_file,
    create_edge_df,
    create_feed_df,
    rows,
)

OLD = "refresh/m_Full_Cookie_20240301_1.tsv"
NEW = "refresh/m_Full_Cookie_20240308_1.tsv"


@pytest.fixture
def trail(spark, tmp_path) -> AuditTrail:
    return AuditTrail(spark, str(tmp_path / "audit"))


def logged(trail: AuditTrail) -> list[tuple]:
    return rows(trail.entries(), "source_location", "process_id", "process_status_id")


def test_refresh_replaces_previous_output_only_on_success(
    spark, tmp_path, trail, monkeypatch
):
    destination = str(tmp_path / "sor")
    snapshots = [
        (OLD, "old", "XY1", "UNMATCHED"),
        (NEW, "new", "XY1", "UNMATCHED"),
        ("undated", "x", "XY1", None),
    ]
    refresh(create_feed_df(spark, snapshots[:1]), destination, trail)

    def fail_write(*_):
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="no space"):
        patch.setattr(EdgeStore, "write_branch", fail_write)
        refresh(create_feed_df(spark, snapshots), destination, trail)
    assert rows(read_refreshed_edges(spark, destination), *LINK_KEY) == [
        ("LVXY1", "NMold")
    ]

    refresh(create_feed_df(spark, snapshots), destination, trail)
    assert rows(read_refreshed_edges(spark, destination), *LINK_KEY) == [
        ("LVXY1", "NMnew")
    ]
    assert logged(trail) == [(OLD, 1, 2), (NEW, 1, 2), (NEW, 1, 3)]
    assert not (tmp_path / "sor/LV/incr").exists()


def test_repair_adds_missing_edges_once_and_preserves_optouts(spark, tmp_path, trail):
    store = EdgeStore(spark, str(tmp_path / "store"))
    store.append(create_edge_df(spark, [("LVXY1", "NMknown", 1), ("LV0", "NMout", 1)]))
    reported_ids = [
        ("known", "XY1"),
        ("missed", "XY1"),
        ("out", "XY1"),
        ("out", "0"),
        ("known", "0"),
    ]
    snapshot_df = create_feed_df(
        spark, [(NEW, *ids, "UNMATCHED") for ids in reported_ids]
    )
    expected = [
        ("LV0", "NMknown", day(8), "detach"),
        ("LVXY1", "NMmissed", day(8), "merge"),
    ]
    assert rows(repair_store(snapshot_df, store, "sor/", trail)) == expected
    assert rows(repair_store(snapshot_df, store, "sor/", trail)) == []
    assert logged(trail) == [(NEW, 2, 2)] * 2


def test_repair_detaches_node_relinked_after_earlier_optout(spark):
    history_df = create_edge_df(
        spark,
        [
            ("LV0", "NMback", 1),
            ("LVa", "NMback", 2),
            ("LV0", "NMout", 2),
            ("LVa", "NMout", 2),
        ],
    )
    snapshot_df = create_feed_df(
        spark, [(NEW, device, "0", "UNMATCHED") for device in ("back", "out")]
    )
    assert rows(derive_repair_edges(snapshot_df, history_df)) == [
        ("LV0", "NMback", day(8), "detach")
    ]


def test_repair_leaves_no_active_links_for_nodes_opted_out_in_snapshot(
    spark, large_dir
):
    snapshots_df = read_table(spark, large_dir, "refresh_rows")
    edges_df = read_table(spark, large_dir, "stored_edges")
    (snapshot_date,) = get_latest_snapshot_dates(snapshots_df, 1)
    opted_out_df = filter_detaches(
        derive_edges(get_snapshot_rows(snapshots_df, snapshot_date))
    )
    repaired_df = edges_df.select(*EDGE_KEY).unionByName(
        derive_repair_edges(snapshots_df, edges_df)
    )
    violation_counts = [
        get_active_links(filter_through_date(df, snapshot_date))
        .join(opted_out_df, NODE, "semi")
        .count()
        for df in (edges_df, repaired_df)
    ]
    assert violation_counts[0] > 0 == violation_counts[1]


def test_rebase_expires_dropped_links_and_preserves_optouts(spark, tmp_path, trail):
    table = LinkTable(spark, str(tmp_path / "links"))
    table.rebuild(create_edge_df(spark, [("LVa", "NMearlier", 1)]))
    snapshot = [("LVa", node, 5) for node in ("NMkept", "NMlagging", "NMback")] + [
        ("LV0", "NMout", 5)
    ]
    increments = [
        ("LVa", "NMdropped", 5),
        ("LVa", "NMnew", 6),
        ("LVa", "NMout", 4),
        ("LVb", "NMout", 6),
    ]
    increments += [
        ("LV0", "NMlagging", 1),
        ("LV0", "NMback", 1),
        ("LVa", "NMback", 2),
        ("LVa", "NMkept", 7),
    ]
    links_df = load_rebased(
        table,
        create_edge_df(spark, snapshot),
        day(5),
        create_edge_df(spark, increments),
        "sor/",
        trail,
    )
    assert rows(links_df) == [
        ("LVa", "NMback", True, day(5)),
        ("LVa", "NMkept", True, day(7)),
        ("LVa", "NMnew", False, day(6)),
        ("LVb", "NMout", False, day(6)),
    ]
    assert rows(table.links.read()) == rows(links_df.drop("in_snapshot"))
    assert logged(trail) == [("sor/", 3, 2)]


def test_load_records_parent_ingestion_and_clears_backlog(spark, tmp_path):
    job = NightlyJob.at(spark, str(tmp_path))
    table = LinkTable(spark, str(tmp_path / "links"))
    write_feed_file(
        tmp_path / "staging/m_Incr_Cookie_20240301_1.tsv", "a\tXY1\tUNMATCHED"
    )
    write_feed_file(tmp_path / "staging/m_Incr_Cookie_20240302_1.tsv", "cut")
    ingest_and_load(job, table, day(25))
    assert logged(job.trail) == [("", 2, 3)]

    write_feed_file(
        tmp_path / "staging/m_Incr_Cookie_20240302_1.tsv", "b\tXY1\tUNMATCHED"
    )
    job.run(day(25))
    assert rows(find_unloaded_files(job.trail.entries()), "load_attempts") == [
        (0,),
        (0,),
    ]
    for _ in range(2):
        ingest_and_load(job, table, day(25))
    ingestions_df, loads_df = (
        job.trail.entries().filter(
            f"process_id = {process_id} AND process_status_id = 2"
        )
        for process_id in (2, 4)
    )
    assert rows(loads_df, "parent_process_log_id") == rows(
        ingestions_df, "process_log_id"
    )
    assert rows(ingestions_df, "parent_process_log_id") == [(0,), (0,)]
    assert rows(find_unloaded_files(job.trail.entries())) == []


def test_export_replaces_previous_output_and_validates_endpoints(
    spark, tmp_path, trail
):
    destination = str(tmp_path / "graph")
    export_graph(
        create_edge_df(spark, [("LVa", "NMgone", 1)]), "sor/", destination, trail
    )
    edges_df = create_edge_df(spark, [("LVa", "MBb", 2)])
    exported_df = export_graph(edges_df, "sor/", destination, trail)
    relationships_df = spark.read.csv(
        f"{get_published_folder(spark, destination)}/relationships", header=True
    )
    assert rows(relationships_df) == [("LVa", "MBb", "2024-03-02")]
    assert logged(trail) == [("sor/", 3, 2)] * 2
    with pytest.raises(ValueError, match="1 relationship ends"):
        validate_endpoints(edges_df, exported_df.filter(col("side") == "X"))


def test_out_of_order_increments_match_full_rebuild_and_are_idempotent(
    spark, odd_dir, tmp_path, trail
):
    edges_df = read_table(spark, odd_dir, "stored_edges")
    recent_df = edges_df.filter(col(EDGE_DATE) > day(-8))
    older_df = edges_df.filter(col(EDGE_DATE) <= day(-8))
    table = LinkTable(spark, str(tmp_path / "updated"))
    rebuilt_table = LinkTable(spark, str(tmp_path / "rebuilt"))
    rebuilt_table.rebuild(edges_df)
    table.rebuild(recent_df)
    assert rows(load_increment(table, older_df, "sor/", trail)) != []
    assert rows(load_increment(table, older_df, "sor/", trail)) == []
    assert rows(table.read()) == rows(rebuilt_table.read())
    assert logged(trail) == [("sor/", 4, 2)] * 2


def test_load_finds_late_arriving_file_via_audit_trail_and_skips_other_dates(
    spark, tmp_path
):
    job = NightlyJob.at(spark, str(tmp_path))
    table = LinkTable(spark, str(tmp_path / "links"))

    def stage_and_load_file(file_date: str, line: str) -> None:
        write_feed_file(tmp_path / f"staging/m_Incr_Cookie_{file_date}_1.tsv", line)
        job.run(day(25))
        load_ingested(table, job.store, job.destination, job.trail)

    stage_and_load_file("20240320", "new\tXY1\tUNMATCHED")
    # Add a synthetic corrupt file so that reading this date partition would fail.
    write_feed_file(tmp_path / "sor/LV/incr/date=2024-03-20/type=merge/damaged.csv.gz")
    stage_and_load_file("20240301", "late\tXY1\tUNMATCHED")
    assert rows(table.links.read()) == [
        ("LVXY1", "NMlate", day(1)),
        ("LVXY1", "NMnew", day(20)),
    ]


def test_load_rebuilds_table_after_failed_load(spark, tmp_path, monkeypatch):
    job = NightlyJob.at(spark, str(tmp_path))
    table = LinkTable(spark, str(tmp_path / "links"))
    store, trail = job.store, job.trail
    store.append(create_edge_df(spark, [("LVa", "NMa", 1)]))
    load_ingested(table, store, "sor/", trail)
    write_feed_file(
        tmp_path / "staging/m_Incr_Cookie_20240302_1.tsv", "other\t0\tUNMATCHED"
    )
    job.run(day(25))

    def truncate_and_fail(_):
        table.rebuild(create_edge_df(spark, []))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(table, "apply", truncate_and_fail)
        load_ingested(table, store, "sor/", trail)
    load_ingested(table, store, "sor/", trail)
    assert rows(table.read(), *LINK_KEY) == [("LVa", "NMa")]


def test_consolidation_logs_new_failures_and_quarantines_unmatched_updates(
    spark, tmp_path, trail
):
    start = datetime(2024, 3, 1, 2)
    end = datetime(2024, 3, 1, 3)
    entries = [
        (log_id, "in", "out", 7, 8, start, start, start, 2, status, 0, 9)
        for log_id, status in ((1, 1), (2, 3))
    ]
    updates = [
        (1, 2, end, None),
        (1, 3, end, "disk full"),
        (2, 3, end, "failed before"),
        (5, 2, end, None),
    ]
    updates_df = create_metadata_df(spark, updates, STATUS_UPDATES_SCHEMA)
    consolidate_trail(
        create_metadata_df(spark, entries, PROCESS_LOG_SCHEMA),
        updates_df,
        trail,
        str(tmp_path / "unmatched"),
    )
    assert rows(trail.entries()) == [
        (log_id, "in", "out", 7, 8, start, start, end, 2, 3, 0, 9) for log_id in (1, 2)
    ]
    assert rows(trail.details(), "process_log_id", "log_type", "log_description") == [
        (1, 3, "disk full")
    ]
    assert rows(read_published(spark, str(tmp_path / "unmatched"))) == updates[3:]

    second_trail = AuditTrail(spark, str(tmp_path / "second"))
    assert (
        rows(
            consolidate_trail(
                trail.entries(), updates_df, second_trail, str(tmp_path / "unmatched")
            ),
            "changed",
        )
        == [(False,)] * 2
    )
    assert rows(second_trail.details()) == []


def test_all_valid_lines_are_accepted_with_parsed_fields(spark, odd_dir, tmp_path):
    quarantine_lines(
        read_table(spark, odd_dir, "raw_lines"),
        str(tmp_path / "accepted"),
        str(tmp_path / "quarantine"),
    )
    sql = f"""
    SELECT file_path, nullif(fields[1], '') AS device_id, nullif(fields[2], '') AS individual_id,
           nullif(fields[3], '') AS household_id
    FROM {JUDGED_LINES_SQL} WHERE is_data AND NOT malformed"""
    assert_matches_sql(read_published(spark, str(tmp_path / "accepted")), odd_dir, sql)


def test_bucketing_preserves_all_rows(spark, odd_dir, tmp_path):
    feed_df = read_table(spark, odd_dir, "feed_rows")
    assert rows(
        bucket_by_individual(feed_df, str(tmp_path), buckets=7), *FEED_ROWS_SCHEMA.names
    ) == rows(feed_df)


def test_tiling_does_not_change_cross_device_pairs(spark, data_dir):
    pairs_df = build_cross_device_pairs(
        read_table(spark, data_dir, "stored_edges"), tile_side=2
    )
    assert_matches_sql(pairs_df, data_dir, CROSS_DEVICE_PAIRS_SQL)


def test_events_resolve_to_owner_as_of_event_date(spark):
    owners = [("LVb", 2), ("LVa", 2), ("LVc", 4), ("LVc", 6), ("LV0", 6), ("LVd", 8)]
    history = [(individual, "NMa", day_number) for individual, day_number in owners]
    expected = [
        ("NMa", None, None, "unknown"),
        ("NMa", day(1), None, "unknown"),
        ("NMa", day(3), "LVa", "resolved"),
        ("NMa", day(3), "LVa", "resolved"),
        ("NMa", day(4), "LVc", "resolved"),
        ("NMa", day(6), None, "opted_out"),
        ("NMa", day(7), None, "opted_out"),
        ("NMa", day(9), "LVd", "resolved"),
        ("NMnever", day(9), None, "unknown"),
    ]
    events_df = create_metadata_df(
        spark,
        [row[:2] for row in expected],
        layout(node_y_id_val=TEXT, event_date=DATE),
    )
    assert rows(resolve_events(events_df, create_edge_df(spark, history))) == expected
