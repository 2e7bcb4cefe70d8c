"""Tests for the edge store's file layout, read/write round trip and maintenance jobs."""

from itertools import product

import pytest

from linkloom.operators.links import get_active_links
from linkloom.operators.optouts import apply_retention_policy
from linkloom.plans import maintenance
from linkloom.schema import EDGE_KEY, EDGES_SCHEMA, LINK_KEY
from linkloom.sources.archive import Archive
from linkloom.sources.edge_store import EdgeStore
from linkloom.sources.result_tables import read_appended
from linkloom.sources.tables import create_metadata_df, read_table
from tests.odd_tables import make_stored_edge
from tests.support import (
    day,
    write_feed_file,
    create_edge_df,
    create_feed_df,
    rows,
    list_visible_files,
)

HEADER = (
    "NodeXProvider,NodeXIdVal,NodeXIdType,LinkProvider,LinkProviderType,LinkProviderCustomVal,"
    "NodeYProvider,NodeYIdVal,NodeYIdType"
)


@pytest.fixture
def store(spark, tmp_path) -> EdgeStore:
    return EdgeStore(spark, str(tmp_path / "store"))


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, str(tmp_path / "archive"))


def test_append_writes_nine_column_csv_with_header_partitioned_by_date_and_type(
    spark, store, tmp_path
):
    store.append(create_edge_df(spark, [("LVXY1", 'NMa,"b"', 1), ("LV0", "MBc", 2)]))
    merge_file, detach_file = list_visible_files(tmp_path / "store")
    assert merge_file.startswith("date=2024-03-01/type=merge/")
    assert detach_file.startswith("date=2024-03-02/type=detach/")
    assert (
        tmp_path / "store" / merge_file
    ).read_text() == f'{HEADER}\nLV,LVXY1,INDL,LV,DT,XY,NM,"NMa,""b""",COOKIE\n'


@pytest.mark.parametrize("line_breaks", ["", "\r\n"])
def test_round_trip_preserves_special_characters(spark, store, line_breaks):
    alphabet = " \t,\"'\\#0e.-é📱\ufeff\0" + line_breaks
    values = [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]
    values += ["null", "NaN", "\\N", HEADER, alphabet * 500]
    edges_df = create_metadata_df(
        spark,
        [make_stored_edge("LVXY" + value, value, day(1)) for value in values],
        EDGES_SCHEMA,
    )
    store.append(edges_df)
    assert rows(store.read()) == rows(edges_df)


def test_append_does_not_commit_task_output_from_aborted_write(spark, store, tmp_path):
    committed_task_dir = tmp_path / "store/_temporary/0/task_202403010200_0001_m_000000"
    orphaned_file = committed_task_dir / "date=2024-03-01/type=merge/part-00000.csv"
    write_feed_file(orphaned_file, "LV,LVa,INDL,LV,DT,a,NM,NMa,COOKIE", header=HEADER)
    edges_df = create_edge_df(spark, [("LVa", "NMa", 1)])
    maintenance.append_missing(store, edges_df.select(*EDGE_KEY))
    assert rows(store.read()) == rows(edges_df)


def test_append_missing_is_idempotent(spark, store):
    store.append(create_edge_df(spark, [("LVa", "NMa", 1), ("LVa", "NMa", 1)]))
    incoming_df = create_edge_df(
        spark, [("LVa", "NMa", 1), ("LVa", "NMa", 2), ("LV0", "NMa", 1)]
    ).select(*EDGE_KEY)
    added = rows(maintenance.append_missing(store, incoming_df), *EDGE_KEY)
    assert added == [("LV0", "NMa", day(1), "detach"), ("LVa", "NMa", day(2), "merge")]
    assert rows(maintenance.append_missing(store, incoming_df)) == []
    assert store.read().count() == 4


def test_backfill_overwrites_only_partitions_in_input(spark, store, archive):
    store.append(
        create_edge_df(
            spark,
            [
                ("LVa", "NMold", 1),
                ("LV0", "NMa", 1),
                ("LVa", "NMa", 2),
                ("LVa", "NMa", 2),
            ],
        )
    )
    unaffected_files = {
        partition: names
        for partition, names in store.files().items()
        if partition != (day(1), "merge")
    }
    redelivered_df = create_edge_df(
        spark, [("LVa", "NMnew", 1), ("LVb", "NMnew", 1), ("LVa", "NMa", 3)]
    ).select(*EDGE_KEY)
    replaced_df = maintenance.backfill(store, redelivered_df, archive)
    assert rows(replaced_df) == [(day(1), "merge", 1, 2), (day(3), "merge", 0, 1)]
    assert rows(maintenance.build_partition_report(store, replaced_df)) == [
        (day(1), "detach", 1, 1, False),
        (day(1), "merge", 1, 2, True),
        (day(2), "merge", 2, 2, False),
        (day(3), "merge", 0, 1, True),
    ]
    first_run_rows = rows(store.read())
    maintenance.backfill(store, redelivered_df, archive)
    assert rows(store.read()) == first_run_rows
    assert unaffected_files.items() <= store.files().items()


def test_compaction_deduplicates_resizes_files_and_is_idempotent(spark, store, archive):
    edges = [(f"LV{n}x", "NMa", 1) for n in range(400)] + [
        ("LV0", "NMa", 1),
        ("LV1x", "NMa", 2),
    ]
    for _ in range(2):
        store.append(create_edge_df(spark, edges))
    small_file_store = EdgeStore(spark, store.root, target_file_bytes=4000)
    removed_counts = rows(
        maintenance.compact(small_file_store, archive), "rows_removed"
    )
    assert removed_counts == [(1,), (1,), (400,)]
    assert rows(store.read()) == rows(create_edge_df(spark, edges))
    files = store.files()
    assert sorted(map(len, files.values())) == [1, 1, 4]
    assert (
        rows(maintenance.compact(small_file_store, archive), "rows_removed")
        == [(0,)] * 3
    )
    assert store.files() == files


def test_compaction_can_be_limited_to_recent_dates(spark, store, archive):
    store.append(create_edge_df(spark, [("LVa", "NMa", 1), ("LVa", "NMa", 2)] * 2))
    assert rows(maintenance.compact(store, archive, since=day(2))) == [
        (day(2), "merge", 2, 1, 1)
    ]
    assert store.read().count() == 3


def test_interrupted_compaction_loses_no_data_and_can_be_retried(spark, store, archive):
    class FailingArchive:
        def retire(self, folder, names):
            archive.retire(folder, names[:1])
            raise OSError("stopped")

    edges_df = create_edge_df(spark, [("LVa", "NMa", 1), ("LVb", "NMb", 2)])
    store.append(edges_df.union(edges_df))
    with pytest.raises(OSError, match="stopped"):
        maintenance.compact(store, FailingArchive())
    assert rows(store.read().distinct()) == rows(edges_df)
    maintenance.compact(store, archive)
    assert rows(store.read()) == rows(edges_df)


def test_erasure_removes_opted_out_rows_from_all_store_files(
    spark, store, archive, tmp_path
):
    retained_edges = [
        ("LV0", "NMa", 2),
        ("LVlater", "NMa", 3),
        ("LVother", "NMb", 2),
        ("LVother", "NMb", 2),
    ]
    store.append(
        create_edge_df(
            spark,
            [
                ("LVgone", "NMa", 1),
                ("LVgone", "NMa", 1),
                ("LVgone", "NMa", 2),
                *retained_edges,
            ],
        )
    )
    receipts_path = str(tmp_path / "receipts")
    assert rows(maintenance.erase_opted_out(store, receipts_path, archive)) == [
        (day(1), 2),
        (day(2), 1),
    ]
    assert rows(store.read()) == rows(create_edge_df(spark, retained_edges))
    files = list_visible_files(tmp_path / "store")
    assert not any(
        "LVgone" in (tmp_path / "store" / name).read_text() for name in files
    )
    assert rows(maintenance.erase_opted_out(store, receipts_path, archive)) == []
    assert list_visible_files(tmp_path / "store") == files
    assert rows(read_appended(spark, receipts_path)) == [(day(1), 2), (day(2), 1)]


def test_retention_preserves_active_links_and_is_idempotent(spark, data_dir):
    edges_df = read_table(spark, data_dir, "stored_edges")
    retained_df = apply_retention_policy(edges_df, day(-5))
    assert rows(get_active_links(retained_df), *LINK_KEY, "last_seen") == rows(
        get_active_links(edges_df), *LINK_KEY, "last_seen"
    )
    assert rows(apply_retention_policy(retained_df, day(-5))) == rows(retained_df)


def test_in_place_retention_rewrites_only_partitions_with_expired_rows(
    spark, store, archive
):
    retained_edges = [
        ("LVa", "NMa", 2),
        ("LV0", "NMb", 3),
        ("LVc", "NMc", 1),
        ("LVa", "NMa", 5),
        ("LVa", "NMa", 5),
    ]
    store.append(
        create_edge_df(
            spark,
            [("LVa", "NMa", 1), ("LVb", "NMb", 1), ("LV0", "NMb", 2), *retained_edges],
        )
    )
    unaffected_files = {
        partition: names
        for partition, names in store.files().items()
        if partition >= (day(2), "merge")
    }
    assert rows(maintenance.apply_retention(store, day(4), archive)) == [
        (day(1), "merge", 3, 1),
        (day(2), "detach", 1, 0),
        (day(2), "merge", 1, 1),
        (day(3), "detach", 1, 1),
    ]
    assert rows(store.read()) == rows(create_edge_df(spark, retained_edges))
    assert unaffected_files.items() <= store.files().items()


def test_purge_requires_evidence_and_quarantines_removed_edges(
    spark, store, archive, tmp_path
):
    household_id = "hY" + "Ab1" * 15 + "xx"
    quarantine_path = str(tmp_path / "quarantine")
    evidence_df = create_feed_df(
        spark,
        [
            ("f", "hYboth", "XY1", household)
            for household in (household_id, "hYshort", "hYboth")
        ],
    )
    valid_edges = [
        ("LVa", node, 1)
        for node in ("MBHYUNDAI-tv-1", "NMHy7Qk2pZr9", "NMhYboth", "NMreal")
    ]
    invalid_node_batches = [
        ["NMnull", "NMunmatched "],
        ["MBhYshort", f"MB{household_id[:24]}", f"MB{household_id.upper()}"],
    ]
    for nodes in invalid_node_batches:
        invalid_df = create_edge_df(spark, [("LVa", node, 1) for node in nodes])
        store.append(invalid_df.union(create_edge_df(spark, valid_edges)))
        assert rows(
            maintenance.purge_false_nodes(store, evidence_df, quarantine_path, archive)
        ) == rows(invalid_df)
    assert rows(store.read()) == rows(create_edge_df(spark, valid_edges * 2))
    assert rows(read_appended(spark, quarantine_path), *LINK_KEY) == sorted(
        ("LVa", node) for nodes in invalid_node_batches for node in nodes
    )


def test_date_scoped_maintenance_does_not_list_other_dates(
    spark, store, archive, tmp_path
):
    store.append(create_edge_df(spark, [("LVa", "NMa", 1)]))
    # Add a synthetic malformed partition directory so that listing the whole store would fail.
    write_feed_file(tmp_path / "store/date=2024-02-01/stray=1/file.csv")
    incoming_df = create_edge_df(spark, [("LVa", "NMa", 1), ("LVb", "NMb", 2)]).select(
        *EDGE_KEY
    )
    assert rows(maintenance.append_missing(store, incoming_df), *LINK_KEY) == [
        ("LVb", "NMb")
    ]
    assert rows(maintenance.backfill(store, incoming_df, archive), "rows_before") == [
        (1,),
        (1,),
    ]
    assert rows(maintenance.compact(store, archive, since=day(1)), "rows_removed") == [
        (0,),
        (0,),
    ]
