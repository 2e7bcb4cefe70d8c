"""Tests for streaming jobs across micro-batches, late data, restarts and batch replays, using synthetic rows."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from linkloom.plans.nightly import NightlyJob
from linkloom.plans.run_reports import get_rejected_runs
from linkloom.schema import (
    EDGE_KEY,
    LINK_KEY,
    NODE,
    STAGED_FILES_SCHEMA,
    STATUS_UPDATES_SCHEMA,
)
from linkloom.session import settings
from linkloom.sources import result_tables
from linkloom.sources.edge_store import EdgeStore
from linkloom.sources.tables import create_metadata_df
from linkloom.streaming.audit import AuditStateJob
from linkloom.streaming.edges import LiveLinksJob, RelinkAlertJob
from linkloom.streaming.feed import ArrivalMonitorJob, NewLinksJob, OptOutFilterJob
from linkloom.streaming.ingest import StreamingIngest
from linkloom.streaming.inputs import read_edge_stream, create_file_stream_reader
from linkloom.streaming.job import StreamJob
from tests.support import (
    day,
    write_feed_file,
    create_edge_df,
    create_feed_df,
    rows,
    list_visible_files,
)

COOKIES = "staging/m_Incr_Cookie_20240310_1.tsv"
PHONES = "staging/m_Incr_Mobile_20240310_1.tsv"


def inject_crash_before_commit(job: StreamJob) -> StreamJob:
    """Patch the job to fail after writing a batch but before Spark commits it, forcing a replay on restart."""
    original_write_batch = job.write_batch

    def write_then_crash(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        raise RuntimeError("lost before the commit")

    job.write_batch = write_then_crash
    return job


def run_with_restarts(tmp_path, make_job, *batch_dfs):
    """Process each DataFrame in a separate run of the job, injecting one crash on the last batch."""
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    for batch_df in batch_dfs:
        batch_df.write.mode("append").parquet(input_dir)
        stream_df = create_file_stream_reader(
            batch_df.sparkSession, batch_df.schema
        ).parquet(input_dir)
        if batch_df is batch_dfs[-1]:
            with pytest.raises(StreamingQueryException, match="lost before the commit"):
                inject_crash_before_commit(make_job(job_dir)).catch_up(stream_df)
        make_job(job_dir).catch_up(stream_df)
    return make_job(job_dir)


def test_ingest_processes_each_file_exactly_once_across_restart_and_crash(
    spark, tmp_path
):
    def create_ingest_job() -> StreamingIngest:
        return StreamingIngest(
            NightlyJob.at(spark, str(tmp_path)), str(tmp_path / "job"), day(25)
        )

    write_feed_file(tmp_path / COOKIES, "c1\tXY1\tUNMATCHED", "c1\tXY1\tUNMATCHED")
    write_feed_file(tmp_path / "staging/export.tsv", "c9\tXY9\tUNMATCHED")
    create_ingest_job().drain()
    write_feed_file(tmp_path / PHONES, "p1\t0\tUNMATCHED")
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        inject_crash_before_commit(create_ingest_job()).drain()
    job = create_ingest_job()
    job.drain()

    expected_edges = [
        ("LV0", "MBp1", day(10), "detach"),
        ("LVXY1", "NMc1", day(10), "merge"),
    ]
    assert rows(job.nightly.store.read(), *EDGE_KEY) == expected_edges
    assert rows(
        job.nightly.trail.entries(), "source_location", "process_status_id"
    ) == [(COOKIES, 2), (PHONES, 2)]
    assert rows(job.undated_files.read()) == [("staging/export.tsv",)]
    assert list_visible_files(tmp_path / "staging") == ["export.tsv"]
    assert len(list_visible_files(tmp_path / "archive")) == 2


def test_malformed_row_blocks_ingest_until_file_is_fixed(spark, tmp_path):
    job = StreamingIngest(
        NightlyJob.at(spark, str(tmp_path)), str(tmp_path / "job"), day(25)
    )
    write_feed_file(tmp_path / COOKIES, "c1\tXY1\tUNMATCHED", "c2\tXY1")
    with pytest.raises(StreamingQueryException):
        job.drain()
    assert rows(job.nightly.store.read()) == []
    ((message,),) = rows(get_rejected_runs(job.nightly), "log_description")
    assert COOKIES in message
    write_feed_file(tmp_path / COOKIES, "c1\tXY1\tUNMATCHED", "c2\tXY1\tUNMATCHED")
    job.drain()
    assert job.nightly.store.read().count() == 2


def test_redelivery_with_same_file_name_appends_only_new_rows(spark, tmp_path):
    job = StreamingIngest(
        NightlyJob.at(spark, str(tmp_path)), str(tmp_path / "job"), day(25)
    )
    write_feed_file(tmp_path / COOKIES, "c1\tXY1\tUNMATCHED")
    write_feed_file(tmp_path / PHONES)
    job.drain()
    assert list_visible_files(tmp_path / "staging") == []
    write_feed_file(tmp_path / COOKIES, "c1\tXY1\tUNMATCHED", "c2\tXY1\tUNMATCHED")
    write_feed_file(tmp_path / PHONES, "p1\tXY1\tUNMATCHED")
    job.drain()
    assert list_visible_files(tmp_path / "staging") == []
    assert rows(job.nightly.store.read(), NODE) == [("MBp1",), ("NMc1",), ("NMc2",)]


def test_streaming_ingest_matches_nightly_job(spark, tmp_path):
    for bucket in ("streamed", "nightly"):
        write_feed_file(
            tmp_path / bucket / COOKIES,
            "c1\t0\tUNMATCHED",
            "c2\tXY1\tUNMATCHED",
            header="",
        )
        write_feed_file(
            tmp_path / bucket / "staging/_Incr_Mobile_20240310_2.tsv",
            "p1\t0\tUNMATCHED",
        )
    streamed_job, nightly_job = (
        NightlyJob.at(spark, str(tmp_path / bucket))
        for bucket in ("streamed", "nightly")
    )
    StreamingIngest(streamed_job, str(tmp_path / "job"), day(25)).drain(
        max_batch_bytes=1
    )
    nightly_job.run(day(25))
    expected = [("MBp1", "detach"), ("NMc1", "detach"), ("NMc2", "merge")]
    assert (
        rows(streamed_job.store.read(), NODE, "edge_type")
        == rows(nightly_job.store.read(), NODE, "edge_type")
        == expected
    )
    assert len(set(rows(streamed_job.trail.opened.read(), "run_id"))) == 2


def test_run_date_file_is_deferred_and_fully_ingested_next_day(spark, tmp_path):
    nightly_job = NightlyJob.at(spark, str(tmp_path))
    write_feed_file(tmp_path / COOKIES, "c1\tXY1\tUNMATCHED", "still upl")
    StreamingIngest(nightly_job, str(tmp_path / "job"), day(10)).drain()
    assert rows(nightly_job.trail.entries()) == rows(nightly_job.store.read()) == []
    write_feed_file(tmp_path / COOKIES, "c1\tXY1\tUNMATCHED", "c2\t0\tUNMATCHED")
    StreamingIngest(nightly_job, str(tmp_path / "job"), day(11)).drain()
    assert rows(nightly_job.store.read(), NODE) == [("NMc1",), ("NMc2",)]
    assert rows(nightly_job.trail.entries(), "source_location") == [(COOKIES,)]
    assert list_visible_files(tmp_path / "staging") == []


def test_file_appended_after_read_stays_staged_until_fully_ingested(
    spark, tmp_path, monkeypatch
):
    job = StreamingIngest(
        NightlyJob.at(spark, str(tmp_path)), str(tmp_path / "job"), day(25)
    )
    original_write_branch = EdgeStore.write_branch

    def write_then_extend_source_file(*args):
        original_write_branch(*args)
        write_feed_file(tmp_path / COOKIES, "c1\tXY1\tUNMATCHED", "c2\t0\tUNMATCHED")

    write_feed_file(tmp_path / COOKIES, "c1\tXY1\tUNMATCHED")
    with monkeypatch.context() as patch:
        patch.setattr(EdgeStore, "write_branch", write_then_extend_source_file)
        job.drain()
    assert (tmp_path / COOKIES).exists()
    job.drain()
    assert rows(job.nightly.store.read(), NODE) == [("NMc1",), ("NMc2",)]
    assert not (tmp_path / COOKIES).exists()


def test_active_commits_stay_bounded_and_late_rows_are_processed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(result_tables, "MAX_FOLDERS", 2)
    alert_job = RelinkAlertJob(spark, str(tmp_path / "alerts"))
    live_links_job = LiveLinksJob(spark, str(tmp_path / "live"))
    new_links_job = NewLinksJob(str(tmp_path / "new"), create_edge_df(spark, []))
    tables = [
        alert_job.seen,
        alert_job.alerts,
        live_links_job.table.links,
        live_links_job.table.cutoffs,
        new_links_job.new_links,
    ]
    # Batches are dated ten days apart. The last holds late data for the first: an opt-out and a duplicate link.
    batches = [[(f"XY{n}", f"c{n}", 10 * n + 2)] for n in range(5)] + [
        [("0", "c0", 1), ("XY0", "c0", 2)]
    ]
    for batch_id, batch in enumerate(batches):
        edges_df = create_edge_df(
            spark,
            [
                (f"LV{individual}", f"NM{cookie}", edge_day)
                for individual, cookie, edge_day in batch
            ],
        )
        feed_df = create_feed_df(
            spark,
            [
                (COOKIES, cookie, individual, "UNMATCHED")
                for individual, cookie, _ in batch
            ],
        )
        for job, input_df in (
            (alert_job, edges_df),
            (live_links_job, edges_df),
            (new_links_job, feed_df),
        ):
            job.write_batch(job.prepare(input_df), batch_id)
        assert max(len(table.commits.in_force()) for table in tables) <= 2
    assert len(alert_job.seen.read_days([day(2), day(3)]).inputFiles()) <= 2
    assert rows(alert_job.alerts.read()) == [("NMc0", day(1), "LVXY0", day(2), 1)]
    expected_links = [(f"LVXY{n}", f"NMc{n}") for n in range(5)]
    assert (
        rows(live_links_job.table.read(), *LINK_KEY)
        == rows(new_links_job.new_links.read(), *LINK_KEY)
        == expected_links
    )


def test_new_links_are_emitted_once(spark, tmp_path):
    stored_df = create_edge_df(spark, [("LVXY1", "NMknown", 1), ("LV0", "NMnew", 1)])
    first_batch = [
        (COOKIES, "known::new", "XY1", "UNMATCHED"),
        (COOKIES, "gone", "0", "UNMATCHED"),
    ]
    second_batch = [*first_batch, ("undated", "new", "XY1", "UNMATCHED")]
    batch_dfs = create_feed_df(spark, first_batch), create_feed_df(spark, second_batch)
    job = run_with_restarts(
        tmp_path, lambda job_dir: NewLinksJob(job_dir, stored_df), *batch_dfs
    )
    assert rows(job.new_links.read()) == [
        ("LVXY1", "MBnew", "DEVICE"),
        ("LVXY1", "NMnew", "COOKIE"),
    ]


def test_live_links_use_event_date_not_arrival_order(spark, tmp_path):
    batches = (
        [("LV0", "NMa", 5), ("LVb", "NMb", 7), ("LVc", "NMc", 1), ("LVd", "NMd", 1)],
        [("LVa", "NMa", 5), ("LV0", "NMb", 6), ("LVc", "NMc", 3), ("LV0", "NMd", 1)],
        [("LV0", "NMb", 2), ("LVc", "NMc", 2), ("LVe", "NMd", 2), ("LVd", "NMd", 1)],
    )
    batch_dfs = (create_edge_df(spark, batch) for batch in batches)
    job = run_with_restarts(
        tmp_path, lambda job_dir: LiveLinksJob(spark, job_dir), *batch_dfs
    )
    expected = [
        ("LVb", "NMb", day(7), day(6)),
        ("LVc", "NMc", day(3), None),
        ("LVe", "NMd", day(2), day(1)),
    ]
    assert rows(job.table.read()) == expected


def test_running_stream_reads_appends_to_initially_empty_store(spark, tmp_path):
    store = EdgeStore(spark, str(tmp_path / "store"))
    job = LiveLinksJob(spark, str(tmp_path / "job"))
    query = job.start(read_edge_stream(store), "1 second")
    try:
        store.append(
            create_edge_df(
                spark, [("LVa", "NMa", 1), ("LVb", "NMb", 1), ("LV0", "NMb", 2)]
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.table.read()) == [("LVa", "NMa", day(1), None)]


def test_optout_filter_routes_each_row_to_one_output(spark, tmp_path):
    stored_df = create_edge_df(spark, [("LV0", "NMout", 1), ("LV0", "NM", 1)])
    held_rows = [
        (COOKIES, "fine::out", "XY1", None),
        (COOKIES, "out", None, None),
        (COOKIES, "out::out", "XY1", None),
    ]
    released_rows = [
        (COOKIES, None, "XY1", None),
        (COOKIES, "now", "0", None),
        (COOKIES, "out", "0", None),
    ]
    second_batch = [
        held_rows[0],
        (COOKIES, "now::", "XY1", None),
        (PHONES, "out", "XY1", None),
    ]
    batch_dfs = create_feed_df(spark, held_rows + released_rows), create_feed_df(
        spark, second_batch
    )
    job = run_with_restarts(
        tmp_path, lambda job_dir: OptOutFilterJob(job_dir, stored_df), *batch_dfs
    )
    assert rows(job.held.read()) == [held_rows[0], *held_rows]
    assert rows(job.file_counts()) == [(COOKIES, 2, 4, 2), (PHONES, 0, 0, 1)]


def test_relink_alert_is_emitted_once_regardless_of_arrival_order(spark, tmp_path):
    batches = (
        [("LV0", "NMa", 1), ("LVb", "NMb", 9), ("LVa", "NMa", 1), ("LVa", "NMa", 9)],
        [("LVa", "NMa", 8), ("LV0", "NMa", 1)],
        [("LV0", "NMb", 2), ("LV0", "NMb", 8), ("LVa", "NMa", 8)],
    )
    batch_dfs = (create_edge_df(spark, batch) for batch in batches)
    job = run_with_restarts(
        tmp_path, lambda job_dir: RelinkAlertJob(spark, job_dir), *batch_dfs
    )
    assert rows(job.alerts.read()) == [
        ("NMa", day(1), "LVa", day(8), 7),
        ("NMb", day(2), "LVb", day(9), 7),
        ("NMb", day(8), "LVb", day(9), 1),
    ]


def test_arrival_monitor_does_not_double_count_rows(spark, tmp_path):
    staged_files = [
        (COOKIES, 1, datetime(2024, 3, 11, 2)),
        (PHONES, 1, datetime(2024, 3, 11, 6)),
    ]
    files_df = create_metadata_df(spark, staged_files, STAGED_FILES_SCHEMA)
    first_batch = [(PHONES, "p", "0", "UNMATCHED"), ("unlisted", "d", "XY1", None)]
    second_batch = [(COOKIES, "c", "XY1", ""), (PHONES, "p", "0", "UNMATCHED")]
    batch_dfs = create_feed_df(spark, first_batch), create_feed_df(spark, second_batch)
    job = run_with_restarts(
        tmp_path, lambda job_dir: ArrivalMonitorJob(job_dir, files_df), *batch_dfs
    )
    expected = [
        (datetime(2024, 3, 11, 0), "Cookie", 1, 0, 1, 0),
        (datetime(2024, 3, 11, 6), "Mobile", 2, 2, 0, 2),
    ]
    assert rows(job.windows.read()) == expected


def test_late_arriving_status_does_not_overwrite_newer_status(spark, tmp_path):
    earlier_time = datetime(2024, 3, 1, 2)
    later_time = datetime(2024, 3, 1, 3)
    batches = (
        [(1, 3, later_time, "disk"), (2, 3, earlier_time, "net")],
        [
            (1, 2, earlier_time, None),
            (2, 2, later_time, None),
            (1, 3, later_time, None),
        ],
    )
    batch_dfs = (
        create_metadata_df(spark, batch, STATUS_UPDATES_SCHEMA) for batch in batches
    )
    job = run_with_restarts(
        tmp_path, lambda job_dir: AuditStateJob(spark, job_dir), *batch_dfs
    )
    assert rows(job.states.read()) == [
        (1, 3, later_time, "disk", True),
        (2, 2, later_time, None, False),
    ]


def test_state_partition_count_is_independent_of_session_shuffle_partitions(
    spark, tmp_path
):
    create_metadata_df(
        spark, [(1, 2, datetime(2024, 3, 1), None)], STATUS_UPDATES_SCHEMA
    ).write.parquet(str(tmp_path / "inbox"))
    stream_df = create_file_stream_reader(spark, STATUS_UPDATES_SCHEMA).parquet(
        str(tmp_path / "inbox")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        query = AuditStateJob(spark, str(tmp_path / "job")).start(stream_df)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == max(
        8, spark.sparkContext.defaultParallelism
    )


def test_micro_batches_use_adaptive_execution_for_skew_handling(spark, tmp_path):
    class PlanInspectionJob(StreamJob):
        def write_batch(self, batch_df, batch_id):
            self.adaptive = (
                "AdaptiveSparkPlan"
                in batch_df.distinct()._jdf.queryExecution().executedPlan().toString()
            )

    feed_df = create_feed_df(spark, [(COOKIES, "c", "XY1", None)])
    feed_df.write.parquet(str(tmp_path / "inbox"))
    job = PlanInspectionJob(spark, str(tmp_path / "job"))
    job.catch_up(
        create_file_stream_reader(spark, feed_df.schema).parquet(
            str(tmp_path / "inbox")
        )
    )
    assert job.adaptive
