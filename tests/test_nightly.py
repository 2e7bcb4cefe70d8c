"""Tests for each outcome of the nightly job, using synthetic feed files."""

import os
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from linkloom.plans import run_reports
from linkloom.plans.catch_up import replay_backlog, run_deliveries
from linkloom.plans.nightly import NightlyJob, Outcome, run_nightly
from linkloom.schema import DETACH, EDGE_KEY, LogType, Status
from linkloom.sources.edge_store import EdgeStore
from tests.support import day, write_feed_file, rows, list_visible_files

RUN_DATE = day(25)
START = datetime(2024, 3, 25, 2)
COOKIE_FEED_PATH = "staging/m_Incr_Cookie_20240323_1.tsv"
MOBILE_FEED_PATH = "staging/m_Incr_Mobile_20240324_1.tsv"
RUN_DATE_FEED_PATH = "staging/m_Incr_Cookie_20240325_1.tsv"
EXPECTED_EDGES = [
    ("LV0", "NMc2", day(23), "detach"),
    ("LVXY1", "MBp1", day(24), "merge"),
    ("LVXY1", "NMc1", day(23), "merge"),
]


class SimulatedProcessKill(BaseException):
    """Simulates a killed process by bypassing the job's exception handlers."""


@pytest.fixture
def job(spark, tmp_path) -> NightlyJob:
    write_feed_file(
        tmp_path / COOKIE_FEED_PATH,
        "c1\tXY1\tUNMATCHED",
        "c1\tXY1\tUNMATCHED",
        "c2\t0\tUNMATCHED",
    )
    write_feed_file(tmp_path / MOBILE_FEED_PATH, "p1\tXY1\tUNMATCHED")
    write_feed_file(tmp_path / RUN_DATE_FEED_PATH, "still upl")
    write_feed_file(tmp_path / "staging/template.tsv")
    (tmp_path / "staging/delivery.done").touch()
    return NightlyJob.at(spark, str(tmp_path))


def get_audit_statuses(job: NightlyJob) -> list[tuple]:
    return rows(job.trail.entries(), "source_location", "process_status_id")


def test_successful_run_appends_edges_writes_audit_log_and_archives_files(
    job, tmp_path
):
    report = job.run(RUN_DATE, START)
    assert (report.outcome, report.files_taken) == (Outcome.SUCCESS, 4)
    assert [partition[1:] for partition in report.appended] == sorted(
        (*edge[2:], 1) for edge in EXPECTED_EDGES
    )
    assert rows(job.store.read(), *EDGE_KEY) == EXPECTED_EDGES

    audit_df = job.trail.entries()
    assert rows(audit_df.drop("process_log_id", "end_time_utc")) == [
        (path, "sor/", 0, 0, datetime(2024, 3, file_day), START, 2, 2, 0, 0)
        for path, file_day in ((COOKIE_FEED_PATH, 23), (MOBILE_FEED_PATH, 24))
    ]
    assert len(set(rows(audit_df, "process_log_id"))) == 2
    assert all(end_time >= START for (end_time,) in rows(audit_df, "end_time_utc"))

    assert list_visible_files(tmp_path / "staging") == [
        RUN_DATE_FEED_PATH.removeprefix("staging/")
    ]
    archived_files = [
        name.partition("/")[2] for name in list_visible_files(tmp_path / "archive")
    ]
    assert archived_files == sorted(
        [
            COOKIE_FEED_PATH,
            MOBILE_FEED_PATH,
            "staging/delivery.done",
            "staging/template.tsv",
        ]
    )


def test_rerun_on_same_date_is_noop(job, tmp_path):
    job.run(RUN_DATE, START)
    files_before = list_visible_files(tmp_path)
    assert job.run(RUN_DATE).outcome == Outcome.NOTHING_TO_DO
    assert list_visible_files(tmp_path) == files_before


@pytest.mark.parametrize("folder", ["destination", "audit", "archive", "quarantine"])
def test_rejects_output_path_inside_staging(spark, tmp_path, folder):
    with pytest.raises(ValueError, match="inside the staging folder"):
        NightlyJob.at(spark, str(tmp_path), **{folder: "staging/out"})


def test_empty_staging_writes_no_files(spark, tmp_path):
    assert (
        run_nightly(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), RUN_DATE
        ).outcome
        == Outcome.NOTHING_TO_DO
    )
    assert list_visible_files(tmp_path) == []


@pytest.mark.parametrize(
    ("name", "line", "outcome"),
    [
        ("m_Incr_Cookie_20240320_1.tsv", "two\tfields", Outcome.MALFORMED_ROW),
        ("m_Incr_Cookie_20240230_1.tsv", "c\tXY1\tUNMATCHED", Outcome.BAD_FILE_DATE),
        ("export.tsv", "two\tfields", Outcome.MALFORMED_ROW),
        (
            "m_Incr_Cookie_20240320_1.tsv.gz",
            "not\treally\tcompressed",
            Outcome.UNREADABLE,
        ),
    ],
)
def test_single_invalid_file_rejects_entire_run(job, tmp_path, name, line, outcome):
    write_feed_file(tmp_path / "staging" / name, line)
    staged_files = list_visible_files(tmp_path / "staging")
    assert job.run(RUN_DATE, START).outcome == outcome
    ((log_id, *audit_fields),) = rows(job.trail.entries())
    assert audit_fields == [
        "",
        "",
        0,
        0,
        datetime(2024, 3, 25),
        START,
        START,
        2,
        Status.FAILURE,
        0,
        0,
    ]
    ((detail_log_id, log_type, message),) = rows(
        job.trail.details(), "process_log_id", "log_type", "log_description"
    )
    assert (detail_log_id, log_type) == (log_id, LogType.ERROR) and name in message
    assert list_visible_files(tmp_path / "staging") == staged_files
    assert not (tmp_path / "sor").exists()


def test_write_failure_marks_all_files_failed_and_preserves_staging(job, tmp_path):
    (tmp_path / "sor").touch()
    staged_files = list_visible_files(tmp_path / "staging")
    report = job.run(RUN_DATE, START)
    assert report.outcome == Outcome.FAILED
    assert get_audit_statuses(job) == [
        (COOKIE_FEED_PATH, Status.FAILURE),
        (MOBILE_FEED_PATH, Status.FAILURE),
    ]
    details = rows(job.trail.details(), "process_log_id", "log_type", "log_description")
    assert details == [
        (log_id, LogType.ERROR, report.error)
        for (log_id,) in rows(job.trail.entries(), "process_log_id")
    ]
    assert list_visible_files(tmp_path / "staging") == staged_files


def test_retry_after_kill_between_appends_completes_without_duplicates(
    job, monkeypatch
):
    original_write_branch = EdgeStore.write_branch

    def crash_before_detach_write(store, edges, loads, max_files):
        if any(partition.edge_type == DETACH for partition in loads):
            raise SimulatedProcessKill
        original_write_branch(store, edges, loads, max_files)

    with monkeypatch.context() as patch, pytest.raises(SimulatedProcessKill):
        patch.setattr(EdgeStore, "write_branch", crash_before_detach_write)
        job.run(RUN_DATE, START)
    assert rows(job.store.read(), *EDGE_KEY) == EXPECTED_EDGES[1:]
    assert (
        rows(job.trail.entries(), "process_status_id", "end_time_utc")
        == [(Status.IN_PROGRESS, START)] * 2
    )

    assert job.run(RUN_DATE).outcome == Outcome.SUCCESS
    assert rows(job.store.read(), *EDGE_KEY) == EXPECTED_EDGES
    assert get_audit_statuses(job) == [
        (path, status)
        for path in (COOKIE_FEED_PATH, MOBILE_FEED_PATH)
        for status in (1, 2)
    ]


def test_archive_failure_fails_run_and_retry_adds_no_duplicates(job):
    class DiskFullArchive:
        def retire(self, folder, names):
            raise OSError("no space left")

    assert (
        replace(job, archive=DiskFullArchive()).run(RUN_DATE, START).outcome
        == Outcome.FAILED
    )
    assert get_audit_statuses(job) == [
        (COOKIE_FEED_PATH, Status.FAILURE),
        (MOBILE_FEED_PATH, Status.FAILURE),
    ]
    retry_report = job.run(RUN_DATE)
    assert (retry_report.outcome, retry_report.appended) == (Outcome.SUCCESS, ())
    assert rows(job.store.read(), *EDGE_KEY) == EXPECTED_EDGES


def test_output_file_count_scales_with_input_size_and_empty_partitions_are_skipped(
    spark, tmp_path
):
    write_feed_file(
        tmp_path / COOKIE_FEED_PATH,
        *(f"c{n}\t{'0' if n % 2 else n + 1}\tUNMATCHED" for n in range(1000)),
    )
    write_feed_file(tmp_path / MOBILE_FEED_PATH, "p1\tXY1\tUNMATCHED")
    target_file_bytes = (
        sum(path.stat().st_size for path in (tmp_path / "staging").iterdir()) // 7 + 1
    )
    run_nightly(
        spark,
        str(tmp_path / "staging"),
        str(tmp_path / "out"),
        RUN_DATE,
        target_file_bytes,
    )
    file_counts = {
        str(path)[-26:]: len(list_visible_files(path))
        for path in (tmp_path / "out/LV/incr").glob("date=*/type=*")
    }
    assert sorted(file_counts.values()) == [1, 5, 7]
    assert not (tmp_path / "out/LV/incr/date=2024-03-24/type=detach").exists()


def test_failed_delivery_does_not_block_other_deliveries(spark, tmp_path):
    for folder, line in (
        ("a", "cut"),
        ("b", "c1\tXY1\tUNMATCHED"),
        ("b/inner", "c2::c1\tXY1\tUNMATCHED"),
    ):
        write_feed_file(
            tmp_path / "inbox" / folder / "m_Incr_Cookie_20240323_1.tsv", line
        )
    write_feed_file(tmp_path / "inbox/c/not_compressed.gz")
    job = NightlyJob.at(spark, str(tmp_path), staging="inbox")
    reports = run_deliveries(job, RUN_DATE)
    assert rows(run_reports.summarize_delivery_outcomes(job, reports)) == [
        ("inbox/a", "malformed_row", 1, 1, 1, 1),
        ("inbox/b", "success", 1, 1, 0, 0),
        ("inbox/b/inner", "success", 1, 1, 0, 0),
        ("inbox/c", "unreadable", 1, 1, 1, 1),
    ]
    assert reports["inbox/b/inner"].appended == (
        ("inbox/b/inner", day(23), "merge", 2),
    )
    assert job.trail.entries(reports["inbox/b"].run_id).count() == 1
    assert rows(job.store.read(), "node_y_id_val") == [("NMc1",), ("NMc1",), ("NMc2",)]
    assert list_visible_files(tmp_path / "inbox") == [
        "a/m_Incr_Cookie_20240323_1.tsv",
        "c/not_compressed.gz",
    ]


def test_run_receipt_lists_every_staged_object(job, tmp_path):
    hidden_path = "staging/_Incr_Cookie_20240310_2.tsv"
    undated_path = tmp_path / "staging/.undated"
    write_feed_file(tmp_path / hidden_path, "c9\t0\tUNMATCHED")
    write_feed_file(undated_path, "c8\tXY1\tUNMATCHED")
    rejected_receipt_df = run_reports.build_run_receipt(job, job.run(RUN_DATE)).drop(
        "object_path"
    )
    assert rows(rejected_receipt_df) == [("rejected", 0, 0, True)] * 6 + [
        ("waiting", 0, 0, True)
    ]
    write_feed_file(undated_path)
    assert rows(run_reports.build_run_receipt(job, job.run(RUN_DATE))) == [
        ("staging/.undated", "empty", 0, 0, False),
        (hidden_path, "ingested", 1, 1, False),
        ("staging/delivery.done", "empty", 0, 0, False),
        (COOKIE_FEED_PATH, "ingested", 3, 1, False),
        (RUN_DATE_FEED_PATH, "waiting", 0, 0, True),
        (MOBILE_FEED_PATH, "ingested", 1, 0, False),
        ("staging/template.tsv", "empty", 0, 0, False),
    ]
    assert ("LV0", "NMc9", day(10), "detach") in rows(job.store.read(), *EDGE_KEY)


def test_backlog_replay_assigns_files_to_scheduled_runs(spark, tmp_path):
    arrival_times = {
        "20240310_on-time": datetime(2024, 3, 11, 2),
        "20240310_same-night": datetime(2024, 3, 10, 1),
        "20240310_just-late": datetime(2024, 3, 11, 2, 0, 1),
        "20240310_too-new": datetime(2024, 3, 20),
        "undated_1": datetime(2024, 3, 10),
    }
    for name, arrival_time in arrival_times.items():
        path = tmp_path / f"staging/m_Incr_Cookie_{name}"
        write_feed_file(path, "c1\tXY1\tUNMATCHED")
        os.utime(path, (0, arrival_time.replace(tzinfo=UTC).timestamp()))
    write_feed_file(
        tmp_path / "staging/m_Incr_Cookie_20240310_cut", "c9\tXY9\tUNMATCHED", "cut"
    )
    os.utime(tmp_path / "staging/m_Incr_Cookie_20240310_cut", (0, 0))

    job = NightlyJob.at(spark, str(tmp_path))
    report = replay_backlog(job, until=datetime(2024, 3, 15))
    assert report.run.appended == (
        (day(11), day(10), "merge", 1),
        (day(12), day(10), "merge", 1),
    )
    assert job.store.read().count() == 2
    start_times = rows(job.trail.entries(), "source_location", "start_time_utc")
    run_days = {
        path.rpartition("_")[2]: start_time.day for path, start_time in start_times
    }
    assert run_days == {"on-time": 11, "same-night": 11, "just-late": 12}
    assert report.undated == ["staging/m_Incr_Cookie_undated_1"]
    assert report.refused == ["staging/m_Incr_Cookie_20240310_cut"]
    assert len(list_visible_files(tmp_path / "staging")) == 3


def test_quarantine_excludes_invalid_nodes_and_retains_rejected_rows(spark, tmp_path):
    write_feed_file(
        tmp_path / COOKIE_FEED_PATH, "c1\tXY1\t", "\tXY2\thYshort", "c3\t\tUNMATCHED"
    )
    job = NightlyJob.at(spark, str(tmp_path), quarantine="quarantine/")
    assert job.run(RUN_DATE).outcome == Outcome.SUCCESS
    assert rows(job.store.read(), *EDGE_KEY) == [("LVXY1", "NMc1", day(23), "merge")]
    assert rows(job.quarantine.read(), "device_id", "reason") == [
        (None, "no_node"),
        ("c3", "no_individual"),
    ]


def test_reports_reflect_failed_run_and_retry(job, tmp_path):
    files_df = (
        job.staging.listing()
        .select("file_path")
        .filter(col("file_path").isin(COOKIE_FEED_PATH, RUN_DATE_FEED_PATH))
    )
    (tmp_path / "blocked").touch()
    error = (
        NightlyJob.at(job.spark, str(tmp_path), destination="blocked/")
        .run(RUN_DATE, START)
        .error
    )
    assert rows(run_reports.get_failed_files(job))[0] == (
        COOKIE_FEED_PATH,
        datetime(2024, 3, 23),
        3,
        1,
        3,
        error,
        True,
    )
    assert rows(run_reports.get_rejected_runs(job)) == []
    job.run(RUN_DATE)
    assert rows(run_reports.get_failed_files(job), "still_staged") == [(False,)] * 2
    assert rows(run_reports.with_consumption_status(job, files_df)) == [
        (COOKIE_FEED_PATH, False, 2),
        (RUN_DATE_FEED_PATH, True, 0),
    ]
