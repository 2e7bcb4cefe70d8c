"""Variants of the nightly job: backlog replay, per-delivery runs and backfills of redelivered dates."""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from linkloom.functions import paths
from linkloom.functions.columns import timestamp_ntz_literal
from linkloom.operators.deliveries import with_due_run
from linkloom.operators.edges import (
    filter_dated_rows,
    filter_eligible_rows,
    with_provenance,
)
from linkloom.plans.maintenance import backfill
from linkloom.plans.nightly import (
    NightlyJob,
    Outcome,
    RunReport,
    as_run_inputs,
    find_rejection_reason,
)
from linkloom.schema import Process
from linkloom.sources.audit_trail import delivery_run_id, format_error, utc_now
from linkloom.sources.feed_files import FeedScan, scan_feed
from linkloom.sources.staging import file_paths
from linkloom.sources.tables import materialize_in_memory

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacklogReport:
    """Result of a backlog replay: the run report and the files left in staging."""

    run: RunReport
    undated: list[str]
    refused: list[str]


def replay_backlog(job: NightlyJob, until: datetime | None = None) -> BacklogReport:
    """Ingest each staged file under its scheduled nightly run, up to and including the run at ``until``.

    The store and audit trail end up as if each run had executed separately: a file is logged under its run,
    and rows are deduplicated only within a run. All runs share one scan and one append, with the run as
    a column. Undated and malformed files stay in staging and don't block the rest.
    """
    listing = with_due_run(with_provenance(job.staging.listing())).withColumn(
        "run_date", to_date("started_at")
    )
    undated_paths = file_paths(listing.filter(col("file_date").isNull()))
    for path in undated_paths:
        log.warning("leaving %s staged: no valid date in the name", path)
    dated_files = listing.filter(col("file_date").isNotNull())
    scan = scan_feed(
        dated_files
        if until is None
        else dated_files.filter(col("started_at") <= timestamp_ntz_literal(until))
    )
    valid_scan = FeedScan(scan.files.filter(col("malformed_rows") == 0), scan.rows)
    report = (
        job.ingest(valid_scan)
        if file_paths(valid_scan.files)
        else RunReport(Outcome.NOTHING_TO_DO)
    )
    return BacklogReport(report, undated_paths, file_paths(scan.refused))


def run_deliveries(
    job: NightlyJob, run_date: date, started_at: datetime | None = None
) -> dict[str, RunReport]:
    """Process each staging folder as a separate run, so that one bad delivery can't block the others.

    Returns a report per folder. The runs share one scan and one append, with the folder as a column.
    """
    started_at = started_at or utc_now()
    listing = job.staging.listing().withColumn(
        "delivery", paths.parent_folder(col("file_path"))
    )
    default_reports = dict.fromkeys(
        sorted(_count_files_by_delivery(listing)), RunReport(Outcome.NOTHING_TO_DO)
    )
    return default_reports | _run_delivery_batch(
        job,
        as_run_inputs(filter_eligible_rows(listing, run_date), started_at),
        run_date,
        started_at,
    )


def _count_files_by_delivery(files: DataFrame) -> Counter[str]:
    return Counter(folder for (folder,) in files.select("delivery").collect())


def _run_delivery_batch(
    job: NightlyJob, files: DataFrame, run_date: date, started_at: datetime
) -> dict[str, RunReport]:
    file_counts = _count_files_by_delivery(files)
    delivery = col("delivery")
    reports = {}
    try:
        scan = scan_feed(files)
        invalid_deliveries = _count_files_by_delivery(
            scan.refused
        ) | _count_files_by_delivery(scan.with_rows.filter("file_date IS NULL"))
        rejections = {
            folder: find_rejection_reason(scan.where(delivery == folder))
            for folder in invalid_deliveries
        }
    except Exception as error:
        if len(file_counts) > 1:
            # One unreadable file fails the whole scan. Bisect the deliveries to isolate its folder in a few more scans.
            in_first_half = delivery.isin(list(file_counts)[::2])
            first_reports, second_reports = (
                _run_delivery_batch(job, files.filter(predicate), run_date, started_at)
                for predicate in (in_first_half, ~in_first_half)
            )
            return first_reports | second_reports
        rejections = dict.fromkeys(
            file_counts, (Outcome.UNREADABLE, format_error(error))
        )
    if rejections:
        messages = {folder: message for folder, (_, message) in rejections.items()}
        run_id = job.trail.reject(Process.INCREMENTAL, run_date, started_at, messages)
        for folder, (outcome, message) in rejections.items():
            log.error("delivery %s rejected: %s", folder, message)
            reports[folder] = RunReport(
                outcome,
                file_counts[folder],
                delivery_run_id(run_id, folder),
                error=message,
            )
    if accepted := file_counts.keys() - rejections.keys():
        batch_report = job.ingest(
            scan.where(~delivery.isin(list(rejections))), per="delivery"
        )
        for folder in accepted:
            appended = tuple(
                part for part in batch_report.appended if part.run == folder
            )
            run_id = delivery_run_id(batch_report.run_id, folder)
            reports[folder] = RunReport(
                batch_report.outcome,
                file_counts[folder],
                run_id,
                appended,
                batch_report.error,
            )
    return reports


def backfill_staged(job: NightlyJob, run_date: date) -> DataFrame:
    """Backfill from the dated, eligible staged files, overwriting the partitions that their edges cover.

    The files are logged and archived as in a nightly run, so no later run ingests them again. A malformed row
    raises before anything changes. Returns the replaced partitions with their row counts before and after.
    """
    files = materialize_in_memory(
        filter_dated_rows(filter_eligible_rows(job.staging.listing(), run_date))
    )
    scan = scan_feed(as_run_inputs(files, utc_now()))
    feed_rows = scan.all_rows()
    with job.trail.logged(Process.INCREMENTAL, scan.with_rows, job.destination) as run:
        replaced_partitions = backfill(
            job.store, job.derive(feed_rows, run.run_id), job.archive
        )
    job.staging.release(scan.files, job.archive)
    return replaced_partitions
