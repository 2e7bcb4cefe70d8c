"""Nightly job that ingests staged files as deduplicated merge and detach edges and audits every step.

=========================  =============================  =============  ================
Scenario                   Audit trail                    Store          Input files
=========================  =============================  =============  ================
no eligible files          no entries                     unchanged      none
malformed row              one failed entry with a cause  unchanged      stay staged
undated file with rows     one failed entry with a cause  unchanged      stay staged
error while writing        every file failed, with cause  maybe partial  stay staged
killed while writing       every file left in progress    maybe partial  stay staged
success                    every non-empty file succeeds  appended       archived
error while archiving      success updated to failure     appended       partially staged
=========================  =============================  =============  ================

Retries are idempotent: if an earlier run attempted any input file, only edges missing from the store are
appended. A file that is modified during a run stays staged and is reprocessed by the next run.
"""

import logging
import math
from dataclasses import dataclass
from datetime import date, datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.functions.columns import timestamp_ntz_literal
from linkloom.operators.deliveries import STAGING_PREFIX
from linkloom.operators.edges import (
    derive_clean_edges,
    derive_edges,
    filter_eligible_rows,
    find_invalid_rows,
    to_store_schema,
    with_provenance,
)
from linkloom.plans.maintenance import find_missing_edges
from linkloom.schema import PARTITION_COLUMNS, INVALID_ROWS_SCHEMA, Process
from linkloom.sources import filesystem
from linkloom.sources.archive import Archive, FileCleanupPolicy
from linkloom.sources.audit_trail import AuditTrail, format_error, utc_now
from linkloom.sources.edge_store import (
    INCREMENTAL_FOLDER,
    MAX_DETACH_FILES,
    TARGET_FILE_BYTES,
    EdgeStore,
)
from linkloom.sources.feed_files import FeedScan, scan_feed
from linkloom.sources.result_tables import AppendTable
from linkloom.sources.staging import StagingArea, file_paths, total_bytes
from linkloom.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


class Outcome(StrEnum):
    """Final status of a run."""

    NOTHING_TO_DO = "nothing_to_do"
    SUCCESS = "success"
    MALFORMED_ROW = "malformed_row"
    BAD_FILE_DATE = "bad_file_date"
    UNREADABLE = "unreadable"
    FAILED = "failed"


class PartitionAppend(NamedTuple):
    """Number of edges appended to one partition by a run, identified by its date or delivery."""

    run: date | str
    edge_date: date
    edge_type: str
    edge_count: int


@dataclass(frozen=True)
class RunReport:
    """Summary of a run. ``run_id`` identifies its audit entries, and ``files`` lists its input files."""

    outcome: Outcome
    files_taken: int = 0
    run_id: str | None = None
    appended: tuple[PartitionAppend, ...] = ()
    error: str | None = None
    files: DataFrame | None = None


@dataclass(frozen=True)
class NightlyJob:
    """Nightly ingestion job and its storage locations. ``destination`` names the store in the audit trail.

    If a ``quarantine`` table is set, missing IDs and malformed household IDs produce no nodes, and rows
    with no remaining nodes are appended to that table. ``max_detach_files`` caps the number of files, and
    therefore write tasks, for a day's opt-outs. For very large feeds, set it to 0 to size them like merge files.
    """

    staging: StagingArea
    store: EdgeStore
    trail: AuditTrail
    archive: FileCleanupPolicy
    destination: str
    quarantine: AppendTable | None = None
    max_detach_files: int = MAX_DETACH_FILES

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        staging: str = STAGING_PREFIX,
        destination: str = "sor/",
        audit: str = "audit/",
        archive: str = "archive/",
        quarantine: str | None = None,
        target_file_bytes: int = TARGET_FILE_BYTES,
        max_detach_files: int = MAX_DETACH_FILES,
        part_suffix: str = "",
    ) -> "NightlyJob":
        """Create the job for a bucket. ``staging`` is relative to ``root``, as are the other folders unless absolute."""
        staging_area = StagingArea(spark, root, staging, part_suffix)

        def resolve_path(folder: str) -> str:
            is_absolute = folder.startswith("/") or ":/" in folder
            path = filesystem.qualify_path(
                spark, folder if is_absolute else filesystem.join(root, folder)
            )
            if f"{path}/".startswith(f"{staging_area.folder}/"):
                raise ValueError(
                    f"{folder} lies inside the staging folder, where runs would take it for input"
                )
            return path

        return cls(
            staging_area,
            EdgeStore(
                spark,
                filesystem.join(resolve_path(destination), INCREMENTAL_FOLDER),
                target_file_bytes,
            ),
            AuditTrail(spark, resolve_path(audit)),
            Archive(spark, resolve_path(archive)),
            destination,
            (
                AppendTable(spark, resolve_path(quarantine), INVALID_ROWS_SCHEMA)
                if quarantine
                else None
            ),
            max_detach_files,
        )

    @property
    def spark(self) -> SparkSession:
        """The job's Spark session."""
        return self.staging.spark

    def run(self, run_date: date, started_at: datetime | None = None) -> RunReport:
        """Ingest staged files whose path does not contain ``run_date``. Failures are logged and reported, not raised."""
        started_at = started_at or utc_now()
        eligible_files, file_count = None, 0
        try:
            eligible_files = filter_eligible_rows(self.staging.listing(), run_date)
            file_count = len(file_paths(eligible_files))
            if not file_count:
                log.info("no eligible file in %s", self.staging.folder)
                return RunReport(Outcome.NOTHING_TO_DO)
            scan = scan_feed(as_run_inputs(eligible_files, started_at))
            rejection_reason = find_rejection_reason(scan)
        except Exception as error:
            rejection_reason = Outcome.UNREADABLE, format_error(error)
        if rejection_reason is None:
            return self.ingest(scan)
        outcome, message = rejection_reason
        log.error("run of %s rejected: %s", run_date, message)
        run_id = self.trail.reject(
            Process.INCREMENTAL, run_date, started_at, {None: message}
        )
        return RunReport(
            outcome, file_count, run_id, error=message, files=eligible_files
        )

    @scratch_scope()
    def ingest(
        self, scan: FeedScan, run_id: str | None = None, per: str = "run_date"
    ) -> RunReport:
        """Log, append and archive validated files. Files are grouped into runs by the column named in ``per``."""
        file_count = len(file_paths(scan.files))
        is_retry = self.trail.has_attempted(scan.with_rows)
        entries = self.trail.open(
            Process.INCREMENTAL, scan.with_rows, self.destination, run_id
        )
        try:
            appended = self._append(scan, entries.run_id, per, is_retry)
            entries.succeed()
            self.staging.release(scan.files, self.archive)
        except Exception as error:
            message = format_error(error)
            log.error("run %s failed: %s", entries.run_id, message)
            entries.fail(message)
            return RunReport(
                Outcome.FAILED,
                file_count,
                entries.run_id,
                error=message,
                files=scan.files,
            )
        return RunReport(
            Outcome.SUCCESS,
            file_count,
            entries.run_id,
            tuple(sorted(appended)),
            files=scan.files,
        )

    def _append(
        self, scan: FeedScan, run_id: str, per: str, is_retry: bool
    ) -> list[PartitionAppend]:
        """Append the edges derived from the scanned rows. If ``is_retry``, skip edges already in the store."""
        # Fail fast on an unwritable destination, before the expensive edge derivation.
        filesystem.make_folder(self.spark, self.store.root)
        edges = materialize(self.derive(scan.rows, run_id, per))
        if is_retry:
            edges = find_missing_edges(self.store, edges)
        max_merge_files = math.ceil(
            total_bytes(scan.files) / self.store.target_file_bytes
        )
        partition_stats = self.store.append(
            to_store_schema(edges),
            max_merge_files=max_merge_files,
            max_detach_files=self.max_detach_files,
        )
        runs = {run for (run,) in scan.with_rows.select(per).collect()}
        if len(runs) > 1:
            return [
                PartitionAppend(*row)
                for row in edges.groupBy(per, *PARTITION_COLUMNS).count().collect()
            ]
        return [
            PartitionAppend(*runs, *partition, stats.rows)
            for partition, stats in partition_stats.items()
        ]

    def derive(self, rows: DataFrame, run_id: str, per: str = "run_date") -> DataFrame:
        """Derive each run's distinct edges. If a quarantine table is set, eagerly write invalid rows to it."""
        if self.quarantine is None:
            return derive_edges(rows, [per])
        self.quarantine.append(find_invalid_rows(rows).hint("rebalance"), run_id)
        return derive_clean_edges(rows, [per])


def as_run_inputs(listing: DataFrame, started_at: datetime) -> DataFrame:
    """Add provenance columns and the run's ``started_at`` and ``run_date`` to a file listing."""
    run_columns = {
        "started_at": timestamp_ntz_literal(started_at),
        "run_date": lit(started_at.date()),
    }
    return with_provenance(listing).withColumns(run_columns)


def find_rejection_reason(scan: FeedScan) -> tuple[Outcome, str] | None:
    """Return the outcome and error message if the whole batch must be rejected, otherwise ``None``."""
    undated_files = scan.with_rows.filter(col("file_date").isNull())
    for outcome, reason, files in (
        (Outcome.MALFORMED_ROW, "rows without exactly three fields", scan.refused),
        (Outcome.BAD_FILE_DATE, "no valid date in the name", undated_files),
    ):
        if invalid_paths := file_paths(files):
            return outcome, "\n".join(
                [f"{len(invalid_paths)} file(s) with {reason}", *invalid_paths]
            )
    return None


def run_nightly(
    spark: SparkSession,
    staging: str,
    destination: str,
    run_date: date,
    target_file_bytes: int = TARGET_FILE_BYTES,
    part_suffix: str = "",
) -> RunReport:
    """Run the job on a staging folder, using sibling ``audit`` and ``archive`` folders."""
    root, _, staging_name = filesystem.qualify_path(spark, staging).rpartition("/")
    destination = filesystem.qualify_path(spark, destination)
    job = NightlyJob.at(
        spark,
        root,
        staging_name,
        destination,
        target_file_bytes=target_file_bytes,
        part_suffix=part_suffix,
    )
    return job.run(run_date)
