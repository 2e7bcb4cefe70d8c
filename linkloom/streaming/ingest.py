"""Streaming jobs over the staging directory: nightly ingestion and read-only consumers of staged rows."""

import hashlib
import logging
from abc import abstractmethod
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkloom.plans.nightly import NightlyJob, Outcome, as_run_inputs
from linkloom.schema import FEED_ROWS_SCHEMA, TEXT, Process, layout
from linkloom.sources import filesystem
from linkloom.sources.audit_trail import format_error, utc_now
from linkloom.sources.feed_files import FeedScan, scan_feed
from linkloom.sources.result_tables import AppendTable
from linkloom.sources.staging import StagingArea, file_paths
from linkloom.streaming.inputs import StagedFileSource
from linkloom.streaming.job import StreamJob

log = logging.getLogger(__name__)


class StagingStream(StreamJob):
    """Base class for streams of staged files. Files whose path contains ``run_date`` are deferred to a later run.

    A file that grows or is redelivered under the same name is treated as a new delivery.
    """

    def __init__(self, staging: StagingArea, folder: str, run_date: date):
        super().__init__(staging.spark, folder)
        self.staging = staging
        self.run_date = run_date

    def drain(self, max_batch_bytes: int | None = None) -> None:
        """Resume from the checkpoint, process the eligible files that are new or changed, and stop."""
        source = StagedFileSource(self.staging, self.path("arrivals"))
        source.announce(self.run_date, max_batch_bytes)
        self.catch_up(source.stream())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process the files not consumed or modified since listing. Modified files reappear in a later micro-batch."""
        files_df = self.staging.unchanged(batch_df)
        if file_paths(files_df):
            self.take_files(files_df, batch_id)

    @abstractmethod
    def take_files(self, files_df: DataFrame, batch_id: int) -> None:
        """Process the listed files and update the outputs."""


class StreamingIngest(StagingStream):
    """Ingest each staged file once, as it arrives, using a nightly job's steps, edge store and audit trail.

    Undated files that contain rows remain in staging and are recorded in ``undated_files``. A malformed row
    fails the stream before its micro-batch writes any edges, and is logged as in a nightly run. The stream can
    resume once the file is fixed or removed.
    """

    def __init__(
        self,
        nightly_job: NightlyJob,
        folder: str,
        run_date: date,
        started_at: datetime | None = None,
    ):
        super().__init__(nightly_job.staging, folder, run_date)
        self.nightly = nightly_job
        self.started_at = started_at
        self.undated_files = AppendTable(
            self.spark, self.path("undated_files"), layout(file_path=TEXT)
        )
        digest = hashlib.sha256(
            filesystem.qualify_path(self.spark, folder).encode()
        ).hexdigest()
        self._run_prefix = f"stream-{digest[:16]}-"

    def take_files(self, files_df: DataFrame, batch_id: int) -> None:
        """Validate, log, ingest and archive the files. A retried file adds only edges missing from the store."""
        job = self.nightly
        run_id = f"{self._run_prefix}{batch_id}"
        started_at = self.started_at or utc_now()
        try:
            scan = scan_feed(as_run_inputs(files_df, started_at))
            rows_df = scan.all_rows()
        except Exception as error:
            job.trail.reject(
                Process.INCREMENTAL,
                self.run_date,
                started_at,
                {None: format_error(error)},
            )
            raise
        has_date = col("file_date").isNotNull()
        if undated_paths := file_paths(undated_df := scan.with_rows.filter(~has_date)):
            log.warning("no valid date in the name of %s", ", ".join(undated_paths))
            self.undated_files.append(undated_df, run_id)
        report = job.ingest(
            FeedScan(
                scan.files.filter(has_date | (col("data_rows") == 0)),
                rows_df.filter(has_date),
            ),
            run_id,
        )
        if report.outcome != Outcome.SUCCESS:
            raise RuntimeError(report.error)


class StagedRowStream(StagingStream):
    """Pass rows from staged files to a job that does not use Spark's state store, leaving the files in staging."""

    def __init__(self, job: StreamJob, staging: StagingArea, run_date: date):
        super().__init__(staging, job.folder, run_date)
        self.job = job

    def take_files(self, files_df: DataFrame, batch_id: int) -> None:
        """Parse the files and pass their rows to the job. A malformed row fails the stream."""
        self.job.write_batch(
            self.job.prepare(
                scan_feed(files_df).all_rows().select(*FEED_ROWS_SCHEMA.names)
            ),
            batch_id,
        )
