"""Audit trail of each run's input files, final status and errors."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from linkloom.functions.columns import timestamp_ntz_literal
from linkloom.operators.audit import apply_status_updates
from linkloom.schema import (
    DATE,
    PROCESS_DETAIL_LOG_SCHEMA,
    PROCESS_LOG_SCHEMA,
    STATUS_UPDATES_SCHEMA,
    TEXT,
    TIME,
    LogType,
    Process,
    Status,
    extend_schema,
    layout,
)
from linkloom.sources import filesystem
from linkloom.sources.result_tables import AppendTable
from linkloom.sources.tables import create_metadata_df

RUN_INPUTS_SCHEMA = layout(file_path=TEXT, file_date=DATE, started_at=TIME)
REJECTIONS_SCHEMA = extend_schema(
    RUN_INPUTS_SCHEMA, delivery=TEXT, log_description=TEXT
)
OPENED_ENTRIES_SCHEMA = extend_schema(PROCESS_LOG_SCHEMA, run_id=TEXT)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the audit trail."""
    return datetime.now(UTC).replace(tzinfo=None)


def format_error(error: BaseException) -> str:
    """Format an exception as an audit message. JVM errors get one line per exception in the cause chain."""
    causes = []
    cause = getattr(error, "java_exception", None)
    while cause is not None:
        causes.append(cause.toString())
        cause = cause.getCause()
    return "\n".join(causes) or f"{type(error).__name__}: {error}"


def build_single_input(
    spark: SparkSession, location: str, effective_date: date, started_at: datetime
) -> DataFrame:
    """Build the inputs DataFrame for a run with a single audit entry."""
    return create_metadata_df(
        spark, [(location, effective_date, started_at)], RUN_INPUTS_SCHEMA
    )


def delivery_run_id(run_id: str, delivery: str | None) -> str:
    """Return the run ID for one of several deliveries logged together."""
    return run_id if delivery is None else f"{run_id}/{delivery}"


def _generate_id(*key_columns: Column) -> Column:
    """Generate an ID from a 62-bit hash, offset above any sequential ID, so writers need no shared counter."""
    return shiftrightunsigned(xxhash64(*key_columns), 2) + (1 << 62)


def _build_entries(
    process: Process, inputs: DataFrame, destination: str, status: Status, run_id: str
) -> DataFrame:
    """Add the audit entry columns to the inputs."""
    defaults = {"delivery": lit(None), "parent_process_log_id": lit(0)}
    inputs_with_defaults = inputs.withColumns(
        {name: value for name, value in defaults.items() if name not in inputs.columns}
    )
    run_id_col = concat_ws("/", lit(run_id), "delivery")
    columns = {
        "process_log_id": _generate_id(
            run_id_col, col("file_path"), col("parent_process_log_id")
        ),
        "source_location": col("file_path"),
        "destination_location": lit(destination),
        "source_record_count": lit(0),
        "destination_record_count": lit(0),
        "effective_date_utc": col("file_date").cast(TIME),
        "start_time_utc": col("started_at"),
        "end_time_utc": col("started_at"),
        "process_id": lit(process),
        "process_status_id": lit(status),
        "process_instance_id": lit(0),
        "run_id": run_id_col,
    }
    return inputs_with_defaults.withColumns(columns).hint("rebalance")


class AuditTrail:
    """An audit log backed by three append-only tables: initial entries, status updates and messages.

    Nothing is updated in place, so a run cannot corrupt another run's entries, and multiple jobs can
    log concurrently. :meth:`entries` returns the latest state of each entry.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.opened = AppendTable(
            spark, filesystem.join(root, "process_log"), OPENED_ENTRIES_SCHEMA
        )
        self.updates = AppendTable(
            spark, filesystem.join(root, "status_updates"), STATUS_UPDATES_SCHEMA
        )
        self.messages = AppendTable(
            spark,
            filesystem.join(root, "process_detail_log"),
            PROCESS_DETAIL_LOG_SCHEMA,
        )

    def entries(self, run_id: str | None = None) -> DataFrame:
        """Return the current state of all entries, optionally filtered to one run."""
        initial_entries = self.opened.read(run_id and run_id.partition("/")[0])
        if run_id is not None:
            initial_entries = initial_entries.filter(col("run_id") == run_id)
        return apply_status_updates(initial_entries, self.updates.read()).select(
            *PROCESS_LOG_SCHEMA.names
        )

    def details(self) -> DataFrame:
        """Return all detail log messages."""
        return self.messages.read()

    def adopt(self, entries: DataFrame, updates: DataFrame | None = None) -> None:
        """Import externally logged entries and any status updates for them, preserving their IDs."""
        batch_id = f"adopted-{uuid4().hex}"
        self.opened.append(entries.withColumn("run_id", lit(batch_id)), batch_id)
        if updates is not None:
            self.updates.append(updates, batch_id)

    def close(
        self,
        entries: DataFrame,
        status: Status,
        now: datetime,
        message: str | None = None,
    ) -> None:
        """Record a final status for the entries. The end time is the later of ``now`` and the start time."""
        updates = entries.select(
            "process_log_id",
            lit(status).alias("process_status_id"),
            greatest("start_time_utc", timestamp_ntz_literal(now)).alias(
                "end_time_utc"
            ),
            lit(message).cast(TEXT).alias("error_message"),
        )
        self.updates.append(updates, uuid4().hex)

    def fail(self, entries: DataFrame, message: str, now: datetime) -> None:
        """Mark the entries as failed, even if they previously succeeded, and log the error for each."""
        self.close(entries, Status.FAILURE, now, message)
        self.add_messages(
            entries.withColumn("log_description", lit(message)), LogType.ERROR
        )

    def add_messages(self, messages: DataFrame, log_type: LogType) -> None:
        """Append a detail log record for each ``process_log_id`` and ``log_description``."""
        batch_id = uuid4().hex
        detail_id = _generate_id(lit(batch_id), col("process_log_id"))
        details = messages.withColumns(
            {"process_detail_log_id": detail_id, "log_type": lit(log_type)}
        )
        self.messages.append(details, batch_id)

    def has_attempted(self, files: DataFrame) -> bool:
        """Return whether an earlier run attempted any of these files and so may have already written edges."""
        source_locations = files.select(col("file_path").alias("source_location"))
        return (
            not self.opened.read()
            .join(source_locations, "source_location", "semi")
            .isEmpty()
        )

    def open(
        self,
        process: Process,
        inputs: DataFrame,
        destination: str,
        run_id: str | None = None,
    ) -> "AuditedRun":
        """Log each row of ``inputs`` (``file_path``, ``file_date``, ``started_at``) as in progress.

        Reopening the same ``run_id`` is idempotent and reuses its existing entries. Inputs may reference a
        preceding entry through ``parent_process_log_id``. If they have a ``delivery`` column, each delivery is
        logged as a separate run, with the ID returned by :func:`delivery_run_id`.
        """
        run_id = run_id or uuid4().hex
        self.opened.append(
            _build_entries(process, inputs, destination, Status.IN_PROGRESS, run_id),
            run_id,
        )
        return AuditedRun(self, run_id)

    @contextmanager
    def logged(
        self,
        process: Process,
        inputs: DataFrame,
        destination: str,
        run_id: str | None = None,
    ) -> Iterator["AuditedRun"]:
        """Open entries for the block and record success or failure on exit. A killed run leaves them in progress."""
        run = self.open(process, inputs, destination, run_id)
        try:
            yield run
        except Exception as error:
            run.fail(format_error(error))
            raise
        run.succeed()

    def reject(
        self,
        process: Process,
        run_date: date,
        started_at: datetime,
        messages: Mapping[str | None, str],
    ) -> str:
        """Log one failed entry, with empty locations, for each run that failed before opening any file.

        ``messages`` maps each delivery (``None`` for a regular run) to its error message. Returns the run ID.
        """
        run_id = uuid4().hex
        inputs = create_metadata_df(
            self.spark,
            [("", run_date, started_at, *rejection) for rejection in messages.items()],
            REJECTIONS_SCHEMA,
        )
        entries = _build_entries(process, inputs, "", Status.FAILURE, run_id)
        self.opened.append(entries, run_id)
        self.add_messages(entries, LogType.ERROR)
        return run_id


@dataclass(frozen=True)
class AuditedRun:
    """A handle to one run's audit entries, which are always updated together."""

    trail: AuditTrail
    run_id: str

    def opened(self) -> DataFrame:
        """Return the run's initial entries, without status updates applied."""
        return self.trail.opened.read(self.run_id)

    def succeed(self) -> None:
        """Mark every entry as successful."""
        self.trail.close(self.opened(), Status.SUCCESS, utc_now())

    def fail(self, message: str) -> None:
        """Mark every entry as failed and log the error message."""
        self.trail.fail(self.opened(), message, utc_now())
