"""Audit log queries: current statuses, summaries and integrity checks."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    max_by,
    regexp_replace,
    struct,
    substring_index,
    trim,
    when,
)

from linkloom.functions import paths
from linkloom.functions.columns import (
    ascii_lower,
    explode_labels,
    first_matching_label,
    timestamp_ntz_literal,
)
from linkloom.operators.edges import filter_dated_rows
from linkloom.operators.skew import skew_join
from linkloom.operators.store_quality import count_edge_copies
from linkloom.schema import EDGE_DATE, LogType, Process, Status

ENTRY_ID_COL = "process_log_id"
STATUS_COL = "process_status_id"
START_TIME_COL = "start_time_utc"
END_TIME_COL = "end_time_utc"

# An entry still in progress after this long is assumed to belong to a crashed run.
STUCK_AFTER = timedelta(days=1)


def _has_status(status: Status) -> Column:
    return col(STATUS_COL) == status


def _is_overdue(now: datetime) -> Column:
    return col(START_TIME_COL) < timestamp_ntz_literal(now - STUCK_AFTER)


def _filter_errors(details: DataFrame) -> DataFrame:
    return details.filter(col("log_type") == LogType.ERROR)


def filter_file_entries(entries: DataFrame) -> DataFrame:
    """Return the per-file entries of nightly runs, excluding run-level rejections."""
    return entries.filter(
        (col("process_id") == Process.INCREMENTAL) & (col("source_location") != "")
    )


def get_latest_status_changes(updates: DataFrame) -> DataFrame:
    """Return the latest status update per entry, flagged as ``flipped`` if it fails an entry that also succeeded.

    Updates are ranked by end time, then status, then error message, all descending, so row order and
    duplicates do not affect the result. ``updates`` may be a streaming DataFrame.
    """
    return (
        updates.groupBy(ENTRY_ID_COL)
        .agg(
            F.max(struct(END_TIME_COL, STATUS_COL, "error_message")).alias("newest"),
            bool_or(_has_status(Status.SUCCESS)).alias("succeeded"),
        )
        .select(
            ENTRY_ID_COL,
            f"newest.{STATUS_COL}",
            f"newest.{END_TIME_COL}",
            "newest.error_message",
            "succeeded",
        )
        .withColumn("flipped", _has_status(Status.FAILURE) & col("succeeded"))
        .drop("succeeded")
    )


def apply_status_updates(entries: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest status update to each entry, unless the entry's current state is newer.

    Adds ``previous_status_id``, ``changed`` and the ``error_message`` of the applied update. The operation
    is idempotent: reapplying the same updates changes no entry.
    """
    latest_updates = get_latest_status_changes(updates).select(
        ENTRY_ID_COL,
        col(STATUS_COL).alias("new_status"),
        col(END_TIME_COL).alias("new_end"),
        "error_message",
    )
    status, end, new_status, new_end = map(
        col, (STATUS_COL, END_TIME_COL, "new_status", "new_end")
    )
    is_stale = (
        _has_status(Status.IN_PROGRESS)
        | end.isNull()
        | (end < new_end)
        | ((end == new_end) & (status < new_status))
    )
    should_update = new_status.isNotNull() & is_stale
    return (
        entries.join(latest_updates, ENTRY_ID_COL, "left")
        .withColumns(
            {
                "previous_status_id": status,
                STATUS_COL: when(should_update, new_status).otherwise(status),
                END_TIME_COL: when(should_update, new_end).otherwise(end),
                "changed": should_update
                & ((status != new_status) | ~end.eqNullSafe(new_end)),
                "error_message": when(should_update, col("error_message")),
            }
        )
        .drop("new_status", "new_end")
    )


def find_abandoned_entries(entries: DataFrame, now: datetime) -> DataFrame:
    """Return the entries left in progress by a killed run."""
    return entries.filter(_has_status(Status.IN_PROGRESS) & _is_overdue(now))


def _filter_graph_loads(entries: DataFrame, destination: str) -> DataFrame:
    is_load = col("process_id").isin(
        Process.FULL_GRAPH_LOAD, Process.INCREMENTAL_GRAPH_LOAD
    )
    return entries.filter(is_load & (col("destination_location") == destination))


def is_last_load_incomplete(entries: DataFrame, destination: str) -> bool:
    """Check whether the latest graph load into ``destination`` failed or never finished."""
    return bool(
        _filter_graph_loads(entries, destination)
        .agg(max_by(~_has_status(Status.SUCCESS), START_TIME_COL))
        .first()[0]
    )


def find_entries_pending_load(
    entries: DataFrame, destination: str, *processes: Process
) -> DataFrame:
    """Return the successful entries of ``processes`` that have no successful child graph load into ``destination``."""
    successful_loads = _filter_graph_loads(entries, destination).filter(
        _has_status(Status.SUCCESS)
    )
    loaded_ids = successful_loads.select(
        col("parent_process_log_id").alias(ENTRY_ID_COL)
    ).distinct()
    return entries.filter(
        col("process_id").isin(*processes) & _has_status(Status.SUCCESS)
    ).join(loaded_ids, ENTRY_ID_COL, "anti")


def summarize_runs(entries: DataFrame, now: datetime) -> DataFrame:
    """Return one row per run (process and start time) with its entry counts, duration and outcome.

    A run with an entry in progress is ``running``, or ``stuck`` once it is a day old. It is ``rejected``
    on a run-level failure, ``failed`` if any entry failed, and ``success`` otherwise.
    """
    is_closed = (_has_status(Status.SUCCESS) | _has_status(Status.FAILURE)) & (
        col(END_TIME_COL) >= col(START_TIME_COL)
    )
    runs = entries.groupBy("process_id", START_TIME_COL).agg(
        count("*").alias("entries"),
        count_if(_has_status(Status.IN_PROGRESS)).alias("in_progress"),
        count_if(_has_status(Status.SUCCESS)).alias("succeeded"),
        count_if(_has_status(Status.FAILURE)).alias("failed"),
        F.max(when(is_closed, col(END_TIME_COL))).alias("ended_at"),
        bool_or(_has_status(Status.FAILURE) & (col("source_location") == "")).alias(
            "rejected"
        ),
    )
    is_in_progress = col("in_progress") > 0
    outcome = first_matching_label(
        {
            "stuck": is_in_progress & _is_overdue(now),
            "running": is_in_progress,
            "rejected": col("rejected"),
            "failed": col("failed") > 0,
        },
        "success",
    )
    duration = (col("ended_at") - col(START_TIME_COL)).cast("long")
    return runs.withColumns({"duration_seconds": duration, "outcome": outcome}).drop(
        "rejected"
    )


def summarize_file_attempts(entries: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Summarize nightly ingestion attempts per file, to find files never ingested, retried or ingested more than once."""
    file_attempts = (
        filter_file_entries(entries)
        .groupBy("source_location")
        .agg(
            count("*").alias("attempts"),
            count_if(_has_status(Status.SUCCESS)).alias("successes"),
            count_if(_has_status(Status.FAILURE)).alias("failures"),
            max_by(STATUS_COL, struct(START_TIME_COL, ENTRY_ID_COL)).alias(
                "last_status_id"
            ),
            F.min(START_TIME_COL).alias("first_started_at"),
            F.min(when(_has_status(Status.SUCCESS), col(START_TIME_COL))).alias(
                "first_success_at"
            ),
        )
    )
    staged = staged_files.select(
        col("file_path").alias("source_location"), lit(True).alias("still_staged")
    )
    ingest_status = first_matching_label(
        {
            "not_ingested": col("successes") == 0,
            "ingested_repeatedly": col("successes") > 1,
            "ingested_once": col("attempts") == 1,
        },
        "retried",
    )
    return (
        file_attempts.join(staged, "source_location", "left")
        .fillna(False, "still_staged")
        .withColumn("verdict", ingest_status)
    )


def summarize_ingest_delays(entries: DataFrame) -> DataFrame:
    """Count files per dataset by days from file date to first successful ingestion, with the cumulative share.

    An opt-out takes effect only when its file is ingested, so this also measures opt-out latency.
    """
    dataset_window = Window.partitionBy("dataset")
    ingested_files = (
        filter_file_entries(entries)
        .filter(_has_status(Status.SUCCESS))
        .groupBy(col("source_location").alias("file_path"))
        .agg(F.min(START_TIME_COL).cast("date").alias("ingested_on"))
    )
    delay = datediff("ingested_on", "file_date")
    cumulative_files = F.sum("files").over(dataset_window.orderBy("delay_days"))
    return (
        filter_dated_rows(ingested_files)
        .groupBy(
            paths.dataset_or_blank(col("file_path")).alias("dataset"),
            delay.alias("delay_days"),
        )
        .agg(count("*").alias("files"))
        .withColumn(
            "cumulative_share", cumulative_files / F.sum("files").over(dataset_window)
        )
    )


def group_errors_by_cause(entries: DataFrame, details: DataFrame) -> DataFrame:
    """Group error messages by their normalized first line: lowercased, with each number replaced by ``#``."""
    first_line = substring_index(coalesce("log_description", lit("")), "\n", 1)
    error_counts = (
        _filter_errors(details)
        .groupBy(
            ENTRY_ID_COL,
            trim(regexp_replace(ascii_lower(first_line), "[0-9]+", "#")).alias(
                "error_class"
            ),
        )
        .agg(count("*").alias("messages"))
    )
    return (
        skew_join(
            error_counts,
            entries.select(ENTRY_ID_COL, "process_id", START_TIME_COL),
            ENTRY_ID_COL,
            "inner",
        )
        .groupBy("process_id", "error_class")
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("entries"),
            count_distinct(START_TIME_COL).alias("runs"),
            F.min(START_TIME_COL).alias("first_seen"),
            F.max(START_TIME_COL).alias("last_seen"),
        )
    )


def find_audit_violations(
    entries: DataFrame, details: DataFrame, now: datetime
) -> DataFrame:
    """Return one row per entry and violated rule, plus one per unknown entry referenced by a log message."""
    parent_col = "parent_process_log_id"
    error_counts = details.groupBy(ENTRY_ID_COL).agg(
        count_if(col("log_type") == LogType.ERROR).alias("errors")
    )
    entry_exists = col("process_id").isNotNull()
    num_errors = coalesce("errors", lit(0))
    required_cols = [
        "source_location",
        "destination_location",
        "effective_date_utc",
        END_TIME_COL,
    ]
    rules = {
        "unknown_code": ~col("process_id").isin(list(Process))
        | ~col(STATUS_COL).isin(list(Status)),
        "missing_value": entry_exists & greatest(*map(isnull, required_cols)),
        "end_before_start": col(END_TIME_COL) < col(START_TIME_COL),
        "never_closed": _has_status(Status.IN_PROGRESS) & _is_overdue(now),
        "failure_without_error": _has_status(Status.FAILURE) & (num_errors == 0),
        "several_errors": entry_exists & (num_errors > 1),
        "unknown_entry": ~entry_exists,
    }
    violations = (
        entries.join(error_counts, ENTRY_ID_COL, "full")
        .select(ENTRY_ID_COL, explode_labels(rules).alias("rule_name"))
        .dropna()
    )
    children = entries.filter(col(parent_col) != 0).select(ENTRY_ID_COL, parent_col)
    orphans = skew_join(
        children,
        entries.select(col(ENTRY_ID_COL).alias(parent_col)),
        parent_col,
        "anti",
    )
    return violations.unionByName(
        orphans.select(ENTRY_ID_COL, lit("unknown_parent").alias("rule_name"))
    )


def reconcile_with_store(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """Reconcile the audit entries of nightly runs against the edge store, by date."""
    audit_counts = (
        filter_file_entries(entries)
        .filter(col("effective_date_utc").isNotNull())
        .groupBy(col("effective_date_utc").cast("date").alias(EDGE_DATE))
        .agg(
            count_if(_has_status(Status.SUCCESS)).alias("successes"),
            count_if(~_has_status(Status.SUCCESS)).alias("other_attempts"),
        )
    )
    store_counts = (
        count_edge_copies(edges)
        .groupBy(EDGE_DATE)
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
        )
    )
    has_success = col("successes") > 0
    has_rows = col("stored_rows") > 0
    reconciliation_status = first_matching_label(
        {
            "edges_missing": has_success & ~has_rows,
            "unlogged_edges": has_rows & ~has_success,
            "not_ingested": ~has_rows,
            "has_repeats": col("repeated_rows") > 0,
        },
        "ok",
    )
    return (
        audit_counts.join(store_counts, EDGE_DATE, "full")
        .fillna(0)
        .withColumn("verdict", reconciliation_status)
    )
