"""Audit trail queries that report on past runs and preview the entries for the next nightly run."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.columns import timestamp_ntz_literal
from linkloom.operators import audit
from linkloom.operators.deliveries import RUN_TIME, is_eligible_for_run
from linkloom.operators.edges import filter_dated_rows
from linkloom.operators.lineage import trace_lineage, find_unloaded_files
from linkloom.plans.audit_upkeep import (
    ABANDONED_MESSAGE,
    close_abandoned,
    consolidate_trail,
)
from linkloom.queries.common import RUN_DATE, RUN_START, TAKEN_SQL, provenance_sql
from linkloom.schema import PROCESS_LOG_SCHEMA, Process
from linkloom.sources.audit_trail import AuditTrail
from linkloom.sources.tables import read_table
from linkloom.sources.workspace import Workspace

OVERDUE_SQL = f"start_time_utc < TIMESTAMP '{RUN_START}' - INTERVAL 1 DAY"


def audit_manifest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the eligible, dated, non-empty files that the run on ``run_date`` must log."""
    files = (
        read_table(spark, data_dir, "feed_rows")
        .filter(is_eligible_for_run(run_date))
        .select("file_path")
        .distinct()
    )
    started_at = timestamp_ntz_literal(datetime.combine(run_date, RUN_TIME))
    return filter_dated_rows(files).select(
        "file_path", "file_date", started_at.alias("started_at")
    )


AUDIT_MANIFEST_SQL = f"""
SELECT DISTINCT file_path, file_date, TIMESTAMP '{RUN_START}' AS started_at
FROM {provenance_sql("feed_rows")} WHERE {TAKEN_SQL} AND file_date IS NOT NULL
"""


def audit_open(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    destination: str = "sor/",
) -> DataFrame:
    """Open the run's entries in an empty audit trail and return the in-progress entries without their IDs."""
    trail = AuditTrail(spark, Workspace(spark, "audit").root)
    trail.open(
        Process.INCREMENTAL, audit_manifest(spark, data_dir, run_date), destination
    )
    return trail.entries().drop(audit.ENTRY_ID_COL)


AUDIT_OPEN_SQL = f"""
SELECT file_path AS source_location, 'sor/' AS destination_location, 0 AS source_record_count,
       0 AS destination_record_count, CAST(file_date AS TIMESTAMP) AS effective_date_utc, started_at AS start_time_utc,
       started_at AS end_time_utc, 2 AS process_id, 1 AS process_status_id,
       CAST(0 AS BIGINT) AS parent_process_log_id, CAST(0 AS BIGINT) AS process_instance_id
FROM ({AUDIT_MANIFEST_SQL})
"""


def audit_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full current state of each audit entry after applying all status updates."""
    entries = read_table(spark, data_dir, "process_log")
    updates = read_table(spark, data_dir, "status_updates")
    return audit.apply_status_updates(entries, updates).select(
        *PROCESS_LOG_SCHEMA.names
    )


AUDIT_CURRENT_STATE_SQL = """
WITH newest AS (
    SELECT * FROM status_updates
    QUALIFY row_number() OVER (PARTITION BY process_log_id ORDER BY end_time_utc DESC, process_status_id DESC) = 1)
SELECT e.* REPLACE (coalesce(u.process_status_id, e.process_status_id) AS process_status_id,
                    coalesce(u.end_time_utc, e.end_time_utc) AS end_time_utc)
FROM process_log e LEFT JOIN newest u ON u.process_log_id = e.process_log_id AND (
    e.process_status_id = 1 OR e.end_time_utc IS NULL OR e.end_time_utc < u.end_time_utc
    OR (e.end_time_utc = u.end_time_utc AND e.process_status_id < u.process_status_id))
"""


def audit_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge status updates into a working copy of the audit trail and return each entry's old and new status."""
    entries = read_table(spark, data_dir, "process_log")
    updates = read_table(spark, data_dir, "status_updates")
    workspace = Workspace(spark, "audit")
    current_entries = consolidate_trail(
        entries,
        updates,
        AuditTrail(spark, workspace.root),
        workspace.path("unmatched_updates"),
    )
    return current_entries.select(
        audit.ENTRY_ID_COL,
        "previous_status_id",
        audit.STATUS_COL,
        audit.END_TIME_COL,
        "changed",
    )


AUDIT_APPLY_UPDATES_SQL = f"""
SELECT process_log_id, a.process_status_id AS previous_status_id, b.process_status_id, b.end_time_utc,
       a.process_status_id <> b.process_status_id OR a.end_time_utc IS DISTINCT FROM b.end_time_utc AS changed
FROM process_log a JOIN ({AUDIT_CURRENT_STATE_SQL}) b USING (process_log_id)
"""


def audit_close_abandoned(
    spark: SparkSession, data_dir: str, now: datetime = RUN_START
) -> DataFrame:
    """Mark entries left open by killed runs as failed in a working copy of the audit trail, and read them back."""
    trail = AuditTrail(spark, Workspace(spark, "audit").root)
    trail.adopt(
        read_table(spark, data_dir, "process_log"),
        read_table(spark, data_dir, "status_updates"),
    )
    close_abandoned(trail, now)
    closed_entries = trail.entries().join(trail.details(), audit.ENTRY_ID_COL)
    return closed_entries.select(
        audit.ENTRY_ID_COL,
        "source_location",
        audit.START_TIME_COL,
        audit.END_TIME_COL,
        audit.STATUS_COL,
        "log_description",
    )


AUDIT_CLOSE_ABANDONED_SQL = f"""
SELECT process_log_id, source_location, start_time_utc, TIMESTAMP '{RUN_START}' AS end_time_utc,
       3 AS process_status_id, '{ABANDONED_MESSAGE}' AS log_description
FROM ({AUDIT_CURRENT_STATE_SQL}) WHERE process_status_id = 1 AND {OVERDUE_SQL}
"""


def audit_run_summary(
    spark: SparkSession, data_dir: str, now: datetime = RUN_START
) -> DataFrame:
    """Return one row per run with its entry counts, duration and outcome, flagging runs that never finished."""
    return audit.summarize_runs(read_table(spark, data_dir, "process_log"), now)


AUDIT_RUN_SUMMARY_SQL = f"""
SELECT process_id, start_time_utc, count(*) AS entries, count(*) FILTER (process_status_id = 1) AS in_progress,
       count(*) FILTER (process_status_id = 2) AS succeeded, count(*) FILTER (process_status_id = 3) AS failed,
       max(end_time_utc) FILTER (process_status_id IN (2, 3) AND end_time_utc >= start_time_utc) AS ended_at,
       date_sub('second', start_time_utc, ended_at) AS duration_seconds,
       CASE WHEN in_progress > 0 THEN if({OVERDUE_SQL}, 'stuck', 'running')
            WHEN bool_or(process_status_id = 3 AND source_location = '') THEN 'rejected'
            WHEN failed > 0 THEN 'failed' ELSE 'success' END AS outcome
FROM process_log GROUP BY process_id, start_time_utc
"""


def audit_file_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts per input file to find files that were retried, ingested repeatedly or never ingested."""
    return audit.summarize_file_attempts(
        read_table(spark, data_dir, "process_log"),
        read_table(spark, data_dir, "staged_files"),
    )


AUDIT_FILE_ATTEMPTS_SQL = """
SELECT source_location, count(*) AS attempts, count(*) FILTER (process_status_id = 2) AS successes,
       count(*) FILTER (process_status_id = 3) AS failures,
       last(process_status_id ORDER BY start_time_utc, process_log_id) AS last_status_id,
       min(start_time_utc) AS first_started_at, min(start_time_utc) FILTER (process_status_id = 2) AS first_success_at,
       source_location IN (SELECT file_path FROM staged_files) AS still_staged,
       CASE WHEN successes = 0 THEN 'not_ingested' WHEN successes > 1 THEN 'ingested_repeatedly'
            WHEN attempts = 1 THEN 'ingested_once' ELSE 'retried' END AS verdict
FROM process_log WHERE process_id = 2 AND source_location <> '' GROUP BY source_location
"""


def audit_ingest_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from file date to ingestion per dataset, which measures opt-out latency."""
    return audit.summarize_ingest_delays(read_table(spark, data_dir, "process_log"))


AUDIT_INGEST_DELAYS_SQL = f"""
WITH files AS (SELECT source_location AS file_path, first_success_at FROM ({AUDIT_FILE_ATTEMPTS_SQL})),
delays AS (
    SELECT coalesce(dataset, '') AS dataset, CAST(CAST(first_success_at AS DATE) - file_date AS INTEGER) AS delay_days
    FROM {provenance_sql("files")} WHERE delay_days IS NOT NULL)
SELECT dataset, delay_days, count(*) AS files, cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY dataset ORDER BY delay_days) AS cumulative_share FROM delays)
GROUP BY ALL
"""


def audit_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error messages by cause and count the affected entries and runs."""
    entries = read_table(spark, data_dir, "process_log")
    details = read_table(spark, data_dir, "process_detail_log")
    return audit.group_errors_by_cause(entries, details)


AUDIT_ERROR_CLASSES_SQL = """
SELECT process_id,
       trim(regexp_replace(translate(split_part(coalesce(log_description, ''), chr(10), 1),
                                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                           '[0-9]+', '#', 'g'), ' ') AS error_class,
       count(*) AS messages, count(DISTINCT process_log_id) AS entries, count(DISTINCT start_time_utc) AS runs,
       min(start_time_utc) AS first_seen, max(start_time_utc) AS last_seen
FROM process_detail_log JOIN process_log USING (process_log_id) WHERE log_type = 3 GROUP BY ALL
"""


def audit_store_validation(
    spark: SparkSession, data_dir: str, now: datetime = RUN_START
) -> DataFrame:
    """Return incomplete or inconsistent audit entries with the validation rule each violates."""
    entries = read_table(spark, data_dir, "process_log")
    details = read_table(spark, data_dir, "process_detail_log")
    return audit.find_audit_violations(entries, details, now)


AUDIT_STORE_VALIDATION_SQL = f"""
WITH entries AS (
    SELECT *, parent_process_log_id IN (SELECT process_log_id FROM process_log) AS has_parent,
           (SELECT count(*) FROM process_detail_log d
            WHERE d.process_log_id = e.process_log_id AND log_type = 3) AS errors
    FROM process_log e),
judged AS (
    SELECT process_log_id, unnest([
        if(process_id NOT BETWEEN 1 AND 4 OR process_status_id NOT BETWEEN 1 AND 3, 'unknown_code', NULL),
        if(source_location IS NULL OR destination_location IS NULL OR effective_date_utc IS NULL
           OR end_time_utc IS NULL, 'missing_value', NULL),
        if(end_time_utc < start_time_utc, 'end_before_start', NULL),
        if(process_status_id = 1 AND {OVERDUE_SQL}, 'never_closed', NULL),
        if(process_status_id = 3 AND errors = 0, 'failure_without_error', NULL),
        if(errors > 1, 'several_errors', NULL),
        if(parent_process_log_id <> 0 AND NOT has_parent, 'unknown_parent', NULL)]) AS rule_name
    FROM entries)
SELECT * FROM judged WHERE rule_name IS NOT NULL
UNION
SELECT process_log_id, 'unknown_entry' FROM process_detail_log ANTI JOIN process_log USING (process_log_id)
"""


def audit_sor_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the audit trail with the store by date, flagging missing, unlogged and duplicate edges."""
    entries = read_table(spark, data_dir, "process_log")
    edges = read_table(spark, data_dir, "stored_edges")
    return audit.reconcile_with_store(entries, edges)


AUDIT_SOR_RECONCILIATION_SQL = """
WITH logged AS (
    SELECT CAST(effective_date_utc AS DATE) AS edge_date, count(*) AS attempts,
           count(*) FILTER (process_status_id = 2) AS succeeded
    FROM process_log WHERE process_id = 2 AND effective_date_utc IS NOT NULL AND source_location <> '' GROUP BY ALL),
kept AS (SELECT edge_date, count(*) AS total, count(DISTINCT (node_x_id_val, node_y_id_val, edge_type)) AS edges
         FROM stored_edges GROUP BY ALL)
SELECT edge_date, coalesce(succeeded, 0) AS successes, coalesce(attempts - succeeded, 0) AS other_attempts,
       coalesce(total, 0) AS stored_rows, coalesce(total - edges, 0) AS repeated_rows,
       CASE WHEN stored_rows = 0 THEN if(successes > 0, 'edges_missing', 'not_ingested')
            WHEN successes = 0 THEN 'unlogged_edges' WHEN repeated_rows > 0 THEN 'has_repeats' ELSE 'ok' END AS verdict
FROM logged FULL JOIN kept USING (edge_date)
"""


def audit_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every graph load and retry back to its root audit entry and source file."""
    return trace_lineage(read_table(spark, data_dir, "process_log"))


AUDIT_LINEAGE_SQL = """
WITH RECURSIVE traced AS (
    SELECT process_log_id, process_log_id AS root_log_id, 0 AS depth, source_location AS root_source,
           0 AS failed_ancestors, process_status_id
    FROM process_log
    WHERE coalesce(parent_process_log_id, 0) = 0
       OR parent_process_log_id NOT IN (SELECT process_log_id FROM process_log)
    UNION ALL
    SELECT e.process_log_id, root_log_id, depth + 1, root_source,
           failed_ancestors + if(t.process_status_id = 3, 1, 0), e.process_status_id
    FROM process_log e JOIN traced t ON e.parent_process_log_id = t.process_log_id AND e.parent_process_log_id <> 0)
SELECT process_log_id, root_log_id, depth, root_source, failed_ancestors
FROM process_log LEFT JOIN traced USING (process_log_id)
"""


def graph_load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingested files that were never loaded into the graph, with their load attempt counts."""
    return find_unloaded_files(read_table(spark, data_dir, "process_log"))


GRAPH_LOAD_BACKLOG_SQL = f"""
SELECT root_source AS source_location,
       min(start_time_utc) FILTER (process_id IN (1, 2) AND process_status_id = 2) AS ingested_at,
       count(*) FILTER (process_id IN (3, 4)) AS load_attempts
FROM process_log JOIN ({AUDIT_LINEAGE_SQL}) USING (process_log_id) WHERE root_source <> '' GROUP BY root_source
HAVING ingested_at IS NOT NULL AND count(*) FILTER (process_id IN (3, 4) AND process_status_id = 2) = 0
"""
