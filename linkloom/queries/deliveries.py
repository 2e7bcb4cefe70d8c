"""Queries on delivered feed files: provenance, size, validation and delivery status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import deliveries
from linkloom.plans.side_outputs import quarantine_lines
from linkloom.queries.common import (
    RUN_DATE,
    SETTLED_SQL,
    TAKEN_SQL,
    date_range_sql,
    provenance_sql,
)
from linkloom.sources import filesystem
from linkloom.sources.edge_store import TARGET_FILE_BYTES
from linkloom.sources.tables import read_table
from linkloom.sources.workspace import Workspace

JUDGED_LINES_SQL = f"""(
    SELECT *, string_split(line_text, chr(9)) AS fields,
           line_no > 1 AND replace(replace(line_text, ' ', ''), chr(9), '') <> '' AS is_data,
           is_data AND len(fields) <> 3 AS malformed
    FROM {provenance_sql("raw_lines")})"""


def staged_file_provenance(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each staged file's type, dataset, date, delivery delay and eligibility for the run."""
    return deliveries.describe_files(
        read_table(spark, data_dir, "staged_files"), run_date
    )


STAGED_FILE_PROVENANCE_SQL = f"""
SELECT file_path, file_type, dataset, file_date, {TAKEN_SQL} AS eligible,
       CAST(CAST(modified_at AS DATE) - file_date AS INTEGER) AS days_late
FROM {provenance_sql("staged_files")}
"""


def eligible_files(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return eligible staged files (those whose path does not contain the run date) with their row counts."""
    files = read_table(spark, data_dir, "staged_files").filter(
        deliveries.is_eligible_for_run(run_date)
    )
    return deliveries.with_row_counts(files, read_table(spark, data_dir, "feed_rows"))


ELIGIBLE_FILES_SQL = f"""
SELECT *, (SELECT count(*) FROM feed_rows r WHERE r.file_path = s.file_path) AS data_rows
FROM staged_files s WHERE {TAKEN_SQL}
"""


def file_count_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compute eligible and skipped file counts, input bytes and output file count per top-level folder."""
    return deliveries.plan_file_counts(
        read_table(spark, data_dir, "staged_files"), run_date, target_file_bytes
    )


FILE_COUNT_PLAN_SQL = f"""
SELECT if(contains(file_path, '/'), split_part(file_path, '/', 1), '') AS prefix,
       count(*) FILTER ({SETTLED_SQL}) AS eligible_files, count(*) - eligible_files AS skipped_files,
       CAST(sum(if({SETTLED_SQL}, size_bytes, 0)) AS BIGINT) AS total_bytes,
       CAST(ceil(total_bytes / {TARGET_FILE_BYTES}) AS BIGINT) AS output_files
FROM staged_files GROUP BY 1
"""


def feed_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write valid rows, quarantine malformed lines with a reason, and return the quarantined lines."""
    folder = folder or Workspace(spark, "quarantine").root
    lines = read_table(spark, data_dir, "raw_lines")
    return quarantine_lines(
        lines,
        filesystem.join(folder, "accepted"),
        filesystem.join(folder, "quarantine"),
    )


FEED_QUARANTINE_SQL = f"""
SELECT file_path, line_no, CAST(len(fields) AS INTEGER) AS field_count,
       if(field_count < 3, 'too_few_fields', 'too_many_fields') AS reason, line_text
FROM {JUDGED_LINES_SQL} WHERE malformed
"""


def feed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header, field counts and date, and flag files that would fail a run."""
    return deliveries.validate_files(read_table(spark, data_dir, "raw_lines"))


FEED_FILE_VALIDATION_SQL = f"""
SELECT file_path, count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (line_no > 1 AND NOT is_data) AS blank_lines,
       count(*) FILTER (malformed) AS malformed_lines, min(line_no) FILTER (malformed) AS first_malformed_line,
       bool_or(line_no = 1 AND translate(line_text, upper(header), header) IN (header, chr(65279) || header))
           AS header_ok,
       bool_or(file_date IS NOT NULL) AS date_ok,
       malformed_lines > 0 OR (NOT date_ok AND data_lines > 0) AS fails_run
FROM (SELECT *, concat_ws(chr(9), 'device_id', 'individual_id', 'household_id') AS header FROM {JUDGED_LINES_SQL})
GROUP BY file_path
"""


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor's delivery status (missing, waiting or ingested) for each dataset and day."""
    files = read_table(spark, data_dir, "staged_files")
    log_entries = read_table(spark, data_dir, "process_log")
    return deliveries.delivery_calendar(files, log_entries)


DELIVERY_CALENDAR_SQL = f"""
WITH logged AS (SELECT * FROM process_log WHERE process_id = 2 AND source_location IS NOT NULL),
paths AS (SELECT file_path FROM staged_files WHERE starts_with(file_path, 'staging/')
          UNION SELECT source_location FROM logged),
files AS (
    SELECT *, file_path IN (SELECT source_location FROM logged WHERE process_status_id = 2) AS ingested,
           file_path IN (SELECT file_path FROM staged_files) AS staged
    FROM {provenance_sql("paths")} WHERE dataset IS NOT NULL AND file_date IS NOT NULL),
calendar AS (SELECT dataset, {date_range_sql("min(file_date)", "max(file_date)")} AS file_date FROM files GROUP BY dataset)
SELECT dataset, file_date, count(file_path) AS file_count, count(*) FILTER (ingested) AS ingested_files,
       count(*) FILTER (staged) AS staged_count,
       CASE WHEN file_count = 0 THEN 'missing' WHEN ingested_files = file_count THEN 'ingested'
            ELSE 'waiting' END AS status
FROM calendar LEFT JOIN files USING (dataset, file_date) GROUP BY dataset, file_date
"""
