"""Scheduling, parsing and validation of delivered files, before edges are derived."""

from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    get,
    length,
    lit,
    replace,
    sequence,
    split,
    timestamp_add,
    when,
)

from linkloom.functions import ids, lines, paths
from linkloom.functions.columns import ceil_div, first_matching_label
from linkloom.operators.calendar import fill_missing_days
from linkloom.operators.edges import filter_dated_rows, with_provenance
from linkloom.schema import ID_FIELDS, Process, Status
from linkloom.sources.workspace import materialize

RUN_TIME = time(2)
STAGING_PREFIX = "staging/"


def run_start(day: Column) -> Column:
    """Return the start timestamp of the nightly run on ``day``."""
    return timestamp_add(
        "MINUTE", lit(RUN_TIME.hour * 60 + RUN_TIME.minute), day.cast("timestamp_ntz")
    )


def is_eligible_for_run(run_date: date, prefix: str = STAGING_PREFIX) -> Column:
    """Return whether the row's ``file_path`` is eligible for ingestion on ``run_date``."""
    return col("file_path").startswith(prefix) & paths.is_ready_for_ingestion(
        col("file_path"), run_date
    )


def describe_files(files: DataFrame, run_date: date) -> DataFrame:
    """Return each file's path metadata, eligibility for the run, and days between its file date and arrival."""
    return with_provenance(files).select(
        "file_path",
        "file_type",
        "dataset",
        "file_date",
        is_eligible_for_run(run_date).alias("eligible"),
        datediff(col("modified_at").cast("date"), "file_date").alias("days_late"),
    )


def with_row_counts(files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Add each file's row count, including duplicates, as ``data_rows``."""
    counts = feed_rows.groupBy("file_path").agg(count("*").alias("data_rows"))
    return files.join(counts, "file_path", "left").fillna(0, "data_rows")


def plan_file_counts(
    files: DataFrame, run_date: date, target_file_bytes: int
) -> DataFrame:
    """Count eligible and skipped files, eligible bytes and required output files per top-level folder."""
    is_eligible = paths.is_ready_for_ingestion(col("file_path"), run_date)
    return (
        files.groupBy(paths.top_folder(col("file_path")).alias("prefix"))
        .agg(
            count_if(is_eligible).alias("eligible_files"),
            count_if(~is_eligible).alias("skipped_files"),
            F.sum(when(is_eligible, col("size_bytes")).otherwise(0)).alias(
                "total_bytes"
            ),
        )
        .withColumn("output_files", ceil_div(col("total_bytes"), target_file_bytes))
    )


def with_due_run(files: DataFrame) -> DataFrame:
    """Add ``started_at``: the first nightly run at or after a file's arrival, skipping run dates found in its path."""
    path = col("file_path")
    arrived_at = col("modified_at")
    arrival_date = arrived_at.cast("date")
    earliest_date = when(arrived_at <= run_start(arrival_date), arrival_date).otherwise(
        date_add(arrival_date, 1)
    )
    # A path can't contain more dates than characters, so at least one candidate is eligible.
    candidate_dates = sequence(earliest_date, date_add(earliest_date, length(path)))
    eligible_dates = F.filter(
        candidate_dates,
        lambda run_date: ~path.contains(replace(run_date.cast("string"), lit("-"))),
    )
    return files.withColumn("started_at", run_start(get(eligible_dates, 0)))


def delivery_calendar(files: DataFrame, log_entries: DataFrame) -> DataFrame:
    """Label each day in each dataset's date range as ``missing``, ``waiting`` or ``ingested``."""
    listed_files = files.select("file_path", lit(True).alias("staged"))
    logged_files = log_entries.filter(col("process_id") == Process.INCREMENTAL).select(
        col("source_location").alias("file_path"),
        (col("process_status_id") == Status.SUCCESS).alias("ingested"),
    )
    known_files = (
        listed_files.unionByName(logged_files, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(bool_or("staged").alias("staged"), bool_or("ingested").alias("ingested"))
        .filter(
            col("ingested").isNotNull() | col("file_path").startswith(STAGING_PREFIX)
        )
    )
    daily_counts = (
        filter_dated_rows(known_files)
        .filter(col("dataset").isNotNull())
        .groupBy("dataset", "file_date")
        .agg(
            count("*").alias("file_count"),
            count_if("ingested").alias("ingested_files"),
            count_if("staged").alias("staged_count"),
        )
    )
    file_count = col("file_count")
    status = first_matching_label(
        {"missing": file_count == 0, "ingested": col("ingested_files") == file_count},
        "waiting",
    )
    return fill_missing_days(
        materialize(daily_counts), "file_date", ["dataset"], common_span=False
    ).withColumn("status", status)


def _is_data_line() -> Column:
    return (col("line_no") > 1) & ~lines.is_blank(col("line_text"))


def parse_data_lines(raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split data lines into parsed rows and malformed lines with a reason. Each line goes to exactly one output."""
    text = col("line_text")
    data_lines = raw_lines.filter(_is_data_line()).withColumn(
        "field_count", lines.field_count(text)
    )
    field_count_diff = col("field_count") - len(ID_FIELDS)
    fields = split(text, lines.SEPARATOR)
    parsed = data_lines.filter(field_count_diff == 0).select(
        "file_path",
        *[
            ids.empty_to_null(get(fields, index)).alias(name)
            for index, name in enumerate(ID_FIELDS)
        ]
    )
    reason = when(field_count_diff < 0, "too_few_fields").otherwise("too_many_fields")
    malformed = data_lines.filter(field_count_diff != 0).select(
        "file_path", "line_no", "field_count", reason.alias("reason"), text
    )
    return parsed, malformed


def validate_files(raw_lines: DataFrame) -> DataFrame:
    """Return each file's line counts and whether it would fail a run. An invalid header alone is not fatal."""
    text = col("line_text")
    line_no = col("line_no")
    is_malformed = (line_no > 1) & lines.is_malformed(text)
    return (
        raw_lines.groupBy("file_path")
        .agg(
            count_if(_is_data_line()).alias("data_lines"),
            count_if((line_no > 1) & lines.is_blank(text)).alias("blank_lines"),
            count_if(is_malformed).alias("malformed_lines"),
            F.min(when(is_malformed, line_no)).alias("first_malformed_line"),
            bool_or((line_no == 1) & lines.is_header(text)).alias("header_ok"),
        )
        .withColumn("date_ok", paths.file_date(col("file_path")).isNotNull())
        .withColumn(
            "fails_run",
            (col("malformed_lines") > 0) | (~col("date_ok") & (col("data_lines") > 0)),
        )
    )
