"""Reports on nightly runs, built from the current state of the staging area and audit trail."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from linkloom.functions import paths
from linkloom.functions.columns import first_matching_label
from linkloom.operators.audit import ENTRY_ID_COL, STATUS_COL, filter_file_entries
from linkloom.plans.nightly import NightlyJob, Outcome, RunReport
from linkloom.schema import LONG, TEXT, Status, layout
from linkloom.sources.tables import create_empty_df, create_metadata_df

TAKEN_FILES_SCHEMA = layout(file_path=TEXT, data_rows=LONG, optout_rows=LONG)
DELIVERY_RUNS_SCHEMA = layout(folder=TEXT, outcome=TEXT, files_taken=LONG, run_id=TEXT)


def _with_still_staged(df: DataFrame, path_col: str, job: NightlyJob) -> DataFrame:
    staged_files = job.staging.listing().select(
        col("file_path").alias(path_col), lit(True).alias("still_staged")
    )
    return df.join(staged_files, path_col, "left").fillna(False, "still_staged")


def with_consumption_status(job: NightlyJob, files: DataFrame) -> DataFrame:
    """Add a ``still_staged`` flag and a ``log_entries`` count to each delivered file."""
    entry_counts = (
        job.trail.opened.read()
        .groupBy("source_location")
        .count()
        .toDF("file_path", "log_entries")
    )
    return (
        _with_still_staged(files, "file_path", job)
        .join(entry_counts, "file_path", "left")
        .fillna(0, "log_entries")
    )


def build_run_receipt(job: NightlyJob, report: RunReport) -> DataFrame:
    """Return one row per object that a run picked up or left staged, so every delivery is accounted for.

    The ``outcome`` is ``waiting``, ``rejected``, ``failed``, ``empty`` or ``ingested``. Row counts come from
    the run's own scan, while ``still_staged`` reflects the current staging listing.
    """
    input_files = (
        create_empty_df(job.spark, TAKEN_FILES_SCHEMA)
        if report.files is None
        else report.files.to(TAKEN_FILES_SCHEMA)
    )
    staged_files = job.staging.listing().select(
        "file_path", lit(True).alias("still_staged")
    )
    outcome_conditions = {
        "waiting": col("taken").isNull(),
        "failed": lit(report.outcome == Outcome.FAILED),
        "rejected": lit(report.outcome != Outcome.SUCCESS),
        "empty": col("data_rows") == 0,
    }
    outcome = first_matching_label(outcome_conditions, "ingested")
    return (
        input_files.withColumn("taken", lit(True))
        .join(staged_files, "file_path", "full")
        .select(
            col("file_path").alias("object_path"),
            outcome.alias("outcome"),
            when(outcome == "ingested", col("data_rows"))
            .otherwise(0)
            .alias("rows_ingested"),
            when(outcome == "ingested", col("optout_rows"))
            .otherwise(0)
            .alias("optout_rows"),
            col("still_staged").isNotNull().alias("still_staged"),
        )
    )


def get_failed_files(job: NightlyJob) -> DataFrame:
    """Return each failed file attempt with its error and whether the file is still staged for a retry."""
    failures = filter_file_entries(job.trail.entries()).filter(
        col(STATUS_COL) == Status.FAILURE
    )
    error_summaries = (
        job.trail.details()
        .groupBy(ENTRY_ID_COL)
        .agg(
            count("*").alias("error_details"),
            F.max(struct("log_type", "log_description")).alias("gravest"),
        )
    )
    failures_with_errors = (
        failures.join(error_summaries, ENTRY_ID_COL, "left")
        .select(
            "source_location",
            "effective_date_utc",
            STATUS_COL,
            "error_details",
            "gravest.*",
        )
        .fillna(0, "error_details")
    )
    return _with_still_staged(failures_with_errors, "source_location", job)


def get_rejected_runs(job: NightlyJob) -> DataFrame:
    """Return the audit entries and error messages of runs rejected before any file entry was opened."""
    return (
        job.trail.entries()
        .filter(col("source_location") == "")
        .join(job.trail.details(), ENTRY_ID_COL)
    )


def summarize_delivery_outcomes(
    job: NightlyJob, reports: Mapping[str, RunReport]
) -> DataFrame:
    """Summarize each delivery folder's run: outcome, audit log counts and number of files still staged."""
    runs = [
        (folder, str(report.outcome), report.files_taken, report.run_id)
        for folder, report in reports.items()
    ]
    log_counts = (
        job.trail.opened.read()
        .join(job.trail.details(), ENTRY_ID_COL, "left")
        .groupBy("run_id")
        .agg(
            count_distinct(ENTRY_ID_COL).alias("log_entries"),
            count("log_type").alias("error_details"),
        )
    )
    staged_counts = (
        job.staging.listing()
        .groupBy(paths.parent_folder(col("file_path")))
        .count()
        .toDF("folder", "files_left")
    )
    return (
        create_metadata_df(job.spark, runs, DELIVERY_RUNS_SCHEMA)
        .join(log_counts, "run_id", "left")
        .join(staged_counts, "folder", "left")
        .drop("run_id")
        .fillna(0)
    )
