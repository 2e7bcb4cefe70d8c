"""CLI commands that operate on a bucket. Each takes the bucket's job; its other parameters become CLI options."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from linkloom.operators.audit import START_TIME_COL, summarize_runs
from linkloom.operators.deliveries import validate_files
from linkloom.operators.edges import with_provenance
from linkloom.operators.optouts import build_suppression_list
from linkloom.operators.store_quality import compute_validation_counts
from linkloom.plans import (
    audit_upkeep,
    catch_up,
    graph_load,
    maintenance,
    run_reports,
    table_export,
)
from linkloom.plans import refresh as full_refresh
from linkloom.plans.nightly import NightlyJob, Outcome, RunReport, find_rejection_reason
from linkloom.schema import EDGE_DATE, NODE_TYPE, PARTITION_COLUMNS
from linkloom.sources import filesystem
from linkloom.sources.archive import Archive
from linkloom.sources.audit_trail import utc_now
from linkloom.sources.edge_store import INCREMENTAL_FOLDER
from linkloom.sources.feed_files import number_lines, scan_feed
from linkloom.sources.result_tables import Commits, publish, append_rows
from linkloom.sources.workspace import scratch_scope
from linkloom.streaming.edges import RelinkAlertJob
from linkloom.streaming.feed import NewLinksJob, OptOutFilterJob
from linkloom.streaming.ingest import StreamingIngest, StagedRowStream
from linkloom.streaming.inputs import read_edge_stream

# Files containing erased rows are archived in a separate folder so that a short expiry rule can apply to them.
ERASED_FOLDER = "erased"


def _resolve_run_date(run_date: date | None) -> date:
    return run_date or utc_now().date()


def _print_report(report_df: DataFrame) -> None:
    """Print a report with one row per date, run or file as tab-separated text."""
    print("\t".join(report_df.columns))
    for row in report_df.toLocalIterator():
        print(*row, sep="\t")


def _report_outcomes(reports: Mapping[str, RunReport]) -> int:
    for folder, report in reports.items():
        edge_count = sum(partition.edge_count for partition in report.appended)
        print(
            f"{folder}: {report.outcome}, {report.files_taken} files taken, {edge_count} edges appended"
        )
    return int(
        any(
            report.outcome not in (Outcome.SUCCESS, Outcome.NOTHING_TO_DO)
            for report in reports.values()
        )
    )


def nightly(
    job: NightlyJob, run_date: date | None = None, graph: str = "", receipts: str = ""
) -> int:
    """Ingest staged files whose path lacks the run date (today in UTC); optionally load a graph and write receipts."""
    if graph:
        report = graph_load.ingest_and_load(
            job, graph_load.LinkTable(job.spark, graph), _resolve_run_date(run_date)
        )
    else:
        report = job.run(_resolve_run_date(run_date))
    if receipts:
        append_rows(
            run_reports.build_run_receipt(job, report).withColumn(
                "run_id", lit(report.run_id).cast("string")
            ),
            receipts,
        )
    return _report_outcomes({job.staging.folder: report})


def deliveries(job: NightlyJob, run_date: date | None = None) -> int:
    """Ingest each staging folder in a separate run."""
    return _report_outcomes(catch_up.run_deliveries(job, _resolve_run_date(run_date)))


def backlog(job: NightlyJob) -> int:
    """Replay missed nightly runs, assigning each file to the run that should have ingested it."""
    report = catch_up.replay_backlog(job, until=utc_now())
    for reason, paths in (("undated", report.undated), ("malformed", report.refused)):
        for path in paths:
            print(f"left staged ({reason}): {path}")
    return _report_outcomes({job.staging.folder: report.run})


def stream(job: NightlyJob, state: str, run_date: date | None = None) -> None:
    """Run streaming ingestion on files whose path lacks the run date, resuming from the state folder."""
    StreamingIngest(job, state, _resolve_run_date(run_date)).drain()


def refresh(job: NightlyJob, snapshots: str = table_export.REFRESH_PREFIX) -> None:
    """Rebuild the full store from the latest vendor snapshot."""
    snapshot_df = full_refresh.read_latest_snapshot(job.staging.beside(snapshots))
    full_refresh.refresh(
        snapshot_df,
        job.store.root.removesuffix(INCREMENTAL_FOLDER),
        job.trail,
        job.store.target_file_bytes,
    )


def manifest(job: NightlyJob, run_date: date | None = None) -> None:
    """List the staged files with their sizes and whether they are ready for ingestion."""
    _print_report(job.staging.manifest(_resolve_run_date(run_date)).sort("file_path"))


@scratch_scope()
def validate(job: NightlyJob) -> None:
    """Validate each staged file's header, field counts and date, and report its first malformed line."""
    _print_report(validate_files(number_lines(job.staging.listing())).sort("file_path"))


def counts(job: NightlyJob, since: date | None = None) -> None:
    """Count the store's records and nodes by date, action and node type."""
    edges_df = job.store.read(
        since and [day for day in job.store.days() if day >= since]
    )
    _print_report(
        compute_validation_counts(edges_df).sort(*PARTITION_COLUMNS, NODE_TYPE)
    )


def runs(job: NightlyJob) -> None:
    """Summarise every run in the audit trail."""
    _print_report(
        summarize_runs(job.trail.entries(), utc_now()).sort(
            START_TIME_COL, "process_id"
        )
    )


def failures(job: NightlyJob) -> None:
    """Show failed files and rejected runs with their errors."""
    _print_report(run_reports.get_failed_files(job).sort("source_location"))
    _print_report(
        run_reports.get_rejected_runs(job)
        .select(START_TIME_COL, "log_description")
        .sort(START_TIME_COL)
    )


def close_abandoned(job: NightlyJob) -> None:
    """Mark audit entries that have been in progress for over a day as failed."""
    _print_report(
        audit_upkeep.close_abandoned(job.trail, utc_now()).select(
            "source_location", START_TIME_COL
        )
    )


def backfill(job: NightlyJob, run_date: date | None = None) -> None:
    """Ingest the staged files as corrections, overwriting the affected partitions."""
    _print_report(catch_up.backfill_staged(job, _resolve_run_date(run_date)))


@scratch_scope()
def repair(job: NightlyJob, snapshots: str = table_export.REFRESH_PREFIX) -> None:
    """Append the merges and opt-outs in the latest snapshot that are missing from the store."""
    snapshot_df = full_refresh.read_latest_snapshot(job.staging.beside(snapshots))
    print(
        f"{full_refresh.repair_store(snapshot_df, job.store, job.destination, job.trail).count()} edges appended"
    )


def compact(job: NightlyJob, since: date | None = None) -> None:
    """Deduplicate the store and compact its files to the target size."""
    _print_report(maintenance.compact(job.store, job.archive, since))


def retain(job: NightlyJob, keep_from: date) -> None:
    """Prune history before a cutoff date, keeping only the edges that still determine a link or an opt-out."""
    _print_report(maintenance.apply_retention(job.store, keep_from, job.archive))


def erase(job: NightlyJob, output: str) -> None:
    """Erase each node's links up to its latest opt-out and append a receipt to the output folder."""
    erasure_archive = Archive(
        job.spark, filesystem.join(job.archive.root, ERASED_FOLDER)
    )
    _print_report(
        maintenance.erase_opted_out(job.store, output, erasure_archive).sort(EDGE_DATE)
    )
    print(
        f"the erasure is complete once the files below {erasure_archive.root} have expired"
    )


def purge(
    job: NightlyJob, output: str, snapshots: str = table_export.REFRESH_PREFIX
) -> None:
    """Move the edges of placeholders, and of nodes that feed files identify as households, to the output folder."""
    feed_df = scan_feed(
        job.staging.listing().union(job.staging.beside(snapshots).listing())
    ).all_rows()
    print(
        f"{maintenance.purge_false_nodes(job.store, feed_df, output, job.archive).count()} edges purged"
    )


def suppress(job: NightlyJob, output: str) -> None:
    """Publish all opted-out cookies and devices from the store and staged files; fail if any file is invalid."""
    scan = scan_feed(with_provenance(job.staging.listing()))
    if rejection_reason := find_rejection_reason(scan):
        raise ValueError(rejection_reason[1])
    publish(build_suppression_list(job.store.read(), scan.rows), output)


def export_graph(job: NightlyJob, output: str) -> None:
    """Export the current graph as vertex and relationship files."""
    graph_load.export_graph(job.store.read(), job.destination, output, job.trail)


def load_graph(job: NightlyJob, state: str) -> None:
    """Update the active links table in the state folder with newly ingested edges."""
    graph_load.load_ingested(
        graph_load.LinkTable(job.spark, state), job.store, job.destination, job.trail
    )


def rebase(job: NightlyJob, state: str) -> None:
    """Rebuild the active links table in the state folder from the latest full refresh and subsequent increments."""
    snapshot_df = full_refresh.read_refreshed_edges(
        job.spark, job.store.root.removesuffix(INCREMENTAL_FOLDER)
    )
    graph_load.rebase_on_store(
        graph_load.LinkTable(job.spark, state),
        snapshot_df,
        job.store,
        job.destination,
        job.trail,
    )


def load_clusters(job: NightlyJob, state: str) -> None:
    """Update the identity clusters in the state folder with newly ingested edges."""
    graph_load.load_ingested(
        graph_load.ClusterTable(job.spark, state), job.store, job.destination, job.trail
    )


def export_tables(job: NightlyJob, output: str) -> None:
    """Export the bucket's state as the Parquet tables that queries read."""
    table_export.export_tables(job, output)


def new_links(job: NightlyJob, state: str, run_date: date | None = None) -> None:
    """Append staged links not seen in the store or in an earlier file to the state folder."""
    StagedRowStream(
        NewLinksJob(state, job.store.read()), job.staging, _resolve_run_date(run_date)
    ).drain()


def screen(job: NightlyJob, state: str, run_date: date | None = None) -> None:
    """Separate staged rows that would relink an opted-out node from all other rows."""
    filter_job = OptOutFilterJob(state, job.store.read())
    StagedRowStream(filter_job, job.staging, _resolve_run_date(run_date)).drain()
    _print_report(filter_job.file_counts().sort("file_path"))


def relink_alerts(job: NightlyJob, state: str, within_days: int = 7) -> None:
    """Append an alert to the state folder for each node that is relinked in the store soon after an opt-out."""
    RelinkAlertJob(job.spark, state, within_days).catch_up(read_edge_stream(job.store))


def shelve(job: NightlyJob, table: str) -> None:
    """Archive the superseded versions of a result table."""
    Commits(job.spark, table).retire_superseded(job.archive)


INGESTION_COMMANDS = [nightly, deliveries, backlog, stream, refresh]
INSPECTION_COMMANDS = [manifest, validate, counts, runs, failures]
MAINTENANCE_COMMANDS = [
    close_abandoned,
    backfill,
    repair,
    compact,
    retain,
    erase,
    purge,
    shelve,
]
PUBLISHING_COMMANDS = [
    suppress,
    export_graph,
    load_graph,
    rebase,
    load_clusters,
    export_tables,
]
MONITORING_COMMANDS = [new_links, screen, relink_alerts]
COMMANDS = [
    *INGESTION_COMMANDS,
    *INSPECTION_COMMANDS,
    *MAINTENANCE_COMMANDS,
    *PUBLISHING_COMMANDS,
    *MONITORING_COMMANDS,
]
