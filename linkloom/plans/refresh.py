"""Jobs that use the vendor's latest snapshot: full refresh and incremental store repair."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.functions.columns import timestamp_ntz_literal
from linkloom.operators.edges import filter_dated_rows, derive_edges, to_store_schema
from linkloom.operators.snapshots import (
    get_latest_snapshot_dates,
    derive_repair_edges,
    get_snapshot_rows,
)
from linkloom.schema import EDGES_SCHEMA, Process
from linkloom.sources import filesystem
from linkloom.sources.audit_trail import AuditTrail, utc_now
from linkloom.sources.edge_store import FULL_FOLDER, TARGET_FILE_BYTES, EdgeStore
from linkloom.sources.feed_files import scan_feed
from linkloom.sources.result_tables import Commits
from linkloom.sources.staging import StagingArea
from linkloom.sources.tables import create_empty_df, materialize_in_memory
from linkloom.sources.workspace import materialize, scratch_scope


def read_latest_snapshot(snapshots: StagingArea) -> DataFrame:
    """Read the delivered files with the latest date, without opening earlier snapshots. Raise on malformed rows."""
    listing = snapshots.listing()
    return scan_feed(
        materialize_in_memory(
            get_snapshot_rows(listing, *get_latest_snapshot_dates(listing, 1))
        )
    ).all_rows()


@scratch_scope()
def refresh(
    rows: DataFrame,
    destination: str,
    trail: AuditTrail,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Replace the full store with edges from the latest snapshot in ``rows``, logging each of its files.

    Each refresh writes to its own directory under ``LV/full``, separate from the incremental store. Readers
    switch to it only after it is committed, so a failed refresh leaves the previous one active. If no rows
    are dated, there is no snapshot and this is a no-op.
    """
    spark = rows.sparkSession
    snapshot_date, files = _get_latest_snapshot_files(rows)
    if snapshot_date is None:
        return
    commits = Commits(spark, filesystem.join(destination, FULL_FOLDER))
    with trail.logged(
        Process.FULL_REFRESH, files, destination
    ), commits.create() as folder:
        edges = materialize(derive_edges(get_snapshot_rows(rows, snapshot_date)))
        EdgeStore(spark, folder, target_file_bytes).append(to_store_schema(edges))


def read_refreshed_edges(spark: SparkSession, destination: str) -> DataFrame:
    """Read the edges of the latest committed full refresh."""
    folder = Commits(spark, filesystem.join(destination, FULL_FOLDER)).latest()
    return (
        EdgeStore(spark, folder).read()
        if folder
        else create_empty_df(spark, EDGES_SCHEMA)
    )


def repair_store(
    rows: DataFrame, store: EdgeStore, destination: str, trail: AuditTrail
) -> DataFrame:
    """Append and return the latest snapshot's edges that are missing from the store. Rerunning adds no edges.

    The snapshot's files are logged as in a nightly run so that graph loads pick up the new edges.
    """
    _, files = _get_latest_snapshot_files(rows)
    with trail.logged(Process.INCREMENTAL, files, destination):
        missing_edges = materialize(derive_repair_edges(rows, store.read()))
        store.append(to_store_schema(missing_edges))
    return missing_edges


def _get_latest_snapshot_files(rows: DataFrame) -> tuple[date | None, DataFrame]:
    """Return the latest snapshot's date and its files, ready for audit logging. Scans the paths only once."""
    files = materialize_in_memory(
        filter_dated_rows(rows.select("file_path").distinct())
    )
    snapshot_date = max(
        (file_date for (file_date,) in files.select("file_date").collect()),
        default=None,
    )
    return snapshot_date, files.filter(
        col("file_date") == lit(snapshot_date)
    ).withColumn("started_at", timestamp_ntz_literal(utc_now()))
