"""Export a bucket's state as the Parquet tables read by the built-in queries."""

from linkloom.plans.nightly import NightlyJob
from linkloom.sources import filesystem
from linkloom.sources.feed_files import number_lines, scan_feed
from linkloom.sources.tables import TABLE_SCHEMAS

REFRESH_PREFIX = "refresh/"
INBOX_PREFIX = "inbox/"


def export_tables(job: NightlyJob, data_dir: str) -> None:
    """Export the file listing, staged and snapshot rows, inbox lines, edge store and audit trail to a new folder.

    Text is parsed once here so that downstream queries read only the columns they need. A malformed row
    in a staged file or snapshot raises before any table is written.
    """
    staged_files = job.staging.listing()
    snapshot_files, inbox_files = (
        job.staging.beside(prefix).listing()
        for prefix in (REFRESH_PREFIX, INBOX_PREFIX)
    )
    tables = {
        "staged_files": staged_files.union(snapshot_files).union(inbox_files),
        "feed_rows": scan_feed(staged_files).all_rows(),
        "refresh_rows": scan_feed(snapshot_files).all_rows(),
        "raw_lines": number_lines(inbox_files),
        "stored_edges": job.store.read(),
        "process_log": job.trail.entries(),
        "process_detail_log": job.trail.details(),
        "status_updates": job.trail.updates.read(),
    }
    for name, df in tables.items():
        df.to(TABLE_SCHEMAS[name]).write.parquet(
            filesystem.join(data_dir, f"{name}.parquet")
        )
