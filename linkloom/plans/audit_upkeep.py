"""Audit trail maintenance: apply status updates and close entries left open by killed runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkloom.operators.audit import (
    ENTRY_ID_COL,
    STATUS_COL,
    find_abandoned_entries,
    apply_status_updates,
)
from linkloom.operators.skew import skew_join
from linkloom.schema import LogType, Status
from linkloom.sources.audit_trail import AuditTrail
from linkloom.sources.result_tables import publish
from linkloom.sources.workspace import materialize

ABANDONED_MESSAGE = "abandoned: the run never closed this entry"


def consolidate_trail(
    entries: DataFrame, updates: DataFrame, target: AuditTrail, unmatched_path: str
) -> DataFrame:
    """Write the latest state of each entry to a new audit trail, and return the entries with their changes.

    An entry that transitions to failure gets an error detail with the update's message. Updates that match
    no entry are published to ``unmatched_path``.
    """
    current_entries = materialize(apply_status_updates(entries, updates))
    target.adopt(current_entries)
    newly_failed = current_entries.filter(
        (col(STATUS_COL) == Status.FAILURE)
        & (col("previous_status_id") != Status.FAILURE)
    )
    target.add_messages(
        newly_failed.select(
            ENTRY_ID_COL, col("error_message").alias("log_description")
        ),
        LogType.ERROR,
    )
    publish(
        skew_join(updates, entries.select(ENTRY_ID_COL), ENTRY_ID_COL, "anti"),
        unmatched_path,
    )
    return current_entries


def close_abandoned(trail: AuditTrail, now: datetime) -> DataFrame:
    """Mark entries that have been in progress for over a day as failed with ``ABANDONED_MESSAGE``, and return them."""
    abandoned = materialize(find_abandoned_entries(trail.entries(), now))
    trail.fail(abandoned, ABANDONED_MESSAGE, now)
    return abandoned
