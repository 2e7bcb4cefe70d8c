"""Streaming job for the status changes that runs write to the audit trail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from linkloom.operators.audit import ENTRY_ID_COL, get_latest_status_changes
from linkloom.schema import INT, LONG, TEXT, TIME, layout
from linkloom.sources.result_tables import KeyedTable
from linkloom.streaming.job import StreamJob

ENTRY_STATE_SCHEMA = layout(
    process_log_id=LONG,
    process_status_id=INT,
    end_time_utc=TIME,
    error_message=TEXT,
    flipped=BooleanType(),
)


class AuditStateJob(StreamJob):
    """Maintain each entry's latest status in ``states``, marking successes that later failed as ``flipped``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.states = KeyedTable(
            spark, self.path("states"), ENTRY_STATE_SCHEMA, [ENTRY_ID_COL]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Compute a running maximum per entry, so a late-arriving older change cannot overwrite a newer one."""
        return get_latest_status_changes(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the entries updated in this micro-batch."""
        self.states.merge(batch_df)
