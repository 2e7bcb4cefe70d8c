"""Streaming jobs for merge and detach edges, which may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.edges import filter_detaches, filter_merges
from linkloom.operators.optouts import find_relinks
from linkloom.plans.graph_load import LinkTable
from linkloom.schema import (
    DATE,
    EDGE_DATE,
    EDGE_KEY,
    INT,
    PARTITION_COLUMNS,
    TEXT,
    layout,
)
from linkloom.sources.result_tables import AppendTable
from linkloom.streaming.job import StreamJob

SEEN_EDGE_SCHEMA = layout(
    node_x_id_val=TEXT, node_y_id_val=TEXT, edge_date=DATE, edge_type=TEXT
)
ALERT_SCHEMA = layout(
    node_y_id_val=TEXT,
    optout_date=DATE,
    node_x_id_val=TEXT,
    relinked_on=DATE,
    days_after=INT,
)


class LiveLinksJob(StreamJob):
    """Maintain the live links in ``table`` by applying inserts, updates and deletes for each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = LinkTable(spark, self.path("graph"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select only the four edge key columns needed to determine link state."""
        return stream_df.select(*EDGE_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the micro-batch; the table ignores edges it has already processed."""
        self.table.apply(batch_df)


class RelinkAlertJob(StreamJob):
    """Append to ``alerts`` whenever a node is merged from 1 to ``within_days`` days after a detach.

    The two edges may arrive in either order with any delay, so all edges are retained, partitioned by day.
    Each micro-batch reads only the partitions within ``within_days`` of its own dates. Its merges are joined
    to all detaches in that range, while historical merges, the bulk of the data, are joined only to its
    detaches. Deduplication runs on the small set of alerts, which is far cheaper than deduplicating the edges.
    """

    def __init__(self, spark: SparkSession, folder: str, within_days: int = 7):
        super().__init__(spark, folder)
        self.within_days = within_days
        self.alerts = AppendTable(
            spark, self.path("alerts"), ALERT_SCHEMA, by_day="relinked_on"
        )
        self.seen = AppendTable(
            spark, self.path("seen_edges"), SEEN_EDGE_SCHEMA, by_day=EDGE_DATE
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select only the four edge key columns needed to detect relinks."""
        return stream_df.select(*EDGE_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append new alerts triggered by the micro-batch, then add its edges to the history."""
        batch_days = [day for (day,) in batch_df.select(EDGE_DATE).distinct().collect()]
        offsets = range(-self.within_days, self.within_days + 1)
        days_to_read = sorted(
            {day + timedelta(offset) for day in batch_days for offset in offsets}
        )
        history_df = self.seen.read_days(days_to_read)
        merge_alerts_df = find_relinks(
            filter_merges(batch_df),
            filter_detaches(history_df.unionByName(batch_df)),
            self.within_days,
        )
        detach_alerts_df = find_relinks(
            filter_merges(history_df), filter_detaches(batch_df), self.within_days
        )
        existing_alerts_df = self.alerts.read_days(days_to_read)
        new_alerts_df = (
            merge_alerts_df.unionByName(detach_alerts_df)
            .distinct()
            .join(existing_alerts_df, ALERT_SCHEMA.names, "anti")
        )
        self.alerts.append(
            new_alerts_df.hint("rebalance", "relinked_on"), f"batch-{batch_id}"
        )
        self.seen.append(
            batch_df.hint("rebalance", *PARTITION_COLUMNS), f"batch-{batch_id}"
        )
