"""Streaming jobs for feed rows: new link detection, opt-out filtering and arrival monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, greatest, lit, when

from linkloom.functions import ids, paths
from linkloom.operators.deliveries import run_start
from linkloom.operators.edges import (
    extract_device_links,
    filter_merges,
    with_provenance,
)
from linkloom.operators.optouts import get_opted_out_nodes, screen_rows
from linkloom.operators.skew import anti_join_history
from linkloom.schema import (
    FEED_ROWS_SCHEMA,
    ID_FIELDS,
    LINK_KEY,
    LONG,
    NODE,
    NODE_TYPE,
    OPTED_OUT,
    TEXT,
    TIME,
    extend_schema,
    layout,
)
from linkloom.sources.result_tables import AppendTable, KeyedTable
from linkloom.sources.workspace import materialize
from linkloom.streaming.job import StreamJob

STORED_LINK_SCHEMA = layout(node_x_id_val=TEXT, node_y_id_val=TEXT)
NEW_LINK_SCHEMA = extend_schema(STORED_LINK_SCHEMA, node_y_id_type=TEXT)
WINDOW_KEYS = ["window_start", "dataset"]
ARRIVAL_METRICS_SCHEMA = layout(
    window_start=TIME,
    dataset=TEXT,
    row_count=LONG,
    optout_rows=LONG,
    incomplete_rows=LONG,
    late_rows=LONG,
)


class NewLinksJob(StreamJob):
    """Append each link to ``new_links`` when it first arrives, unless ``stored_edges`` contains a merge for it.

    The output table also serves as the deduplication state. Unlike a state store, this lets each micro-batch
    drop its own duplicates before the shuffle and avoids storing every link twice. The first micro-batch
    reduces the edge store's history to distinct links; that history is not read again, even after a restart.
    """

    def __init__(self, folder: str, stored_edges: DataFrame):
        super().__init__(stored_edges.sparkSession, folder)
        self.stored_edges = stored_edges
        self.stored_links = AppendTable(
            self.spark, self.path("stored_links"), STORED_LINK_SCHEMA
        )
        self.new_links = AppendTable(
            self.spark, self.path("new_links"), NEW_LINK_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Extract link keys from the incoming rows, excluding opt-outs."""
        return extract_device_links(
            with_provenance(stream_df.filter(col("individual_id") != OPTED_OUT))
        ).select(*LINK_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the links not found in the edge store or an earlier micro-batch."""
        self.stored_links.append(
            filter_merges(self.stored_edges).select(*LINK_KEY).distinct(), "store"
        )
        existing_links_df = self.stored_links.read().union(
            self.new_links.read().select(*LINK_KEY)
        )
        new_links_df = anti_join_history(
            materialize(batch_df.distinct()), existing_links_df, LINK_KEY
        )
        self.new_links.append(
            new_links_df.withColumn(NODE_TYPE, ids.device_type(col(NODE))),
            f"batch-{batch_id}",
        )


class OptOutFilterJob(StreamJob):
    """Route rows that would relink an opted-out node to ``held``, and all others to ``released``.

    Only detaches in ``stored_edges`` cause rows to be held; opt-outs within the stream pass through. The
    edge store is read once, when the job is created, and is not refreshed between micro-batches.
    """

    def __init__(self, folder: str, stored_edges: DataFrame):
        super().__init__(stored_edges.sparkSession, folder)
        self.opted_out = materialize(get_opted_out_nodes(stored_edges))
        self.held = AppendTable(self.spark, self.path("held"), FEED_ROWS_SCHEMA)
        self.released = AppendTable(self.spark, self.path("released"), FEED_ROWS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select only the output columns."""
        return stream_df.select(*FEED_ROWS_SCHEMA.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Screen the micro-batch once and write each row to one of the two outputs."""
        screened_df = materialize(screen_rows(batch_df, self.opted_out))
        is_held = col("verdict") == "held"
        self.held.append(screened_df.filter(is_held), f"batch-{batch_id}")
        self.released.append(screened_df.filter(~is_held), f"batch-{batch_id}")

    def file_counts(self) -> DataFrame:
        """Return per-file counts of the opt-out, held and passed rows written so far."""
        released_verdict = (
            when(col("individual_id") == OPTED_OUT, "optout")
            .otherwise("passed")
            .alias("verdict")
        )
        return (
            self.released.read()
            .select("file_path", released_verdict)
            .union(self.held.read().select("file_path", lit("held")))
            .groupBy("file_path")
            .agg(
                *[
                    count_if(col("verdict") == verdict).alias(f"{verdict}_rows")
                    for verdict in ("optout", "held", "passed")
                ]
            )
        )


class ArrivalMonitorJob(StreamJob):
    """Maintain total, opt-out, incomplete and late row counts per time window and dataset in ``windows``.

    Windows default to six hours. A row's timestamp is its file's modification time in ``staged_files``; rows
    from unlisted files are ignored. A row is late if it arrived after the nightly run started on the day after
    its file date. The state store holds running counts per file, so only those aggregates, not individual
    rows, are joined to the listing.
    """

    output_mode = "update"

    def __init__(self, folder: str, staged_files: DataFrame, window: str = "6 hours"):
        super().__init__(staged_files.sparkSession, folder)
        self.staged_files = staged_files
        self.window = window
        self.files = KeyedTable(
            self.spark,
            self.path("files"),
            extend_schema(ARRIVAL_METRICS_SCHEMA, file_path=TEXT),
            ["file_path"],
        )
        self.windows = KeyedTable(
            self.spark, self.path("windows"), ARRIVAL_METRICS_SCHEMA, WINDOW_KEYS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Compute running counts per file."""
        is_incomplete = greatest(
            *[ids.empty_to_null(col(name)).isNull() for name in ID_FIELDS]
        )
        return stream_df.groupBy("file_path").agg(
            count("*").alias("row_count"),
            count_if(col("individual_id") == OPTED_OUT).alias("optout_rows"),
            count_if(is_incomplete).alias("incomplete_rows"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert per-file totals and recompute only the affected windows, so a replay does not double-count."""
        path_col = col("file_path")
        is_late = col("modified_at") > run_start(date_add(paths.file_date(path_col), 1))
        derived_cols = {
            "window_start": F.window("modified_at", self.window)["start"],
            "dataset": paths.dataset_or_blank(path_col),
            "late_rows": when(is_late, col("row_count")).otherwise(0),
        }
        # Materialize first: a join with an empty listing would skip evaluating the batch and leave its state uncommitted.
        updated_files_df = (
            materialize(batch_df)
            .join(self.staged_files, "file_path")
            .withColumns(derived_cols)
        )
        self.files.merge(updated_files_df)
        window_files_df = self.files.read().join(
            updated_files_df.select(*WINDOW_KEYS), WINDOW_KEYS, "semi"
        )
        self.windows.merge(
            window_files_df.groupBy(*WINDOW_KEYS).agg(
                *[F.sum(name).alias(name) for name in ARRIVAL_METRICS_SCHEMA.names[2:]]
            )
        )
