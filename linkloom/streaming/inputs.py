"""File-based streaming sources for staged feed files, the edge store and other directories."""

from datetime import date
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BooleanType, StructType

from linkloom.operators.edges import filter_eligible_rows
from linkloom.schema import extend_schema
from linkloom.sources import filesystem
from linkloom.sources.edge_store import EdgeStore
from linkloom.sources.staging import LISTING_SCHEMA, StagingArea
from linkloom.sources.tables import create_metadata_df

FILE_NOTIFICATION_SCHEMA = extend_schema(LISTING_SCHEMA, fresh=BooleanType())


def _create_stream_reader(
    spark: SparkSession, max_batch_bytes: int | None
) -> DataStreamReader:
    # By default, Spark skips files over a week older than the latest it has seen, but deliveries can be weeks late.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if max_batch_bytes is None
        else reader.option("maxBytesPerTrigger", max_batch_bytes)
    )


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, max_batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age."""
    return (
        _create_stream_reader(spark, max_batch_bytes)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )


class StagedFileSource:
    """A streaming source that emits each version of a staged file once.

    If it read staging directly, Spark's file source would pick up partially delivered files, never reread
    them, and skip names that start with ``.`` or ``_``. The stream therefore reads a directory of notifications.
    Each notification lists the eligible files and marks as ``fresh`` those added or changed since the previous one.
    """

    def __init__(self, staging: StagingArea, folder: str):
        self.spark = staging.spark
        self.staging = staging
        self.folder = folder

    def announce(self, run_date: date, max_batch_bytes: int | None = None) -> None:
        """Write notifications for new and changed files whose path does not contain ``run_date``.

        If ``max_batch_bytes`` is set, the files are split into batches of approximately that size.
        """
        notification_id, previous_files = self._last_notice()
        eligible_files = sorted(
            filter_eligible_rows(self.staging.listing(), run_date).collect()
        )
        notified_files = [
            file
            for file in eligible_files
            if previous_files.get(file.file_path) == file
        ]
        pending_files = [
            file
            for file in eligible_files
            if previous_files.get(file.file_path) != file
        ]
        byte_offsets = accumulate(
            (file.size_bytes for file in pending_files), initial=0
        )
        batch_indices = (
            offset // max_batch_bytes if max_batch_bytes else 0
            for offset in byte_offsets
        )
        for _, group in groupby(zip(batch_indices, pending_files), itemgetter(0)):
            notification_id, batch_files = notification_id + 1, [
                file for _, file in group
            ]
            rows = [(*file, False) for file in notified_files] + [
                (*file, True) for file in batch_files
            ]
            create_metadata_df(self.spark, rows, FILE_NOTIFICATION_SCHEMA).coalesce(
                1
            ).write.parquet(self._path(notification_id))
            notified_files += batch_files

    def stream(self) -> DataFrame:
        """Return a streaming listing of new and changed files, with one notification per micro-batch."""
        filesystem.make_folder(self.spark, self.folder)
        reader = create_file_stream_reader(self.spark, FILE_NOTIFICATION_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        return (
            reader.parquet(filesystem.literal(self.folder))
            .filter("fresh")
            .drop("fresh")
        )

    def _path(self, notification_id: int) -> str:
        return filesystem.join(self.folder, f"{notification_id:010d}")

    def _last_notice(self) -> tuple[int, dict[str, Row]]:
        """Return the highest notification ID in use and the files in the latest fully written notification."""
        notification_ids = sorted(
            map(int, filesystem.list_names(self.spark, self.folder)), reverse=True
        )
        notification_dfs = (
            self.spark.read.schema(LISTING_SCHEMA).parquet(
                filesystem.literal(self._path(n))
            )
            for n in notification_ids
        )
        files = next(filter(None, (df.collect() for df in notification_dfs)), [])
        return max(notification_ids, default=0), {
            file.file_path: file for file in files
        }


def read_edge_stream(store: EdgeStore, max_batch_bytes: int | None = None) -> DataFrame:
    """Stream existing and newly appended edges from the store. Edges in a rewritten partition are emitted again."""
    filesystem.make_folder(store.spark, store.root)
    return store.stream_with(_create_stream_reader(store.spark, max_batch_bytes))
