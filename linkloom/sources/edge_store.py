"""The system of record: edges stored as CSV files with headers in ``date=yyyy-MM-dd/type=<action>`` partitions."""

import math
import threading
from collections.abc import Collection, Iterable
from datetime import date
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader

from linkloom.schema import (
    DATE,
    DETACH,
    EDGE_DATE,
    EDGE_TYPE,
    EDGES_SCHEMA,
    INT,
    LINK_KEY,
    PARTITION_COLUMNS,
    TEXT,
    layout,
)
from linkloom.sources import filesystem
from linkloom.sources.csv_files import csv_writer, load_csv
from linkloom.sources.tables import create_empty_df, create_metadata_df

# Paths of the incremental and full stores, relative to a destination.
INCREMENTAL_FOLDER = "LV/incr"
FULL_FOLDER = "LV/full"

# Maps column names to the CSV header names that downstream consumers expect.
FILE_HEADER = {
    "node_x_provider": "NodeXProvider",
    "node_x_id_val": "NodeXIdVal",
    "node_x_id_type": "NodeXIdType",
    "link_provider": "LinkProvider",
    "link_provider_type": "LinkProviderType",
    "link_provider_custom_val": "LinkProviderCustomVal",
    "node_y_provider": "NodeYProvider",
    "node_y_id_val": "NodeYIdVal",
    "node_y_id_type": "NodeYIdType",
}
STORED_COLUMN_NAMES = {**FILE_HEADER, EDGE_DATE: "date", EDGE_TYPE: "type"}
STORED_SCHEMA = layout(
    **{STORED_COLUMN_NAMES[field.name]: field.dataType for field in EDGES_SCHEMA}
)
REQUIRED_TEXT_COLUMNS = [
    name
    for name in STORED_COLUMN_NAMES
    if name not in ("link_provider_custom_val", EDGE_DATE)
]

TARGET_FILE_BYTES = 128 * 1024 * 1024
MAX_DETACH_FILES = 5
LINE_BREAK_MARKER = "_LINE_BREAKS"
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Partition(NamedTuple):
    """The key of one store partition."""

    edge_date: date
    edge_type: str


class PartitionStats(NamedTuple):
    """Statistics for the edges written to one partition."""

    rows: int
    size_bytes: int
    has_line_breaks: bool

    def files(self, target_file_bytes: int, max_files: int | None = None) -> int:
        """Return the number of output files needed at the target size, capped at ``max_files`` if given."""
        num_files = math.ceil(self.size_bytes / target_file_bytes)
        return min(num_files, max_files) if max_files else num_files


def partition_stats_columns() -> list[Column]:
    """Return the aggregate expressions for the fields of :class:`PartitionStats`."""
    line = concat_ws(",", *FILE_HEADER)
    return [
        F.count("*"),
        F.sum(octet_length(line) + 1),
        bool_or(line.contains("\n") | line.contains("\r")),
    ]


def compute_partition_stats(edges: DataFrame) -> dict[Partition, PartitionStats]:
    """Collect row counts and CSV sizes per partition: up to two entries for each date in the edges."""
    return {
        Partition(*row[:2]): PartitionStats(*row[2:])
        for row in edges.groupBy(*PARTITION_COLUMNS)
        .agg(*partition_stats_columns())
        .collect()
    }


def partition_filter(partitions: Iterable[Partition]) -> Column:
    """Build a predicate matching the given partitions, which Spark uses for partition pruning."""
    days_by_type: dict[str, list[date]] = {}
    for day, edge_type in partitions:
        days_by_type.setdefault(edge_type, []).append(day)
    predicate = lit(False)
    for edge_type, days in days_by_type.items():
        predicate |= (col(EDGE_TYPE) == edge_type) & col(EDGE_DATE).isin(days)
    return predicate


def _read_edge_files(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    whole_files: bool,
) -> DataFrame:
    return (
        load_csv(reader, paths, STORED_SCHEMA, whole_files)
        .toDF(*STORED_COLUMN_NAMES)
        .fillna("", REQUIRED_TEXT_COLUMNS)
    )


class EdgeStore:
    """A partitioned store of edge files. Supports one writing application at a time; a lock serializes its threads."""

    def __init__(
        self, spark: SparkSession, root: str, target_file_bytes: int = TARGET_FILE_BYTES
    ):
        if target_file_bytes <= 0:
            raise ValueError("the target file size must be positive")
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.target_file_bytes = target_file_bytes
        self._turn = threading.Lock()

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all eleven columns of the currently stored edges. Later appends are not visible in the result.

        If ``days`` is given, partitions for other dates are skipped without listing their files.
        """
        if days is None:
            return self.read_files(
                [""] if filesystem.is_folder(self.spark, self.root) else []
            )
        return self.read_files(
            [f"date={day}" for day in sorted(set(days).intersection(self.days()))]
        )

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the edges in the given partitions."""
        return self.read(day for day, _ in partitions).filter(
            partition_filter(partitions)
        )

    def read_files(self, relative_paths: Collection[str]) -> DataFrame:
        """Read the edges in the given files or folders, relative to the store root."""
        if not relative_paths:
            return create_empty_df(self.spark, EDGES_SCHEMA)
        paths = [filesystem.join(self.root, path) for path in relative_paths]

        def load(whole_files: bool) -> DataFrame:
            return _read_edge_files(
                self.spark.read.option("basePath", self.root), paths, whole_files
            )

        # Files are split at line boundaries, except for dates with multiline values, which must be read whole.
        if not (multiline_days := self._days_with_line_breaks()):
            return load(False)
        unsplittable = col(EDGE_DATE).isin(multiline_days)
        return load(False).filter(~unsplittable).union(load(True).filter(unsplittable))

    def stream_with(self, reader: DataStreamReader) -> DataFrame:
        """Read the edges as a stream, using multiline mode if any date requires it."""
        return _read_edge_files(reader, self.root, bool(self._days_with_line_breaks()))

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return self._days_named("date=")

    def _days_with_line_breaks(self) -> list[date]:
        # Legacy stores use an undated marker file, which applies to all dates.
        if filesystem.exists(self.spark, filesystem.join(self.root, LINE_BREAK_MARKER)):
            return self.days()
        return self._days_named(f"{LINE_BREAK_MARKER}-")

    def _days_named(self, prefix: str) -> list[date]:
        names = filesystem.list_names(self.spark, self.root)
        return sorted(
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )

    def files(self, days: Iterable[date] | None = None) -> dict[Partition, list[str]]:
        """List each partition's data files, relative to the store root, optionally limited to ``days``."""
        files_by_partition: dict[Partition, list[str]] = {}
        for uri in sorted(self.read(days).inputFiles()):
            path_parts = unquote(uri).split("/")[-3:]
            day, edge_type = (
                unquote(folder.partition("=")[2]) for folder in path_parts[:2]
            )
            partition = Partition(
                date.fromisoformat(day),
                "" if edge_type == HIVE_DEFAULT_PARTITION else edge_type,
            )
            files_by_partition.setdefault(partition, []).append("/".join(path_parts))
        return files_by_partition

    def append(
        self,
        edges: DataFrame,
        max_merge_files: int | None = None,
        max_detach_files: int | None = None,
    ) -> dict[Partition, PartitionStats]:
        """Append the merge branch, then the detach branch, and return per-partition stats. Empty branches are skipped.

        Each partition's file count is based on the target file size, capped at the limit for its branch.
        ``edges`` is evaluated several times, so pass a materialized DataFrame.
        """
        filesystem.make_folder(self.spark, self.root)
        partition_stats = compute_partition_stats(edges)
        for day in {
            partition.edge_date
            for partition, stats in partition_stats.items()
            if stats.has_line_breaks
        }:
            filesystem.touch(
                self.spark, filesystem.join(self.root, f"{LINE_BREAK_MARKER}-{day}")
            )
        for is_detach, max_files in (
            (False, max_merge_files),
            (True, max_detach_files),
        ):
            branch_stats = {
                partition: stats
                for partition, stats in partition_stats.items()
                if (partition.edge_type == DETACH) == is_detach
            }
            if branch_stats:
                self.write_branch(
                    edges.filter((col(EDGE_TYPE) == DETACH) == is_detach),
                    branch_stats,
                    max_files,
                )
        return partition_stats

    def write_branch(
        self,
        edges: DataFrame,
        partition_stats: dict[Partition, PartitionStats],
        max_files: int | None,
    ) -> None:
        """Write one branch with a single shuffle that distributes each partition's rows evenly across its files."""
        file_counts = [
            stats.files(self.target_file_bytes, max_files)
            for stats in partition_stats.values()
        ]
        slot_ranges = create_metadata_df(
            self.spark,
            [
                (*partition, first_slot, count)
                for partition, first_slot, count in zip(
                    partition_stats, accumulate(file_counts, initial=0), file_counts
                )
            ],
            layout(edge_date=DATE, edge_type=TEXT, first_slot=INT, files=INT),
        )
        # Salt the hash with the source partition ID so that duplicate edges are also spread across files.
        file_slot = col("first_slot") + pmod(
            F.hash(*LINK_KEY, "source_partition"), col("files")
        )
        size_based_tasks = math.ceil(
            sum(stats.size_bytes for stats in partition_stats.values())
            / self.target_file_bytes
        )
        num_tasks = min(
            sum(file_counts),
            max(size_based_tasks, self.spark.sparkContext.defaultParallelism),
        )
        # The slot lookup table has only one row per date, so it is safe to broadcast.
        repartitioned_edges = (
            edges.withColumn("source_partition", spark_partition_id())
            .join(broadcast(slot_ranges), PARTITION_COLUMNS)
            .repartitionById(num_tasks, file_slot)
            .select(
                *[
                    col(name).alias(stored_name)
                    for name, stored_name in STORED_COLUMN_NAMES.items()
                ]
            )
        )
        with self._turn:
            csv_writer(repartitioned_edges).partitionBy("date", "type").mode(
                "append"
            ).save(self.root)
