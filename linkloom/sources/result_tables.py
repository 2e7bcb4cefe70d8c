"""Result tables stored as immutable directories, so that every write is atomic and can be retried.

Each write goes to a new directory, which readers ignore until a marker file commits it. Earlier writes are
never modified. This gives plain Parquet and CSV the three operations the jobs need: idempotent appends,
atomic overwrites, and upserts. Small commits are compacted as they accumulate, so a read opens a bounded
number of directories regardless of the number of writes.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, StructType

from linkloom.schema import extend_schema
from linkloom.sources import filesystem
from linkloom.sources.archive import Archive
from linkloom.sources.tables import create_empty_df

COMMIT_MARKER = "_COMMITTED"
FOLDED_LIST = "_FOLDED"
SNAPSHOT = "snapshot"
FOLD = "fold"
DELETED = "deleted"
MAX_FOLDERS = 16

RowFilter = Callable[[DataFrame], DataFrame]

_FOLDER_NAME = re.compile(r"([0-9]+)-[0-9a-f]+-(.+)")


class Commit(NamedTuple):
    """A completed write. A compaction commit contains the rows of the ``folded`` directories and supersedes them."""

    number: int
    name: str
    path: str
    folded: frozenset[str] = frozenset()

    @property
    def folder(self) -> str:
        """The commit's directory name."""
        return self.path.rpartition("/")[2]


class Commits:
    """The commit log of a table root. Each commit is a directory named ``<number>-<attempt>-<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _attempts(self) -> list[Commit]:
        matches = filter(
            None,
            map(_FOLDER_NAME.fullmatch, filesystem.list_names(self.spark, self.root)),
        )
        return sorted(
            Commit(int(match[1]), match[2], filesystem.join(self.root, match[0]))
            for match in matches
        )

    def _is_complete(self, attempt: Commit) -> bool:
        return filesystem.exists(
            self.spark, filesystem.join(attempt.path, COMMIT_MARKER)
        )

    def history(self, name: str | None = None) -> list[Commit]:
        """Return all commits, oldest first, optionally filtered by name."""
        return [
            attempt
            for attempt in self._attempts()
            if name in (None, attempt.name) and self._is_complete(attempt)
        ]

    def in_force(self) -> list[Commit]:
        """Return the active commits, oldest first, without opening superseded ones.

        Active commits are those from the latest snapshot onward that no compaction has replaced.
        """
        commits, superseded_dirs = [], set()
        for commit in reversed(self._attempts()):
            if commit.folder in superseded_dirs or not self._is_complete(commit):
                continue
            if commit.name == FOLD:
                manifest = filesystem.read_text(
                    self.spark, filesystem.join(commit.path, FOLDED_LIST)
                )
                commit = commit._replace(folded=frozenset(manifest.splitlines()))
            # If two writers compacted the same directories concurrently, use only the later compaction.
            if superseded_dirs.isdisjoint(commit.folded):
                superseded_dirs |= commit.folded
                commits.append(commit)
            if commit.name == SNAPSHOT:
                break
        return commits[::-1]

    def latest(self) -> str | None:
        """Return the path of the latest commit, or ``None`` if there are no commits."""
        return next(
            (
                attempt.path
                for attempt in reversed(self._attempts())
                if self._is_complete(attempt)
            ),
            None,
        )

    def next_number(self) -> int:
        """Return the sequence number for the next commit."""
        return max((attempt.number for attempt in self._attempts()), default=0) + 1

    @contextmanager
    def create(self, name: str = SNAPSHOT) -> Iterator[str]:
        """Yield a new output directory and commit it unless the block raises."""
        path = filesystem.join(
            self.root, f"{self.next_number():08d}-{uuid4().hex[:8]}-{name}"
        )
        yield path
        filesystem.touch(self.spark, filesystem.join(path, COMMIT_MARKER))

    @contextmanager
    def fold(self, commits: Iterable[Commit]) -> Iterator[str]:
        """Like :meth:`create`, but commit the directory as a compaction that supersedes ``commits``."""
        with self.create(FOLD) as path:
            yield path
            compacted_dirs = sorted(
                dir_name
                for commit in commits
                for dir_name in (commit.folder, *commit.folded)
            )
            filesystem.write_text(
                self.spark,
                filesystem.join(path, FOLDED_LIST),
                "\n".join(compacted_dirs),
            )

    def due_for_folding(self, max_commits: int) -> list[Commit]:
        """Select the most recent commits for compaction once more than ``max_commits`` are active.

        Beyond the latest two, a commit is included only if it is at most twice the total size selected so
        far, so large directories are rarely rewritten.
        """
        commits = self.in_force()
        to_compact = []
        total_size = 0
        for commit in reversed(commits) if len(commits) > max_commits else ():
            size = filesystem.get_folder_size(self.spark, commit.path)
            if len(to_compact) > 1 and size > 2 * total_size:
                break
            to_compact = [commit, *to_compact]
            total_size = total_size + size
        return to_compact

    def retire_superseded(self, archive: Archive) -> None:
        """Archive commits superseded by a snapshot or compaction. Call only when no job is using the table."""
        active_dirs = {commit.folder for commit in self.in_force()}
        archive.retire(
            self.root,
            [
                commit.folder
                for commit in self.history()
                if commit.folder not in active_dirs
            ],
        )


def _read(spark: SparkSession, layout: StructType, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return create_empty_df(spark, layout)
    return spark.read.schema(layout).parquet(
        *map(filesystem.literal, paths), recursiveFileLookup=True
    )


def publish(table: DataFrame, root: str) -> DataFrame:
    """Overwrite the table at ``root`` and read it back. Readers see the previous version until the commit."""
    with Commits(table.sparkSession, root).create() as path:
        table.write.parquet(path)
    return _read(table.sparkSession, table.schema, [path])


def get_published_folder(spark: SparkSession, root: str) -> str:
    """Return the directory of the latest version published at ``root``."""
    path = Commits(spark, root).latest()
    if path is None:
        raise FileNotFoundError(f"nothing is published at {root}")
    return path


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the table last written to ``root`` by :func:`publish`."""
    return spark.read.parquet(filesystem.literal(get_published_folder(spark, root)))


class AppendTable:
    """An append-only table. Each append has a name that acts as its idempotency key.

    If ``by_day`` names a date column, every write is partitioned by it so that days can be read individually.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: StructType,
        by_day: str | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self.by_day = by_day
        self.commits = Commits(spark, root)

    def has(self, name: str) -> bool:
        """Return whether the named append has been committed."""
        dir_names = (
            dir_name
            for commit in self.commits.in_force()
            for dir_name in (commit.folder, *commit.folded)
        )
        return any(
            _FOLDER_NAME.fullmatch(dir_name)[2] == name for dir_name in dir_names
        )

    def append(self, rows: DataFrame, name: str) -> None:
        """Append the rows unless ``name`` is already committed. Appends with different names may run concurrently."""
        if self.has(name):
            return
        with self.commits.create(name) as path:
            self._write(rows.to(self.layout), path)
        if to_compact := self.commits.due_for_folding(MAX_FOLDERS):
            combined_df = _read(
                self.spark, self.layout, [commit.path for commit in to_compact]
            )
            with self.commits.fold(to_compact) as path:
                self._write(
                    combined_df.hint("rebalance", *filter(None, [self.by_day])), path
                )

    def _write(self, rows: DataFrame, path: str) -> None:
        writer = (
            rows.withColumn("day", col(self.by_day)).write.partitionBy("day")
            if self.by_day
            else rows.write
        )
        writer.parquet(path)

    def read(self, name: str | None = None) -> DataFrame:
        """Read all rows, or only those of the named append."""
        commits = (
            self.commits.in_force() if name is None else self.commits.history(name)
        )
        return _read(self.spark, self.layout, [commit.path for commit in commits])

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days`` without listing the files in other partitions."""
        requested_partitions = {f"day={day}" for day in days}
        paths = []
        for commit in self.commits.in_force():
            matching_partitions = requested_partitions.intersection(
                filesystem.list_names(self.spark, commit.path)
            )
            paths += [
                filesystem.join(commit.path, partition)
                for partition in sorted(matching_partitions)
            ]
        return _read(self.spark, self.layout, paths)


def append_rows(rows: DataFrame, root: str) -> DataFrame:
    """Append to the table at ``root`` and read back only the appended rows."""
    table = AppendTable(rows.sparkSession, root, rows.schema)
    commit_name = uuid4().hex
    table.append(rows, commit_name)
    return table.read(commit_name)


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """Read all rows of the append-only table at ``root``."""
    paths = [
        filesystem.literal(commit.path) for commit in Commits(spark, root).in_force()
    ]
    if not paths:
        raise FileNotFoundError(f"nothing is recorded at {root}")
    return spark.read.parquet(*paths, recursiveFileLookup=True)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes from a single writer.

    A merge writes only the changed rows, and reads apply them to the latest snapshot. Change commits are
    compacted once ``max_pending`` have accumulated. The full table is rewritten only when they reach half its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: StructType,
        key: Sequence[str],
        max_pending: int | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self.key = list(key)
        self.max_pending = max_pending or MAX_FOLDERS
        self.commits = Commits(spark, root)
        self._change_layout = extend_schema(layout, deleted=BooleanType())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with a new snapshot of ``rows``."""
        with self.commits.create(SNAPSHOT) as path:
            rows.to(self.layout).write.parquet(path)

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert one row per key, and delete the keys whose optional ``deleted`` column is true."""
        flagged_df = (
            changes_df
            if DELETED in changes_df.columns
            else changes_df.withColumn(DELETED, lit(False))
        )
        if self.commits.latest() is None:
            self.replace(flagged_df.filter(~col(DELETED)))
            return
        with self.commits.create("changes") as path:
            flagged_df.to(self._change_layout).write.parquet(path)
        to_compact = self.commits.due_for_folding(self.max_pending)
        if to_compact and to_compact[0].name == SNAPSHOT:
            self.replace(self.read())
        elif to_compact:
            with self.commits.fold(to_compact) as path:
                self._newest_changes(
                    [commit.path for commit in to_compact]
                ).write.parquet(path)

    def read(self, key_filter: RowFilter = _identity) -> DataFrame:
        """Read the current rows. ``key_filter`` filters on the key columns and is applied before any shuffle."""
        paths = [commit.path for commit in self.commits.in_force()]
        snapshot_df = key_filter(_read(self.spark, self.layout, paths[:1]))
        change_paths = paths[1:]
        if not change_paths:
            return snapshot_df
        changes_df = self._newest_changes(change_paths, key_filter)
        upserts_df = changes_df.filter(~col(DELETED)).drop(DELETED)
        return (
            snapshot_df.join(changes_df, self.key, "anti")
            .unionByName(upserts_df)
            .select(*self.layout.names)
        )

    def _newest_changes(
        self, change_paths: Sequence[str], key_filter: RowFilter = _identity
    ) -> DataFrame:
        change_dfs = [
            key_filter(_read(self.spark, self._change_layout, [path]))
            for path in change_paths
        ]
        if len(change_dfs) == 1:
            return change_dfs[0]
        value_cols = [
            name for name in self._change_layout.names if name not in self.key
        ]
        return (
            reduce(
                DataFrame.unionByName,
                (df.withColumn("order", lit(i)) for i, df in enumerate(change_dfs)),
            )
            .groupBy(*self.key)
            .agg(max_by(struct(*value_cols), "order").alias("newest"))
            .select(*self.key, "newest.*")
        )
