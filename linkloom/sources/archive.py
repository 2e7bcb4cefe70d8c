"""Archiving of processed and superseded files."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Protocol
from uuid import uuid4

from pyspark.sql import SparkSession

from linkloom.sources import filesystem

CONCURRENT_MOVES = 16


class FileCleanupPolicy(Protocol):
    """A policy for removing processed or superseded files from a folder."""

    def retire(self, folder: str, relative_paths: Sequence[str]) -> None:
        """Remove the files at ``relative_paths`` from ``folder``."""


class Archive:
    """Archives files so that any run can be traced, replayed or rolled back. Archived files are never deleted.

    The archive must be on the same file system as its source folders, but outside them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def retire(self, folder: str, relative_paths: Sequence[str]) -> None:
        """Move the files into a new timestamped archive folder, preserving their relative paths."""
        archive_folder = filesystem.join(
            self.root, f"{datetime.now(UTC):%Y-%m-%dT%H%M%S}-{uuid4().hex[:8]}"
        )

        def archive_file(path: str) -> None:
            filesystem.move(
                self.spark,
                filesystem.join(folder, path),
                filesystem.join(archive_folder, path),
            )

        with ThreadPoolExecutor(CONCURRENT_MOVES) as pool:
            list(pool.map(archive_file, relative_paths))
