"""The staging directory for vendor deliveries, with its file listing exposed as a DataFrame."""

import logging
import re
from datetime import date, datetime, timedelta
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from linkloom.functions import paths
from linkloom.schema import STAGED_FILES_SCHEMA, TEXT, extend_schema
from linkloom.sources import filesystem
from linkloom.sources.archive import FileCleanupPolicy
from linkloom.sources.tables import create_metadata_df

log = logging.getLogger(__name__)

PART_SUFFIX_PATTERN = r"\.part-[0-9]{5,}"
LISTING_SCHEMA = extend_schema(STAGED_FILES_SCHEMA, uris=ArrayType(TEXT))
EPOCH = datetime(1970, 1, 1)


def file_paths(files_df: DataFrame) -> list[str]:
    """Return the sorted file paths in a listing."""
    return sorted(path for (path,) in files_df.select("file_path").collect())


def object_uris(files_df: DataFrame) -> list[str]:
    """Return the storage URI of every file part in a listing."""
    return [uri for (uris,) in files_df.select("uris").collect() for uri in uris]


def total_bytes(files_df: DataFrame) -> int:
    """Return the total size in bytes of the files in a listing."""
    return sum(size for (size,) in files_df.select("size_bytes").collect())


class StagingArea:
    """The files under ``root/prefix``, listed recursively and identified by their path relative to ``root``.

    Only the relative path is parsed, so a date or an underscore in the root has no effect. By default,
    every object is listed as a separate file, including those that start with ``.`` or ``_``. If a vendor
    splits large files into parts, each with its own header, pass a regex for the part name suffix as
    ``part_suffix``; the parts are then grouped into one logical file with the suffix removed.
    """

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = "", part_suffix: str = ""
    ):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root).rstrip("/")
        self.folder = filesystem.join(self.root, prefix)
        self.part_suffix = part_suffix
        self._root_path = (
            filesystem.strip_scheme(spark, self.root + "/").rstrip("/") + "/"
        )

    def beside(self, prefix: str) -> "StagingArea":
        """Return a staging area for another prefix, with the same root and part suffix."""
        return StagingArea(self.spark, self.root, prefix, self.part_suffix)

    def listing(self) -> DataFrame:
        """Return one row per staged file: ``file_path``, ``size_bytes``, ``modified_at`` (UTC) and ``uris``.

        Like Spark's file index, the listing is an in-memory snapshot and does not reflect later file changes.
        """
        return create_metadata_df(self.spark, self._files().values(), LISTING_SCHEMA)

    def manifest(self, run_date: date) -> DataFrame:
        """Return each file's path, size and eligibility for ingestion on ``run_date``."""
        is_eligible = paths.is_ready_for_ingestion(col("file_path"), run_date)
        return self.listing().select(
            "file_path", "size_bytes", is_eligible.alias("eligible")
        )

    def unchanged(self, files_df: DataFrame) -> DataFrame:
        """Filter an earlier listing to files that still exist with the same size, modification time and parts."""
        current_files = self._files()
        unchanged_files = [
            file
            for file in files_df.collect()
            if current_files.get(file.file_path)
            == [file[name] for name in LISTING_SCHEMA.names]
        ]
        return create_metadata_df(self.spark, unchanged_files, files_df.schema)

    def release(self, files_df: DataFrame, cleanup_policy: FileCleanupPolicy) -> None:
        """Remove the listed files from staging. Files modified since the listing may have new data and are kept."""
        unchanged_df = self.unchanged(files_df)
        if changed_paths := sorted(
            set(file_paths(files_df)).difference(file_paths(unchanged_df))
        ):
            log.warning(
                "not archiving what changed after it was listed: %s",
                ", ".join(changed_paths),
            )
        cleanup_policy.retire(
            self.root, [self._relative(uri) for uri in object_uris(unchanged_df)]
        )

    def _relative(self, uri: str) -> str:
        return unquote(urlsplit(uri).path).removeprefix(self._root_path)

    def _files(self) -> dict[str, list]:
        parts_by_path: dict[str, list[filesystem.StoredObject]] = {}
        for stored_object in filesystem.list_files_recursive(self.spark, self.folder):
            path = re.sub(
                rf"({self.part_suffix})\Z", "", self._relative(stored_object.uri)
            )
            parts_by_path.setdefault(path, []).append(stored_object)
        files_by_path = {}
        for path, parts in parts_by_path.items():
            uris, sizes, mtimes_ms = zip(*parts)
            files_by_path[path] = [
                path,
                sum(sizes),
                EPOCH + timedelta(milliseconds=max(mtimes_ms)),
                sorted(uris),
            ]
        return files_by_path
