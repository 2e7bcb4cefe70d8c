"""File utilities built on the Hadoop FileSystem API, so paths can point to any storage Spark can read."""

import re
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StoredObject(NamedTuple):
    """File metadata from a listing. The ``uri`` format matches the file metadata of a Spark scan."""

    uri: str
    size_bytes: int
    modified_millis: int


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, skipping empty ones."""
    return "/".join(
        [folder.rstrip("/"), *filter(None, (part.strip("/") for part in parts))]
    )


def literal(path: str) -> str:
    """Escape glob characters in the path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for the path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def strip_scheme(spark: SparkSession, path: str) -> str:
    """Return the path without its scheme and authority (host or bucket)."""
    _, hadoop_path = resolve_path(spark, path)
    return hadoop_path.toUri().getPath()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a folder exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_files_recursive(spark: SparkSession, folder: str) -> Iterator[StoredObject]:
    """Recursively yield all files, including hidden ones that Spark skips. A missing folder yields nothing."""
    fs, hadoop_path = resolve_path(spark, folder)
    pending_folders = [hadoop_path] if fs.isDirectory(hadoop_path) else []
    while pending_folders:
        for status in fs.listStatus(pending_folders.pop()):
            if status.isDirectory():
                pending_folders.append(status.getPath())
            else:
                uri = status.getPath().toUri().toString().replace(":///", ":/", 1)
                yield StoredObject(uri, status.getLen(), status.getModificationTime())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, fetched in one bulk call. A missing folder gives an empty list."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder and its subfolders."""
    fs, hadoop_path = resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. The path must not already exist."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if the path does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system. The target must not already exist."""
    fs, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")
