"""Scratch space on storage shared by all executors."""

import logging
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from linkloom.session import settings
from linkloom.sources import filesystem

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_removers: WeakKeyDictionary[DataFrame, Callable[[], object]] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkloom-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, codec: str = "snappy") -> DataFrame:
    """Write the DataFrame to a temporary Parquet table in the checkpoint directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size
    statistics. Upstream shuffle files are cleaned up immediately. The table itself is deleted by
    :func:`release`, when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    spark = df.sparkSession
    path = filesystem.join(shared_folder(spark), f"step-{uuid4().hex}")
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    delete_table = partial(fs.delete, hadoop_path, True)
    try:
        with settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
            df.write.parquet(path, compression=codec)
    finally:
        if cleanup := _cleanup.get():
            cleanup.callback(delete_table)
        else:
            fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(df.schema).parquet(filesystem.literal(path))
    _removers[materialized_df] = delete_table
    return materialized_df


def release(*dfs: DataFrame | None) -> None:
    """Delete the tables backing DataFrames returned by :func:`materialize`. Other arguments are ignored."""
    for df in dfs:
        if df in _removers:
            _removers.pop(df)()


@contextmanager
def _cleanup_context(cleanup: ExitStack) -> Iterator[None]:
    token = _cleanup.set(cleanup)
    try:
        yield
    finally:
        _cleanup.reset(token)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized within a block or decorated job when it exits.

    DataFrames derived from those tables must not be used afterwards, so this suits jobs that write out their result.
    """
    with ExitStack() as cleanup, _cleanup_context(cleanup):
        yield


def keeping_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        with ExitStack() as cleanup:
            with _cleanup_context(cleanup):
                result_df = operator(*args, **kwargs)
            return materialize(result_df)

    return wrapper


class Workspace:
    """A unique subdirectory of the checkpoint directory, for working copies and trial outputs."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = filesystem.qualify_path(
            spark, filesystem.join(shared_folder(spark), f"{purpose}-{uuid4().hex}")
        )
        filesystem.make_folder(spark, self.root)
        log.info("working in %s", self.root)

    def path(self, *names: str) -> str:
        """Return a path inside the workspace."""
        return filesystem.join(self.root, *names)

    def retire(self, folder: str, names: Sequence[str]) -> None:
        """Delete superseded files of a working copy. Raise ``ValueError`` if any path is outside this workspace."""
        paths = [
            filesystem.qualify_path(self.spark, filesystem.join(folder, name))
            for name in names
        ]
        external_paths = [
            path for path in paths if not path.startswith(self.root + "/")
        ]
        if external_paths:
            raise ValueError(
                f"{external_paths[0]} was not made in the workspace {self.root}"
            )
        for path in paths:
            fs, hadoop_path = filesystem.resolve_path(self.spark, path)
            if not fs.delete(hadoop_path, False):
                raise OSError(f"cannot delete {path}")
