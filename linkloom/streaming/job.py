"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.session import settings
from linkloom.sources import filesystem
from linkloom.sources.workspace import scratch_scope

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MIN_STATE_PARTITIONS = 8


def _limit_state_partitions(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap shuffle partitions while a stateful query starts and copies the session configuration.

    Every state partition is opened and committed in every micro-batch and is never coalesced, so a
    partition count tuned for large batch jobs would cost far more in overhead than the processing itself.
    """
    num_partitions = min(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        max(spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS),
    )
    return settings(spark, {SHUFFLE_PARTITIONS_KEY: str(num_partitions)})


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and outputs under one directory.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Every job's
    :meth:`write_batch` is idempotent, so output is neither lost nor duplicated.
    No job uses a watermark: results are based on the dates in the rows, and late data is never dropped.
    """

    # Jobs with stateful aggregations override this with "update".
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of the named output in the job's directory."""
        return filesystem.join(self.folder, name)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Spark keeps their state in the checkpoint."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the outputs with one micro-batch of the prepared stream."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, running a micro-batch every ``trigger_interval``, such as ``"5 minutes"``.

        Without an interval, the query processes all available data and stops.
        """
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        triggered_writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with (
            nullcontext()
            if self.output_mode == "append"
            else _limit_state_partitions(self.spark)
        ):
            return triggered_writer.option(
                "checkpointLocation", self.path("checkpoint")
            ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(stream_df).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.write_batch(batch_df, batch_id)
