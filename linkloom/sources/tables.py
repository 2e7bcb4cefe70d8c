"""Helpers for reading named Parquet tables and creating small DataFrames of file or calendar metadata."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom import schema
from linkloom.sources import filesystem

TABLE_SCHEMAS = {
    "staged_files": schema.STAGED_FILES_SCHEMA,
    "feed_rows": schema.FEED_ROWS_SCHEMA,
    "refresh_rows": schema.FEED_ROWS_SCHEMA,
    "raw_lines": schema.RAW_LINES_SCHEMA,
    "stored_edges": schema.EDGES_SCHEMA,
    "process_log": schema.PROCESS_LOG_SCHEMA,
    "process_detail_log": schema.PROCESS_DETAIL_LOG_SCHEMA,
    "status_updates": schema.STATUS_UPDATES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its registered schema."""
    path = filesystem.join(data_dir, f"{name}.parquet")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(filesystem.literal(path))


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], df_schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so evaluating it does not start a Python worker."""
    records = [dict(zip(df_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(df_schema)), df_schema
    )


def create_empty_df(spark: SparkSession, df_schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_metadata_df(spark, [], df_schema)


def materialize_in_memory(files_df: DataFrame) -> DataFrame:
    """Collect per-file metadata into an in-memory DataFrame on the driver. Never use this for data rows."""
    return create_metadata_df(
        files_df.sparkSession, files_df.collect(), files_df.schema
    )
