"""Readers and writers for the library's CSV dialect: a header row, quotes escaped by doubling, and no trimming."""

import secrets

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from linkloom.sources import filesystem

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves commas, quotes, backslashes and surrounding whitespace."""
    # Hadoop commits everything in an attempt's working directory. With the default attempt ID of 0, an
    # append would also commit output left there by the completed tasks of an earlier, killed write.
    attempt_options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
    return df.write.format("csv").options(**CSV_OPTIONS, **attempt_options)


def load_csv(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    schema: StructType,
    whole_files: bool,
) -> DataFrame:
    """Read CSV files in FAILFAST mode. ``whole_files`` allows multiline values but makes files unsplittable."""
    strict_reader = (
        reader.format("csv")
        .schema(schema)
        .options(mode="FAILFAST", multiLine=whole_files, **CSV_OPTIONS)
    )
    return strict_reader.load(
        filesystem.literal(paths)
        if isinstance(paths, str)
        else list(map(filesystem.literal, paths))
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder of evenly sized CSV files with non-null string columns, treating empty fields as empty strings."""
    return load_csv(spark.read, folder, schema, whole_files=True).fillna("")
