"""Prepare operator input: deduplicate by id and measure the corpus size, which operators use to set parallelism."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    octet_length,
    struct,
)

from linkloom.operators.skew import build_key_prefilter
from linkloom.sources import filesystem
from linkloom.sources.workspace import materialize


class Corpus(NamedTuple):
    """Deduplicated document ``rows`` with all their columns, plus the document count and total text size in bytes."""

    rows: DataFrame
    documents: int
    text_bytes: int

    def parts(self, bytes_per_partition: int) -> int:
        """Return the number of partitions needed for the given target size, with a minimum of one."""
        return max(1, math.ceil(self.text_bytes / bytes_per_partition))

    def tasks(self, bytes_per_task: int) -> int:
        """Return the number of tasks needed for the given target size, but no fewer than the default parallelism."""
        return max(
            self.parts(bytes_per_task),
            self.rows.sparkSession.sparkContext.defaultParallelism,
        )


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<table_name>.parquet`` using its stored schema."""
    return spark.read.parquet(
        filesystem.literal(filesystem.join(data_dir, f"{table_name}.parquet"))
    )


def text_size() -> Column:
    """Return the size of ``text`` in UTF-8 bytes, or 0 if it is null."""
    return coalesce(octet_length("text"), lit(0)).cast("long")


def select_binary_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as long and ``text`` as binary, treating null text as empty."""
    return docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def deduplicate_and_measure(docs: DataFrame) -> Corpus:
    """Apply :func:`deduplicate_by_id` and measure the corpus in the same scan. The byte total includes duplicates."""
    return Corpus(*_deduplicate_with_stats(docs, "doc_id", "text", text_size()))


def deduplicate_by_id(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` value for each id.

    Only the ids are shuffled to detect duplicates, so a few duplicates don't trigger a shuffle of all the content.
    """
    return _deduplicate_with_stats(df, key_col, content_col, lit(0))[0]


def _deduplicate_with_stats(
    df: DataFrame, key_col: str, content_col: str, size: Column
) -> tuple[DataFrame, int, int]:
    df = df.filter(col(key_col).isNotNull())
    row_count, distinct_count, total_size = df.agg(
        count("*"), count_distinct(key_col), F.sum(size)
    ).first()
    if distinct_count < row_count:
        duplicate_keys_df = materialize(
            df.groupBy(key_col).count().filter(col("count") > 1)
        )
        unique_df, candidates_df = _split_by_key_bitmap(df, duplicate_keys_df, key_col)
        max_row = max_by(
            "row", struct(col("row")[content_col], col("row").cast("string"))
        ).alias("row")
        df = unique_df.union(
            candidates_df.select(key_col, struct("*").alias("row"))
            .groupBy(key_col)
            .agg(max_row)
            .select("row.*")
        )
    return df, distinct_count, total_size or 0


def _split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key is definitely not in ``keys_df`` and possible matches."""
    return df.transform(build_key_prefilter(keys_df, [key_col], "anti")), df.transform(
        build_key_prefilter(keys_df, [key_col], "semi")
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df``, preserving column order.

    A size-bounded bitmap prefilter lets most documents skip the anti join. Only possible matches are shuffled.
    """
    join_key = unique_column_name(docs, "dropped_id")
    keyed_df = docs.withColumn(join_key, col("doc_id").cast("long"))
    ids_df = excluded_df.select(col("doc_id").alias(join_key))
    unmatched_df, candidates_df = _split_by_key_bitmap(keyed_df, ids_df, join_key)
    return unmatched_df.drop(join_key).union(
        candidates_df.join(ids_df, join_key, "anti").drop(join_key)
    )
