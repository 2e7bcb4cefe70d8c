"""Jobs that write feed outputs other than the nightly edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from linkloom.operators.deliveries import parse_data_lines
from linkloom.operators.edges import (
    derive_clean_edges,
    filter_dated_rows,
    find_invalid_rows,
    to_store_schema,
    with_provenance,
)
from linkloom.operators.households import derive_household_edges
from linkloom.schema import EDGE_DATE
from linkloom.sources import filesystem
from linkloom.sources.csv_files import csv_writer, read_csv
from linkloom.sources.edge_store import EdgeStore
from linkloom.sources.result_tables import Commits, publish
from linkloom.sources.workspace import materialize, scratch_scope


def quarantine_lines(
    raw_lines: DataFrame, accepted_path: str, quarantine: str
) -> DataFrame:
    """Publish a delivery's valid rows and malformed lines separately, and return the stored quarantine table."""
    valid_rows, malformed_lines = parse_data_lines(raw_lines)
    publish(valid_rows, accepted_path)
    return publish(malformed_lines, quarantine)


@scratch_scope()
def ingest_clean(feed_rows: DataFrame, store: EdgeStore, quarantine: str) -> DataFrame:
    """Append edges with valid nodes to the store, then quarantine and return the rows that produced none."""
    store.append(
        to_store_schema(materialize(derive_clean_edges(filter_dated_rows(feed_rows))))
    )
    return publish(
        find_invalid_rows(with_provenance(feed_rows)).hint("rebalance"), quarantine
    )


def append_household_edges(feed_rows: DataFrame, folder: str) -> DataFrame:
    """Append household edges from dated rows as CSV partitioned by ``date``, and return the full stored table."""
    edges = derive_household_edges(filter_dated_rows(feed_rows)).withColumnRenamed(
        EDGE_DATE, "date"
    )
    csv_writer(edges.hint("rebalance", "date")).partitionBy("date").mode("append").save(
        folder
    )
    return read_csv(feed_rows.sparkSession, folder, edges.schema).withColumnRenamed(
        "date", EDGE_DATE
    )


def bucket_by_individual(feed_rows: DataFrame, root: str, buckets: int) -> DataFrame:
    """Publish the rows unchanged, hash-partitioned by individual ID into ``bucket=`` folders, and read them back.

    Rebalancing writes a small bucket as a single file and splits a skewed bucket, such as the one holding
    the opt-out marker, across many tasks.
    """
    bucket = pmod(xxhash64(coalesce("individual_id", lit(""))), lit(buckets)).cast(
        "int"
    )
    bucketed_rows = feed_rows.withColumn("bucket", bucket)
    with Commits(feed_rows.sparkSession, root).create() as folder:
        bucketed_rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            folder
        )
    return feed_rows.sparkSession.read.schema(bucketed_rows.schema).parquet(
        filesystem.literal(folder)
    )
