"""Maintenance jobs that modify existing data in the edge store.

A partition is rewritten by appending its new files first and removing the old ones afterwards. An interruption
at any point can leave duplicate rows but never loses an edge, and rerunning the job completes it.
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, xxhash64

from linkloom.operators.edges import filter_merges, to_store_schema
from linkloom.operators.links import get_latest_detaches, outlives_detach
from linkloom.operators.optouts import mark_erased, apply_retention_policy
from linkloom.operators.skew import anti_join_history, skew_join
from linkloom.operators.store_quality import find_invalid_nodes
from linkloom.schema import (
    DATE,
    EDGE_DATE,
    EDGE_KEY,
    LONG,
    MERGE,
    NODE,
    PARTITION_COLUMNS,
    TEXT,
    layout,
)
from linkloom.sources.archive import FileCleanupPolicy
from linkloom.sources.edge_store import (
    FILE_HEADER,
    EdgeStore,
    PartitionStats,
    Partition,
    partition_stats_columns,
    partition_filter,
)
from linkloom.sources.result_tables import append_rows
from linkloom.sources.tables import create_metadata_df
from linkloom.sources.workspace import materialize, scratch_scope

ROW_COUNTS_SCHEMA = layout(
    edge_date=DATE, edge_type=TEXT, rows_before=LONG, rows_after=LONG
)


def find_missing_edges(store: EdgeStore, edges: DataFrame) -> DataFrame:
    """Return the already deduplicated ``edges`` that are not in the store, reading only their partitions."""
    return materialize(
        anti_join_history(
            edges, store.read_partitions(_count_rows_by_partition(edges)), EDGE_KEY
        )
    )


def append_missing(store: EdgeStore, edges: DataFrame) -> DataFrame:
    """Idempotently append the derived edges that are not yet in the store, and return them."""
    missing_edges = find_missing_edges(store, materialize(edges))
    store.append(to_store_schema(missing_edges))
    return missing_edges


@scratch_scope()
def backfill(
    store: EdgeStore, edges: DataFrame, retirement: FileCleanupPolicy
) -> DataFrame:
    """Overwrite every partition that the derived edges cover with those edges. No other file is read or modified.

    Returns the overwritten partitions with their row counts before and after.
    """
    edges = materialize(edges)
    counts_after = _count_rows_by_partition(edges)
    counts_before = _count_rows_by_partition(store.read_partitions(counts_after))
    _rewrite_partitions(store, counts_after, to_store_schema(edges), retirement)
    return _compare_row_counts(store, counts_before, counts_after)


def build_partition_report(
    store: EdgeStore, replaced_partitions: DataFrame
) -> DataFrame:
    """Report each partition's current row count, its count before the backfill, and whether it was replaced."""
    current_counts = (
        store.read().groupBy(*PARTITION_COLUMNS).agg(count("*").alias("rows_after"))
    )
    return current_counts.join(
        replaced_partitions.drop("rows_after"), PARTITION_COLUMNS, "left"
    ).select(
        *PARTITION_COLUMNS,
        coalesce("rows_before", "rows_after").alias("rows_before"),
        "rows_after",
        col("rows_before").isNotNull().alias("replaced"),
    )


@scratch_scope()
def compact(
    store: EdgeStore, retirement: FileCleanupPolicy, since: date | None = None
) -> DataFrame:
    """Deduplicate rows and compact files to the store's target size in partitions dated ``since`` or later.

    A first pass shuffles only a hash of each row to find the partitions that need compaction, so the others are
    neither copied nor rewritten. A hash collision only causes an unnecessary rewrite and removes no rows.

    Returns each partition's row counts before and after, and the number of rows removed.
    """
    days = since and [day for day in store.days() if day >= since]
    files, edges = store.files(days), store.read(days)
    counts_before, partitions_to_compact = {}, []
    for row in (
        edges.groupBy(*PARTITION_COLUMNS)
        .agg(*partition_stats_columns(), count_distinct(xxhash64(*FILE_HEADER)))
        .collect()
    ):
        partition = Partition(*row[:2])
        stats = PartitionStats(*row[2:-1])
        distinct_hashes = row[-1]
        counts_before[partition] = stats.rows
        if distinct_hashes < stats.rows or stats.files(store.target_file_bytes) != len(
            files[partition]
        ):
            partitions_to_compact.append(partition)
    deduplicated_edges = materialize(
        edges.filter(partition_filter(partitions_to_compact)).distinct()
    )
    _rewrite_partitions(store, partitions_to_compact, deduplicated_edges, retirement)
    counts = _compare_row_counts(
        store,
        counts_before,
        counts_before
        | _count_rows_by_partition(store.read_partitions(partitions_to_compact)),
    )
    return counts.withColumn("rows_removed", col("rows_before") - col("rows_after"))


@scratch_scope()
def erase_opted_out(
    store: EdgeStore, receipts: str, retirement: FileCleanupPolicy
) -> DataFrame:
    """Erase every merge dated on or before a detach of its node, and return a receipt of erased row counts per date.

    The receipt is appended to the table at ``receipts`` before the store is modified, so every erasure is
    recorded. Old files are removed from the store even if a partition ends up empty. They still contain
    the erased rows, so any archive they are moved to must expire them within the erasure deadline.
    """
    edges = store.read()
    cutoffs = materialize(get_latest_detaches(edges))
    daily_counts = filter_merges(edges).groupBy(NODE, EDGE_DATE).count()
    erased_counts = skew_join(
        daily_counts, cutoffs, NODE, "semi", where=~outlives_detach(col(EDGE_DATE))
    )
    receipt = append_rows(
        erased_counts.groupBy(EDGE_DATE).agg(F.sum("count").alias("erased_rows")),
        receipts,
    )
    affected_partitions = [
        Partition(day, MERGE) for (day,) in receipt.select(EDGE_DATE).collect()
    ]
    retained_edges = mark_erased(
        edges.filter(partition_filter(affected_partitions)), cutoffs
    ).filter(~col("erased"))
    _rewrite_partitions(
        store, affected_partitions, materialize(retained_edges), retirement
    )
    return receipt


@scratch_scope()
def apply_retention(
    store: EdgeStore, keep_from: date, retirement: FileCleanupPolicy
) -> DataFrame:
    """In partitions before ``keep_from``, retain only the edges that still affect link state.

    Later partitions aren't read, and old ones with no rows to delete aren't rewritten. Returns each old
    partition's row counts before and after.
    """
    old_edges = store.read(day for day in store.days() if day < keep_from)
    retained_edges = materialize(apply_retention_policy(old_edges, keep_from))
    counts_before = _count_rows_by_partition(old_edges)
    counts_after = _count_rows_by_partition(retained_edges)
    affected_partitions = [
        partition
        for partition, row_count in counts_before.items()
        if counts_after.get(partition) != row_count
    ]
    _rewrite_partitions(
        store,
        affected_partitions,
        retained_edges.filter(partition_filter(affected_partitions)),
        retirement,
    )
    return _compare_row_counts(store, counts_before, counts_after)


@scratch_scope()
def purge_false_nodes(
    store: EdgeStore,
    feed_rows: DataFrame,
    quarantine: str,
    retirement: FileCleanupPolicy,
) -> DataFrame:
    """Purge edges whose node is a placeholder or a household id, since they link unrelated individuals.

    ``feed_rows`` is used to identify household ids. The purged edges are appended to the table at ``quarantine``
    before the store is modified, and returned as stored there.
    """
    edges = store.read()
    invalid_nodes = materialize(find_invalid_nodes(edges, feed_rows))
    purged_edges = append_rows(
        skew_join(edges, invalid_nodes, NODE, "semi").hint("rebalance"), quarantine
    )
    affected_partitions = _count_rows_by_partition(purged_edges)
    _rewrite_partitions(
        store,
        affected_partitions,
        materialize(
            skew_join(
                edges.filter(partition_filter(affected_partitions)),
                invalid_nodes,
                NODE,
                "anti",
            )
        ),
        retirement,
    )
    return purged_edges


def _rewrite_partitions(
    store: EdgeStore,
    partitions: Collection[Partition],
    edges: DataFrame,
    retirement: FileCleanupPolicy,
) -> None:
    files = store.files(day for day, _ in partitions)
    store.append(edges)
    retirement.retire(
        store.root,
        [name for partition in partitions for name in files.get(partition, [])],
    )


def _count_rows_by_partition(edges: DataFrame) -> dict[Partition, int]:
    return {
        Partition(*row[:2]): row[2]
        for row in edges.groupBy(*PARTITION_COLUMNS).count().collect()
    }


def _compare_row_counts(
    store: EdgeStore,
    counts_before: Mapping[Partition, int],
    counts_after: Mapping[Partition, int],
) -> DataFrame:
    counts = [
        (*partition, counts_before.get(partition, 0), counts_after.get(partition, 0))
        for partition in {*counts_before, *counts_after}
    ]
    return create_metadata_df(store.spark, sorted(counts), ROW_COUNTS_SCHEMA)
