"""Diff the vendor's full snapshots and reconcile them with the incrementally built store."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, desc, lit

from linkloom.functions import paths
from linkloom.functions.columns import first_matching_label
from linkloom.operators.edges import (
    filter_dated_rows,
    derive_edges,
    filter_detaches,
    extract_device_links,
    filter_merges,
    filter_through_date,
)
from linkloom.operators.links import get_latest_detaches, outlives_detach
from linkloom.operators.skew import anti_join_history, skew_join
from linkloom.schema import EDGE_DATE, LINK_KEY, NODE, OPTED_OUT
from linkloom.sources.workspace import materialize


def get_latest_snapshot_dates(feed_rows: DataFrame, limit: int) -> list[date | None]:
    """Return the latest ``limit`` snapshot dates in descending order, padded with ``None`` if there are too few."""
    snapshot_dates = (
        filter_dated_rows(feed_rows.select("file_path").distinct())
        .select("file_date")
        .distinct()
    )
    latest_dates = [
        day for (day,) in snapshot_dates.orderBy(desc("file_date")).take(limit)
    ]
    return latest_dates + [None] * (limit - len(latest_dates))


def get_snapshot_rows(feed_rows: DataFrame, *snapshot_dates: date | None) -> DataFrame:
    """Return the snapshot rows for the given dates, with their provenance columns."""
    target_dates = [day for day in snapshot_dates if day]
    # The substring filter is pushed down to the scan, which skips other snapshots without parsing their paths.
    path_filter = reduce(
        or_,
        [paths.contains_date(col("file_path"), day) for day in target_dates],
        lit(False),
    )
    return filter_dated_rows(feed_rows.filter(path_filter)).filter(
        col("file_date").isin(target_dates)
    )


def diff_latest_snapshots(feed_rows: DataFrame) -> DataFrame:
    """Return the devices whose individuals differ between the two latest snapshots, with the kind of change."""
    new_date, old_date = get_latest_snapshot_dates(feed_rows, 2)
    in_old, in_new = col("in_old"), col("in_new")
    devices = (
        get_snapshot_rows(feed_rows, old_date, new_date)
        .filter(
            col("dataset").isNotNull()
            & (col("device_id") != "")
            & (col("individual_id") != "")
        )
        .withColumn("is_new", col("file_date") == lit(new_date))
        .groupBy("dataset", "device_id", "individual_id")
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
        .groupBy("dataset", "device_id")
        .agg(
            count_if(in_old).alias("old_individuals"),
            count_if(in_new).alias("new_individuals"),
            bool_or(in_old != in_new).alias("differs"),
            bool_or((col("individual_id") == OPTED_OUT) & ~in_old).alias("opted_out"),
        )
    )
    old_count = col("old_individuals")
    new_count = col("new_individuals")
    change_kind = first_matching_label(
        {
            "opted_out": col("opted_out"),
            "added": old_count == 0,
            "removed": new_count == 0,
        },
        "relinked",
    )
    return devices.filter("differs").select(
        "dataset", "device_id", change_kind.alias("change_kind"), old_count, new_count
    )


def find_store_drift(feed_rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the links that differ between the latest snapshot and the store as of that snapshot's date."""
    (snapshot_date,) = get_latest_snapshot_dates(feed_rows, 1)
    history = filter_through_date(edges, snapshot_date)
    snapshot_links = extract_device_links(
        get_snapshot_rows(feed_rows, snapshot_date).filter(
            col("individual_id") != OPTED_OUT
        )
    )
    links = (
        filter_merges(history)
        .select(*LINK_KEY, EDGE_DATE, lit(False).alias("reported"))
        .unionByName(
            snapshot_links.select(*LINK_KEY, lit(True).alias("reported")),
            allowMissingColumns=True,
        )
        .groupBy(*LINK_KEY)
        .agg(F.max(EDGE_DATE).alias("last_seen"), bool_or("reported").alias("reported"))
    )
    is_active = outlives_detach(col("last_seen"))
    drift_conditions = {
        "stale_in_store": is_active,
        "opted_out_in_store": col("last_detach").isNotNull(),
    }
    return (
        skew_join(links, get_latest_detaches(history), NODE)
        .filter(is_active != col("reported"))
        .select(
            *LINK_KEY,
            first_matching_label(drift_conditions, "missing_in_store").alias("drift")
        )
    )


def derive_repair_edges(feed_rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the latest snapshot's edges that are missing from the store, e.g. because a daily file never arrived.

    As of the snapshot date, a merge is missing if the store has neither that link nor a detach of its node, so
    a repair never reverts an opt-out. A detach is missing unless the node's latest state in the store is already
    detached, so no node that is opted out in the snapshot stays linked.
    """
    (snapshot_date,) = get_latest_snapshot_dates(feed_rows, 1)
    history = filter_through_date(edges, snapshot_date)
    snapshot_edges = materialize(
        derive_edges(get_snapshot_rows(feed_rows, snapshot_date))
    )
    cutoffs = materialize(get_latest_detaches(history))
    eligible_merges = materialize(
        skew_join(filter_merges(snapshot_edges), cutoffs, NODE, "anti")
    )
    merges_after_detach = skew_join(
        filter_merges(history),
        cutoffs,
        NODE,
        "semi",
        where=outlives_detach(col(EDGE_DATE)),
    )
    detached_nodes = cutoffs.join(
        merges_after_detach.select(NODE).distinct(), NODE, "anti"
    )
    return skew_join(
        filter_detaches(snapshot_edges), detached_nodes, NODE, "anti"
    ).unionByName(anti_join_history(eligible_merges, filter_merges(history), LINK_KEY))


def rebase_links(
    snapshot: DataFrame,
    snapshot_date: date | None,
    increments: DataFrame,
    cutoffs: DataFrame,
) -> DataFrame:
    """Return the links merged by ``snapshot`` or a later increment, with ``in_snapshot`` and ``last_seen``.

    Links that the vendor has dropped therefore expire. A snapshot may lag behind an opt-out, so only an increment can
    relink a node after its ``last_detach`` in ``cutoffs``. If ``snapshot_date`` is ``None``, all increments are used.
    """
    merged_links = (
        filter_merges(increments)
        .select(*LINK_KEY, EDGE_DATE, col(EDGE_DATE).alias("incremented"))
        .union(filter_merges(snapshot).select(*LINK_KEY, EDGE_DATE, lit(None)))
        .groupBy(*LINK_KEY)
        .agg(
            bool_or(col("incremented").isNull()).alias("in_snapshot"),
            F.max(EDGE_DATE).alias("last_seen"),
            F.max("incremented").alias("incremented"),
        )
    )
    current_links = (
        merged_links.filter(col("in_snapshot") | (col("incremented") > snapshot_date))
        if snapshot_date
        else merged_links
    )
    return skew_join(
        current_links, cutoffs, NODE, "anti", where=~outlives_detach(col("incremented"))
    ).drop("incremented")
