"""Operators that resolve the history of merges and detaches into links.

A link is *active* if it has a merge dated after every detach of its node. A detach therefore unlinks the
node from all individuals and takes precedence over a same-day merge. A later merge reactivates only its
own link.

History is first aggregated to one row per link and one per detached node. Intermediate arrays hold only
distinct dates, so their size is bounded by the date range even for hot nodes or individuals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    get,
    lag,
    lead,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from linkloom.functions.columns import first_matching_label, descending_date_key
from linkloom.operators.edges import filter_detaches, filter_merges
from linkloom.operators.skew import skew_join, salted_join
from linkloom.schema import (
    DETACH,
    EDGE_DATE,
    EDGE_TYPE,
    INDIVIDUAL,
    LINK_KEY,
    MERGE,
    NODE,
)


def collect_merge_dates(
    edges: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per link, with its sorted distinct merge dates as ``days`` and the latest as ``last_seen``."""
    return (
        filter_merges(edges)
        .groupBy(*extra_group_cols, *LINK_KEY)
        .agg(
            F.max(EDGE_DATE).alias("last_seen"),
            sort_array(collect_set(EDGE_DATE)).alias("days"),
        )
    )


def get_latest_detaches(edges: DataFrame) -> DataFrame:
    """Return one row per detached node, with its latest detach date as ``last_detach``."""
    return (
        filter_detaches(edges).groupBy(NODE).agg(F.max(EDGE_DATE).alias("last_detach"))
    )


def outlives_detach(merged_on: Column) -> Column:
    """Check that the merge date is non-null and after the row's ``last_detach``, if any. Never returns null."""
    return merged_on.isNotNull() & (
        col("last_detach").isNull() | (merged_on > col("last_detach"))
    )


def get_active_links(edges: DataFrame) -> DataFrame:
    """The links that hold now, with the first, last and number of merge days since the node's last detach."""
    return apply_detach_cutoffs(collect_merge_dates(edges), get_latest_detaches(edges))


def apply_detach_cutoffs(merge_dates: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Compute active links from the results of :func:`collect_merge_dates` and :func:`get_latest_detaches`."""
    active_dates = F.filter("days", outlives_detach)
    return (
        skew_join(merge_dates, cutoffs, NODE)
        .filter(outlives_detach(col("last_seen")))
        .select(
            *LINK_KEY,
            array_min(active_dates).alias("first_seen"),
            "last_seen",
            size(active_dates).cast("long").alias("days_seen"),
        )
    )


def build_link_periods(edges: DataFrame) -> DataFrame:
    """Build each link's validity periods, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    A merge is closed by its node's first detach on or after the merge date, and merges with the same end
    date form one period. An open-ended period is current. Periods that start and end on the same day are kept.
    """
    return split_into_periods(
        skew_join(collect_merge_dates(edges), collect_detach_dates(edges), NODE)
    )


def collect_detach_dates(edges: DataFrame) -> DataFrame:
    """Return one row per detached node, with its distinct detach dates as ``cuts``."""
    return (
        filter_detaches(edges).groupBy(NODE).agg(collect_set(EDGE_DATE).alias("cuts"))
    )


def split_into_periods(link_dates: DataFrame) -> DataFrame:
    """Build periods from merge dates (``days``) and detach dates (``cuts``). See :func:`build_link_periods`."""
    end_dates = transform(
        "days",
        lambda merge_date: array_min(
            F.filter("cuts", lambda detach_date: detach_date >= merge_date)
        ),
    )
    period_dates = F.filter(
        "days", lambda _, index: get("ends", index).eqNullSafe(col("valid_to"))
    )
    return (
        link_dates.select(*LINK_KEY, "days", end_dates.alias("ends"))
        .withColumn("valid_to", explode(array_distinct("ends")))
        .select(
            *LINK_KEY,
            array_min(period_dates).alias("valid_from"),
            "valid_to",
            array_max(period_dates).alias("last_seen"),
            col("valid_to").isNull().alias("is_current"),
        )
    )


def compute_link_changes(
    links: DataFrame, cutoffs: DataFrame, new_edges: DataFrame
) -> DataFrame:
    """Compute the changes new edges make to active links: one ``insert``, ``update`` or ``delete`` per changed link.

    ``links`` holds each active link's ``last_seen``. ``cutoffs`` holds each node's ``last_detach`` and must
    already reflect the new edges. The result depends only on dates, so late-arriving and duplicate edges
    are safe. Nodes absent from the new edges can't change and are best filtered out of both inputs.
    """
    existing = links.withColumn("stored", col("last_seen"))
    incoming = filter_merges(new_edges).select(
        *LINK_KEY, col(EDGE_DATE).alias("last_seen")
    )
    combined = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*LINK_KEY)
        .agg(
            F.max("stored").alias("old_last_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    old_last_seen = col("old_last_seen")
    new_last_seen = col("new_last_seen")
    action = first_matching_label(
        {"insert": old_last_seen.isNull(), "delete": new_last_seen.isNull()}, "update"
    )
    return (
        skew_join(combined, cutoffs, NODE)
        .withColumn(
            "new_last_seen", when(outlives_detach(col("last_seen")), col("last_seen"))
        )
        .filter(~old_last_seen.eqNullSafe(new_last_seen))
        .select(*LINK_KEY, action.alias("action"), old_last_seen, new_last_seen)
    )


def apply_link_changes(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of :func:`compute_link_changes` and return the keys of the resulting active links."""
    deleted, inserted = (
        changes.filter(col("action") == action).select(*LINK_KEY)
        for action in ("delete", "insert")
    )
    return links.select(*LINK_KEY).join(deleted, LINK_KEY, "anti").unionByName(inserted)


def with_previous_last_seen(links: DataFrame, previous_links: DataFrame) -> DataFrame:
    """Add ``previous_last_seen`` to active links. It is null for links that weren't previously active."""
    return links.join(
        previous_links.select(*LINK_KEY, col("last_seen").alias("previous_last_seen")),
        LINK_KEY,
        "left",
    )


def resolve_current_owners(edges: DataFrame) -> DataFrame:
    """Resolve each node with an active link to one individual.

    Candidates are ranked by latest merge date, then most merge days, then smallest id. The node is
    ``contested`` if several individuals tie on the latest merge date.
    """
    recency_key = descending_date_key(col("last_seen"))
    last_seen_key = struct("last_seen", INDIVIDUAL)
    return (
        get_active_links(edges)
        .groupBy(NODE)
        .agg(
            F.min(struct(recency_key, -col("days_seen"), INDIVIDUAL))[INDIVIDUAL].alias(
                "owner_id"
            ),
            F.max("last_seen").alias("last_seen"),
            count("*").alias("candidates"),
            (
                F.min(struct(recency_key, INDIVIDUAL))[INDIVIDUAL]
                != F.max(last_seen_key)[INDIVIDUAL]
            ).alias("contested"),
        )
    )


def find_owner_changes(edges: DataFrame) -> DataFrame:
    """Find the dates on which a node's individuals are disjoint from those on its previous merge date.

    The sets overlap if and only if some link's previous merge date equals the node's previous merge date,
    so the sets of individuals never have to be collected or compared.
    """
    node_window = Window.partitionBy(NODE).orderBy(EDGE_DATE)
    node_days = (
        collect_merge_dates(edges)
        .select(*LINK_KEY, "days", posexplode("days").alias("position", EDGE_DATE))
        .select(
            *LINK_KEY, EDGE_DATE, get("days", col("position") - 1).alias("link_before")
        )
        .groupBy(NODE, EDGE_DATE)
        .agg(
            F.min(INDIVIDUAL).alias("new_owner"),
            F.max("link_before").alias("link_before"),
        )
    )
    return (
        node_days.withColumns(
            {
                "previous_date": lag(EDGE_DATE).over(node_window),
                "old_owner": lag("new_owner").over(node_window),
            }
        )
        .filter(~col("link_before").eqNullSafe(col("previous_date")))
        .withColumn("change_number", row_number().over(node_window))
        .select(
            NODE, EDGE_DATE, "previous_date", "old_owner", "new_owner", "change_number"
        )
    )


def build_ownership_timeline(edges: DataFrame) -> DataFrame:
    """Build each node's ownership intervals, ``since`` to ``until``. ``owner_id`` is null while it is opted out.

    A node's state is determined by its most recent edge date. A detach on that date leaves no active link.
    Otherwise that date's merges are the latest active ones, and the smallest individual id is the owner.
    """
    has_detach = bool_or(col(EDGE_TYPE) == DETACH)
    return (
        edges.filter(col(EDGE_TYPE).isin(MERGE, DETACH))
        .groupBy(NODE, col(EDGE_DATE).alias("since"))
        .agg(when(~has_detach, F.min(INDIVIDUAL)).alias("owner_id"))
        .withColumn(
            "until", lead("since").over(Window.partitionBy(NODE).orderBy("since"))
        )
    )


def resolve_events(events: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each stored event to the owner of its ``node_y_id_val`` as of its ``event_date``.

    ``status`` is ``resolved``, ``opted_out`` or ``unknown``. All events are kept, including duplicates.
    This is a point-in-time join, so edges dated after an event don't affect it.
    """
    event_date = col("event_date")
    in_interval = (col("since") <= event_date) & (
        col("until").isNull() | (event_date < col("until"))
    )
    status_conditions = {
        "resolved": col("owner_id").isNotNull(),
        "opted_out": col("since").isNotNull(),
    }
    return salted_join(
        events, build_ownership_timeline(edges), NODE, where=in_interval
    ).select(
        *events.columns,
        "owner_id",
        first_matching_label(status_conditions, "unknown").alias("status"),
    )
