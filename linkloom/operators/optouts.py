"""Opt-out operators: suppression, erasure, retention, attribution and compliance checks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    desc_nulls_first,
    explode,
    lit,
    struct,
    trim,
    when,
)

from linkloom.functions import ids, paths
from linkloom.functions.columns import (
    ascii_lower,
    first_matching_label,
    descending_date_key,
)
from linkloom.operators.edges import (
    filter_dated_rows,
    filter_detaches,
    extract_device_links,
    filter_merges,
)
from linkloom.operators.graph import find_nearest_seeds
from linkloom.operators.individuals import filter_private_links
from linkloom.operators.links import (
    split_into_periods,
    collect_detach_dates,
    get_latest_detaches,
    collect_merge_dates,
    get_active_links,
    outlives_detach,
)
from linkloom.operators.skew import skew_join, salted_join
from linkloom.schema import (
    DETACH,
    EDGE_DATE,
    EDGE_KEY,
    EDGE_TYPE,
    ID_SEPARATOR,
    INDIVIDUAL,
    LINK_KEY,
    MAX_PRIVATE_HOLDERS,
    MERGE,
    NODE,
    OPTED_OUT,
)
from linkloom.sources.workspace import materialize


def get_opted_out_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct nodes that have ever been detached."""
    return filter_detaches(edges).select(NODE).distinct()


def build_suppression_list(edges: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """List every node that ever opted out, even if relinked. ``pending`` marks those opted out only in unloaded files."""
    stored_optouts = filter_detaches(edges).select(
        NODE, EDGE_DATE, lit(False).alias("waiting")
    )
    pending_optouts = extract_device_links(
        filter_dated_rows(feed_rows.filter(col("individual_id") == OPTED_OUT))
    )
    return (
        stored_optouts.union(pending_optouts.select(NODE, "file_date", lit(True)))
        .groupBy(NODE)
        .agg(
            F.min(EDGE_DATE).alias("first_optout"),
            F.max(EDGE_DATE).alias("last_optout"),
            count_distinct(EDGE_DATE).alias("optout_days"),
            bool_and("waiting").alias("pending"),
        )
    )


def mark_erased(merge_rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Flag as ``erased`` each stored merge row dated on or before its node's ``last_detach`` in ``cutoffs``."""
    with_cutoffs = salted_join(merge_rows, cutoffs, NODE)
    return with_cutoffs.select(
        *merge_rows.columns, (~outlives_detach(col(EDGE_DATE))).alias("erased")
    )


def apply_retention_policy(edges: DataFrame, keep_from: date) -> DataFrame:
    """Keep distinct edges dated on or after ``keep_from``, plus the older edges that still affect link state.

    Of the older edges, this keeps each node's latest detach, and each link's latest merge if it is after
    that detach. The operation is idempotent and preserves all active links and opted-out nodes.
    """
    edge_date = col(EDGE_DATE)
    edge_type = col(EDGE_TYPE)
    is_recent = edge_date >= keep_from
    non_key_cols = [name for name in edges.columns if name not in EDGE_KEY]
    # Deduplicate old rows per link, and recent rows per link and day.
    latest_edges = (
        edges.groupBy(
            *LINK_KEY, EDGE_TYPE, when(is_recent, edge_date).alias("recent_day")
        )
        .agg(F.max(struct(EDGE_DATE, *non_key_cols)).alias("latest"))
        .select(*LINK_KEY, EDGE_TYPE, "latest.*")
    )
    affects_state = ((edge_type == DETACH) & (edge_date == col("last_detach"))) | (
        (edge_type == MERGE) & outlives_detach(edge_date)
    )
    return (
        skew_join(latest_edges, get_latest_detaches(edges.filter(~is_recent)), NODE)
        .filter(is_recent | affects_state)
        .select(*edges.columns)
    )


def attribute_optouts(edges: DataFrame) -> DataFrame:
    """For each node and detach date, return the count of links ended, their latest individual and the relink date."""
    detach_dates = materialize(collect_detach_dates(edges))
    optouts = detach_dates.select(NODE, explode("cuts").alias("valid_to"))
    recency_key = when(
        col(INDIVIDUAL).isNotNull(),
        struct(descending_date_key(col("last_seen")), INDIVIDUAL),
    )
    # Current links have a null end date, so they sort as the latest and count as relinks for every opt-out.
    later_periods_window = (
        Window.partitionBy(NODE)
        .orderBy(desc_nulls_first("optout_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        split_into_periods(
            skew_join(collect_merge_dates(edges), detach_dates, NODE, "inner")
        )
        .unionByName(optouts, allowMissingColumns=True)
        .groupBy(NODE, col("valid_to").alias("optout_date"))
        .agg(
            count(INDIVIDUAL).alias("links_cut"),
            F.min(recency_key)[INDIVIDUAL].alias("last_individual"),
            F.max("last_seen").alias("last_linked_on"),
            F.min("valid_from").alias("first_linked_on"),
        )
        .withColumn("relinked_on", F.min("first_linked_on").over(later_periods_window))
        .filter(col("optout_date").isNotNull())
        .drop("first_linked_on")
    )


def find_near_misses(edges: DataFrame) -> DataFrame:
    """Find active links that an opt-out would have ended if node ids were normalized.

    The store matches ids exactly, so an opt-out misses its node if the id differs in case or padding
    (``other_spelling``), or arrived in a file named for the wrong dataset (``other_provider``). Each link
    is returned with the latest such opt-out.
    """
    node = col(NODE)
    normalized_id = ascii_lower(trim(ids.strip_provider(node))).alias("plain_id")
    optouts = (
        filter_detaches(edges)
        .filter(~ids.is_invalid_node(node))
        .groupBy(normalized_id)
        .agg(
            F.max(
                struct(col(EDGE_DATE).alias("optout_date"), node.alias("optout_node"))
            ).alias("latest")
        )
        .select("plain_id", "latest.*")
    )
    links = get_active_links(edges).select(*LINK_KEY, "last_seen", normalized_id)
    missed_links = skew_join(
        links,
        optouts,
        "plain_id",
        "inner",
        where=col("optout_date") >= col("last_seen"),
    )
    same_provider = ids.extract_provider(node) == ids.extract_provider(
        col("optout_node")
    )
    cause = when(same_provider, "other_spelling").otherwise("other_provider")
    return missed_links.select(
        *LINK_KEY, "last_seen", "optout_node", "optout_date", cause.alias("cause")
    )


def find_malformed_markers(edges: DataFrame) -> DataFrame:
    """Find nodes whose opt-out was stored as a merge because of a malformed marker such as ``00`` or ``0.0``.

    Each node is returned with its latest malformed opt-out date and ``exposed_links``, the number of
    active links to real individuals that a detach on that date would have ended.
    """
    is_malformed = ids.is_malformed_optout(col(INDIVIDUAL))
    malformed_optouts = materialize(
        filter_merges(edges)
        .filter(is_malformed)
        .groupBy(NODE)
        .agg(F.max(EDGE_DATE).alias("optout_date"))
    )
    links = get_active_links(
        salted_join(edges.select(*EDGE_KEY), malformed_optouts, NODE, "semi")
    ).filter(~is_malformed)
    exposed_links = skew_join(
        links,
        malformed_optouts,
        NODE,
        "semi",
        where=col("last_seen") <= col("optout_date"),
    )
    return malformed_optouts.join(
        exposed_links.groupBy(NODE).agg(count("*").alias("exposed_links")), NODE, "left"
    ).fillna(0)


def find_relinks(
    merge_rows: DataFrame, detach_rows: DataFrame, within_days: int
) -> DataFrame:
    """Join each merge row to every detach date of its node that falls 1 to ``within_days`` days earlier."""
    merges = merge_rows.select(*LINK_KEY, col(EDGE_DATE).alias("relinked_on"))
    optouts = detach_rows.select(NODE, col(EDGE_DATE).alias("optout_date")).distinct()
    gap_days = datediff("relinked_on", "optout_date")
    return salted_join(
        merges, optouts, NODE, "inner", gap_days.between(1, within_days)
    ).withColumn("days_after", gap_days)


def screen_rows(feed_rows: DataFrame, opted_out: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each feed row: ``optout``, ``held`` if it references an ``opted_out`` node, or ``passed``.

    A single-id device field prefixed with its provider code is already a node id. Only the few distinct
    multi-id fields are split and checked up front, so the feed rows are joined just once.
    """
    join_key = col("named")
    provider = ids.dataset_provider(paths.dataset(col("file_path")))
    keyed_rows = feed_rows.withColumn(
        "named", concat(provider, ids.empty_to_null(col("device_id")))
    )
    exploded_nodes = (
        keyed_rows.filter(col("device_id").contains(ID_SEPARATOR))
        .select(join_key)
        .distinct()
        .select(
            join_key,
            explode(
                array_remove(ids.split_ids(ids.strip_provider(join_key)), "")
            ).alias("piece"),
        )
        .select(join_key, concat(ids.extract_provider(join_key), "piece").alias(NODE))
    )
    blocked_keys = (
        opted_out.select(col(NODE).alias("named"))
        .filter(~join_key.contains(ID_SEPARATOR))
        .union(
            skew_join(exploded_nodes, opted_out, NODE, "semi")
            .select(join_key)
            .distinct()
        )
        .withColumn("held", lit(True))
    )
    verdict = first_matching_label(
        {"optout": col("individual_id") == OPTED_OUT, "held": col("held")}, "passed"
    )
    return salted_join(keyed_rows, blocked_keys, "named").select(
        *feed_rows.columns, verdict.alias("verdict")
    )


def compute_optout_reach(
    edges: DataFrame, max_holders: int = MAX_PRIVATE_HOLDERS
) -> DataFrame:
    """Compute how far opt-outs would propagate if applied transitively to nodes that ever shared an individual.

    Returns one row per opted-out or reachable node, with the minimum ``hops`` from an opted-out node and
    the smallest opted-out node id at that distance. Opt-outs don't propagate through public nodes.

    Single-holder nodes are leaves, so the traversal covers only individuals and shared nodes, a small
    part of the graph. Leaf nodes inherit their result from their holder.
    """
    opted_out_nodes = materialize(get_opted_out_nodes(edges))
    links = materialize(
        filter_private_links(
            filter_merges(edges).select(*LINK_KEY).distinct(), max_holders
        )
    )
    individual_vertex = ids.tag_vertex_id("X", col(INDIVIDUAL))
    node_vertex = ids.tag_vertex_id("Y", col(NODE))
    seeds = (
        links.join(opted_out_nodes, NODE, "semi")
        .groupBy(individual_vertex.alias("vertex"))
        .agg(F.min(NODE).alias("origin"))
    )
    nearest_seeds = find_nearest_seeds(
        links.filter(col("holders") > 1).select(
            individual_vertex.alias("src"), node_vertex.alias("dst")
        ),
        seeds,
    )
    reachable_nodes = skew_join(
        links.select(individual_vertex.alias("vertex"), NODE),
        nearest_seeds,
        "vertex",
        "inner",
    ).select(
        NODE,
        (col("distance") / 2 + 1).cast("int").alias("hops"),
        col("origin").alias("nearest_optout"),
    )
    return (
        reachable_nodes.union(opted_out_nodes.select(NODE, lit(0), NODE))
        .groupBy(NODE)
        .agg(F.min(struct("hops", "nearest_optout")).alias("nearest"))
        .select(NODE, "nearest.*")
    )
