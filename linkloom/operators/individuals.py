"""The graph from the side of individuals: profiles, match tables, duplicates and panels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from linkloom.functions import ids
from linkloom.functions.columns import ceil_div, explode_pairs
from linkloom.operators.edges import filter_detaches, filter_merges
from linkloom.operators.links import get_active_links
from linkloom.operators.skew import skew_join, get_shuffle_partitions
from linkloom.schema import EDGE_KEY, INDIVIDUAL, LINK_KEY, MAX_PRIVATE_HOLDERS, NODE
from linkloom.sources.workspace import materialize

SAMPLE_HASH_BUCKETS = 1_000_000


def with_holder_count(links: DataFrame) -> DataFrame:
    """Add to distinct links the number of individuals of their node, as ``holders``.

    Most nodes have one holder, so only the counts of the shared ones take part in the join.
    """
    # The join adds this filter to one side. With it on both, they share whatever shuffle made the links.
    links = links.filter(col(NODE).isNotNull())
    shared = (
        links.groupBy(NODE).agg(count("*").alias("holders")).filter(col("holders") > 1)
    )
    return skew_join(links, shared, NODE).fillna(1, "holders")


def filter_private_links(
    links: DataFrame, max_holders: int = MAX_PRIVATE_HOLDERS
) -> DataFrame:
    """The distinct links whose node isn't public, with that node's ``holders``."""
    return with_holder_count(links).filter(col("holders") <= max_holders)


def build_profiles(edges: DataFrame) -> DataFrame:
    """One record per individual with all their live nodes, sorted, and how many are cookies and devices.

    A record grows with its individual. :func:`profile_pages` holds the same nodes in records of bounded size.
    """
    cookie = ids.is_cookie(col(NODE))
    return (
        get_active_links(edges)
        .groupBy(INDIVIDUAL)
        .agg(
            sort_array(collect_list(NODE)).alias("nodes"),
            count_if(cookie).alias("cookies"),
            count_if(~cookie).alias("devices"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("cross_device", (col("cookies") > 0) & (col("devices") > 0))
    )


def build_profile_pages(edges: DataFrame, page_nodes: int) -> DataFrame:
    """Each individual's live nodes, dealt by hash over as many pages as keep a page near ``page_nodes``.

    This is the form for a key-value store with a limit on record size: a reader fetches pages 0 up to
    ``pages``, and a page that no node fell on is absent.
    """
    links = materialize(get_active_links(edges).select(*LINK_KEY))
    sizes = links.groupBy(INDIVIDUAL).agg(
        ceil_div(count("*"), page_nodes).alias("pages")
    )
    return (
        skew_join(links, sizes.filter(col("pages") > 1), INDIVIDUAL)
        .fillna(1, "pages")
        .groupBy(INDIVIDUAL, pmod(xxhash64(NODE), col("pages")).alias("page"), "pages")
        .agg(sort_array(collect_list(NODE)).alias("nodes"))
    )


def build_cross_device_pairs(edges: DataFrame, tile_side: int = 500) -> DataFrame:
    """Every cookie and device that have live links to a common individual.

    ``confirmed_on`` is the latest day up to which some individual was seen with both. The result holds
    cookies times devices rows for an individual, so that grid is cut into tiles of about ``tile_side``
    squared. Each tile is its own join key, which spreads a large individual over the cluster.
    """
    links = materialize(get_active_links(edges).select(*LINK_KEY, "last_seen"))
    cookie = ids.is_cookie(col(NODE))
    grids = links.groupBy(INDIVIDUAL).agg(
        ceil_div(count_if(cookie), tile_side).alias("cookie_tiles"),
        ceil_div(count_if(~cookie), tile_side).alias("device_tiles"),
    )
    large = grids.filter(greatest("cookie_tiles", "device_tiles") > 1)

    def tiled(side: DataFrame, own: str, other: str) -> DataFrame:
        return (
            skew_join(side, large, INDIVIDUAL)
            .fillna(1, ["cookie_tiles", "device_tiles"])
            .filter(col(f"{other}_tiles") > 0)
            .select(
                INDIVIDUAL,
                col(NODE).alias(f"{own}_node"),
                col("last_seen").alias(f"{own}_seen"),
                pmod(xxhash64(NODE), col(f"{own}_tiles")).alias(f"{own}_tile"),
                explode(sequence(lit(0), col(f"{other}_tiles") - 1)).alias(
                    f"{other}_tile"
                ),
            )
            .repartition(
                get_shuffle_partitions(edges.sparkSession),
                INDIVIDUAL,
                "cookie_tile",
                "device_tile",
            )
        )

    cookies = tiled(links.filter(cookie), "cookie", "device")
    devices = tiled(links.filter(~cookie), "device", "cookie")
    return (
        cookies.join(devices, [INDIVIDUAL, "cookie_tile", "device_tile"])
        .groupBy("cookie_node", "device_node")
        .agg(
            count("*").alias("shared_individuals"),
            F.min(INDIVIDUAL).alias("first_individual"),
            F.max(least("cookie_seen", "device_seen")).alias("confirmed_on"),
        )
    )


def find_similar_individuals(
    edges: DataFrame,
    min_shared: int = 2,
    min_similarity: float = 0.5,
    max_holders: int = MAX_PRIVATE_HOLDERS,
) -> DataFrame:
    """Pairs of individuals whose private nodes, over all history, overlap by at least ``min_similarity``.

    Public nodes are counted and left out before anything is collected, so a node's list of individuals
    never exceeds ``max_holders`` and the candidate pairs stay linear in the number of links.
    """
    links = materialize(
        filter_private_links(
            filter_merges(edges).select(*LINK_KEY).distinct(), max_holders
        )
    )
    pairs = (
        links.filter(col("holders") > 1)
        .groupBy(NODE)
        .agg(sort_array(collect_list(INDIVIDUAL)).alias("individuals"))
        .select(explode_pairs(col("individuals"), "individual_a", "individual_b"))
        .groupBy("individual_a", "individual_b")
        .agg(count("*").alias("shared_nodes"))
        .filter(col("shared_nodes") >= min_shared)
    )
    sizes = (
        links.groupBy(INDIVIDUAL)
        .agg(count("*").alias("nodes"), count_if(col("holders") > 1).alias("shared"))
        .filter(col("shared") >= min_shared)
        .drop("shared")
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            sizes.toDF(f"individual_{side}", f"nodes_{side}"),
            f"individual_{side}",
            "inner",
        )
    shared = col("shared_nodes")
    similarity = shared / (col("nodes_a") + col("nodes_b") - shared)
    scored = pairs.select(
        "individual_a", "individual_b", shared, similarity.alias("similarity")
    )
    return scored.filter(col("similarity") >= min_similarity)


def sample_by_individual(edges: DataFrame, share: float) -> DataFrame:
    """The whole merge history of a stable share of the individuals, and the detaches of their nodes.

    Membership follows from a hash of the id alone, so reruns and new edges never change it.
    """
    chosen = (
        pmod(xxhash64(INDIVIDUAL), lit(SAMPLE_HASH_BUCKETS))
        < share * SAMPLE_HASH_BUCKETS
    )
    history = filter_merges(edges).filter(chosen).select(*EDGE_KEY).distinct()
    optouts = filter_detaches(edges).select(*EDGE_KEY).distinct()
    return history.unionByName(
        skew_join(optouts, history.select(NODE).distinct(), NODE, "semi")
    )
