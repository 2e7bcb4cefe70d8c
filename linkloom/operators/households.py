"""Operators for households, which appear in the feed but are excluded from the edge store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from linkloom.functions import ids
from linkloom.operators.edges import (
    classify_nodes,
    filter_dated_rows,
    distinct_edges,
    explode_nodes,
    to_store_schema,
)
from linkloom.operators.skew import skew_join
from linkloom.schema import (
    EDGE_DATE,
    INDIVIDUAL,
    MAX_PRIVATE_HOLDERS,
    NODE,
    NODE_TYPE,
    OPTED_OUT,
)
from linkloom.sources.workspace import materialize


def _filter_valid_individuals(rows: DataFrame) -> DataFrame:
    return rows.filter(ids.is_person(col("individual_id")))


def _filter_household_members(rows: DataFrame) -> DataFrame:
    return _filter_valid_individuals(rows).filter(ids.is_household(col("household_id")))


def derive_household_edges(rows: DataFrame) -> DataFrame:
    """Derive individual-to-household edges from rows with provenance, deduplicated across datasets."""
    household_nodes = explode_nodes(_filter_valid_individuals(rows)).filter(
        ids.is_household(col("node"))
    )
    edges = to_store_schema(distinct_edges(classify_nodes(household_nodes)))
    return edges.select(
        INDIVIDUAL, "link_provider_custom_val", NODE, NODE_TYPE, EDGE_DATE
    )


def build_household_profiles(feed_rows: DataFrame) -> DataFrame:
    """Count each household's members, devices, devices shared between members, and opted-out devices."""
    members = _filter_household_members(feed_rows)
    opted_out = feed_rows.filter(col("individual_id") == OPTED_OUT).select(
        "device_id", lit(1).alias("opted_out")
    )
    devices = (
        members.filter(col("device_id") != "")
        .groupBy("household_id", "device_id")
        .agg((F.min("individual_id") != F.max("individual_id")).alias("shared"))
    )
    device_counts = (
        skew_join(devices, opted_out.distinct(), "device_id")
        .groupBy("household_id")
        .agg(
            count("*").alias("devices"),
            count_if("shared").alias("shared_devices"),
            count("opted_out").alias("opted_out_devices"),
        )
    )
    member_counts = members.groupBy("household_id").agg(
        count_distinct("individual_id").alias("individuals")
    )
    return member_counts.join(device_counts, "household_id", "left").fillna(0)


def find_household_moves(rows: DataFrame) -> DataFrame:
    """Find the dates on which an individual's household differs from that of their previous observed date.

    The household for a date is the one with the most rows. Ties are broken by the smallest id.
    """
    individual_window = Window.partitionBy("individual_id").orderBy("moved_on")
    return (
        filter_dated_rows(_filter_household_members(rows))
        .groupBy("individual_id", col("file_date").alias("moved_on"), "household_id")
        .agg(count("*").alias("mentions"))
        .groupBy("individual_id", "moved_on")
        .agg(
            F.min(struct(-col("mentions"), "household_id"))["household_id"].alias(
                "new_household"
            )
        )
        .select(
            "individual_id",
            "moved_on",
            lag("moved_on").over(individual_window).alias("previous_date"),
            lag("new_household").over(individual_window).alias("old_household"),
            "new_household",
        )
        .filter(col("old_household") != col("new_household"))
    )


def infer_households(
    feed_rows: DataFrame, max_holders: int = MAX_PRIVATE_HOLDERS
) -> DataFrame:
    """Infer a household for each individual without one, based on the private devices they share.

    Each such device counts as one vote for every household it appears with. The household with the most
    votes is selected, with ties broken by the smallest id.
    """
    household = when(ids.is_household(col("household_id")), col("household_id")).alias(
        "household_id"
    )
    observations = materialize(
        _filter_valid_individuals(feed_rows)
        .select("individual_id", "device_id", household)
        .distinct()
    )
    with_household = observations.filter(col("household_id").isNotNull())
    device_rows = observations.filter(col("device_id") != "")
    holder_counts = device_rows.groupBy("device_id").agg(
        count_distinct("individual_id").alias("holders")
    )
    without_household = device_rows.filter(col("household_id").isNull()).drop(
        "household_id"
    )
    unmatched = skew_join(
        without_household,
        with_household.select("individual_id").distinct(),
        "individual_id",
        "anti",
    )
    unmatched_private = skew_join(
        unmatched,
        holder_counts.filter(col("holders") > max_holders),
        "device_id",
        "anti",
    )
    return (
        skew_join(
            with_household.select("device_id", "household_id").distinct(),
            unmatched_private,
            "device_id",
            "inner",
        )
        .groupBy("individual_id", "household_id")
        .agg(count("*").alias("votes"))
        .groupBy("individual_id")
        .agg(
            F.min(struct(-col("votes"), "household_id"))["household_id"].alias(
                "household_id"
            ),
            F.max("votes").alias("votes"),
            count("*").alias("candidates"),
        )
    )
