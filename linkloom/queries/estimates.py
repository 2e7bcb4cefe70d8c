"""Approximate queries based on sketches of the feed and the edge store."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import sketches
from linkloom.operators.graph_stats import compute_resend_gap_quantiles
from linkloom.operators.optouts import get_opted_out_nodes
from linkloom.schema import NODE
from linkloom.sources.result_tables import publish
from linkloom.sources.tables import read_table
from linkloom.sources.workspace import Workspace, materialize


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a sketch per day and node type, then estimate distinct individuals and nodes per trailing week."""
    folder = folder or Workspace(spark, "daily-reach").root
    daily_sketches = sketches.build_daily_reach_sketches(
        read_table(spark, data_dir, "stored_edges")
    )
    return sketches.estimate_rolling_reach(publish(daily_sketches, folder))


def approx_dataset_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many individuals each pair of datasets shares, to measure the feed's cross-device match rate."""
    return sketches.estimate_dataset_overlap(read_table(spark, data_dir, "feed_rows"))


def approx_hot_ids(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find hot keys in the feed, such as sentinel values and placeholder device IDs, that could cause data skew."""
    return sketches.find_hot_ids(read_table(spark, data_dir, "feed_rows"), share)


def approx_resend_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the days between vendor resends of a link, to help set the stale link expiry threshold."""
    return compute_resend_gap_quantiles(read_table(spark, data_dir, "stored_edges"))


APPROX_RESEND_GAP_QUANTILES_SQL = """
WITH gaps AS (
    SELECT node_y_id_type,
           edge_date - lag(edge_date) OVER (PARTITION BY node_y_id_type, node_x_id_val, node_y_id_val
                                            ORDER BY edge_date) AS gap
    FROM stored_edges WHERE edge_type = 'merge' QUALIFY gap > 0),
ranked AS (SELECT node_y_id_type, list(gap ORDER BY gap) AS ordered, unnest([50, 75, 90, 95, 99]) AS pct
           FROM gaps GROUP BY node_y_id_type)
SELECT node_y_id_type, pct, len(ordered) AS gap_count,
       CAST(ordered[(gap_count * pct + 99) // 100] AS INTEGER) AS gap_days
FROM ranked
"""


def approx_optout_filter(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish a Bloom filter of opt-outs (no raw IDs, no false negatives) and check every node against it."""
    folder = folder or Workspace(spark, "optout-filter").root
    edges = read_table(spark, data_dir, "stored_edges")
    opted_out_nodes = materialize(get_opted_out_nodes(edges))
    bloom_filter = publish(sketches.build_bloom_filter(opted_out_nodes), folder)
    return sketches.probe_bloom_filter(bloom_filter, edges.select(NODE).distinct())
