"""Queries on individuals and their linked cookies and devices."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import individuals
from linkloom.queries.common import active_links_sql
from linkloom.sources.result_tables import publish
from linkloom.sources.tables import read_table
from linkloom.sources.workspace import Workspace


def individual_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per individual with all their active cookies and devices."""
    return individuals.build_profiles(read_table(spark, data_dir, "stored_edges"))


INDIVIDUAL_PROFILES_SQL = f"""
SELECT node_x_id_val, list(node_y_id_val ORDER BY node_y_id_val) AS nodes,
       count(*) FILTER (starts_with(node_y_id_val, 'NM')) AS cookies, count(*) - cookies AS devices,
       max(last_seen) AS last_seen, cookies > 0 AND devices > 0 AS cross_device
FROM {active_links_sql()} GROUP BY node_x_id_val
"""


def individual_profile_pages(
    spark: SparkSession, data_dir: str, page_nodes: int = 100
) -> DataFrame:
    """Paginate each individual's active cookies and devices into records of bounded size for a key-value store."""
    return individuals.build_profile_pages(
        read_table(spark, data_dir, "stored_edges"), page_nodes
    )


def cross_device_pairs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the match table that maps cookies to devices linked to the same individual."""
    folder = folder or Workspace(spark, "match-table").root
    pairs = individuals.build_cross_device_pairs(
        read_table(spark, data_dir, "stored_edges")
    )
    return publish(pairs, folder)


CROSS_DEVICE_PAIRS_SQL = f"""
SELECT c.node_y_id_val AS cookie_node, d.node_y_id_val AS device_node, count(*) AS shared_individuals,
       min(node_x_id_val) AS first_individual, max(least(c.last_seen, d.last_seen)) AS confirmed_on
FROM {active_links_sql()} c JOIN {active_links_sql()} d USING (node_x_id_val)
WHERE starts_with(c.node_y_id_val, 'NM') AND NOT starts_with(d.node_y_id_val, 'NM') GROUP BY ALL
"""


def similar_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate individuals by the Jaccard similarity of their low-degree nodes."""
    return individuals.find_similar_individuals(
        read_table(spark, data_dir, "stored_edges")
    )


SIMILAR_INDIVIDUALS_SQL = """
WITH private AS (
    SELECT * FROM (SELECT DISTINCT node_x_id_val, node_y_id_val FROM stored_edges WHERE edge_type = 'merge')
    QUALIFY count(*) OVER (PARTITION BY node_y_id_val) <= 10),
sized AS (SELECT *, count(*) OVER (PARTITION BY node_x_id_val) AS size FROM private)
SELECT a.node_x_id_val AS individual_a, b.node_x_id_val AS individual_b, count(*) AS shared_nodes,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.node_y_id_val = b.node_y_id_val AND a.node_x_id_val < b.node_x_id_val
GROUP BY a.node_x_id_val, b.node_x_id_val, a.size, b.size HAVING shared_nodes >= 2 AND similarity >= 0.5
"""


def individual_sample(
    spark: SparkSession, data_dir: str, share: float = 0.1
) -> DataFrame:
    """Return a deterministic sample of individuals with their full link history and the opt-outs that affect it."""
    return individuals.sample_by_individual(
        read_table(spark, data_dir, "stored_edges"), share
    )
