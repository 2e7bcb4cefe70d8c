"""Queries on opt-outs and their effects."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import optouts
from linkloom.queries.common import FALSE_NODE_SQL, edges_sql, active_links_sql
from linkloom.sources.result_tables import publish
from linkloom.sources.tables import read_table
from linkloom.sources.workspace import Workspace


def optout_suppression_list(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish every cookie and device that ever opted out, including opt-outs still pending in staging."""
    folder = folder or Workspace(spark, "suppression-list").root
    edges = read_table(spark, data_dir, "stored_edges")
    feed_rows = read_table(spark, data_dir, "feed_rows")
    return publish(optouts.build_suppression_list(edges, feed_rows), folder)


OPTOUT_SUPPRESSION_LIST_SQL = f"""
SELECT node_y_id_val, min(edge_date) AS first_optout, max(edge_date) AS last_optout,
       count(DISTINCT edge_date) AS optout_days, bool_and(waiting) AS pending
FROM (SELECT *, false AS waiting FROM stored_edges UNION ALL SELECT *, true FROM {edges_sql("feed_rows")})
WHERE edge_type = 'detach' GROUP BY node_y_id_val
"""


def optout_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anonymous opt-out to the links it removed, and report whether the node was relinked."""
    return optouts.attribute_optouts(read_table(spark, data_dir, "stored_edges"))


OPTOUT_ATTRIBUTION_SQL = """
WITH optouts AS (
    SELECT *, lag(optout_date) OVER (PARTITION BY node_y_id_val ORDER BY optout_date) AS previous
    FROM (SELECT DISTINCT node_y_id_val, edge_date AS optout_date FROM stored_edges WHERE edge_type = 'detach')),
paired AS (
    SELECT *, edge_date <= optout_date AND (previous IS NULL OR edge_date > previous) AS cut
    FROM optouts LEFT JOIN (SELECT * FROM stored_edges WHERE edge_type = 'merge') USING (node_y_id_val))
SELECT node_y_id_val, optout_date, count(DISTINCT node_x_id_val) FILTER (cut) AS links_cut,
       first(node_x_id_val ORDER BY edge_date DESC, node_x_id_val) FILTER (cut) AS last_individual,
       max(edge_date) FILTER (cut) AS last_linked_on, min(edge_date) FILTER (edge_date > optout_date) AS relinked_on
FROM paired GROUP BY node_y_id_val, optout_date
"""


def optout_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links left active because the opt-out's ID differed in case or whitespace, or came in a misnamed file."""
    return optouts.find_near_misses(read_table(spark, data_dir, "stored_edges"))


OPTOUT_NEAR_MISSES_SQL = f"""
WITH spellings AS (
    SELECT DISTINCT node_y_id_val, translate(trim(substr(node_y_id_val, 3), ' '),
                                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_id
    FROM stored_edges),
optouts AS (
    SELECT plain_id, node_y_id_val AS optout_node, edge_date AS optout_date
    FROM stored_edges JOIN spellings USING (node_y_id_val) WHERE edge_type = 'detach' AND NOT {FALSE_NODE_SQL})
SELECT node_x_id_val, node_y_id_val, last_seen, optout_node, optout_date,
       if(left(node_y_id_val, 2) = left(optout_node, 2), 'other_spelling', 'other_provider') AS cause
FROM {active_links_sql()} JOIN spellings USING (node_y_id_val) JOIN optouts USING (plain_id) WHERE optout_date >= last_seen
QUALIFY row_number() OVER (PARTITION BY node_x_id_val, node_y_id_val ORDER BY optout_date DESC, optout_node DESC) = 1
"""


def optout_misspelled_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find opt-outs stored as links because their marker was malformed, and count the links they left active."""
    return optouts.find_malformed_markers(read_table(spark, data_dir, "stored_edges"))


OPTOUT_MISSPELLED_MARKERS_SQL = f"""
WITH markers AS (
    SELECT node_x_id_val FROM stored_edges
    WHERE regexp_full_match(trim(substr(node_x_id_val, 3), ' '), '0+[.]?0*') AND substr(node_x_id_val, 3) <> '0'),
meant AS (SELECT node_y_id_val, max(edge_date) AS optout_date FROM stored_edges
          WHERE edge_type = 'merge' AND node_x_id_val IN (FROM markers) GROUP BY ALL)
SELECT node_y_id_val, optout_date,
       count(*) FILTER (last_seen <= optout_date AND node_x_id_val NOT IN (FROM markers)) AS exposed_links
FROM meant LEFT JOIN {active_links_sql()} USING (node_y_id_val) GROUP BY node_y_id_val, optout_date
"""


def optout_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far opt-outs would propagate if they were applied across linked cookies and devices."""
    return optouts.compute_optout_reach(read_table(spark, data_dir, "stored_edges"))
