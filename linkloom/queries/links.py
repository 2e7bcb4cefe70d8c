"""Queries on link state derived from merge and detach history, and the graph loads built on it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.operators import graph_stats, links
from linkloom.operators.edges import filter_through_date
from linkloom.plans.graph_load import LinkTable, export_graph, load_increment
from linkloom.queries.common import date_range_sql, active_links_sql
from linkloom.schema import EDGE_DATE
from linkloom.sources import filesystem
from linkloom.sources.audit_trail import AuditTrail
from linkloom.sources.result_tables import publish
from linkloom.sources.tables import read_table
from linkloom.sources.workspace import Workspace

LAST_LOADED = date(2024, 3, 3)
LAST_DAY_SQL = "(SELECT max(edge_date) FROM stored_edges)"


def live_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links that hold now: those merged after every detach of their node."""
    return links.get_active_links(read_table(spark, data_dir, "stored_edges"))


LIVE_LINKS_SQL = f"SELECT * FROM {active_links_sql()}"


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's validity periods (SCD Type 2) for point-in-time queries of the graph."""
    return links.build_link_periods(read_table(spark, data_dir, "stored_edges"))


LINK_HISTORY_SQL = """
SELECT node_x_id_val, node_y_id_val, min(edge_date) AS valid_from, valid_to, max(edge_date) AS last_seen,
       valid_to IS NULL AS is_current
FROM (SELECT *, (SELECT min(d.edge_date) FROM stored_edges d
                 WHERE d.edge_type = 'detach' AND d.node_y_id_val = m.node_y_id_val AND d.edge_date >= m.edge_date
                ) AS valid_to
      FROM stored_edges m WHERE edge_type = 'merge')
GROUP BY node_x_id_val, node_y_id_val, valid_to
"""


def node_current_owner(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the lookup table that resolves each cookie or device to one individual."""
    folder = folder or Workspace(spark, "owners").root
    return publish(
        links.resolve_current_owners(read_table(spark, data_dir, "stored_edges")),
        folder,
    )


NODE_CURRENT_OWNER_SQL = f"""
SELECT node_y_id_val, node_x_id_val AS owner_id, last_seen, count(*) OVER (PARTITION BY node_y_id_val) AS candidates,
       count(*) OVER (PARTITION BY node_y_id_val, last_seen) > 1 AS contested
FROM {active_links_sql()}
QUALIFY row_number() OVER (PARTITION BY node_y_id_val ORDER BY last_seen DESC, days_seen DESC, node_x_id_val) = 1
"""


def node_owner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which the vendor reassigned a cookie or device to a disjoint set of individuals."""
    return links.find_owner_changes(read_table(spark, data_dir, "stored_edges"))


NODE_OWNER_CHANGES_SQL = """
WITH days AS (SELECT node_y_id_val, edge_date, list(DISTINCT node_x_id_val) AS owners
              FROM stored_edges WHERE edge_type = 'merge' GROUP BY ALL),
paired AS (SELECT *, lag(edge_date) OVER node AS previous_date, lag(owners) OVER node AS previous_owners FROM days
           WINDOW node AS (PARTITION BY node_y_id_val ORDER BY edge_date))
SELECT node_y_id_val, edge_date, previous_date, list_min(previous_owners) AS old_owner, list_min(owners) AS new_owner,
       CAST(row_number() OVER (PARTITION BY node_y_id_val ORDER BY edge_date) AS INTEGER) AS change_number
FROM paired WHERE NOT list_has_any(owners, previous_owners)
"""


def graph_full_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the active graph to vertex and relationship files as an audited load, and return the vertices."""
    folder = folder or Workspace(spark, "graph-export").root
    audit_trail = AuditTrail(spark, filesystem.join(folder, "audit"))
    edges = read_table(spark, data_dir, "stored_edges")
    return export_graph(edges, data_dir, filesystem.join(folder, "graph"), audit_trail)


GRAPH_FULL_EXPORT_SQL = f"""
SELECT 'X' AS side, node_x_id_val AS vertex_id, 'INDL' AS vertex_type, count(*) AS degree FROM {active_links_sql()} GROUP BY ALL
UNION ALL
SELECT 'Y', node_y_id_val, vertex_type, count(*)
FROM {active_links_sql()} JOIN (SELECT node_y_id_val, min(node_y_id_type) AS vertex_type FROM stored_edges GROUP BY ALL)
USING (node_y_id_val) GROUP BY ALL
"""


def graph_incremental_upsert(
    spark: SparkSession, data_dir: str, last_loaded: date = LAST_LOADED
) -> DataFrame:
    """Build the link table as of ``last_loaded``, apply later edges incrementally, and return the changes."""
    edges = read_table(spark, data_dir, "stored_edges")
    workspace = Workspace(spark, "graph-upsert")
    link_table = LinkTable(spark, workspace.path("graph"))
    link_table.rebuild(filter_through_date(edges, last_loaded))
    new_edges = edges.filter(col(EDGE_DATE) > last_loaded)
    return load_increment(
        link_table, new_edges, data_dir, AuditTrail(spark, workspace.path("audit"))
    )


GRAPH_INCREMENTAL_UPSERT_SQL = f"""
SELECT node_x_id_val, node_y_id_val,
       CASE WHEN a.last_seen IS NULL THEN 'insert' WHEN b.last_seen IS NULL THEN 'delete' ELSE 'update' END AS action,
       a.last_seen AS old_last_seen, b.last_seen AS new_last_seen
FROM {active_links_sql(f"edge_date <= DATE '{LAST_LOADED}'")} a FULL JOIN {active_links_sql()} b USING (node_x_id_val, node_y_id_val)
WHERE a.last_seen IS DISTINCT FROM b.last_seen
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution: nodes per individual, and individuals per cookie or device."""
    return graph_stats.compute_degree_distribution(
        read_table(spark, data_dir, "stored_edges")
    )


DEGREE_DISTRIBUTION_SQL = f"""
WITH degrees AS (
    SELECT 'INDL' AS vertex_type, count(*) AS degree FROM {active_links_sql()} GROUP BY node_x_id_val
    UNION ALL
    SELECT if(starts_with(node_y_id_val, 'NM'), 'COOKIE', 'DEVICE'), count(*) FROM {active_links_sql()} GROUP BY node_y_id_val)
SELECT vertex_type, degree, count(*) AS vertices, cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY vertex_type ORDER BY degree) AS cumulative_share FROM degrees)
GROUP BY ALL
"""


def daily_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active links, links gained and links lost per day."""
    return graph_stats.compute_daily_graph_size(
        read_table(spark, data_dir, "stored_edges")
    )


DAILY_GRAPH_SIZE_SQL = f"""
WITH calendar AS (SELECT {date_range_sql("min(edge_date)", "max(edge_date)")} AS as_of_date FROM stored_edges),
live AS (
    SELECT DISTINCT as_of_date, node_x_id_val, node_y_id_val
    FROM calendar JOIN stored_edges m ON edge_date <= as_of_date
    WHERE edge_type = 'merge' AND NOT EXISTS (
        SELECT 1 FROM stored_edges d WHERE d.edge_type = 'detach' AND d.node_y_id_val = m.node_y_id_val
                                       AND d.edge_date BETWEEN m.edge_date AND as_of_date)),
compared AS (
    SELECT as_of_date, today, yesterday FROM (SELECT *, true AS today FROM live)
    FULL JOIN (SELECT * REPLACE (as_of_date + 1 AS as_of_date), true AS yesterday FROM live)
    USING (as_of_date, node_x_id_val, node_y_id_val))
SELECT as_of_date, count(today) AS live_count, count(today) FILTER (yesterday IS NULL) AS links_gained,
       count(yesterday) FILTER (today IS NULL) AS links_lost
FROM calendar LEFT JOIN compared USING (as_of_date) GROUP BY as_of_date
"""


def node_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of cookies and devices, grouped into cohorts by the week they first appeared."""
    return graph_stats.compute_cohort_retention(
        read_table(spark, data_dir, "stored_edges")
    )


NODE_COHORT_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT node_y_id_type, node_y_id_val, CAST(date_trunc('week', edge_date) AS DATE) AS week
               FROM stored_edges WHERE edge_type = 'merge'),
placed AS (SELECT *, min(week) OVER (PARTITION BY node_y_id_type, node_y_id_val) AS cohort_week FROM weeks),
sized AS (SELECT *, count(DISTINCT node_y_id_val) OVER (PARTITION BY node_y_id_type, cohort_week) AS cohort_nodes
          FROM placed)
SELECT node_y_id_type, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later,
       count(*) AS active_nodes, cohort_nodes, count(*) / cohort_nodes AS retention
FROM sized GROUP BY node_y_id_type, cohort_week, week, cohort_nodes
"""


def stale_links(spark: SparkSession, data_dir: str, percentage: int = 99) -> DataFrame:
    """Find active links that have not been seen for longer than the given percentile of resend gaps."""
    return graph_stats.find_stale_links(
        read_table(spark, data_dir, "stored_edges"), percentage
    )


STALE_LINKS_SQL = f"""
WITH gaps AS (
    SELECT starts_with(node_y_id_val, 'NM') AS cookie,
           edge_date - lag(edge_date) OVER (PARTITION BY node_x_id_val, node_y_id_val ORDER BY edge_date) AS gap
    FROM stored_edges WHERE edge_type = 'merge' QUALIFY gap > 0),
limits AS (SELECT cookie, list(gap ORDER BY gap)[(count(*) * 99 + 99) // 100] AS days FROM gaps GROUP BY cookie)
SELECT node_x_id_val, node_y_id_val, last_seen, CAST({LAST_DAY_SQL} - last_seen AS INTEGER) AS silent_days,
       CAST(days AS INTEGER) AS expiry_days
FROM {active_links_sql()} JOIN limits ON cookie = starts_with(node_y_id_val, 'NM') WHERE {LAST_DAY_SQL} - last_seen > days
"""


def link_lifetime_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of time to opt-out for cookie and device links."""
    return graph_stats.compute_survival_curve(
        read_table(spark, data_dir, "stored_edges")
    )


LINK_LIFETIME_CURVE_SQL = f"""
WITH periods AS (
    SELECT if(starts_with(node_y_id_val, 'NM'), 'COOKIE', 'DEVICE') AS node_y_id_type, is_current,
           CAST(coalesce(valid_to, {LAST_DAY_SQL}) - valid_from AS INTEGER) AS reached
    FROM ({LINK_HISTORY_SQL}))
SELECT *, product(1 - cut / at_risk) OVER (PARTITION BY node_y_id_type ORDER BY age_days) AS survival
FROM (SELECT node_y_id_type, age_days, count(*) AS at_risk,
             count(*) FILTER (reached = age_days AND NOT is_current) AS cut
      FROM (SELECT DISTINCT node_y_id_type, reached AS age_days FROM periods) JOIN periods USING (node_y_id_type)
      WHERE reached >= age_days GROUP BY node_y_id_type, age_days)
"""
