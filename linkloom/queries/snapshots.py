"""Queries over the vendor's full snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import snapshots
from linkloom.operators.edges import (
    links_to_edges,
    filter_dated_rows,
    extract_device_links,
    filter_eligible_rows,
)
from linkloom.plans.graph_load import LinkTable, load_rebased
from linkloom.plans.refresh import refresh, read_refreshed_edges
from linkloom.queries.common import (
    EDGE_KEY_SQL,
    RUN_DATE,
    SETTLED_SQL,
    edges_sql,
    active_links_sql,
    provenance_sql,
)
from linkloom.schema import EDGE_KEY, LINK_KEY, NODE_TYPE, PARTITION_COLUMNS
from linkloom.sources import filesystem
from linkloom.sources.audit_trail import AuditTrail
from linkloom.sources.tables import read_table
from linkloom.sources.workspace import Workspace

NEWEST_DATE_SQL = f"(SELECT max(file_date) FROM {provenance_sql('refresh_rows')})"


def sor_full_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the full edge set from the latest snapshot in an audited run and return the written edges."""
    folder = folder or Workspace(spark, "refresh").root
    destination = filesystem.join(folder, "sor")
    audit_trail = AuditTrail(spark, filesystem.join(folder, "audit"))
    refresh(read_table(spark, data_dir, "refresh_rows"), destination, audit_trail)
    return read_refreshed_edges(spark, destination).select(
        *LINK_KEY, NODE_TYPE, *PARTITION_COLUMNS
    )


SOR_FULL_REFRESH_SQL = f"""
SELECT node_x_id_val, node_y_id_val, node_y_id_type, edge_date, edge_type
FROM {edges_sql("refresh_rows")} WHERE edge_date = {NEWEST_DATE_SQL}
"""


def refresh_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices added, removed, opted out or relinked between the two latest snapshots."""
    return snapshots.diff_latest_snapshots(read_table(spark, data_dir, "refresh_rows"))


REFRESH_SNAPSHOT_DIFF_SQL = f"""
WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY file_date DESC) AS age
              FROM {provenance_sql("refresh_rows")} WHERE file_date IS NOT NULL),
sets AS (
    SELECT dataset, device_id, coalesce(list_sort(list(DISTINCT individual_id) FILTER (age = 2)), []) AS earlier,
           coalesce(list_sort(list(DISTINCT individual_id) FILTER (age = 1)), []) AS later
    FROM aged WHERE dataset IS NOT NULL AND device_id <> '' AND individual_id <> '' GROUP BY ALL)
SELECT dataset, device_id,
       CASE WHEN list_contains(later, '0') AND NOT list_contains(earlier, '0') THEN 'opted_out'
            WHEN earlier = [] THEN 'added' WHEN later = [] THEN 'removed' ELSE 'relinked' END AS change_kind,
       len(earlier) AS old_individuals, len(later) AS new_individuals
FROM sets WHERE earlier <> later
"""


def refresh_store_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that differ between the incremental store and the latest snapshot."""
    refresh_rows = read_table(spark, data_dir, "refresh_rows")
    stored_edges = read_table(spark, data_dir, "stored_edges")
    return snapshots.find_store_drift(refresh_rows, stored_edges)


REFRESH_STORE_DRIFT_SQL = f"""
WITH live AS (SELECT node_x_id_val, node_y_id_val FROM {active_links_sql(f"edge_date <= {NEWEST_DATE_SQL}")}),
reported AS (SELECT node_x_id_val, node_y_id_val FROM ({SOR_FULL_REFRESH_SQL}) WHERE edge_type = 'merge'),
detached AS (SELECT node_y_id_val FROM stored_edges WHERE edge_type = 'detach' AND edge_date <= {NEWEST_DATE_SQL})
SELECT *, 'stale_in_store' AS drift FROM (FROM live EXCEPT FROM reported)
UNION ALL
SELECT *, if(node_y_id_val IN (FROM detached), 'opted_out_in_store', 'missing_in_store')
FROM (FROM reported EXCEPT FROM live)
"""


def refresh_repair_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's merges and opt-outs that are missing from the store, ready to append."""
    refresh_rows = read_table(spark, data_dir, "refresh_rows")
    stored_edges = read_table(spark, data_dir, "stored_edges")
    return snapshots.derive_repair_edges(refresh_rows, stored_edges)


REFRESH_REPAIR_EDGES_SQL = f"""
WITH history AS (SELECT * FROM stored_edges WHERE edge_date <= {NEWEST_DATE_SQL}),
detached AS (SELECT node_y_id_val FROM history WHERE edge_type = 'detach'),
linked AS (SELECT node_y_id_val FROM {active_links_sql(f"edge_date <= {NEWEST_DATE_SQL}")})
SELECT {EDGE_KEY_SQL} FROM ({SOR_FULL_REFRESH_SQL})
ANTI JOIN (FROM history WHERE edge_type = 'merge') USING (node_x_id_val, node_y_id_val, edge_type)
WHERE node_y_id_val NOT IN (FROM detached) OR (edge_type = 'detach' AND node_y_id_val IN (FROM linked))
"""


def graph_rebase_on_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Rebuild the link table from the latest snapshot and later increments in an audited load, and return it."""
    folder = folder or Workspace(spark, "graph-rebase").root
    refresh_rows = read_table(spark, data_dir, "refresh_rows")
    feed_rows = read_table(spark, data_dir, "feed_rows")
    (snapshot_date,) = snapshots.get_latest_snapshot_dates(refresh_rows, 1)
    snapshot_edges = links_to_edges(
        extract_device_links(snapshots.get_snapshot_rows(refresh_rows, snapshot_date))
    )
    pending_edges = links_to_edges(
        extract_device_links(
            filter_dated_rows(filter_eligible_rows(feed_rows, run_date))
        )
    )
    incremental_edges = (
        read_table(spark, data_dir, "stored_edges")
        .select(*EDGE_KEY)
        .unionByName(pending_edges)
    )
    link_table = LinkTable(spark, f"{folder}/graph")
    audit_trail = AuditTrail(spark, f"{folder}/audit")
    return load_rebased(
        link_table,
        snapshot_edges,
        snapshot_date,
        incremental_edges,
        data_dir,
        audit_trail,
    )


GRAPH_REBASE_ON_REFRESH_SQL = f"""
WITH known AS (
    SELECT {EDGE_KEY_SQL}, true AS reported FROM ({SOR_FULL_REFRESH_SQL})
    UNION ALL SELECT {EDGE_KEY_SQL}, false FROM stored_edges
    UNION ALL SELECT {EDGE_KEY_SQL}, false FROM {edges_sql("feed_rows", SETTLED_SQL)}),
cuts AS (SELECT node_y_id_val, max(edge_date) AS cut FROM known WHERE edge_type = 'detach' GROUP BY ALL)
SELECT node_x_id_val, node_y_id_val, bool_or(reported) AS in_snapshot, max(edge_date) AS last_seen
FROM known LEFT JOIN cuts USING (node_y_id_val) WHERE edge_type = 'merge' GROUP BY node_x_id_val, node_y_id_val
HAVING bool_or(reported OR coalesce(edge_date > {NEWEST_DATE_SQL}, true))
   AND bool_or(cut IS NULL OR (NOT reported AND edge_date > cut))
"""
