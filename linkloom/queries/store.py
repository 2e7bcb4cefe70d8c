"""Data quality checks for the edge store, and maintenance jobs run against a working copy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import store_quality
from linkloom.operators.edges import (
    filter_dated_rows,
    derive_edges,
    filter_eligible_rows,
)
from linkloom.operators.optouts import apply_retention_policy
from linkloom.plans import maintenance
from linkloom.queries.common import (
    EDGE_KEY_SQL,
    FALSE_NODE_SQL,
    RUN_DATE,
    SETTLED_SQL,
    date_range_sql,
    edges_sql,
)
from linkloom.schema import EDGE_KEY
from linkloom.sources.edge_store import (
    INCREMENTAL_FOLDER,
    MAX_DETACH_FILES,
    TARGET_FILE_BYTES,
    EdgeStore,
)
from linkloom.sources.tables import read_table
from linkloom.sources.workspace import Workspace, materialize

KEEP_FROM = date(2024, 2, 15)


def _create_working_copy(
    edges: DataFrame, target_file_bytes: int = TARGET_FILE_BYTES
) -> tuple[EdgeStore, Workspace]:
    workspace = Workspace(edges.sparkSession, "store")
    store = EdgeStore(
        edges.sparkSession, workspace.path(INCREMENTAL_FOLDER), target_file_bytes
    )
    store.append(edges)
    return store, workspace


def _derive_run_edges(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    return derive_edges(
        filter_dated_rows(
            filter_eligible_rows(read_table(spark, data_dir, "feed_rows"), run_date)
        )
    )


def sor_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the edges through the store's partitioned CSV format, preserving their values."""
    store = EdgeStore(spark, Workspace(spark, "store").path(INCREMENTAL_FOLDER))
    store.append(
        read_table(spark, data_dir, "stored_edges"), max_detach_files=MAX_DETACH_FILES
    )
    return store.read()


SOR_SINK_ROUNDTRIP_SQL = """
SELECT * REPLACE (nullif(link_provider_custom_val, '') AS link_provider_custom_val) FROM stored_edges
"""


def sor_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the store's rows, links, individuals and nodes by date, edge type and node type."""
    return store_quality.compute_validation_counts(
        read_table(spark, data_dir, "stored_edges")
    )


SOR_VALIDATION_COUNTS_SQL = """
SELECT edge_date, edge_type, node_y_id_type, count(*) AS row_count,
       count(DISTINCT (node_x_id_val, node_y_id_val)) AS edge_count,
       count(DISTINCT node_x_id_val) AS individuals, count(DISTINCT node_y_id_val) AS nodes
FROM stored_edges GROUP BY ALL
"""


def edge_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose edge volume is far below or above the median of the previous seven days."""
    return store_quality.detect_volume_anomalies(
        read_table(spark, data_dir, "stored_edges")
    )


EDGE_VOLUME_ANOMALIES_SQL = f"""
WITH calendar AS (
    SELECT unnest(types) AS node_y_id_type, edge_date
    FROM (SELECT list(DISTINCT node_y_id_type) AS types, {date_range_sql("min(edge_date)", "max(edge_date)")} AS edge_date
          FROM stored_edges)),
daily AS (
    SELECT node_y_id_type, edge_date,
           count(DISTINCT (node_x_id_val, node_y_id_val)) FILTER (node_y_id_val IS NOT NULL) AS edge_count
    FROM calendar LEFT JOIN stored_edges USING (node_y_id_type, edge_date) GROUP BY ALL)
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN edge_count < baseline / 2 THEN 'low'
               WHEN edge_count > baseline * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM (SELECT *, CAST(if(count(*) OVER week = 7, median(edge_count) OVER week, NULL) AS BIGINT) AS baseline FROM daily
      WINDOW week AS (PARTITION BY node_y_id_type ORDER BY edge_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
"""


def sor_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored edges to repair: placeholders, households as devices, padded IDs, invalid codes and duplicates."""
    return store_quality.find_rule_violations(
        read_table(spark, data_dir, "stored_edges")
    )


SOR_RULE_VIOLATIONS_SQL = f"""
WITH edges AS (SELECT {EDGE_KEY_SQL}, substr(node_y_id_val, 3) AS bare, count(*) AS copies
               FROM stored_edges GROUP BY ALL)
SELECT * FROM (
    SELECT {EDGE_KEY_SQL}, unnest([
        if(bare = 'null' OR trim(bare, '0-') = '', 'placeholder_node', NULL),
        if(lower(bare) LIKE 'hy%' OR lower(bare) LIKE 'unmatched%', 'household_as_node', NULL),
        if(' ' IN (bare[1], bare[-1], node_x_id_val[1], node_x_id_val[-1]), 'padded_id', NULL),
        if(left(node_x_id_val, 2) <> 'LV' OR left(node_y_id_val, 2) NOT IN ('NM', 'MB'), 'wrong_prefix', NULL),
        if(edge_type <> if(node_x_id_val = 'LV0', 'detach', 'merge'), 'wrong_type', NULL),
        if(copies > 1, 'repeated', NULL)]) AS rule_name, copies
    FROM edges)
WHERE rule_name IS NOT NULL
"""


def sor_purge_false_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine edges whose node is a placeholder or a misclassified household ID, and return the remaining rows."""
    store, workspace = _create_working_copy(read_table(spark, data_dir, "stored_edges"))
    source_rows = read_table(spark, data_dir, "feed_rows").union(
        read_table(spark, data_dir, "refresh_rows")
    )
    maintenance.purge_false_nodes(
        store, source_rows, workspace.path("quarantine"), workspace
    )
    return store.read().select(*EDGE_KEY)


SOR_PURGE_FALSE_NODES_SQL = f"""
WITH sent AS (FROM feed_rows UNION ALL FROM refresh_rows),
stems AS (SELECT lower(left(unnest(string_split(household_id, '::')), 20)) FROM sent),
devices AS (SELECT unnest(string_split(device_id, '::')) FROM sent)
SELECT {EDGE_KEY_SQL} FROM (SELECT *, substr(node_y_id_val, 3) AS bare FROM stored_edges)
WHERE NOT {FALSE_NODE_SQL} AND NOT (
    (bare ILIKE 'hy%' OR bare ILIKE 'unmatched%') AND lower(left(bare, 20)) IN (FROM stems)
    AND bare NOT IN (FROM devices))
"""


def sor_append_idempotent(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append the run's edges idempotently, skipping those already stored, and return the added edges."""
    store, _ = _create_working_copy(read_table(spark, data_dir, "stored_edges"))
    return maintenance.append_missing(
        store, _derive_run_edges(spark, data_dir, run_date)
    ).select(*EDGE_KEY)


SOR_APPEND_IDEMPOTENT_SQL = f"""
SELECT {EDGE_KEY_SQL} FROM {edges_sql("feed_rows", SETTLED_SQL)} EXCEPT SELECT {EDGE_KEY_SQL} FROM stored_edges
"""


def sor_backfill_partitions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Overwrite only the partitions covered by pending files; report each partition's row count before and after."""
    store, workspace = _create_working_copy(read_table(spark, data_dir, "stored_edges"))
    replaced_partitions = maintenance.backfill(
        store, _derive_run_edges(spark, data_dir, run_date), workspace
    )
    return maintenance.build_partition_report(store, replaced_partitions)


SOR_BACKFILL_PARTITIONS_SQL = f"""
SELECT edge_date, edge_type, coalesce(kept, 0) AS rows_before, coalesce(derived, kept) AS rows_after,
       derived IS NOT NULL AS replaced
FROM (SELECT edge_date, edge_type, count(*) AS kept FROM stored_edges GROUP BY ALL)
FULL JOIN (SELECT edge_date, edge_type, count(*) AS derived FROM {edges_sql("feed_rows", SETTLED_SQL)} GROUP BY ALL)
USING (edge_date, edge_type)
"""


def sor_compaction(
    spark: SparkSession, data_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Deduplicate rows from retried runs, compact files to the target size, and count the removed rows."""
    store, workspace = _create_working_copy(
        read_table(spark, data_dir, "stored_edges"), target_file_bytes
    )
    return maintenance.compact(store, workspace)


SOR_COMPACTION_SQL = f"""
SELECT edge_date, edge_type, count(*) AS rows_before, count(DISTINCT edge) AS rows_after,
       rows_before - rows_after AS rows_removed
FROM ({SOR_SINK_ROUNDTRIP_SQL}) edge GROUP BY edge_date, edge_type
"""


def sor_retention(
    spark: SparkSession, data_dir: str, keep_from: date = KEEP_FROM
) -> DataFrame:
    """Write a store with the retention policy applied, preserving all active links and opt-outs."""
    store, _ = _create_working_copy(
        materialize(
            apply_retention_policy(
                read_table(spark, data_dir, "stored_edges"), keep_from
            )
        )
    )
    return store.read().select(*EDGE_KEY)


SOR_RETENTION_SQL = f"""
WITH old AS (SELECT * FROM stored_edges WHERE edge_date < DATE '{KEEP_FROM}')
SELECT {EDGE_KEY_SQL} FROM stored_edges WHERE edge_date >= DATE '{KEEP_FROM}'
UNION
SELECT {EDGE_KEY_SQL} FROM old WHERE edge_type = 'detach'
QUALIFY edge_date = max(edge_date) OVER (PARTITION BY node_y_id_val)
UNION
SELECT node_x_id_val, node_y_id_val, max(edge_date), 'merge' FROM old m
WHERE edge_type = 'merge' AND NOT EXISTS (
    SELECT 1 FROM old d
    WHERE d.edge_type = 'detach' AND d.node_y_id_val = m.node_y_id_val AND d.edge_date >= m.edge_date)
GROUP BY node_x_id_val, node_y_id_val
"""


def optout_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase each node's merge edges dated on or before its latest detach, and return the remaining rows."""
    store, workspace = _create_working_copy(read_table(spark, data_dir, "stored_edges"))
    maintenance.erase_opted_out(store, workspace.path("erasure_receipts"), workspace)
    return store.read().select(*EDGE_KEY)


OPTOUT_ERASURE_SQL = f"""
SELECT {EDGE_KEY_SQL} FROM stored_edges m
WHERE edge_type <> 'merge' OR NOT EXISTS (
    SELECT 1 FROM stored_edges d
    WHERE d.edge_type = 'detach' AND d.node_y_id_val = m.node_y_id_val AND d.edge_date >= m.edge_date)
"""
