"""Queries on the staged feed: profiling, duplicate detection and comparison with the edge store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linkloom.operators import feed_quality
from linkloom.operators.edges import filter_eligible_rows
from linkloom.plans.side_outputs import bucket_by_individual, ingest_clean
from linkloom.queries.common import (
    RUN_DATE,
    SETTLED_SQL,
    edges_sql,
    nodes_sql,
    provenance_sql,
)
from linkloom.schema import EDGE_KEY
from linkloom.sources import filesystem
from linkloom.sources.edge_store import INCREMENTAL_FOLDER, EdgeStore
from linkloom.sources.tables import read_table
from linkloom.sources.workspace import Workspace


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's record counts from source rows to edges, including records that a run drops silently."""
    return feed_quality.compute_ingest_funnel(read_table(spark, data_dir, "feed_rows"))


INGEST_FUNNEL_SQL = f"""
WITH files AS (
    SELECT file_path, count(*) AS source_rows,
           count(*) FILTER (household_id = 'UNMATCHED' AND coalesce(device_id, '') = '') AS rows_without_node
    FROM feed_rows GROUP BY file_path),
nodes AS (SELECT *, node_y_id_type = 'HOUSEH' AS home, NOT home AND node_x_id_val IS NOT NULL AS kept
          FROM {nodes_sql("feed_rows")})
SELECT file_path, source_rows, rows_without_node, count(node) AS node_count,
       count(*) FILTER (home) AS household_nodes, count(*) FILTER (NOT home AND NOT kept) AS orphan_nodes,
       count(*) FILTER (kept) - count(DISTINCT (individual_id, node)) FILTER (kept) AS repeated_nodes,
       count(DISTINCT (individual_id, node)) FILTER (kept) AS edge_count,
       count(DISTINCT node) FILTER (kept AND individual_id = '0') AS detach_edges
FROM files LEFT JOIN nodes USING (file_path) GROUP BY file_path, source_rows, rows_without_node
"""


def feed_id_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three ID fields per dataset to detect drift in formats or match rates."""
    return feed_quality.profile_id_formats(read_table(spark, data_dir, "feed_rows"))


FEED_ID_PROFILE_SQL = f"""
WITH fields AS (
    SELECT coalesce(dataset, '') AS dataset, unnest(['device_id', 'individual_id', 'household_id']) AS field_name,
           unnest([nullif(device_id, ''), nullif(individual_id, ''), nullif(household_id, '')]) AS id
    FROM {provenance_sql("feed_rows")})
SELECT dataset, field_name,
       CASE WHEN id IS NULL THEN 'missing'
            WHEN (field_name, id) IN (('individual_id', '0'), ('household_id', 'UNMATCHED')) THEN 'sentinel'
            WHEN contains(id, '::') THEN 'joined'
            WHEN length(id) = 49 AND starts_with(id, 'hY') THEN 'household'
            WHEN NOT regexp_full_match(id, '[A-Za-z0-9_-]+') THEN 'odd_characters'
            ELSE 'plain' END AS shape,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY dataset, field_name) AS share,
       count(DISTINCT id) AS distinct_values, CAST(coalesce(min(length(id)), 0) AS INTEGER) AS min_length,
       CAST(coalesce(max(length(id)), 0) AS INTEGER) AS max_length
FROM fields GROUP BY 1, 2, 3
"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered files whose rows are all contained in another file."""
    return feed_quality.find_redelivered_files(read_table(spark, data_dir, "feed_rows"))


REDELIVERED_FILES_SQL = """
WITH content AS (SELECT DISTINCT file_path, to_json([device_id, individual_id, household_id]) AS ids FROM feed_rows),
sized AS (SELECT *, count(*) OVER (PARTITION BY file_path) AS size FROM content)
SELECT a.file_path, b.file_path AS contained_in, a.size AS shared_rows, b.size - a.size AS extra_rows,
       a.size = b.size AS identical
FROM sized a JOIN sized b ON a.ids = b.ids AND a.file_path <> b.file_path
GROUP BY a.file_path, b.file_path, a.size, b.size HAVING count(*) = a.size
"""


def file_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the merges and opt-outs unique to each file, which would be lost if the file were removed."""
    return feed_quality.compute_file_contribution(
        read_table(spark, data_dir, "feed_rows")
    )


FILE_CONTRIBUTION_SQL = f"""
WITH edges AS (SELECT DISTINCT file_path, file_date, node_x_id_val, node_y_id_val FROM {nodes_sql("feed_rows")}
               WHERE node_y_id_type <> 'HOUSEH' AND node_x_id_val IS NOT NULL AND file_date IS NOT NULL)
SELECT file_path, count(*) AS edge_count, count(*) FILTER (files = 1 AND node_x_id_val <> 'LV0') AS sole_merges,
       count(*) FILTER (files = 1 AND node_x_id_val = 'LV0') AS sole_detaches
FROM (SELECT *, count(*) OVER (PARTITION BY file_date, node_x_id_val, node_y_id_val) AS files FROM edges)
GROUP BY file_path
"""


def feed_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the staged feed with the store and count known links, new links of known nodes and new nodes per date."""
    return feed_quality.compute_edge_novelty(
        read_table(spark, data_dir, "feed_rows"),
        read_table(spark, data_dir, "stored_edges"),
    )


FEED_NOVELTY_SQL = f"""
WITH known AS (SELECT * FROM stored_edges WHERE edge_type = 'merge'),
judged AS (
    SELECT edge_date, node_y_id_val IN (SELECT node_y_id_val FROM known) AS known_node,
           EXISTS (SELECT 1 FROM known k WHERE k.node_x_id_val = e.node_x_id_val
                                           AND k.node_y_id_val = e.node_y_id_val) AS known_link
    FROM {edges_sql("feed_rows")} e WHERE edge_type = 'merge')
SELECT edge_date, count(*) AS link_count, count(*) FILTER (known_link) AS known_links,
       count(*) FILTER (known_node AND NOT known_link) AS new_links, count(*) FILTER (NOT known_node) AS new_nodes
FROM judged GROUP BY edge_date
"""


def sor_incremental_clean(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Write the run's edges without spurious nodes from missing IDs or invalid households; quarantine unusable rows."""
    folder = folder or Workspace(spark, "clean-ingest").root
    store = EdgeStore(spark, filesystem.join(folder, INCREMENTAL_FOLDER))
    eligible_rows = filter_eligible_rows(
        read_table(spark, data_dir, "feed_rows"), run_date
    )
    ingest_clean(eligible_rows, store, filesystem.join(folder, "quarantine"))
    return store.read().select(*EDGE_KEY)


SOR_INCREMENTAL_CLEAN_SQL = f"""
SELECT DISTINCT 'LV' || individual_id AS node_x_id_val, if(dataset = 'Cookie', 'NM', 'MB') || node AS node_y_id_val,
       file_date AS edge_date, if(individual_id = '0', 'detach', 'merge') AS edge_type
FROM (SELECT *, unnest(string_split(device_id, '::')) AS node FROM {provenance_sql("feed_rows")})
WHERE {SETTLED_SQL} AND file_date IS NOT NULL AND individual_id <> '' AND node NOT IN ('', 'null')
  AND NOT (length(node) = 49 AND starts_with(node, 'hY'))
"""


def individual_colocation(
    spark: SparkSession, data_dir: str, buckets: int = 100, folder: str | None = None
) -> DataFrame:
    """Write the feed bucketed by individual, and count the written rows per individual and bucket."""
    folder = folder or Workspace(spark, "buckets").root
    bucketed = bucket_by_individual(
        read_table(spark, data_dir, "feed_rows"), folder, buckets
    )
    return (
        bucketed.fillna("", "individual_id")
        .groupBy("individual_id", "bucket")
        .agg(count("*").alias("row_count"))
    )
