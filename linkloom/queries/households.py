"""Queries on household edges, membership and moves."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import households
from linkloom.operators.edges import filter_eligible_rows
from linkloom.plans.side_outputs import append_household_edges
from linkloom.queries.common import (
    HOUSED_SQL,
    PERSON_SQL,
    RUN_DATE,
    SETTLED_SQL,
    nodes_sql,
    provenance_sql,
)
from linkloom.sources.tables import read_table
from linkloom.sources.workspace import Workspace


def household_edges(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Write the individual-to-household edges that the nightly job drops, separately from the device edge store."""
    folder = folder or Workspace(spark, "households").root
    eligible_rows = filter_eligible_rows(
        read_table(spark, data_dir, "feed_rows"), run_date
    )
    return append_household_edges(eligible_rows, folder)


HOUSEHOLD_EDGES_SQL = f"""
SELECT DISTINCT node_x_id_val, link_provider_custom_val, node_y_id_val, node_y_id_type, file_date AS edge_date
FROM {nodes_sql("feed_rows")}
WHERE node_y_id_type = 'HOUSEH' AND file_date IS NOT NULL AND {PERSON_SQL} AND {SETTLED_SQL}
"""


def household_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members, devices, shared devices and opted-out devices in each household."""
    return households.build_household_profiles(read_table(spark, data_dir, "feed_rows"))


HOUSEHOLD_PROFILES_SQL = f"""
WITH members AS (
    SELECT household_id, individual_id, nullif(device_id, '') AS device,
           count(DISTINCT individual_id) OVER (PARTITION BY household_id, device_id) > 1 AS shared,
           device_id IN (SELECT device_id FROM feed_rows WHERE individual_id = '0') AS opted_out
    FROM feed_rows WHERE {PERSON_SQL} AND {HOUSED_SQL})
SELECT household_id, count(DISTINCT individual_id) AS individuals, count(DISTINCT device) AS devices,
       count(DISTINCT device) FILTER (shared) AS shared_devices,
       count(DISTINCT device) FILTER (opted_out) AS opted_out_devices
FROM members GROUP BY household_id
"""


def household_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individuals who changed household, across the full snapshots and the incremental files."""
    all_rows = read_table(spark, data_dir, "refresh_rows").unionByName(
        read_table(spark, data_dir, "feed_rows")
    )
    return households.find_household_moves(all_rows)


HOUSEHOLD_MOVES_SQL = f"""
WITH daily AS (
    SELECT individual_id, file_date, household_id FROM {provenance_sql("(FROM refresh_rows UNION ALL FROM feed_rows)")}
    WHERE file_date IS NOT NULL AND {PERSON_SQL} AND {HOUSED_SQL} GROUP BY individual_id, file_date, household_id
    QUALIFY row_number() OVER (PARTITION BY individual_id, file_date ORDER BY count(*) DESC, household_id) = 1)
SELECT individual_id, file_date AS moved_on, lag(file_date) OVER person AS previous_date,
       lag(household_id) OVER person AS old_household, household_id AS new_household
FROM daily WINDOW person AS (PARTITION BY individual_id ORDER BY file_date) QUALIFY old_household <> new_household
"""


def household_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer households for unmatched individuals from the low-degree devices they share with matched individuals."""
    return households.infer_households(read_table(spark, data_dir, "feed_rows"))


HOUSEHOLD_INFERENCE_SQL = f"""
WITH people AS (SELECT * FROM feed_rows WHERE {PERSON_SQL}),
housed AS (SELECT * FROM people WHERE {HOUSED_SQL}),
private AS (SELECT device_id FROM people WHERE device_id <> '' GROUP BY ALL HAVING count(DISTINCT individual_id) <= 10),
ballots AS (
    SELECT p.individual_id, h.household_id, count(DISTINCT device_id) AS votes
    FROM people p JOIN private USING (device_id) JOIN housed h USING (device_id)
    WHERE p.individual_id NOT IN (SELECT individual_id FROM housed) GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY individual_id) AS candidates FROM ballots
QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY votes DESC, household_id) = 1
"""
