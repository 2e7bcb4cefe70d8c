"""Default run date and SQL fragments shared across queries."""

from datetime import date, datetime

from linkloom.operators.deliveries import RUN_TIME

RUN_DATE = date(2024, 3, 25)
RUN_START = datetime.combine(RUN_DATE, RUN_TIME)

SETTLED_SQL = f"NOT contains(file_path, '{RUN_DATE:%Y%m%d}')"
TAKEN_SQL = f"starts_with(file_path, 'staging/') AND {SETTLED_SQL}"
PERSON_SQL = "individual_id NOT IN ('', '0')"
HOUSED_SQL = "(length(household_id) = 49 AND starts_with(household_id, 'hY'))"
EDGE_KEY_SQL = "node_x_id_val, node_y_id_val, edge_date, edge_type"
FALSE_NODE_SQL = """(
    substr(node_y_id_val, 3) = 'null' OR trim(substr(node_y_id_val, 3), '0-') = ''
    OR trim(substr(node_y_id_val, 3), ' ') ILIKE 'unmatched')"""


def provenance_sql(table: str) -> str:
    """Build a subquery that adds ``file_type``, ``dataset`` and ``file_date`` to the table's rows."""
    return f"""(
    SELECT * EXCLUDE (tokens), tokens[-4] AS file_type, tokens[-3] AS dataset,
           CASE WHEN regexp_full_match(tokens[-2], '[0-9]{{8}}') AND tokens[-2] >= '0001'
                THEN CAST(try_strptime(tokens[-2], '%Y%m%d') AS DATE) END AS file_date
    FROM (SELECT *, string_split(rtrim(file_path, '_'), '_') AS tokens FROM {table}))"""


def nodes_sql(table: str) -> str:
    """Build a subquery that explodes the table into one row per node, with its type and provider-prefixed ID."""
    return f"""(
    SELECT *, 'LV' || nullif(individual_id, '') AS node_x_id_val,
           left(nullif(individual_id, ''), 2) AS link_provider_custom_val,
           CASE WHEN length(node) = 49 AND starts_with(node, 'hY') THEN 'HOUSEH'
                WHEN dataset = 'Cookie' THEN 'COOKIE' ELSE 'DEVICE' END AS node_y_id_type,
           CASE node_y_id_type WHEN 'HOUSEH' THEN 'LV' WHEN 'COOKIE' THEN 'NM' ELSE 'MB' END AS node_y_provider,
           node_y_provider || node AS node_y_id_val
    FROM (SELECT *, unnest(string_split(
              CASE WHEN household_id = 'UNMATCHED' THEN nullif(device_id, '')
                   ELSE coalesce(nullif(device_id, ''), 'null') || '::' || coalesce(nullif(household_id, ''), 'null')
              END, '::')) AS node
          FROM {provenance_sql(table)}))"""


def edges_sql(table: str, condition: str = "true") -> str:
    """Build a subquery of distinct edges, with all eleven columns, from dated rows matching ``condition``."""
    return f"""(
    SELECT DISTINCT 'LV' AS node_x_provider, node_x_id_val, 'INDL' AS node_x_id_type, 'LV' AS link_provider,
           'DT' AS link_provider_type, link_provider_custom_val, node_y_provider, node_y_id_val, node_y_id_type,
           file_date AS edge_date, if(individual_id = '0', 'detach', 'merge') AS edge_type
    FROM {nodes_sql(table)}
    WHERE node_y_id_type <> 'HOUSEH' AND node_x_id_val IS NOT NULL AND file_date IS NOT NULL AND {condition})"""


def active_links_sql(condition: str = "true", table: str = "stored_edges") -> str:
    """Build a subquery of active links from the stored edges matching ``condition``."""
    return f"""(
    WITH history AS (SELECT * FROM {table} WHERE {condition})
    SELECT node_x_id_val, node_y_id_val, min(edge_date) AS first_seen, max(edge_date) AS last_seen,
           count(DISTINCT edge_date) AS days_seen
    FROM history m
    WHERE edge_type = 'merge' AND NOT EXISTS (
        SELECT 1 FROM history d
        WHERE d.edge_type = 'detach' AND d.node_y_id_val = m.node_y_id_val AND d.edge_date >= m.edge_date)
    GROUP BY node_x_id_val, node_y_id_val)"""


def date_range_sql(start_date: str, end_date: str) -> str:
    """Build a SELECT expression that yields one row per day from ``start_date`` to ``end_date``, inclusive."""
    return f"CAST(unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY)) AS DATE)"
