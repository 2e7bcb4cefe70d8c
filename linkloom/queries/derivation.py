"""Queries for each step of the nightly edge derivation, used to trace lineage and debug missing edges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from linkloom.functions import ids
from linkloom.operators import edges
from linkloom.queries.common import (
    RUN_DATE,
    SETTLED_SQL,
    edges_sql,
    nodes_sql,
    provenance_sql,
)
from linkloom.schema import (
    DETACH,
    EDGE_DATE,
    EDGE_TYPE,
    FEED_ROWS_SCHEMA,
    INDIVIDUAL,
    MERGE,
    NODE,
    NODE_TYPE,
)
from linkloom.sources.tables import read_table

NODE_COLUMNS = [
    "file_path",
    INDIVIDUAL,
    "link_provider_custom_val",
    "node_y_provider",
    NODE,
    NODE_TYPE,
]


def provenance_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows with the file type, dataset and date parsed from the file path."""
    return edges.with_provenance(read_table(spark, data_dir, "feed_rows"))


PROVENANCE_PARSE_SQL = f"SELECT * FROM {provenance_sql('feed_rows')}"


def household_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each feed row's device and household IDs into the string that is later split into nodes."""
    concatenated_ids = ids.concat_ids(col("device_id"), col("household_id"))
    return read_table(spark, data_dir, "feed_rows").withColumn(
        "joined_ids", concatenated_ids
    )


HOUSEHOLD_CONCAT_SQL = """
SELECT *, CASE WHEN household_id = 'UNMATCHED' THEN nullif(device_id, '')
               ELSE coalesce(nullif(device_id, ''), 'null') || '::' || coalesce(nullif(household_id, ''), 'null')
          END AS joined_ids
FROM feed_rows
"""


def node_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each feed row into one row per node."""
    return edges.explode_nodes(read_table(spark, data_dir, "feed_rows"))


NODE_EXPLODE_SQL = (
    f"SELECT {', '.join(FEED_ROWS_SCHEMA.names)}, node FROM {nodes_sql('feed_rows')}"
)


def _read_classified_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges.classify_nodes(edges.explode_nodes(provenance_parse(spark, data_dir)))


def node_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's cookie, device and household nodes with types and qualified IDs, before filtering."""
    return _read_classified_nodes(spark, data_dir).select(*NODE_COLUMNS)


NODE_CLASSIFY_SQL = f"SELECT {', '.join(NODE_COLUMNS)} FROM {nodes_sql('feed_rows')}"


def household_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classified nodes, excluding households."""
    return edges.drop_households(_read_classified_nodes(spark, data_dir)).select(
        *NODE_COLUMNS
    )


HOUSEHOLD_FILTER_SQL = f"{NODE_CLASSIFY_SQL} WHERE node_y_id_type <> 'HOUSEH'"


def node_qualify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all nodes to the edge store schema with provider codes and types, keeping duplicates and households."""
    nodes = _read_classified_nodes(spark, data_dir).withColumns(
        {EDGE_DATE: col("file_date"), EDGE_TYPE: lit(None)}
    )
    return edges.to_store_schema(nodes).drop(EDGE_TYPE)


NODE_QUALIFY_SQL = f"""
SELECT 'LV' AS node_x_provider, node_x_id_val, 'INDL' AS node_x_id_type, 'LV' AS link_provider,
       'DT' AS link_provider_type, link_provider_custom_val, node_y_provider, node_y_id_val, node_y_id_type,
       file_date AS edge_date
FROM {nodes_sql("feed_rows")}
"""


def _read_eligible_rows(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    return edges.filter_dated_rows(
        edges.filter_eligible_rows(read_table(spark, data_dir, "feed_rows"), run_date)
    )


def link_distinct(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the distinct edges the run would append, without modifying staging, the edge store or the audit trail."""
    return edges.to_store_schema(
        edges.derive_edges(_read_eligible_rows(spark, data_dir, run_date))
    )


LINK_DISTINCT_SQL = f"SELECT * FROM {edges_sql('feed_rows', SETTLED_SQL)}"


def merge_links(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the run's merge edges, which add links."""
    return edges.filter_merges(link_distinct(spark, data_dir, run_date))


MERGE_LINKS_SQL = f"{LINK_DISTINCT_SQL} WHERE node_x_id_val <> 'LV0'"


def optout_detach(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the run's detach edges, which record node opt-outs."""
    return edges.filter_detaches(link_distinct(spark, data_dir, run_date))


OPTOUT_DETACH_SQL = f"{LINK_DISTINCT_SQL} WHERE node_x_id_val = 'LV0'"


def branch_nonempty(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report whether the run would write a merge partition and a detach partition for each edge date."""
    edge_type = ids.edge_type(col(INDIVIDUAL))
    return (
        edges.extract_device_links(_read_eligible_rows(spark, data_dir, run_date))
        .groupBy(col("file_date").alias(EDGE_DATE))
        .agg(
            bool_or(edge_type == MERGE).alias("has_merges"),
            bool_or(edge_type == DETACH).alias("has_detaches"),
        )
    )


BRANCH_NONEMPTY_SQL = f"""
SELECT edge_date, bool_or(edge_type = 'merge') AS has_merges, bool_or(edge_type = 'detach') AS has_detaches
FROM ({LINK_DISTINCT_SQL}) GROUP BY edge_date
"""
