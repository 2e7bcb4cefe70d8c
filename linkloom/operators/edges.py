"""Derive edges from feed rows.

Transformations use a narrow edge schema (individual, node, date, action). The store's other seven columns
can be derived from these, so :func:`to_store_schema` adds them only at write time.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, exists, explode, lit, when

from linkloom.functions import ids, paths
from linkloom.functions.columns import first_matching_label
from linkloom.schema import (
    DETACH,
    EDGE_DATE,
    EDGE_TYPE,
    EDGES_SCHEMA,
    FEED_ROWS_SCHEMA,
    INDIVIDUAL,
    INDIVIDUAL_TYPE,
    LINK_KEY,
    LINK_PROVIDER_TYPE,
    MERGE,
    NODE,
    NODE_TYPE,
    VENDOR_PROVIDER,
)


def with_provenance(rows: DataFrame) -> DataFrame:
    """Add ``file_type``, ``dataset`` and ``file_date``, parsed from ``file_path``."""
    path = col("file_path")
    return rows.withColumns(
        {
            "file_type": paths.file_type(path),
            "dataset": paths.dataset(path),
            "file_date": paths.file_date(path),
        }
    )


def filter_dated_rows(rows: DataFrame) -> DataFrame:
    """Add provenance columns and keep rows whose file name contains a valid date."""
    file_date = col("file_date")
    # Drop undated rows with explode. A filter would be pushed down and parse every path a second time.
    return with_provenance(rows).withColumn(
        "file_date", explode(when(file_date.isNotNull(), array(file_date)))
    )


def filter_eligible_rows(rows: DataFrame, run_date: date) -> DataFrame:
    """Keep rows from files that are eligible for ingestion on ``run_date``."""
    return rows.filter(paths.is_ready_for_ingestion(col("file_path"), run_date))


def explode_nodes(rows: DataFrame) -> DataFrame:
    """Explode each feed row into one row per ``node``. Rows without nodes are dropped."""
    return rows.withColumn(
        "node", explode(ids.extract_node_ids(col("device_id"), col("household_id")))
    )


def classify_nodes(nodes: DataFrame) -> DataFrame:
    """Add the provider and type of each ``node``, and prefix both endpoint ids with their provider code.

    Nodes matching the household id format are households; all others are classified by the file's ``dataset``.
    """
    node = col("node")
    provider = when(ids.is_household(node), VENDOR_PROVIDER).otherwise(
        ids.dataset_provider(col("dataset"))
    )
    individual = ids.qualify_vendor_id(col("individual_id"))
    return nodes.withColumns(
        {
            INDIVIDUAL: individual,
            "link_provider_custom_val": ids.individual_class(individual),
            "node_y_provider": provider,
            NODE: concat(provider, node),
            NODE_TYPE: ids.node_type(provider),
        }
    )


def drop_households(nodes: DataFrame) -> DataFrame:
    """Drop household nodes, keeping cookies and devices."""
    return nodes.filter(~ids.is_household(col("node")))


def extract_device_links(rows: DataFrame) -> DataFrame:
    """Extract every link occurrence from rows with provenance, skipping rows without an individual."""
    return classify_nodes(
        drop_households(explode_nodes(rows.filter(col("individual_id") != "")))
    )


def links_to_edges(links: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Convert each link occurrence to an edge with its file date, action and ``extra_columns``."""
    return links.select(
        *LINK_KEY,
        col("file_date").alias(EDGE_DATE),
        *extra_columns,
        _edge_type_column()
    )


def distinct_edges(links: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return edges deduplicated by link, file date and ``extra_keys``."""
    return (
        links_to_edges(links, extra_keys)
        .drop(EDGE_TYPE)
        .distinct()
        .select("*", _edge_type_column())
    )


def _edge_type_column() -> Column:
    return ids.edge_type(col(INDIVIDUAL)).alias(EDGE_TYPE)


def derive_edges(rows: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Derive distinct merge and detach edges from feed rows with provenance, in a single shuffle."""
    return distinct_edges(extract_device_links(rows), extra_keys)


def to_store_schema(edges: DataFrame) -> DataFrame:
    """Expand derived edges to the store's full eleven-column schema."""
    return edges.withColumns(
        {
            "node_x_provider": lit(VENDOR_PROVIDER),
            "node_x_id_type": lit(INDIVIDUAL_TYPE),
            "link_provider": lit(VENDOR_PROVIDER),
            "link_provider_type": lit(LINK_PROVIDER_TYPE),
            "link_provider_custom_val": ids.individual_class(col(INDIVIDUAL)),
            "node_y_provider": ids.extract_provider(col(NODE)),
            NODE_TYPE: ids.node_type(col(NODE)),
        }
    ).select(*EDGES_SCHEMA.names)


def filter_merges(edges: DataFrame) -> DataFrame:
    """Keep merge edges, which add a link."""
    return edges.filter(col(EDGE_TYPE) == MERGE)


def filter_detaches(edges: DataFrame) -> DataFrame:
    """Keep detach edges, which opt a node out."""
    return edges.filter(col(EDGE_TYPE) == DETACH)


def filter_through_date(edges: DataFrame, end_date: date | None) -> DataFrame:
    """Keep edges dated on or before ``end_date``. The result is empty if ``end_date`` is ``None``."""
    return edges.filter(col(EDGE_DATE) <= lit(end_date))


def derive_clean_edges(rows: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Derive distinct edges from dated rows with provenance, excluding invalid nodes.

    Unlike :func:`derive_edges`, this reads nodes only from the device field, so a missing id or a malformed
    household is never misclassified as a cookie or device.
    """
    nodes = rows.filter(col("individual_id") != "").withColumn(
        "node", explode(ids.split_ids(col("device_id")))
    )
    return distinct_edges(
        classify_nodes(nodes.filter(ids.is_device(col("node")))), extra_keys
    )


def find_invalid_rows(rows: DataFrame) -> DataFrame:
    """Return rows that are undated or yield no edge in :func:`derive_clean_edges`, each with a ``reason``.

    ``rows`` must have provenance columns.
    """
    reason = first_matching_label(
        {
            "undated_file": col("file_date").isNull(),
            "no_individual": ids.empty_to_null(col("individual_id")).isNull(),
            "no_node": col("device_id").isNull()
            | ~exists(ids.split_ids(col("device_id")), ids.is_device),
        }
    )
    return rows.select(*FEED_ROWS_SCHEMA.names, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )
