"""Queries that cluster connected individuals in the identity graph."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.operators import clusters
from linkloom.operators.edges import filter_through_date
from linkloom.plans.graph_load import ClusterTable
from linkloom.queries.links import LAST_LOADED, live_links
from linkloom.schema import EDGE_DATE, INDIVIDUAL
from linkloom.sources.tables import read_table
from linkloom.sources.workspace import Workspace


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by finding connected components of individuals linked through shared private nodes."""
    return clusters.identity_clusters(live_links(spark, data_dir))


def identity_cluster_changes(
    spark: SparkSession, data_dir: str, last_loaded: date = LAST_LOADED
) -> DataFrame:
    """Store clusters as of ``last_loaded``, apply later edges, and return added, removed or reassigned individuals."""
    edges = read_table(spark, data_dir, "stored_edges")
    table = ClusterTable(spark, Workspace(spark, "clusters").root)
    table.rebuild(filter_through_date(edges, last_loaded))
    return table.apply(edges.filter(col(EDGE_DATE) > last_loaded))


def stable_person_ids(
    spark: SparkSession,
    data_dir: str,
    last_loaded: date = LAST_LOADED,
    folder: str | None = None,
) -> DataFrame:
    """Update the person IDs stored in ``folder``. A new folder is initialized from edges through ``last_loaded``."""
    edges = read_table(spark, data_dir, "stored_edges")
    table = ClusterTable(spark, folder or Workspace(spark, "clusters").root)
    if table.assignment.commits.latest() is None:
        table.rebuild(filter_through_date(edges, last_loaded))
        edges = edges.filter(col(EDGE_DATE) > last_loaded)
    previous_ids = table.assignment.read().select(
        INDIVIDUAL, col("person_id").alias("previous_person_id")
    )
    table.apply(edges)
    return table.assignment.read().join(previous_ids, INDIVIDUAL, "left")


def household_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broader clusters formed by linking individuals through both households and private devices."""
    return clusters.household_clusters(read_table(spark, data_dir, "feed_rows"))


def dense_identity_core(
    spark: SparkSession, data_dir: str, min_degree: int = 3
) -> DataFrame:
    """Return the graph's k-core, with k = ``min_degree``, to detect device farms and over-linking."""
    return clusters.find_k_core(live_links(spark, data_dir), min_degree)


def oversized_cluster_split(
    spark: SparkSession, data_dir: str, max_individuals: int = 10
) -> DataFrame:
    """Split oversized identity clusters into densely connected communities by removing their weakest links."""
    return clusters.split_oversized_clusters(
        live_links(spark, data_dir), max_individuals
    )
