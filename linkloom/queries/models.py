"""Queries that train and validate models. Each model is saved to a workspace with its reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkloom.models import (
    anomalies,
    dataset_type,
    link_survival,
    optout_risk,
    segments,
)
from linkloom.operators.edges import (
    links_to_edges,
    filter_dated_rows,
    extract_device_links,
)
from linkloom.schema import EDGE_KEY
from linkloom.sources.tables import read_table
from linkloom.sources.workspace import Workspace

RISK_CUTOFF = date(2024, 2, 25)


def link_survival_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a model to predict which links remain in the vendor's next snapshot, and score the held-out links."""
    folder = folder or Workspace(spark, "link-survival").root
    refresh_rows = read_table(spark, data_dir, "refresh_rows")
    return link_survival.train_and_validate(refresh_rows, folder)


def optout_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = RISK_CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Predict which nodes linked as of the cutoff will opt out in the following two weeks."""
    folder = folder or Workspace(spark, "optout-risk").root
    edges = read_table(spark, data_dir, "stored_edges")
    return optout_risk.train_and_validate(edges, cutoff, folder)


def dataset_type_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a model to classify ID strings as cookies or devices, report misnamed files, and score the held-out IDs."""
    folder = folder or Workspace(spark, "dataset-type").root
    feed_rows = read_table(spark, data_dir, "feed_rows")
    return dataset_type.train_and_validate(feed_rows, folder)


def individual_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Segment individuals by their cookies, devices and active days."""
    folder = folder or Workspace(spark, "segments").root
    return segments.segment_individuals(
        read_table(spark, data_dir, "stored_edges"), folder
    )


def abnormal_identity_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each individual and node from both stored and staged edges."""
    folder = folder or Workspace(spark, "normal-linking").root
    stored_edges = read_table(spark, data_dir, "stored_edges").select(*EDGE_KEY)
    staged_edges = links_to_edges(
        extract_device_links(
            filter_dated_rows(read_table(spark, data_dir, "feed_rows"))
        )
    )
    return anomalies.score_vertices(stored_edges.unionByName(staged_edges), folder)
