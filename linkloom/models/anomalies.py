"""Detect individuals and nodes with anomalous link patterns: bots, public terminals and device farms.

The baseline is the empirical distribution of four measures, fitted separately for individuals, cookies and
devices. A vertex's anomaly score is the sum of the negative log tail probabilities of its measures
(Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions",
2022). The method is non-parametric, and every score is interpretable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, log10, stack

from linkloom.functions import ids
from linkloom.functions.columns import first_matching_label
from linkloom.operators.edges import filter_merges
from linkloom.operators.skew import skew_join
from linkloom.schema import (
    EDGE_DATE,
    INDIVIDUAL,
    INDIVIDUAL_TYPE,
    LINK_KEY,
    MAX_PRIVATE_HOLDERS,
    NODE,
)
from linkloom.sources.result_tables import publish
from linkloom.sources.workspace import materialize

VERTEX_KEY = ["vertex_type", "vertex_id"]
MEASURES = ["partners", "fleeting_partners", "meshed_partners", "peak_new_partners"]
CORE_MIN_DEGREE = 3
# One person can plausibly have this many cookies and devices, even if it is statistically rare.
MAX_PERSONAL_NODES = 10


def compute_vertex_measures(edges: DataFrame) -> DataFrame:
    """Compute link measures for each individual and node over all merge edges.

    ``partners`` counts its links; ``fleeting_partners`` those seen on only one day; ``peak_new_partners``
    the most new links on a single day; and ``meshed_partners`` the links between a valid node shared by
    three or more individuals and an individual linked to three or more such nodes.
    """
    links = materialize(
        filter_merges(edges)
        .groupBy(*LINK_KEY)
        .agg(
            F.min(EDGE_DATE).alias("first_seen"),
            (F.min(EDGE_DATE) == F.max(EDGE_DATE)).alias("fleeting"),
        )
    )

    def find_high_degree_vertices(
        df: DataFrame, vertex_col: str, flag_col: str
    ) -> DataFrame:
        return (
            df.groupBy(vertex_col)
            .agg((count("*") >= CORE_MIN_DEGREE).alias(flag_col))
            .filter(flag_col)
        )

    shared_nodes = materialize(find_high_degree_vertices(links, NODE, "shared")).filter(
        ~ids.is_invalid_node(col(NODE))
    )
    core_individuals = find_high_degree_vertices(
        skew_join(links, shared_nodes, NODE, "semi"), INDIVIDUAL, "sharer"
    )
    endpoints = stack(
        lit(2), lit(INDIVIDUAL_TYPE), INDIVIDUAL, ids.device_type(col(NODE)), NODE
    )
    return (
        skew_join(skew_join(links, shared_nodes, NODE), core_individuals, INDIVIDUAL)
        .select(
            endpoints.alias(*VERTEX_KEY),
            "first_seen",
            "fleeting",
            (col("shared") & col("sharer")).alias("meshed"),
        )
        .groupBy(*VERTEX_KEY, "first_seen")
        .agg(
            count("*").alias("gained"),
            *[count_if(name).alias(name) for name in ("fleeting", "meshed")],
        )
        .groupBy(*VERTEX_KEY)
        .agg(
            F.sum("gained").alias("partners"),
            F.sum("fleeting").alias("fleeting_partners"),
            F.sum("meshed").alias("meshed_partners"),
            F.max("gained").alias("peak_new_partners"),
        )
    )


def fit_tail_distributions(vertices: DataFrame) -> DataFrame:
    """Compute ``tail_share``, the fraction of vertices at or above each ``value``, per vertex type and ``measure``.

    Counts that sum to n have fewer than sqrt(2n) distinct values, so the result stays small.
    """
    measure_window = Window.partitionBy("vertex_type", "measure")
    tail_count = F.sum("vertices").over(measure_window.orderBy(desc("value")))
    return (
        vertices.unpivot("vertex_type", MEASURES, "measure", "value")
        .groupBy("vertex_type", "measure", "value")
        .agg(count("*").alias("vertices"))
        .withColumn("tail_share", tail_count / F.sum("vertices").over(measure_window))
    )


def score_vertices(
    edges: DataFrame, model_path: str, tail_threshold: float = 0.01
) -> DataFrame:
    """Return every vertex with its measures, anomaly ``score`` and ``suspected`` anomaly type, if any.

    The fitted tail distributions are published to ``model_path``. A value is rare if its tail probability
    among vertices of the same type is at most ``tail_threshold``.
    """
    vertices = materialize(compute_vertex_measures(edges))
    distributions = publish(fit_tail_distributions(vertices), model_path)
    enriched = vertices
    for measure in MEASURES:
        tail_shares = distributions.filter(col("measure") == measure).select(
            "vertex_type", "value", "tail_share"
        )
        enriched = skew_join(
            enriched,
            tail_shares.toDF("vertex_type", measure, f"{measure}_tail"),
            ["vertex_type", measure],
        )
    anomaly_score = sum(log10(1 / col(f"{measure}_tail")) for measure in MEASURES)
    return enriched.select(
        *vertices.columns,
        anomaly_score.alias("score"),
        _classify_anomaly(tail_threshold).alias("suspected"),
    )


def _classify_anomaly(tail_threshold: float) -> Column:
    """Return a vertex's most likely anomaly type. Rarity alone is not enough: a shared family laptop is also rare."""
    partners = col("partners")
    meshed_partners = col("meshed_partners")
    is_individual = col("vertex_type") == INDIVIDUAL_TYPE
    is_rare = {
        measure: col(f"{measure}_tail") <= tail_threshold for measure in MEASURES
    }
    return first_matching_label(
        {
            "placeholder": ~is_individual & ids.is_invalid_node(col("vertex_id")),
            "device_farm": (meshed_partners > CORE_MIN_DEGREE)
            & (meshed_partners * 2 > partners),
            "bot": is_individual
            & is_rare["partners"]
            & is_rare["fleeting_partners"]
            & (partners > MAX_PERSONAL_NODES),
            "public_terminal": ~is_individual
            & is_rare["partners"]
            & (partners > MAX_PRIVATE_HOLDERS),
        }
    )
