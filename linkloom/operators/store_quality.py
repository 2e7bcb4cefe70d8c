"""Data quality checks for the edge store."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    left,
    lit,
    size,
    sort_array,
    trim,
    when,
)

from linkloom.functions import ids
from linkloom.functions.columns import ascii_lower, explode_labels, first_matching_label
from linkloom.operators.calendar import fill_missing_days
from linkloom.operators.skew import skew_join
from linkloom.schema import (
    COOKIE_PROVIDER,
    DEVICE_PROVIDER,
    EDGE_DATE,
    EDGE_KEY,
    EDGE_TYPE,
    INDIVIDUAL,
    LINK_KEY,
    NODE,
    NODE_TYPE,
    PARTITION_COLUMNS,
    VENDOR_PROVIDER,
)
from linkloom.sources.workspace import materialize

BASELINE_DAYS = 7
# Unrelated ids never share a prefix this long, and a truncated household id is usually longer.
HOUSEHOLD_MATCH_LENGTH = 20


def compute_validation_counts(edges: DataFrame) -> DataFrame:
    """Count rows and distinct links, individuals and nodes per date, edge type and node type to validate a run."""
    return (
        edges.groupBy(*PARTITION_COLUMNS, NODE_TYPE, *LINK_KEY)
        .agg(count("*").alias("copies"))
        .groupBy(*PARTITION_COLUMNS, NODE_TYPE)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("edge_count"),
            count_distinct(INDIVIDUAL).alias("individuals"),
            count_distinct(NODE).alias("nodes"),
        )
    )


def detect_volume_anomalies(edges: DataFrame, factor: float = 2) -> DataFrame:
    """Compare each node type's daily link count with the rolling median of the previous week.

    A day is ``low`` or ``high`` if it deviates by more than ``factor``, and ``unknown`` during the first week.
    """
    daily_counts = edges.groupBy(NODE_TYPE, EDGE_DATE).agg(
        count_distinct(*LINK_KEY).alias("edge_count")
    )
    baseline_window = (
        Window.partitionBy(NODE_TYPE).orderBy(EDGE_DATE).rowsBetween(-BASELINE_DAYS, -1)
    )
    sorted_volumes = sort_array(collect_list("edge_count").over(baseline_window))
    volume = col("edge_count")
    baseline = col("baseline")
    verdict_conditions = {
        "unknown": baseline.isNull(),
        "low": volume * factor < baseline,
        "high": volume > baseline * factor,
    }
    return (
        fill_missing_days(materialize(daily_counts), EDGE_DATE, [NODE_TYPE])
        .withColumn(
            "baseline",
            when(
                size(sorted_volumes) == BASELINE_DAYS,
                get(sorted_volumes, BASELINE_DAYS // 2),
            ),
        )
        .withColumn("verdict", first_matching_label(verdict_conditions, "normal"))
    )


def count_edge_copies(edges: DataFrame) -> DataFrame:
    """Return each distinct edge with its stored row count as ``copies``."""
    return edges.groupBy(*EDGE_KEY).agg(count("*").alias("copies"))


def get_first_run_per_edge(edges_after_run: Mapping[date, DataFrame]) -> DataFrame:
    """Return each distinct edge with the ``first_run`` it appeared in, given the store's contents after each run."""
    run_dfs = (
        edges.withColumn("run", lit(run_date))
        for run_date, edges in edges_after_run.items()
    )
    return (
        reduce(DataFrame.union, run_dfs)
        .groupBy(*EDGE_KEY)
        .agg(F.min("run").alias("first_run"))
    )


def find_invalid_nodes(edges: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Return the distinct stored nodes that are placeholders or malformed household ids, not cookies or devices.

    A household prefix alone is not sufficient. The node's leading characters must also match, case-insensitively,
    a ``household_id`` value in ``feed_rows``, and the node must never appear in their ``device_id`` field.
    """
    node, value = col(NODE), col("value")
    match_prefix = ascii_lower(left(value, lit(HOUSEHOLD_MATCH_LENGTH))).alias("stem")
    households, devices = (
        feed_rows.select(explode(ids.split_ids(col(field))).alias("value")).filter(
            ids.has_household_prefix(value)
        )
        for field in ("household_id", "device_id")
    )
    candidates = edges.filter(
        ids.is_invalid_node(node) | ids.has_household_prefix(ids.strip_provider(node))
    )
    candidates = materialize(
        candidates.select(NODE, ids.strip_provider(node).alias("value")).distinct()
    )
    household_matches = skew_join(
        candidates.select("*", match_prefix),
        households.select(match_prefix).distinct(),
        "stem",
        "semi",
    )
    household_nodes = household_matches.join(devices.distinct(), "value", "anti")
    return (
        candidates.filter(ids.is_invalid_node(node))
        .select(NODE)
        .union(household_nodes.select(NODE))
        .distinct()
    )


def find_rule_violations(edges: DataFrame) -> DataFrame:
    """Return one row per distinct edge and violated rule, with the edge's stored row count as ``copies``."""
    individual, node = col(INDIVIDUAL), col(NODE)
    unprefixed_id = ids.strip_provider(node)
    has_known_provider = ids.extract_provider(node).isin(
        COOKIE_PROVIDER, DEVICE_PROVIDER
    )
    rules = {
        "placeholder_node": ids.is_placeholder(node),
        "household_as_node": ids.has_household_prefix(unprefixed_id),
        "padded_id": (trim(unprefixed_id) != unprefixed_id)
        | (trim(individual) != individual),
        "wrong_prefix": ~individual.startswith(VENDOR_PROVIDER) | ~has_known_provider,
        "wrong_type": col(EDGE_TYPE) != ids.edge_type(individual),
        "repeated": col("copies") > 1,
    }
    labeled_edges = count_edge_copies(edges).select(
        *EDGE_KEY, explode_labels(rules).alias("rule_name"), "copies"
    )
    return labeled_edges.dropna(subset="rule_name")
