"""Statistics on the size and structure of the identity graph, and how they change over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    product,
    size,
    stack,
    trunc,
    zip_with,
)

from linkloom.functions import ids
from linkloom.operators.calendar import build_date_spine
from linkloom.operators.edges import filter_merges
from linkloom.operators.links import (
    get_latest_detaches,
    collect_merge_dates,
    build_link_periods,
    get_active_links,
    apply_detach_cutoffs,
)
from linkloom.schema import (
    EDGE_DATE,
    INDIVIDUAL,
    INDIVIDUAL_TYPE,
    LINK_KEY,
    NODE,
    NODE_TYPE,
)
from linkloom.sources.workspace import materialize


def compute_degree_distribution(edges: DataFrame) -> DataFrame:
    """Count individuals, cookies and devices by number of active links, with the cumulative share per type."""
    endpoints = stack(
        lit(2), lit(INDIVIDUAL_TYPE), INDIVIDUAL, ids.device_type(col(NODE)), NODE
    )
    type_window = Window.partitionBy("vertex_type")
    return (
        get_active_links(edges)
        .select(endpoints.alias("vertex_type", "vertex"))
        .groupBy("vertex_type", "vertex")
        .agg(count("*").alias("degree"))
        .groupBy("vertex_type", "degree")
        .agg(count("*").alias("vertices"))
        .withColumn(
            "cumulative_share",
            F.sum("vertices").over(type_window.orderBy("degree"))
            / F.sum("vertices").over(type_window),
        )
    )


def compute_daily_graph_size(edges: DataFrame) -> DataFrame:
    """Count the active, gained and lost links for each calendar day.

    Each validity period emits a start event and an end event, and a running sum over the days gives the
    active count. This avoids exploding links into one row per day.
    """
    period_events = stack(lit(2), "valid_from", lit(True), "valid_to", lit(False))
    daily_changes = (
        build_link_periods(edges)
        .filter(col("is_current") | (col("valid_from") < col("valid_to")))
        .select(period_events.alias(EDGE_DATE, "gained"))
        .groupBy(EDGE_DATE)
        .agg(
            count_if("gained").alias("links_gained"),
            count_if(~col("gained")).alias("links_lost"),
        )
    )
    active_count = F.sum(col("links_gained") - col("links_lost")).over(
        Window.orderBy(EDGE_DATE)
    )
    return (
        build_date_spine(edges, EDGE_DATE)
        .join(daily_changes, EDGE_DATE, "left")
        .fillna(0)
        .select(
            col(EDGE_DATE).alias("as_of_date"),
            active_count.alias("live_count"),
            "links_gained",
            "links_lost",
        )
    )


def compute_cohort_retention(edges: DataFrame) -> DataFrame:
    """Compute weekly node retention, with cohorts defined by the week of first merge. Weeks start on Monday."""
    cohort_window = Window.partitionBy(NODE_TYPE, "cohort_week")
    return (
        filter_merges(edges)
        .groupBy(NODE, NODE_TYPE)
        .agg(collect_set(trunc(EDGE_DATE, "week")).alias("weeks"))
        .select(
            NODE_TYPE,
            array_min("weeks").alias("cohort_week"),
            explode("weeks").alias("week"),
        )
        .groupBy(
            NODE_TYPE,
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("active_nodes"))
        .withColumn("cohort_nodes", F.max("active_nodes").over(cohort_window))
        .withColumn("retention", col("active_nodes") / col("cohort_nodes"))
    )


def compute_resend_gap_quantiles(
    edges: DataFrame, percentages: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Compute quantiles of the days between consecutive merges of a link, per node type.

    Gaps are whole days, so a histogram is smaller than a quantile sketch, equally mergeable, and exact.
    """
    return _compute_gap_quantiles(collect_merge_dates(edges, [NODE_TYPE]), percentages)


def _compute_gap_quantiles(
    merge_dates: DataFrame, percentages: Sequence[int]
) -> DataFrame:
    gaps = zip_with(F.slice("days", 2, size("days")), "days", datediff)
    type_window = Window.partitionBy(NODE_TYPE)
    histogram = (
        merge_dates.select(NODE_TYPE, explode(array_compact(gaps)).alias("gap_days"))
        .groupBy(NODE_TYPE, "gap_days")
        .agg(count("*").alias("gaps"))
        .withColumns(
            {
                "so_far": F.sum("gaps").over(type_window.orderBy("gap_days")),
                "gap_count": F.sum("gaps").over(type_window),
            }
        )
    )
    return (
        histogram.withColumn("pct", explode(lit(list(percentages))))
        .filter(col("so_far") * 100 >= col("gap_count") * col("pct"))
        .groupBy(NODE_TYPE, "pct", "gap_count")
        .agg(F.min("gap_days").alias("gap_days"))
    )


def _max_edge_date(edges: DataFrame) -> Column:
    return edges.agg(F.max(EDGE_DATE)).scalar()


def find_stale_links(edges: DataFrame, percentage: int) -> DataFrame:
    """Find active links that the vendor has probably dropped, which an incremental feed never reports.

    A link is stale if, as of the latest edge date, the days since it was last seen exceed the
    ``percentage`` percentile of resend gaps. The threshold is computed separately for cookies and devices.
    """
    node_type = ids.device_type(col(NODE))
    (max_date,) = edges.agg(F.max(EDGE_DATE)).first()
    merge_dates = materialize(collect_merge_dates(edges)).withColumn(
        NODE_TYPE, node_type
    )
    thresholds = _compute_gap_quantiles(merge_dates, [percentage])
    days_since_seen = datediff(lit(max_date), "last_seen")
    links = apply_detach_cutoffs(merge_dates, get_latest_detaches(edges)).withColumns(
        {NODE_TYPE: node_type, "silent_days": days_since_seen}
    )
    # Safe to broadcast: there are at most two thresholds, one for cookies and one for devices.
    return (
        links.join(broadcast(thresholds), NODE_TYPE)
        .filter(col("silent_days") > col("gap_days"))
        .select(
            *LINK_KEY, "last_seen", "silent_days", col("gap_days").alias("expiry_days")
        )
    )


def compute_survival_curve(edges: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of cookie and device links, with opt-out as the event.

    Each validity period is ``at_risk`` until an opt-out ends it (``cut``) or it is right-censored at the
    latest edge date, so recent links don't bias the curve downward. Returns one row per node type and
    age at which a period ends or is censored.
    """
    age = datediff(coalesce("valid_to", _max_edge_date(edges)), "valid_from")
    type_window = Window.partitionBy(NODE_TYPE)
    return (
        build_link_periods(edges)
        .select(
            ids.device_type(col(NODE)).alias(NODE_TYPE),
            age.alias("age_days"),
            "valid_to",
        )
        .groupBy(NODE_TYPE, "age_days")
        .agg(count("*").alias("periods"), count("valid_to").alias("cut"))
        .withColumn(
            "at_risk", F.sum("periods").over(type_window.orderBy(desc("age_days")))
        )
        .withColumn(
            "survival",
            product(1 - col("cut") / col("at_risk")).over(
                type_window.orderBy("age_days")
            ),
        )
        .select(NODE_TYPE, "age_days", "at_risk", "cut", "survival")
    )


def build_vertices(links: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the link endpoints with their type and degree. A node's type is the minimum across its edges."""
    individuals = links.groupBy(INDIVIDUAL).agg(count("*").alias("degree"))
    node_types = edges.groupBy(NODE).agg(F.min(NODE_TYPE).alias(NODE_TYPE))
    nodes = links.groupBy(NODE).agg(count("*").alias("degree")).join(node_types, NODE)
    return (
        individuals.select(lit("X"), INDIVIDUAL, lit(INDIVIDUAL_TYPE), "degree")
        .union(nodes.select(lit("Y"), NODE, NODE_TYPE, "degree"))
        .toDF("side", "vertex_id", "vertex_type", "degree")
    )
