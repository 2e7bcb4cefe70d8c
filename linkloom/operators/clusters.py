"""Identity resolution: cluster individuals that are connected by shared nodes or households."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    least,
    left,
    lit,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from linkloom.functions import ids
from linkloom.functions.columns import explode_pairs, first_matching_label
from linkloom.operators.graph import (
    bounded_communities,
    connected_components,
    k_core_edges,
    degrees,
)
from linkloom.operators.individuals import filter_private_links
from linkloom.operators.skew import skew_join
from linkloom.schema import INDIVIDUAL, LINK_KEY, MAX_PRIVATE_HOLDERS, NODE
from linkloom.sources.workspace import materialize


def _compute_cluster_ids(edges: DataFrame) -> DataFrame:
    """Map each connected individual (``member``) to the minimum id in its component (``cluster_id``)."""
    labels = connected_components(edges.filter(col("src") != col("dst")))
    cluster_ids = labels.groupBy("component").agg(F.min("vertex").alias("cluster_id"))
    return skew_join(labels, cluster_ids, "component", "inner").select(
        col("vertex").alias("member"), "cluster_id"
    )


def _with_cluster_id(members: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of the individual in ``id_column``. Individuals without edges form singleton clusters."""
    cluster_ids = _compute_cluster_ids(edges).withColumnRenamed("member", id_column)
    return skew_join(members, cluster_ids, id_column).withColumn(
        "cluster_id", coalesce("cluster_id", id_column)
    )


def assign_clusters(
    links: DataFrame, max_holders: int = MAX_PRIVATE_HOLDERS
) -> DataFrame:
    """Assign each individual a ``cluster_id``, the minimum individual id in its cluster.

    ``links`` must be deduplicated and materialized. Each shared private node connects its holders to its
    anchor, the holder with the minimum id, so the graph only contains individuals who share a node.
    ``own_nodes`` counts the private nodes an individual anchors, so each is counted exactly once per cluster.
    """
    shared_nodes = (
        links.groupBy(NODE)
        .agg(count("*").alias("holders"), F.min(INDIVIDUAL).alias("anchor"))
        .filter(col("holders") > 1)
    )
    shared_links = materialize(
        skew_join(links.select(*LINK_KEY), shared_nodes, NODE, "inner").drop(NODE)
    )
    is_private = col("holders") <= max_holders
    unowned_links = shared_links.filter(
        ~is_private | (col("anchor") != col(INDIVIDUAL))
    )
    members = (
        links.select(INDIVIDUAL, lit(1).alias("nodes"))
        .union(unowned_links.select(INDIVIDUAL, lit(-1)))
        .groupBy(INDIVIDUAL)
        .agg(F.sum("nodes").alias("own_nodes"))
    )
    return _with_cluster_id(
        members,
        INDIVIDUAL,
        shared_links.filter(is_private).select(INDIVIDUAL, "anchor").toDF("src", "dst"),
    )


def identity_clusters(
    links: DataFrame, max_holders: int = MAX_PRIVATE_HOLDERS
) -> DataFrame:
    """Return each individual with its cluster id and the cluster's individual and private node counts.

    Clustering is transitive over shared nodes, with no limit on path length. Public nodes are ignored.
    """
    members = materialize(
        assign_clusters(materialize(links.select(*LINK_KEY)), max_holders)
    )
    sizes = members.groupBy("cluster_id").agg(
        count("*").alias("individuals"), F.sum("own_nodes").alias("nodes")
    )
    return skew_join(
        members, sizes.filter(col("individuals") > 1), "cluster_id"
    ).select(
        INDIVIDUAL,
        "cluster_id",
        coalesce("individuals", lit(1)).alias("cluster_individuals"),
        coalesce("nodes", "own_nodes").alias("cluster_nodes"),
    )


def cluster_changes(
    assignment: DataFrame,
    links: DataFrame,
    link_changes: DataFrame,
    max_holders: int = MAX_PRIVATE_HOLDERS,
) -> DataFrame:
    """Return the individuals who entered, left or moved, given the old assignment, new links and link changes.

    Only potentially affected clusters are recomputed. An individual is affected if it gains or loses a
    link, or holds a changed node that is private before or after the change. All other clusters keep the
    same nodes and holders, so their members and ids are unchanged.
    """
    inserts_and_deletes = link_changes.filter(col("action") != "update")
    holder_deltas = inserts_and_deletes.groupBy(NODE).agg(
        F.sum(when(col("action") == "insert", 1).otherwise(-1)).alias("gain")
    )
    public_nodes = materialize(
        links.groupBy(NODE)
        .agg(count("*").alias("holders"))
        .filter(col("holders") > max_holders)
    )
    changed_private_nodes = skew_join(
        holder_deltas,
        public_nodes,
        NODE,
        "anti",
        where=col("holders") - col("gain") > max_holders,
    )
    neighbours = skew_join(links, changed_private_nodes, NODE, "semi")
    affected = (
        inserts_and_deletes.select(INDIVIDUAL)
        .union(neighbours.select(INDIVIDUAL))
        .distinct()
    )

    old_assignment = assignment.select(
        INDIVIDUAL, col("cluster_id").alias("old_cluster_id")
    )
    affected = materialize(affected.join(old_assignment, INDIVIDUAL, "left"))
    affected_cluster_members = skew_join(
        old_assignment,
        affected.select("old_cluster_id").distinct(),
        "old_cluster_id",
        "semi",
    )
    scope = materialize(
        affected_cluster_members.unionByName(
            affected.filter(col("old_cluster_id").isNull())
        )
    )

    scoped_links = materialize(
        skew_join(links.select(*LINK_KEY), scope, INDIVIDUAL, "semi")
    )
    # Excluding public nodes limits each window partition to ``max_holders`` rows.
    edges = skew_join(scoped_links, public_nodes, NODE, "anti").select(
        col(INDIVIDUAL).alias("src"),
        F.min(INDIVIDUAL).over(Window.partitionBy(NODE)).alias("dst"),
    )
    new_assignment = _with_cluster_id(
        scoped_links.select(INDIVIDUAL).distinct(), INDIVIDUAL, edges
    ).toDF(INDIVIDUAL, "new_cluster_id")
    old_id = col("old_cluster_id")
    new_id = col("new_cluster_id")
    return (
        scope.join(new_assignment, INDIVIDUAL, "left")
        .filter(~old_id.eqNullSafe(new_id))
        .withColumn(
            "change_kind",
            first_matching_label(
                {"entered": old_id.isNull(), "left": new_id.isNull()}, "moved"
            ),
        )
    )


def generate_person_id(cluster_id: Column, build_id: str) -> Column:
    """Generate a person id for a cluster that inherits none. Including ``build_id`` prevents reuse of retired ids."""
    return substring(sha2(concat_ws(":", lit(build_id), cluster_id), 256), 1, 32)


def carry_over_person_ids(
    previous: DataFrame, assignment: DataFrame, build_id: str
) -> DataFrame:
    """Add a ``person_id`` to each individual in a new assignment, reusing ``previous`` ids where possible.

    A ``cluster_id`` changes whenever the minimum member id does, which would break every table keyed by it.
    Instead, each previous person id becomes a candidate for the cluster containing most of its members, and
    each cluster takes the candidate with the largest overlap; ties go to the smallest id. The larger part
    therefore keeps its id after a split or a merge.
    """
    previous_ids = previous.select(
        INDIVIDUAL, col("person_id").alias("previous_person_id")
    )
    members = materialize(
        assignment.select(INDIVIDUAL, "cluster_id").join(
            previous_ids, INDIVIDUAL, "left"
        )
    )
    inherited_ids = (
        members.filter(col("previous_person_id").isNotNull())
        .groupBy(col("previous_person_id").alias("offer"), "cluster_id")
        .agg((-count("*")).alias("rank"))
        .groupBy("offer")
        .agg(F.min(struct("rank", "cluster_id")).alias("heir"))
        .select("offer", "heir.*")
        .groupBy("cluster_id")
        .agg(F.min(struct("rank", "offer"))["offer"].alias("inherited"))
    )
    person_id = coalesce(
        "inherited", generate_person_id(col("cluster_id"), build_id)
    ).alias("person_id")
    return skew_join(members, inherited_ids, "cluster_id").select(
        INDIVIDUAL, "cluster_id", person_id, "previous_person_id"
    )


def build_assignment_updates(
    assignment: DataFrame, changes: DataFrame, build_id: str
) -> DataFrame:
    """Build updated assignment rows from :func:`cluster_changes`, with null ids for removed individuals.

    Person ids are carried over within every cluster that gained or lost a member, so they can also change
    for individuals who stayed in the same cluster.
    """
    affected_clusters = changes.select(
        explode(array("old_cluster_id", "new_cluster_id")).alias("cluster_id")
    ).distinct()
    before = materialize(skew_join(assignment, affected_clusters, "cluster_id", "semi"))
    moved = changes.select(INDIVIDUAL, col("new_cluster_id").alias("cluster_id"))
    after = (
        before.join(moved, INDIVIDUAL, "anti")
        .select(*moved.columns)
        .union(moved.dropna())
    )
    upserts = (
        carry_over_person_ids(before, after, build_id)
        .join(before, before.columns, "anti")
        .select(*before.columns)
    )
    return upserts.unionByName(
        moved.filter(col("cluster_id").isNull()), allowMissingColumns=True
    )


def household_clusters(
    feed_rows: DataFrame, max_holders: int = MAX_PRIVATE_HOLDERS
) -> DataFrame:
    """Count the individuals, households and devices per cluster connected by valid households or private devices."""
    household = col("household_id")
    device = col("device_id")
    identifiers = array(
        struct(
            lit("household").alias("kind"),
            when(ids.is_household(household), household).alias("value"),
        ),
        struct(lit("device").alias("kind"), ids.empty_to_null(device).alias("value")),
    )
    person_rows = feed_rows.filter(ids.is_person(col("individual_id")))
    memberships = materialize(
        person_rows.select("individual_id", inline(identifiers)).dropna().distinct()
    )
    anchors = materialize(
        memberships.groupBy("kind", "value")
        .agg(count("*").alias("holders"), F.min("individual_id").alias("anchor"))
        .filter((col("kind") == "household") | (col("holders") <= max_holders))
    )
    edges = skew_join(
        memberships, anchors.filter(col("holders") > 1), ["kind", "value"], "inner"
    )
    # Attribute each household and device to its minimum individual id, so it is counted once per cluster.
    anchor_counts = (
        person_rows.select(col("individual_id").alias("anchor"))
        .unionByName(anchors.select("anchor", "kind"), allowMissingColumns=True)
        .groupBy("anchor")
        .agg(
            *[
                count_if(col("kind") == kind).alias(f"{kind}s")
                for kind in ("household", "device")
            ]
        )
    )
    return (
        _with_cluster_id(
            anchor_counts,
            "anchor",
            edges.select("individual_id", "anchor").toDF("src", "dst"),
        )
        .groupBy("cluster_id")
        .agg(
            count("*").alias("individuals"),
            *[F.sum(name).alias(name) for name in ("households", "devices")],
        )
    )


def find_k_core(links: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the individuals and nodes in the k-core (k = ``min_degree``), a pattern typical of device farms."""
    endpoints = ids.tag_vertex_id("X", col(INDIVIDUAL)).alias("src"), ids.tag_vertex_id(
        "Y", col(NODE)
    ).alias("dst")
    graph = materialize(links.select(*endpoints))
    core = degrees(k_core_edges(graph, min_degree)).withColumnRenamed(
        "degree", "core_degree"
    )
    side = left("vertex", lit(1)).alias("side")
    vertex_id = substr("vertex", lit(2)).alias("vertex_id")
    return core.join(degrees(graph), "vertex").select(
        side, vertex_id, "core_degree", "degree"
    )


def split_oversized_clusters(
    links: DataFrame, max_individuals: int, max_holders: int = MAX_PRIVATE_HOLDERS
) -> DataFrame:
    """Split clusters larger than ``max_individuals`` into communities by cutting their lowest-weight edges.

    Each private node shared by two individuals adds to their edge weight: the smaller ``days_seen`` of the
    two links, divided by the node's number of other holders. A tablet that a couple uses daily adds a lot
    of weight, while a cookie seen once with eight people adds very little.

    Returns one row per individual in an oversized cluster, with the cluster id, the new community id (its
    minimum individual id) and both sizes. ``links`` must be live links with a ``days_seen`` column.
    """
    shared_links = filter_private_links(
        materialize(links.select(*LINK_KEY, "days_seen")), max_holders
    ).filter(col("holders") > 1)
    weight = least("a.days_seen", "b.days_seen") / (col("holders") - 1)
    edges = materialize(
        shared_links.groupBy(NODE, "holders")
        .agg(
            sort_array(collect_list(struct(INDIVIDUAL, "days_seen"))).alias(
                "individuals"
            )
        )
        .select("holders", explode_pairs(col("individuals"), "a", "b"))
        .groupBy(
            col(f"a.{INDIVIDUAL}").alias("src"), col(f"b.{INDIVIDUAL}").alias("dst")
        )
        # Decimal sums don't depend on row order, which keeps the cuts deterministic.
        .agg(F.sum(weight.cast("decimal(18, 6)")).cast("double").alias("strength"))
    )
    members = materialize(_compute_cluster_ids(edges))
    sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_individuals"))
    oversized_members = skew_join(
        members,
        sizes.filter(col("cluster_individuals") > max_individuals),
        "cluster_id",
        "inner",
    )
    oversized_edges = skew_join(
        edges, oversized_members.withColumnRenamed("member", "src"), "src", "semi"
    )
    communities = bounded_communities(
        oversized_edges, max_individuals
    ).withColumnRenamed("vertex", "member")
    community_window = Window.partitionBy("community")
    return oversized_members.join(communities, "member").select(
        col("member").alias(INDIVIDUAL),
        "cluster_id",
        "cluster_individuals",
        F.min("member").over(community_window).alias("community_id"),
        count("*").over(community_window).alias("community_individuals"),
    )
