"""Predict the near-term opt-out probability of linked cookies and devices, to forecast lost reach."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count, datediff, floor, lit

from linkloom.functions import ids
from linkloom.models import classifier
from linkloom.operators.edges import filter_detaches, filter_merges, filter_through_date
from linkloom.operators.skew import skew_join
from linkloom.schema import EDGE_DATE, INDIVIDUAL, LINK_KEY, MAX_PRIVATE_HOLDERS, NODE
from linkloom.sources.workspace import materialize, scratch_scope

HORIZON = timedelta(days=14)
FEATURES = [
    "kind",
    "id_class",
    "holder_opted_out",
    "holder_optout_share",
    "age",
    "silence",
]


def node_features(edges: DataFrame, cutoff: date) -> DataFrame:
    """Compute features for nodes merged but not detached as of ``cutoff``, using only edges through that date.

    People who opt out one device tend to opt out others, so the main features capture opt-outs among
    the private nodes of the node's holders. The other features are the node type, its holders' id class,
    and the months since its first and last merge.
    """
    history = filter_through_date(edges, cutoff)
    links = materialize(
        filter_merges(history)
        .groupBy(*LINK_KEY)
        .agg(F.min(EDGE_DATE).alias("first_seen"), F.max(EDGE_DATE).alias("last_seen"))
    )
    nodes = materialize(
        links.groupBy(NODE)
        .agg(
            count("*").alias("holders"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max(ids.individual_class(col(INDIVIDUAL))).alias("id_class"),
        )
        .join(
            filter_detaches(history)
            .select(NODE, lit(True).alias("detached"))
            .distinct(),
            NODE,
            "left",
        )
    )
    private_optouts = nodes.filter(
        col("detached") & (col("holders") <= MAX_PRIVATE_HOLDERS)
    ).select(NODE, "detached")
    holder_optout_rates = (
        skew_join(links, private_optouts, NODE)
        .groupBy(INDIVIDUAL)
        .agg((count("detached") / count("*")).alias("share"))
        .filter(col("share") > 0)
    )
    max_optout_rates = (
        skew_join(links, holder_optout_rates, INDIVIDUAL, "inner")
        .groupBy(NODE)
        .agg(F.max("share").alias("share"))
    )

    def months_since(date_col: str) -> Column:
        return floor(datediff(lit(cutoff), date_col) / 7) / 4

    return (
        nodes.filter(col("detached").isNull())
        .join(max_optout_rates, NODE, "left")
        .select(
            NODE,
            ids.device_type(col(NODE)).alias("kind"),
            "id_class",
            col("share").isNotNull().alias("holder_opted_out"),
            bround(coalesce("share", lit(0.0)), 1).alias("holder_optout_share"),
            months_since("first_seen").alias("age"),
            months_since("last_seen").alias("silence"),
        )
    )


def _with_outcome(nodes: DataFrame, edges: DataFrame, cutoff: date) -> DataFrame:
    horizon_detaches = filter_detaches(
        filter_through_date(edges, cutoff + HORIZON)
    ).filter(col(EDGE_DATE) > cutoff)
    labels = horizon_detaches.select(NODE, lit(True).alias("opted_out")).distinct()
    return nodes.join(labels, NODE, "left").fillna(False, "opted_out")


@scratch_scope()
def train_and_validate(edges: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Score every candidate node as of ``cutoff`` and label whether it ``opted_out`` in the next two weeks.

    The model is trained on a cutoff two weeks earlier, whose labels are all known by ``cutoff``, so
    later edges cannot leak into the scores. The model is saved in ``folder``.
    """
    train_cutoff = cutoff - HORIZON
    model = classifier.fit(
        _with_outcome(node_features(edges, train_cutoff), edges, train_cutoff),
        FEATURES,
        "opted_out",
    )
    classifier.save(edges.sparkSession, model, folder)
    scored = _with_outcome(
        classifier.score(model, node_features(edges, cutoff)), edges, cutoff
    )
    return classifier.publish_scores(
        scored.select(NODE, "opted_out", "score"), "opted_out", folder
    )
