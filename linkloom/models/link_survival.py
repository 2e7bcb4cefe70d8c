"""Link confidence model: predict the probability that a link appears in the vendor's next full snapshot."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, lit, substring

from linkloom.functions import ids
from linkloom.functions.columns import floor_log2
from linkloom.models import classifier
from linkloom.operators.skew import skew_join
from linkloom.operators.snapshots import get_latest_snapshot_dates, get_snapshot_rows
from linkloom.sources.workspace import materialize, scratch_scope

LINK_KEY = ["device_id", "individual_id"]
FEATURES = [
    "dataset",
    "id_class",
    "housed",
    "sharing",
    "footprint",
    "dataset_sharing",
    "dataset_id_class",
]


def _get_snapshot_links(rows: DataFrame, snapshot_date: date | None) -> DataFrame:
    return get_snapshot_rows(rows, snapshot_date).filter(
        (col("device_id") != "") & ids.is_person(col("individual_id"))
    )


def link_features(rows: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Return the links in a snapshot with features computed from that snapshot only.

    Features are the dataset, the individual's id class, whether a household matched, and the
    log2-bucketed counts of individuals per device and devices per individual.
    """
    links = materialize(
        _get_snapshot_links(rows, snapshot_date)
        .groupBy(*LINK_KEY)
        .agg(
            F.min("dataset").alias("dataset"),
            bool_or(ids.is_household(col("household_id"))).alias("housed"),
        )
    )
    enriched = links
    for key, feature in (("device_id", "sharing"), ("individual_id", "footprint")):
        degrees = links.groupBy(key).count().filter(col("count") > 1)
        enriched = skew_join(
            enriched,
            degrees.select(key, floor_log2(col("count")).cast("string").alias(feature)),
            key,
        )
    id_class = substring("individual_id", 1, 2)
    return enriched.fillna(
        {"sharing": "0", "footprint": "0", "housed": False}
    ).withColumns(
        {
            "id_class": id_class,
            "dataset_sharing": concat_ws("/", "dataset", "sharing"),
            "dataset_id_class": concat_ws("/", "dataset", id_class),
        }
    )


@scratch_scope()
def train_and_validate(rows: DataFrame, folder: str) -> DataFrame:
    """Train on the two latest snapshots, save the model, and return the holdout links with their scores.

    Links and features come from the older snapshot; the newer one only provides the ``survived`` label.
    The split is by individual, so no individual appears in both the training and holdout sets.
    """
    latest_date, previous_date = get_latest_snapshot_dates(rows, 2)
    labels = (
        _get_snapshot_links(rows, latest_date)
        .select(*LINK_KEY, lit(True).alias("survived"))
        .distinct()
    )
    examples = materialize(
        link_features(rows, previous_date)
        .join(labels, LINK_KEY, "left")
        .fillna(False, "survived")
    )
    is_holdout = classifier.is_held_out(col("individual_id"))
    model = classifier.fit(examples.filter(~is_holdout), FEATURES, "survived")
    classifier.save(rows.sparkSession, model, folder)
    scored = classifier.score(model, examples.filter(is_holdout))
    return classifier.publish_scores(
        scored.select(*LINK_KEY, "survived", "score"), "survived", folder
    )


def score_latest_snapshot(rows: DataFrame, folder: str) -> DataFrame:
    """Predict the survival probability of each link in the latest snapshot using the model saved in ``folder``."""
    (latest_date,) = get_latest_snapshot_dates(rows, 1)
    return classifier.score(
        classifier.load(rows.sparkSession, folder), link_features(rows, latest_date)
    ).select(*LINK_KEY, "score")
