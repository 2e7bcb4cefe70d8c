"""Classify ids as cookies or devices by their format, to detect files named for the wrong dataset."""

import string

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, translate, when

from linkloom.functions import ids, paths
from linkloom.functions.columns import floor_log2, count_occurrences
from linkloom.models import classifier
from linkloom.sources import filesystem
from linkloom.sources.result_tables import publish
from linkloom.sources.workspace import materialize, scratch_scope

FEATURES = ["length", "alphabet", "hyphens", "format"]
# Character classes that distinguish id formats, keyed by the symbol that represents each class.
CHARACTER_CLASSES = {
    "0": string.digits,
    "a": string.ascii_lowercase[:6],
    "A": string.ascii_uppercase[:6],
    "g": string.ascii_lowercase[6:],
    "G": string.ascii_uppercase[6:],
    ":": ":",
}
EXACT_LENGTHS = 80


def text_features(devices: DataFrame) -> DataFrame:
    """Add features of the full ``device_id``: length, character classes, hyphen count and a cross of all three."""
    symbols = "".join(
        symbol * len(chars) for symbol, chars in CHARACTER_CLASSES.items()
    )
    with_pattern = devices.withColumn(
        "outline", translate("device_id", "".join(CHARACTER_CLASSES.values()), symbols)
    )
    pattern = col("outline")
    length = F.length(pattern)
    class_markers = [
        when(pattern.contains(symbol), symbol) for symbol in CHARACTER_CLASSES
    ]
    unknown_marker = when(
        ~pattern.rlike(rf"\A[{''.join(CHARACTER_CLASSES)}-]*+\z"), "?"
    )
    with_features = with_pattern.withColumns(
        {
            "length": when(length <= EXACT_LENGTHS, length)
            .otherwise(-floor_log2(length))
            .cast("string"),
            "alphabet": concat_ws("", *class_markers, unknown_marker),
            "hyphens": floor_log2(count_occurrences(pattern, "-") + 1).cast("string"),
        }
    )
    return with_features.withColumn(
        "format", concat_ws("/", "length", "alphabet", "hyphens")
    ).drop("outline")


def misnamed_files(model: PipelineModel, file_devices: DataFrame) -> DataFrame:
    """Return files where most ids are classified as the other type. Expects one row per ``file_path`` and ``device_id``."""
    format_counts = (
        text_features(file_devices)
        .groupBy("file_path", *FEATURES)
        .agg(count("*").alias("ids"))
    )
    mismatch_count = when(_is_predicted_cookie() != _in_cookie_file(), col("ids"))
    return (
        classifier.score(model, format_counts)
        .groupBy("file_path")
        .agg(
            F.sum("ids").alias("ids"), F.sum(mismatch_count).alias("contradicting_ids")
        )
        .filter(col("contradicting_ids") * 2 > col("ids"))
    )


@scratch_scope()
def train_and_validate(feed_rows: DataFrame, folder: str) -> DataFrame:
    """Train on labels derived from file names and return the holdout ids with their scores and predictions.

    An id is labeled ``named_cookie`` if most of its rows are in cookie files. The model and the
    ``misnamed_files`` table are saved in ``folder``.
    """
    rows_with_id = feed_rows.filter(col("device_id") != "")
    file_devices = materialize(
        rows_with_id.groupBy("file_path", "device_id").agg(count("*").alias("rows"))
    )
    cookie_margin = F.sum(when(_in_cookie_file(), col("rows")).otherwise(-col("rows")))
    devices = materialize(
        file_devices.groupBy("device_id").agg((cookie_margin > 0).alias("named_cookie"))
    )
    is_holdout = classifier.is_held_out(col("device_id"))
    model = classifier.fit(
        text_features(devices.filter(~is_holdout)), FEATURES, "named_cookie"
    )
    classifier.save(feed_rows.sparkSession, model, folder)

    publish(
        misnamed_files(model, file_devices), filesystem.join(folder, "misnamed_files")
    )
    scored = classifier.score(model, text_features(devices.filter(is_holdout)))
    predictions = scored.select(
        *devices.columns, "score", _is_predicted_cookie().alias("predicted_cookie")
    )
    return classifier.publish_scores(predictions, "named_cookie", folder)


def _in_cookie_file() -> Column:
    return paths.dataset_or_blank(col("file_path")) == ids.COOKIE_DATASET


def _is_predicted_cookie() -> Column:
    return col("score") >= 0.5
