"""Logistic regression utilities shared by the scoring models."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, count_if, lit, md5, try_divide

from linkloom.sources import filesystem
from linkloom.sources.result_tables import Commits, publish, get_published_folder
from linkloom.sources.workspace import materialize

log = logging.getLogger(__name__)

NUM_HASH_FEATURES = 4096
SCORE_DECIMALS = 6
# Training stops once the relative improvement in loss falls below this value.
TOLERANCE = 1e-4


def is_held_out(key: Column) -> Column:
    """Check whether a key is in the deterministic 25% holdout set, i.e. its MD5 hash starts with 0 to 3."""
    return md5(key) < "4"


def fit(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    prior_strength: float = 2.0,
) -> PipelineModel:
    """Fit a logistic regression for the boolean ``label_col``. String features are categorical, numeric ones linear.

    Identical examples are aggregated into one weighted row, so with low-cardinality features the cost per
    iteration is independent of the data size. ``prior_strength`` is the precision of a Gaussian prior on
    the coefficients, so its effect shrinks as the training set grows. A pseudo-count of 0.5 is added for
    each class, which keeps the model defined when the data has only one class or is empty.
    """
    weighted = examples.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).agg(count("*").alias("weight"))
    pseudo_counts = (
        examples.sparkSession.range(2, numPartitions=1)
        .toDF("label")
        .withColumn("weight", lit(0.5))
    )
    training = materialize(
        weighted.unionByName(pseudo_counts, allowMissingColumns=True).hint("rebalance")
    )
    (total_weight,) = training.agg(F.sum("weight")).first()
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    reg_param = prior_strength / total_weight
    regression = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False, tol=TOLERANCE
    )
    return Pipeline(stages=[hasher, regression]).fit(training)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted probability of the positive class as ``score``."""
    probability = bround(vector_to_array("probability")[1], SCORE_DECIMALS)
    return model.transform(df).select(*df.columns, probability.alias("score"))


def save(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save the model and commit it as the current version in ``folder``."""
    with Commits(spark, filesystem.join(folder, "model")).create() as path:
        model.save(path)


def load(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model saved in ``folder``."""
    return PipelineModel.load(
        get_published_folder(spark, filesystem.join(folder, "model"))
    )


def evaluate(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the class counts, the mean score and the exact area under the ROC curve (AUC).

    AUC is null unless both classes are present. Scores have six decimals, which bounds the number of rows to sort.
    """
    positives = col("positives")
    negatives = col("negatives")
    negatives_below = F.sum(negatives).over(Window.orderBy("score")) - negatives / 2
    return (
        scored.groupBy("score")
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
        .withColumn("wins", positives * negatives_below)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            (
                F.sum(col("score") * (positives + negatives))
                / F.sum(positives + negatives)
            ).alias("mean_score"),
            try_divide(
                F.sum("wins"), F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("area_under_roc"),
        )
    )


def publish_scores(scored: DataFrame, label_col: str, folder: str) -> DataFrame:
    """Publish the ``scores`` and ``metrics`` tables to ``folder`` and return the published scores."""
    published_scores = publish(scored, filesystem.join(folder, "scores"))
    metrics = publish(
        evaluate(published_scores, label_col), filesystem.join(folder, "metrics")
    )
    log.info("%s: %s", folder, metrics.first().asDict())
    return published_scores
