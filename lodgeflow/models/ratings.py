"""Predict a listing's rating from its review text."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.text import words
from lodgeflow.models.training import (
    HASHED_FEATURES,
    SupervisedLearner,
    clamp,
    build_ridge_regression,
)
from lodgeflow.operators.shaping import repartition_small_scan
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import new_scratch_path
from lodgeflow.sources.tables import Tables


def estimate_ratings(
    facts: DataFrame, target: Table, num_features: int = HASHED_FEATURES
) -> DataFrame:
    """Return a ``predicted_rating`` for every flattened fact row with a comment.

    The model is a ridge regression on term frequencies across all of a listing's comments, with
    no minimum frequency. A rating outside 0 to 100 is treated as missing.
    """
    feature_stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=num_features),
        Normalizer(inputCol="counts", outputCol="features"),
    ]
    learner = SupervisedLearner(
        name="rating model",
        pipeline=lambda train_df: Pipeline(
            stages=[*feature_stages, build_ridge_regression(train_df, prior_rows=2)]
        ),
        output="predicted_rating",
        prediction=clamp(F.col("prediction"), 0.0, 100.0),
        prior=50.0,
        evaluate=_evaluate_predictions,
    )
    # Append a sentinel token to every listing, so comments without letters still have features.
    tokens = F.array_append(words(F.array_join("comments", " ")), "#")
    examples = (
        facts.withColumn(
            "comments", F.expr("filter(reviews.comments, text -> text != '')")
        )
        .filter("array_size(comments) > 0")
        .withColumn("rating", F.col("review_scores_rating"))
        .select(
            "_id",
            F.array_size("comments").alias("comment_count"),
            F.expr("IF(rating BETWEEN 0 AND 100, rating, NULL) AS rating"),
            tokens.alias("words"),
        )
        .withColumn("label", F.col("rating").cast("double"))
    )
    return learner.run(examples, ["_id", "comment_count", "rating"], target)


def _evaluate_predictions(predictions: DataFrame) -> dict:
    stddev_product = "stddev_pop(rating) * stddev_pop(predicted_rating)"
    metrics = predictions.filter("held_out").selectExpr(
        "count(*) AS held_out",
        f"try_divide(covar_pop(rating, predicted_rating), {stddev_product}) AS correlation",
        "avg(abs(rating - predicted_rating)) AS mean_error",
    )
    return metrics.first().asDict()


def query_rating_from_comments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a model on review text to estimate missing ratings."""
    facts = repartition_small_scan(Tables(spark, data_dir).flat("facts"), "_id")
    output = Table(spark, target or new_scratch_path(spark, "rating-model"))
    return estimate_ratings(facts, output)
