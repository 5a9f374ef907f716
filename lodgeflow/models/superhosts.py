"""Predict superhost status from the ratings, reviews and policies of a host's listings."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.text import all_non_empty
from lodgeflow.models.training import SupervisedLearner
from lodgeflow.plans.markets import policy_kind
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import new_scratch_path
from lodgeflow.sources.tables import Tables

# Listing-level features, averaged per host. A feature that is null for all of a host's listings
# is imputed as 0, so ratings are centred on a typical value.
FEATURE_EXPRESSIONS = {
    "rating": "IF(review_scores_rating BETWEEN 0 AND 100, review_scores_rating - 90, NULL)",
    "rated": "int(review_scores_rating IS NOT NULL)",
    "reviews": "ln(1 + double(greatest(number_of_reviews, 0)))",
    "availability": "IF(availability_365 BETWEEN 0 AND 365, availability_365, NULL)",
    "amenities": "array_size(amenities)",
    "flexible": "int(policy = 'flexible')",
    "strict": "int(policy = 'strict')",
}


def classify_hosts(listings: DataFrame, target: Table) -> DataFrame:
    """Predict each host's ``probability`` of being a superhost using logistic regression.

    A host is labelled a superhost if more than half of their non-null ``host_is_superhost`` values
    are true.
    """
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"),
            LogisticRegression(regParam=0.01, tol=1e-4, probabilityCol="chances"),
        ]
    )
    learner = SupervisedLearner(
        name="superhost model",
        pipeline=lambda _: pipeline,
        output="probability",
        prediction=vector_to_array(F.col("chances"))[1],
        prior=0.5,
        evaluate=_area_under_roc,
    )
    hosts = (
        listings.filter(all_non_empty("host_id") & F.isnotnull("host_is_superhost"))
        .withColumn("policy", policy_kind())
        .groupBy("host_id")
        .agg(
            F.count("*").alias("listing_count"),
            F.expr("2 * count_if(host_is_superhost) > count(*) AS is_superhost"),
            *(
                F.expr(f"coalesce(avg({expr}), 0) AS {name}")
                for name, expr in FEATURE_EXPRESSIONS.items()
            ),
        )
        .withColumn("label", F.col("is_superhost").cast("double"))
    )
    return learner.run(hosts, ["host_id", "listing_count", "is_superhost"], target)


def _area_under_roc(predictions: DataFrame) -> dict:
    holdout_df = predictions.filter("held_out").selectExpr(
        "double(is_superhost) label", "probability"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        holdout_df
    )
    return {"held_out": holdout_df.count(), "area_under_roc": auc}


def query_superhost_classifier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train the superhost classifier and score hosts."""
    listings = Tables(spark, data_dir).listings("dimensions", "facts")
    return classify_hosts(
        listings, Table(spark, target or new_scratch_path(spark, "superhost-model"))
    )
