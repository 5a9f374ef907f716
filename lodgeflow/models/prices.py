"""Predict a listing's nightly price from its location, type, size and amenities."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.amenities import amenity_set
from lodgeflow.models.training import (
    HASHED_FEATURES,
    SupervisedLearner,
    clamp,
    build_ridge_regression,
)
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import new_scratch_path
from lodgeflow.sources.tables import Tables

CATEGORICAL_COLUMNS = ("country", "market", "property_type", "room_type")
SIZE_COLUMNS = ("accommodates", "bedrooms", "beds", "bathrooms")
SIZE_THRESHOLDS = (1, 2, 3, 4, 5, 6, 8, 10, 14)


def traits() -> Column:
    """Return a listing's feature tokens, such as ``room_type=Private room`` and ``beds>=2``."""
    category_exprs = [f"'{name}=' || {name}" for name in CATEGORICAL_COLUMNS]
    size_exprs = [
        f"IF({name} >= {n}, '{name}>={n}', NULL)"
        for name in SIZE_COLUMNS
        for n in SIZE_THRESHOLDS
    ]
    tokens = F.expr(f"array('listing', {', '.join(category_exprs + size_exprs)})")
    return F.concat(F.array_compact(tokens), F.coalesce(amenity_set(), F.array()))


def suggest_prices(
    listings: DataFrame, target: Table, num_features: int = HASHED_FEATURES
) -> DataFrame:
    """Train on listings with a positive price and return a ``predicted_price`` for every listing.

    The model is a ridge regression on log price, so feature effects are multiplicative. Every
    feature has a weight, and regularization shrinks markets with few listings towards their
    country's estimate.
    """
    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features
    )
    learner = SupervisedLearner(
        name="price model",
        pipeline=lambda train_df: Pipeline(
            stages=[encoder, build_ridge_regression(train_df, prior_rows=5)]
        ),
        output="predicted_price",
        prediction=F.exp(clamp(F.col("prediction"), -5.0, 37.0)),
        prior=1.0,
        evaluate=_evaluate_log_mae,
    )
    examples = listings.select(
        "_id",
        "price",
        traits().alias("traits"),
        F.expr("IF(price > 0, ln(price), NULL) AS label"),
    )
    return learner.run(examples, ["_id", "price"], target)


def _evaluate_log_mae(predictions: DataFrame) -> dict:
    """Compute the holdout MAE of log price for the model and for a training-median baseline."""
    train_df = predictions.filter("price > 0 AND NOT held_out")
    median = train_df.agg(F.percentile_approx(F.ln("price"), 0.5)).scalar()
    metrics = (
        predictions.filter("held_out")
        .withColumn("median", median)
        .selectExpr(
            "count(*) AS held_out",
            "avg(abs(ln(price) - ln(predicted_price))) AS log_error",
            "avg(abs(ln(price) - median)) AS median_log_error",
        )
    )
    return metrics.first().asDict()


def query_price_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train the price model and suggest a nightly price for all listings, even unpriced ones."""
    output = Table(spark, target or new_scratch_path(spark, "price-model"))
    return suggest_prices(Tables(spark, data_dir).listings(), output)
