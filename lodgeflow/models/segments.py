"""Cluster listings into segments with similar amenities."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.amenities import amenity_set, has_amenity
from lodgeflow.operators.shaping import cached, repartition_small_scan
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import new_scratch_path
from lodgeflow.sources.tables import Tables

_SEGMENTS_SCHEMA = (
    "_id string, amenity_count int, segment_no int, squared_distance double"
)
_CENTROIDS_SCHEMA = "segment_no int, amenity string, share double"


def segment_listings(
    listings: DataFrame, target: Table, k: int = 5, seed: int = 1
) -> DataFrame:
    """Write and return each listing's k-means segment and squared distance to its centroid.

    Listings are encoded as binary amenity vectors; those with no amenities are dropped. Also
    writes ``centres``, the fraction of listings in each segment that offer each amenity.
    """
    spark = listings.sparkSession
    with cached(
        listings.filter(has_amenity()).select("_id", amenity_set().alias("set"))
    ) as amenities_df:
        if amenities_df.isEmpty():
            assignments, centroids = (
                spark.createDataFrame([], schema)
                for schema in (_SEGMENTS_SCHEMA, _CENTROIDS_SCHEMA)
            )
        else:
            assignments, centroids = _fit_kmeans(amenities_df, k, seed)
        target.replace(assignments, centres=centroids)
    return target.read()


def _fit_kmeans(
    amenities_df: DataFrame, k: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    vocab_size = amenities_df.select(F.explode("set")).distinct().count()
    encoder = CountVectorizer(
        inputCol="set", outputCol="features", vocabSize=vocab_size
    ).fit(amenities_df)
    features_df = encoder.transform(amenities_df)
    model = KMeans(k=k, seed=seed, tol=0.01, predictionCol="segment_no").fit(
        features_df
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    # For a binary vector x, |x - c|^2 = |c|^2 + |x|^2 - 2 x.c needs only the non-zero indices of x.
    weights = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    squared_norms = F.lit(
        [sum(share * share for share in centroid) for centroid in centroids]
    )
    segment = F.col("segment_no")
    amenity_indices = F.unwrap_udt("features")["indices"]
    dot = F.aggregate(
        amenity_indices, F.lit(0.0), lambda acc, i: acc + weights[segment][i]
    )
    assignments = model.transform(features_df).select(
        "_id",
        F.array_size("set").alias("amenity_count"),
        "segment_no",
        F.greatest(squared_norms[segment] + F.size("set") - 2 * dot, F.lit(0.0)).alias(
            "squared_distance"
        ),
    )
    vocabulary = F.from_json(F.lit(json.dumps(encoder.vocabulary)), "array<string>")
    amenity_shares = (
        amenities_df.sparkSession.range(0, 1, 1, 1)
        .select(F.posexplode(weights).alias("segment_no", "centre"))
        .select(
            "segment_no",
            F.inline(F.arrays_zip(vocabulary, "centre")).alias("amenity", "share"),
        )
    )
    return assignments, amenity_shares


def query_listing_segments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Segment the listings into five groups with similar amenities."""
    listings = repartition_small_scan(Tables(spark, data_dir).dimensions, "_id")
    return segment_listings(
        listings, Table(spark, target or new_scratch_path(spark, "segments"))
    )
