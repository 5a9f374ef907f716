"""Recommend listings to guests using item-based collaborative filtering on reviews.

To avoid scoring every guest against every listing, candidates are limited to the nearest neighbours
of the listings a guest has reviewed, plus enough popular listings to fill the top k. The cost
therefore scales with the number of reviews.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.joins import salted_join
from lodgeflow.operators.ranking import number_rows, top_k_per_group
from lodgeflow.operators.shaping import union_by_name
from lodgeflow.operators.windows import GroupWindows, row_count
from lodgeflow.plans.feeds import get_listing_guest_pairs
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import materialize, new_scratch_path
from lodgeflow.sources.summary import report_figures
from lodgeflow.sources.tables import Tables

# Added to a listing's guest count to shrink similarity scores that are based on few guests.
SHRINKAGE = 20

# A guest's listings are hashed into buckets of about this size and paired only within a bucket.
BUCKET_LISTINGS = 16


def recommend(visits: DataFrame, k: int = 10) -> DataFrame:
    """Return each guest's top ``k`` listings from ``visits``, excluding those they have reviewed.

    A neighbour's score is the fraction of a reviewed listing's guests who have both in the same
    bucket, summed over the guest's listings. A popular listing's score is its share of all reviews.
    ``visits`` must contain distinct pairs. It is read several times and should be materialized.
    """
    guest_counts = visits.groupBy("listing_id").agg(F.count("*").alias("guests"))
    popularity = number_rows(guest_counts, [F.desc("guests"), "listing_id"])
    reviewed = visits.withColumn("score", F.lit(None).cast("double"))
    scores = (
        union_by_name(
            [
                _find_item_neighbours(visits, popularity, k),
                _get_popular_candidates(visits, popularity, k),
                reviewed,
            ]
        )
        .groupBy("reviewer_id", "listing_id")
        .agg(F.sum("score").alias("score"), F.bool_or(F.isnull("score")).alias("known"))
        .filter("NOT known")
    )
    top_k = top_k_per_group(scores, ["reviewer_id"], [F.desc("score"), "listing_id"], k)
    return top_k.select("reviewer_id", "row_no", "listing_id", "score")


def recommend_and_evaluate(
    reviews: DataFrame, cutoff: str, target: Table, k: int = 10
) -> DataFrame:
    """Write and return recommendations based on reviews dated before ``cutoff``.

    Also writes ``quality``, which counts the guests who later reviewed a recommended listing.
    """
    before_cutoff = F.col("review_date") < F.lit(cutoff).cast("timestamp_ntz")
    recommendations = recommend(
        materialize(get_listing_guest_pairs(reviews.filter(before_cutoff))), k
    )
    spark = reviews.sparkSession
    with target.commit() as output_dir:
        recommendations.write.parquet(f"{output_dir}/rows")
        saved_df = spark.read.schema(recommendations.schema).parquet(
            f"{output_dir}/rows"
        )
        matched_df = saved_df.join(
            get_listing_guest_pairs(reviews.filter(~before_cutoff)),
            ["reviewer_id", "listing_id"],
        )
        hit_count = matched_df.select("reviewer_id").distinct().count()
        guest_count = saved_df.filter("row_no = 1").count()
        metrics = report_figures(
            spark, "recommendations", guests=guest_count, hits=hit_count
        )
        metrics.write.parquet(f"{output_dir}/quality")
    return saved_df


def _find_item_neighbours(
    visits: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Score candidates by co-occurrence, using every review but bounding the pairs per review."""
    bucket_counts = visits.groupBy("reviewer_id").agg(
        F.ceil(F.count("*") / BUCKET_LISTINGS).alias("n")
    )
    cooccurrences = (
        salted_join(visits, bucket_counts, ["reviewer_id"])
        .groupBy(
            "reviewer_id", F.pmod(F.xxhash64("reviewer_id", "listing_id"), F.col("n"))
        )
        .agg(F.collect_list("listing_id").alias("bucket"))
        .select("bucket", F.explode("bucket").alias("listing_id"))
        .select("listing_id", F.explode("bucket").alias("other"))
        .filter("listing_id != other")
        .groupBy("listing_id", "other")
        .agg(F.count("*").alias("shared"))
    )
    similarities = (
        top_k_per_group(cooccurrences, ["listing_id"], [F.desc("shared"), "other"], k)
        .drop("row_no")
        .join(popularity, "listing_id")
        .selectExpr("listing_id", "other", f"shared / (guests + {SHRINKAGE}) AS score")
    )
    candidates = salted_join(visits, similarities, ["listing_id"])
    return candidates.selectExpr("reviewer_id", "other AS listing_id", "score")


def _get_popular_candidates(
    visits: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return the ``k + n`` most popular listings for each guest who has reviewed ``n`` listings.

    This leaves at least ``k`` unreviewed candidates. Each of a guest's rows generates one extra
    rank, so the work for a very active guest stays distributed across partitions.
    """
    numbered = GroupWindows(visits, ["reviewer_id"], ["listing_id"]).add(
        visits, nth=row_count()
    )
    candidate_ranks = numbered.selectExpr(
        "reviewer_id",
        f"explode(sequence(IF(nth = 1, 1, {k} + nth), {k} + nth)) AS row_no",
    )
    share = F.col("guests") / visits.agg(F.count("*")).scalar()
    ranked = popularity.select("row_no", "listing_id", share.alias("score"))
    return salted_join(candidate_ranks, ranked, ["row_no"]).drop("row_no")


def query_recommend_listings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: str = "2024-11-01",
) -> DataFrame:
    """Recommend ten listings to each guest, based on reviews written before a cutoff date."""
    output = Table(spark, target or new_scratch_path(spark, "recommendations"))
    return recommend_and_evaluate(Tables(spark, data_dir).reviews, cutoff, output)
