"""Review-based demand metrics by market, listing and guest."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.functions.text import contains_any, all_non_empty
from lodgeflow.functions.times import month_start
from lodgeflow.operators.joins import salted_join
from lodgeflow.operators.overlaps import top_overlaps
from lodgeflow.plans.feeds import get_listing_guest_pairs, select_listing_attributes
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import materialize, new_scratch_path
from lodgeflow.sources.tables import Tables

# Maps each review theme to lowercase keywords, matched as substrings of the review text.
THEMES = {
    "cleanliness": ("clean", "dirty", "spotless"),
    "noise": ("noise", "noisy", "quiet"),
    "value": ("value", "expensive"),
}


def explode_embedded_reviews(facts: DataFrame) -> DataFrame:
    """Explode fact documents into one row per embedded review.

    Null elements are dropped after numbering, which leaves gaps in ``review_no``.
    """
    return (
        facts.selectExpr("_id", "posexplode(reviews) AS (place, review)")
        .filter("review IS NOT NULL")
        .selectExpr(
            "_id",
            "place + 1 AS review_no",
            "review.reviewer_id",
            "review.date AS review_date",
            "review.comments",
        )
    )


def monthly_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Count reviews and distinct reviewers per market and month.

    Includes the previous month's review count and a running total. The windows run over one row
    per market and month.
    """
    dated_reviews = reviews.filter("review_date IS NOT NULL").select(
        "review_id",
        "listing_id",
        "reviewer_id",
        month_start("review_date").alias("month_start"),
    )
    window = Window.partitionBy("market").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return (
        salted_join(
            dated_reviews, select_listing_attributes(listings, "market"), ["listing_id"]
        )
        .drop("listing_id")
        .distinct()
        .groupBy("market", "month_start")
        .agg(
            F.count("*").alias("review_count"),
            F.count_distinct("reviewer_id").alias("reviewer_count"),
        )
        .withColumns(
            {
                "previous_count": F.when(
                    is_consecutive, F.lag("review_count").over(window)
                ).otherwise(0),
                "running_count": F.sum("review_count").over(window),
            }
        )
    )


def review_pace(reviews: DataFrame) -> DataFrame:
    """Compute each listing's longest gap between reviews and peak rolling 30-day review count.

    Reviews are pre-aggregated by day, so the windows run over one row per listing and day.
    """
    daily_counts = (
        reviews.filter("review_date IS NOT NULL")
        .selectExpr("review_id", "listing_id", "CAST(review_date AS date) AS day")
        .distinct()
        .groupBy("listing_id", "day")
        .count()
    )
    window = Window.partitionBy("listing_id").orderBy("day_no")
    return (
        daily_counts.withColumn("day_no", F.unix_date("day"))
        .withColumns(
            {
                "gap": F.col("day_no") - F.lag("day_no").over(window),
                "recent": F.sum("count").over(window.rangeBetween(-29, 0)),
            }
        )
        .groupBy("listing_id")
        .agg(
            F.sum("count").alias("review_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max("gap").alias("longest_gap_days"),
            F.max("recent").alias("peak_30_days"),
        )
    )


def guest_cohorts(reviews: DataFrame) -> DataFrame:
    """Count active guests by cohort (year of first review) and years since that review."""
    return (
        reviews.filter(all_non_empty("reviewer_id") & F.isnotnull("review_date"))
        .groupBy("reviewer_id")
        .agg(F.collect_set(F.year("review_date")).alias("years"))
        .selectExpr("array_min(years) AS cohort_year", "explode(years) AS year")
        .groupBy("cohort_year", F.expr("year - cohort_year AS years_since"))
        .agg(F.count("*").alias("active_count"))
        .withColumn(
            "cohort_size", F.max("active_count").over(Window.partitionBy("cohort_year"))
        )
    )


def theme_coverage(
    facts: DataFrame, listings: DataFrame, themes: Mapping[str, Sequence[str]] = THEMES
) -> DataFrame:
    """Count embedded reviews with non-empty text per market, in total and for each theme.

    Matches are aggregated per listing before the join to avoid shuffling the review text.
    """
    conditions = {
        f"{name}_count": contains_any("text", terms) for name, terms in themes.items()
    }
    counts_by_listing = (
        facts.selectExpr("_id AS listing_id", "explode(reviews.comments) AS comments")
        .filter(all_non_empty("comments"))
        .withColumn("text", F.lower("comments"))
        .groupBy("listing_id")
        .agg(
            F.count("*").alias("review_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    return (
        counts_by_listing.join(
            select_listing_attributes(listings, "market"), "listing_id"
        )
        .groupBy("market")
        .agg(*(F.sum(name).alias(name) for name in ["review_count", *conditions]))
    )


def closest_competitors(
    reviews: DataFrame, k: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each listing's top ``k`` competitors by shared guest count, using all guests."""
    listing_guest_pairs = materialize(
        get_listing_guest_pairs(reviews).toDF("item", "member")
    )
    return top_overlaps(listing_guest_pairs, k, min_shared).selectExpr(
        "item AS listing_id",
        "row_no",
        "other AS other_id",
        "shared AS shared_reviewers",
    )


def query_extract_reviews(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the reviews embedded in fact documents to a flat table and read it back."""
    reviews_table = Table(spark, target or new_scratch_path(spark, "reviews"))
    reviews_table.replace(explode_embedded_reviews(Tables(spark, data_dir).facts))
    return reviews_table.read()


def query_monthly_reviews_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure demand per market using monthly review and reviewer counts."""
    tables = Tables(spark, data_dir)
    return monthly_reviews(tables.reviews, tables.flat("dimensions"))


def query_review_pace_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's longest gap between reviews and peak rolling 30-day review count."""
    return review_pace(Tables(spark, data_dir).reviews)


def query_guest_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure guest retention over the union of embedded reviews and the review feed."""
    tables = Tables(spark, data_dir)
    columns = ["reviewer_id", "review_date"]
    embedded = tables.facts.selectExpr(
        "inline(arrays_zip(reviews.reviewer_id, reviews.date))"
    )
    return guest_cohorts(
        tables.reviews.select(*columns).unionByName(embedded.toDF(*columns))
    )


def query_review_keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each market's embedded reviews that mention cleanliness, noise or value."""
    tables = Tables(spark, data_dir)
    return theme_coverage(tables.facts, tables.flat("dimensions"))


def query_also_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five closest competitors by shared guests."""
    return closest_competitors(Tables(spark, data_dir).reviews)
