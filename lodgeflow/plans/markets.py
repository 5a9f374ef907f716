"""Market breakdowns beyond the standard reports, and guest flows between markets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.functions.amounts import percent
from lodgeflow.functions.text import all_non_empty
from lodgeflow.functions.times import month_start
from lodgeflow.operators.graphs import page_rank
from lodgeflow.operators.joins import salted_join
from lodgeflow.operators.ranking import top_k_per_group
from lodgeflow.operators.summaries import grouped_count
from lodgeflow.operators.windows import GroupWindows, greatest, least
from lodgeflow.plans.feeds import filter_dated_scrapes, select_listing_attributes
from lodgeflow.plans.reports import is_flexible, is_well_rated
from lodgeflow.sources.scratch import materialize
from lodgeflow.sources.tables import Tables

# Cancellation policy categories, most lenient first.
POLICY_KINDS = ("flexible", "moderate", "strict", "other")


def policy_kind() -> Column:
    """Classify the cancellation policy as one of ``POLICY_KINDS``; null maps to ``other``."""
    policy = F.lower("cancellation_policy")
    return (
        F.when(is_flexible(), "flexible")
        .when(policy == "moderate", "moderate")
        .when(policy.contains("strict"), "strict")
        .otherwise("other")
    )


def top_reviewed_per_market(listings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` well-rated listings per market by review count."""
    well_rated = listings.filter(all_non_empty("market") & is_well_rated())
    return top_k_per_group(
        well_rated, ["market"], [F.desc("number_of_reviews"), "_id"], k
    ).selectExpr(
        "market",
        "row_no",
        "_id",
        "name",
        "number_of_reviews AS review_count",
        "review_scores_rating AS rating",
    )


def policy_mix(listings: DataFrame, min_count: int = 3) -> DataFrame:
    """Count each market's listings by policy category, with the percentage that are flexible."""
    return (
        listings.filter(all_non_empty("market"))
        .select("market", policy_kind().alias("kind"))
        .groupBy("market")
        .agg(
            F.count("*").alias("listing_count"),
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}_count")
                for kind in POLICY_KINDS
            ),
        )
        .filter(F.col("listing_count") >= min_count)
        .withColumn("flexible_pct", percent("flexible_count", "listing_count"))
    )


def availability_bands(listings: DataFrame, min_count: int = 5) -> DataFrame:
    """Compute the distribution of each market's listings across yearly availability bands."""
    band = F.expr("""CASE
        WHEN availability_365 NOT BETWEEN 0 AND 365 THEN 'invalid'
        WHEN availability_365 = 0 THEN 'none'
        WHEN availability_365 <= 90 THEN 'low'
        WHEN availability_365 <= 270 THEN 'medium'
        ELSE 'high'
    END""")
    with_availability = listings.filter(
        all_non_empty("market") & F.isnotnull("availability_365")
    )
    return (
        grouped_count(with_availability.withColumn("band", band), ["market", "band"])
        .withColumn(
            "in_market", F.sum("listing_count").over(Window.partitionBy("market"))
        )
        .filter(F.col("in_market") >= min_count)
        .withColumn("pct_of_market", percent("listing_count", "in_market"))
        .drop("in_market")
    )


def supply_changes(scrapes: DataFrame) -> DataFrame:
    """Return the scrapes where a listing becomes active or is delisted, with the ``change`` type.

    The type is ``entry`` on first activation, ``return`` on reactivation and ``exit`` on delisting.
    Only the highest ``scrape_id`` per listing and timestamp is used, so duplicates and late
    arrival do not affect the result.
    """
    dated_scrapes = filter_dated_scrapes(scrapes)
    deduplicated = dated_scrapes.groupBy("listing_id", "last_scraped").agg(
        F.max_by("delisted", "scrape_id").alias("delisted")
    )
    status_history = GroupWindows(dated_scrapes, ["listing_id"], ["last_scraped"]).add(
        deduplicated,
        previous=greatest(F.struct("last_scraped", "delisted")).before(),
        never_offered=least("delisted").before(),
    )
    return status_history.filter("delisted != nvl(previous.delisted, true)").selectExpr(
        "listing_id",
        "last_scraped",
        "IF(delisted, 'exit', IF(nvl(never_offered, true), 'entry', 'return')) AS change",
    )


def market_supply_changes(scrapes: DataFrame, listings: DataFrame) -> DataFrame:
    """Count entries, returns, exits and month-end active listings by market and month.

    Months with no changes are omitted.
    """
    count_columns = {kind: f"{kind}_count" for kind in ("entry", "return", "exit")}
    cumulative_window = Window.partitionBy("market").orderBy("month_start")
    active_count = F.sum(F.expr("entry_count + return_count - exit_count")).over(
        cumulative_window
    )
    # Pre-aggregate before the join to reduce a frequently changing listing to one row per month.
    return (
        supply_changes(scrapes)
        .groupBy("listing_id", month_start("last_scraped").alias("month_start"))
        .agg(
            *(
                F.count_if(F.col("change") == kind).alias(name)
                for kind, name in count_columns.items()
            )
        )
        .join(select_listing_attributes(listings, "market"), "listing_id")
        .groupBy("market", "month_start")
        .agg(*(F.sum(name).alias(name) for name in count_columns.values()))
        .withColumn("offered_count", active_count)
    )


def market_moves(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Count transitions between different markets in each guest's consecutive reviews.

    Each row is an edge from ``source`` to ``target``, with the total count as its ``weight``.
    """
    sort_keys = ["review_date", "review_id"]
    valid_reviews = reviews.filter(
        all_non_empty("reviewer_id") & F.isnotnull("review_date")
    ).select("reviewer_id", *sort_keys, "listing_id")
    with_market = salted_join(
        valid_reviews, select_listing_attributes(listings, "market"), ["listing_id"]
    )
    with_previous = GroupWindows(valid_reviews, ["reviewer_id"], sort_keys).add(
        with_market.drop("listing_id").distinct(),
        previous=greatest(F.struct(*sort_keys, "market")).before(),
    )
    return (
        with_previous.selectExpr("previous.market AS source", "market AS target")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def market_flow_rank(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each market's inbound and outbound transition counts and its PageRank ``score``."""
    edges = materialize(market_moves(reviews, listings))
    endpoints = F.expr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (market, came, went)"
    )
    weighted_degrees = (
        edges.select(endpoints)
        .groupBy("market")
        .agg(F.sum("came").alias("moves_in"), F.sum("went").alias("moves_out"))
    )
    return weighted_degrees.join(
        page_rank(edges).withColumnRenamed("node", "market"), "market"
    )


def query_top_reviewed_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten well-rated listings per market by review count."""
    return top_reviewed_per_market(Tables(spark, data_dir).listings())


def query_policy_mix_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate cancellation policies by market."""
    return policy_mix(Tables(spark, data_dir).flat("dimensions"))


def query_availability_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how yearly availability is distributed in each market."""
    return availability_bands(Tables(spark, data_dir).listings("dimensions", "facts"))


def query_market_supply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each market's monthly supply: new, delisted and reactivated listings."""
    tables = Tables(spark, data_dir)
    return market_supply_changes(tables.scrapes, tables.flat("dimensions"))


def query_market_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by PageRank over guests' market transitions between consecutive reviews."""
    tables = Tables(spark, data_dir)
    return market_flow_rank(tables.reviews, tables.flat("dimensions"))
