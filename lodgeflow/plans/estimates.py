"""Approximate aggregations using bounded-size sketches, and stratified sampling for previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.text import all_non_empty
from lodgeflow.operators.joins import salted_join
from lodgeflow.operators.windows import GroupWindows, row_count
from lodgeflow.plans.feeds import extract_asking_prices, select_listing_attributes
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import new_scratch_path
from lodgeflow.sources.tables import Tables

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# A HyperLogLog sketch has at most 2^14 registers: 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14

# Pre-merge per-task sketches into this many groups so that no single task has to merge them all.
SKETCH_MERGE_PARALLELISM = 64

# Maps each key type checked for heavy hitters to its column.
KEY_COLUMNS = {"listing": "listing_id", "host": "host_id", "market": "market"}


def estimate_price_quantiles(
    scrapes: DataFrame, listings: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of all scraped prices per country. Each is an observed price."""
    prices = extract_asking_prices(scrapes).selectExpr(
        "listing_id", "scrape_id", "double(price) AS price"
    )
    quantiles = F.percentile_approx(
        "price", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        salted_join(
            prices, select_listing_attributes(listings, "country"), ["listing_id"]
        )
        .drop("listing_id")
        .distinct()
        .groupBy("country")
        .agg(
            F.count("price").alias("reading_count"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
        .filter("reading_count > 0")
    )


def guest_sketches(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each market's review ``row_count`` and a HyperLogLog ``sketch`` of reviewer IDs."""
    with_reviewer = reviews.filter(all_non_empty("reviewer_id")).select(
        "listing_id", "reviewer_id"
    )
    return (
        salted_join(
            with_reviewer,
            select_listing_attributes(listings, "country", "market"),
            ["listing_id"],
        )
        .groupBy("country", "market")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("reviewer_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_guests(sketches: DataFrame) -> DataFrame:
    """Roll up sketches to estimate distinct guests by market, by country and overall.

    The input may include sketches from multiple periods; a guest is counted once per group.
    """
    return (
        sketches.rollup("country", "market")
        .agg(
            (2 - F.bit_count(F.grouping_id())).alias("level_no"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reviewer_estimate"),
        )
        .select("level_no", "country", "market", "row_count", "reviewer_estimate")
    )


def find_heavy_hitters(
    reviews: DataFrame, listings: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Find listings, hosts and markets with at least ``1 / inverse_support`` of the feed's rows.

    Each key type uses a frequent-items sketch whose count error is under 25% of that threshold.
    Filtering at 75% of the threshold keeps every heavy hitter and excludes all keys below 50%.
    """
    listing_keys = listings.selectExpr("_id AS listing_id", "host_id", "market")
    review_keys = salted_join(
        reviews.select("listing_id"), listing_keys, ["listing_id"], "left"
    )
    max_items_tracked = 16 * inverse_support
    partial_sketches = [
        F.expr(
            f"approx_top_k_accumulate(coalesce({column}, ''), {max_items_tracked}) AS {kind}"
        )
        for kind, column in KEY_COLUMNS.items()
    ]
    estimates_sql = ", ".join(
        f"'{kind}', approx_top_k_estimate(approx_top_k_combine({kind}, {max_items_tracked}), {2 * inverse_support})"
        for kind in KEY_COLUMNS
    )
    return (
        review_keys.withColumn(
            "merger", F.pmod(F.spark_partition_id(), SKETCH_MERGE_PARALLELISM)
        )
        .groupBy("merger")
        .agg(F.count("*").alias("rows"), *partial_sketches)
        .groupBy(F.lit("all"))
        .agg(
            F.sum("rows").alias("feed_rows"),
            F.expr(f"map({estimates_sql}) AS sketches"),
        )
        .selectExpr("feed_rows", "explode(sketches) AS (key_kind, frequent)")
        .selectExpr(
            "feed_rows", "key_kind", "inline(frequent) AS (key_value, row_estimate)"
        )
        .filter(
            all_non_empty("key_value")
            & F.expr(f"{4 * inverse_support} * row_estimate >= 3 * feed_rows")
        )
        .drop("feed_rows")
    )


def sample_by_market(
    listings: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / downsample_factor)`` of each market's ``n`` listings.

    Weights sum to ``n`` per market. Listings are selected in order of a seeded hash of their key,
    so the sample is deterministic.
    """
    windows = GroupWindows(
        listings, ["market"], [F.xxhash64(F.lit(seed), "_id"), "_id"]
    )
    ranked = windows.add(
        listings, _ahead=row_count().before(), _size=row_count().overall()
    )
    sample_size = F.expr(f"(_size + {downsample_factor - 1}) DIV {downsample_factor}")
    sampled = ranked.filter(F.col("_ahead") < sample_size)
    return sampled.select(
        *listings.columns, (F.col("_size") / sample_size).alias("weight")
    )


def query_approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of scraped prices in each country."""
    tables = Tables(spark, data_dir)
    return estimate_price_quantiles(tables.scrapes, tables.flat("dimensions"))


def query_approx_distinct_guests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write per-market guest sketches and estimate distinct guests at each rollup level."""
    tables = Tables(spark, data_dir)
    sketch_table = Table(spark, target or new_scratch_path(spark, "guest-sketches"))
    sketch_table.replace(guest_sketches(tables.reviews, tables.flat("dimensions")))
    return estimate_distinct_guests(sketch_table.read())


def query_approx_review_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listings, hosts and markets that account for a large share of the review feed."""
    tables = Tables(spark, data_dir)
    return find_heavy_hitters(tables.reviews, tables.flat("dimensions"))


def query_sample_listings_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 10% sample of listings, stratified by market."""
    listings = Tables(spark, data_dir).flat("dimensions")
    return sample_by_market(
        listings.selectExpr(
            "_id", "market", "host_is_superhost IS TRUE AS is_superhost"
        )
    )
