"""Ad hoc drill-down queries for the standard reports.

These expose the listings behind a report's metrics, the groups excluded by its row limit, and the
reports' input data. Each query reuses the same predicates and operators as the reports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.amenities import family_flags
from lodgeflow.functions.amounts import percent, rounded_ratio, unwrap_amount
from lodgeflow.functions.text import contains_any, all_non_empty, sorted_join
from lodgeflow.operators import summaries
from lodgeflow.operators.ranking import number_rows, top_k
from lodgeflow.operators.shaping import flatten, union_by_name
from lodgeflow.plans.loading import host_label
from lodgeflow.plans.markets import POLICY_KINDS, policy_kind
from lodgeflow.plans.reports import is_flexible, is_large_superhost, is_well_rated
from lodgeflow.plans.splitting import describe_projection
from lodgeflow.plans.views import run_sql
from lodgeflow.sources.collection import require_documents
from lodgeflow.sources.tables import Tables

FEE_FIELDS = ("price", "cleaning_fee", "security_deposit", "extra_people")

# Title keywords that indicate a waterside listing.
WATERSIDE_TERMS = ("beach", "harbour", "pier")

MARKETS_ABOVE_AVERAGE_SQL = """
    WITH markets AS (
        SELECT market, count(*) AS listing_count, sum(availability_365) AS days
        FROM listings
        WHERE market != '' AND availability_365 IS NOT NULL
        GROUP BY market
    ),
    means AS (
        SELECT market, listing_count, days / listing_count AS market_mean,
               (SELECT sum(days) / sum(listing_count) FROM markets) AS overall_mean
        FROM markets
    )
    SELECT * FROM means WHERE market_mean > overall_mean
"""


def _read_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).flat("dimensions")


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).flat("facts")


def query_dimension_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened dimension collection, raising an error if it is empty."""
    documents = require_documents(_read_dimensions(spark, data_dir), "dimension")
    return documents.withColumn("amenities", F.array_join("amenities", "|"))


def query_dataset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored dataset."""
    return union_by_name(
        df.agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
        for name, df in Tables(spark, data_dir).datasets().items()
    )


def query_stated_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which fee fields each source document contains, distinguishing missing from null."""
    return describe_projection(Tables(spark, data_dir).lines, FEE_FIELDS).drop("doc")


def query_listing_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's title and URL, using the column names a search index expects."""
    return Tables(spark, data_dir).elemental.selectExpr(
        "'listing' AS kind", "_id AS listing_id", "name AS title", "listing_url AS url"
    )


def query_hosts_and_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each listing's host and address structs into top-level columns."""
    return flatten(Tables(spark, data_dir).dimensions.select("_id", "host", "address"))


def query_host_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the host and address columns of the first five listings by ``_id``."""
    return top_k(query_hosts_and_places(spark, data_dir), ["_id"], 5)


def query_host_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's host display name, as shown in the collection spot check."""
    return _read_dimensions(spark, data_dir).select("_id", host_label())


def query_decoded_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price string with the parsed value used by the reports."""
    return Tables(spark, data_dir).facts.select(
        "_id",
        F.col("price.$numberDecimal").alias("price_text"),
        unwrap_amount("price").cast("double").alias("price"),
    )


def query_rated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with a non-null rating."""
    rated = _read_facts(spark, data_dir).filter(F.isnotnull("review_scores_rating"))
    return rated.select("_id", "review_scores_rating")


def query_well_rated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings eligible for the most-reviewed report."""
    well_rated = _read_facts(spark, data_dir).filter(is_well_rated())
    return well_rated.select("_id", "review_scores_rating", "number_of_reviews")


def query_located_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with a non-empty country and market."""
    with_location = _read_dimensions(spark, data_dir).filter(
        all_non_empty("country", "market")
    )
    return with_location.select("_id", "country", "market")


def query_flexible_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with a flexible cancellation policy, including the raw policy value."""
    flexible = _read_dimensions(spark, data_dir).filter(is_flexible())
    return flexible.select("_id", "market", "cancellation_policy")


def query_equipped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, pipe-delimited amenities of each listing that has at least one."""
    with_amenities = _read_dimensions(spark, data_dir).filter(
        F.array_size("amenities") > 0
    )
    return with_amenities.select(
        "_id", sorted_join(F.col("amenities"), "|").alias("amenities")
    )


def query_waterside_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose title contains any of ``WATERSIDE_TERMS``, ignoring case."""
    titles = Tables(spark, data_dir).elemental.select("_id", "name")
    return titles.filter(contains_any("lower(name)", WATERSIDE_TERMS))


def query_listing_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing and matching report condition."""
    tables = Tables(spark, data_dir)
    listings_by_badge = {
        "well_rated": tables.flat("facts").filter(is_well_rated()),
        "flexible": tables.flat("dimensions").filter(is_flexible()),
        "large_superhost": tables.flat("dimensions").filter(is_large_superhost()),
    }
    return union_by_name(
        df.select("_id", F.lit(badge).alias("badge"))
        for badge, df in listings_by_badge.items()
    )


def query_listing_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined input rows of the availability report."""
    listings = Tables(spark, data_dir).listings("dimensions", "facts")
    return listings.select("_id", "market", "availability_365")


def query_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined input rows of the price report."""
    return (
        Tables(spark, data_dir)
        .listings()
        .select("_id", "property_type", "country", "price")
    )


def query_listing_amenity_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-listing amenity family flags used by the amenity report."""
    flags = [flag.alias(f"has_{family}") for family, flag in family_flags().items()]
    return _read_dimensions(spark, data_dir).select("_id", *flags)


def query_listing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each listing's flexible and superhost flags as 0/1 for summing; null becomes 0."""
    conditions = {
        "is_flexible": is_flexible(),
        "is_superhost": F.col("host_is_superhost"),
    }
    return _read_dimensions(spark, data_dir).select(
        "_id",
        *(
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in conditions.items()
        ),
    )


def query_policy_strictness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's policy category and strictness rank, where 1 is the most lenient."""
    policies = _read_dimensions(spark, data_dir).select(
        "_id", policy_kind().alias("kind")
    )
    return policies.withColumn(
        "strictness", F.array_position(F.lit([*POLICY_KINDS]), F.col("kind"))
    )


def query_amenity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's amenity count, or null if its amenities array is null."""
    return _read_dimensions(spark, data_dir).selectExpr(
        "_id", "array_size(amenities) AS amenity_count"
    )


def query_price_per_guest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nightly price per guest at full occupancy, rounded half-up to cents."""
    price_per_guest = rounded_ratio("price", "accommodates").alias("price_per_guest")
    return (
        _read_facts(spark, data_dir)
        .filter("accommodates > 0")
        .select("_id", price_per_guest)
    )


def query_share_of_year_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of the next 365 days that each listing is available."""
    pct_available = percent("availability_365", "365").alias("pct_available")
    return _read_facts(spark, data_dir).select("_id", pct_available)


def query_listings_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by country and market, including missing values."""
    return summaries.grouped_count(
        _read_dimensions(spark, data_dir), ["country", "market"]
    )


def query_reportable_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markets with at least five listings."""
    with_market = _read_dimensions(spark, data_dir).filter(all_non_empty("market"))
    return summaries.grouped_count(with_market, ["market"], min_count=5)


def query_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reportable market's percentage of all listings in reportable markets."""
    markets = query_reportable_markets(spark, data_dir)
    return summaries.share_of_total(markets, "listing_count", "pct_of_total")


def query_markets_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reportable markets by descending listing count."""
    markets = query_reportable_markets(spark, data_dir)
    return number_rows(markets, [F.desc("listing_count"), "market"]).orderBy("row_no")


def query_markets_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markets whose mean availability exceeds the overall mean."""
    return run_sql(Tables(spark, data_dir), MARKETS_ABOVE_AVERAGE_SQL)


def query_policy_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw cancellation policy value with its lowercase form and listing count."""
    counts = summaries.grouped_count(
        _read_dimensions(spark, data_dir), ["cancellation_policy"]
    )
    return counts.withColumn("policy", F.lower("cancellation_policy"))


def query_policies_by_strictness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by policy category, most lenient first."""
    policies = query_policy_strictness(spark, data_dir)
    return summaries.grouped_count(policies, ["strictness", "kind"]).orderBy(
        "strictness"
    )


def query_rating_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per room type."""
    listings = Tables(spark, data_dir).listings("elemental", "facts")
    return summaries.grouped_mean(
        listings, ["room_type"], "review_scores_rating", "avg_rating"
    )


def query_host_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct markets by host name, declared listing count and superhost flag."""
    group_keys = ["host_name", "host_listings_count", "host_is_superhost"]
    market_count = F.count_distinct("market").alias("market_count")
    return _read_dimensions(spark, data_dir).groupBy(*group_keys).agg(market_count)


def query_policies_on_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct cancellation policy categories in each market."""
    policy_kinds = sorted_join(F.collect_set(policy_kind()), "|").alias("kinds")
    return _read_dimensions(spark, data_dir).groupBy("market").agg(policy_kinds)


def query_report_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension documents that match each report condition."""
    conditions = {
        "stored": F.lit(True),
        "with_market": all_non_empty("market"),
        "flexible": is_flexible(),
        "large_superhost": is_large_superhost(),
    }
    return summaries.conditional_counts(_read_dimensions(spark, data_dir), conditions)


def query_dearest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 highest-priced listings, which skew the price report's means the most."""
    prices = (
        _read_facts(spark, data_dir).select("_id", "price").filter("price IS NOT NULL")
    )
    return top_k(prices, [F.desc("price"), "_id"], 15)


def query_largest_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hosts by observed, rather than declared, listing count."""
    with_host = _read_dimensions(spark, data_dir).filter(all_non_empty("host_id"))
    counts = summaries.grouped_count(with_host, ["host_id"])
    return top_k(counts, [F.desc("listing_count"), "host_id"], 20)
