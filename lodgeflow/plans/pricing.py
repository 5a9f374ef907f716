"""Pricing analytics: price distribution by market, price history, and total stay cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.functions.amenities import family_flags
from lodgeflow.functions.amounts import rounded_ratio
from lodgeflow.functions.text import all_non_empty
from lodgeflow.functions.times import month_start, descending_time_key
from lodgeflow.operators.joins import salted_join
from lodgeflow.operators.ranking import last_per_key, top_k_per_group
from lodgeflow.operators.summaries import at_percentile, value_ranks
from lodgeflow.operators.windows import GroupWindows, greatest, least
from lodgeflow.plans.feeds import (
    SCRAPE_ORDER,
    extract_asking_prices,
    filter_dated_scrapes,
    select_listing_attributes,
)
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import materialize, new_scratch_path
from lodgeflow.sources.tables import Tables


def price_rollup(
    listings: DataFrame, levels: Sequence[str] = ("country", "market", "property_type")
) -> DataFrame:
    """Roll up price statistics over ``levels``. ``level_no`` is the number of grouping columns.

    Pre-aggregates at the finest grain, so the rollup expands groups rather than listing rows.
    """
    pre_aggregated = (
        listings.filter(all_non_empty(*levels))
        .groupBy(*levels)
        .agg(
            F.count("price").alias("priced"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.sum("price").alias("total"),
        )
        .filter("priced > 0")
    )
    return (
        pre_aggregated.rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("level_no"),
            F.sum("priced").alias("listing_count"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
            rounded_ratio("sum(total)", "sum(priced)").alias("avg_price"),
        )
        .select(
            "level_no", *levels, "listing_count", "min_price", "max_price", "avg_price"
        )
    )


def price_percentiles(
    listings: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90),
    min_count: int = 5,
) -> DataFrame:
    """Compute exact price percentiles per market, without interpolation."""
    priced_listings = listings.filter(all_non_empty("market") & F.isnotnull("price"))
    return (
        value_ranks(priced_listings, ["market"], "price")
        .filter(F.col("size") >= min_count)
        .groupBy("market")
        .agg(
            F.max("size").alias("listing_count"),
            *(F.min(at_percentile("price", p)).alias(f"p{p}") for p in percentiles),
        )
    )


def price_against_peers(
    listings: DataFrame, min_peers: int = 5, factor: int = 5
) -> DataFrame:
    """Rank each listing by price within its market and room type, counting itself as a peer.

    A price more than ``factor`` times above or below the peer median is flagged as an outlier.
    """
    peer_keys = ["market", "room_type"]
    valid_listings = listings.filter(all_non_empty(*peer_keys) & F.isnotnull("price"))
    prices = materialize(valid_listings.select("_id", *peer_keys, "price"))
    ranks = value_ranks(prices, peer_keys, "price", median=50).filter(
        F.col("size") >= min_peers
    )
    return salted_join(prices, ranks, [*peer_keys, "price"]).selectExpr(
        "_id",
        "price",
        "size AS peer_count",
        "below AS cheaper_count",
        "median AS peer_median",
        f"price > {factor} * median OR {factor} * price < median AS is_outlier",
    )


def cheapest_stays(
    listings: DataFrame, nights: int = 3, guests: int = 4, k: int = 5
) -> DataFrame:
    """Return the ``k`` cheapest listings per market that have wifi and can accommodate the stay.

    The cost includes fees. Null or negative fees are treated as 0, and a null ``guests_included``
    defaults to 1.
    """
    extra_guests = f"greatest({guests} - coalesce(guests_included, 1), 0)"
    nightly_rate = f"price + greatest(extra_people, 0) * {extra_guests}"
    total_cost = F.expr(
        f"round({nights} * ({nightly_rate}) + greatest(cleaning_fee, 0), 2)"
    )
    eligible_listings = listings.filter(
        all_non_empty("market")
        & (F.col("accommodates") >= guests)
        & (F.col("price") > 0)
        & (_parse_night_limit("minimum_nights", nights) <= nights)
        & (_parse_night_limit("maximum_nights", nights) >= nights)
        & family_flags()["wifi"]
    ).select("market", "_id", total_cost.alias("cost"))
    return top_k_per_group(
        eligible_listings, ["market"], ["cost", "_id"], k
    ).selectExpr("market", "row_no", "_id", "CAST(cost AS double) AS total_cost")


def price_history(scrapes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per listing. The current row has a null ``valid_to``.

    Scrapes with the same timestamp are deduplicated, keeping the last to arrive. A null price is
    tracked like any other value. A descending time window finds each scrape's next price change,
    whose timestamp is the grouping key for its validity interval.
    """
    prices = extract_asking_prices(filter_dated_scrapes(scrapes))
    desc_windows = GroupWindows(
        prices, ["listing_id"], [descending_time_key("last_scraped")]
    )
    deduped = prices.groupBy("listing_id", "last_scraped").agg(
        F.max_by("price", "scrape_id").alias("price")
    )
    with_next = desc_windows.add(
        deduped, next=least(F.struct("last_scraped", "price")).before()
    )
    change_time = F.expr("IF(next.price <=> price, NULL, next.last_scraped)")
    return (
        desc_windows.add(with_next, valid_to=least(change_time))
        .groupBy("listing_id", "valid_to", "price")
        .agg(
            F.min("last_scraped").alias("valid_from"),
            F.count("*").alias("reading_count"),
        )
        .select("listing_id", "valid_from", "valid_to", "price", "reading_count")
    )


def price_at_review(reviews: DataFrame, scrapes: DataFrame) -> DataFrame:
    """As-of join each review to its listing's latest scrape and price at or before the review.

    Uses a union and a window per listing, so a review never matches more than one scrape. Reviews
    with a null date sort first and remain unmatched.
    """
    events = (
        extract_asking_prices(filter_dated_scrapes(scrapes))
        .withColumnRenamed("last_scraped", "time")
        .unionByName(
            reviews.selectExpr("listing_id", "review_date AS time", "review_id"),
            allowMissingColumns=True,
        )
    )
    event_windows = GroupWindows(
        events, ["listing_id"], ["time", "review_id", "scrape_id"]
    )
    scrape_struct = F.when(
        F.isnotnull("scrape_id"), F.struct("time", "scrape_id", "price")
    )
    return (
        event_windows.add(events.distinct(), shown=greatest(scrape_struct))
        .filter("review_id IS NOT NULL")
        .select("review_id", "listing_id", "shown.scrape_id", "shown.price")
    )


def monthly_price_index(scrapes: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the mean closing price and its like-for-like change per market and month.

    ``price_ratio`` compares only listings priced in both the current and previous month, so it is
    unaffected by listing churn. The window runs over one row per listing and month.
    """
    prices = extract_asking_prices(filter_dated_scrapes(scrapes)).withColumn(
        "month_start", month_start("last_scraped")
    )
    window = Window.partitionBy("listing_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return (
        last_per_key(prices, ["listing_id", "month_start"], SCRAPE_ORDER)
        .filter("price > 0")
        .withColumn("previous", F.when(is_consecutive, F.lag("price").over(window)))
        .join(select_listing_attributes(listings, "market"), "listing_id")
        .groupBy("market", "month_start")
        .agg(
            F.count("*").alias("listing_count"),
            F.expr("double(sum(price)) / count(*) AS avg_price"),
            F.count("previous").alias("matched_count"),
            F.expr(
                "double(sum(price) FILTER (WHERE previous IS NOT NULL)) / double(sum(previous))"
            ).alias("price_ratio"),
        )
    )


def _parse_night_limit(name: str, default: int) -> Column:
    """Parse a night limit, falling back to ``default`` unless the value is all digits.

    Casts to double because the value may overflow any integer type.
    """
    return F.when(
        F.col(name).rlike(r"^\d+\z"), F.col(name).try_cast("double")
    ).otherwise(default)


def query_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price by country, market and property type, with subtotals and a grand total."""
    return price_rollup(Tables(spark, data_dir).listings())


def query_price_percentiles_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 90th percentile of price per market."""
    return price_percentiles(Tables(spark, data_dir).listings("dimensions", "facts"))


def query_price_against_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank prices within each market and room type, and flag outliers."""
    return price_against_peers(Tables(spark, data_dir).listings())


def query_cheapest_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cheapest listings with wifi per market for three nights and four guests."""
    return cheapest_stays(Tables(spark, data_dir).listings("dimensions", "facts"))


def query_price_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each listing's price history to a table and read it back."""
    history_table = Table(spark, target or new_scratch_path(spark, "price-history"))
    history_table.replace(price_history(Tables(spark, data_dir).scrapes))
    return history_table.read()


def query_price_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the listing's price as of each review's date."""
    tables = Tables(spark, data_dir)
    return price_at_review(tables.reviews, tables.scrapes)


def query_monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and its like-for-like change per market and month."""
    tables = Tables(spark, data_dir)
    return monthly_price_index(tables.scrapes, tables.flat("dimensions"))
