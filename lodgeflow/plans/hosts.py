"""Host analytics: host table, superhost comparison, market concentration and relisting detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.amounts import rounded_mean
from lodgeflow.functions.text import all_non_empty
from lodgeflow.operators.graphs import connected_components
from lodgeflow.operators.joins import salted_join
from lodgeflow.operators.windows import GroupWindows, least, row_count
from lodgeflow.plans.reports import is_large_superhost, market_list_aggregates
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import materialize, new_scratch_path
from lodgeflow.sources.tables import Tables


def build_host_table(listings: DataFrame) -> DataFrame:
    """Build one row per host, with declared and observed listing counts.

    Conflicts between a host's listings are resolved by taking the most frequent name (smallest on
    ties), the logical OR of the superhost flags, and the maximum declared count.
    """
    with_host = listings.filter(all_non_empty("host_id"))
    host_names = (
        with_host.filter(all_non_empty("host_name"))
        .groupBy("host_id", "host_name")
        .count()
        .groupBy("host_id")
        .agg(F.expr("min_by(host_name, (-count, host_name)) AS host_name"))
    )
    host_metrics = with_host.groupBy("host_id").agg(
        F.expr("bool_or(host_is_superhost IS TRUE) AS is_superhost"),
        F.max("host_listings_count").alias("declared_listings"),
        F.count("*").alias("observed_listings"),
        F.expr("count(DISTINCT nullif(market, '')) AS market_count"),
    )
    return host_names.join(host_metrics, "host_id", "right")


def superhosts_by_identity(listings: DataFrame, min_listings: int = 4) -> DataFrame:
    """List large superhosts by ID, counting the other hosts a name-based report merges with each."""
    name_keys = ["host_name", "declared_listings"]
    superhost_listings = listings.filter(
        is_large_superhost(min_listings) & all_non_empty("host_id")
    ).withColumnRenamed("host_listings_count", "declared_listings")
    hosts = superhost_listings.groupBy("host_id", *name_keys).agg(
        F.count("*").alias("listing_count"), *market_list_aggregates()
    )
    with_counts = GroupWindows(superhost_listings, name_keys, ["host_id"]).add(
        hosts, alike=row_count().overall()
    )
    return with_counts.withColumn("namesake_count", F.col("alike") - 1).drop("alike")


def superhost_comparison(listings: DataFrame, min_count: int = 3) -> DataFrame:
    """Compare superhost and non-superhost listings by country. Means ignore nulls per column."""
    return (
        listings.filter(all_non_empty("country") & F.isnotnull("host_is_superhost"))
        .groupBy("country", F.col("host_is_superhost").alias("is_superhost"))
        .agg(
            F.count("*").alias("listing_count"),
            F.expr("count(DISTINCT nullif(host_id, '')) AS host_count"),
            rounded_mean("price").alias("avg_price"),
            rounded_mean("review_scores_rating").alias("avg_rating"),
            rounded_mean("number_of_reviews").alias("avg_reviews"),
        )
        .filter(F.col("listing_count") >= min_count)
    )


def host_concentration(
    listings: DataFrame, min_count: int = 5, multi_host_threshold: int = 4
) -> DataFrame:
    """Measure host ``concentration`` per market as the sum of squared shares (Herfindahl index)."""
    return (
        listings.filter(all_non_empty("market", "host_id"))
        .groupBy("market", "host_id")
        .agg(F.count("*").alias("held"))
        .groupBy("market")
        .agg(
            F.sum("held").alias("listing_count"),
            F.count("*").alias("host_count"),
            F.expr("min_by(host_id, (-held, host_id)) AS top_host_id"),
            F.max("held").alias("top_host_listings"),
            F.expr(
                f"sum(IF(held >= {multi_host_threshold}, held, 0)) AS multi_host_listings"
            ),
            F.expr("sum(power(held, 2)) / power(sum(held), 2) AS concentration"),
        )
        .filter(F.col("listing_count") >= min_count)
    )


def group_relisted_listings(listings: DataFrame, elemental: DataFrame) -> DataFrame:
    """Group listings that match transitively on picture URL or on host and title.

    Each shared match key is represented by its minimum listing ID. Connected components runs on
    these representatives, with an edge only where a listing has two shared match keys, so a stock
    photo on a million listings is a single node. A group's ID is its minimum ``_id``.
    """
    with_titles = listings.join(elemental.select("_id", "name"), "_id", "left")
    edges = materialize(_build_match_edges(with_titles))
    components = connected_components(
        edges.filter("a != b").select("a", "b").distinct()
    )
    memberships = salted_join(
        edges, components.withColumnRenamed("node", "a"), ["a"], "left"
    ).select("_id", F.coalesce("component", "a").alias("component"))
    groups = GroupWindows(memberships, ["component"], ["_id"]).add(
        memberships, smallest=least("_id").overall(), size=row_count().overall()
    )
    return (
        listings.select("_id")
        .join(groups, "_id", "left")
        .selectExpr(
            "_id",
            "coalesce(smallest, _id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def _build_match_edges(listings: DataFrame) -> DataFrame:
    """For each listing with shared match keys, return their representative IDs ``a`` and ``b``."""
    # Picture URLs match across all hosts; titles match only within the same host.
    unpivot_sql = (
        "stack(2, '', picture_url, nullif(host_id, ''), name) AS (owner, clue)"
    )
    match_keys = materialize(
        listings.selectExpr("_id", unpivot_sql).filter(
            "owner IS NOT NULL AND clue != ''"
        )
    )
    return (
        GroupWindows(match_keys, ["owner", "clue"], ["_id"])
        .add(match_keys, smallest=least("_id").overall(), sharers=row_count().overall())
        .filter("sharers > 1")
        .groupBy("_id")
        .agg(F.min("smallest").alias("a"), F.max("smallest").alias("b"))
    )


def query_extract_hosts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one row for each host embedded in the listings."""
    host_table = Table(spark, target or new_scratch_path(spark, "hosts"))
    host_table.replace(build_host_table(Tables(spark, data_dir).flat("dimensions")))
    return host_table.read()


def query_superhosts_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List large superhosts by ID and show where the name-based report merges them."""
    return superhosts_by_identity(Tables(spark, data_dir).flat("dimensions"))


def query_superhost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare superhost and non-superhost listings by country."""
    return superhost_comparison(Tables(spark, data_dir).listings("dimensions", "facts"))


def query_host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each market's listings are among its hosts."""
    return host_concentration(Tables(spark, data_dir).flat("dimensions"))


def query_relisted_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate listings of the same property."""
    tables = Tables(spark, data_dir)
    return group_relisted_listings(tables.flat("dimensions"), tables.elemental)
