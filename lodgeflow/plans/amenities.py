"""Amenity analysis: co-occurrence, price premiums and undeclared amenities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.amenities import (
    FAMILIES,
    Families,
    amenity_set,
    family_flags,
    has_amenity,
)
from lodgeflow.functions.text import contains_any, all_non_empty, sorted_join
from lodgeflow.operators.itemsets import frequent_itemsets
from lodgeflow.operators.joins import salted_join
from lodgeflow.operators.shaping import repartition_small_scan
from lodgeflow.operators.skew import HotKeys
from lodgeflow.operators.summaries import grouped_count
from lodgeflow.schema import PROSE_FIELDS
from lodgeflow.sources.scratch import materialize
from lodgeflow.sources.tables import Tables


def family_combinations(
    listings: DataFrame, families: Families = FAMILIES
) -> DataFrame:
    """Count listings with a non-empty amenity list by market and exact combination of families."""
    flags = {f"has_{family}": flag for family, flag in family_flags(families).items()}
    flagged = listings.filter(F.array_size("amenities") > 0).withColumns(flags)
    return grouped_count(flagged, ["market", *flags])


def price_premiums(listings: DataFrame, min_count: int = 3) -> DataFrame:
    """Compute each amenity's average ratio of listing price to peer group mean price.

    A peer group shares a market and room type. Prices are pre-aggregated by peer group and amenity,
    so the join to the group means processes sums instead of individual listings.
    """
    peer_keys = ["market", "room_type"]
    valid_listings = listings.filter(all_non_empty(*peer_keys) & (F.col("price") > 0))
    # The empty string is never an amenity, so use it as a sentinel for the peer group total.
    labels = F.array_append(F.coalesce(amenity_set(), F.array()), "")
    sums = materialize(
        valid_listings.select(*peer_keys, "price", F.explode(labels).alias("amenity"))
        .groupBy(*peer_keys, "amenity")
        .agg(
            F.count("*").alias("listings"), F.sum("price").cast("double").alias("total")
        )
    )
    peer_means = sums.filter("amenity = ''").selectExpr(
        *peer_keys, "total / listings AS peer_mean"
    )
    return (
        salted_join(sums.filter("amenity != ''"), peer_means, peer_keys)
        .groupBy("amenity")
        .agg(
            F.sum("listings").alias("listing_count"),
            F.expr("sum(total / peer_mean) / sum(listings) AS avg_price_ratio"),
        )
        .filter(F.col("listing_count") >= min_count)
    )


def amenity_pairs(listings: DataFrame, min_count: int = 3) -> DataFrame:
    """Compute co-occurrence counts and ``lift`` for pairs of amenities.

    Pairs are generated within each listing and aggregated map-side, so only counts are shuffled.
    Self-pairs provide the count for each individual amenity.
    """
    with_amenities = listings.filter(has_amenity())
    counts = materialize(
        with_amenities.select(amenity_set().alias("offered"))
        .selectExpr("offered", "posexplode_outer(offered) AS (place, amenity_a)")
        .selectExpr(
            "amenity_a",
            "explode(slice(offered, place + 1, size(offered))) AS amenity_b",
        )
        .groupBy("amenity_a", "amenity_b")
        .agg(F.count("*").alias("pair_count"))
        .filter(F.col("pair_count") >= min_count)
    )
    amenity_counts = counts.filter("amenity_a = amenity_b").select(
        "amenity_a", "pair_count"
    )
    pairs = counts.filter("amenity_a != amenity_b")
    endpoints = pairs.select(
        F.explode(F.array("amenity_a", "amenity_b")).alias("amenity")
    )
    hot_keys = HotKeys.find(endpoints, ["amenity"])
    for side in ("a", "b"):
        join_key = f"amenity_{side}"
        pairs = salted_join(
            pairs,
            amenity_counts.toDF(join_key, f"count_{side}"),
            [join_key],
            hot=hot_keys.on(join_key),
        )
    total_listings = with_amenities.agg(F.count("*").cast("double")).scalar()
    lift = F.col("pair_count") * total_listings / F.expr("double(count_a) * count_b")
    return pairs.select(
        "amenity_a", "amenity_b", "pair_count", "count_a", "count_b", lift.alias("lift")
    )


def frequent_sets(listings: DataFrame, support_denominator: int = 10) -> DataFrame:
    """Find amenity sets with support >= ``1 / support_denominator`` among listings with amenities."""
    baskets = listings.filter(has_amenity()).select(amenity_set().alias("items"))
    return frequent_itemsets(baskets, support_denominator).select(
        sorted_join(F.col("items"), "|").alias("amenity_set"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("listing_count"),
    )


def find_undeclared_amenities(
    listings: DataFrame, families: Families = FAMILIES
) -> DataFrame:
    """Find families missing from a listing's amenities but mentioned in its text fields.

    ``found_in`` lists the fields that mention the family.
    """
    normalized = listings.select(
        "_id",
        *(
            is_declared.alias(family)
            for family, is_declared in family_flags(families).items()
        ),
        *(F.lower(field).alias(field) for field in PROSE_FIELDS),
    )

    def build_mention(family: str) -> Column:
        matched_fields = [
            F.when(contains_any(f, families[family]), f) for f in PROSE_FIELDS
        ]
        found_in = F.when(~F.col(family), F.concat_ws(",", *matched_fields))
        return F.struct(F.lit(family).alias("family"), found_in.alias("found_in"))

    mentions = F.inline(F.array(*map(build_mention, families)))
    return normalized.select("_id", mentions).filter(all_non_empty("found_in"))


def query_amenity_family_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each market's listings by their exact combination of wifi, breakfast and cable TV."""
    return family_combinations(Tables(spark, data_dir).flat("dimensions"))


def query_amenity_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices of listings with each amenity to their peer group means."""
    return price_premiums(Tables(spark, data_dir).listings())


def query_amenity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often amenities co-occur relative to chance."""
    return amenity_pairs(
        repartition_small_scan(Tables(spark, data_dir).dimensions, "_id")
    )


def query_frequent_amenity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all amenity sets with at least 10% support."""
    return frequent_sets(Tables(spark, data_dir).dimensions)


def query_undeclared_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose text fields mention an amenity missing from their amenity list."""
    return find_undeclared_amenities(
        repartition_small_scan(Tables(spark, data_dir).dimensions, "_id")
    )
