"""Upserts and incremental merges of exports and feeds into stored tables.

A merge may read from its own target table: the previous version stays readable until the new one
is fully written. Merges are idempotent with respect to document contents. Where a table has an
``outcome`` column, it records the action the latest merge took on each row.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.amounts import unwrap_amounts
from lodgeflow.operators.joins import null_safe_join
from lodgeflow.operators.ranking import first_per_key, last_per_key
from lodgeflow.operators.shaping import flatten
from lodgeflow.operators.skew import HotKeys
from lodgeflow.plans.exports import (
    FAULT,
    PLACE,
    exported_elements,
    unloadable,
    whereabouts,
)
from lodgeflow.plans.feeds import (
    SCRAPE_ORDER,
    extract_asking_prices,
    filter_dated_scrapes,
    select_listing_attributes,
)
from lodgeflow.plans.reviews import explode_embedded_reviews
from lodgeflow.schema import DIMENSIONS_SCHEMA, FACTS_SCHEMA
from lodgeflow.sources.json_files import decode_documents
from lodgeflow.sources.maintained import IncrementalMean
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import materialize, new_scratch_path
from lodgeflow.sources.tables import Tables

# The fact fields that a scrape refreshes.
SCRAPED_FIELDS = (
    "last_scraped",
    "price",
    "number_of_reviews",
    "availability",
    "review_scores",
)

# Deduplication key for reviews, compared with null-safe equality.
REVIEW_KEY_COLUMNS = ["listing_id", "reviewer_id", "review_date"]

PRICE_GROUP_COLUMNS = ["property_type", "country"]


def upsert_dimensions(
    existing: DataFrame, export_files: DataFrame, target: Table
) -> None:
    """Upsert the last exported document per key into ``existing`` and write to ``target``.

    Matched documents are replaced in full. Malformed files and documents without a key are
    recorded in the ``quarantine`` side output.
    """
    parsed = exported_elements(export_files, "dimensions")
    decoded = materialize(
        decode_documents(parsed, DIMENSIONS_SCHEMA, *whereabouts(parsed), *FAULT)
    )
    valid_documents = decoded.filter("_id IS NOT NULL")
    columns = [*DIMENSIONS_SCHEMA.names, "outcome"]
    upserts = (
        last_per_key(valid_documents, ["_id"], PLACE)
        .join(existing.select("_id", F.lit("replaced").alias("outcome")), "_id", "left")
        .fillna({"outcome": "inserted"})
    )
    exported_keys = valid_documents.select("_id").distinct()
    unchanged = existing.join(exported_keys, "_id", "left_anti").withColumn(
        "outcome", F.lit("kept")
    )
    target.replace(
        unchanged.select(*columns).unionByName(upserts.select(*columns)),
        quarantine=unloadable(decoded),
    )


def upsert_facts(existing: DataFrame, scrapes: DataFrame, target: Table) -> None:
    """Write ``existing`` to ``target``, upserting each listing's latest scrape if strictly newer.

    An applied scrape overwrites all ``SCRAPED_FIELDS``, even with nulls, or deletes a delisted
    listing. Updates and inserts use separate joins because a full outer join would shuffle every
    existing document, even for a small batch of scrapes.
    """
    dated_scrapes = (
        filter_dated_scrapes(scrapes)
        .withColumnRenamed("listing_id", "_id")
        .drop("received_at")
    )
    latest_scrapes = materialize(
        last_per_key(dated_scrapes, ["_id"], SCRAPE_ORDER).drop("scrape_id")
    )
    is_newer_sql = "coalesce(scrape.last_scraped > last_scraped, scrape IS NOT NULL)"
    merged_existing = (
        existing.join(
            latest_scrapes.select("_id", F.struct("*").alias("scrape")), "_id", "left"
        )
        .filter(f"NOT ({is_newer_sql} AND scrape.delisted)")
        .withColumn("outcome", F.expr(f"IF({is_newer_sql}, 'updated', 'kept')"))
        .withColumns(
            {
                f: F.expr(f"IF(outcome = 'kept', {f}, scrape.{f})")
                for f in SCRAPED_FIELDS
            }
        )
        .select(*FACTS_SCHEMA.names, "outcome")
    )
    inserts = (
        latest_scrapes.filter("NOT delisted")
        .join(existing, "_id", "left_anti")
        .select("_id", *SCRAPED_FIELDS, F.lit("inserted").alias("outcome"))
    )
    target.replace(merged_existing.unionByName(inserts, allowMissingColumns=True))


def initialize_review_table(facts: DataFrame, review_table: Table) -> None:
    """Load the reviews embedded in ``facts`` into the table, keeping the first per review key.

    Only reviews from documents that may contain duplicates are shuffled; the rest are written as is.
    """

    def extract_reviews(documents: DataFrame) -> DataFrame:
        return explode_embedded_reviews(documents).selectExpr(
            "_id AS listing_id",
            "reviewer_id",
            "review_date",
            "comments",
            "false AS from_feed",
            "CAST(review_no AS long) AS source_no",
        )

    needs_dedup = _may_have_duplicate_reviews(facts)
    deduplicated = first_per_key(
        extract_reviews(facts.filter(needs_dedup)), REVIEW_KEY_COLUMNS, ["source_no"]
    )
    review_table.replace(
        extract_reviews(facts.filter(~needs_dedup)).unionByName(deduplicated)
    )


def merge_reviews(feed: DataFrame, review_table: Table) -> None:
    """Append feed reviews not already in the table, keeping the lowest ``review_id`` per key.

    Only the key columns of existing reviews are read, and no rows are rewritten. Most reviews are
    shuffled once, because a plain equi-join already co-locates duplicates in one partition. The few
    with a null key column or a hot key are deduplicated before a separate null-safe join.
    """
    incoming = feed.selectExpr(
        *REVIEW_KEY_COLUMNS, "comments", "true AS from_feed", "review_id AS source_no"
    )
    existing_keys = review_table.read().select(*REVIEW_KEY_COLUMNS)
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in REVIEW_KEY_COLUMNS))
    is_null_or_hot = has_null_key | HotKeys.find(incoming, REVIEW_KEY_COLUMNS).is_hot

    unmatched = incoming.filter(~is_null_or_hot).join(
        existing_keys, REVIEW_KEY_COLUMNS, "left_anti"
    )
    regular_inserts = first_per_key(unmatched, REVIEW_KEY_COLUMNS, ["source_no"])
    deduplicated = first_per_key(
        incoming.filter(is_null_or_hot), REVIEW_KEY_COLUMNS, ["source_no"]
    )
    null_or_hot_inserts = null_safe_join(
        deduplicated,
        existing_keys.filter(is_null_or_hot),
        REVIEW_KEY_COLUMNS,
        "left_anti",
    )
    review_table.append(regular_inserts.unionByName(null_or_hot_inserts))


def refresh_price_report(
    tables: Tables, batches: Iterable[DataFrame], target: str, min_count: int = 3
) -> DataFrame:
    """Incrementally update and return the mean price by property type and country.

    A new ``target`` is initialized from the stored facts. Each batch of scrapes then updates only
    the listings it has newer data for. On a timestamp tie, the stored fact takes precedence.
    """
    mean_prices = IncrementalMean(tables.spark, target, PRICE_GROUP_COLUMNS)
    listings = tables.listings("elemental", "dimensions")
    listing_groups = materialize(
        select_listing_attributes(listings, *PRICE_GROUP_COLUMNS)
    )

    def apply_prices(prices: DataFrame, is_stored: bool) -> None:
        recency = F.struct(
            "last_scraped", F.lit(is_stored).alias("is_stored"), "scrape_id"
        )
        updates = prices.select(
            "listing_id", recency.alias("recency"), F.expr("price AS value")
        )
        mean_prices.apply(updates, listing_groups)

    if not mean_prices.table.version():
        facts = tables.flat("facts").selectExpr(
            "*", "_id AS listing_id", "0L AS scrape_id"
        )
        apply_prices(facts, is_stored=True)
    for scrapes in batches:
        apply_prices(
            extract_asking_prices(filter_dated_scrapes(scrapes)), is_stored=False
        )
    return mean_prices.report("avg_price", min_count)


def _may_have_duplicate_reviews(facts: DataFrame) -> Column:
    """Return a predicate that is false only for documents whose reviews are unique in ``facts``.

    If each listing has one document, duplicates can only occur within its reviews array. Hashing
    detects them in linear time, and a hash collision only shuffles a document unnecessarily.
    """
    if not facts.groupBy("_id").count().filter("count > 1").isEmpty():
        return F.lit(True)
    hashes = F.expr(
        "transform(array_compact(reviews), r -> xxhash64(r.reviewer_id, r.date))"
    )
    return F.array_size(F.array_distinct(hashes)) < F.array_size(hashes)


def query_upsert_dimension_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the exported dimension documents into the stored collection by key."""
    tables = Tables(spark, data_dir)
    target_table = Table(spark, target or new_scratch_path(spark, "dimensions"))
    existing = target_table.read() if target_table.version() else tables.dimensions
    upsert_dimensions(existing, tables.exports, target_table)
    return target_table.read().selectExpr(
        "_id",
        "outcome",
        "cancellation_policy",
        "host.host_name",
        "address.market",
        "array_size(amenities) AS amenity_count",
    )


def query_upsert_fact_scrapes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert newer scrapes into the stored facts, ignoring stale ones."""
    tables = Tables(spark, data_dir)
    target_table = Table(spark, target or new_scratch_path(spark, "facts"))
    upsert_facts(
        target_table.read() if target_table.version() else tables.facts,
        tables.scrapes,
        target_table,
    )
    merged_facts = target_table.read().select("_id", "outcome", *SCRAPED_FIELDS)
    return flatten(unwrap_amounts(merged_facts)).withColumnRenamed(
        "review_scores_rating", "rating"
    )


def query_merge_feed_reviews(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge feed reviews with embedded reviews and return stored and added counts per listing."""
    tables = Tables(spark, data_dir)
    target_table = Table(spark, target or new_scratch_path(spark, "reviews"))
    if not target_table.version():
        initialize_review_table(tables.facts, target_table)
    merge_reviews(tables.reviews, target_table)
    return (
        target_table.read()
        .groupBy("listing_id")
        .agg(
            F.count_if(~F.col("from_feed")).alias("stored_count"),
            F.count_if("from_feed").alias("added_count"),
            F.min("review_date").alias("first_review"),
            F.max("review_date").alias("last_review"),
        )
    )


def query_refresh_price_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Update stored mean prices in two batches: scrapes received before ``cutoff``, then the rest."""
    tables = Tables(spark, data_dir)
    before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    batches = [
        tables.scrapes.filter(before_cutoff),
        tables.scrapes.filter(~before_cutoff),
    ]
    return refresh_price_report(
        tables, batches, target or new_scratch_path(spark, "prices")
    )
