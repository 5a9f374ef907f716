"""Scrape and review feed transformations shared by batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.amounts import unwrap_amount
from lodgeflow.functions.text import all_non_empty

# Sort keys that order a listing's scrapes from oldest to newest.
SCRAPE_ORDER = ["last_scraped", "scrape_id"]


def filter_dated_scrapes(scrapes: DataFrame) -> DataFrame:
    """Drop scrapes with a null ``last_scraped`` timestamp, since they cannot be ordered."""
    return scrapes.filter("last_scraped IS NOT NULL")


def extract_asking_prices(scrapes: DataFrame) -> DataFrame:
    """Extract each scrape's price, or null if it is unparseable or the listing was delisted."""
    price = F.when(~F.col("delisted"), unwrap_amount("price"))
    return scrapes.select("listing_id", *SCRAPE_ORDER, price.alias("price"))


def select_listing_attributes(listings: DataFrame, *columns: str) -> DataFrame:
    """Select ``listing_id`` and ``columns`` from flat listings with all ``columns`` non-empty."""
    return listings.filter(all_non_empty(*columns)).select(
        F.col("_id").alias("listing_id"), *columns
    )


def get_listing_guest_pairs(reviews: DataFrame) -> DataFrame:
    """Return distinct ``(listing_id, reviewer_id)`` pairs with a non-empty ``reviewer_id``."""
    return (
        reviews.filter(all_non_empty("reviewer_id"))
        .select("listing_id", "reviewer_id")
        .distinct()
    )
