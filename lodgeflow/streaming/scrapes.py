"""Streaming jobs for scrapes. No watermark is set, so late-arriving data is always processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.amounts import unwrap_amounts
from lodgeflow.operators.ranking import last_per_key
from lodgeflow.operators.shaping import cached, flatten
from lodgeflow.operators.windows import GroupWindows, greatest
from lodgeflow.plans.feeds import (
    SCRAPE_ORDER,
    extract_asking_prices,
    filter_dated_scrapes,
    select_listing_attributes,
)
from lodgeflow.sources.maintained import IncrementalMean
from lodgeflow.sources.outputs import KeyedTable, Table
from lodgeflow.sources.scratch import new_scratch_path
from lodgeflow.sources.tables import Tables
from lodgeflow.streaming.running import StreamJob, backfill


class LatestFacts(StreamJob):
    """Tracks each listing's latest scrape in the state store and upserts each batch's updates."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str):
        self.table = KeyedTable(spark, target, ["listing_id"])
        super().__init__(target, self.table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return last_per_key(
            filter_dated_scrapes(stream).drop("received_at"),
            ["listing_id"],
            SCRAPE_ORDER,
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.table.upsert(flatten(unwrap_amounts(batch)), version)

    def result(self) -> DataFrame:
        return self.table.read()


class AvailabilityReport(StreamJob):
    """Maintains mean availability per market, using only the latest scrape of each listing."""

    def __init__(
        self, spark: SparkSession, target: str, listings: DataFrame, min_count: int = 5
    ):
        self.means = IncrementalMean(spark, target, ["market"])
        self.markets = select_listing_attributes(listings, "market")
        self.min_count = min_count
        super().__init__(target, self.means.table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_dated_scrapes(stream).select(
            "listing_id",
            F.struct(*SCRAPE_ORDER).alias("recency"),
            F.expr("IF(delisted, NULL, availability.availability_365) AS value"),
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.means.apply(batch, self.markets, version)

    def result(self) -> DataFrame:
        return self.means.report("avg_availability", self.min_count)


class PriceAlerts(StreamJob):
    """Appends an alert whenever a fresh scrape changes a listing's price by at least ``percent``.

    Scrapes are processed in ``scrape_id`` order. A scrape is fresh if its price is positive and it
    is strictly newer than the listing's earlier fresh scrapes, so duplicate and stale rows are skipped.
    """

    def __init__(self, spark: SparkSession, target: str, percent: int = 20):
        self.alerts = Table(spark, f"{target}/alerts")
        self.accepted = KeyedTable(spark, f"{target}/accepted", ["listing_id"])
        self.percent = percent
        super().__init__(target, self.accepted)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_asking_prices(filter_dated_scrapes(stream)).filter("price > 0")

    def apply(self, batch: DataFrame, version: int) -> None:
        with cached(self._fresh(batch)) as fresh_scrapes:
            if self.alerts.version() < version:
                meets_threshold = (
                    f"100 * abs(price - old_price) >= {self.percent} * old_price"
                )
                alerts = fresh_scrapes.filter(meets_threshold).selectExpr(
                    "scrape_id",
                    "listing_id",
                    "last_scraped",
                    "old_price",
                    "price AS new_price",
                )
                self.alerts.append(alerts, version)
            latest = last_per_key(
                fresh_scrapes.drop("old_price"), ["listing_id"], ["last_scraped"]
            )
            self.accepted.upsert(latest, version)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _fresh(self, scrapes: DataFrame) -> DataFrame:
        """Return the fresh scrapes, with the previous fresh scrape's price as ``old_price``.

        The previous fresh scrape is the first to arrive with the latest timestamp so far. This is
        a running maximum, so it can be computed in parallel even for a single hot listing.
        """
        stored = self.accepted.matching(scrapes).withColumn("is_new", F.lit(False))
        incoming = scrapes.withColumn("is_new", F.lit(True))
        sort_key = F.expr("struct(last_scraped, NOT is_new, ~scrape_id, price)")
        return (
            GroupWindows(incoming, ["listing_id"], ["is_new", "scrape_id"])
            .add(
                incoming.distinct().unionByName(stored),
                previous=greatest(sort_key).before(),
            )
            .filter(
                "is_new AND (previous IS NULL OR last_scraped > previous.last_scraped)"
            )
            .select(*scrapes.columns, F.col("previous.price").alias("old_price"))
        )


def query_stream_latest_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each listing's latest record from the scrape stream."""
    job = LatestFacts(spark, new_scratch_path(spark, "latest-facts"))
    return backfill(job, Tables(spark, data_dir).scrapes, "scrape_id").drop(
        "review_scores_rating"
    )


def query_stream_availability_by_market(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Incrementally update the availability report from the scrape stream."""
    tables = Tables(spark, data_dir)
    job = AvailabilityReport(
        spark, new_scratch_path(spark, "availability"), tables.flat("dimensions")
    )
    return backfill(job, tables.scrapes, "scrape_id")


def query_stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a fresh scrape changes a listing's price by at least 20%."""
    job = PriceAlerts(spark, new_scratch_path(spark, "price-alerts"))
    return backfill(job, Tables(spark, data_dir).scrapes, "scrape_id")
