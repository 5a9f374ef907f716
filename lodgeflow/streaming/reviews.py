"""Streaming jobs for reviews. Each review is counted once, however late its duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.text import all_non_empty
from lodgeflow.functions.times import more_than_days_after
from lodgeflow.operators.shaping import cached
from lodgeflow.operators.windows import GroupWindows, greatest
from lodgeflow.plans.feeds import select_listing_attributes
from lodgeflow.session import ROCKSDB_STATE_SETTINGS
from lodgeflow.sources.outputs import ClusteredTable, KeyedTable, Table
from lodgeflow.sources.scratch import new_scratch_path
from lodgeflow.sources.tables import Tables
from lodgeflow.streaming.running import StreamJob, backfill


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Requires update mode.

    Streaming ``dropDuplicates`` shuffles every duplicate to one task, whereas partial aggregation
    combines them before the shuffle. A key is new if all its rows have the same batch timestamp.
    State is kept for every key indefinitely, since a duplicate can arrive arbitrarily late.
    """
    return (
        stream.select(
            key, F.struct("*").alias("row"), F.current_timestamp().alias("batch_time")
        )
        .groupBy(key)
        .agg(
            F.first("row").alias("row"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .filter("is_new")
        .select("row.*")
    )


class DailyReviews(StreamJob):
    """Counts reviews by market and day, and also appends late reviews to a separate table.

    Lateness is based on each review's ``received_at``, so it is independent of batch boundaries.
    Reviews of listings with no known market are counted under a null market.
    """

    output_mode = "update"
    defaults = ROCKSDB_STATE_SETTINGS

    def __init__(
        self, spark: SparkSession, target: str, listings: DataFrame, late_days: int = 7
    ):
        self.late = Table(spark, f"{target}/late")
        self.counts = KeyedTable(spark, f"{target}/counts", ["market", "review_day"])
        self.markets = select_listing_attributes(listings, "market")
        self.late_days = late_days
        super().__init__(target, self.counts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = more_than_days_after("received_at", "review_date", self.late_days)
        dated_reviews = stream.filter("review_date IS NOT NULL").select(
            "review_id",
            "listing_id",
            F.col("review_date").cast("date").alias("review_day"),
            F.when(is_late, F.struct(*stream.columns)).alias("late"),
        )
        return deduplicate_stream(dated_reviews, "review_id")

    def apply(self, batch: DataFrame, version: int) -> None:
        with cached(batch):
            if self.late.version() < version:
                self.late.append(
                    batch.filter("late IS NOT NULL").select("late.*"), version
                )
            # Aggregate before the join to reduce a hot listing to one row per day.
            batch_counts = (
                batch.groupBy("listing_id", "review_day")
                .agg(
                    F.count_if(F.isnull("late")).alias("on_time_count"),
                    F.count("late").alias("late_count"),
                )
                .join(self.markets, "listing_id", "left")
            )
            with cached(self._summed(batch_counts)) as batch_counts:
                combined_counts = batch_counts.unionByName(
                    self.counts.matching(batch_counts)
                )
                self.counts.upsert(self._summed(combined_counts), version)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _summed(self, counts: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("on_time_count", "late_count")
        ]
        return counts.groupBy(*self.counts.keys).agg(*sum_exprs)


class GuestTrips(StreamJob):
    """Sessionizes each guest's reviews into trips, splitting on gaps longer than ``gap_days``.

    A late review can merge two trips, so each batch recomputes its guests' trips from their
    stored reviews. Reviews arriving more than ``late_days`` late are dropped.
    """

    def __init__(
        self, spark: SparkSession, target: str, gap_days: int = 7, late_days: int = 30
    ):
        self.reviews = ClusteredTable(spark, f"{target}/reviews", ["reviewer_id"])
        self.trips = KeyedTable(spark, f"{target}/trips", ["reviewer_id"])
        self.gap_days = gap_days
        self.late_days = late_days
        super().__init__(target, self.trips)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_on_time = ~more_than_days_after("received_at", "review_date", self.late_days)
        valid_reviews = stream.filter(all_non_empty("reviewer_id") & is_on_time)
        return valid_reviews.select(
            "reviewer_id", "review_date", "review_id", "listing_id"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        if self.reviews.version() < version:
            self.reviews.append(batch, version)
        # Trips are more than gap_days apart, so the date range bounds each guest's array size.
        trip = F.struct("trip_start", "trip_end", "review_count", "listing_count")
        with cached(self.reviews.matching(batch).distinct()) as history:
            windows = GroupWindows(
                history, ["reviewer_id"], ["review_date", "review_id"]
            )
            trips_by_guest = self._trips(history, windows).groupBy("reviewer_id")
            self.trips.upsert(
                trips_by_guest.agg(F.collect_list(trip).alias("trips")), version
            )

    def result(self) -> DataFrame:
        return self.trips.read().select("reviewer_id", F.inline("trips"))

    def _trips(self, reviews: DataFrame, windows: GroupWindows) -> DataFrame:
        with_previous = windows.add(reviews, previous=greatest("review_date").before())
        exceeds_gap = more_than_days_after("review_date", "previous", self.gap_days)
        start_date = F.when(F.isnull("previous") | exceeds_gap, F.col("review_date"))
        return (
            windows.add(with_previous, trip_start=greatest(start_date))
            .groupBy("reviewer_id", "trip_start")
            .agg(
                F.max("review_date").alias("trip_end"),
                F.count("*").alias("review_count"),
                F.count_distinct("listing_id").alias("listing_count"),
            )
        )


def query_stream_daily_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed reviews by market and day, tracking late reviews separately."""
    tables = Tables(spark, data_dir)
    job = DailyReviews(
        spark, new_scratch_path(spark, "daily-reviews"), tables.flat("dimensions")
    )
    return backfill(job, tables.reviews, "review_id")


def query_stream_guest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each guest's streamed reviews into trips."""
    job = GuestTrips(spark, new_scratch_path(spark, "trips"))
    return backfill(job, Tables(spark, data_dir).reviews, "review_id")
