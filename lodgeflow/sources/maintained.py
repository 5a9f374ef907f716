"""A materialized table of group means, updated incrementally as listings change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.amounts import rounded_ratio
from lodgeflow.operators.ranking import last_per_key
from lodgeflow.operators.shaping import cached, union_by_name
from lodgeflow.sources.outputs import KeyedTable


class IncrementalMean:
    """Maintains the per-group mean of each listing's latest value.

    Stores the latest reading per listing, along with a sum and count per group. An update
    retracts the old values of changed listings from those aggregates and adds the new ones.
    Readings and aggregates are written in one commit, so they stay consistent after a crash.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = KeyedTable(spark, path, ["listing_id"], restates=["report"])

    def apply(
        self, readings_df: DataFrame, groups_df: DataFrame, version: int | None = None
    ) -> None:
        """Upsert the readings that are newer than the stored ones and update the group means.

        ``readings_df`` has ``listing_id``, an orderable ``recency`` and a ``value``; a null value
        removes the listing from the mean. ``groups_df`` has ``listing_id`` and the grouping keys
        for every eligible listing.
        """
        latest_df = last_per_key(readings_df, ["listing_id"], ["recency"]).join(
            groups_df, "listing_id"
        )
        with cached(latest_df), cached(self._changes(latest_df)) as changes_df:
            partial_dfs = [
                self._signed(changes_df, 1),
                self._signed(changes_df.select("old.*"), -1),
            ]
            if self.table.version():
                partial_dfs.append(self._stored().drop("mean"))
            totals_df = (
                union_by_name(partial_dfs)
                .groupBy(*self.keys)
                .agg(
                    F.sum("listing_count").alias("listing_count"),
                    F.sum("total").alias("total"),
                )
                .filter("listing_count > 0")
                .withColumn("mean", rounded_ratio("total", "listing_count"))
            )
            self.table.upsert(changes_df.drop("old"), version, report=totals_df)

    def report(self, mean_col: str, min_count: int) -> DataFrame:
        """Return groups with at least ``min_count`` listings, with their mean as ``mean_col``."""
        filtered_df = self._stored().filter(F.col("listing_count") >= min_count)
        return filtered_df.select(
            *self.keys, "listing_count", F.col("mean").alias(mean_col)
        )

    def _stored(self) -> DataFrame:
        return self.table.read_beside("report")

    def _changes(self, latest_df: DataFrame) -> DataFrame:
        stored_df = self.table.matching(latest_df).select(
            "listing_id", F.struct("*").alias("old")
        )
        joined_df = latest_df.join(stored_df, "listing_id", "left")
        return joined_df.filter("old IS NULL OR recency > old.recency")

    def _signed(self, readings_df: DataFrame, sign: int) -> DataFrame:
        return readings_df.filter("value IS NOT NULL").select(
            *self.keys,
            F.lit(sign).cast("long").alias("listing_count"),
            (sign * F.col("value").cast("decimal(18,2)"))
            .cast("decimal(38,2)")
            .alias("total"),
        )
