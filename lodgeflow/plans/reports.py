"""The six standard reports, with helpers to run them together or by number.

Each report takes flattened listings, as returned by :meth:`Tables.listings`. Results are
deterministic: strings are grouped by exact match, means are exact and rounded half-up, and every
sort defines a total order.
"""

import logging
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.amenities import FAMILIES, Families, family_flags
from lodgeflow.functions.text import all_non_empty, sorted_join
from lodgeflow.operators import summaries
from lodgeflow.operators.ranking import number_rows, top_k
from lodgeflow.operators.shaping import union_by_name
from lodgeflow.sources.collection import require_documents
from lodgeflow.sources.scratch import materialize
from lodgeflow.sources.tables import Tables

log = logging.getLogger(__name__)

# The cancellation policies that count as flexible, in lowercase.
FLEXIBLE_POLICIES = ("flexible", "super_lenient_60")

# The only fields that the reports read, by dataset.
REPORT_FIELDS = {
    "elemental": ("name", "property_type"),
    "facts": ("price", "number_of_reviews", "availability_365", "review_scores_rating"),
    "dimensions": (
        "cancellation_policy",
        "amenities",
        "country",
        "market",
        "host_name",
        "host_is_superhost",
        "host_listings_count",
    ),
}


def is_flexible(policies: Sequence[str] = FLEXIBLE_POLICIES) -> Column:
    """Check whether the cancellation policy, lowercased but not trimmed, is in ``policies``."""
    return F.lower("cancellation_policy").isin(*policies)


def is_well_rated(above: int = 80) -> Column:
    """Check whether a listing has a non-null review count and a rating greater than ``above``."""
    return (F.col("review_scores_rating") > above) & F.isnotnull("number_of_reviews")


def is_large_superhost(min_listings: int = 4) -> Column:
    """Check for a superhost with a non-empty name and at least ``min_listings`` declared."""
    has_min_listings = F.col("host_listings_count") >= min_listings
    return F.col("host_is_superhost") & has_min_listings & all_non_empty("host_name")


def market_list_aggregates() -> list[Column]:
    """Return aggregates for the count and ``|``-delimited list of distinct non-null markets."""
    markets = F.collect_set("market")
    return [
        F.size(markets).cast("long").alias("market_count"),
        sorted_join(markets, "|").alias("markets"),
    ]


def avg_price_by_type_country(
    listings: DataFrame, min_count: int = 3, k: int = 15
) -> DataFrame:
    """Report 1: Return the top ``k`` (property type, country) pairs by mean nightly price."""
    group_keys = ["property_type", "country"]
    valid_listings = listings.filter(all_non_empty(*group_keys))
    avg_prices = summaries.grouped_mean(
        valid_listings, group_keys, "price", "avg_price", min_count
    )
    return top_k(avg_prices, [F.desc("avg_price"), *group_keys], k)


def avg_availability_by_market(listings: DataFrame, min_count: int = 5) -> DataFrame:
    """Report 2: Rank markets by mean days available per year, highest first."""
    valid_listings = listings.filter(all_non_empty("market"))
    avg_availability = summaries.grouped_mean(
        valid_listings, ["market"], "availability_365", "avg_availability", min_count
    )
    ranked = number_rows(avg_availability, [F.desc("avg_availability"), "market"])
    return ranked.withColumn("row_no", F.col("row_no").cast("int"))


def top_reviewed_listings(
    listings: DataFrame, above: int = 80, k: int = 10
) -> DataFrame:
    """Report 3: Return the top ``k`` well-rated listings by ``number_of_reviews``."""
    well_rated = listings.filter(is_well_rated(above)).selectExpr(
        "_id",
        "name",
        "market",
        "number_of_reviews AS review_count",
        "review_scores_rating AS rating",
        "CAST(price AS double) AS price",
    )
    return top_k(well_rated, [F.desc("review_count"), "_id"], k).drop("_id")


def flexible_policy_share(
    listings: DataFrame, min_count: int = 3, k: int = 15
) -> DataFrame:
    """Report 4: Return the top ``k`` markets by flexible listings, with their share of the total.

    The total covers all markets that meet ``min_count``, so the returned shares may not sum to 100.
    """
    flexible_listings = listings.filter(all_non_empty("market") & is_flexible())
    counts = summaries.grouped_count(flexible_listings, ["market"], min_count)
    shares = summaries.share_of_total(counts, "listing_count", "pct_of_total")
    return top_k(shares, [F.desc("listing_count"), "market"], k)


def multi_listing_superhosts(
    listings: DataFrame, min_listings: int = 4, k: int = 20
) -> DataFrame:
    """Report 5: Return the top ``k`` superhosts by declared listing count, with their markets.

    Hosts are grouped by name and declared count, so different hosts that share both are merged.
    :func:`lodgeflow.plans.hosts.superhosts_by_identity` identifies these collisions.
    """
    hosts = (
        listings.filter(is_large_superhost(min_listings))
        .groupBy("host_name", F.col("host_listings_count").alias("declared_listings"))
        .agg(*market_list_aggregates(), F.lit(True).alias("is_superhost"))
    )
    return top_k(hosts, [F.desc("declared_listings"), "host_name"], k)


def amenity_coverage(
    listings: DataFrame, families: Families = FAMILIES, all_label: str = "all_three"
) -> DataFrame:
    """Report 6: Count listings with each amenity family and with all of them. Counts overlap."""
    flags = listings.select(
        *(flag.alias(name) for name, flag in family_flags(families).items())
    )
    conditions = {family: F.col(family) for family in families}
    return summaries.conditional_counts(
        flags, {all_label: reduce(operator.and_, conditions.values()), **conditions}
    )


class SharedReportData:
    """Report inputs that are read and joined once, then shared across reports.

    Each DataFrame is computed lazily on first access. Only the key and location columns of the
    dimensions are joined, so the wider dimension fields are never shuffled.
    """

    def __init__(self, datasets: Mapping[str, DataFrame]):
        self._datasets = datasets

    @cached_property
    def dimensions(self) -> DataFrame:
        """The report fields of every dimension document."""
        return materialize(self._fields("dimensions"))

    @cached_property
    def measured(self) -> DataFrame:
        """The listings that have both dimensions and facts."""
        locations = self.dimensions.select("_id", "country", "market")
        elemental = self._fields("elemental").withColumn("is_whole", F.lit(True))
        return materialize(
            locations.join(self._fields("facts"), "_id").join(elemental, "_id", "left")
        )

    @property
    def whole(self) -> DataFrame:
        """The listings that are in all three datasets."""
        return self.measured.filter("is_whole")

    def _fields(self, dataset: str) -> DataFrame:
        return self._datasets[dataset].select("_id", *REPORT_FIELDS[dataset])


@dataclass(frozen=True)
class Report:
    """A report's builder, :class:`SharedReportData` input, and mapping to the common schema."""

    build: Callable[[DataFrame], DataFrame]
    reads: str
    label: str
    item_count: str
    measure: str


_TYPE_AND_COUNTRY = "property_type || '|' || country"

REPORTS = {
    1: Report(
        avg_price_by_type_country,
        "whole",
        _TYPE_AND_COUNTRY,
        "listing_count",
        "avg_price",
    ),
    2: Report(
        avg_availability_by_market,
        "measured",
        "market",
        "listing_count",
        "avg_availability",
    ),
    3: Report(top_reviewed_listings, "whole", "name", "review_count", "price"),
    4: Report(
        flexible_policy_share, "dimensions", "market", "listing_count", "pct_of_total"
    ),
    5: Report(
        multi_listing_superhosts,
        "dimensions",
        "host_name",
        "declared_listings",
        "market_count",
    ),
    6: Report(amenity_coverage, "dimensions", "category", "listing_count", "NULL"),
}


def build_reports(
    datasets: Mapping[str, DataFrame], report_numbers: Sequence[int] = tuple(REPORTS)
) -> dict[int, DataFrame]:
    """Build the requested reports from a single load of the flattened datasets.

    Unknown report numbers are logged and skipped.
    """
    shared_data = SharedReportData(datasets)
    results = {}
    for report_no in report_numbers:
        if report := REPORTS.get(report_no):
            results[report_no] = report.build(getattr(shared_data, report.reads))
        else:
            log.warning("there is no report %s", report_no)
    return results


def run_all_reports(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union all six reports into a common schema. Raise if the dimension collection is empty."""
    require_documents(datasets["dimensions"], "dimension")
    return union_by_name(
        df.selectExpr(
            f"{report_no} AS report_no",
            "row_no",
            f"{REPORTS[report_no].label} AS label",
            f"CAST({REPORTS[report_no].item_count} AS long) AS item_count",
            f"CAST({REPORTS[report_no].measure} AS double) AS measure",
        )
        for report_no, df in build_reports(datasets).items()
    )


def run_reports_by_number(
    datasets: Mapping[str, DataFrame], report_numbers: Sequence[int]
) -> DataFrame:
    """Run the requested reports and return the status, row count and item total of each."""
    results = build_reports(datasets, report_numbers)
    spark = datasets["dimensions"].sparkSession

    def summarize_report(report_no: int) -> DataFrame:
        if report_no in results:
            total_expr = f"coalesce(sum({REPORTS[report_no].item_count}), 0)"
            status_row = results[report_no].selectExpr("'done'", "count(*)", total_expr)
        else:
            status_row = spark.sql(
                "SELECT 'not_implemented', CAST(NULL AS long), CAST(NULL AS long)"
            )
        summary = status_row.toDF("status", "row_count", "count_total")
        return summary.select(F.lit(report_no).alias("report_no"), "*")

    return union_by_name(map(summarize_report, report_numbers))


def query_avg_price_by_type_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1: Return the top 15 (property type, country) pairs by mean price."""
    return avg_price_by_type_country(Tables(spark, data_dir).listings())


def query_avg_availability_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2: Compute the mean days available per year for each market."""
    return avg_availability_by_market(
        Tables(spark, data_dir).listings("dimensions", "facts")
    )


def query_top_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3: Return the ten most-reviewed listings rated above 80."""
    return top_reviewed_listings(Tables(spark, data_dir).listings())


def query_flexible_policy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 4: Return the 15 markets with the most flexible-cancellation listings."""
    return flexible_policy_share(Tables(spark, data_dir).flat("dimensions"))


def query_multi_listing_superhosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5: Return the top 20 superhosts by declared listing count."""
    return multi_listing_superhosts(Tables(spark, data_dir).flat("dimensions"))


def query_amenity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 6: Count the listings that offer wifi, breakfast, cable TV, and all three."""
    return amenity_coverage(Tables(spark, data_dir).dimensions)


def query_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six reports from a single load of the stored datasets."""
    return run_all_reports(Tables(spark, data_dir).datasets())


def query_run_report_by_number(
    spark: SparkSession, data_dir: str, report_numbers: Sequence[int] = (3, 7, 6)
) -> DataFrame:
    """Run reports by number, marking unknown numbers as ``not_implemented``."""
    return run_reports_by_number(Tables(spark, data_dir).datasets(), report_numbers)
