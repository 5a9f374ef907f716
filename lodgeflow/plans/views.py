"""Ad hoc SQL over the stored datasets, exposed as temp views."""

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.functions.amounts import rounded_ratio
from lodgeflow.schema import DATASET_SCHEMAS
from lodgeflow.sources.tables import Tables

ROOMS_AND_POLICIES_SQL = """
    SELECT room_type,
           lower(cancellation_policy) AS policy,
           count(*) AS listing_count,
           coalesce(sum(number_of_reviews), 0) AS review_total,
           sum(review_scores_rating) AS rating_total,
           count(review_scores_rating) AS rated_count
    FROM listings
    GROUP BY ALL
"""


def register_views(tables: Tables) -> None:
    """Register the datasets as temp views in the current session.

    ``listing_elemental``, ``listing_dimensions`` and ``listing_facts`` are nested, as stored.
    ``listings`` joins all three, with amounts decoded and structs flattened.
    """
    for dataset in DATASET_SCHEMAS:
        getattr(tables, dataset).createOrReplaceTempView(f"listing_{dataset}")
    tables.listings().createOrReplaceTempView("listings")


def run_sql(tables: Tables, query: str, **parameters) -> DataFrame:
    """Run a query over the views from :func:`register_views`, binding any ``:name`` parameters."""
    register_views(tables)
    return tables.spark.sql(query, args=parameters or None)


def query_sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listings, reviews and ratings by room type and policy using the SQL views."""
    return (
        run_sql(Tables(spark, data_dir), ROOMS_AND_POLICIES_SQL)
        .withColumn("avg_rating", rounded_ratio("rating_total", "rated_count"))
        .drop("rating_total", "rated_count")
    )
