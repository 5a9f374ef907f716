"""Export the stored datasets for downstream consumers.

Each run replaces the previous output. The target's manifest lists the current files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lodgeflow.functions import extended_json
from lodgeflow.functions.amounts import unwrap_amounts
from lodgeflow.operators.joins import join_datasets
from lodgeflow.operators.shaping import flatten, repartition_small_scan
from lodgeflow.schema import (
    FACTS_SCHEMA,
    LISTING_SCHEMA,
    TEXT,
    select_fields,
    with_wrapped_amounts,
)
from lodgeflow.sources.csv_files import read_csv, write_csv
from lodgeflow.sources.json_files import (
    ARRAY_FILE_BYTES,
    read_json_arrays,
    decode_documents,
    write_json_arrays,
)
from lodgeflow.sources.outputs import VersionedOutput
from lodgeflow.sources.scratch import new_scratch_path
from lodgeflow.sources.tables import Tables

# Lower bound on the target listings per partition, so small tables do not produce tiny files.
_MIN_PART_LISTINGS = 1000


def export_csv(df: DataFrame, target: VersionedOutput) -> DataFrame:
    """Write a flat DataFrame as CSV files with a header and read them back."""
    with target.commit() as commit_dir:
        write_csv(df, f"{commit_dir}/csv")
    target.write_manifest()
    return read_csv(target.spark, target.folders("csv"), df.schema)


def export_extended_json(
    df: DataFrame, target: VersionedOutput, file_bytes: int = ARRAY_FILE_BYTES
) -> DataFrame:
    """Write a typed DataFrame as Extended JSON arrays and read the documents back."""
    documents = df.select(extended_json.encode(df.schema).alias("doc"))
    with target.commit() as commit_dir:
        write_json_arrays(documents, f"{commit_dir}/json", file_bytes)
    target.write_manifest()
    return read_json_arrays(target.spark, target.folders("json"))


def publish_listings(
    elemental: DataFrame,
    dimensions: DataFrame,
    facts: DataFrame,
    target: VersionedOutput,
) -> None:
    """Join the three datasets into typed listings and write them partitioned by country.

    The dimensions, which hold the free text and the country, are shuffled only once, directly to
    their output partition. The other datasets look up that partition by key and are co-partitioned
    for the join. Partitions are evenly sized ranges ordered by country, so a small country gets
    one or two files and a large one is split across many tasks. ``dimensions`` is scanned several
    times and should be materialized.
    """
    num_partitions = int(target.spark.conf.get("spark.sql.shuffle.partitions"))
    # Put the partition column first so the join output has the sort order the writer requires.
    join_keys = ["country_folder", "_part", "_id"]
    assigned_dims = _assign_country_partitions(dimensions, num_partitions)
    elemental_facts = join_datasets(
        [elemental, assigned_dims.select(*join_keys).distinct(), unwrap_amounts(facts)]
    )
    output_columns = dict.fromkeys(
        ["_id", *elemental.columns, *dimensions.columns, *facts.columns]
    )
    listings = (
        assigned_dims.repartitionById(num_partitions, "_part")
        .join(elemental_facts.repartitionById(num_partitions, "_part"), join_keys)
        .select(*(f"`{name}`" for name in output_columns), "country_folder")
    )
    with target.commit() as commit_dir:
        listings.write.partitionBy("country_folder").parquet(f"{commit_dir}/listings")
    target.write_manifest()


def read_listings(source: VersionedOutput, country: str | None = None) -> DataFrame:
    """Read the published listings, optionally filtered by ``country`` with partition pruning."""
    schema = StructType([*LISTING_SCHEMA, StructField("country_folder", TEXT)])
    listings = source.spark.read.schema(schema).parquet(*source.folders("listings"))
    if country is not None:
        partition_filter = F.col("country_folder") == _folder_name(F.lit(country))
        listings = listings.filter(
            partition_filter & (F.col("address.country") == country)
        )
    return listings.drop("country_folder")


def _assign_country_partitions(dimensions: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``country_folder`` and ``_part``, a partition ID less than ``num_partitions``.

    Each country gets a contiguous range of offsets, and a hash of the key selects an offset within
    that range. Only the ranges are broadcast: one row per folder, regardless of the listing count.
    """
    with_folder = dimensions.withColumn(
        "country_folder", _folder_name(F.col("address.country"))
    )
    country_counts = with_folder.groupBy("country_folder").agg(
        F.count("*").alias("_size")
    )
    country_ranges = country_counts.selectExpr(
        "*",
        "sum(_size) OVER (ORDER BY country_folder) - _size AS _start",
        f"greatest(ceil(sum(_size) OVER () / {num_partitions}), {_MIN_PART_LISTINGS}) AS _part_size",
    )
    return (
        with_folder.join(F.broadcast(country_ranges), "country_folder")
        .withColumn(
            "_part", F.expr("int((_start + pmod(xxhash64(_id), _size)) DIV _part_size)")
        )
        .drop("_size", "_start", "_part_size")
    )


def _folder_name(country: Column) -> Column:
    """Build a short, filesystem-safe folder name. The original country stays in ``address``."""
    country_or_empty = F.coalesce(country, F.lit(""))
    slug = F.substring(F.regexp_replace(country_or_empty, "[^A-Za-z0-9]+", "_"), 1, 40)
    return F.concat(slug, F.lit("-"), F.hex(F.crc32(country_or_empty)))


def query_sink_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the flat dataset as CSV and read it back."""
    output = VersionedOutput(spark, target or new_scratch_path(spark, "elemental"))
    return export_csv(Tables(spark, data_dir).elemental, output)


def query_sink_extended_json(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the facts as Extended JSON arrays and summarize each exported document."""
    facts = unwrap_amounts(repartition_small_scan(Tables(spark, data_dir).facts, "_id"))
    documents = export_extended_json(
        facts, VersionedOutput(spark, target or new_scratch_path(spark, "facts"))
    )
    schema = with_wrapped_amounts(
        select_fields(FACTS_SCHEMA, "price", "last_scraped", "reviews")
    )
    return decode_documents(documents, schema).selectExpr(
        "_id",
        "price.`$numberDecimal` AS price_text",
        "last_scraped",
        "array_size(reviews) AS review_entries",
        "array_max(reviews.date) AS latest_review",
        "get(reviews, 0).comments AS first_comment",
    )


def query_publish_listing_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join the three datasets into one table partitioned by country and read it back."""
    tables = Tables(spark, data_dir)
    output = VersionedOutput(spark, target or new_scratch_path(spark, "listings"))
    publish_listings(tables.elemental, tables.dimensions, tables.facts, output)
    return flatten(read_listings(output)).selectExpr(
        "_id",
        "name",
        "property_type",
        "price",
        "number_of_reviews",
        "availability_365",
        "review_scores_rating AS rating",
        "cancellation_policy",
        "array_size(amenities) AS amenity_count",
        "country",
        "market",
        "host_name",
        "host_is_superhost",
        "host_listings_count",
    )
