"""Input tables, read with explicit schemas to avoid the cost of schema inference."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgeflow import schema
from lodgeflow.functions.amounts import unwrap_amounts
from lodgeflow.operators.joins import join_datasets
from lodgeflow.operators.shaping import flatten, repartition_small_scan


class Tables:
    """Reads input tables from ``data_dir``, each a ``<name>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    @cached_property
    def lines(self) -> DataFrame:
        """The source collection, with one numbered line of Extended JSON per document."""
        return repartition_small_scan(
            self._read("listing_docs", schema.DOCUMENT_LINES_SCHEMA), "doc_no"
        )

    @cached_property
    def exports(self) -> DataFrame:
        """The full contents of each CSV or JSON file exported by a split run."""
        return repartition_small_scan(
            self._read("export_files", schema.EXPORT_FILES_SCHEMA), "file_id"
        )

    @cached_property
    def elemental(self) -> DataFrame:
        """The flat identifying attributes of each listing."""
        return self._read("listing_elemental", schema.ELEMENTAL_SCHEMA)

    @cached_property
    def dimensions(self) -> DataFrame:
        """The descriptive attributes of each listing."""
        return self._read("listing_dimensions", schema.DIMENSIONS_SCHEMA)

    @cached_property
    def facts(self) -> DataFrame:
        """The measures of each listing, with amounts still in ``$numberDecimal`` wrappers."""
        return self._read(
            "listing_facts", schema.with_wrapped_amounts(schema.FACTS_SCHEMA)
        )

    @cached_property
    def scrapes(self) -> DataFrame:
        """Scraped updates to the measures. Rows with the same ``scrape_id`` are duplicates."""
        return self._read("fact_scrapes", schema.SCRAPES_SCHEMA)

    @cached_property
    def reviews(self) -> DataFrame:
        """The raw review feed. Rows with the same ``review_id`` are duplicates."""
        return self._read("review_feed", schema.REVIEWS_SCHEMA)

    def flat(self, dataset: str) -> DataFrame:
        """Return ``elemental``, ``dimensions`` or ``facts`` flattened, with amounts decoded."""
        return flatten(unwrap_amounts(getattr(self, dataset)))

    def datasets(self) -> dict[str, DataFrame]:
        """Return all three flattened datasets, keyed by name."""
        return {dataset: self.flat(dataset) for dataset in schema.DATASET_SCHEMAS}

    def listings(self, *datasets: str) -> DataFrame:
        """Inner join the given datasets (all three by default) into one flat row per listing."""
        return join_datasets(
            [self.flat(dataset) for dataset in datasets or schema.DATASET_SCHEMAS]
        )

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(self.path(name))
