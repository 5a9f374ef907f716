"""Bucket the three datasets identically on the join key so that they join without a shuffle.

Each dataset has one row per listing, so at scale none is small enough to broadcast and every
join shuffles them all. Bucketing incurs that shuffle once, at write time.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lodgeflow.schema import DATASET_SCHEMAS
from lodgeflow.sources.tables import Tables

_TABLE_TO_DATASET = {f"listing_{dataset}": dataset for dataset in DATASET_SCHEMAS}


class BucketedTables(Tables):
    """A :class:`Tables` that reads the three datasets from bucketed tables in ``database``."""

    def __init__(self, tables: Tables, database: str):
        super().__init__(tables.spark, tables.folder)
        self.database = database

    def _read(self, name: str, table_schema: StructType) -> DataFrame:
        if name in _TABLE_TO_DATASET:
            return self.spark.table(f"{self.database}.{name}")
        return super()._read(name, table_schema)


def store_bucketed(tables: Tables, database: str, buckets: int) -> BucketedTables:
    """Write the datasets to new bucketed catalog tables in ``database``, one file per bucket.

    Choose ``buckets`` so that a bucket of the widest dataset is a few hundred megabytes.
    """
    tables.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
    )
    for table_name, dataset in _TABLE_TO_DATASET.items():
        df = getattr(tables, dataset).repartition(buckets, "_id")
        writer = df.write.bucketBy(buckets, "_id").sortBy("_id")
        writer.saveAsTable(f"{database}.{table_name}", format="parquet")
    return BucketedTables(tables, database)
