"""Streaming job that splits source documents into the three datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.shaping import union_by_name
from lodgeflow.plans.splitting import SplitOutput
from lodgeflow.sources.scratch import new_scratch_path
from lodgeflow.sources.tables import Tables
from lodgeflow.streaming.running import StreamJob, backfill

_COUNT_COLUMNS = {
    "elemental": "elemental_rows",
    "dimensions": "dimension_rows",
    "facts": "fact_rows",
    "quarantine": "quarantine_rows",
}


class DocumentSplitter(StreamJob):
    """Appends each line to the three datasets or to quarantine, committing all four atomically."""

    def __init__(self, spark: SparkSession, target: str):
        self.output = SplitOutput(spark, target, numbered=True)
        super().__init__(target, self.output)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.output.write(batch_df, append=True, version=version)

    def result(self) -> DataFrame:
        """Return audit counts of the records in each output dataset per source line."""

        def select_audit_columns(dataset: str, df: DataFrame) -> DataFrame:
            if "document" in df.columns:
                df = df.withColumn(
                    "doc_no", F.variant_get("document", "$.doc_no", "long")
                )
            return df.select("doc_no", "_id", F.lit(dataset).alias("dataset"))

        count_exprs = [
            F.count_if(F.col("dataset") == k).alias(v)
            for k, v in _COUNT_COLUMNS.items()
        ]
        records_df = union_by_name(
            select_audit_columns(name, df)
            for name, df in self.output.datasets().items()
        )
        return records_df.groupBy("doc_no", "_id").agg(*count_exprs)


def query_stream_split_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source collection as a stream and audit that each line was written exactly once."""
    job = DocumentSplitter(spark, new_scratch_path(spark, "split"))
    return backfill(job, Tables(spark, data_dir).lines, "doc_no")
