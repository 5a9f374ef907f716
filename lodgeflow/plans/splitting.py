"""Split each source document into a flat record, a dimension document and a fact document.

Documents are projected rather than rebuilt from a schema: nested values keep their type wrappers
and undeclared fields, missing fields stay missing, and null fields stay null.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeflow.functions import extended_json
from lodgeflow.functions.text import sorted_join
from lodgeflow.operators.shaping import union_by_name
from lodgeflow.plans.documents import line_status, mark_repeats, typed_listings
from lodgeflow.schema import (
    DIMENSIONS_SCHEMA,
    DOCUMENT_LINES_SCHEMA,
    ELEMENTAL_SCHEMA,
    FACTS_SCHEMA,
)
from lodgeflow.session import run_concurrently
from lodgeflow.sources import json_files
from lodgeflow.sources.csv_files import read_csv, write_csv
from lodgeflow.sources.outputs import VersionedOutput
from lodgeflow.sources.scratch import materialize, new_scratch_path
from lodgeflow.sources.tables import Tables


def project_document(
    field_names: Iterable[str], passthrough_columns: Sequence[str] = ()
) -> Column:
    """Project a parsed document onto ``field_names`` and serialize it as JSON.

    The output includes ``passthrough_columns`` and the string ``_id``. Missing fields are omitted.
    """
    fields = extended_json.extract_fields(
        "document", [name for name in field_names if name != "_id"]
    )
    return extended_json.to_json_document(
        F.struct(*passthrough_columns, "_id", *fields)
    )


class SplitOutput(VersionedOutput):
    """The four output datasets of a split, committed atomically.

    ``elemental`` is CSV, ``dimensions`` and ``facts`` are Extended JSON Lines, and ``quarantine``
    holds rejected lines with the reason. With ``numbered``, every record includes its ``doc_no``.
    """

    def __init__(self, spark: SparkSession, path: str, numbered: bool = False):
        super().__init__(spark, path)
        self._carried = ["doc_no"] if numbered else []
        self._flat = StructType(
            [DOCUMENT_LINES_SCHEMA[name] for name in self._carried]
            + ELEMENTAL_SCHEMA.fields
        )

    def split(self, lines: DataFrame) -> DataFrame:
        """Parse each line once into a row with the columns needed by all four datasets."""
        is_valid = F.isnotnull("_id")
        return json_files.parse_lines(lines).select(
            "doc_no",
            "_id",
            line_status().alias("status"),
            *extended_json.decode("document", ELEMENTAL_SCHEMA[1:]),
            F.when(
                is_valid, project_document(DIMENSIONS_SCHEMA.names, self._carried)
            ).alias("dimensions"),
            F.when(is_valid, project_document(FACTS_SCHEMA.names, self._carried)).alias(
                "facts"
            ),
            F.when(~is_valid, F.col("doc")).alias("doc"),
        )

    def write(
        self,
        lines: DataFrame,
        unique_keys: bool = False,
        append: bool = False,
        version: int | None = None,
    ) -> None:
        """Split the lines and write all four datasets in one commit.

        The parsed rows are first materialized in a columnar format, so each write reads only the
        columns it needs. With ``unique_keys``, lines are deduplicated by key: the first is kept
        and the rest are quarantined.
        """
        parsed = materialize(self.split(lines))
        valid = parsed.filter("status = 'ok'")
        rejected = parsed.filter("status != 'ok'").select(
            "doc_no", "_id", "status", "doc"
        )
        if unique_keys:
            flagged_keys = mark_repeats(valid.select("doc_no", "_id", "status"))
            duplicates = materialize(flagged_keys.filter("status = 'repeated'"))
            valid = valid.join(duplicates, "doc_no", "left_anti")
            rejected = rejected.unionByName(
                duplicates.join(lines.select("doc_no", "doc"), "doc_no")
            )

        def write_documents(dataset: str) -> None:
            json_files.write_json_lines(
                valid.select(dataset).toDF("doc"), f"{commit_dir}/{dataset}"
            )

        with self.commit(append, version) as commit_dir:
            run_concurrently(
                self.spark,
                lambda: write_csv(
                    valid.select(*self._flat.names), f"{commit_dir}/elemental"
                ),
                lambda: write_documents("dimensions"),
                lambda: write_documents("facts"),
                lambda: rejected.write.parquet(f"{commit_dir}/quarantine"),
            )

    def elemental(self) -> DataFrame:
        """Read the stored flat records."""
        return read_csv(self.spark, self.folders("elemental"), self._flat)

    def documents(self, dataset: str) -> DataFrame:
        """Read ``dimensions`` or ``facts`` with the columns ``doc``, ``document`` and ``_id``."""
        return json_files.read_json_lines(self.spark, self.folders(dataset))

    def quarantine(self) -> DataFrame:
        """Read the quarantined lines, each with its rejection reason and full raw text."""
        schema = "doc_no long, _id string, status string, doc string"
        return self.spark.read.schema(schema).parquet(*self.folders("quarantine"))

    def datasets(self) -> dict[str, DataFrame]:
        """Return all four stored datasets, keyed by name."""
        return {
            "elemental": self.elemental(),
            "dimensions": self.documents("dimensions"),
            "facts": self.documents("facts"),
            "quarantine": self.quarantine(),
        }

    def counts(self) -> DataFrame:
        """Count the rows and distinct keys in each dataset's stored files."""
        return union_by_name(
            df.agg(
                F.lit(dataset).alias("dataset"),
                F.count("*").alias("row_count"),
                F.count_distinct("_id").alias("key_count"),
            )
            for dataset, df in self.datasets().items()
        )


def split_and_write(
    lines: DataFrame, target: str, unique_keys: bool = False
) -> SplitOutput:
    """Split the source lines and write them to ``target``, replacing any previous output.

    This takes one scan and no shuffle. With ``unique_keys``, only the keys are shuffled to detect
    duplicates, which are quarantined. The manifest lists the new files.
    """
    output = SplitOutput(lines.sparkSession, target)
    output.write(lines, unique_keys)
    output.write_manifest()
    return output


def describe_projection(
    lines: DataFrame, field_names: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Project each valid document onto ``field_names``, with its present fields and null count."""
    non_key_fields = [name for name in field_names if name != "_id"]
    projected_fields = F.map_filter(
        extended_json.members("document"), lambda name, _: name.isin(non_key_fields)
    )
    return (
        json_files.parse_valid_documents(lines)
        .withColumn("kept", projected_fields)
        .select(
            "doc_no",
            "_id",
            sorted_join(F.map_keys("kept"), ",").alias("field_names"),
            F.array_size(F.filter(F.map_values("kept"), F.is_variant_null)).alias(
                "null_count"
            ),
            *extra_columns,
            project_document(non_key_fields).alias("doc"),
        )
    )


def query_split_elemental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key and the five flat fields from each source document."""
    return typed_listings(Tables(spark, data_dir).lines, ELEMENTAL_SCHEMA)


def query_split_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each source document onto its key and dimension fields."""
    host_fields = sorted_join(
        F.map_keys(extended_json.members("document", "host")), ","
    )
    return describe_projection(
        Tables(spark, data_dir).lines,
        DIMENSIONS_SCHEMA.names,
        host_fields.alias("host_members"),
    )


def query_split_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each source document onto its key and fact fields."""
    review_count = F.array_size(extended_json.get_array_elements("document", "reviews"))
    return describe_projection(
        Tables(spark, data_dir).lines,
        FACTS_SCHEMA.names,
        review_count.alias("review_entries"),
    )


def query_split_and_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source collection into its three datasets, write them, and return the counts."""
    return split_and_write(
        Tables(spark, data_dir).lines, new_scratch_path(spark, "split")
    ).counts()
