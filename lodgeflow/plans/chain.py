"""End-to-end pipeline from source documents, through the three data stores, to the six reports."""

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators.shaping import flatten, union_by_name
from lodgeflow.plans.loading import Collection, read_dimensions, store_documents
from lodgeflow.plans.reports import REPORT_FIELDS, REPORTS, run_all_reports
from lodgeflow.plans.splitting import SplitOutput, split_and_write
from lodgeflow.schema import DIMENSIONS_SCHEMA, FACTS_SCHEMA, prune_schema
from lodgeflow.session import run_concurrently
from lodgeflow.sources.json_files import decode_documents
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import materialize, new_scratch_path
from lodgeflow.sources.tables import Tables


def read_report_datasets(
    split: SplitOutput, collection: Collection | None
) -> dict[str, DataFrame]:
    """Read the report inputs from ``split``, taking dimensions from ``collection`` if provided."""
    dimensions = _read_dimensions(split, collection)
    return {
        "elemental": split.elemental(),
        "dimensions": dimensions,
        "facts": _read_facts(split),
    }


def run_load_stage(spark: SparkSession, split: str, collection: Collection) -> int:
    """Replace the collection with the dimensions of the split at a location; return the recount."""
    documents = SplitOutput(spark, split).documents("dimensions").select("_id", "doc")
    return store_documents(materialize(documents), collection)


def run_report_stage(
    spark: SparkSession, split: str, collection: Collection
) -> DataFrame:
    """Run all six reports on the split output and ``collection``, which must not be empty."""
    return run_all_reports(read_report_datasets(SplitOutput(spark, split), collection))


def documents_to_reports(lines: DataFrame, target: str) -> DataFrame:
    """Split the input lines, load the dimensions, and run all six reports on the stored data.

    Lines are deduplicated by key, keeping the first. Outputs are written to ``split``,
    ``dimensions`` and ``reports`` under ``target``. Each stage overwrites its output atomically,
    so the job can be rerun to recover from a failure at any point.
    """
    spark = lines.sparkSession
    split = split_and_write(lines, f"{target}/split", unique_keys=True)
    collection = Table(spark, f"{target}/dimensions")

    def load_dimensions() -> DataFrame:
        run_load_stage(spark, split.path, collection)
        return _read_dimensions(split, collection)

    dimensions, facts = run_concurrently(
        spark, load_dimensions, lambda: materialize(_read_facts(split))
    )
    datasets = {
        "elemental": split.elemental(),
        "dimensions": dimensions,
        "facts": facts,
    }
    reports = Table(spark, f"{target}/reports")
    reports.replace(run_all_reports(datasets))
    return reports.read()


def _read_dimensions(split: SplitOutput, collection: Collection | None) -> DataFrame:
    schema = prune_schema(DIMENSIONS_SCHEMA, REPORT_FIELDS["dimensions"])
    if collection is None:
        return flatten(decode_documents(split.documents("dimensions"), schema))
    return flatten(read_dimensions(split.spark, collection, schema))


def _read_facts(split: SplitOutput) -> DataFrame:
    return flatten(
        decode_documents(
            split.documents("facts"), prune_schema(FACTS_SCHEMA, REPORT_FIELDS["facts"])
        )
    )


def query_documents_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the source collection to the six reports."""
    return documents_to_reports(
        Tables(spark, data_dir).lines, new_scratch_path(spark, "chain")
    )


def query_run_stages_separately(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run split, load and reports as jobs that share only stored data, and count each output."""
    split_path = new_scratch_path(spark, "split")
    collection_path = new_scratch_path(spark, "dimensions")
    split_and_write(Tables(spark, data_dir).lines, split_path, unique_keys=True)
    run_load_stage(spark, split_path, Table(spark, collection_path))
    results = materialize(
        run_report_stage(spark, split_path, Table(spark, collection_path))
    )

    def summarize_output(
        stage: str, name: str, df: DataFrame, items_expr="NULL", measure_expr="NULL"
    ) -> DataFrame:
        return df.selectExpr(
            f"'{stage}' AS stage",
            f"'{name}' AS output_name",
            "count(*) AS row_count",
            f"bigint({items_expr}) AS item_total",
            f"double({measure_expr}) AS measure_total",
        )

    total_exprs = ("nvl(sum(item_count), 0)", "nvl(sum(measure), 0)")
    reports = {
        f"report_{report_no}": results.filter(f"report_no = {report_no}")
        for report_no in REPORTS
    }
    return union_by_name(
        [
            *(
                summarize_output("split", *entry)
                for entry in SplitOutput(spark, split_path).datasets().items()
            ),
            summarize_output(
                "load", "collection", Table(spark, collection_path).read()
            ),
            *(
                summarize_output("reports", name, df, *total_exprs)
                for name, df in reports.items()
            ),
        ]
    )
