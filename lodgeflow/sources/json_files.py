"""Parse, read and write documents as JSON Lines or JSON array files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeflow.functions import extended_json
from lodgeflow.operators.shaping import evaluate_once

ARRAY_FILE_BYTES = 16 << 20


def parse_lines(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the JSON line in ``doc``, adding ``document`` and ``_id`` columns.

    ``document`` is a variant, or null unless the line is exactly one well-formed object. ``_id``
    is its key as a string, or null if missing. With ``strict``, a null ``_id`` fails the job.
    """
    key = extended_json.extract_document_key("document")
    if strict:
        key = F.coalesce(
            key, F.raise_error(F.format_string("line %d has no key", "doc_no"))
        )
    parsed_df = lines_df.withColumn(
        "document", evaluate_once(extended_json.parse_json_strict("doc"))
    )
    return parsed_df.withColumns(
        {
            "document": F.when(extended_json.is_object("document"), F.col("document")),
            "_id": key,
        }
    )


def parse_valid_documents(lines_df: DataFrame) -> DataFrame:
    """Parse lines and keep the well-formed objects that have a key, without deduplicating."""
    return parse_lines(lines_df).filter("_id IS NOT NULL").drop("doc")


def parse_array_elements(files_df: DataFrame, strict: bool = False) -> DataFrame:
    """Explode the JSON array in ``body`` into one row per document, keeping the other columns.

    Adds ``element_no`` (1-based), ``document``, ``_id`` and ``malformed``. A file with no documents
    still produces one row, with ``element_no`` 0. A file is ``malformed`` unless it is exactly one
    well-formed array of objects, so truncated files are detected. With ``strict``, a malformed
    file fails the job. ``unusable_text`` holds the text of a malformed file or of a document
    without a key.
    """
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    documents = extended_json.parse_documents("body")
    if strict:
        message = F.format_string("file %d is not one JSON array of objects", "file_id")
        documents = F.coalesce(documents, F.raise_error(message))
    return (
        files_df.withColumn("documents", evaluate_once(documents))
        .selectExpr(
            *passthrough_cols,
            "documents",
            "IF(documents IS NULL, nvl(body, ''), NULL) AS damaged",
        )
        .selectExpr(
            *passthrough_cols,
            "damaged",
            "posexplode_outer(documents) AS (place, document)",
        )
        .withColumn("_id", extended_json.extract_document_key("document"))
        .withColumn("text", extended_json.to_json_document(F.col("document")))
        .selectExpr(
            *passthrough_cols,
            "coalesce(place + 1, 0) AS element_no",
            "document",
            "_id",
            "damaged IS NOT NULL AS malformed",
            "IF(_id IS NULL, coalesce(damaged, text), NULL) AS unusable_text",
        )
    )


def parse_line_elements(lines_df: DataFrame) -> DataFrame:
    """Parse numbered JSON lines in ``doc`` into the same columns as :func:`parse_array_elements`.

    Lines are parsed independently, so a corrupt line is treated as a document without a key and
    does not mark its file as malformed.
    """
    unusable_text = F.when(F.isnull("_id"), F.col("doc"))
    error_cols = {"malformed": F.lit(False), "unusable_text": unusable_text}
    return parse_lines(lines_df).withColumns(error_cols).drop("doc")


def decode_documents(
    documents_df: DataFrame,
    schema: StructType,
    *passthrough_cols: str,
    strict: bool = False
) -> DataFrame:
    """Select the passthrough columns and ``_id``, and decode the other fields of ``schema``."""
    fields = StructType([field for field in schema if field.name != "_id"])
    return documents_df.select(
        *passthrough_cols, "_id", *extended_json.decode("document", fields, strict)
    )


def parse_stored_documents(stored_df: DataFrame) -> DataFrame:
    """Add ``document`` and ``_id`` to JSON written by this library, failing on corrupt records."""
    parsed_df = stored_df.withColumn(
        "document", evaluate_once(extended_json.parse_trusted_json("doc"))
    )
    return parsed_df.withColumn("_id", F.variant_get("document", "$._id", "string"))


def write_json_lines(documents_df: DataFrame, path: str) -> None:
    """Write the ``doc`` column as JSON Lines, which any reader can split."""
    documents_df.select("doc").write.text(path)


def read_json_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the output of :func:`write_json_lines` as ``doc``, ``document`` and ``_id``."""
    return parse_stored_documents(spark.read.text(list(paths)).toDF("doc"))


def write_json_arrays(
    documents_df: DataFrame, path: str, file_bytes: int = ARRAY_FILE_BYTES
) -> None:
    """Write the ``doc`` column as one JSON array per file, with one document per line.

    Most tools load an entire array into memory, so a file exceeds ``file_bytes`` by at most one
    document.
    """
    doc_bytes = F.octet_length("doc") + len(",\n")
    running_window = (
        Window.partitionBy("task")
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    arrays_df = (
        documents_df.select("doc", F.spark_partition_id().alias("task"))
        .withColumn(
            "file",
            F.floor((F.sum(doc_bytes).over(running_window) - doc_bytes) / file_bytes),
        )
        .groupBy("task", "file")
        .agg(F.collect_list("doc").alias("docs"))
        .select(F.concat(F.lit("[\n"), F.array_join("docs", "\n,"), F.lit("\n]")))
    )
    # Spark's first task writes a file even with no rows, and that file must be a valid array too.
    empty_array_df = documents_df.sparkSession.range(0, 1, 1, 1).select(F.lit("[\n]"))
    empty_array_df.union(arrays_df).write.option("maxRecordsPerFile", 1).text(path)


def read_json_arrays(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the output of :func:`write_json_arrays` as ``doc``, ``document`` and ``_id``.

    Unlike arbitrary JSON arrays, these files are splittable because each document is on one line.
    """
    lines_df = spark.read.text(list(paths)).filter("value NOT IN ('[', ']')")
    return parse_stored_documents(
        lines_df.select(F.ltrim("value", F.lit(",")).alias("doc"))
    )
