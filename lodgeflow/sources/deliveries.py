"""Read raw files into the layout of the ``listing_docs`` and ``export_files`` tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.errors import LodgeflowError
from lodgeflow.operators.ranking import number_rows
from lodgeflow.operators.shaping import union_by_name
from lodgeflow.operators.windows import GroupWindows, total
from lodgeflow.sources.outputs import VersionedOutput
from lodgeflow.sources.scratch import materialize

# File extensions treated as JSON Lines.
LINE_SUFFIXES = (".jsonl", ".ndjson", ".txt")


def read_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines as ``doc_no`` and ``doc``, numbered from 1 by file path and line position."""
    return _read_numbered_lines(spark, [path], F.lit(0)).selectExpr(
        "line_no AS doc_no", "doc"
    )


def read_export_files(
    spark: SparkSession, paths: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Read one batch of CSV or JSON array files, given paths or globs keyed by dataset name.

    ``file_id`` numbers the files from 1 by ``path``. JSON arrays are not splittable, so each file
    must fit in one task's memory; files are processed in parallel. Spark skips zero-byte files.
    """
    files_df = union_by_name(
        spark.read.format("binaryFile").load(path).withColumn("dataset", F.lit(dataset))
        for dataset, path in paths.items()
    )
    contents_df = files_df.selectExpr(
        "path", "dataset", "CAST(content AS string) AS body"
    )
    return _add_batch_metadata(contents_df, files_df.select("path", "dataset"))


def read_delivered_documents(
    spark: SparkSession, source: str, dataset: str
) -> DataFrame:
    """Read the ``dimensions`` or ``facts`` files at ``source`` for loading.

    ``source`` is a split job's output directory, a path or a glob. JSON Lines files are detected
    by extension and returned as rows of ``element_no`` and ``doc``. Any other file is expected to
    contain a single JSON array.
    """
    split_output = VersionedOutput(spark, source)
    paths = split_output.folders(dataset) if split_output.version() else [source]
    jsonl_flags = {
        name.endswith(LINE_SUFFIXES) for name in spark.read.text(paths).inputFiles()
    }
    if len(jsonl_flags) > 1:
        raise LodgeflowError(f"{source} mixes JSON Lines with other files")
    if True not in jsonl_flags:
        return read_export_files(spark, {dataset: paths})
    lines_df = _read_numbered_lines(spark, paths, F.col("block.file_path")).select(
        "path",
        F.lit(dataset).alias("dataset"),
        F.col("line_no").alias("element_no"),
        "doc",
    )
    return _add_batch_metadata(lines_df, lines_df.select("path", "dataset").distinct())


def assign_stable_file_ids(files_df: DataFrame) -> DataFrame:
    """Set ``file_id`` to a hash of the path, so ledger IDs stay stable as new files arrive."""
    return files_df.withColumn("file_id", F.xxhash64("path"))


def _add_batch_metadata(df: DataFrame, files_df: DataFrame) -> DataFrame:
    file_ids_df = number_rows(files_df, ["path", "dataset"]).withColumnRenamed(
        "row_no", "file_id"
    )
    return df.join(file_ids_df, ["path", "dataset"]).withColumn(
        "batch_id", F.lit(1).cast("long")
    )


def _read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], group_key: Column
) -> DataFrame:
    """Read lines and number them per ``group_key``, using block offsets to avoid sorting them."""
    block = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block")
    row_id = F.monotonically_increasing_id().alias("place")
    lines_df = materialize(spark.read.text(list(paths)).select("value", block, row_id))
    blocks_df = materialize(
        lines_df.groupBy("block")
        .agg(F.count("*").alias("size"), F.min("place").alias("start"))
        .withColumn("series", group_key)
    )
    offsets_df = GroupWindows(blocks_df, ["series"], ["block"]).add(
        blocks_df, ahead=total("size").before()
    )
    return lines_df.join(offsets_df, "block").selectExpr(
        "block.file_path AS path",
        "ahead + place - start + 1 AS line_no",
        "value AS doc",
    )
