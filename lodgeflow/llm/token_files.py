"""Read and write a tokenized corpus as bit-packed files, ordered by document id.

Target directory layout:

    tokens/   one file in ``bit_packing`` format per range partition of documents
    index/    Parquet: each document's file, token offset within it and token count
    shards/   Parquet: each file's offset in the global token stream. Written last

Each task attempt writes to a unique file name, and only files that Spark commits to the index are
used, so a lost executor leaves at most an orphaned file.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.arrays import run_start_mask, find_runs
from lodgeflow.llm.batches import Texts
from lodgeflow.llm.bit_packing import (
    BLOCK_IDS,
    PackedReader,
    PackedWriter,
    required_bit_width,
)
from lodgeflow.llm.corpus import doc_id, read_table, text_or_empty
from lodgeflow.llm.storage import to_absolute_location, resolve_filesystem
from lodgeflow.llm.tokenizing import CHUNK_BYTES, SharedTokenizer
from lodgeflow.shipping import ship_library
from lodgeflow.sources.scratch import new_scratch_path

END_ID = 1

_INDEX_SCHEMA = "shard long, file string, doc_id long, first long, n_tokens long"
_SHARDS_SCHEMA = "shard long, file string, n_documents long, n_tokens long, start long"
_ID_BATCH_SIZE = 1 << 20


def write_token_files(
    documents: DataFrame,
    target: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Write each document's token ids plus ``end_id`` to a new ``target``; return one row per file.

    Ids use the minimum bit width for the vocabulary. Null or empty text yields only ``end_id``.
    Rows are sorted by ``doc_id`` (nulls first), then by text hash, and duplicates are preserved.
    Other columns are ignored; empty input produces a target with no token files.
    """
    spark = documents.sparkSession
    target = to_absolute_location(target)
    tokenizer = SharedTokenizer.load(spark, tokenizer_path)
    width = max(required_bit_width(tokenizer.largest_id), required_bit_width(end_id))
    sort_cols = ("doc_id", "text_hash", "origin")
    (
        documents.select(doc_id(), text_or_empty().cast("binary").alias("text"))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
        .mapInArrow(
            partial(_write_shard, target, tokenizer, end_id, width, block_ids),
            _INDEX_SCHEMA,
        )
        .write.parquet(f"{target}/index")
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    (
        _read(spark, target, "index", _INDEX_SCHEMA)
        .groupBy("shard", "file")
        .agg(F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "start", F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
        )
        .write.parquet(f"{target}/shards")
    )
    return _read(spark, target, "shards", _SHARDS_SCHEMA)


def read_token_files(
    spark: SparkSession, target: str, where: Column | str = "true"
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` holds unsigned little-endian 32-bit integers. ``where`` filters on the other three
    columns, and only blocks containing matching documents are read.
    """
    ship_library(spark)
    target = to_absolute_location(target)
    shard_offsets = _read(spark, target, "shards", _SHARDS_SCHEMA).select(
        "shard", "start"
    )
    return (
        _read(spark, target, "index", _INDEX_SCHEMA)
        .join(shard_offsets, "shard")
        .withColumn("start", F.col("start") + F.col("first"))
        .filter(where)
        .sortWithinPartitions("start")
        .mapInArrow(
            partial(_read_documents, target),
            "doc_id long, start long, n_tokens long, ids binary",
        )
    )


def query_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return their offsets and checksums."""
    target = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, sf_dir, "documents"), target)
    return (
        read_token_files(spark, target)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _read(spark: SparkSession, target: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{target}/{name}")


def _write_shard(
    target: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    width: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.bin"
    filesystem, tokens_dir = resolve_filesystem(f"{target}/tokens")
    filesystem.create_dir(tokens_dir)
    with filesystem.open_output_stream(f"{tokens_dir}/{file_name}") as stream:
        writer = PackedWriter(stream, width, block_ids)
        for batch in chain([first_batch], batches):
            texts = Texts.of(batch["text"])
            for row_slice in texts.portions(CHUNK_BYTES):
                ids, offsets = tokenizer.encode(texts[row_slice], end_id)
                doc_starts = writer.count + offsets[:-1]
                writer.append(ids)
                yield pa.record_batch(
                    {
                        "shard": pa.repeat(shard_id, len(doc_starts)),
                        "file": pa.repeat(file_name, len(doc_starts)),
                        "doc_id": batch["doc_id"][row_slice],
                        "first": doc_starts,
                        "n_tokens": np.diff(offsets),
                    }
                )
        writer.finish()


def _read_documents(
    target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, tokens_dir = resolve_filesystem(f"{target}/tokens")
    for batch in batches:
        for entries in _split_by_key(batch, batch["shard"].to_numpy()):
            with filesystem.open_input_file(
                f"{tokens_dir}/{entries['file'][0]}"
            ) as file:
                reader = PackedReader(file)
                chunk_keys = np.cumsum(entries["n_tokens"].to_numpy()) // _ID_BATCH_SIZE
                for chunk in _split_by_key(entries, chunk_keys):
                    spans = zip(
                        chunk["first"].to_pylist(), chunk["n_tokens"].to_pylist()
                    )
                    ids = pa.array(
                        [reader.read(*span).tobytes() for span in spans], pa.binary()
                    )
                    yield chunk.select(["doc_id", "start", "n_tokens"]).append_column(
                        "ids", ids
                    )


def _split_by_key(batch: pa.RecordBatch, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, length)
        for start, length in zip(*find_runs(run_start_mask(keys)))
    )
