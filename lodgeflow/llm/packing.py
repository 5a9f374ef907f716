"""Best-fit packing of documents into training sequences, with lower bounds to verify optimality.

Pieces are hash-partitioned into groups of bounded size, each packed by best-fit decreasing. A
partition whose sequence count equals its dual-feasible lower bound is optimal and final. Other
partitions keep their full sequences, and the rest are repartitioned and repacked in the next
exchange round. A new packing replaces the old one only if it uses no more sequences. Packing needs
only lengths; the token ids are materialized once and joined to their placements at the end.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.arrays import lengths_to_offsets, concat_ranges
from lodgeflow.llm.batches import Texts
from lodgeflow.llm.bins import best_fit_decreasing, lower_bound
from lodgeflow.llm.corpus import doc_id, read_table, unique_column_name, text_or_empty
from lodgeflow.llm.tokenizing import CHUNK_BYTES, SharedTokenizer
from lodgeflow.operators.shaping import union_by_name
from lodgeflow.sources.scratch import materialize

CAPACITY = 2048
END_ID = 0
PARTITION_PIECES = 50_000
MAX_EXCHANGES = 4

_PACKED_SCHEMA = (
    "row long, length long, partition long, sequence_id long, offset long, "
    "lower_bound long, unsettled boolean"
)


class PackingResult(NamedTuple):
    """The packed ``pieces``, plus ``n_sequences`` and ``lower_bound`` for each partition."""

    pieces: DataFrame
    certificates: DataFrame


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, which holds unsigned
    little-endian 32-bit integers. Only a document's last piece can be shorter than ``capacity``.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer = SharedTokenizer.load(documents.sparkSession, tokenizer_path)
    return documents.select(
        doc_id(), text_or_empty().cast("binary").alias("text")
    ).mapInArrow(
        partial(_tokenize_and_split, tokenizer, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    partition_pieces: int = PARTITION_PIECES,
    max_exchanges: int = MAX_EXCHANGES,
) -> PackingResult:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    All other columns are preserved. A length outside 1 to ``capacity`` raises an error. Exchange
    rounds stop when every partition is proven optimal, when a round does not reduce the sequence
    count, or after ``max_exchanges``.
    """
    row_id_col = unique_column_name(pieces, "row")
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    pending = pieces.selectExpr(
        f"{row_id_col} AS row",
        "bigint(length) AS length",
        f"{row_id_col} AS sequence_id",
        "0L AS offset",
    )
    n_pending = n_sequences = pieces.count()
    finalized = []
    for exchange in range(max_exchanges + 1):
        n_partitions = max(1, math.ceil(n_pending / partition_pieces))
        partition_id = F.pmod(F.xxhash64(F.lit(exchange), "sequence_id"), n_partitions)
        packed = materialize(
            pending.withColumn("partition", partition_id)
            .groupBy("partition")
            .applyInArrow(
                lambda partition: _repack(partition, capacity), _PACKED_SCHEMA
            )
            .withColumn("exchange", F.lit(exchange))
        )
        n_before = n_sequences
        n_after, n_pending, n_sequences = packed.selectExpr(
            "count_if(offset = 0)",
            "count_if(unsettled)",
            "count_if(unsettled AND offset = 0)",
        ).first()
        # With a single partition, there is no other partition to exchange pieces with.
        if (
            not n_pending
            or n_after == n_before
            or n_partitions == 1
            or exchange == max_exchanges
        ):
            finalized.append(packed)
            break
        finalized.append(packed.filter("NOT unsettled"))
        pending = packed.filter("unsettled").select(
            "row", "length", "sequence_id", "offset"
        )

    placements = union_by_name(finalized)
    # A partition that exchanges pieces keeps only full sequences, so their count is the bound.
    certificates = placements.groupBy("exchange", "partition").agg(
        F.expr("count_if(offset = 0) AS n_sequences"),
        F.expr("least(max(lower_bound), count_if(offset = 0)) AS lower_bound"),
    )
    placed = pieces.join(
        placements.select(F.col("row").alias(row_id_col), "sequence_id", "offset"),
        row_id_col,
    )
    return PackingResult(placed.drop(row_id_col), certificates)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    keep_ids: bool = True,
) -> PackingResult:
    """Split documents into pieces and pack them, adding an ``ids_crc32`` checksum to each piece.

    Null or empty text produces one piece containing ``end_id``. Every row is packed, including
    duplicates and rows with a null id; pieces of equal length are placed in input order. Other
    columns are ignored, and empty input produces empty output. If ``keep_ids`` is false, only the
    packing plan is returned and token ids are not materialized.
    """
    pieces = split_into_pieces(documents, tokenizer_path, capacity, end_id)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(pieces if keep_ids else pieces.drop("ids"), capacity)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` with its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def query_pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's placement, packed to minimize the training sequence count."""
    return pack_documents(read_table(spark, sf_dir, "documents"), keep_ids=False).pieces


def _tokenize_and_split(
    tokenizer: SharedTokenizer,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = Texts.of(batch["text"])
        for rows in texts.portions(CHUNK_BYTES):
            ids, offsets = tokenizer.encode(texts[rows], end_id)
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            id_bytes = Texts(
                ids.view(np.uint8), lengths_to_offsets(lengths) * ids.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": id_bytes.to_arrow().cast(pa.binary()),
                }
            )


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack whole sequences; if the lower bound is not met, flag pieces in underfilled ones."""
    partition = partition.sort_by("row")
    row_ids, lengths, sequence_ids, offsets = (
        partition[name].to_numpy()
        for name in ("row", "length", "sequence_id", "offset")
    )
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"the length of a piece must lie between 1 and {capacity}")
    first_piece_indices, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.sum(new_offsets == 0) <= np.sum(offsets == 0):
        sequence_ids = row_ids[first_piece_indices]
        offsets = new_offsets

    bound = lower_bound(lengths, capacity)
    sequence_indices = np.unique(sequence_ids, return_inverse=True)[1]
    token_counts = np.bincount(sequence_indices, lengths)
    return pa.table(
        {
            "row": row_ids,
            "length": lengths,
            "partition": partition["partition"],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "lower_bound": np.full(len(row_ids), bound),
            "unsettled": (token_counts[sequence_indices] < capacity)
            & (len(token_counts) > bound),
        }
    )
