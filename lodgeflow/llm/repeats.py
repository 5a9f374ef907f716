"""Exact substring deduplication across documents, using run-length indexes.

A corpus is too large to index on one machine, and streaming every document through every shard's
index would be quadratic. Data is instead partitioned by content to co-locate identical windows:

1. Documents are stored in compressed blocks, and each block emits the distinct minimizers of its
   windows. A minimizer found in only one document cannot belong to a repeat.
2. Each shared minimizer gets a *route*, a partition key derived from where it first occurs.
   Adjacent windows therefore usually share a route and are shuffled together as one passage.
3. A shard is a set of routes. It holds originals and all their copies, so it is highly repetitive.
   Each shard is indexed by a ``RunLengthIndex``, whose matching statistics identify long matches.
4. A skewed route too large for one shard is salted across several. Only the earliest occurrences of
   a window in each shard then remain unresolved, and these are compared across shards.

Hashes only determine where bytes are compared, so collisions never affect the result.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import arrays
from lodgeflow.llm.batches import Texts, batch_by_key
from lodgeflow.llm.corpus import doc_id, read_table, text_or_empty
from lodgeflow.llm.minimizers import KEY_BITS, HASH_MULTIPLIER, compute_minimizer_runs
from lodgeflow.llm.run_length_index import RunLengthIndex
from lodgeflow.operators.joins import salted_join
from lodgeflow.session import setting
from lodgeflow.shipping import ship_library
from lodgeflow.sources.scratch import materialize

MIN_BYTES = 50
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 1 << 20

# Routes larger than a shard or an average partition are split. This is a floor on the latter limit.
_SMALL_ROUTE_BYTES = 32 << 10

_PASSAGE_WINDOWS = 512
_MINIMIZER_RECORDS_PER_BUCKET = 1 << 20

# A minimizer record is bit-packed into one long: the key, a flag set if multiple documents in the
# block contain it, and the kilobyte offset of its first occurrence in the block.
_PLACE_BYTES = 1024
_METADATA_BITS = 63 - KEY_BITS
_SHARED_FLAG = 1 << (_METADATA_BITS - 1)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` (``start`` and exclusive
    ``end``, in UTF-8 bytes) and ``kept`` bytes. A span may end inside a multi-byte character.
    Matches are computed on the original input and never cross document boundaries.

    Null text is treated as empty. Repeats within a document or between rows with the same id,
    including duplicate rows, are preserved. Null ids sort last. Other columns are ignored, and
    empty input returns an empty DataFrame. ``block_bytes`` and ``shard_bytes`` control task size
    and do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    spark = documents.sparkSession
    ship_library(spark)
    # Each step is materialized, so its shuffle files can be deleted before garbage collection.
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        blocks = materialize(
            documents.select(doc_id(), text_or_empty().cast("binary").alias("text"))
            .mapInArrow(
                partial(_serialize_blocks, block_bytes), "size long, packed binary"
            )
            .withColumn("block", F.monotonically_increasing_id())
        )
        passages = materialize(_find_candidate_passages(blocks, min_bytes))
        shard_results = materialize(_search_shards(passages, min_bytes, shard_bytes))
    spans = shard_results.filter("text IS NULL").select("block", "start", "end")
    spans = spans.union(
        _resolve_cross_shard_repeats(
            shard_results.filter("text IS NOT NULL"), min_bytes
        )
    )
    return (
        blocks.groupBy("block")
        .cogroup(spans.groupBy("block"))
        .applyInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
        )
    )


def query_remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's deduplication counts and a SHA-256 digest of its remaining bytes."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _find_candidate_passages(blocks: DataFrame, window: int) -> DataFrame:
    """Return passages whose windows share a minimizer with another document, with their routes."""
    total_bytes = blocks.agg(F.sum("size")).first()[0] or 0
    # Expect about one minimizer per window / 4 bytes.
    buckets = 1 + int(total_bytes / max(1, window / 4) / _MINIMIZER_RECORDS_PER_BUCKET)
    minimizer_records = blocks.mapInArrow(
        partial(_emit_minimizer_records, window, buckets),
        "bucket long, block long, notices binary",
    )
    routes = minimizer_records.groupBy("bucket").applyInArrow(
        _assign_routes, "block long, keys binary, routes binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(routes.groupBy("block"))
        .applyInArrow(
            lambda block, assignments: _extract_passages(window, block, assignments),
            "route long, block long, start long, rank long, text binary",
        )
    )


def _search_shards(passages: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return repeated spans (with null ``text``) and the unresolved spans of salted routes."""
    size = F.sum(F.length("text"))
    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    avg_partition_bytes = (passages.agg(size).first()[0] or 0) // n_partitions
    max_route_bytes = min(shard_bytes, max(avg_partition_bytes, _SMALL_ROUTE_BYTES))
    skewed_routes = (
        passages.groupBy("route")
        .agg(F.ceil(size / max_route_bytes).alias("parts"))
        .filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64("block", "start"), F.col("parts"))
    return (
        salted_join(passages, materialize(skewed_routes), ["route"], "left")
        .withColumns(
            {"route": F.xxhash64("route", salt), "divided": F.col("parts").isNotNull()}
        )
        .drop("parts")
        .repartition("route")
        .sortWithinPartitions("route")
        .withColumn("size", F.length("text"))
        .mapInArrow(
            partial(_find_repeated_spans, window, shard_bytes),
            "block long, start long, end long, rank long, text binary",
        )
    )


def _resolve_cross_shard_repeats(unresolved_spans: DataFrame, window: int) -> DataFrame:
    window_offset = F.explode(F.sequence(F.lit(0), F.length("text") - window))
    windows = unresolved_spans.withColumn("skip", window_offset).select(
        "block",
        "rank",
        (F.col("start") + F.col("skip")).alias("start"),
        F.substring("text", F.col("skip") + 1, window).alias("window"),
    )
    repeated_windows = (
        windows.groupBy("window")
        .agg(F.min("rank").alias("earliest"), F.max("rank").alias("latest"))
        .filter("earliest < latest")
    )
    with setting(windows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        repeated_windows = materialize(repeated_windows.drop("latest"))
    return (
        salted_join(windows, repeated_windows, ["window"])
        .filter("earliest < rank")
        .select("block", "start", (F.col("start") + window).alias("end"))
    )


def _serialize_blocks(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        texts = Texts.of(batch["text"])
        for rows in texts.portions(limit):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[rows])
            yield pa.record_batch(
                {
                    "size": [len(texts[rows].data)],
                    "packed": [sink.getvalue().to_pybytes()],
                }
            )


def _deserialize_block(payload: pa.Scalar) -> tuple[pa.Array, Texts]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()
    return batch["doc_id"], Texts.of(batch["text"])


def _decode_longs(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat int64 array and per-row offsets."""
    encoded = Texts.of(column)
    return encoded.data.view(np.int64), encoded.offsets // 8


def _encode_longs(longs: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return Texts(longs.view(np.uint8), offsets * 8).to_arrow().cast(pa.binary())


def _emit_minimizer_records(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one record per distinct minimizer in each block, bucketed by key range."""
    for batch in batches:
        for block_id, payload in zip(batch["block"], batch["packed"]):
            runs = compute_minimizer_runs(_deserialize_block(payload)[1], window)
            order = np.argsort(runs.keys)
            group_starts = np.flatnonzero(arrays.run_start_mask(runs.keys[order]))
            first = np.minimum.reduceat(order, group_starts)
            last = np.maximum.reduceat(order, group_starts)
            is_shared = runs.rows[first] != runs.rows[last]
            kb_offsets = runs.starts[first] // _PLACE_BYTES % _SHARED_FLAG
            records = (
                runs.keys[first] << _METADATA_BITS
                | is_shared * _SHARED_FLAG
                | kb_offsets
            )
            bucket_ids = runs.keys[first] // math.ceil((1 << KEY_BITS) / buckets)
            bucket_starts, sizes = arrays.find_runs(arrays.run_start_mask(bucket_ids))
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[bucket_starts],
                    "block": pa.repeat(block_id, len(bucket_starts)),
                    "notices": _encode_longs(records, arrays.lengths_to_offsets(sizes)),
                }
            )


def _assign_routes(bundles: pa.Table) -> pa.Table:
    """Return each block's shared minimizers in this bucket and their assigned routes."""
    bundles = bundles.sort_by("block")
    records, offsets = _decode_longs(bundles["notices"])
    keys = records >> _METADATA_BITS
    order = np.argsort(keys, kind="stable")
    group_starts, sizes = arrays.find_runs(arrays.run_start_mask(keys[order]))
    is_shared = (sizes > 1) | (records[order[group_starts]] & _SHARED_FLAG > 0)
    group_starts = group_starts[is_shared]
    sizes = sizes[is_shared]

    first = order[group_starts]
    first_block_ids = bundles["block"].to_numpy()[
        arrays.find_segment_indices(first, offsets)
    ]
    routes = (first_block_ids.view(np.uint64) * HASH_MULTIPLIER).view(
        np.int64
    ) ^ records[first] % _SHARED_FLAG
    record_indices = order[arrays.concat_ranges(group_starts, sizes)]
    block_order = np.argsort(record_indices)
    record_indices = record_indices[block_order]
    routes = np.repeat(routes, sizes)[block_order]
    block_offsets = np.searchsorted(record_indices, offsets)
    assignments = {
        "keys": _encode_longs(keys[record_indices], block_offsets),
        "routes": _encode_longs(routes, block_offsets),
    }
    return pa.table({"block": bundles["block"], **assignments}).filter(
        np.diff(block_offsets) > 0
    )


def _extract_passages(window: int, block: pa.Table, assignments: pa.Table) -> pa.Table:
    """Merge a block's adjacent windows that share a route into passages of bounded length."""
    doc_ids, texts = _deserialize_block(block["packed"][0])
    runs = compute_minimizer_runs(texts, window)
    route_indices = arrays.find(runs.keys, _decode_longs(assignments["keys"])[0])
    rows, starts, window_counts, _ = (values[route_indices >= 0] for values in runs)
    routes = _decode_longs(assignments["routes"])[0][route_indices[route_indices >= 0]]

    skipped_bytes = starts - arrays.lengths_to_offsets(window_counts)[:-1]
    group_starts = np.flatnonzero(
        arrays.run_start_mask(routes)
        | arrays.run_start_mask(rows)
        | arrays.run_start_mask(skipped_bytes)
    )
    window_counts = np.add.reduceat(window_counts, group_starts)
    passage_counts = -(-window_counts // _PASSAGE_WINDOWS)
    run_indices = np.repeat(group_starts, passage_counts)
    offsets = (
        arrays.concat_ranges(np.zeros_like(passage_counts), passage_counts)
        * _PASSAGE_WINDOWS
    )
    window_counts = np.minimum(
        np.repeat(window_counts, passage_counts) - offsets, _PASSAGE_WINDOWS
    )
    starts = starts[run_indices] + offsets
    return pa.table(
        {
            "route": routes[run_indices],
            "block": pa.repeat(block["block"][0], len(run_indices)),
            "start": starts,
            "rank": doc_ids.fill_null(np.iinfo(np.int64).max).take(rows[run_indices]),
            "text": pa.array(
                texts.cut(starts, starts + window_counts + window - 1), pa.binary()
            ),
        }
    )


def _find_repeated_spans(
    window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Batch small routes into one index, but keep it small: search is fastest in the CPU cache.
    for shard in batch_by_key(batches, "route", "size", max(1, shard_bytes // 4)):
        passages = Texts.of(shard["text"])
        ranks = shard["rank"].to_numpy()
        is_repeated = _flag_repeated_windows(passages, ranks, window)
        window_offsets = arrays.lengths_to_offsets(passages.lengths - window + 1)
        is_run_start = arrays.run_start_mask(is_repeated)
        is_run_start[window_offsets[:-1]] = True
        starts, window_counts = arrays.find_runs(is_run_start)
        rows = arrays.find_segment_indices(starts, window_offsets)
        emit_mask = is_repeated[starts] | shard["divided"].to_numpy()[rows]
        starts = starts[emit_mask]
        sizes = window_counts[emit_mask] + window - 1
        rows = rows[emit_mask]

        relative_starts = starts - window_offsets[rows]
        shard_starts = passages.offsets[rows] + relative_starts
        block_starts = shard["start"].to_numpy()[rows] + relative_starts
        texts = passages.cut(shard_starts, shard_starts + sizes)
        yield pa.record_batch(
            {
                "block": shard["block"].to_numpy()[rows],
                "start": block_starts,
                "end": block_starts + sizes,
                "rank": ranks[rows],
                "text": pa.array(texts, pa.binary(), mask=is_repeated[starts]),
            }
        )


def _flag_repeated_windows(
    passages: Texts, ranks: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows that also occur in a passage with a smaller rank."""
    encoded = passages.to_arrow().dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    index = RunLengthIndex.build(Texts.of(encoded.dictionary))
    rows, match_lengths = index.matching_statistics()

    min_passage_ranks = np.full(len(encoded.dictionary), ranks.max())
    np.minimum.at(min_passage_ranks, dict_indices, ranks)
    # Group adjacent suffixes whose common prefix is at least one window long.
    rank_by_row = np.empty(len(rows), np.int64)
    is_group_start = np.empty(len(rows), bool)
    rank_by_row[rows] = np.repeat(min_passage_ranks, np.diff(index.offsets))
    is_group_start[rows] = match_lengths < window
    group_starts, sizes = arrays.find_runs(is_group_start)
    min_ranks = np.repeat(np.minimum.reduceat(rank_by_row, group_starts), sizes)

    window_counts = passages.lengths - window + 1
    return min_ranks[
        rows[arrays.concat_ranges(index.offsets[dict_indices], window_counts)]
    ] < ranks.repeat(window_counts)


def _remove_spans(block: pa.Table, marks: pa.Table) -> pa.Table:
    doc_ids, texts = _deserialize_block(block["packed"][0])
    is_removed = arrays.range_coverage_mask(
        len(texts.data), marks["start"].to_numpy(), marks["end"].to_numpy()
    )
    is_run_start = arrays.run_start_mask(is_removed)
    is_run_start[texts.offsets[texts.offsets < len(is_removed)]] = True
    starts, sizes = arrays.find_runs(is_run_start)
    starts, sizes = starts[is_removed[starts]], sizes[is_removed[starts]]
    offset_shifts = arrays.lengths_to_offsets(sizes)[
        np.searchsorted(starts, texts.offsets)
    ]
    rows = arrays.find_segment_indices(starts, texts.offsets)
    starts -= texts.offsets[rows]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": texts.lengths,
            "spans": arrays.build_list_array(
                rows,
                len(doc_ids),
                arrays.build_struct_array(start=starts, end=starts + sizes),
            ),
            "kept": Texts(texts.data[~is_removed], texts.offsets - offset_shifts)
            .to_arrow()
            .cast(pa.binary()),
        }
    )
