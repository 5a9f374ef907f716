"""Benchmark decontamination with suffix arrays over the training text.

Each task splits its documents into size-bounded shards and builds a word-level suffix array for
each. Every suffix of every benchmark item is then looked up by binary search, which finds its
longest exact match and all occurrences of that match. The corpus is scanned once and never
shuffled. The benchmark is written to shared storage and read in blocks, so it can be any size.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import arrays
from lodgeflow.llm.batches import (
    ALPHANUMERIC_TRANSLATION,
    CHUNK_BYTES,
    Texts,
    map_text_chunks,
)
from lodgeflow.llm.corpus import doc_id, read_table, text_or_empty
from lodgeflow.llm.storage import resolve_filesystem
from lodgeflow.llm.suffix_arrays import build_suffix_array, append_terminators
from lodgeflow.shipping import ship_library
from lodgeflow.sources.scratch import materialize

WINDOW_WORDS = 10

_BLOCK_BYTES = 2 << 20
_BLOCK_CACHE_SIZE = 32
_OVERLAP_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "matches array<struct<start: long, length: long>>"
)

# DuckDB SQL equivalent of ``query_benchmark_overlap``, implemented as a join on all word windows.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + size], ' ')
            FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def compute_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Compute each document's overlap with the benchmark items ``(item_id, text)``.

    A match must span at least ``window_words`` words, or the whole of a shorter item. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the sorted ``item_ids`` (as
    strings) and the maximal ``matches`` (``start`` and ``length``, in words), meaning those not
    contained in another match.

    Null texts have no words and match nothing. There is one output row per input row, including
    duplicates and null ids. Items that share an id are listed once; an item with a null id counts
    toward ``n_hit`` but is not listed. Other columns are ignored. An empty benchmark matches
    nothing, and empty input gives empty output.
    """
    overlap = _build_overlap_column(benchmark, window_words, shard_bytes)
    return documents.select(doc_id(), overlap.alias("found")).select(
        "doc_id", "found.*"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Drop rows in which ``compute_benchmark_overlap`` finds a match, preserving all columns.

    Rows are filtered on their own text only, so null texts, null ids and duplicates are kept
    unless they are contaminated.
    """
    return documents.filter(
        _build_overlap_column(benchmark, window_words, shard_bytes)["n_hit"] == 0
    )


def find_longest_matches(
    documents: DataFrame, benchmark: DataFrame, shard_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Find the longest exact match in the corpus for each ``item_id``, with no minimum length.

    Returns ``length`` in words, ``item_start``, ``doc_id`` and ``doc_start``. Ties are broken by
    the last three columns in ascending order, null ids first. Items with no word in the corpus
    are omitted. Items that share an id, including a null id, are treated as one item.
    """
    ship_library(documents.sparkSession)
    sort_key = F.struct(
        (-F.col("length")).alias("lack"), "item_start", "doc_id", "doc_start"
    )
    return (
        documents.select(doc_id(), text_or_empty().cast("binary").alias("text"))
        .mapInArrow(
            partial(
                _find_longest_per_shard, _write_benchmark_blocks(benchmark), shard_bytes
            ),
            "item_id string, length long, item_start long, doc_id long, doc_start long",
        )
        .groupBy(
            F.col("item_id").cast(benchmark.schema["item_id"].dataType).alias("item_id")
        )
        .agg(F.max("length").alias("length"), F.min(sort_key).alias("place"))
        .select(
            "item_id", "length", "place.item_start", "place.doc_id", "place.doc_start"
        )
    )


def query_benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and with which items."""
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return compute_benchmark_overlap(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


class _SuffixMatches(NamedTuple):
    """Item suffixes whose first ``length`` words match, with their suffix array ranges."""

    length: int
    items: np.ndarray
    item_starts: np.ndarray
    item_sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _ShardIndex:
    """A word-level suffix array over one shard of documents."""

    def __init__(self, documents: Texts):
        words, offsets = documents.words(ALPHANUMERIC_TRANSLATION)
        encoded = words.to_arrow().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.text, self.offsets = append_terminators(
            encoded.indices.to_numpy(), offsets
        )
        self.suffixes = build_suffix_array(self.text)

    def search(self, items: Texts) -> Iterator[_SuffixMatches]:
        """Yield matches of increasing length, narrowing each item suffix's range word by word.

        A suffix is pruned once all its matches are continuations of the previous suffix's matches,
        which cover them from then on. A long match is therefore traversed once, not once per word.
        """
        words, offsets = items.words(ALPHANUMERIC_TRANSLATION)
        word_ids = arrays.find(words.to_arrow(), self.vocabulary)
        symbols = np.where(word_ids < 0, -1, word_ids + len(self.offsets) - 1)
        sizes = np.diff(offsets)
        starts = np.flatnonzero(word_ids >= 0)
        item_idx = arrays.find_segment_indices(starts, offsets)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.text))
        depth = 0
        while len(starts):
            targets = symbols[starts + depth]
            prev_counts = high - low
            low = self._first_row_from(targets, depth, low, high)
            high = self._first_row_from(targets + 1, depth, low, high)
            depth += 1
            active = low < high
            if depth > 1:
                active[1:] &= (np.diff(starts) > 1) | (
                    (high - low)[:-1] < prev_counts[1:]
                )
            starts, item_idx, low, high = np.stack((starts, item_idx, low, high))[
                :, active
            ]
            yield _SuffixMatches(
                depth, item_idx, starts - offsets[item_idx], sizes[item_idx], low, high
            )
            has_next_word = starts + depth < offsets[item_idx + 1]
            starts, item_idx, low, high = np.stack((starts, item_idx, low, high))[
                :, has_next_word
            ]

    def places(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the text positions of all suffixes in the given suffix array ranges."""
        return self.suffixes[arrays.concat_ranges(low, high - low)]

    def _first_row_from(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            below_target = self.text[self.suffixes[mid] + depth] < targets[active]
            low[active[below_target]] = mid[below_target] + 1
            high[active[~below_target]] = mid[~below_target]
        return low


def _write_benchmark_blocks(benchmark: DataFrame) -> list[str]:
    """Write the items to shared storage in size-bounded blocks and return the file paths."""
    text = text_or_empty().cast("binary").alias("text")
    items_df = benchmark.select(F.col("item_id").cast("string"), text).distinct()
    total_bytes = items_df.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    partitioned_df = items_df.repartition(1 + total_bytes // _BLOCK_BYTES)
    return sorted(map(unquote, materialize(partitioned_df).inputFiles()))


@lru_cache(maxsize=_BLOCK_CACHE_SIZE)
def _load_benchmark_block(location: str) -> tuple[pa.Array, Texts]:
    filesystem, path = resolve_filesystem(location)
    with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
        items = parquet_file.read(use_threads=False)
    return items["item_id"].combine_chunks(), Texts.of(items["text"])


def _build_overlap_column(
    benchmark: DataFrame, window_words: int, shard_bytes: int
) -> Column:
    if window_words < 1:
        raise ValueError("a window has at least one word")
    search = partial(
        _compute_shard_overlap, _write_benchmark_blocks(benchmark), window_words
    )
    return map_text_chunks(search, text_or_empty(), _OVERLAP_SCHEMA, shard_bytes)


def _compute_shard_overlap(
    benchmark: list[str], window_words: int, documents: Texts
) -> pa.Array:
    shard = _ShardIndex(documents)
    max_lengths = np.zeros(len(shard.text), np.int64)
    item_ids = [set() for _ in range(len(documents))]
    for ids, items in map(_load_benchmark_block, benchmark):
        for hits in shard.search(items):
            min_lengths = np.minimum(hits.item_sizes, window_words)
            meets_min_length = min_lengths <= hits.length
            low, first_idx = np.unique(hits.low[meets_min_length], return_index=True)
            positions = shard.places(low, hits.high[meets_min_length][first_idx])
            max_lengths[positions] = np.maximum(max_lengths[positions], hits.length)
            if hits.length > window_words:
                continue
            windows = np.stack((hits.items, hits.low, hits.high))[
                :, min_lengths == hits.length
            ]
            for row, item_idx in _find_document_item_pairs(
                shard, *np.unique(windows, axis=1)
            ):
                item_ids[row].add(ids[item_idx].as_py())

    starts = np.flatnonzero(max_lengths)
    starts = starts[
        arrays.run_start_mask(np.maximum.accumulate(starts + max_lengths[starts]))
    ]
    doc_idx = arrays.find_segment_indices(starts, shard.offsets)
    hit_mask = arrays.range_coverage_mask(
        len(max_lengths), starts, starts + max_lengths[starts]
    )
    matches = arrays.build_struct_array(
        start=starts - shard.offsets[doc_idx], length=max_lengths[starts]
    )
    return arrays.build_struct_array(
        n_words=np.diff(shard.offsets) - 1,
        n_hit=arrays.count_per_segment(hit_mask, shard.offsets),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        matches=arrays.build_list_array(doc_idx, len(documents), matches),
    )


def _find_document_item_pairs(
    shard: _ShardIndex, item_idx: np.ndarray, low: np.ndarray, high: np.ndarray
) -> set[tuple[int, int]]:
    """Return the (document, item) index pairs that share a window, locating each window once."""
    low, first_idx, window_idx = np.unique(low, return_index=True, return_inverse=True)
    stride = len(shard.offsets)
    doc_idx = arrays.find_segment_indices(
        shard.places(low, high[first_idx]), shard.offsets
    )
    pair_keys = np.unique(
        np.repeat(np.arange(len(low)), high[first_idx] - low) * stride + doc_idx
    )
    window_offsets = np.searchsorted(pair_keys, np.arange(len(low) + 1) * stride)
    doc_counts = np.diff(window_offsets)[window_idx]
    doc_idx = (
        pair_keys[arrays.concat_ranges(window_offsets[window_idx], doc_counts)] % stride
    )
    return set(zip(doc_idx.tolist(), np.repeat(item_idx, doc_counts).tolist()))


def _find_longest_per_shard(
    benchmark: list[str], shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents = Texts.of(batch["text"])
        for shard_slice in documents.portions(shard_bytes):
            shard = _ShardIndex(documents[shard_slice])
            doc_ids = batch["doc_id"][shard_slice]
            for ids, items in map(_load_benchmark_block, benchmark):
                yield _find_longest_per_item(shard, doc_ids, ids, items)


def _find_longest_per_item(
    shard: _ShardIndex, doc_ids: pa.Array, ids: pa.Array, items: Texts
):
    length, item_start, low, high = np.zeros((4, len(items)), np.int64)
    for hits in shard.search(items):
        is_first = arrays.run_start_mask(hits.items)
        item_idx = hits.items[is_first]
        length[item_idx], item_start[item_idx] = hits.length, hits.item_starts[is_first]
        low[item_idx], high[item_idx] = hits.low[is_first], hits.high[is_first]

    # Rank suffixes by document id and position, so a range's minimum rank is its earliest match.
    doc_idx = arrays.find_segment_indices(shard.suffixes, shard.offsets)
    starts = shard.suffixes - shard.offsets[doc_idx]
    order = np.lexsort(
        (starts, doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()[doc_idx])
    )
    matched = np.flatnonzero(length)
    matched = matched[np.argsort(low[matched])]
    bounds = np.stack((low[matched], high[matched]), axis=1).ravel()
    earliest = order[np.minimum.reduceat(np.append(np.argsort(order), 0), bounds)[::2]]
    return pa.record_batch(
        {
            "item_id": ids.take(matched),
            "length": length[matched],
            "item_start": item_start[matched],
            "doc_id": doc_ids.take(doc_idx[earliest]),
            "doc_start": starts[earliest],
        }
    )
