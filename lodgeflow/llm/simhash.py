"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints differ in at most ``r`` bits if and only if some variant is within ``r // 2`` bit
flips of one and ``r - r // 2`` of the other. Each distinct fingerprint therefore emits its Hamming
ball of half the radius, and fingerprints that emit the same variant are linked.

One shared variant is enough. Each fingerprint is processed in two rotations (the ``turn`` column):
unchanged, and with its upper and lower 32 bits swapped. In one rotation, at least half of a pair's
differing bits are in the upper half, so the larger half-radius only needs to flip upper bits. The
pair then shares a variant that has the lower bits of either fingerprint.

Variants are partitioned by rotation and *cell*, the bucket given by their lowest bits. All variants
of a fingerprint in one cell are shuffled as a single row and expanded afterwards. Flipping upper
bits does not change the cell, so at distance 3 a fingerprint emits about one row per cell bit.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodgeflow.llm.arrays import find, concat_ranges
from lodgeflow.llm.batches import Texts, map_text_chunks, batch_by_key
from lodgeflow.llm.corpus import (
    doc_id,
    document_join_key,
    read_table,
    unique_column_name,
    text_or_empty,
)
from lodgeflow.operators.graphs import connected_components
from lodgeflow.operators.joins import salted_join
from lodgeflow.shipping import ship_library
from lodgeflow.sources.scratch import materialize

BITS = 64
HALF = BITS // 2
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Maximum number of fingerprints per cell; cells are subdivided until this limit is met.
CELL_FINGERPRINTS = 1024

_ROTATIONS = [0, HALF]
_VARIANT_BATCH_SIZE = 1 << 19
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a long.

    Words are split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, counting duplicates. A text shorter than a shingle is
    treated as one shingle, and a text without words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_text_chunks(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = CELL_FINGERPRINTS,
) -> DataFrame:
    """Return verified edges ``(a, b)`` connecting ``fingerprint`` values within ``max_distance``.

    Fingerprints sharing a variant are linked to one hub rather than pairwise, which gives the same
    connected components. ``fingerprints`` must be distinct, and should be materialized because it
    is read several times.
    """
    if max_distance < 0 or max_cell_size < 1:
        raise ValueError(
            "the distance cannot be negative, and a cell holds a fingerprint at least"
        )
    ship_library(fingerprints.sparkSession)
    rotated = fingerprints.withColumn("turn", F.explode(F.lit(_ROTATIONS)))
    rotated = rotated.select("turn", _swap_halves("fingerprint"))
    cell_bits = _cell_bits(rotated, max_cell_size)
    source_cell = _cell_id(cell_bits)
    target_cell = F.col("cell")
    masks, counts = np.unique(
        _hamming_ball_masks(max_distance) & _low_bits_mask(cell_bits),
        return_counts=True,
    )
    masks_sql = ", ".join(f"{mask}L" for mask in masks)
    flip_counts = np.bitwise_count(masks.view(np.uint64))
    max_variants = F.lit(
        [int(counts[flip_counts == n].max()) for n in range(flip_counts.max() + 1)]
    )
    return (
        rotated.withColumn("flip", F.explode(F.expr(f"array({masks_sql})")))
        .select(
            "turn", "fingerprint", source_cell.bitwiseXOR(F.col("flip")).alias("cell")
        )
        # A pair can collide on either fingerprint's lower bits, so only probe from larger to smaller.
        .filter(
            target_cell.bitwiseAND(_low_bits_mask(HALF))
            <= source_cell.bitwiseAND(_low_bits_mask(HALF))
        )
        .repartition("turn", "cell")
        .sortWithinPartitions("cell")
        .withColumn(
            "variants", max_variants[F.bit_count(source_cell.bitwiseXOR(target_cell))]
        )
        .mapInArrow(
            partial(_find_collision_edges, cell_bits, max_distance),
            "a long, b long, turn int",
        )
        .select(_swap_halves("a"), _swap_halves("b"))
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Null and empty texts have fingerprint zero and are linked like any other. Duplicate rows are
    preserved. Rows with a null id are grouped as usual; a group of only such rows has a null
    ``component_id``. Other columns are ignored; empty input gives empty output.
    """
    fingerprint_expr = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select(doc_id(), fingerprint_expr))
    leaders = _find_group_leaders(fingerprints, F.col("doc_id"), max_distance)
    return salted_join(fingerprints, leaders, ["fingerprint"]).select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns.

    The row with the smallest ``doc_id`` is kept, with nulls last and ties broken by text hash.
    Exact duplicates are reduced to one row. Null and empty texts belong to the same group.
    """
    key_col = unique_column_name(documents, "document")
    fingerprint_expr = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    key_counts = materialize(
        documents.select(document_join_key().alias("key"), fingerprint_expr)
        .groupBy("key", "fingerprint")
        .count()
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    with_leaders = salted_join(
        key_counts,
        _find_group_leaders(key_counts, sort_key, max_distance),
        ["fingerprint"],
    )
    # Join only the keys of duplicates back to the documents, so Spark can often broadcast them.
    duplicate_keys = materialize(
        with_leaders.withColumn("leads", F.col("key") == F.col("leader.key"))
        .filter("NOT leads OR count > 1")
        .select(F.col("key").alias(key_col), "leads")
    )
    keyed = documents.withColumn(key_col, document_join_key())
    deduped = keyed.join(duplicate_keys.select(key_col), key_col, "left_anti")
    duplicate_leaders = duplicate_keys.filter("leads").select(key_col)
    if not duplicate_leaders.isEmpty():
        deduped = deduped.union(
            keyed.join(duplicate_leaders, key_col, "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduped.drop(key_col)


def query_near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _find_group_leaders(
    rows: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``leader``, the minimum ``sort_key`` in its group."""
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    )
    with_components = materialize(
        fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
    )
    connected = with_components.filter(F.col("component").isNotNull())
    leaders = connected.groupBy("component").agg(F.min("leader").alias("leader"))
    with_leaders = salted_join(
        connected.drop("leader"), materialize(leaders), ["component"]
    )
    return with_leaders.unionByName(
        with_components.filter(F.col("component").isNull())
    ).drop("component")


def _compute_fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            chunk = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            bit_counts += (
                np.unpackbits(chunk, bitorder="little")
                .reshape(-1, BITS)
                .sum(0, np.uint16)
            )
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _swap_halves(name: str) -> Column:
    """Swap a column's upper and lower 32 bits unless ``turn`` is 0. This is its own inverse."""
    return F.expr(f"shiftleft({name}, turn) | shiftrightunsigned({name}, turn)").alias(
        name
    )


def _low_bits_mask(count: int) -> int:
    """Return a signed long with the lowest ``count`` bits set."""
    return -1 if count == BITS else (1 << count) - 1


def _cell_id(cell_bits: int) -> Column:
    return F.col("fingerprint").bitwiseAND(_low_bits_mask(cell_bits))


def _cell_bits(rotated: DataFrame, max_cell_size: int) -> int:
    """Choose a bit width so no cell exceeds ``max_cell_size`` fingerprints in either rotation.

    A cell then receives at most as many variants as ``max_cell_size`` full Hamming balls. A very
    large near-duplicate cluster needs more bits; at worst all 64, giving one row per variant.
    """
    bits = max(8, (rotated.count() // max_cell_size).bit_length())
    while bits < BITS:
        if (
            rotated.groupBy("turn", _cell_id(bits))
            .count()
            .filter(F.col("count") > max_cell_size)
            .isEmpty()
        ):
            return bits
        bits += 4
    return BITS


@cache
def _bit_flip_masks(low: int, high: int, most: int) -> np.ndarray:
    """Return all masks with up to ``most`` bits set in positions ``[low, high)``."""
    bits = [1 << position for position in range(low, high)]
    masks = [sum(subset) for n in range(most + 1) for subset in combinations(bits, n)]
    return np.array(masks, np.uint64).view(np.int64)


@cache
def _hamming_ball_masks(max_distance: int) -> np.ndarray:
    """Return flip masks for the smaller half-radius on all bits and the larger on the upper bits."""
    inner_radius = max_distance // 2
    return np.union1d(
        _bit_flip_masks(0, BITS, inner_radius),
        _bit_flip_masks(HALF, BITS, max_distance - inner_radius),
    )


def _generate_variants(
    rows: pa.Table, cell_bits: int, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``masks`` and return the variants in each row's cell with their source fingerprints."""
    fingerprints = rows["fingerprint"].to_numpy()
    cell_mask = _low_bits_mask(cell_bits)
    flips = (fingerprints & cell_mask) ^ rows["cell"].to_numpy()
    masks = masks[np.argsort(masks & cell_mask)]
    starts = np.searchsorted(masks & cell_mask, flips)
    counts = np.searchsorted(masks & cell_mask, flips, "right") - starts
    sources = np.repeat(fingerprints, counts)
    return sources ^ masks[concat_ranges(starts, counts)], sources


def _find_collision_edges(
    cell_bits: int, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each variant's source fingerprints to a hub: the smallest within ``max_distance // 2``."""
    for cell_batch in batch_by_key(batches, "cell", "variants", _VARIANT_BATCH_SIZE):
        for rotation in cell_batch["turn"].unique():
            rows = cell_batch.filter(pc.equal(cell_batch["turn"], rotation))
            inner_variants, hubs = _generate_variants(
                rows, cell_bits, _bit_flip_masks(0, BITS, max_distance // 2)
            )
            outer_variants, sources = _generate_variants(
                rows, cell_bits, _hamming_ball_masks(max_distance)
            )
            hub_order = np.argsort(hubs)
            match_indices = find(outer_variants, inner_variants[hub_order])
            matched = np.flatnonzero(match_indices >= 0)
            hubs = hubs[hub_order[match_indices[matched]]]
            sources = sources[matched]
            edges = pa.table(
                {"a": np.minimum(hubs, sources), "b": np.maximum(hubs, sources)}
            )
            edges = edges.filter(hubs != sources)
            edges = edges.group_by(["a", "b"], use_threads=False).aggregate([])
            yield from edges.append_column(
                "turn", pa.repeat(rotation, len(edges))
            ).to_batches()
