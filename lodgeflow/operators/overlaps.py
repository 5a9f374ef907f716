"""Exact top-k overlap search: for each item, find the other items that share the most members.

Pairing all items of a member is quadratic, and one member may be linked to nearly every item.
Pairs are therefore generated only for *light* (low-frequency) members. The contribution of *heavy*
(high-frequency) members is computed in two ways:

* For pairs that share a light member, shared heavy members are counted with a join.
* All other pairs share only heavy members. Items with the same heavy members are then equivalent,
  and ties are broken by the smallest item, so the smallest few can represent the whole group.
  Most representatives have few heavy members and are joined on subsets of those members. The rest
  are compared block by block as bitmasks, with each task emitting only the top matches per item.
  If that would cost more than pairing, the search recurses with a higher heavy-member threshold.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.joins import salted_join
from lodgeflow.operators.ranking import top_k_per_group
from lodgeflow.operators.skew import HotKeys
from lodgeflow.shipping import ship_library
from lodgeflow.sources.scratch import materialize

MAX_LIGHT_MEMBER_ITEMS = 128

# Items with at most this many heavy members are "narrow": all member subsets can be enumerated.
MAX_NARROW_ITEM_MEMBERS = 8

# Approximate number of items per block, and of overlap counts held in memory per batch.
BLOCK_ITEMS = 4096
_COUNTS_PER_BATCH = 1 << 18


def top_overlaps(
    links: DataFrame, k: int, min_shared: int, light: int = MAX_LIGHT_MEMBER_ITEMS
) -> DataFrame:
    """Return the top ``k`` matches per item as ``item``, ``other``, ``shared`` and ``row_no``.

    ``links`` must contain distinct ``(item, member)`` rows and should be materialized, as it is
    read several times. Matches are ordered by ``shared`` descending, then ``other`` ascending.
    ``light`` is the maximum number of items per light member; it affects cost but not results.
    """
    candidates = _generate_candidates(links, k + 1, min_shared, light).filter(
        "item != other"
    )
    return _top_k_per_item(candidates, k)


def _top_k_per_item(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(pairs, ["item"], [F.desc("shared"), "other"], k)


def _generate_candidates(
    links: DataFrame, k: int, min_shared: int, light: int
) -> DataFrame:
    """Return pairs that include each item's top ``k`` (counting itself), with exact counts."""
    heavy_members = (
        links.groupBy("member").count().filter(F.col("count") > light).select("member")
    )
    if heavy_members.isEmpty():
        return _symmetrize_pairs(
            _count_pairs(links).filter(F.col("shared") >= min_shared)
        )

    hot_keys = HotKeys.find(links, ["member"])
    heavy_links = materialize(
        salted_join(links, heavy_members, ["member"], "left_semi", hot_keys)
    )
    pairs = materialize(
        _count_pairs(
            salted_join(links, heavy_members, ["member"], "left_anti", hot_keys)
        )
    )
    profiles = materialize(_fingerprint_heavy_members(heavy_links))

    direct_pairs = _add_heavy_counts(pairs, heavy_links, profiles).filter(
        F.col("shared") >= min_shared
    )
    eligible = profiles.filter(F.col("size") >= min_shared)
    representatives = materialize(top_k_per_group(eligible, ["profile"], ["item"], k))
    reduced_links = materialize(
        salted_join(heavy_links, representatives.select("item", "size"), ["item"])
    )
    if _rows_for_each_link(reduced_links) <= light:
        representative_pairs = _generate_subset_candidates(reduced_links, k, min_shared)
    else:
        representative_pairs = _generate_candidates(
            reduced_links.drop("size"), k, min_shared, 4 * light
        )
    profile_matches = (
        _top_k_per_item(representative_pairs, k)
        .join(representatives.filter("row_no = 1").drop("row_no"), "item")
        .select("profile", "other", "shared")
    )
    propagated_pairs = salted_join(eligible, profile_matches, ["profile"]).drop(
        "profile", "size"
    )
    return (
        _symmetrize_pairs(direct_pairs)
        .unionByName(propagated_pairs)
        .groupBy("item", "other")
        .agg(F.max("shared").alias("shared"))
    )


def _count_pairs(light_links: DataFrame) -> DataFrame:
    """Count shared members per ``item <= other`` pair. Members are light, so arrays stay small."""
    return (
        light_links.groupBy("member")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .selectExpr("items", "posexplode(items) AS (place, item)")
        .selectExpr("item", "explode(slice(items, place + 1, size(items))) AS other")
        .groupBy("item", "other")
        .agg(F.count("*").alias("shared"))
    )


def _rows_for_each_link(links: DataFrame) -> float:
    """Estimate rows per link for :func:`_generate_subset_candidates`, comparable to ``light``."""
    is_wide = f"size > {MAX_NARROW_ITEM_MEMBERS}"
    stats = links.selectExpr(
        "count(*) AS links",
        f"count_if({is_wide}) AS wide_links",
        f"ceil(sum(1 / size) / {BLOCK_ITEMS}) AS blocks",
        f"ceil(sum(IF({is_wide}, 1 / size, 0)) / {BLOCK_ITEMS}) AS wide_blocks",
        f"sum(IF({is_wide}, 0, power(2, size) / size)) AS subsets",
    )
    row_count_expr = (
        "subsets + double(wide_links) * blocks + double(links) * wide_blocks"
    )
    return stats.selectExpr(f"try_divide({row_count_expr}, links)").first()[0] or 0.0


def _generate_subset_candidates(links: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Generate candidates from links with an item ``size``, without pairing all narrow items.

    Ties are broken by the smallest item, so only the ``k`` smallest narrow items with a given
    subset can be top matches through that subset. Only wide items are compared with all items.
    """
    power_set_expr = """aggregate(
        members, array(slice(members, 1, 0)),
        (found, member) -> concat(found, transform(found, set -> array_append(set, member))))"""
    subsets = materialize(
        links.filter(F.col("size") <= MAX_NARROW_ITEM_MEMBERS)
        .groupBy("item")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .selectExpr("item", f"explode({power_set_expr}) AS subset")
        .filter(F.size("subset") >= min_shared)
    )
    smallest_per_subset = top_k_per_group(
        subsets.toDF("other", "subset"), ["subset"], ["other"], k
    )
    narrow_pairs = (
        salted_join(subsets, smallest_per_subset, ["subset"])
        .groupBy("item", "other")
        .agg(F.max(F.size("subset")).cast("long").alias("shared"))
    )
    wide_links = links.filter(F.col("size") > MAX_NARROW_ITEM_MEMBERS)
    narrow_links = links.filter(F.col("size") <= MAX_NARROW_ITEM_MEMBERS)
    wide_pairs = _compare_bitmasks(wide_links, links, k).union(
        _compare_bitmasks(narrow_links, wide_links, k)
    )
    return narrow_pairs.unionByName(wide_pairs.filter(F.col("shared") >= min_shared))


def _compare_bitmasks(links: DataFrame, other_links: DataFrame, k: int) -> DataFrame:
    """For each item in ``links``, return its top ``k`` matches in each block of ``other_links``."""
    ship_library(links.sparkSession)
    sides = (links, other_links)
    block_counts = [
        math.ceil(side.select("item").distinct().count() / BLOCK_ITEMS)
        for side in sides
    ]

    def assign_blocks(index: int) -> DataFrame:
        side_links = sides[index].filter(F.lit(all(block_counts)))
        return side_links.select(
            *(F.col(name).alias(name) for name in ("item", "member")),
            F.pmod(F.hash("item"), max(1, block_counts[index])).alias(f"block_{index}"),
            F.explode(F.sequence(F.lit(0), F.lit(block_counts[1 - index] - 1))).alias(
                f"block_{1 - index}"
            ),
        )

    item_type = links.schema["item"].dataType.simpleString()
    left, right = (
        assign_blocks(index).groupBy("block_0", "block_1") for index in (0, 1)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_block, right_block: _top_k_in_block(left_block, right_block, k),
        f"item {item_type}, other {item_type}, shared long",
    )


def _top_k_in_block(links: pa.Table, other_links: pa.Table, k: int) -> pa.Table:
    members = (
        links["member"]
        .filter(pc.is_in(links["member"], other_links["member"]))
        .unique()
    )
    (items, masks), (others, other_masks) = _build_bitmasks(
        links, members
    ), _build_bitmasks(other_links, members)
    k = min(k, len(others))
    width = max(1, len(others))
    top_keys = np.zeros((len(items), k), np.int64)
    batch_size = max(1, _COUNTS_PER_BATCH // width)
    for start in range(0, len(items), batch_size):
        # Pack the sort key into one integer: shared count descending, then other item ascending.
        sort_keys = np.arange(width)
        for word, other_word in zip(masks[:, start : start + batch_size], other_masks):
            sort_keys = sort_keys - np.int64(width) * np.bitwise_count(
                word[:, None] & other_word
            )
        top_keys[start : start + batch_size] = np.partition(sort_keys, k - 1)[:, :k]
    neg_shared, other_idx = np.divmod(top_keys.ravel(), width)
    item_idx = np.repeat(np.arange(len(items)), k)
    return pa.table(
        {
            "item": items.take(item_idx),
            "other": others.take(other_idx),
            "shared": -neg_shared,
        }
    )


def _build_bitmasks(links: pa.Table, members: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted items with any of ``members``, and their bitmasks as 64-bit words."""
    links = links.filter(pc.is_in(links["member"], members))
    items = links["item"].unique().sort()
    word_idx, bit_idx = np.divmod(pc.index_in(links["member"], members).to_numpy(), 64)
    masks = np.zeros((math.ceil(len(members) / 64), len(items)), np.uint64)
    item_idx = pc.index_in(links["item"], items).to_numpy()
    np.bitwise_or.at(
        masks, (word_idx, item_idx), np.uint64(1) << bit_idx.astype(np.uint64)
    )
    return items, masks


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    is_swapped = F.expr("explode(IF(item = other, array(false), array(false, true)))")
    return pairs.withColumn("turned", is_swapped).selectExpr(
        "IF(turned, other, item) AS item", "IF(turned, item, other) AS other", "shared"
    )


def _fingerprint_heavy_members(heavy_links: DataFrame) -> DataFrame:
    """Return the size and a 128-bit fingerprint of each item's set of heavy members."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "member")).alias(f"h{seed}")
        for seed in (1, 2)
    ]
    return heavy_links.groupBy("item").agg(
        F.count("*").alias("size"), F.struct(*hashes).alias("profile")
    )


def _add_heavy_counts(
    pairs: DataFrame, heavy_links: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add shared heavy members to each pair's count, probing the larger set with the smaller."""
    endpoints = pairs.select(F.explode(F.array("item", "other")).alias("item"))
    hot_keys = HotKeys.find(endpoints, ["item"])
    sized_pairs = pairs.select("item", "other")
    for side in ("item", "other"):
        sizes = profiles.selectExpr(f"item AS {side}", f"size AS {side}_size")
        sized_pairs = salted_join(sized_pairs, sizes, [side], hot=hot_keys.on(side))
    oriented = sized_pairs.selectExpr(
        "IF(item_size <= other_size, item, other) AS fewer",
        "IF(item_size <= other_size, other, item) AS more",
    )
    probes = salted_join(
        oriented,
        heavy_links.withColumnRenamed("item", "fewer"),
        ["fewer"],
        hot=hot_keys.on("fewer"),
    )
    heavy_matches = salted_join(
        probes,
        heavy_links.withColumnRenamed("item", "more"),
        ["more", "member"],
        "left_semi",
        hot_keys.on("more"),
    ).selectExpr(
        "least(fewer, more) AS item", "greatest(fewer, more) AS other", "1L AS shared"
    )
    return (
        pairs.unionByName(heavy_matches)
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
    )
