"""Frequent itemset mining with exact support counts.

Baskets are grouped into blocks of 64, and each row holds a 64-bit bitmap of the baskets in a block
that contain an itemset. Two frequent itemsets that differ only in their last item are combined
with a bitwise AND to form a larger candidate. Everything runs as joins and aggregations, so work is
distributed over both blocks and itemsets, and no candidates or results are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.shaping import union_by_name
from lodgeflow.sources.scratch import materialize


def frequent_itemsets(baskets: DataFrame, support_denominator: int) -> DataFrame:
    """Return the sorted ``items`` and ``freq`` of every frequent itemset.

    The minimum support is ``1 / support_denominator``. ``baskets`` must have an ``items`` column,
    an array of distinct strings.
    """
    indexed_baskets = materialize(
        baskets.select("items", F.monotonically_increasing_id().alias("basket"))
    )
    min_count = max(1, -(-indexed_baskets.count() // support_denominator))
    candidates = materialize(
        indexed_baskets.select("basket", F.explode("items").alias("item"))
        .groupBy(F.shiftright("basket", 6).alias("block"), "item")
        .agg(F.expr("bit_or(shiftleft(1L, int(basket % 64))) AS held"))
        .withColumn("prefix", F.array().cast("array<string>"))
    )
    results = []
    while True:
        counts = candidates.groupBy("prefix", "item").agg(
            F.sum(F.bit_count("held")).alias("freq")
        )
        frequent = materialize(counts.filter(F.col("freq") >= min_count))
        results.append(
            frequent.selectExpr("array_append(prefix, item) AS items", "freq")
        )
        if frequent.isEmpty():
            return union_by_name(results)
        candidates = _generate_candidates(
            candidates.join(frequent, ["prefix", "item"], "left_semi")
        )


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate the next level of candidates by pairing itemsets that share a prefix.

    A prefix group contains only frequent items, so its size is at most the support denominator
    times the average basket size.
    """
    prefix_groups = itemsets.groupBy("block", "prefix").agg(
        F.sort_array(F.collect_list(F.struct("item", "held"))).alias("family")
    )
    return (
        materialize(prefix_groups.filter("size(family) > 1"))
        .selectExpr("*", "posexplode(family) AS (place, first)")
        .selectExpr(
            "block",
            "array_append(prefix, first.item) AS prefix",
            "first.held",
            "explode(slice(family, place + 2, size(family))) AS second",
        )
        .selectExpr("block", "prefix", "second.item", "held & second.held AS held")
        .filter("held != 0")
    )
