"""Test the generic operators against native Spark or brute force, with and without hot keys."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lodgeflow.operators import graphs, overlaps, ranking, windows
from lodgeflow.operators.itemsets import frequent_itemsets
from lodgeflow.operators.joins import salted_join
from lodgeflow.operators.shaping import flatten
from lodgeflow.operators.skew import HotKeys
from lodgeflow.session import setting
from lodgeflow.sources.scratch import materialize
from tests import brute_force
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 300,000 rows: a third with one hot key, a third null-keyed, the rest in small groups."""
    key = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 3001) END AS key"
    value = "nullif(pmod(hash(id), 100), 7) AS value"
    return materialize(spark.range(0, 300_000, 1, 8).selectExpr(key, "id", value))


def assert_equal_frames(actual, expected):
    assert actual.count() == expected.count()
    assert actual.select(*expected.columns).exceptAll(expected).isEmpty()


def largest_partition_fraction(df):
    sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum(F.hash(*df.columns))
    )
    counts = [size for _, size, _ in sizes.collect()]
    return max(counts) / sum(counts)


def test_only_frequent_keys_are_detected_as_hot(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert {
        row.key
        for row in skewed.filter(hot_keys.is_hot).select("key").distinct().collect()
    } == {
        "hot",
        None,
    }
    assert not HotKeys.find(skewed, ["id"])


@pytest.mark.parametrize(
    ("reach", "end"),
    [
        (windows.Fold.before, -1),
        (lambda agg: agg, Window.currentRow),
        (windows.Fold.overall, Window.unboundedFollowing),
    ],
)
def test_sliced_windows_match_native_windows(skewed, reach, end):
    value = F.col("value")
    aggs = {
        "a": windows.total(value),
        "b": windows.greatest(value),
        "c": windows.least(value),
    }
    result = windows.GroupWindows(skewed, ["key"], ["id"]).add(
        skewed, **{name: reach(agg) for name, agg in aggs.items()}
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, end)
    )
    expected_columns = {
        "a": F.coalesce(F.sum(value).over(window), F.lit(0)),
        "b": F.max(value).over(window),
        "c": F.min(value).over(window),
    }
    assert_equal_frames(result, skewed.withColumns(expected_columns))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, how):
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("5", 3), (None, 4)], ["key", "n"]
    )
    assert_equal_frames(
        salted_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_hot_keys_are_split_across_partitions(spark, skewed):
    lookup = skewed.select("key").distinct()
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "64"),
    ):
        numbered = windows.GroupWindows(skewed, ["key"], ["id"]).add(
            skewed, n=windows.row_count()
        )
        assert largest_partition_fraction(numbered) < 0.2
        assert (
            largest_partition_fraction(
                salted_join(skewed, lookup, ["key"], "left_semi")
            )
            < 0.25
        )
        assert largest_partition_fraction(skewed.join(lookup, "key", "left_semi")) > 0.5


def test_rows_are_numbered_across_partitions(spark, skewed):
    order = [F.desc("value"), "id"]
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        numbered = ranking.number_rows(skewed, order)
    expected = skewed.withColumn("row_no", F.row_number().over(Window.orderBy(*order)))
    assert_equal_frames(numbered, expected)


def test_itemsets_of_every_size_are_counted_exactly(spark):
    rng = random.Random(2)
    baskets = [
        sorted(rng.sample("abcdefghi", rng.randrange(10))) for _ in range(600)
    ] + [["rare"]]
    counts = Counter(
        s for b in baskets for size in range(1, 10) for s in combinations(b, size)
    )
    df = spark.createDataFrame([(basket,) for basket in baskets], "items array<string>")
    result = frequent_itemsets(df, 5)
    assert_same_rows(
        result, [(list(s), n) for s, n in counts.items() if 5 * n >= len(baskets)]
    )


def test_range_filters_cover_each_row_once_with_extreme_ids(spark):
    ids = [-(2**63), *range(97), 2**63 - 2, 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in ids], "id long")
    sizes = [
        df.filter(in_range).count()
        for in_range in ranking.build_range_filters(df, "id", 4)
    ]
    assert sum(sizes) == 100 and sizes == pytest.approx([25] * 4, abs=1)
    assert ranking.build_range_filters(df.limit(0), "id", 4) == []


def test_salted_join_supports_maps_and_dotted_column_names(spark, split_hot_keys):
    df = spark.range(200).selectExpr("1 AS key", "map('a', id) AS tags", "id AS `a.b`")
    assert salted_join(df, spark.sql("SELECT 1 AS key"), ["key"]).count() == 200


def test_flatten_rejects_duplicate_column_names(spark):
    with pytest.raises(ValueError, match="name"):
        flatten(spark.sql("SELECT 'a' AS name, named_struct('name', 'b') AS host"))


def test_connected_components_with_chain_star_and_self_loops(spark, split_hot_keys):
    chain = random.Random(1).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1001, 1100)),
        (500, 500),
        (7, 7),
    ]
    df = spark.createDataFrame(edges + [(600, 601), (601, 600)], "a long, b long")
    components = defaultdict(set)
    for node, component in graphs.connected_components(df).collect():
        components[component].add(node)
    assert all(component in nodes for component, nodes in components.items())
    expected = [set(chain), {500}, {600, 601}, set(range(1000, 1100))]
    assert sorted(components.values(), key=min) == expected


def test_page_rank_with_hub_cycle_and_dangling_nodes(spark, split_hot_keys):
    weights = {("hub", f"end{n}"): n for n in range(1, 9)} | {
        ("a", "b"): 1,
        ("b", "a"): 5,
    }
    weights[("end1", "hub")] = 2
    edges = [(*edge, weight) for edge, weight in weights.items()]
    df = materialize(
        spark.createDataFrame(edges, "source string, target string, weight long")
    )
    scores = graphs.page_rank(df, damping=0.5, tolerance=1e-8)
    assert dict(scores.collect()) == pytest.approx(
        brute_force.compute_stationary_distribution(weights, 0.5), abs=1e-8
    )


def test_page_rank_with_long_chain(spark):
    weights = {(n, n + 1): 1 for n in range(40)}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    df = materialize(
        spark.createDataFrame(edges, "source long, target long, weight long")
    )
    scores = graphs.page_rank(df, damping=0.6, tolerance=1e-7)
    assert dict(scores.collect()) == pytest.approx(
        brute_force.compute_stationary_distribution(weights, 0.6), abs=1e-7
    )


def check_overlaps(spark, large_sizes, light, min_shared):
    rng = random.Random(light)
    sizes = [*large_sizes, *(rng.randrange(1, 7) for _ in range(40))]
    baskets = [rng.sample(range(60), size) for size in sizes]
    pair_counts = Counter(
        (a, b) for basket in baskets for a in basket for b in basket if a != b
    )
    expected = []
    for item in range(60):
        ranked = sorted(
            (-n, b)
            for (a, b), n in pair_counts.items()
            if a == item and n >= min_shared
        )
        expected += [
            (item, b, -n, rank) for rank, (n, b) in enumerate(ranked[:3], start=1)
        ]
    links = [(item, member) for member, basket in enumerate(baskets) for item in basket]
    df = materialize(spark.createDataFrame(links, "item long, member long"))
    assert_same_rows(overlaps.top_overlaps(df, 3, min_shared, light), expected)


@pytest.mark.parametrize(("light", "min_shared"), [(2, 2), (6, 1), (6, 2), (1000, 2)])
def test_overlaps_are_exact_across_degree_thresholds(
    spark, split_hot_keys, light, min_shared
):
    check_overlaps(spark, [60, 55, 30, 20, 12, 9, 7], light, min_shared)


@pytest.mark.parametrize("cost_of_subsets", [0, float("inf")])
def test_overlaps_are_exact_with_subset_and_block_strategies(
    spark, monkeypatch, cost_of_subsets
):
    monkeypatch.setattr(overlaps, "_rows_for_each_link", lambda _: cost_of_subsets)
    monkeypatch.setattr(overlaps, "BLOCK_ITEMS", 16)
    check_overlaps(spark, [60, *[30] * 14], light=3, min_shared=2)


def test_overlaps_avoid_pair_explosion_for_fully_connected_members(spark):
    links = spark.range(100_000).selectExpr(
        "id AS item", "explode(array(1, 2, 3)) AS member"
    )
    result = overlaps.top_overlaps(materialize(links), k=2, min_shared=2)
    assert_same_rows(
        result.groupBy("other", "shared").count(),
        [(0, 3, 99_999), (1, 3, 99_999), (2, 3, 2)],
    )


@pytest.mark.parametrize(("items", "members"), [(4000, 24), (300, 150)])
def test_overlaps_are_exact_with_dense_membership(spark, items, members):
    membership = np.random.default_rng(0).random((items, members)) < 0.5
    pair_counts = membership.astype(np.float32) @ membership.T.astype(np.float32)
    np.fill_diagonal(pair_counts, -1)
    expected = [
        (item, int(other), int(pair_counts[item, other]), rank)
        for item in range(items)
        for rank, other in enumerate(
            np.argsort(-pair_counts[item], kind="stable")[:5], start=1
        )
    ]
    links = spark.createDataFrame(
        pa.table(list(np.nonzero(membership)), ["item", "member"])
    )
    assert_same_rows(overlaps.top_overlaps(materialize(links), 5, 2), expected)
