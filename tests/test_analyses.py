"""Check analyses that have no SQL equivalent against brute-force results or error bounds."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from lodgeflow.plans import amenities, estimates, hosts, markets, quality
from lodgeflow.sources.tables import Tables
from tests import brute_force
from tests import plain_reading as plain
from tests.plain_reading import get_value_at_path
from tests.support import read_amenity_sets, assert_same_rows, read_table


@pytest.fixture
def listings(data_dir):
    return {row["_id"]: row for row in read_table(data_dir, "listing_dimensions")}


def attribute(listings, row, *path):
    return get_value_at_path(listings.get(row["listing_id"]), *path)


def test_frequent_amenity_sets(spark, data_dir):
    baskets = list(read_amenity_sets(data_dir).values())
    expected = []

    def extend_itemset(itemset, supporting_baskets):
        for amenity in sorted(
            a for a in set().union(*supporting_baskets) if [a] > itemset[-1:]
        ):
            matches = [basket for basket in supporting_baskets if amenity in basket]
            if 10 * len(matches) >= len(baskets):
                expected.append(
                    ("|".join([*itemset, amenity]), len(itemset) + 1, len(matches))
                )
                extend_itemset([*itemset, amenity], matches)

    extend_itemset([], baskets)
    assert_same_rows(amenities.query_frequent_amenity_sets(spark, data_dir), expected)


def test_itemset_with_exactly_ten_percent_support_is_frequent(spark):
    rows = [(["a"],)] * 25 + [(["b"],)] * 3 + [(["c"],)] * 2 + [([" "],)] * 5
    result_df = amenities.frequent_sets(
        spark.createDataFrame(rows, "amenities array<string>")
    )
    assert_same_rows(result_df, [("a", 1, 25), ("b", 1, 3)])


def test_relisted_groups(spark, data_dir, listings):
    names = {
        row["_id"]: row["name"] for row in read_table(data_dir, "listing_elemental")
    }
    ids_by_match_key = defaultdict(set)
    for key, row in listings.items():
        picture_url = get_value_at_path(row, "images", "picture_url")
        host_id = get_value_at_path(row, "host", "host_id")
        for match_key in filter(all, [(picture_url,), (host_id, names.get(key))]):
            ids_by_match_key[match_key].add(key)
    groups = brute_force.merge_overlapping_sets(
        [*ids_by_match_key.values(), *({key} for key in listings)]
    )
    expected = [(key, min(group), len(group)) for group in groups for key in group]
    assert_same_rows(hosts.query_relisted_groups(spark, data_dir), expected)


def test_market_flow_rank(spark, data_dir, listings):
    visits_by_reviewer = defaultdict(set)
    for row in read_table(data_dir, "review_feed"):
        market = attribute(listings, row, "address", "market")
        if market and row["reviewer_id"] and row["review_date"]:
            visits_by_reviewer[row["reviewer_id"]].add(
                (row["review_date"], row["review_id"], market)
            )
    transitions = [
        (a[2], b[2])
        for visits in visits_by_reviewer.values()
        for a, b in pairwise(sorted(visits))
    ]
    edges = [(source, target) for source, target in transitions if source != target]
    out_degree, in_degree = map(Counter, zip(*edges))
    ranks = brute_force.compute_stationary_distribution(Counter(edges), 0.85)
    expected = [
        (market, in_degree[market], out_degree[market], rank)
        for market, rank in ranks.items()
    ]
    assert_same_rows(markets.query_market_flow_rank(spark, data_dir), expected)


def test_price_quantile_rank_error_is_within_half_a_percent(spark, data_dir, listings):
    prices = defaultdict(dict)
    for row in read_table(data_dir, "fact_scrapes"):
        country = attribute(listings, row, "address", "country")
        price = plain.amount(row["price"])
        if country and price is not None and not row["delisted"]:
            prices[country][row["scrape_id"]] = float(price)
    actual = estimates.query_approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row.country for row in actual) == sorted(prices)
    for country, count, *quantiles in actual:
        values = list(prices[country].values())
        assert count == len(values) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (q + 0.005) * count + 1
            assert sum(value <= estimate for value in values) >= (q - 0.005) * count - 1


def test_guest_estimates_are_within_five_percent(spark, data_dir, listings):
    guests = defaultdict(list)
    for row in read_table(data_dir, "review_feed"):
        country, market = (
            attribute(listings, row, "address", f) for f in ("country", "market")
        )
        if country and market and row["reviewer_id"]:
            for group in ((2, country, market), (1, country, None), (0, None, None)):
                guests[group].append(row["reviewer_id"])
    actual = estimates.query_approx_distinct_guests(spark, data_dir).collect()
    assert {row[:3]: row.row_count for row in actual} == {
        g: len(ids) for g, ids in guests.items()
    }
    for row in actual:
        assert row.reviewer_estimate == pytest.approx(
            len(set(guests[row[:3]])), rel=0.05, abs=2
        )


def check_heavy_hitters(actual, exact_counts, total):
    actual = {(kind, value): estimate for kind, value, estimate in actual.collect()}
    assert {
        key for key, count in exact_counts.items() if count >= 0.001 * total
    } <= set(actual)
    for key, estimate in actual.items():
        assert (
            exact_counts[key] >= 0.0005 * total
            and abs(estimate - exact_counts[key]) <= 0.0005 * total
        )


def test_heavy_hitters(spark, data_dir, listings):
    feed = read_table(data_dir, "review_feed")
    exact_counts = Counter()
    for row in feed:
        keys = {
            "listing": row["listing_id"],
            "host": attribute(listings, row, "host", "host_id"),
            "market": attribute(listings, row, "address", "market"),
        }
        exact_counts.update(key for key in keys.items() if key[1])
    result_df = estimates.query_approx_review_heavy_hitters(spark, data_dir)
    check_heavy_hitters(result_df, exact_counts, len(feed))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "string(IF(pmod(hash(id), 4) = 0, int(sqrt(pmod(xxhash64(id), 90000))), id)) listing_id"
    feed_df = spark.range(0, 1_000_000, 1, 8).selectExpr(key_expr)
    exact_counts = Counter(
        {("listing", k): n for k, n in feed_df.groupBy("listing_id").count().collect()}
    )
    empty_listings_df = spark.createDataFrame(
        [], "_id string, host_id string, market string"
    )
    check_heavy_hitters(
        estimates.find_heavy_hitters(feed_df, empty_listings_df),
        exact_counts,
        1_000_000,
    )


def test_stratified_sample_takes_weighted_ten_percent_per_market(
    spark, data_dir, listings
):
    market_sizes = Counter(
        get_value_at_path(row, "address", "market") for row in listings.values()
    )
    sample = estimates.query_sample_listings_by_market(spark, data_dir).collect()
    assert len({row["_id"] for row in sample}) == len(sample)
    assert Counter(row.market for row in sample) == {
        m: math.ceil(n / 10) for m, n in market_sizes.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(listings))
    superhost_count = sum(
        get_value_at_path(row, "host", "host_is_superhost") is True
        for row in listings.values()
    )
    estimate = sum(row.weight * row.is_superhost for row in sample)
    assert abs(estimate - superhost_count) / len(listings) <= 2 / math.sqrt(len(sample))

    shuffled_df = (
        Tables(spark, data_dir).flat("dimensions").orderBy(F.desc("_id")).repartition(5)
    )
    resampled_df = estimates.sample_by_market(shuffled_df.select("_id", "market"))
    assert_same_rows(resampled_df.select("_id"), [row[:1] for row in sample])


def test_profile_of_empty_tables_includes_every_field(spark, empty_dir):
    profile_df = quality.query_profile_report_fields(spark, empty_dir)
    assert_same_rows(profile_df.drop("field_name"), [(0, 0, 0, 0)] * 13)
