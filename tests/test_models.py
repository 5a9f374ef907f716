"""Test that each model scores every row, including edge cases, and generalizes to held-out data."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from lodgeflow.models import (
    prices,
    ratings,
    recommendations,
    segments,
    superhosts,
    topics,
)
from lodgeflow.operators.shaping import cached
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.tables import Tables
from tests.plain_reading import get_value_at_path
from tests.support import read_amenity_sets, assert_same_rows, at, read_table


@pytest.fixture
def target(spark, tmp_path):
    return Table(spark, str(tmp_path / "model"))


def test_price_model(spark, data_dir, sample_dir, target):
    listings = Tables(spark, data_dir).listings()
    result = prices.suggest_prices(listings, target)
    assert_same_rows(result.select("_id", "price"), listings.select("_id", "price"))
    pdf = result.withColumn("price", F.col("price").cast("double")).toPandas()
    assert np.isfinite(np.log(pdf.predicted_price)).all()
    holdout = pdf[pdf.held_out]
    training = pdf[~pdf.held_out & (pdf.price > 0)]
    assert (holdout.price > 0).all()
    log_error = np.log(holdout.price / holdout.predicted_price).abs().mean()
    assert target.read_beside("quality").first().log_error == pytest.approx(log_error)
    if data_dir == sample_dir:
        assert len(holdout) / (len(holdout) + len(training)) == pytest.approx(
            0.2, abs=0.03
        )
        assert (
            log_error
            <= 0.8 * np.log(holdout.price / training.price.median()).abs().mean()
        )


def test_holdout_prices_do_not_leak_into_training(spark, awkward_dir, target):
    listings = Tables(spark, awkward_dir).listings()
    first = prices.suggest_prices(listings, target)
    perturbed_df = listings.join(first.select("_id", "held_out"), "_id").withColumn(
        "price", F.expr("IF(held_out, 100 * price, price)")
    )
    second = prices.suggest_prices(perturbed_df, target)
    before, after = (
        dict(df.select("_id", "predicted_price").collect()) for df in (first, second)
    )
    assert after == pytest.approx(before)


def test_rating_model(spark, data_dir, sample_dir, target):
    expected = []
    for row in read_table(data_dir, "listing_facts"):
        comment_count = sum(
            bool(get_value_at_path(review, "comments"))
            for review in row["reviews"] or []
        )
        rating = get_value_at_path(row, "review_scores", "review_scores_rating")
        if comment_count:
            expected.append(
                (row["_id"], comment_count, rating if rating in range(101) else None)
            )
    result = ratings.estimate_ratings(Tables(spark, data_dir).flat("facts"), target)
    assert_same_rows(result.select("_id", "comment_count", "rating"), expected)
    pdf = result.toPandas()
    holdout = pdf[pdf.held_out]
    assert pdf.predicted_rating.between(0, 100).all() and holdout.rating.notna().all()
    correlation = holdout.rating.corr(holdout.predicted_rating)
    assert target.read_beside("quality").first().correlation == pytest.approx(
        correlation
    )
    assert correlation >= 0.25 or data_dir != sample_dir


def test_superhost_model(spark, data_dir, sample_dir, target):
    fact_ids = {row["_id"] for row in read_table(data_dir, "listing_facts")}
    flags_by_host = defaultdict(list)
    for row in read_table(data_dir, "listing_dimensions"):
        host, flag = get_value_at_path(row, "host", "host_id"), get_value_at_path(
            row, "host", "host_is_superhost"
        )
        if row["_id"] in fact_ids and host and flag is not None:
            flags_by_host[host].append(flag)
    listings = Tables(spark, data_dir).listings("dimensions", "facts")
    result = superhosts.classify_hosts(listings, target)
    assert_same_rows(
        result.select("host_id", "listing_count", "is_superhost"),
        [
            (host, len(flags), 2 * sum(flags) > len(flags))
            for host, flags in flags_by_host.items()
        ],
    )
    pdf = result.toPandas()
    assert pdf.probability.between(0, 1).all()
    if data_dir == sample_dir:
        holdout = pdf[pdf.held_out]
        pos_scores, neg_scores = (
            holdout[holdout.is_superhost == flag].probability.values
            for flag in (True, False)
        )
        auc = np.greater.outer(pos_scores, neg_scores).mean()
        assert auc >= 0.58
        assert target.read_beside("quality").first().area_under_roc == pytest.approx(
            auc, abs=0.01
        )


def test_segments(spark, data_dir, sample_dir, target):
    pdf = segments.segment_listings(
        Tables(spark, data_dir).dimensions, target
    ).toPandas()
    amenities = read_amenity_sets(data_dir)
    assert sorted(pdf["_id"]) == sorted(amenities)
    stored_centroids = target.read_beside("centres").toPandas()
    centroids = stored_centroids.pivot(
        index="segment_no", columns="amenity", values="share"
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    points = np.array(
        [[name in amenities[key] for name in centroids] for key in pdf["_id"]], float
    )
    distances = ((points[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (pdf.amenity_count == points.sum(axis=1)).all()
    assert np.allclose(pdf.squared_distance, distances.min(axis=1))
    assert np.allclose(pdf.squared_distance, distances[pdf.index, pdf.segment_no])
    assert (
        pdf.squared_distance.sum() <= 0.92 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("rare", [1, 4])
def test_segment_count_matches_distinct_points_up_to_five(spark, target, rare):
    amenities = [["Wifi"], ["wifi ", "WIFI"]] * 200 + [
        ["Wifi", f"extra {n}"] for n in range(rare)
    ]
    listings = spark.createDataFrame(
        enumerate(amenities), "_id string, amenities array<string>"
    )
    result = segments.segment_listings(listings, target).toPandas()
    assert (
        result.segment_no.nunique() == rare + 1 and result.squared_distance.max() < 1e-9
    )


def test_recommendations(spark, data_dir, sample_dir, target):
    cutoff = "2024-11-01" if data_dir == sample_dir else "2024-05-15"
    training = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_table(data_dir, "review_feed"):
        if row["reviewer_id"] and row["review_date"]:
            visits = training if row["review_date"] < at(cutoff) else holdout
            visits[row["reviewer_id"]].add(row["listing_id"])
    popularity = Counter(
        listing for listings in training.values() for listing in listings
    )
    recs_by_guest = defaultdict(list)
    result = recommendations.recommend_and_evaluate(
        Tables(spark, data_dir).reviews, cutoff, target
    )
    for row in result.orderBy("row_no").collect():
        recs_by_guest[row.reviewer_id].append(row)

    hits = baseline_hits = personalized_count = 0
    ranked = sorted(popularity, key=lambda listing: (-popularity[listing], listing))
    assert set(recs_by_guest) <= set(training)
    for guest, reviewed in training.items():
        unseen = [listing for listing in ranked if listing not in reviewed]
        recommended = {row.listing_id for row in recs_by_guest[guest]}
        assert [row.row_no for row in recs_by_guest[guest]] == list(
            range(1, len(recommended) + 1)
        )
        assert len(recommended) == len(unseen[:10]) and recommended <= set(unseen)
        assert (np.diff([row.score for row in recs_by_guest[guest]]) <= 0).all()
        hits += bool(recommended & holdout[guest])
        baseline_hits += bool(set(unseen[:10]) & holdout[guest])
        personalized_count += recommended != set(unseen[:10])
    assert target.read_beside("quality").first().hits == hits
    assert hits >= baseline_hits / 2 and personalized_count > len(training) / 2


def test_recommendation_count_is_capped_by_unseen_listings(spark):
    visits = [(str(n), "everywhere") for n in range(30)] + [
        ("0", "new"),
        ("x", "other"),
    ]
    result = recommendations.recommend(
        spark.createDataFrame(visits, ["listing_id", "reviewer_id"])
    )
    counts = result.groupBy("reviewer_id").count()
    assert_same_rows(counts, [("everywhere", 1), ("new", 10), ("other", 10)])


def test_topic_model_recovers_synthetic_topics(spark, target):
    rng = np.random.default_rng(0)
    vocabularies = {
        "coast": "beach sand surf waves tide shells",
        "alps": "snow ski lift slope peak chalet",
    }
    # Synthetic reviews: each market draws its words from a single topic.
    reviews = [
        (
            i,
            market,
            "The " + " ".join(rng.choice(vocabularies[market].upper().split(), 12)),
        )
        for i, market in enumerate([*vocabularies] * 150)
    ]
    feed = spark.createDataFrame(reviews * 2, ["review_id", "listing_id", "comments"])
    listings = spark.createDataFrame(
        [(market, market) for market in vocabularies], ["_id", "market"]
    )
    dominant = (
        topics.market_topics(feed, listings, target, k=2).where("share > 0.8").collect()
    )
    assert {
        row.market: (set(row.top_words.split(", ")), row.review_count)
        for row in dominant
    } == {market: (set(words.split()), 150) for market, words in vocabularies.items()}


def test_topic_shares_sum_to_one_per_market(spark, data_dir):
    shares = (
        topics.query_review_topics(spark, data_dir).toPandas().groupby("market").share
    )
    assert (
        len(shares) > 1 and (shares.size() == 8).all() and np.allclose(shares.sum(), 1)
    )


def test_topic_review_count_includes_all_non_empty_comments(spark, target):
    # Synthetic reviews covering stop words only, punctuation only, and a word that occurs once.
    comments = ["sunny beach"] * 20 + ["it was the", "!!!", "quokka", "", None]
    reviews = [(i, "a", text) for i, text in enumerate(comments)]
    feed = spark.createDataFrame(
        reviews, "review_id long, listing_id string, comments string"
    )
    shares = topics.market_topics(
        feed, spark.sql("SELECT 'a' _id, 'coast' market"), target, k=2
    )
    assert {row.review_count for row in shares.collect()} == {23}


def test_topics_match_spark_lda_without_per_review_inference(
    spark, target, monkeypatch
):
    rng = np.random.default_rng(0)
    # Synthetic reviews drawn from three topics with overlapping generated vocabularies.
    vocabs = [
        [f"q{a}{b}" for a in chars for b in "abcdefgh"]
        for chars in ("abc", "cde", "efa")
    ]
    reviews = [
        (i, "a", " ".join(rng.choice(vocabs[i % 3], 1 + i % 29))) for i in range(300)
    ]
    feed = spark.createDataFrame(reviews, ["review_id", "listing_id", "comments"])
    encoder = HashingTF(inputCol="words", outputCol="features", numFeatures=1024)
    tokenized_df = feed.distinct().withColumn("words", F.split("comments", " "))
    with cached(encoder.transform(tokenized_df)) as features_df:
        lda_params = {"maxIter": 12, "subsamplingRate": 1.0, "learningDecay": 1e-9}
        model = LDA(k=3, seed=1, topicConcentration=100 / 1024, **lda_params).fit(
            features_df
        )
        distributions = [
            row.topicDistribution.toArray()
            for row in model.transform(features_df).collect()
        ]

    monkeypatch.setattr(
        LDA, "fit", lambda *_: pytest.fail("inferred one review at a time")
    )
    listings = spark.sql("SELECT 'a' _id, 'coast' market")
    result = (
        topics.market_topics(feed, listings, target, 3, 1024)
        .orderBy("topic_no")
        .collect()
    )
    assert [row.share for row in result] == pytest.approx(
        np.mean(distributions, axis=0), abs=1e-8
    )
    vocab_indices = {encoder.indexOf(word) for vocab in vocabs for word in vocab}
    for row, topic in zip(
        result, sorted(model.describeTopics(6).collect()), strict=True
    ):
        top_indices = [
            encoder.indexOf(word) for word in row.top_words.replace(",", "").split()
        ]
        assert top_indices == [
            feature for feature in topic.termIndices if feature in vocab_indices
        ]


def test_rare_market_affects_predicted_price_at_high_cardinality(spark, target):
    constants = [
        f"'same' AS {name}" for name in ("country", "property_type", "room_type")
    ]
    listings = spark.range(12_004).selectExpr(
        "string(id) AS _id",
        "IF(id < 12000, string(id % 2000), 'village') AS market",
        "IF(id < 12000, 100 + id % 7, 1000) AS price",
        "array('Wifi') AS amenities",
        *constants,
        *(f"1 AS {name}" for name in prices.SIZE_COLUMNS),
    )
    predicted = prices.suggest_prices(listings, target).toPandas()
    rare_market_prices = predicted.predicted_price[predicted.price == 1000]
    assert (
        rare_market_prices.min()
        > 1.5 * predicted.predicted_price[predicted.price < 1000].max()
    )


def test_rare_word_affects_predicted_rating_with_large_vocabulary(spark, target):
    word_expr = "translate(string(id % 2000), '0123456789', 'abcdefghij')"
    facts = spark.range(12_004).selectExpr(
        "string(id) AS _id",
        f"array(named_struct('comments', IF(id < 12000, {word_expr}, 'bedbugs'))) AS reviews",
        "IF(id < 12000, 90 + id % 3, 20) AS review_scores_rating",
    )
    predicted = ratings.estimate_ratings(facts, target).toPandas()
    rare_word_ratings = predicted.predicted_rating[predicted.rating == 20]
    assert (
        rare_word_ratings.max()
        < predicted.predicted_rating[predicted.rating > 20].min() - 10
    )
