"""LDA topic modelling of guest reviews."""

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.text import all_non_empty, words
from lodgeflow.models import lda
from lodgeflow.operators.shaping import cached, evaluate_once
from lodgeflow.plans.feeds import select_listing_attributes
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import new_scratch_path
from lodgeflow.sources.tables import Tables

# Each training pass samples from the full corpus, drawing as many reviews as it contains.
TRAINING_PASSES = 12

# Number of hashed word features. No word is dropped, but hash collisions are possible.
WORD_FEATURES = 1 << 16

# Total pseudo-count of each topic's word prior, regardless of how many features are unused.
PRIOR_WORDS = 100

TOP_WORDS = 6


def market_topics(
    reviews: DataFrame,
    listings: DataFrame,
    target: Table,
    k: int = 8,
    num_features: int = WORD_FEATURES,
) -> DataFrame:
    """Write and return ``k`` topics, labelled by their top words, with their ``share`` per market.

    A topic distribution is inferred from the full text of every non-empty review. A market's
    shares are the mean distribution over its ``review_count`` reviews. A review containing only
    stop words gets a uniform distribution.
    """
    tokenized = (
        reviews.filter(all_non_empty("comments"))
        .select("review_id", "listing_id", "comments")
        .distinct()
        .select("listing_id", words(F.col("comments")).alias("all_words"))
    )
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True
    )
    encoder = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features
    )
    # A review's words use less cache space as a single string than as an array.
    docs = encoder.transform(remover.transform(tokenized)).select(
        "listing_id",
        F.array_join("words", " ").alias("words"),
        *lda.bag_of_words("features"),
    )
    doc_topics = docs.withColumn("mix", F.array_repeat(F.lit(1 / k), k))
    labels = [""] * k
    with cached(docs):
        non_empty_docs = docs.filter("size(features) > 0")
        if not non_empty_docs.isEmpty():
            prior = PRIOR_WORDS / num_features
            model = lda.fit(
                non_empty_docs, k, num_features, TRAINING_PASSES, prior, seed=1
            )
            labels = _build_topic_labels(model, encoder, non_empty_docs)
            doc_topics = lda.mixes(docs.drop("words"), model)
        target.replace(_aggregate_topic_shares(doc_topics, labels, listings))
    return target.read()


def _build_topic_labels(
    model: lda.TopicModel, encoder: HashingTF, docs: DataFrame
) -> list[str]:
    """Label each topic with the most frequent word that hashes to each of its top features."""
    top_features = model.heaviest(TOP_WORDS)
    word_counts = (
        docs.select(F.explode(F.split("words", " ")).alias("word"))
        .groupBy("word")
        .count()
    )
    # Without ``evaluate_once``, Spark would push the filter below the aggregation and hash every
    # occurrence of a word.
    feature_to_word = dict(
        encoder.transform(word_counts.withColumn("words", F.array("word")))
        .withColumn("feature", evaluate_once(F.unwrap_udt("features")["indices"][0]))
        .filter(
            F.col("feature").isin(
                [feature for topic in top_features for feature in topic]
            )
        )
        .groupBy("feature")
        .agg(F.max_by("word", F.struct("count", "word")))
        .collect()
    )
    return [
        ", ".join(feature_to_word[f] for f in topic if f in feature_to_word)
        for topic in top_features
    ]


def _aggregate_topic_shares(
    doc_topics: DataFrame, labels: list[str], listings: DataFrame
) -> DataFrame:
    # Pre-aggregate to one row per listing, so heavily reviewed listings do not skew the join.
    sum_columns = ["review_count", *(f"topic_{i}" for i in range(len(labels)))]
    by_market = (
        doc_topics.groupBy("listing_id")
        .agg(F.count("*"), *(F.sum(F.col("mix")[i]) for i in range(len(labels))))
        .toDF("listing_id", *sum_columns)
        .join(select_listing_attributes(listings, "market"), "listing_id")
        .groupBy("market")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    return by_market.select(
        "*", F.posexplode(F.array(*sum_columns[1:])).alias("topic_no", "mix")
    ).select(
        "market",
        "topic_no",
        F.lit(labels)[F.col("topic_no")].alias("top_words"),
        "review_count",
        F.expr("mix / review_count AS share"),
    )


def query_review_topics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extract topics from reviews and compute each topic's share per market."""
    tables = Tables(spark, data_dir)
    output = Table(spark, target or new_scratch_path(spark, "topics"))
    return market_topics(tables.reviews, tables.flat("dimensions"), output)
