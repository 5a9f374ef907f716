"""Latent Dirichlet allocation using variational Bayes, with one Spark aggregation per pass.

``pyspark.ml``'s LDA runs inference one document at a time, so overhead dominates for short texts.
Here each task vectorizes inference over thousands of documents. The updates and random sampling
match its online optimizer with full-size batches, so both give the same topics for the same seed.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.shipping import ship_library

# The learning rate of update n is (offset + n) ** -decay, which is just under 1 with these values.
LEARNING_OFFSET = 1024
LEARNING_DECAY = 1e-9

# A document has converged once the mean absolute change in gamma per topic is within this value.
TOLERANCE = 1e-3

# Approximate number of features per coalesced batch and per cache-sized block, respectively.
PORTION_FEATURES = 1 << 19
BLOCK_FEATURES = 1 << 14

# The seed a fitted ``pyspark.ml`` model uses to initialize a document's topic distribution.
MIX_SEED = 1421925485

# Avoids division by zero for features with zero weight in every topic.
_EPSILON = 1e-100

# Each pass aggregates by feature id. Document-level statistics use this sentinel id.
_WHOLE_TEXTS = -1


@dataclass(frozen=True)
class TopicModel:
    """Topic-word pseudo-counts ``words`` (topics x features) and the topic prior ``mix_prior``."""

    words: np.ndarray
    mix_prior: np.ndarray

    def heaviest(self, n: int) -> list[list[int]]:
        """Return each topic's top ``n`` features by descending weight, breaking ties by id."""
        return np.argsort(-self.words, kind="stable")[:, :n].tolist()

    def weights(self) -> np.ndarray:
        """Return the topic-word weights ``exp(E[log beta])`` as a topics x features matrix."""
        return _exp_digamma(self.words) / _exp_digamma(
            self.words.sum(axis=1, keepdims=True)
        )


def bag_of_words(vector_col: str) -> list[Column]:
    """Unpack a sparse word count vector into ``features`` and ``counts`` array columns."""
    parts = F.unwrap_udt(vector_col)
    return [
        parts["indices"].alias("features"),
        parts["values"].cast("array<int>").alias("counts"),
    ]


def fit(
    docs: DataFrame, k: int, features: int, passes: int, word_prior: float, seed: int
) -> TopicModel:
    """Fit ``k`` topics to bag-of-words documents, all of which must be non-empty.

    Each pass samples with replacement to roughly the size of the corpus, and collects one row per
    observed feature to the driver, regardless of the number of documents.
    """
    if k < 2:
        raise ValueError(f"there must be at least two topics, not {k}")
    spark = docs.sparkSession
    ship_library(spark)
    id_exprs = [
        "spark_partition_id() AS partition",
        "monotonically_increasing_id() AS text_no",
    ]
    docs = docs.selectExpr("features", "counts", *id_exprs)
    num_partitions = docs.rdd.getNumPartitions()
    rng = spark._jvm.java.util.Random(seed)
    sample_gamma = _make_gamma_sampler(spark)
    seeds, num_updates = [rng.nextLong() for _ in range(1 + 2 * passes)], 0
    model = TopicModel(
        sample_gamma(seeds.pop(0), k * features).reshape(k, -1), np.full(k, 1 / k)
    )
    stat_cols = ["texts", *(f"topic_{i}" for i in range(k))]
    schema = ", ".join(["feature long", *(f"{name} double" for name in stat_cols)])
    for _ in range(passes):
        sampled_df = docs.sample(withReplacement=True, fraction=1.0, seed=seeds.pop(0))
        initial_gamma = np.array(
            [sample_gamma(seeds[0] + i, k) for i in range(num_partitions)]
        )
        broadcast_params = spark.sparkContext.broadcast(
            (model.weights(), model.mix_prior, initial_gamma)
        )
        try:
            stats = (
                sampled_df.mapInArrow(
                    partial(_compute_sufficient_stats, broadcast_params, stat_cols),
                    schema,
                )
                .groupBy("feature")
                .sum(*stat_cols)
                .toArrow()
            )
        finally:
            broadcast_params.destroy()
        if len(stats):
            seeds, num_updates = seeds[1:], num_updates + 1
            learning_rate = (LEARNING_OFFSET + num_updates) ** -LEARNING_DECAY
            model = _update_topics(model, stats, word_prior, learning_rate)
    return model


def mixes(docs: DataFrame, model: TopicModel) -> DataFrame:
    """Replace each bag of words with its topic distribution ``mix``, uniform if it is empty."""
    spark = docs.sparkSession
    ship_library(spark)
    initial_gamma = _make_gamma_sampler(spark)(MIX_SEED, len(model.mix_prior))
    broadcast_params = spark.sparkContext.broadcast(
        (model.weights(), model.mix_prior, initial_gamma)
    )
    schema_df = docs.drop("features", "counts").withColumn(
        "mix", F.lit(None).cast("array<double>")
    )
    return docs.mapInArrow(
        partial(_infer_topic_distributions, broadcast_params), schema_df.schema
    )


def _make_gamma_sampler(spark: SparkSession) -> Callable[[int, int], np.ndarray]:
    """Return a function that samples Gamma(100, 0.01) values, all near 1, from a 64-bit seed."""
    rng = spark._jvm.org.apache.commons.math3.random.MersenneTwister()
    distributions = spark._jvm.breeze.stats.distributions
    gamma = distributions.Gamma(100.0, 0.01, distributions.RandBasis(rng))
    seed_parts = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)

    def sample_gamma(seed: int, size: int) -> np.ndarray:
        # Split the seed: Py4J would pass a small one as a 32-bit int, which gives different values.
        seed_parts[0], seed_parts[1] = (
            np.array([seed >> 32, seed]).astype(np.int32).tolist()
        )
        rng.setSeed(seed_parts)
        return np.fromstring(gamma.sample(size).mkString(" "), sep=" ")

    return sample_gamma


def _update_topics(
    model: TopicModel, stats: pa.Table, word_prior: float, learning_rate: float
) -> TopicModel:
    """Update topics from sufficient statistics, and take one Newton step on the topic prior."""
    feature_ids, doc_counts, *sums = (
        column.to_numpy() for column in stats.sort_by("feature").columns
    )
    sums, prior = np.array(sums), model.mix_prior
    word_counts = np.full_like(model.words, word_prior)
    word_counts[:, feature_ids[1:]] += sums[:, 1:]
    word_counts = (1 - learning_rate) * model.words + learning_rate * word_counts
    gradient = sums[:, 0] / doc_counts[0] - _dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    new_prior = prior + learning_rate * (gradient - correction) / curvature
    return TopicModel(word_counts, new_prior if (new_prior > 0).all() else prior)


def _compute_sufficient_stats(
    shared: Broadcast, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's expected topic-word counts and summed log topic proportions."""
    weights, prior, initial_gamma = shared.value
    word_counts = np.zeros_like(weights)
    log_theta_sum = np.zeros_like(prior)
    num_docs = 0
    for batch in _coalesce_batches(batches):
        # Run inference once per distinct document, weighted by the number of times it was sampled.
        _, first_indices, repeats = np.unique(
            batch["text_no"], return_index=True, return_counts=True
        )
        docs = batch.take(first_indices)
        gamma = _infer_gamma(
            docs, weights, prior, initial_gamma[docs["partition"].to_numpy()]
        )
        log_theta_sum += (_dirichlet_expectation(gamma) * repeats).sum(axis=1)
        num_docs += len(batch)
        for rows, features, counts in _iter_padded_blocks(docs, np.arange(len(docs))):
            expected_counts = (
                weights.take(features, axis=1)
                * _exp_digamma(gamma.take(rows, axis=1))[:, None]
            )
            expected_counts *= (
                counts * repeats[rows] / (expected_counts.sum(axis=0) + _EPSILON)
            )
            for total, increment in zip(word_counts, expected_counts):
                np.add.at(total, features.ravel(), increment.ravel())
    if num_docs:
        feature_ids = np.flatnonzero(word_counts.any(axis=0))
        sums = [
            np.append(num_docs, np.zeros(len(feature_ids))),
            *np.column_stack([log_theta_sum, word_counts[:, feature_ids]]),
        ]
        yield pa.record_batch(
            [np.append(_WHOLE_TEXTS, feature_ids), *sums], ["feature", *names]
        )


def _infer_topic_distributions(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weights, prior, initial_gamma = shared.value
    for docs in _coalesce_batches(batches):
        gamma = _infer_gamma(
            docs, weights, prior, np.tile(initial_gamma, (len(docs), 1))
        )
        gamma[:, docs["features"].value_lengths().to_numpy() == 0] = 1
        proportions = (gamma / gamma.sum(axis=0)).T.ravel()
        distributions = pa.ListArray.from_arrays(
            np.arange(len(docs) + 1) * len(prior), proportions
        )
        yield docs.append_column("mix", distributions).drop_columns(
            ["features", "counts"]
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so there are enough documents of similar length to fill a block."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch) + len(batch["features"].values)
        if size >= PORTION_FEATURES:
            yield pa.concat_batches(buffer)
            buffer, size = [], 0
    if size:
        yield pa.concat_batches(buffer)


def _iter_padded_blocks(
    docs: pa.RecordBatch, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Bucket ``rows`` by length and yield ``(rows, features, counts)``, one column per document.

    Shorter documents in a block are padded with zero counts. Empty documents are skipped.
    """
    offsets = docs["features"].offsets.to_numpy()
    features, counts = (docs[name].values.to_numpy() for name in ("features", "counts"))
    lengths = offsets[rows + 1] - offsets[rows]
    order = np.argsort(lengths, kind="stable")
    rows = rows[order]
    lengths = lengths[order].astype(np.int64)
    start = lengths.searchsorted(1)
    while start < len(rows):
        max_len = lengths[start] * 3 // 2 + 2
        end = min(
            lengths.searchsorted(max_len, "right"),
            start + BLOCK_FEATURES // max_len + 1,
        )
        positions = np.arange(lengths[end - 1])[:, None]
        mask = positions < lengths[start:end]
        indices = offsets[rows[start:end]] + positions * mask
        yield rows[start:end], features[indices], np.where(mask, counts[indices], 0.0)
        start = end


def _infer_gamma(
    docs: pa.RecordBatch,
    weights: np.ndarray,
    prior: np.ndarray,
    initial_gamma: np.ndarray,
) -> np.ndarray:
    """Infer gamma (topics x documents): the expected word count per topic plus the prior."""
    gamma = initial_gamma.T.copy()
    unconverged = docs["features"].value_lengths().to_numpy() > 0
    while unconverged.any():
        for rows, features, counts in _iter_padded_blocks(
            docs, np.flatnonzero(unconverged)
        ):
            block_weights = weights.take(features, axis=1)
            block_gamma = gamma.take(rows, axis=1)
            active = np.ones(len(rows), bool)
            # A few documents converge much more slowly. Regroup those stragglers into new blocks.
            while 3 * np.count_nonzero(active) > len(rows):
                topic_weights = _exp_digamma(block_gamma)
                scaled = counts / (
                    np.einsum("kwt,kt->wt", block_weights, topic_weights) + _EPSILON
                )
                new_gamma = (
                    topic_weights * np.einsum("kwt,wt->kt", block_weights, scaled)
                    + prior[:, None]
                )
                change = np.abs(new_gamma - block_gamma).sum(axis=0)
                block_gamma = np.where(active, new_gamma, block_gamma)
                active &= change > TOLERANCE * len(prior)
            gamma[:, rows], unconverged[rows] = block_gamma, active
    return gamma


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return ``E[log theta]`` for ``theta ~ Dirichlet(alpha)``, computed per column."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=0))


def _digamma(x: np.ndarray) -> np.ndarray:
    return np.log(x + 5.5) + _digamma_residual(x)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    return (x + 5.5) * np.exp(_digamma_residual(x))


def _digamma_residual(x: np.ndarray) -> np.ndarray:
    """Return ``digamma(x) - log(x + 5.5)``: the series at ``x + 6`` minus 6 paired reciprocals."""
    r, pair = 1 / (x + 5.5) ** 2, x * (x + 5)
    series = r * (
        1 / 24 - r * (7 / 960 - r * (31 / 8064 - r * (127 / 30720 - r * (511 / 67584))))
    )
    return series - (2 * x + 5) * (1 / pair + 1 / (pair + 4) + 1 / (pair + 6))


def _trigamma(x: np.ndarray) -> np.ndarray:
    r = 1 / (x + 20)
    series = r + r**2 / 2 + r**3 / 6 - r**5 / 30 + r**7 / 42 - r**9 / 30
    return series + sum(1 / (x + step) ** 2 for step in range(20))
