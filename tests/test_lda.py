"""Check that batched LDA inference matches Spark's LDA in far fewer update steps."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from lodgeflow.models import lda
from lodgeflow.operators.shaping import cached
from lodgeflow.session import setting


@pytest.mark.parametrize(
    "lengths", [[3], [1, 2, 5, 9, 40] * 30 + [5000]], ids=["one", "uneven"]
)
def test_topics_and_distributions_match_spark_lda(spark, lengths):
    rng = np.random.default_rng(0)
    vectors = [
        (
            doc_no,
            Vectors.sparse(500, *np.unique(rng.zipf(1.3, n) % 500, return_counts=True)),
        )
        for doc_no, n in enumerate(lengths)
    ]
    small_batches = setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    with cached(
        spark.createDataFrame(vectors, ["no", "vector"])
    ) as corpus_df, small_batches:
        training_params = {"maxIter": 6, "subsamplingRate": 1.0, "learningDecay": 1e-9}
        spark_model = LDA(
            featuresCol="vector",
            k=4,
            seed=5,
            topicConcentration=0.01,
            **training_params,
        )
        spark_model = spark_model.fit(corpus_df)
        expected = dict(
            spark_model.transform(corpus_df).select("no", "topicDistribution").collect()
        )
        bow_df = corpus_df.select("no", *lda.bag_of_words("vector"))
        model = lda.fit(bow_df, k=4, features=500, passes=6, word_prior=0.01, seed=5)
        actual = dict(lda.mixes(bow_df, model).collect())
    assert model.words == pytest.approx(spark_model.topicsMatrix().toArray().T)
    assert model.mix_prior == pytest.approx(
        spark_model.estimatedDocConcentration().toArray()
    )
    assert actual == {
        doc_no: pytest.approx(list(distribution))
        for doc_no, distribution in expected.items()
    }


def test_empty_document_has_uniform_topic_distribution(spark):
    bow_df = spark.createDataFrame([([], [])], "features array<int>, counts array<int>")
    model = lda.TopicModel(np.ones((2, 10)), np.array([0.1, 0.9]))
    assert lda.mixes(bow_df, model).first().mix == [0.5, 0.5]


def test_inference_is_vectorized_across_documents(monkeypatch):
    rng = np.random.default_rng(0)
    features = [np.unique(rng.integers(0, 5000, 1 + i % 20)) for i in range(20_000)]
    batch = pa.record_batch(
        {"features": features, "counts": [np.ones_like(f) for f in features]}
    )
    model = lda.TopicModel(rng.gamma(0.1, 100, (4, 5000)) + 0.1, np.full(4, 0.25))
    monkeypatch.setattr(
        lda, "_exp_digamma", digamma_spy := Mock(wraps=lda._exp_digamma)
    )
    gamma = lda._infer_gamma(
        batch, model.weights(), model.mix_prior, np.ones((len(batch), 4))
    )
    assert np.allclose(gamma.sum(axis=0), [len(f) + 1 for f in features])
    assert digamma_spy.call_count < len(batch) / 10


def test_coalesced_batches_respect_feature_limit(monkeypatch):
    monkeypatch.setattr(lda, "PORTION_FEATURES", 100)
    batches = [pa.record_batch({"features": [[1, 2, 3]] * 10})] * 7
    assert [len(batch) for batch in lda._coalesce_batches(batches)] == [30, 30, 10]
