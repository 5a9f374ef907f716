"""Test toxicity scoring on held-out texts. The toxic terms here are made-up words."""

import zlib

import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import toxicity
from tests.llm.support import (
    create_test_df,
    insulting,
    collect_filtered_rows,
    make_edge_case_rows,
    prose,
    read_sample_rows,
)
from tests.support import assert_same_rows, get_physical_plan


def labels(spark, rows):
    return create_test_df(spark, rows, "doc_id long, toxic long")


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, insulting(i) if i % 5 == 0 else prose(i)) for i in range(100, 600)]
    duplicates = [(i, insulting(0)) for i in range(1000, 1500, 5)]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows + duplicates]
    edge_case_labels = [
        (None, 1),
        (4, None),
        (1, 0),
        (2, 0),
        (2, 1),
        (5, 0),
        (5, 0),
        (6, 7),
        (-1, 1),
    ]
    return create_test_df(spark, rows + duplicates + make_edge_case_rows()), labels(
        spark, label_rows + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.train_toxicity(*corpus)


def test_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(read_sample_rows(data_dir, "labels", ("doc_id", "toxic")))
    scores = toxicity.query_score_toxicity(spark, data_dir)
    assert (
        "Exchange" not in get_physical_plan(scores)
        and get_physical_plan(scores).count("ArrowEvalPython") == 1
    )
    rows = scores.collect()
    assert len(rows) == len(read_sample_rows(data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    pairs = [
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    ]
    true_pos, false_neg, false_pos = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.8
        and true_pos / (true_pos + false_pos) > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label = F.when(toxicity.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    flipped_df = spark.read.parquet(f"{data_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        *(
            toxicity.query_score_toxicity(spark, str(path))
            for path in (data_dir, tmp_path)
        )
    )


def test_classifies_unseen_texts_and_clean_part_of_duplicated_toxic_text(spark, model):
    rows = [(i, insulting(i) if i % 2 else prose(i)) for i in range(2000, 2100)]
    actual = toxicity.score_toxicity(
        create_test_df(spark, rows + [(0, prose(0))]), model
    ).collect()
    assert all(row.predicted == row.doc_id % 2 for row in actual)


def test_detects_toxicity_at_end_of_long_document(spark, model):
    rows = [
        (0, prose(1, 30_000)),
        (1, prose(1, 30_000) + " ".join(map(insulting, range(200)))),
    ]
    actual = toxicity.score_toxicity(create_test_df(spark, rows), model)
    assert_same_rows(actual.select("doc_id", "predicted"), [(0, 0), (1, 1)])


def test_drops_only_toxic_rows(spark, model):
    documents = create_test_df(
        spark, make_edge_case_rows() + [(5, insulting(1)), (None, insulting(2))]
    )
    assert_same_rows(
        collect_filtered_rows(toxicity.drop_toxic(documents, model), documents),
        make_edge_case_rows(),
    )


def test_training_sample_respects_row_and_size_limits(corpus):
    texts, is_toxic = toxicity._sample_training_data(*corpus, rows=30, size=5000)
    for label in (False, True):
        sizes = [len(text) for text in texts.filter(is_toxic == label).to_pylist()]
        assert 0 < len(sizes) <= 30 and sum(sizes) <= 5000


@pytest.mark.parametrize("marked", [[], [(5, 0), (6, 0)], [(5, 1), (6, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, marked):
    documents = create_test_df(spark, make_edge_case_rows())
    model = toxicity.train_toxicity(documents, labels(spark, marked))
    assert toxicity.drop_toxic(documents, model).count() == len(make_edge_case_rows())
    assert toxicity.score_toxicity(create_test_df(spark, []), model).collect() == []
