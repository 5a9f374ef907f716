"""Test text metrics against a Python reference and the label model against known accuracies."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lodgeflow.llm import quality
from tests.llm import plain
from tests.llm.support import (
    create_test_df,
    make_edge_case_rows,
    prose,
    read_sample_rows,
)
from tests.support import assert_same_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected_counts(rows):
    for doc_id, text in rows:
        counts = plain.compute_text_metrics(text)
        yield doc_id, *counts, counts[0] < 50 or 2 * counts[-1] > counts[0]


def test_sample_documents_match_reference_metrics_and_ground_truth(spark, sample_dir):
    actual = quality.query_judge_quality(spark, sample_dir).collect()
    assert_same_rows(
        [row[:7] for row in actual], expected_counts(read_sample_rows(sample_dir))
    )
    assert not any(row.kept and row.base_failed for row in actual)
    true_labels = dict(read_sample_rows(sample_dir, "labels", ("doc_id", "quality")))
    pairs = [
        (true_labels.get(row.doc_id), row.kept) for row in actual if not row.base_failed
    ]
    for label in (0, 1):
        assert pairs.count((label, bool(label))) > 20 * pairs.count((label, not label))


def test_edge_case_rows_and_threshold_boundaries(spark):
    rng = random.Random(0)
    parts = ["a", "b", "é#", " ", " ", "\n", "\n", "\r", "<|>"]
    rows = [
        (i, "".join(rng.choices(parts, k=i % 60))) for i in range(100, 400)
    ] + make_edge_case_rows()
    half_repeated = "a b c " * 10 + " ".join(map(str, range(30)))
    rows += [
        (20, prose(20, 49)),
        (21, prose(21, 50)),
        (22, half_repeated),
        (23, half_repeated[:-3]),
    ]
    scored_df, _ = quality.judge_quality(create_test_df(spark, rows))
    assert_same_rows(
        scored_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected_counts(rows)
    )


def test_additional_metrics_match_hand_computed_values(spark):
    text = "So so so 42!\n \nÉté — OK?\nSo so so 42!"
    scored_df, _ = quality.judge_quality(create_test_df(spark, [(1, text)]))
    expected = {
        "n_lines": 3,
        "n_dup_line_words": 4,
        "n_letter_words": 9,
        "n_short_words": 9,
    }
    expected |= {"n_sentence_ends": 3, "n_echoes": 2, "n_capitals": 4, "n_digits": 4}
    assert scored_df.select(*expected).first().asDict() == expected


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.85, 0.7, 0.55]
    true_labels = np.where(rng.random(30_000) < 0.65, 1, -1)
    votes = {
        f"v{i}": true_labels
        * rng.choice(
            [1, -1, 0], len(true_labels), p=[accuracy / 2, (1 - accuracy) / 2, 0.5]
        )
        for i, accuracy in enumerate(accuracies)
    }
    rules = [quality.QualityRule(name, name, (0, 1), (1, 1)) for name in votes]
    model = quality.LabelModel.fit(spark.createDataFrame(pa.table(votes)), rules)
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.65, *accuracies], abs=0.02
    )


def test_tolerates_one_rule_violation_but_rejects_multiple(spark):
    uppercase_text = prose(1, 100).upper()
    noisy_text = " ".join(f"{word}###" for word in prose(3, 100).split())
    rows = [(i, prose(i, 100)) for i in range(10, 60)] + [
        (1, uppercase_text),
        (3, noisy_text),
    ]
    results_by_id = {
        row.doc_id: row
        for row in quality.judge_quality(create_test_df(spark, rows))[0].collect()
    }
    assert results_by_id[1].objections == ["capitals"]
    assert [doc_id for doc_id, row in results_by_id.items() if not row.kept] == [3]


def test_empty_input(spark):
    scored_df, model = quality.judge_quality(create_test_df(spark, []))
    assert scored_df.collect() == [] and set(model.accuracies) == {
        quality.PRIOR_ACCURACY
    }
