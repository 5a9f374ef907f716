"""Tests for the array helpers shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgeflow.llm.batches import (
    ALPHANUMERIC_TRANSLATION,
    WHITESPACE_TRANSLATION,
    Texts,
    batch_by_key,
)
from lodgeflow.llm.regression import Logistic, softmax
from lodgeflow.llm.storage import resolve_filesystem
from lodgeflow.llm.suffix_arrays import build_suffix_array, append_terminators
from tests.llm import plain

text_batches = st.lists(st.none() | st.text("aB1 .\t\né海\0", max_size=12), max_size=8)


@settings(deadline=None)
@given(text_batches)
def test_word_splitting_respects_text_boundaries(values):
    texts = Texts.of(pa.array(["skipped", *values], pa.string())[1:])
    for table, split in (
        (WHITESPACE_TRANSLATION, plain.blank_split),
        (ALPHANUMERIC_TRANSLATION, plain.alphanumeric_words),
    ):
        words, offsets = texts.words(table)
        actual = [
            [w.decode() for w in words[start:end]]
            for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [split(value) for value in values]


def test_chunks_respect_size_limit_and_isolate_oversized_text():
    texts = Texts.of(pa.array(["ab", "", "cd", "long text", "e", None]))
    assert list(texts.portions(4)) == [slice(0, 3), slice(3, 4), slice(4, 6)]


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=40), st.integers(1, 9), st.integers(1, 9))
def test_batch_by_key_never_splits_groups(keys, batch_size, limit):
    table = pa.table(
        {"key": np.sort(np.array(keys, int)), "weight": np.ones(len(keys), int)}
    )
    chunks = batch_by_key(table.to_batches(batch_size), "key", "weight", limit)
    chunks = [chunk["key"].to_pylist() for chunk in chunks]
    assert sum(chunks, []) == sorted(keys)
    assert all(prev[-1] < curr[0] for prev, curr in zip(chunks, chunks[1:]))
    assert all(len(chunk) - chunk.count(chunk[-1]) < limit for chunk in chunks)


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=30), max_size=5), st.sampled_from([1, 2**52]))
def test_suffix_array_sorts_all_suffixes(values, scale):
    texts = Texts.of(pa.array(values, pa.string()))
    text, _ = append_terminators(texts.data.astype(np.int64) * scale, texts.offsets)
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:].tolist()
    )


def test_logistic_regression_recovers_known_probabilities():
    features = np.random.default_rng(0).normal(size=(500, 3))
    expected = softmax(
        features @ np.array([[2, 0, 0], [0, -1, 0], [0, 0, 0.5]]) + [0, 1, 0]
    )
    model = Logistic.fit(features, expected, penalty=1e-6)
    assert np.abs(softmax(model.logits(features)) - expected).max() < 0.01


def test_resolve_filesystem_accepts_spark_local_path_formats():
    locations = ("/a b/c", "file:/a b/c", "file:///a b/c")
    assert {resolve_filesystem(location)[1] for location in locations} == {"/a b/c"}
