"""Test repeated-span removal against a reference that stores every window in a dictionary."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgeflow.llm import repeats
from lodgeflow.llm.batches import Texts
from lodgeflow.llm.minimizers import compute_minimizer_runs
from lodgeflow.llm.run_length_index import RunLengthIndex
from tests.llm import plain
from tests.llm.support import (
    create_test_df,
    make_edge_case_rows,
    prose,
    read_sample_rows,
)
from tests.support import assert_same_rows


def assert_repeat_removal_matches_reference(spark, rows, min_bytes=50, **size_options):
    actual = repeats.remove_repeats(
        create_test_df(spark, rows), min_bytes, **size_options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in actual
    ]
    assert_same_rows(actual, plain.remove_repeated_spans(rows, min_bytes))


@settings(deadline=None)
@given(st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=6))
def test_matching_statistics_equal_lcp_of_adjacent_sorted_suffixes(passages):
    suffixes = [
        (text[pos:], i)
        for i, text in enumerate(passages)
        for pos in range(len(text) + 1)
    ]
    sorted_suffixes = sorted(suffixes)
    ranks, lengths = RunLengthIndex.build(
        Texts.of(pa.array(passages))
    ).matching_statistics()
    assert [sorted_suffixes[rank] for rank in ranks] == suffixes
    predecessors = [b"", *(suffix for suffix, _ in sorted_suffixes)]
    assert lengths.tolist() == [
        plain.common_prefix_length(sorted_suffixes[rank][0], predecessors[rank])
        for rank in ranks
    ]


def test_duplicate_texts_add_few_runs_to_index():
    single_index, duplicate_index = (
        RunLengthIndex.build(Texts.of(pa.array([prose(0, 300)] * n))) for n in (1, 50)
    )
    assert len(duplicate_index.run_rows) <= len(single_index.run_rows) + 50


@pytest.mark.parametrize("window", [1, 7, 50])
def test_equal_windows_have_equal_minimizers(window):
    texts = Texts.of(
        pa.array([prose(1, 7000), "short", "", "shifted " + prose(1, 7000)])
    )
    data = texts.data.tobytes()
    key_by_window = {}
    total_windows = 0
    for _, start, n_windows, key in zip(*compute_minimizer_runs(texts, window)):
        total_windows += n_windows
        for pos in range(start, start + n_windows):
            assert key_by_window.setdefault(data[pos : pos + window], key) == key
    assert total_windows == sum(max(0, length - window + 1) for length in texts.lengths)


def test_sample_documents(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in plain.remove_repeated_spans(
            read_sample_rows(sample_dir)
        )
    ]
    assert_same_rows(repeats.query_remove_repeats(spark, sample_dir), expected)


def test_edge_case_rows_and_length_boundaries(spark):
    min_span = "".join(chr(ord("A") + i) for i in range(50))
    boundary_rows = [
        (20, min_span),
        (21, f"<{min_span}>"),
        (22, min_span[:49]),
        (23, min_span * 2),
        (24, "x" * 50),
    ]
    partial_repeat_rows = [
        (30, prose(30)[:40]),
        (31, prose(30)[40:80]),
        (32, prose(30)),
        (33, prose(33) * 2),
    ]
    assert_repeat_removal_matches_reference(
        spark, make_edge_case_rows() + boundary_rows + partial_repeat_rows
    )


def test_deduplicates_frequent_passage_split_across_shards(spark, split_hot_keys):
    rows = [
        (i, f"{prose(i, 9)} {prose(-1, 40)[i % 7 :]} {prose(i, 4)}") for i in range(150)
    ]
    random.Random(0).shuffle(rows)
    assert_repeat_removal_matches_reference(
        spark, rows + rows[:20], block_bytes=3000, shard_bytes=1500
    )


@pytest.mark.parametrize("min_bytes", [1, 12])
def test_dense_overlapping_repeats(spark, min_bytes):
    rng = random.Random(min_bytes)
    rows = [(rng.randrange(40), "".join(rng.choices("ab", k=i * 3))) for i in range(50)]
    assert_repeat_removal_matches_reference(
        spark, rows, min_bytes, block_bytes=500, shard_bytes=800
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_and_null_or_empty_text(spark, rows):
    assert_repeat_removal_matches_reference(spark, rows)
