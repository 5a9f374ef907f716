"""Test that sequence packing preserves tokens, respects capacity and reports valid bounds."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgeflow.llm import bins, packing
from tests.llm.support import (
    create_test_df,
    make_edge_case_rows,
    read_sample_rows,
    tokenize,
)
from tests.support import assert_same_rows


def min_bin_count(lengths, capacity, residuals=()):
    if not lengths:
        return len(residuals)
    first, *rest = lengths
    next_states = {tuple(sorted((*residuals, capacity - first)))}
    for i, residual in enumerate(residuals):
        if residual >= first:
            next_states.add(
                tuple(sorted((*residuals[:i], residual - first, *residuals[i + 1 :])))
            )
    return min(min_bin_count(rest, capacity, state) for state in next_states)


def validate_and_count_sequences(chunks, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def expected_chunks(rows, capacity):
    for doc_id, text in rows:
        token_ids = tokenize(text, 0)
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 30), st.lists(st.integers(0, 29), max_size=8))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, raw_lengths):
    lengths = np.array(raw_lengths, np.int64) % capacity + 1
    bin_ids, offsets = bins.best_fit_decreasing(lengths, capacity)
    assert (offsets + lengths <= capacity).all()
    volume_bound = -(-lengths.sum() // capacity)
    bound = bins.lower_bound(lengths, capacity)
    assert (
        volume_bound
        <= bound
        <= min_bin_count(lengths.tolist(), capacity)
        <= len(set(bin_ids))
    )


def test_best_fit_selects_fullest_feasible_bin():
    bin_ids, offsets = bins.best_fit_decreasing(np.array([1, 12, 9, 9]), 20)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [18, 0, 0, 9])


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 6 + [31] * 6, 8)]
)
def test_dual_feasible_bound_is_tighter_than_volume_bound(lengths, bound):
    assert bins.lower_bound(np.array(lengths), 100) == bound > -(-sum(lengths) // 100)


def test_sample_documents(spark, sample_dir):
    actual = packing.query_pack_documents(spark, sample_dir).collect()
    assert_same_rows(
        [row[:5] for row in actual], expected_chunks(read_sample_rows(sample_dir), 2048)
    )
    assert (
        validate_and_count_sequences(actual, 2048)
        <= sum(row.length for row in actual) / 2048 + 2
    )


def test_packs_and_assembles_edge_case_rows(spark):
    rows = make_edge_case_rows() + [(20, "a " * 255), (21, "a " * 256)]
    chunks = packing.pack_documents(create_test_df(spark, rows), capacity=256).pieces
    actual = chunks.collect()
    validate_and_count_sequences(actual, 256)
    assert_same_rows(
        [(*row[:4], row.ids_crc32) for row in actual], expected_chunks(rows, 256)
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(chunks).collect()
    }
    for chunk in actual:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_exchanges_reduce_sequence_count_and_certificate_totals_match(spark):
    chunks = spark.range(0, 600, 1, 2).selectExpr(
        "id AS row", "20 + pmod(hash(id), 60) AS length"
    )
    counts = []
    for exchanges in (0, 3):
        packed_df, certificates = packing.pack_pieces(chunks, 100, 100, exchanges)
        assert_same_rows(packed_df.select("row", "length"), chunks)
        counts.append(validate_and_count_sequences(packed_df.collect(), 100))
        certificate_rows = certificates.collect()
        assert sum(row.n_sequences for row in certificate_rows) == counts[-1]
        assert all(row.lower_bound <= row.n_sequences for row in certificate_rows)
    assert counts[1] < counts[0]


def test_oversized_chunk_raises(spark):
    with pytest.raises(Exception, match="between 1 and 10"):
        packing.pack_pieces(spark.sql("SELECT 11 AS length"), 10)


def test_empty_input(spark):
    assert [
        df.collect() for df in packing.pack_documents(create_test_df(spark, []))
    ] == [[], []]
