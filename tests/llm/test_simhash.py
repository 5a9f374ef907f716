"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from lodgeflow.llm import simhash
from lodgeflow.sources.scratch import materialize
from tests.llm import plain
from tests.llm.support import (
    create_test_df,
    collect_filtered_rows,
    make_edge_case_rows,
    prose,
    read_sample_rows,
)
from tests.support import assert_same_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_sample_documents(spark, sample_dir):
    groups = plain.group_by_simhash(read_sample_rows(sample_dir))
    expected = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in groups
    ]
    assert_same_rows(simhash.query_near_duplicate_groups(spark, sample_dir), expected)


def test_edge_case_rows_near_duplicates_and_hot_key(spark, split_hot_keys):
    rows = make_edge_case_rows() + [(100 + i, prose(100).upper()) for i in range(40)]
    rows += [(300 - i, prose(200, 1000 + 5 * i)) for i in range(30)]
    expected = [
        (doc_id, to_signed_int64(value), component)
        for doc_id, value, component in plain.group_by_simhash(rows, size=2)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    assert_same_rows(
        simhash.find_near_duplicate_groups(
            create_test_df(spark, rows), shingle_words=2
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("distance", "cell"), [(3, 1024), (3, 1), (4, 20), (1, 5), (0, 5)]
)
def test_edges_form_connected_components_within_hamming_distance(spark, distance, cell):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(150):
        flipped_bits = rng.sample(
            [*range(6), *range(28, 34), *range(58, 64)], rng.randint(1, 6)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    distinct_rows = [(to_signed_int64(value),) for value in set(fingerprints)]
    fingerprints_df = materialize(
        spark.createDataFrame(distinct_rows, "fingerprint long")
    )
    groups = {value: frozenset([value]) for value in fingerprints}
    for edge in simhash.find_near_duplicate_edges(
        fingerprints_df, distance, cell
    ).collect():
        a, b = (vertex % 2**64 for vertex in edge)
        assert 0 < (a ^ b).bit_count() <= distance
        groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    assert groups == plain.group_by_hamming_distance(fingerprints, distance)


@pytest.mark.parametrize(
    ("distance", "cell_bits"),
    [(3, 8), (3, 32), (3, 40), (3, 64), (2, 8), (4, 36), (5, 8)],
)
def test_finds_isolated_pairs_regardless_of_differing_bit_positions(
    spark, monkeypatch, distance, cell_bits
):
    monkeypatch.setattr(simhash, "_cell_bits", lambda *_: cell_bits)
    rng = random.Random(distance)
    fingerprints = []
    expected = []
    for n_flipped in range(1, distance + 2):
        for flipped_bits in combinations(
            [0, 3, 7, 8, 31, 32, 35, 39, 40, 63], n_flipped
        ):
            value = rng.getrandbits(64)
            pair = sorted(
                [
                    to_signed_int64(value),
                    to_signed_int64(value ^ sum(1 << bit for bit in flipped_bits)),
                ]
            )
            fingerprints += pair
            expected += [pair] * (n_flipped <= distance)
    fingerprints_df = materialize(
        spark.createDataFrame(zip(fingerprints), "fingerprint long")
    )
    assert_same_rows(
        simhash.find_near_duplicate_edges(fingerprints_df, distance), expected
    )


@pytest.mark.parametrize("cell_bits", [8, 16, 24])
def test_each_cell_bit_adds_one_shuffled_row_per_fingerprint(
    spark, monkeypatch, shuffled, cell_bits
):
    monkeypatch.setattr(simhash, "_cell_bits", lambda *_: cell_bits)
    near_duplicates_df = spark.range(1000).selectExpr(
        "xxhash64(id DIV 2) ^ (id % 2) AS fingerprint"
    )
    assert (
        materialize(simhash.find_near_duplicate_edges(near_duplicates_df)).count()
        == 500
    )
    assert shuffled("cell") / 1000 == pytest.approx(2 + cell_bits, abs=0.5)


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = prose(20, 3000)
    documents = create_test_df(
        spark,
        make_edge_case_rows()
        + [(21, long_text + " more"), (20, long_text), (22, f"\n{long_text}")],
    )
    dropped_rows = [(2, ""), (3, " \t\n\r\v\f"), (None, None), (None, prose(5))]
    expected = (set(make_edge_case_rows()) - set(dropped_rows)) | {(20, long_text)}
    assert_same_rows(
        collect_filtered_rows(simhash.drop_near_duplicates(documents), documents),
        expected,
    )


def test_empty_input(spark):
    assert simhash.find_near_duplicate_groups(create_test_df(spark, [])).collect() == []
