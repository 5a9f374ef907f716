"""Test benchmark overlap detection against SQL and brute-force references."""

import random

import duckdb

from lodgeflow.llm import decontamination
from tests.llm import plain
from tests.llm.support import (
    create_test_df,
    collect_filtered_rows,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows, get_physical_plan

BENCHMARK_ITEMS = [
    (10, prose(5)[20:200].upper()),
    (9, prose(5)),
    (9, prose(6, 14)),
    (3, "one!"),
    (4, None),
    (5, "..."),
    (None, prose(7, 30)),
    (6, "na " * 12),
    (7, prose(60, 9) + " unseen"),
    (8, prose(9, 39_000)[-300:]),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_test_df(spark, items, "item_id long, text string")


def random_texts(seed, count, word_limit):
    rng = random.Random(seed)
    return [
        (i, " ".join(rng.choices("abc", k=rng.randrange(word_limit))))
        for i in range(count)
    ]


def test_sample_documents_match_sql_reference(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    expected = connection.sql(decontamination.BENCHMARK_OVERLAP_SQL).fetchall()
    actual = decontamination.query_benchmark_overlap(spark, sample_dir)
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        actual
    )
    assert_same_rows(actual, expected)


def test_edge_case_documents_and_items_match_reference(spark):
    actual = decontamination.compute_benchmark_overlap(
        create_test_df(spark, make_edge_case_rows()), benchmark(spark)
    )
    assert_same_rows(
        actual.drop("matches"),
        plain.benchmark_overlap(make_edge_case_rows(), BENCHMARK_ITEMS),
    )


def test_dense_matches_across_shards_and_item_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_BLOCK_BYTES", 30)
    rows = random_texts(1, 60, 40)
    items = random_texts(2, 12, 12)
    actual = decontamination.compute_benchmark_overlap(
        create_test_df(spark, rows), benchmark(spark, items), 5, 200
    )
    assert_same_rows(actual.drop("matches"), plain.benchmark_overlap(rows, items, 5))


def test_reports_maximal_matches_with_offsets(spark):
    documents = create_test_df(spark, [(1, "x a b c d x x c d e f")])
    actual = decontamination.compute_benchmark_overlap(
        documents, benchmark(spark, [(1, "a b c d e")]), 3
    )
    assert actual.first().matches == [(1, 4), (7, 3)]


def test_matches_long_item_in_full(spark):
    documents = create_test_df(spark, [(1, "before " + prose(1, 20_000))])
    actual = decontamination.compute_benchmark_overlap(
        documents, benchmark(spark, [(7, prose(1, 20_000))])
    )
    assert actual.collect() == [(1, 20_001, 20_000, ["7"], [(1, 20_000)])]


def test_finds_longest_match_per_item_across_shards(spark):
    rows = random_texts(3, 30, 25)[::-1]
    items = random_texts(4, 15, 14) + [(99, "unseen")]
    expected = []
    for item_id, item in items:
        neg_length, *location = min(
            (
                -plain.common_prefix_length(
                    item.split()[item_pos:], text.split()[doc_pos:]
                ),
                item_pos,
                doc_id,
                doc_pos,
            )
            for doc_id, text in rows
            for item_pos in range(14)
            for doc_pos in range(25)
        )
        expected += [(item_id, -neg_length, *location)] * bool(neg_length)
    actual = decontamination.find_longest_matches(
        create_test_df(spark, rows), benchmark(spark, items), 150
    )
    assert_same_rows(actual, expected)


def test_drops_only_contaminated_rows(spark):
    documents = create_test_df(spark, make_edge_case_rows())
    overlaps = plain.benchmark_overlap(make_edge_case_rows(), BENCHMARK_ITEMS)
    actual = collect_filtered_rows(
        decontamination.drop_contaminated(documents, benchmark(spark)), documents
    )
    assert_same_rows(
        actual,
        [
            row
            for row, overlap in zip(make_edge_case_rows(), overlaps)
            if not overlap[2]
        ],
    )


def test_empty_tables(spark):
    assert (
        decontamination.compute_benchmark_overlap(
            create_test_df(spark, []), benchmark(spark)
        ).collect()
        == []
    )
    filtered_df = decontamination.drop_contaminated(
        create_test_df(spark, make_edge_case_rows()), benchmark(spark, [])
    )
    assert filtered_df.count() == len(make_edge_case_rows())
    null_text_df = create_test_df(spark, [(1, None)])
    assert (
        decontamination.find_longest_matches(null_text_df, benchmark(spark)).collect()
        == []
    )
