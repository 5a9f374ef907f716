"""Tests that each pipeline stage removes only the records it targets. All texts are synthetic."""

import pytest

import corpus_pipeline
from lodgeflow.llm.corpus import read_table
from lodgeflow.sources.scratch import materialize
from tests.llm.support import (
    create_test_df,
    insulting,
    collect_filtered_rows,
    make_edge_case_rows,
    prose,
    tokenize,
)
from tests.support import assert_same_rows


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_inputs(documents, labels, benchmark_items):
        create_test_df(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
        create_test_df(spark, labels, "doc_id long, toxic long").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        benchmark = create_test_df(spark, benchmark_items, "item_id long, text string")
        benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_inputs


def test_each_stage_affects_only_targeted_rows(spark, folder_of):
    clean = [(doc_id, prose(doc_id)) for doc_id in range(100, 400)]
    toxic = [(doc_id, insulting(doc_id)) for doc_id in range(400, 480)]
    duplicates = [
        (500, prose(100)),
        (501, prose(9, 40_000) + " more"),
        (5, prose(5)),
        (None, prose(5)),
    ]
    duplicates += [(2, ""), (3, " \t\n\r\v\f"), (None, None)]
    contaminated = (600, f"{prose(600)} {prose(-1, 12)}")
    secret = (700, f"{prose(700)} token=made-up-1")
    rows = (
        make_edge_case_rows() + clean + toxic + duplicates[:2] + [contaminated, secret]
    )
    labels = [(doc_id, 0) for doc_id, _ in clean] + [
        (doc_id, 1) for doc_id, _ in toxic[10:]
    ]
    input_dir = folder_of(rows, labels, [(1, prose(-1, 30))])

    docs = source = read_table(spark, input_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), removed_rows in zip(
        filters, [toxic, duplicates, [contaminated], [secret]], strict=True
    ):
        docs = materialize(stage(spark, docs, input_dir))
        for row in removed_rows:
            rows.remove(row)
        rows += [(700, f"{prose(700)} [REDACTED]")] * (name == "secrets")
        assert_same_rows(collect_filtered_rows(docs, source), rows)
    packed = pack(spark, docs, input_dir).filter("piece = 0").select("doc_id", "ids")
    assert_same_rows(
        packed, [(doc_id, tokenize(text, 0)[:2048].tobytes()) for doc_id, text in rows]
    )


def test_empty_tables(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([], [], [])).collect() == []
