"""Tests for chaining corpus commands through their outputs. All texts and the secret are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from lodgeflow.llm.cli import main
from lodgeflow.llm.token_files import read_token_files
from lodgeflow.llm.tokenizing import default_tokenizer_path
from tests.llm.support import create_test_df, insulting, prose, tokenize
from tests.support import assert_same_rows


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, rows, schema="doc_id long, text string"):
        create_test_df(spark, rows, schema).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, source, *options):
        main([name, "--source", source, "--target", f"{tmp_path}/{name}", *options])
        return f"{tmp_path}/{name}"

    return run_command


def test_chained_commands_produce_packed_sequences(spark, table, run):
    clean = [(doc_id, prose(doc_id)) for doc_id in range(200)]
    toxic = [(doc_id, insulting(doc_id)) for doc_id in range(200, 260)]
    extra = [(300, prose(0)), (301, prose(301)), (302, "token=made-up-1")]
    label_rows = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean + toxic]
    labels = table("labels", label_rows, "doc_id long, toxic long")
    benchmark = table("benchmark", [(1, prose(301, 12))], "item_id long, text string")

    filtered_path = run(
        "drop-toxic", table("documents", clean + toxic + extra), "--labels", labels
    )
    filtered_path = run(
        "decontaminate",
        run("drop-near-duplicates", filtered_path),
        "--benchmark",
        benchmark,
    )
    filtered_path = run(
        "redact-secrets", filtered_path, "--ledger", f"{filtered_path}-ledger"
    )
    expected = clean + [(302, "[REDACTED]")]
    assert_same_rows(
        spark.read.parquet(filtered_path).select("doc_id", "text"), expected
    )

    packed_path = run(
        "pack",
        filtered_path,
        "--tokenizer",
        default_tokenizer_path(),
        "--capacity",
        "512",
    )
    sequences = spark.read.parquet(f"{packed_path}/sequences").collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == [
        doc_id for doc_id, _ in expected
    ]
    assert max(len(row.ids) for row in sequences) <= 4 * 512


def test_writes_reports_and_token_files(spark, table, run):
    rows = [(1, prose(1)), (2, prose(1)), (3, None)]
    source = table("documents", rows)
    for command, expr, expected in [
        ("remove-repeats", "size(spans)", [0, 1, 0]),
        ("scan-licenses", "license", ["unknown"] * 3),
        ("judge-quality", "kept", [True, True, False]),
    ]:
        actual = spark.read.parquet(run(command, source)).selectExpr("doc_id", expr)
        assert_same_rows(actual, enumerate(expected, 1))
    target = run("write-tokens", source, "--tokenizer", default_tokenizer_path())
    tokens = read_token_files(spark, target)
    expected = [(doc_id, tokenize(text, 1).tobytes()) for doc_id, text in rows]
    assert_same_rows(tokens.select("doc_id", "ids"), expected)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("judge-quality", source)


def test_pages_are_archived_and_extracted(spark, table, run):
    rows = [(1, "http://a/", "<p>"), (2, "http://b/", "<p>")]
    pages = table("pages", rows, "page_id long, url string, html string")
    actual = spark.read.parquet(run("extract", run("archive", pages)))
    expected = [(1, 2, b"<p>"), (2, None, b"<p>")]
    assert_same_rows(actual.select("page_id", "refers_to", "payload"), expected)
