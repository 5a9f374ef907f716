"""Tests for reading and splitting source documents."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from lodgeflow.errors import LodgeflowError
from lodgeflow.plans import chain, drilldowns, reports, splitting
from lodgeflow.schema import (
    DATASET_SCHEMAS,
    DOCUMENT_LINES_SCHEMA,
    ELEMENTAL_SCHEMA,
    LISTING_SCHEMA,
)
from lodgeflow.sources.tables import Tables
from tests import plain_reading as plain
from tests.plain_reading import length
from tests.support import assert_same_rows, read_table, wrapped, write_tables


def read_keyed_documents(data_dir):
    return plain.parse_keyed_documents(read_table(data_dir, "listing_docs"))


def create_document_lines_df(spark, *lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), DOCUMENT_LINES_SCHEMA)


def cut(document, field_names):
    return {name: document[name] for name in field_names if name in document} | {
        "_id": plain.key(document)
    }


def test_split_preserves_numeric_literals(spark):
    numbers = (
        f'[1e999,1.0049999999999999999e0,-0.0,{"9" * 40},0.{"1" * 40},"1e3, 2.0]",true]'
    )
    lines_df = create_document_lines_df(spark, f'{{"_id": "a", "reviews": {numbers}}}')
    facts_json = (
        splitting.describe_projection(lines_df, DATASET_SCHEMAS["facts"].names)
        .first()
        .doc
    )
    assert facts_json == f'{{"_id":"a","reviews":{numbers}}}'


def test_duplicate_key_is_quarantined_with_raw_line(spark, tmp_path):
    lines_df = create_document_lines_df(
        spark, '{"_id": 1, "name": "a"}', '{"_id": "1", "name": "b"}'
    )
    output = splitting.split_and_write(lines_df, str(tmp_path), unique_keys=True)
    assert [row.name for row in output.elemental().collect()] == ["a"]
    assert_same_rows(
        output.quarantine(), [(2, "1", "repeated", '{"_id": "1", "name": "b"}')]
    )


def test_separate_stages_summarize_every_output(spark, tmp_path):
    loft_fields = '"property_type": "Loft", "address": {"country": "C"}, "amenities": ["TV"], "price": 9'
    lines = [f'{{"_id": {key}, {loft_fields}}}' for key in (1, 2, 3, 3)] + ["{"]
    rows = [{"doc_no": doc_no, "doc": line} for doc_no, line in enumerate(lines)]
    expected_stats = {1: (1, 3, 9.0), 6: (4, 3, 0.0)}
    assert_same_rows(
        chain.query_run_stages_separately(
            spark, write_tables(tmp_path, listing_docs=rows)
        ),
        [
            *(("split", name, 3, None, None) for name in DATASET_SCHEMAS),
            ("split", "quarantine", 2, None, None),
            ("load", "collection", 3, None, None),
            *(
                ("reports", f"report_{i}", *expected_stats.get(i, (0, 0, 0.0)))
                for i in range(1, 7)
            ),
        ],
    )


def test_elemental_split(spark, data_dir):
    expected = [
        (doc_no, *plain.row(document, ELEMENTAL_SCHEMA).values())
        for doc_no, document in read_keyed_documents(data_dir)
    ]
    assert_same_rows(splitting.query_split_elemental(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "names"),
    [
        (splitting.query_split_dimensions, DATASET_SCHEMAS["dimensions"].names),
        (splitting.query_split_facts, DATASET_SCHEMAS["facts"].names),
        (drilldowns.query_stated_fees, drilldowns.FEE_FIELDS),
    ],
)
def test_projection_preserves_values_and_distinguishes_missing_from_null(
    spark, data_dir, query, names
):
    actual = {row.doc_no: row.asDict() for row in query(spark, data_dir).collect()}
    assert len(actual) == len(read_keyed_documents(data_dir))
    for doc_no, document in read_keyed_documents(data_dir):
        projected, row, host = (
            cut(document, names),
            actual[doc_no],
            document.get("host"),
        )
        expected = {
            "doc_no": doc_no,
            "_id": projected["_id"],
            "field_names": ",".join(sorted(set(projected) - {"_id"})),
            "null_count": list(projected.values()).count(None),
            "host_members": ",".join(sorted(host)) if isinstance(host, dict) else None,
            "review_entries": length(document.get("reviews")),
        }
        if "doc" in row:
            assert plain.parse_json(row.pop("doc")) == projected
        assert row == {name: expected[name] for name in row}


def test_split_distinguishes_floats_from_integers(spark):
    line = '{"_id": 1, "beds": 2.0, "bedrooms": 2, "price": 1234567890123456.78, "reviews": "1.0,"}'
    facts_json = (
        splitting.describe_projection(
            create_document_lines_df(spark, line), DATASET_SCHEMAS["facts"].names
        )
        .first()
        .doc
    )
    assert plain.parse_json(facts_json) == plain.parse_json(line) | {"_id": "1"}
    assert [type(json.loads(facts_json)[name]) for name in ("beds", "bedrooms")] == [
        float,
        int,
    ]


def test_split_output_contains_every_line_once(spark, data_dir, tmp_path):
    output = splitting.split_and_write(Tables(spark, data_dir).lines, str(tmp_path))
    valid_docs = [document for _, document in read_keyed_documents(data_dir)]
    key_count = len({plain.key(document) for document in valid_docs})
    invalid_count = len(read_table(data_dir, "listing_docs")) - len(valid_docs)
    expected_counts = [(name, len(valid_docs), key_count) for name in DATASET_SCHEMAS]
    assert_same_rows(
        output.counts(), [*expected_counts, ("quarantine", invalid_count, 0)]
    )
    assert_same_rows(
        output.elemental(),
        [plain.row(d, ELEMENTAL_SCHEMA).values() for d in valid_docs],
    )

    def to_canonical_json(document):
        return json.dumps(document, sort_keys=True, default=float)

    for name in ("dimensions", "facts"):
        files = Path(*output.folders(name)).glob("part-*")
        actual = [
            plain.parse_json(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        expected = [
            cut(document, DATASET_SCHEMAS[name].names) for document in valid_docs
        ]
        assert sorted(map(to_canonical_json, actual)) == sorted(
            map(to_canonical_json, expected)
        )


def test_split_rerun_overwrites_output(spark, tmp_path):
    splitting.split_and_write(
        create_document_lines_df(spark, '{"_id": 1}', '{"_id": 2}', "{"), str(tmp_path)
    )
    output = splitting.split_and_write(
        create_document_lines_df(spark, '{"_id": 3}'), str(tmp_path)
    )
    assert_same_rows(
        output.counts(),
        [*((name, 1, 1) for name in DATASET_SCHEMAS), ("quarantine", 0, 0)],
    )


def test_file_round_trip_does_not_change_reports(spark, data_dir, tmp_path):
    def to_table_row(document, schema):
        row = plain.row(document, schema)
        return {
            k: wrapped(str(v)) if isinstance(v, Decimal) else v for k, v in row.items()
        }

    deduplicated_docs = {
        plain.key(document): document
        for _, document in reversed(read_keyed_documents(data_dir))
    }.values()
    tables = {
        f"listing_{n}": [to_table_row(d, schema) for d in deduplicated_docs]
        for n, schema in DATASET_SCHEMAS.items()
    }
    expected_df = reports.query_run_reports(spark, write_tables(tmp_path, **tables))
    assert_same_rows(chain.query_documents_to_reports(spark, data_dir), expected_df)


def test_pipeline_can_be_rerun_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    lines_df = Tables(spark, awkward_dir).lines
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(chain, "run_all_reports", raise_interrupt)
        chain.documents_to_reports(lines_df, f"{tmp_path}/stopped")
    assert_same_rows(
        chain.documents_to_reports(lines_df, f"{tmp_path}/stopped"),
        chain.documents_to_reports(lines_df, f"{tmp_path}/unbroken"),
    )
