"""Tests for reading, validating, loading and merging export files."""

import logging
from collections import Counter

import pytest
from lodgeflow.plans import merging
from lodgeflow.schema import (
    DATASET_SCHEMAS,
    DIMENSIONS_SCHEMA,
    EXPORT_FILES_SCHEMA,
    FACTS_SCHEMA,
)
from lodgeflow.sources.deliveries import read_export_files
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.tables import Tables
from tests import plain_reading as plain
from tests.plain_reading import get_value_at_path, length
from tests.support import assert_same_rows, read_table


@pytest.fixture
def files(data_dir):
    return read_table(data_dir, "export_files")


def filter_by_dataset(files, *datasets):
    return [file for file in files if file["dataset"] in datasets]


def get_first_records_by_key(files, dataset):
    return {
        plain.key(record): record
        for record in reversed(plain.parse_exported_records(files, dataset))
    }


def get_latest_dimensions(files):
    return {
        plain.key(d): plain.row(d, DIMENSIONS_SCHEMA)
        for d in plain.parse_exported_records(files, "dimensions")
    }


def expected_fact_audit(files):
    for file in filter_by_dataset(files, "facts"):
        status = "rejected" if plain.array_file(file["body"]) is None else "loaded"
        yield file["file_id"], status, len(
            plain.parse_exported_records([file], "facts")
        )


def test_dimension_upsert(spark, data_dir, files, tmp_path):
    existing = {row["_id"]: row for row in read_table(data_dir, "listing_dimensions")}
    updates = get_latest_dimensions(files)
    expected = [
        (
            key,
            (
                "kept"
                if key not in updates
                else "replaced" if key in existing else "inserted"
            ),
            row["cancellation_policy"],
            get_value_at_path(row, "host", "host_name"),
            get_value_at_path(row, "address", "market"),
            length(row["amenities"]),
        )
        for key, row in (existing | updates).items()
    ]
    assert_same_rows(merging.query_upsert_dimension_export(spark, data_dir), expected)

    tables = Tables(spark, data_dir)
    target = Table(spark, str(tmp_path))
    merging.upsert_dimensions(tables.dimensions, tables.exports, target)
    merging.upsert_dimensions(target.read(), tables.exports, target)
    rows = target.read().drop("outcome").collect()
    assert {
        row["_id"]: row.asDict(recursive=True) for row in rows
    } == existing | updates
    reason_counts = Counter(
        row.reason for row in target.read_beside("quarantine").collect()
    )
    parsed_files = [
        plain.array_file(file["body"])
        for file in filter_by_dataset(files, "dimensions")
    ]
    assert reason_counts["malformed_file"] == parsed_files.count(None)
    assert reason_counts["no_key"] == sum(
        not plain.key(d) for records in parsed_files for d in records or []
    )
