"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgeflow import schema
from lodgeflow.session import setting

TABLE_SCHEMAS = {
    "listing_docs": schema.DOCUMENT_LINES_SCHEMA,
    "export_files": schema.EXPORT_FILES_SCHEMA,
    "listing_elemental": schema.ELEMENTAL_SCHEMA,
    "listing_dimensions": schema.DIMENSIONS_SCHEMA,
    "listing_facts": schema.with_wrapped_amounts(schema.FACTS_SCHEMA),
    "fact_scrapes": schema.SCRAPES_SCHEMA,
    "review_feed": schema.REVIEWS_SCHEMA,
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def wrapped(text: str | None) -> dict:
    return {"$numberDecimal": text}


def listing(key: str, **fields) -> dict:
    """Build a nested listing record from flat fields, with amounts given as strings."""
    record = {}
    for field in schema.with_wrapped_amounts(schema.LISTING_SCHEMA):
        if field.dataType == schema.WRAPPED_AMOUNT:
            record[field.name] = wrapped(fields.pop(field.name, None))
        elif isinstance(field.dataType, StructType):
            record[field.name] = {
                name: fields.pop(name, None) for name in field.dataType.names
            }
        else:
            record[field.name] = fields.pop(field.name, None)
    assert not fields
    return record | {"_id": key}


def build_listing_tables(listings: Iterable[dict]) -> dict[str, list[dict]]:
    """Build the three listing tables for :func:`write_tables` from full listing records."""
    return {f"listing_{dataset}": list(listings) for dataset in schema.DATASET_SCHEMAS}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Omitted tables are empty and missing fields are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table_schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.pop(name, []), to_arrow_schema(table_schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    assert not tables
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_amenity_sets(data_dir: str) -> dict[str, set[str]]:
    """Return normalized amenities by listing ID, excluding listings that have none."""
    normalized = {
        row["_id"]: {
            (label or "").strip(" ").lower() for label in row["amenities"] or []
        }
        - {""}
        for row in read_table(data_dir, "listing_dimensions")
    }
    return {key: amenities for key, amenities in normalized.items() if amenities}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first to tolerate rounding error."""
    tuples = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(
        tuples, key=lambda r: ([repr(v) for v in r if type(v) is not float], repr(r))
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of ``sql`` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *([row.values() for row in t.to_pylist()] for t in (actual, expected))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, without truncating scan metadata."""
    with setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "10000"):
        return df._jdf.queryExecution().executedPlan().toString()


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
