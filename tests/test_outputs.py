"""Test that outputs commit atomically and that written files round-trip."""

import csv
import json
from collections import Counter
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lodgeflow import errors
from lodgeflow.functions.amounts import unwrap_amounts
from lodgeflow.operators.joins import join_datasets
from lodgeflow.plans import publishing, quality
from lodgeflow.schema import ELEMENTAL_SCHEMA, FACTS_SCHEMA, LISTING_SCHEMA
from lodgeflow.session import setting
from lodgeflow.sources import scratch
from lodgeflow.sources.outputs import MANIFEST, KeyedTable, VersionedOutput, Table
from lodgeflow.sources.tables import Tables
from tests import plain_reading as plain
from tests.support import assert_same_rows, listing, build_listing_tables, write_tables


def documents(spark, *keys):
    return spark.createDataFrame([(key,) for key in keys], "_id string")


def test_reading_unwritten_output_raises(spark, tmp_path):
    with pytest.raises(errors.EmptyCollectionError):
        Table(spark, str(tmp_path)).read()


def test_compaction_preserves_upserts(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], fold_every=2), {}
    for step in range(5):
        changes = {None: step, f"only {step}": step, f"every other {step % 2}": step}
        changes_df = spark.createDataFrame(changes.items(), "key string, value int")
        assert dict(table.matching(changes_df).collect()) == {
            key: expected[key] for key in changes if key in expected
        }
        table.upsert(changes_df)
        expected |= changes
        assert dict(table.read().collect()) == expected
        assert len(table.folders("rows")) == (step + 1).bit_count()


def test_compaction_preserves_side_outputs(spark, tmp_path):
    table = Table(spark, str(tmp_path), fold_every=2, restates=["latest"])
    for key in "abcd":
        df = documents(spark, key)
        table.append(df, side=df, latest=df)
    assert len(table.commits()) == 1
    assert_same_rows(table.read_beside("side"), documents(spark, *"abcd"))
    assert_same_rows(table.read_beside("latest"), [("d",)])


def test_selective_key_lookup_avoids_full_table_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(0, 1_000_000, 1, 1))
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        matched_df = table.matching(spark.range(3))
        assert sorted(matched_df.collect()) == [(0,), (1,), (2,)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "parquet" in scan.nodeName()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 150_000


def test_materialize_writes_to_session_checkpoint_dir(spark):
    df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(errors.LodgeflowError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_round_trips_special_characters(spark, tmp_path):
    alphabet = ' \t\r\n",\\#\0aé\ufeff'
    texts = [
        "".join(chars) for size in range(5) for chars in product(alphabet, repeat=size)
    ]
    rows = [(text, text, text) for text in [None, "NULL", "\\N", *texts]]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    assert_same_rows(
        publishing.export_csv(df, VersionedOutput(spark, str(tmp_path))), rows
    )


def test_csv_export_is_portable_and_overwrites_on_rerun(spark, awkward_dir, tmp_path):
    elemental = Tables(spark, awkward_dir).elemental
    target = VersionedOutput(spark, str(tmp_path))
    for _ in range(2):
        publishing.export_csv(elemental.repartition(3), target)
    records = []
    for file in map(tmp_path.joinpath, (tmp_path / MANIFEST).read_text().split()):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == ELEMENTAL_SCHEMA.names
        records += data_rows
    assert_same_rows(records, elemental.fillna(""))


def test_each_json_file_is_an_array_of_complete_documents(spark, sample_dir, tmp_path):
    facts = unwrap_amounts(Tables(spark, sample_dir).facts)
    target = VersionedOutput(spark, str(tmp_path))
    publishing.export_extended_json(
        facts.repartition(6, F.isnull("beds")), target, 100_000
    )
    files = list(Path(*target.folders("json")).glob("part-*"))
    for file in files:
        max_line_bytes = max(map(len, file.read_bytes().splitlines()))
        assert file.stat().st_size <= 100_000 + max_line_bytes + len("[\n\n]\n")
    exported = [
        plain.row(item, FACTS_SCHEMA)
        for file in files
        for item in json.loads(file.read_bytes())
    ]

    def normalize(row):
        text = json.dumps(
            row, default=lambda value: str(value)[:23].removesuffix(".000")
        )
        return (text,)

    assert_same_rows(
        map(normalize, exported), [normalize(r.asDict(True)) for r in facts.collect()]
    )


def test_published_listings_are_complete_and_partitioned_by_country(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    target = VersionedOutput(spark, str(tmp_path))
    for _ in range(2):
        publishing.publish_listings(
            tables.elemental, tables.dimensions, tables.facts, target
        )
    joined_df = join_datasets(
        [tables.elemental, tables.dimensions, unwrap_amounts(tables.facts)]
    )
    assert publishing.read_listings(target).columns == LISTING_SCHEMA.names
    assert_same_rows(publishing.read_listings(target), joined_df)
    for country in ("España", "a/b=c", ""):
        country_df = publishing.read_listings(target, country)
        assert_same_rows(
            country_df, joined_df.filter(F.col("address.country") == country)
        )

    # Corrupt another country's files to verify that partition pruning skips them.
    for file in Path(*target.folders("listings")).glob(
        "country_folder=Portugal*/part-*"
    ):
        file.write_bytes(b"spoiled")
    assert publishing.read_listings(target, "España").collect()


def test_publishing_matches_plain_join_for_duplicate_null_and_missing_keys(
    spark, tmp_path
):
    rows = [
        listing("twice", name="same", country="Spain"),
        listing("twice", name="same", country="Spain"),
        listing("moved", name="old", country="Spain", price="1"),
        listing("moved", name="new", country="Peru", price="2"),
        listing(None, country="Peru"),
        listing("", country=""),
        listing("nowhere") | {"address": None},
    ]
    rows_by_table = build_listing_tables(rows)
    rows_by_table["listing_dimensions"].append(
        listing("without facts", country="Chile")
    )
    tables = Tables(spark, write_tables(tmp_path / "in", **rows_by_table))
    target = VersionedOutput(spark, str(tmp_path / "out"))
    publishing.publish_listings(
        tables.elemental, tables.dimensions, tables.facts, target
    )
    joined_df = join_datasets(
        [tables.elemental, tables.dimensions, unwrap_amounts(tables.facts)]
    )
    assert joined_df.count() == 8 + 8 + 2
    assert_same_rows(publishing.read_listings(target), joined_df)


def test_publishing_balances_skewed_countries_and_limits_small_files(spark, tmp_path):
    rows = [
        listing(str(i), country="Large" if i % 3 else f"{i % 10}") for i in range(9000)
    ]
    tables = Tables(spark, write_tables(tmp_path / "in", **build_listing_tables(rows)))
    target = VersionedOutput(spark, str(tmp_path / "out"))
    with setting(spark, "spark.sql.shuffle.partitions", "6"):
        publishing.publish_listings(
            tables.elemental, tables.dimensions, tables.facts, target
        )
    files_by_country = Counter()
    rows_by_task = Counter()
    for file in Path(*target.folders("listings")).glob("*/part-*"):
        assert pq.read_schema(file).names == LISTING_SCHEMA.names
        files_by_country[file.parent.name] += 1
        rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert all(
        count <= 2 for name, count in files_by_country.items() if "Large" not in name
    )
    assert rows_by_task.total() == 9000 and max(rows_by_task.values()) < 1.1 * 9000 / 6


def test_every_fact_is_either_valid_or_quarantined(spark, awkward_dir, tmp_path):
    facts = Tables(spark, awkward_dir).facts
    target = Table(spark, str(tmp_path))
    quality.validate_facts(facts, target)
    quarantined = target.read_beside("quarantine").drop("broken_rules")
    assert_same_rows(target.read().unionByName(quarantined), facts)
