"""Check that merges and upserts are idempotent."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from lodgeflow.catalog import sql_statements
from lodgeflow.plans import merging
from lodgeflow.schema import FACTS_SCHEMA
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.tables import Tables
from tests.support import assert_matches_sql, assert_same_rows, at, write_tables


def test_fact_upsert_preserves_other_fields_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    target = Table(spark, str(tmp_path))
    merging.upsert_facts(tables.facts, tables.scrapes, target)
    first_run_df = target.read()
    preserved_cols = [
        name for name in FACTS_SCHEMA.names if name not in merging.SCRAPED_FIELDS
    ]
    assert_same_rows(
        first_run_df.filter("outcome != 'inserted'").select(*preserved_cols),
        tables.facts.join(first_run_df, "_id", "left_semi").select(*preserved_cols),
    )
    merging.upsert_facts(first_run_df, tables.scrapes, target)
    assert_same_rows(target.read(), first_run_df.withColumn("outcome", F.lit("kept")))


def test_review_merge_prefers_existing_then_lowest_id_and_is_idempotent(
    spark, tmp_path
):
    review_date = at("2024-01-01")
    existing = [
        {"reviewer_id": None, "date": review_date, "comments": text}
        for text in ("first", "second")
    ]
    feed = [
        {
            "review_id": review_id,
            "listing_id": "1",
            "review_date": timestamp,
            "comments": f"feed {review_id}",
        }
        for review_id, timestamp in ((0, review_date), (9, None), (8, None))
    ]
    input_dir = write_tables(
        tmp_path / "in",
        listing_facts=[{"_id": "1", "reviews": existing}],
        review_feed=feed,
    )
    tables = Tables(spark, input_dir)
    target = Table(spark, str(tmp_path / "out"))
    merging.initialize_review_table(tables.facts, target)
    merging.merge_reviews(tables.reviews, target)
    first_run_df = target.read()
    assert_same_rows(first_run_df.select("comments"), [("first",), ("feed 8",)])
    merging.merge_reviews(tables.reviews, target)
    assert_same_rows(target.read(), first_run_df)


@pytest.mark.parametrize("repeated_keys", [[], ["1"], [None]])
def test_embedded_review_deduplication_keeps_first_occurrence(
    spark, tmp_path, repeated_keys
):
    review_date = at("2024-01-01")
    ann_review = {"reviewer_id": "ann", "date": review_date, "comments": "first"}
    bo_review = {"reviewer_id": "bo"}
    duplicate_review = ann_review | {"comments": "again"}
    facts = [
        {"_id": "1", "reviews": [ann_review, None, None, bo_review]},
        {
            "_id": "2",
            "reviews": [None, {}, ann_review, duplicate_review, {"comments": "again"}],
        },
        {"_id": None, "reviews": [ann_review]},
        {"_id": "empty", "reviews": []},
        {"_id": "without a list"},
        *({"_id": key, "reviews": [None, duplicate_review]} for key in repeated_keys),
    ]
    tables = Tables(spark, write_tables(tmp_path / "in", listing_facts=facts))
    target = Table(spark, str(tmp_path / "out"))
    merging.initialize_review_table(tables.facts, target)
    expected = [
        ("1", "ann", review_date, "first", False, 1),
        ("1", "bo", None, None, False, 4),
        ("2", None, None, None, False, 2),
        ("2", "ann", review_date, "first", False, 3),
        (None, "ann", review_date, "first", False, 1),
    ]
    assert_same_rows(target.read(), expected)


def test_feed_reviews_with_null_or_hot_keys_are_inserted_once(
    spark, split_hot_keys, tmp_path
):
    review_keys = list(
        product(["1", "", None], ["ann", "", None], [at("1970-01-01"), None])
    )
    existing_keys = review_keys[::5]
    feed = []
    expected = []
    for review_id, review_key in enumerate(review_keys):
        review = dict(zip(merging.REVIEW_KEY_COLUMNS, review_key))
        duplicates = [review | {"review_id": 100 + review_id, "comments": "later"}]
        feed += (
            duplicates * (1 if review_id % 3 else 40)
            + [review | {"review_id": review_id}] * 2
        )
        if review_key not in existing_keys:
            expected.append((*review_key, None, True, review_id))
    facts = [
        {"_id": key, "reviews": [{"reviewer_id": reviewer_id, "date": date}]}
        for key, reviewer_id, date in existing_keys
    ]
    tables = Tables(
        spark, write_tables(tmp_path / "in", listing_facts=facts, review_feed=feed)
    )
    target = Table(spark, str(tmp_path / "out"))
    merging.initialize_review_table(tables.facts, target)
    for _ in range(2):
        merging.merge_reviews(tables.reviews, target)
        assert_same_rows(target.read().filter("from_feed"), expected)


def test_refresh_handles_duplicate_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    earlier_df = tables.scrapes.filter("scrape_id < 200")
    later_df = tables.scrapes.filter("scrape_id >= 200")
    merging.refresh_price_report(tables, [later_df], str(tmp_path))
    report_df = merging.refresh_price_report(
        tables, [earlier_df, later_df], str(tmp_path)
    )
    assert_matches_sql(report_df, awkward_dir, sql_statements()["refresh_price_report"])
