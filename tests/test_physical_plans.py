"""Test the physical plan properties that determine how jobs scale."""

import re

import pyarrow.parquet as pq
import pytest

from lodgeflow.catalog import all_queries
from lodgeflow.plans import reports
from lodgeflow.plans.splitting import SplitOutput
from lodgeflow.session import setting
from lodgeflow.sources.bucketed import store_bucketed
from lodgeflow.sources.tables import Tables
from tests.support import assert_same_rows, at, get_physical_plan, write_tables

QUERIES = all_queries()


@pytest.fixture
def plan(spark, sample_dir):
    """Yield a function that returns a query's physical plan with auto-broadcast disabled."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "run_reports",
        "price_at_review",
        "monthly_reviews_by_market",
        "also_reviewed_listings",
        "amenity_pairs",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(plan, name):
    assert not re.search("Python|Arrow|Cartesian|Broadcast|ExistingRDD", plan(name))


def test_price_report_prunes_unused_columns(plan):
    read_fields = re.findall(
        r"ReadSchema: struct<_id:string,(.*)>", plan("avg_price_by_type_country")
    )
    assert set(read_fields) == {
        "property_type:string",
        "address:struct<country:string>",
        "price:struct<$numberDecimal:string>",
    }


def test_nested_filters_are_pushed_down_and_top_n_avoids_global_sort(plan):
    plan_text = plan("top_reviewed_listings")
    assert "GreaterThan(review_scores.review_scores_rating,80)" in plan_text
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_amenity_coverage_uses_single_scan(plan):
    assert plan("amenity_coverage").count("FileScan") == 1


@pytest.mark.parametrize("name", ["top_reviewed_per_market", "cheapest_stays"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize("name", ["split_facts"])
def test_json_is_parsed_once(plan, name):
    assert (
        len(
            re.findall(
                r"parseJson|from_json\(ArrayType\(ArrayType\(Variant", plan(name)
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["guest_cohorts", "review_pace_by_listing", "price_at_review"]
)
def test_comments_column_is_pruned_when_unused(plan, name):
    assert not re.search(r"ReadSchema: .*comments", plan(name))


def test_multi_file_collection_is_split_without_a_shuffle(spark, sample_dir, tmp_path):
    lines = Tables(spark, sample_dir).lines.repartition(
        spark.sparkContext.defaultParallelism
    )
    lines.write.parquet(f"{tmp_path}/listing_docs.parquet")
    split_df = SplitOutput(spark, f"{tmp_path}/split").split(
        Tables(spark, tmp_path).lines
    )
    assert "Exchange" not in get_physical_plan(split_df)


def test_file_with_many_row_groups_preserves_input_partitions(
    spark, sample_dir, tmp_path
):
    lines = pq.read_table(f"{sample_dir}/listing_docs.parquet")
    pq.write_table(lines, tmp_path / "listing_docs.parquet", row_group_size=5)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        facts = QUERIES["split_facts"](spark, str(tmp_path))
        assert "Exchange" not in get_physical_plan(facts)
        assert facts.rdd.getNumPartitions() > 50


def test_field_profile_scans_each_dataset_once(plan):
    assert plan("profile_report_fields").count("FileScan") == 3


def test_bucketed_datasets_join_without_a_shuffle(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    bucketed = store_bucketed(tables, "bucketed", buckets=4)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "Exchange" not in get_physical_plan(bucketed.listings())
        assert_same_rows(
            reports.avg_price_by_type_country(bucketed.listings()),
            reports.avg_price_by_type_country(tables.listings()),
        )


def test_publishing_shuffles_descriptions_once(spark, sample_dir, shuffled):
    QUERIES["publish_listing_table"](spark, sample_dir)
    assert shuffled("description") == Tables(spark, sample_dir).dimensions.count()


def test_feed_comments_are_shuffled_once_with_hot_keys_pre_aggregated(
    spark, tmp_path, split_hot_keys, shuffled
):
    review = {"listing_id": "1", "review_date": at("2024-01-01")}
    feed = [review | {"review_id": i, "reviewer_id": str(i)} for i in range(100)]
    facts = [{"_id": "1", "reviews": [{"reviewer_id": None}]}]
    input_dir = write_tables(
        tmp_path, listing_facts=facts, review_feed=feed + feed[:1] * 100
    )
    QUERIES["merge_feed_reviews"](spark, input_dir)
    assert shuffled("comments") == 99 + 2


def test_only_documents_with_duplicate_reviews_are_shuffled(spark, tmp_path, shuffled):
    reviews = [{"reviewer_id": guest} for guest in ("ann", "bo", "cy")]
    facts = [{"_id": str(i), "reviews": reviews * (1 if i else 2)} for i in range(20)]
    QUERIES["merge_feed_reviews"](spark, write_tables(tmp_path, listing_facts=facts))
    assert shuffled("comments") == 3
