"""Data quality checks: key reconciliation, column profiling, and fact validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lodgeflow.functions.amounts import unwrap_amount
from lodgeflow.functions.text import matching_condition_names
from lodgeflow.operators.shaping import flatten, union_by_name
from lodgeflow.plans.reports import REPORT_FIELDS
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import new_scratch_path
from lodgeflow.sources.tables import Tables

# Maps each rule name to a SQL predicate that is true when a fact document violates it.
# ``amount`` is the decoded price. Null inputs are not violations.
FACT_RULES = {
    "price_unreadable": "price.`$numberDecimal` IS NOT NULL AND amount IS NULL",
    "price_not_positive": "amount <= 0",
    "availability_range": "availability.availability_365 NOT BETWEEN 0 AND 365",
    "rating_range": "review_scores.review_scores_rating NOT BETWEEN 0 AND 100",
    "review_dates_reversed": "first_review > last_review",
    "review_count_mismatch": "number_of_reviews != array_size(reviews)",
}


def find_unmatched_keys(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return keys missing from at least one dataset, which an inner join would silently drop."""
    keys = union_by_name(
        df.select("_id", F.lit(name).alias("found")) for name, df in datasets.items()
    )
    return (
        keys.groupBy("_id")
        .agg(
            *(
                F.bool_or(F.col("found") == name).alias(f"in_{name}")
                for name in datasets
            )
        )
        .filter(" OR ".join(f"NOT in_{name}" for name in datasets))
    )


def profile_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null, empty and exact distinct counts for each column in a single scan.

    For array columns, empty means zero-length and the distinct count is over the elements.
    """

    def build_stack_args(name: str) -> str:
        if isinstance(df.schema[name].dataType, ArrayType):
            return f"'{name}', array_size({name}) = 0, CAST({name} AS array<string>)"
        return f"'{name}', string({name}) = '', CAST(array({name}) AS array<string>)"

    unpivot_expr = f"stack({len(columns)}, {', '.join(map(build_stack_args, columns))}) AS (field_name, is_empty, values)"
    return (
        df.selectExpr(unpivot_expr)
        .selectExpr(
            "field_name", "is_empty", "posexplode_outer(values) AS (place, value)"
        )
        .groupBy("field_name")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS row_count"),
            F.count_if(F.isnull("is_empty")).alias("null_count"),
            F.count_if("is_empty").alias("empty_count"),
            F.count_distinct("value").alias("distinct_count"),
        )
        .join(_create_field_names_df(df.sparkSession, columns), "field_name", "right")
        .fillna(0)
    )


def _create_field_names_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(names))).alias("field_name")
    )


def validate_facts(facts: DataFrame, target: Table) -> DataFrame:
    """Write valid facts to ``target``, quarantine the rest, and return one row per violation.

    Both outputs are written in one commit, and every document goes to exactly one of them.
    """
    violations = matching_condition_names(
        {name: F.expr(rule) for name, rule in FACT_RULES.items()}
    )
    checked_facts = facts.withColumn("amount", unwrap_amount("price")).select(
        *facts.columns, violations.alias("broken_rules")
    )
    target.replace(
        checked_facts.filter("size(broken_rules) = 0").drop("broken_rules"),
        quarantine=checked_facts.filter("size(broken_rules) > 0"),
    )
    quarantined = target.read_beside("quarantine")
    return quarantined.select("_id", F.explode("broken_rules").alias("rule_name"))


def query_reconcile_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings dropped from reports because their key is missing from a dataset."""
    return find_unmatched_keys(Tables(spark, data_dir).datasets())


def query_profile_report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields used by the reports. Price is profiled as its raw string."""
    tables = Tables(spark, data_dir)
    facts = tables.facts.selectExpr(
        "price.`$numberDecimal` AS price",
        "number_of_reviews",
        "availability",
        "review_scores",
    )
    datasets = {
        "elemental": tables.elemental,
        "facts": facts,
        "dimensions": tables.dimensions,
    }
    return union_by_name(
        profile_fields(flatten(datasets[name]), REPORT_FIELDS[name])
        for name in datasets
    )


def query_validate_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate fact documents, quarantine invalid ones, and return the rule violations."""
    output = Table(spark, target or new_scratch_path(spark, "facts"))
    return validate_facts(Tables(spark, data_dir).facts, output)
