"""Tests for amount parsing, rounding and the Extended JSON round trip."""

import json
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgeflow.functions import extended_json
from lodgeflow.functions.amounts import parse_amount_sql, rounded_ratio
from lodgeflow.schema import FACTS_SCHEMA, select_fields
from lodgeflow.session import setting
from lodgeflow.sources.json_files import (
    parse_lines,
    parse_stored_documents,
    decode_documents,
)
from tests import plain_reading as plain
from tests.support import assert_same_rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

AMOUNT_CASES = {
    "1.5E+2": "150.00",
    "  1.005 ": "1.01",
    "-1.005": "-1.01",
    "+.5": "0.50",
    "5.": "5.00",
    "0.004" + "9" * 60: "0.00",
    "0e99": "0.00",
    "1E-999999999": "0.00",
    "9999999999999999.99": "9999999999999999.99",
    **dict.fromkeys(
        ["9999999999999999.995", "1e16", "1E+999999999", "", ".", "1e", "1,250.00"]
    ),
    **dict.fromkeys(["NaN", "Infinity", "\t1", "1\n", "1 2", "1d", "0x10", "１", None]),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_amount_strings(spark, ansi):
    df = spark.createDataFrame([(text,) for text in AMOUNT_CASES], "text string")
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert (
            dict(df.selectExpr("text", f"string({parse_amount_sql('text')})").collect())
            == AMOUNT_CASES
        )


@few_examples
@given(st.lists(st.text("0123456789.+-eE ", max_size=7), min_size=100, max_size=200))
def test_amount_parsing_matches_reference_implementation(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    expected = [(text, plain.amount(text)) for text in texts]
    assert_same_rows(df.selectExpr("text", parse_amount_sql("text")), expected)


def test_ratios_round_half_up_exactly_once(spark):
    cases = [
        ("2.01", 2),
        ("-2.01", 2),
        ("0.01", 3),
        ("4999999999999.99", 10**15),
        ("0.00", 7),
    ]
    df = spark.createDataFrame(
        [(Decimal(a), b) for a, b in cases], "a decimal(28,2), b long"
    )
    for a, b, ratio in df.select("*", rounded_ratio("a", "b")).collect():
        assert ratio == float((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert df.select(rounded_ratio("a", "0")).distinct().first() == (None,)


millisecond_datetimes = st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1)).map(
    lambda dt: dt.replace(microsecond=dt.microsecond // 1000 * 1000)
)
optional_time = st.none() | millisecond_datetimes
optional_text = st.none() | st.text()
fact_rows = st.tuples(
    st.text(min_size=1),
    st.none() | st.decimals(-(10**15), 10**15, places=2),
    optional_time,
    st.none() | st.tuples(st.none() | st.integers(-(2**31), 2**31 - 1)),
    st.none()
    | st.lists(st.none() | st.tuples(optional_text, optional_time, optional_text)),
)


@few_examples
@given(st.lists(fact_rows, min_size=10, max_size=20))
def test_encode_decode_round_trip(spark, rows):
    schema = select_fields(
        FACTS_SCHEMA, "_id", "price", "last_scraped", "availability", "reviews"
    )
    facts_df = spark.createDataFrame(rows, schema)
    encoded_df = facts_df.select(extended_json.encode(schema).alias("doc"))
    assert_same_rows(
        decode_documents(parse_stored_documents(encoded_df), schema), facts_df
    )


def test_encoding_wraps_values_and_omits_null_fields(spark):
    df = spark.sql("""
        SELECT 'São 海景' AS name, CAST(150 AS decimal(18,2)) AS price,
               CAST(NULL AS decimal(18,2)) AS fee, TIMESTAMP '2024-01-01 00:00:00+02:00' AS zoned,
               array(NULL, TIMESTAMP_NTZ '1969-12-31 23:59:59.999999') AS times
    """)
    assert df.select(extended_json.encode(df.schema)).first()[0] == (
        '{"name":"São 海景","price":{"$numberDecimal":"150.00"},'
        '"zoned":{"$date":"2023-12-31T22:00:00.000Z"},'
        '"times":[null,{"$date":"1969-12-31T23:59:59.999Z"}]}'
    )


scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.text('."\\0 ,e')
    | st.floats(-1e9, 1e9)
)
short_lists = st.lists(scalars, max_size=4)
names = st.text("a.", max_size=3)
json_values = scalars | st.dictionaries(names, scalars | short_lists, max_size=3)


@few_examples
@given(st.lists(json_values, min_size=20, max_size=40))
def test_parsing_preserves_values_and_numeric_types(spark, values):
    lines_df = spark.createDataFrame(
        [(json.dumps({"v": value}),) for value in values], "doc string"
    )

    def parse_with_tagged_floats(text):
        return json.loads(
            text, parse_float=lambda literal: ("fraction", float(literal))
        )

    serialized_col = extended_json.to_json_document(F.col("document"))
    for original, serialized in (
        parse_lines(lines_df).select("doc", serialized_col).collect()
    ):
        assert parse_with_tagged_floats(serialized) == parse_with_tagged_floats(
            original
        )
