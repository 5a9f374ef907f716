"""Test the six reports, including row order, on twelve listings that cover their edge cases."""

import dataclasses

import pytest

from lodgeflow.plans import reports, views
from lodgeflow.schema import DIMENSIONS_SCHEMA
from lodgeflow.sources.tables import Tables
from tests.support import assert_same_rows, wrapped, write_tables

# ID, name, property type, country, market, price, available days, review count and rating.
LISTING_ROWS = [
    ("007", 'Say "hi", loft', "Apartment", "Portugal", "Porto", "80.00", 365, 50, 95),
    ("7", "two\nlines", "Apartment", "Portugal", "Porto", "100.00", 0, 50, 81),
    ("a3", "São Bento 海景", "Apartment", "Portugal", "Porto", "120.50", 100, 99, 80),
    ("4", "Four", "Apartment", "Portugal", "Porto", None, 200, 10, 100),
    ("5", "Five", "House", "Portugal", "Porto", "300.00", 36, 0, None),
    ("6", "Six", "House", "Spain", "Barcelona", "10.00", 10, None, 99),
    ("8", "Eight", "House", "Spain", "Barcelona", "10.00", 20, 5, 90),
    ("9", None, "House", "Spain", "Barcelona", "10.01", 30, 7, 85),
    ("10", "Ten", None, "Spain", "Barcelona", "55.00", 40, 1, 70),
    ("11", "Eleven", "Loft", "", "", "60.00", None, 3, 88),
    ("12", "Twelve", "Loft", None, None, "70.00", 50, 2, 91),
    ("13", "Thirteen", "Loft", "Turkey", "Istanbul", "90.00", 60, 4, None),
]

# Cancellation policy, host and amenities for each entry in LISTING_ROWS.
LISTING_DETAILS = [
    ("flexible", ("h1", "Ana", True, 4), ["Wifi", "Breakfast", "Cable TV"]),
    ("Flexible", ("h1", "Ana", True, 4), ["Internet", "Breakfast", "TV"]),
    ("super_lenient_60", ("h2", "Ana", True, 4), ["Pocket wifi"]),
    ("moderate", ("h3", "Bo", True, 3), []),
    ("strict", ("h4", "Cy", False, 10), None),
    ("flexible", ("h2", "Ana", True, 4), ["Cable TV"]),
    ("flexible", ("h5", "", True, 9), ["CCTV", None]),
    ("flexible", ("h6", "Di", True, 6), ["Breakfast table"]),
    ("flexible", ("h7", "Ed", True, None), ["Kitchen"]),
    ("flexible", ("h6", "Di", True, 6), ["WIFI"]),
    ("flexible", ("h8", "Flo", True, 5), ["Television"]),
    ("flexible", ("h9", "Gus", None, 8), [None]),
]

EXPECTED_RESULTS = {
    reports.query_avg_price_by_type_country: [
        ("Apartment", "Portugal", 3, 100.17),
        ("House", "Spain", 3, 10.0),
    ],
    reports.query_avg_availability_by_market: [("Porto", 5, 140.2)],
    reports.query_top_reviewed_listings: [
        ('Say "hi", loft', "Porto", 50, 95, 80.0),
        ("two\nlines", "Porto", 50, 81, 100.0),
        ("Four", "Porto", 10, 100, None),
        (None, "Barcelona", 7, 85, 10.01),
        ("Eight", "Barcelona", 5, 90, 10.0),
        ("Eleven", "", 3, 88, 60.0),
        ("Twelve", None, 2, 91, 70.0),
    ],
    reports.query_flexible_policy_share: [("Barcelona", 4, 57.14), ("Porto", 3, 42.86)],
    reports.query_multi_listing_superhosts: [
        ("Di", 6, 2, "|Barcelona", True),
        ("Flo", 5, 0, "", True),
        ("Ana", 4, 2, "Barcelona|Porto", True),
    ],
    reports.query_amenity_coverage: [
        ("all_three", 2),
        ("wifi", 4),
        ("breakfast", 3),
        ("cable_tv", 5),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    listings = [
        {
            "_id": key,
            "name": name,
            "property_type": property_type,
            "address": {"country": country, "market": market},
            "price": wrapped(price),
            "availability": {"availability_365": days},
            "number_of_reviews": count,
            "review_scores": {"review_scores_rating": rating},
        }
        for key, name, property_type, country, market, price, days, count, rating in LISTING_ROWS
    ]
    for listing, (policy, host, amenities) in zip(listings, LISTING_DETAILS):
        host = dict(zip(DIMENSIONS_SCHEMA["host"].dataType.names, host))
        listing.update(cancellation_policy=policy, host=host, amenities=amenities)
    table_names = ("listing_elemental", "listing_dimensions", "listing_facts")
    return write_tables(
        tmp_path_factory.mktemp("edges"), **dict.fromkeys(table_names, listings)
    )


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_report_rows_and_order(spark, folder, query):
    expected = [
        (row_no, *row) for row_no, row in enumerate(EXPECTED_RESULTS[query], start=1)
    ]
    assert query(spark, folder).collect() == expected


def test_combined_run_matches_individual_reports(spark, data_dir):
    projections = [
        lambda r: (f"{r.property_type}|{r.country}", r.listing_count, r.avg_price),
        lambda r: (r.market, r.listing_count, r.avg_availability),
        lambda r: (r.name, r.review_count, r.price),
        lambda r: (r.market, r.listing_count, r.pct_of_total),
        lambda r: (r.host_name, r.declared_listings, float(r.market_count)),
        lambda r: (r.category, r.listing_count, None),
    ]
    expected = [
        (report_no, row.row_no, *project(row))
        for report_no, (query, project) in enumerate(
            zip(EXPECTED_RESULTS, projections), start=1
        )
        for row in query(spark, data_dir).collect()
    ]
    assert_same_rows(reports.query_run_reports(spark, data_dir), expected)


def test_unknown_report_number_does_not_stop_later_reports(spark, folder):
    assert reports.query_run_report_by_number(spark, folder).collect() == [
        (3, "done", 7, 127),
        (7, "not_implemented", None, None),
        (6, "done", 4, 14),
    ]


def test_only_requested_reports_run_and_errors_propagate(spark, folder, monkeypatch):
    failing_report = dataclasses.replace(
        reports.REPORTS[4], build=lambda listings: 1 / 0
    )
    monkeypatch.setitem(reports.REPORTS, 4, failing_report)
    only_dimensions = {"dimensions": Tables(spark, folder).flat("dimensions")}
    assert reports.run_reports_by_number(only_dimensions, [5]).first().status == "done"
    with pytest.raises(ZeroDivisionError):
        reports.query_run_reports(spark, folder)


def test_run_sql_exposes_views_and_binds_parameters(spark, folder):
    sql = """
        SELECT e.name, f.price.`$numberDecimal`, double(l.price), d.address.market
        FROM listings l JOIN listing_elemental e USING (_id) JOIN listing_facts f USING (_id)
        JOIN listing_dimensions d USING (_id) WHERE _id = :key
    """
    result = views.run_sql(Tables(spark, folder), sql, key="5")
    assert result.collect() == [("Five", "300.00", 300.0, "Porto")]
