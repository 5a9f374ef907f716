"""Test every drilldown on seven synthetic listings against hand-computed results."""

from decimal import Decimal

import pytest

from lodgeflow.catalog import all_queries
from tests.support import assert_same_rows, listing, build_listing_tables, write_tables

HOST_ANA = {
    "host_id": "1",
    "host_name": "Ana",
    "host_is_superhost": True,
    "host_listings_count": 4,
}
LOCATION_PORTO = {"country": "PT", "market": "Porto"}
LISTINGS = [
    listing(
        "a",
        **HOST_ANA,
        **LOCATION_PORTO,
        name="Napier Loft",
        listing_url="u",
        property_type="Loft",
        room_type="Room",
        cancellation_policy="FLEXIBLE",
        amenities=["Wifi", "CCTV"],
        price="10.005",
        accommodates=2,
        availability_365=365,
        review_scores_rating=81,
        number_of_reviews=0,
    ),
    listing(
        "b",
        **HOST_ANA,
        country="PT",
        market="Faro",
        room_type="Room",
        cancellation_policy="strict_14",
        amenities=[],
        price="1,250.00",
        accommodates=0,
        availability_365=1,
        review_scores_rating=80,
        number_of_reviews=9,
    ),
    listing("c", country="PT", market="", host_name="", cancellation_policy="Moderate"),
    *(listing(key, **LOCATION_PORTO) for key in "defg"),
]
PRICE = Decimal("10.01")
NULL_HOST = (None, None, None, None)


def make_rows_for_keys(*values, keys="cdefg"):
    return [(key, *values) for key in keys]


HOST_LOCATION_ROWS = [
    ("a", "1", "Ana", True, 4, "PT", "Porto"),
    ("b", "1", "Ana", True, 4, "PT", "Faro"),
    ("c", None, "", None, None, "PT", ""),
    *make_rows_for_keys(*NULL_HOST, "PT", "Porto", keys="defg"),
]
EXPECTED_RESULTS = {
    "dataset_sizes": [("elemental", 7), ("dimensions", 7), ("facts", 7)],
    "listing_directory": [
        ("listing", "a", "Napier Loft", "u"),
        *(("listing", key, None, None) for key in "bcdefg"),
    ],
    "hosts_and_places": HOST_LOCATION_ROWS,
    "host_preview": [
        (row_no, *row) for row_no, row in enumerate(HOST_LOCATION_ROWS[:5], start=1)
    ],
    "host_labels": [
        ("a", "Ana"),
        ("b", "Ana"),
        ("c", ""),
        *make_rows_for_keys("N/A", keys="defg"),
    ],
    "decoded_prices": [
        ("a", "10.005", 10.01),
        ("b", "1,250.00", None),
        *make_rows_for_keys(None, None),
    ],
    "rated_listings": [("a", 81), ("b", 80)],
    "well_rated_listings": [("a", 81, 0)],
    "located_listings": [
        ("b", "PT", "Faro"),
        *make_rows_for_keys("PT", "Porto", keys="adefg"),
    ],
    "flexible_listings": [("a", "Porto", "FLEXIBLE")],
    "equipped_listings": [("a", "CCTV|Wifi")],
    "waterside_listings": [("a", "Napier Loft")],
    "listing_badges": [
        ("a", "well_rated"),
        ("a", "flexible"),
        *make_rows_for_keys("large_superhost", keys="ab"),
    ],
    "listing_availability": [
        ("a", "Porto", 365),
        ("b", "Faro", 1),
        ("c", "", None),
        *make_rows_for_keys("Porto", None, keys="defg"),
    ],
    "listing_prices": [
        ("a", "Loft", "PT", PRICE),
        *make_rows_for_keys(None, "PT", None, keys="bcdefg"),
    ],
    "listing_amenity_families": [
        ("a", True, False, True),
        *make_rows_for_keys(False, False, False, keys="bcdefg"),
    ],
    "listing_indicators": [("a", 1, 1), ("b", 0, 1), *make_rows_for_keys(0, 0)],
    "policy_strictness": [
        ("a", "flexible", 1),
        ("b", "strict", 3),
        ("c", "moderate", 2),
        *make_rows_for_keys("other", 4, keys="defg"),
    ],
    "amenity_counts": [("a", 2), ("b", 0), *make_rows_for_keys(None)],
    "price_per_guest": [("a", 5.01)],
    "share_of_year_available": [("a", 100.0), ("b", 0.27), *make_rows_for_keys(None)],
    "listings_by_place": [("PT", "Porto", 5), ("PT", "Faro", 1), ("PT", "", 1)],
    "reportable_markets": [("Porto", 5)],
    "market_shares": [("Porto", 5, 100.0)],
    "markets_by_size": [(1, "Porto", 5)],
    "markets_above_average": [("Porto", 1, 365.0, 183.0)],
    "policy_spellings": [
        ("FLEXIBLE", 1, "flexible"),
        ("strict_14", 1, "strict_14"),
        ("Moderate", 1, "moderate"),
        (None, 4, None),
    ],
    "policies_by_strictness": [
        (1, "flexible", 1),
        (2, "moderate", 1),
        (3, "strict", 1),
        (4, "other", 4),
    ],
    "rating_by_room_type": [("Room", 2, 80.5)],
    "host_market_counts": [
        ("Ana", 4, True, 2),
        ("", None, None, 1),
        (None, None, None, 1),
    ],
    "policies_on_offer": [
        ("Porto", "flexible|other"),
        ("Faro", "strict"),
        ("", "moderate"),
    ],
    "report_funnel": [
        (1, "stored", 7),
        (2, "with_market", 6),
        (3, "flexible", 1),
        (4, "large_superhost", 2),
    ],
    "dearest_listings": [(1, "a", PRICE)],
    "largest_hosts": [(1, "1", 2)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"), **build_listing_tables(LISTINGS)
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_drilldown(spark, folder, name):
    assert_same_rows(all_queries()[name](spark, folder), EXPECTED_RESULTS[name])


def test_dimension_collection(spark, folder):
    result = all_queries()["dimension_collection"](spark, folder)
    expected = [("a", "Ana", "Wifi|CCTV"), ("b", "Ana", ""), ("c", "", None)]
    expected += make_rows_for_keys(None, None, keys="defg")
    assert_same_rows(result.select("_id", "host_name", "amenities"), expected)
