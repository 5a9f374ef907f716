"""Check nearest listings against a brute-force search. The points and documents are synthetic."""

import math
import random
from decimal import Decimal

import pytest

from lodgeflow.operators.nearest import EARTH_RADIUS_M, nearest_neighbours
from lodgeflow.plans import locations
from lodgeflow.schema import DOCUMENT_LINES_SCHEMA
from tests import plain_reading as plain
from tests.support import assert_same_rows, read_table


def great_circle_distance(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
    cos_product = math.cos(lat_a) * math.cos(lat_b)
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + cos_product * math.sin((lon_a - lon_b) / 2) ** 2
    )
    complement = (
        math.sin((lat_a + lat_b) / 2) ** 2
        + cos_product * math.cos((lon_a - lon_b) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.atan2(math.sqrt(haversine), math.sqrt(complement))


def assert_nearest_neighbors(result_df, points, k):
    expected = []
    for key, point in sorted(points.items()):
        candidates = [
            (other, great_circle_distance(point, points[other]))
            for other in points
            if other != key
        ]
        candidates.sort(key=lambda pair: (math.floor(pair[1] + 0.5), pair[0]))
        expected += [(key, rank, *pair) for rank, pair in enumerate(candidates[:k], 1)]
    actual = sorted(map(tuple, result_df.collect()))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-6
    )


def create_points_df(spark, points):
    rows = [(key, float(lon), float(lat)) for key, (lon, lat) in points.items()]
    return spark.createDataFrame(rows, "id string, longitude double, latitude double")


def test_handles_dense_clusters_ties_poles_and_antimeridian(spark, split_hot_keys):
    rng = random.Random(3)
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(60)]
    for stddev in (1, 1e-3, 1e-5, 0):
        points += [(rng.gauss(2, stddev), rng.gauss(41, stddev)) for _ in range(80)]
    points += [
        (sign * rng.uniform(179.99, 180), 0.001 * n)
        for sign in (-1, 1)
        for n in range(4)
    ]
    points += [
        (rng.uniform(-180, 180), lat) for lat in (90, 89.999, -90) for _ in range(4)
    ]
    points += [(180, 5), (-180, 5), (0.0, 0.0), (-0.0, -0.0)]
    rng.shuffle(points)
    points = {str(i): point for i, point in enumerate(points)}
    assert_nearest_neighbors(
        nearest_neighbours(create_points_df(spark, points), 5), points, 5
    )


@pytest.mark.parametrize(
    "spots", [{"a": (0, 0)}, {"a": (0, 0), "b": (180, 0), "c": (7, 90)}]
)
def test_handles_fewer_than_k_points(spark, spots):
    assert_nearest_neighbors(
        nearest_neighbours(create_points_df(spark, spots), 5), spots, 5
    )


def test_extracts_only_valid_numeric_coordinates_from_first_document_per_key(spark):
    cases = [
        ("a", "[1.0, -2e1]"),
        ("a", "[3, 4]"),
        ("b", "[180.01, 0]"),
        ("b", "[3, 4]"),
        ("c", '["1", 2]'),
        ("d", '[{"$numberDouble": "1"}, 2]'),
        ("e", "[1, 2, 3]"),
        ("f", "[null, true]"),
        ("g", '"[1, 2]"'),
        ("h", "[-180, 89.123456789]"),
        ("i", "[1e999, 0]"),
    ]
    template = '{"_id": "%s", "address": {"location": {"coordinates": %s}}}'
    lines_df = spark.createDataFrame(
        list(enumerate(template % pair for pair in cases)), DOCUMENT_LINES_SCHEMA
    )
    expected = [("a", 1.0, -20.0), ("h", -180.0, 89.123456789)]
    assert_same_rows(locations.extract_listing_coordinates(lines_df), expected)


def test_nearest_listings_on_sample_data(spark, sample_dir):
    first_coordinates = {}
    for _, document in sorted(
        plain.parse_keyed_documents(read_table(sample_dir, "listing_docs"))
    ):
        coordinates = document
        for name in ("address", "location", "coordinates"):
            coordinates = (
                coordinates.get(name) if isinstance(coordinates, dict) else None
            )
        first_coordinates.setdefault(plain.key(document), coordinates)
    points = {
        key: tuple(map(float, coordinates))
        for key, coordinates in first_coordinates.items()
        if coordinates
        and all(isinstance(value, (int, float, Decimal)) for value in coordinates)
    }
    assert points
    assert_nearest_neighbors(
        locations.query_nearest_listings(spark, sample_dir), points, 5
    )
