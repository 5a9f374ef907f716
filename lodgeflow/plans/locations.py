"""Listing coordinate extraction and nearest-neighbour search for local comparables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.extended_json import get_numeric_array
from lodgeflow.operators.nearest import nearest_neighbours
from lodgeflow.operators.ranking import first_per_key
from lodgeflow.sources.json_files import parse_valid_documents
from lodgeflow.sources.tables import Tables


def extract_listing_coordinates(lines: DataFrame) -> DataFrame:
    """Extract ``_id``, ``longitude`` and ``latitude`` from each listing's first source document.

    A listing is dropped unless its coordinates are an array of exactly two plain JSON numbers
    within the valid longitude and latitude ranges.
    """
    coordinates = get_numeric_array("document", "address", "location", "coordinates")
    parsed = parse_valid_documents(lines).select(
        "_id", "doc_no", coordinates.alias("degrees")
    )
    return (
        first_per_key(parsed, ["_id"], ["doc_no"])
        .filter(F.size("degrees") == 2)
        .selectExpr(
            "_id", "get(degrees, 0) AS longitude", "get(degrees, 1) AS latitude"
        )
        .filter("abs(longitude) <= 180 AND abs(latitude) <= 90")
    )


def nearest_listings(lines: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours of each listing with coordinates, across all markets.

    Neighbours are ranked by distance in whole metres, with ties broken by key.
    """
    points = extract_listing_coordinates(lines).withColumnRenamed("_id", "id")
    return nearest_neighbours(points, k).withColumnRenamed("id", "_id")


def query_nearest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each listing with coordinates."""
    return nearest_listings(Tables(spark, data_dir).lines)
