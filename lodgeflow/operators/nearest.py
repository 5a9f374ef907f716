"""Exact geospatial k-nearest-neighbour search without an all-pairs comparison.

A point's neighbours along a Z-order curve are close, though not always the closest, so they give
an upper bound on its search radius. Candidates are then looked up in a grid with cells just large
enough for that radius: fine in dense areas, coarse in sparse ones. The grid is in 3D Cartesian
space, so the poles and the antimeridian need no special handling. Only points in sparse areas
search large cells, which keeps the number of comparisons roughly linear even under spatial skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.joins import salted_join
from lodgeflow.operators.ranking import top_k_per_group
from lodgeflow.sources.scratch import materialize

EARTH_RADIUS_M = 6_371_000

_AXES = ("x", "y", "z")
_COORDINATE_COLUMNS = ["longitude", "latitude"]
_CURVE_BITS = 31


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours of each row ``(id, longitude, latitude)``, or all if fewer.

    IDs must be unique and coordinates must be valid degrees. Returns ``id``, ``row_no``,
    ``other_id`` and the great-circle ``distance_m``. Distances that round to the same metre tie,
    and the smaller ID ranks first. Any number of rows may share a location; distinct locations
    within a metre of each other are all compared.
    """
    if k < 1:
        raise ValueError("ask for at least one neighbour")
    normalized_longitude = F.expr(
        "CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = -180 THEN 180 ELSE longitude END"
    )
    points = materialize(
        points.select("id", normalized_longitude.alias("longitude"), "latitude")
    )
    # Fetch k + 1 neighbours, since the results for a location can include the row itself.
    nearest = materialize(_find_nearest_by_location(points, k + 1))
    neighbours = F.filter(
        "nearest", lambda neighbour: neighbour["other_id"] != F.col("id")
    )
    return (
        salted_join(points, nearest, _COORDINATE_COLUMNS)
        .select("id", F.posexplode(F.slice(neighbours, 1, k)).alias("place", "other"))
        .selectExpr("id", "place + 1 AS row_no", "other.other_id", "other.distance_m")
    )


def _find_nearest_by_location(points: DataFrame, k: int) -> DataFrame:
    """Return each distinct location with ``nearest``, a sorted array of its ``k`` nearest rows."""
    # Rows at the same location always tie on distance, so only the k smallest IDs can be selected.
    eligible = top_k_per_group(points, _COORDINATE_COLUMNS, ["id"], k).withColumn(
        "at", _cartesian_position()
    )
    eligible = materialize(_add_search_radius(eligible, k))
    query_points = eligible.filter("row_no = 1")
    # Safe to collect: cell sizes are powers of two between a metre and the size of the globe.
    cell_sizes = [size for (size,) in query_points.select("side").distinct().collect()]

    candidates = eligible.select(
        F.col("id").alias("other_id"),
        F.col("at").alias("other_at"),
        F.explode(F.lit(cell_sizes).cast("array<double>")).alias("side"),
    ).withColumns({axis: _grid_cell_index(F.col("other_at")[axis]) for axis in _AXES})
    for axis in _AXES:
        min_cell, max_cell = (
            _grid_cell_index(F.col("at")[axis] + sign * F.col("reach"))
            for sign in (-1, 1)
        )
        query_points = query_points.withColumn(
            axis, F.explode(F.sequence(min_cell, max_cell))
        )

    matches = (
        salted_join(candidates, query_points.drop("id", "row_no"), ["side", *_AXES])
        .withColumn(
            "distance_m", _great_circle_distance(F.col("at"), F.col("other_at"))
        )
        .filter("distance_m <= reach")
        .select(
            *_COORDINATE_COLUMNS,
            F.round("distance_m").alias("metres"),
            "other_id",
            "distance_m",
        )
    )
    neighbours = F.collect_list(F.struct("metres", "other_id", "distance_m"))
    top_k = top_k_per_group(matches, _COORDINATE_COLUMNS, ["metres", "other_id"], k)
    return top_k.groupBy(*_COORDINATE_COLUMNS).agg(
        F.sort_array(neighbours).alias("nearest")
    )


def _add_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a radius ``reach`` covering the ``k`` nearest rows and ties, and a cell size ``side``."""
    sort_columns = ["curve", "id"]
    partitioned = materialize(
        points.withColumn("curve", _z_order())
        .repartitionByRange(*sort_columns)
        .withColumn("stretch", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("stretch").orderBy(*sort_columns).rowsBetween(-2 * k, 2 * k)
    )
    distances = F.sort_array(
        F.transform(
            "around", lambda neighbour: _great_circle_distance(F.col("at"), neighbour)
        )
    )
    max_radius = F.lit(4.0 * EARTH_RADIUS_M)
    return (
        partitioned.withColumn("around", F.collect_list("at").over(window))
        .withColumn("reach", F.coalesce(F.get(distances, k - 1) + 1, max_radius))
        .withColumn("side", F.pow(2, F.ceil(F.log2(2 * F.col("reach")))))
        .drop("curve", "stretch", "around")
    )


def _cartesian_position() -> Column:
    """Convert longitude and latitude to Earth-centred Cartesian coordinates in metres."""
    lon = F.radians("longitude")
    lat = F.radians("latitude")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(
        *(
            (EARTH_RADIUS_M * component).alias(axis)
            for axis, component in zip(_AXES, unit_vector)
        )
    )


def _great_circle_distance(a: Column, b: Column) -> Column:
    """Return the great-circle distance, numerically stable for both nearby and antipodal points."""

    def norm(sign: int) -> Column:
        x, y, z = (a[axis] + sign * b[axis] for axis in _AXES)
        return F.sqrt(x * x + y * y + z * z)

    return 2 * EARTH_RADIUS_M * F.atan2(norm(-1), norm(1))


def _grid_cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.col("side"))


def _z_order() -> Column:
    """Compute a Z-order key by interleaving the bits of longitude and latitude."""

    def spread_bits(column: str) -> Column:
        quantized = F.floor((F.col(column) + 180) / 360 * ((1 << _CURVE_BITS) - 1))
        # Parsing binary digits as base 4 inserts a zero between adjacent bits.
        return F.conv(F.bin(quantized), 4, 10).cast("long")

    return 2 * spread_bits("longitude") + spread_bits("latitude")
