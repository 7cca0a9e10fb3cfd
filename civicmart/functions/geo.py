"""Geospatial expressions for coordinates, distances and grid cells."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicmart.functions import ColumnOrName, as_column

EARTH_RADIUS_METRES = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_METRES)

POINT = ("latitude", "longitude")


def has_valid_point() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range and not the (0, 0) placeholder.

    Evaluates to null when the result depends on a null coordinate; filters treat that as false.
    """
    return F.expr(
        "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)"
    )


def great_circle_distance_metres(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the haversine distance in metres between two latitude/longitude structs."""
    start, end = as_column(start), as_column(end)
    hav_lat, hav_lon = (
        F.pow(F.sin(F.radians(end[axis] - start[axis]) / 2), 2) for axis in POINT
    )
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    haversine = F.least(hav_lat + cos_lat_product * hav_lon, F.lit(1.0))
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(haversine))


def grid_cell_columns(cells_per_degree: Column | int) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` grid indices of a point at the given resolution."""
    return [
        F.floor(F.col("latitude") * cells_per_degree).alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_x"),
    ]
