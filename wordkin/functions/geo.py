"""Geospatial helpers for bounding boxes, great-circle distances and grid indexing."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    cos,
    flatten,
    floor,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    transform,
)

EARTH_RADIUS_KM = 6371.0


class BoundingBox(NamedTuple):
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def contains(self, lon: Column, lat: Column) -> Column:
        """Return whether the point is inside the box. A null coordinate yields false, never null."""
        return coalesce(
            lon.between(self.west, self.east) & lat.between(self.south, self.north),
            lit(False),
        )


WORLD_BOUNDS = BoundingBox(-180, -90, 180, 90)


def distance_km(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two ``(lon, lat)`` structs using the haversine formula."""

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(point_b[axis] - point_a[axis]) / 2), 2)

    hav_angle = haversine("lat") + cos(radians(point_a["lat"])) * cos(
        radians(point_b["lat"])
    ) * haversine("lon")
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(hav_angle, lit(1.0))))


def cells_within(point: Column, radius_km: float, cell_size_km: float) -> Column:
    """Return the ids of all grid cells that may contain a point within ``radius_km`` of a ``(lon, lat)`` struct.

    Cells are cubes in Earth-centered Cartesian coordinates, so the poles and the antimeridian need no special handling.
    ``radius_km`` must not exceed ``cell_size_km``.
    """
    lon = radians(point["lon"])
    lat = radians(point["lat"])
    cells_per_axis = int(2 * EARTH_RADIUS_KM / cell_size_km) + 5

    def add_axis(cells: Column, unit_coord: Column) -> Column:
        coord_km = unit_coord * EARTH_RADIUS_KM
        indices = sequence(
            floor((coord_km - radius_km) / cell_size_km),
            floor((coord_km + radius_km) / cell_size_km),
        )
        return flatten(
            transform(
                cells,
                lambda cell: transform(
                    indices, lambda index: cell * cells_per_axis + index
                ),
            )
        )

    cells = array(lit(0).cast("bigint"))
    for unit_coord in (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)):
        cells = add_axis(cells, unit_coord)
    return cells
