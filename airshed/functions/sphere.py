"""Distances on a spherical Earth.

Spatial searches use Cartesian coordinates (``x``, ``y``, ``z``, in km) and a grid of cubic cells. Chord length
increases monotonically with great-circle distance and needs no special handling at the poles or the antimeridian.
"""

import math
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    return F.expr("abs(longitude) <= 180 AND abs(latitude) <= 90")


@cache
def in_space() -> dict[str, Column]:
    """Convert longitude and latitude to Cartesian coordinates, keyed by ``AXES`` for ``withColumns``."""
    lon_rad = F.radians("longitude")
    lat_rad = F.radians("latitude")
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    return {
        "x": xy_radius * F.cos(lon_rad),
        "y": xy_radius * F.sin(lon_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }


def grid_cell(edge_km: float) -> Column:
    """Return the grid cell containing a row's point. Cells nest exactly if their edge ratio is a power of two."""
    return F.expr(
        f"struct({', '.join(f'floor({axis} / {edge_km!r}D) AS {axis}' for axis in AXES)})"
    )


def bounding_box() -> list[Column]:
    """Return aggregate expressions for a group's bounding box: ``min_x`` to ``max_z``."""
    return [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in AXES
    ]


def length(component_template: str) -> Column:
    """Compute a vector's Euclidean norm from a SQL template in which ``{0}`` is replaced by each axis."""
    terms = [component_template.format(axis) for axis in AXES]
    return F.expr(f"sqrt({' + '.join(f'({term}) * ({term})' for term in terms)})")


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def chord_to_arc(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance; the inverse of ``arc_to_chord``."""
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.least(chord_km / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )
