"""Geospatial expressions on a spherical Earth model. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine distance between two points, in miles."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return F.expr(f"2 * {EARTH_RADIUS_MILES}D * asin(sqrt(least({haversine}, 1D)))")


def spatial_grid_cell(lat: str, lon: str, cell_size_miles: float) -> Column:
    """Return the ``[x, y, z]`` cell containing a point in an Earth-centred 3D grid.

    Points at most ``cell_size_miles`` apart fall in the same or adjacent cells. Unlike a latitude/longitude
    grid, this has no discontinuity at the antimeridian and no singularity at the poles.
    """
    axes = (
        f"cos(radians({lat})) * cos(radians({lon}))",
        f"cos(radians({lat})) * sin(radians({lon}))",
        f"sin(radians({lat}))",
    )
    return F.array(
        *(
            F.expr(f"floor({axis} * {EARTH_RADIUS_MILES / cell_size_miles}D)")
            for axis in axes
        )
    )


def neighbouring_cells(cell: str) -> Column:
    """Return a grid cell and its 26 neighbours."""
    return F.expr(
        f"transform(sequence(0, 26), i ->"
        f" array({cell}[0] + i DIV 9 - 1, {cell}[1] + i DIV 3 % 3 - 1, {cell}[2] + i % 3 - 1))"
    )
