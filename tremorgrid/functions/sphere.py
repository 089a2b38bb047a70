"""Great-circle distances on a spherical Earth.

Coordinates are converted to a unit vector once per row. Comparing two rows then needs no trigonometry, because chord
length increases monotonically with great-circle distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def unit_vector(longitude: str = "boylam", latitude: str = "enlem") -> Column:
    """Convert coordinates in degrees to an ``x``, ``y``, ``z`` struct on the unit sphere."""
    lon = f"radians({longitude})"
    lat = f"radians({latitude})"
    return expr(
        f"struct(cos({lat}) * cos({lon}) AS x, cos({lat}) * sin({lon}) AS y, sin({lat}) AS z)"
    )


def chord_squared_sql(a: str, b: str) -> str:
    """Return SQL for the squared Euclidean distance between two unit vectors."""
    return (
        "("
        + " + ".join(
            f"({a}.{axis} - {b}.{axis}) * ({a}.{axis} - {b}.{axis})" for axis in "xyz"
        )
        + ")"
    )


def km_to_chord_squared_sql(km: float | str) -> str:
    """Return SQL that converts a great-circle distance in km to a squared chord length."""
    return f"pow(2 * sin(double({km}) / {2 * EARTH_RADIUS_KM}D), 2)"


def chord_squared_to_km_sql(chord_squared: str) -> str:
    """Return SQL that converts a squared chord length to a great-circle distance in km."""
    return f"{2 * EARTH_RADIUS_KM}D * asin(least(sqrt({chord_squared}) / 2, 1))"


def distance_km(a: str, b: str) -> Column:
    """Return the great-circle distance between two unit vectors."""
    return expr(chord_squared_to_km_sql(chord_squared_sql(a, b)))


def within_km(a: str, b: str, km: float) -> Column:
    """Return whether two unit vectors are at most ``km`` apart. Always false for negative ``km``."""
    return (
        expr(f"{chord_squared_sql(a, b)} <= {km_to_chord_squared_sql(km)}")
        if km >= 0
        else lit(False)
    )


def circle_bounds_sql(
    km: float | str, longitude: str = "boylam", latitude: str = "enlem"
) -> tuple[str, str, str, str]:
    """Return SQL for a circle's bounding box as (west, south, east, north).

    The circle must not touch a pole or the antimeridian.
    """
    arc = f"(double({km}) / {EARTH_RADIUS_KM}D + 1e-9)"
    delta_lon = f"degrees(asin(sin({arc}) / cos(radians({latitude}))))"
    delta_lat = f"degrees({arc})"
    return (
        f"{longitude} - {delta_lon}",
        f"{latitude} - {delta_lat}",
        f"{longitude} + {delta_lon}",
        f"{latitude} + {delta_lat}",
    )


def enclosing_circle() -> list[Column]:
    """Return aggregates for a bounding circle of nearby points: unit vector centre ``middle`` and chord ``radius``."""
    center = unit_vector(
        *[f"(min({axis}) + max({axis})) / 2" for axis in ("boylam", "enlem")]
    )
    width = "(max(boylam) - min(boylam)) * cos(radians(least(greatest(min(enlem), 0), max(enlem))))"
    return [
        center.alias("middle"),
        expr(f"radians(hypot({width}, max(enlem) - min(enlem))) / 2 + 1e-12 AS radius"),
    ]


def reach_past_center_sql(center: str, km: float) -> str:
    """Return SQL for the chord length by which a circle extends past the ``middle`` of an :func:`enclosing_circle`.

    The circle contains all enclosed points if the result is at least ``radius``, and none if it is below ``-radius``.
    """
    return f"(sqrt({km_to_chord_squared_sql(km)}) - sqrt({chord_squared_sql(center, 'middle')}))"
