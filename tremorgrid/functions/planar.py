"""Planar geometry for points and edges.

An edge is oriented upwards from ``x1``, ``y1`` to ``x2``, ``y2``. Its unit direction ``ux``, ``uy`` and half-length
``half`` are precomputed to keep expressions short, as the JVM does not JIT-compile generated methods over 8000 bytes.
"""

from __future__ import annotations

# In degrees. Points this close to a boundary count as on it, and distances differing by at most this count as equal.
TOLERANCE = 1e-9

ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")
DIRECTION_COLUMNS = ("ux", "uy", "half")
DIRECTION_EXPRS = (
    "coalesce(try_divide(x2 - x1, hypot(x2 - x1, y2 - y1)), 1) AS ux",
    "coalesce(try_divide(y2 - y1, hypot(x2 - x1, y2 - y1)), 0) AS uy",
    "coalesce(hypot(x2 - x1, y2 - y1) * 0.5D, 0) AS half",
)


def squared_distance_sql(x: str, y: str, prefix: str = "") -> str:
    """Return SQL for the squared distance from a point to the edge whose columns start with ``prefix``."""
    x1, y1, ux, uy, half_length = (
        prefix + name for name in ("x1", "y1", *DIRECTION_COLUMNS)
    )
    parallel = f"({x} - {x1}) * {ux} + ({y} - {y1}) * {uy}"
    perpendicular = f"({x} - {x1}) * {uy} - ({y} - {y1}) * {ux}"
    return f"(pow(greatest(abs({parallel} - {half_length}) - {half_length}, 0D), 2) + pow({perpendicular}, 2))"


def ray_crossings_sql(x: str, y: str, edges: str) -> str:
    """Return SQL counting the ``edges`` crossed by a ray cast east from the point. Null if the point is on an edge."""
    return f"""aggregate({edges}, 0, (crossings, e) -> CASE
        WHEN {y} < e.y1 - {TOLERANCE} OR {y} > e.y2 + {TOLERANCE} THEN crossings
        WHEN {squared_distance_sql(x, y, "e.")} <= pow({TOLERANCE}, 2) THEN NULL
        WHEN {y} >= e.y1 AND {y} < e.y2 AND ({x} - e.x1) * e.uy < ({y} - e.y1) * e.ux THEN crossings + 1
        ELSE crossings
    END)"""


def ring_area_sql(ring: str) -> str:
    """Return SQL for the unsigned area of a closed ring of ``x``, ``y`` structs.

    Coordinates are taken relative to the first vertex to preserve precision.
    """
    origin = f"{ring}[0]"
    return f"""abs(aggregate(sequence(1, size({ring}) - 1), 0D, (twice, i) -> twice
        + ({ring}[i - 1].x - {origin}.x) * ({ring}[i].y - {origin}.y)
        - ({ring}[i].x - {origin}.x) * ({ring}[i - 1].y - {origin}.y))) / 2"""
