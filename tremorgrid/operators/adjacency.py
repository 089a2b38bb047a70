"""Polygon adjacency: find touching or overlapping shapes, with their shared border length and overlap area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, row_number, when

from tremorgrid.execution import materialize
from tremorgrid.functions.planar import TOLERANCE, squared_distance_sql
from tremorgrid.operators.grid import CELL, Box, Grid
from tremorgrid.operators.joins import salted_join, union_all
from tremorgrid.operators.polygons import ring_edges
from tremorgrid.operators.ranking import number_rows

_BOUNDS = (
    f"least(x1, x2) - {TOLERANCE}",
    f"y1 - {TOLERANCE}",
    f"greatest(x1, x2) + {TOLERANCE}",
    f"y2 + {TOLERANCE}",
)
_MAX_CELLS_ACROSS = 2000


def find_adjacent_shapes(shapes: DataFrame, key: str) -> DataFrame:
    """Return keys ``a`` < ``b``, ``shared_length`` and ``overlap_area`` for each touching or overlapping shape pair.

    A shape's interior is defined by the even-odd rule over its ``rings``. Edges touch if they are within the tolerance.
    Each shared border segment is counted once, regardless of the vertices either shape has along it.
    """
    edges = materialize(ring_edges(shapes.selectExpr(f"{key} AS shape", "rings")))
    edge_pairs = materialize(_touching_edges(materialize(edges.distinct())))
    shape_pairs = edge_pairs.where("a_shape < b_shape").selectExpr(
        "a_shape AS a", "b_shape AS b"
    )
    contributions = union_all(
        [
            shape_pairs,
            _shared_segments(edge_pairs),
            _overlapping_trapezoids(edges, edge_pairs),
        ]
    )
    totals = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("shared_length", "overlap_area")
    ]
    return contributions.groupBy("a", "b").agg(*totals)


def _touching_edges(edges: DataFrame) -> DataFrame:
    """Return all pairs of edges within the tolerance of each other, with columns prefixed ``a_`` and ``b_``.

    ``along1`` and ``across1`` are the coordinates of the second edge's lower endpoint relative to the first edge, and
    ``along2`` and ``across2`` those of its upper endpoint. ``crossing`` is the y coordinate where they cross, if any.
    """
    extent_exprs = [
        f"{agg}({bound})" for agg, bound in zip(("min", "min", "max", "max"), _BOUNDS)
    ]
    *extent, mean_length = (
        value or 0.0
        for value in edges.selectExpr(*extent_exprs, "2 * avg(half)").first()
    )
    cell_size = max(2 * mean_length, Box(*extent).span / _MAX_CELLS_ACROSS)
    edge_cells = Grid.over(Box(*extent), cell_size, cell_size).cover(edges, *_BOUNDS)
    a, b = (
        edge_cells.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in edges.columns}
        )
        for prefix in "ab"
    )
    a_before_b = "(a_shape, a_x1, a_y1, a_x2, a_y2) < (b_shape, b_x1, b_y1, b_x2, b_y2)"
    pairs = (
        salted_join(a, b, CELL, condition=expr(a_before_b))
        .drop(*CELL)
        .selectExpr(
            "*",
            *[
                f"(b_x{n} - a_x1) * a_ux + (b_y{n} - a_y1) * a_uy AS along{n}"
                for n in (1, 2)
            ],
            *[
                f"(b_x{n} - a_x1) * a_uy - (b_y{n} - a_y1) * a_ux AS across{n}"
                for n in (1, 2)
            ],
            "if(across1 * across2 < 0, across1 / (across1 - across2), NULL) AS share",
            "along1 + share * (along2 - along1) BETWEEN 0 AND 2 * a_half AS crosses",
            "if(crosses, b_y1 + share * (b_y2 - b_y1), NULL) AS crossing",
        )
    )
    sq_distances = [
        squared_distance_sql(f"{p}_x{n}", f"{p}_y{n}", f"{q}_")
        for p, q in ("ab", "ba")
        for n in (1, 2)
    ]
    return pairs.where(
        f"crossing IS NOT NULL OR least({', '.join(sq_distances)}) <= pow({TOLERANCE}, 2)"
    ).distinct()


def _shared_segments(edge_pairs: DataFrame) -> DataFrame:
    """Return the lengths of edge segments shared with another shape, excluding duplicates within the same shape."""
    edge_key = ["a_shape", "a_x1", "a_y1", "a_x2", "a_y2"]
    spans = edge_pairs.selectExpr(
        "*",
        "greatest(least(along1, along2), 0) AS start",
        "least(greatest(along1, along2), 2 * a_half) AS stop",
    )
    slope = "try_divide(across2 - across1, along2 - along1)"
    offsets = [
        f"abs(across1 + ({endpoint} - along1) * {slope})"
        for endpoint in ("start", "stop")
    ]
    spans = spans.where(
        f"stop - start > {TOLERANCE} AND greatest({', '.join(offsets)}) <= {TOLERANCE}"
    )
    shared = spans.where("a_shape < b_shape").selectExpr(
        *edge_key, "b_shape", "start", "stop", "false AS own"
    )
    duplicates = spans.where("a_shape = b_shape").selectExpr(
        *edge_key, "start", "stop", "true AS own"
    )
    events = shared.unionByName(
        duplicates.join(shared.select(*edge_key, "b_shape").distinct(), edge_key)
    ).selectExpr(
        "*",
        "inline(array((start AS position, 1 AS change), (stop AS position, -1 AS change)))",
    )
    edge_window = Window.partitionBy(*edge_key, "b_shape").orderBy("position")
    is_shared = (F.sum("change").over(edge_window) > 0) & (
        F.sum(expr("if(own, change, 0)")).over(edge_window) == 0
    )
    length = when(is_shared, lead("position").over(edge_window) - col("position"))
    return events.select(
        expr("a_shape AS a"), expr("b_shape AS b"), length.alias("shared_length")
    )


def _overlapping_trapezoids(edges: DataFrame, edge_pairs: DataFrame) -> DataFrame:
    """Compute the overlap area of each shape pair within each horizontal slab.

    Slabs are split at every vertex and edge crossing. Within a slab, a shape decomposes into trapezoids with
    non-crossing sides, so the overlap width of two trapezoids at mid-height gives their exact overlap area.
    """
    vertices = edges.selectExpr("explode(array(y1, y2)) AS y")
    boundaries = vertices.union(edge_pairs.select("crossing").dropna()).distinct()
    numbered = number_rows(boundaries, ["y"], "slab", previous=["y"])
    slabs = materialize(numbered.selectExpr("slab", "y", "previous.y AS low"))
    sides = (
        edges.where("y1 < y2")
        .join(slabs.selectExpr("y AS y1", "slab AS bottom"), "y1")
        .join(slabs.selectExpr("y AS y2", "slab AS top"), "y2")
        .selectExpr("*", "explode(sequence(bottom + 1, top)) AS slab")
        .repartition("slab")
        .join(slabs, "slab")
        .selectExpr(
            "slab",
            "shape",
            "y - low AS height",
            "x1 + ((low + y) / 2 - y1) / (y2 - y1) * (x2 - x1) AS west",
        )
    )
    side_window = Window.partitionBy("slab", "shape").orderBy("west")
    paired = sides.withColumns(
        {
            "east": lead("west").over(side_window),
            "side_no": row_number().over(side_window),
        }
    )
    trapezoids = paired.where("side_no % 2 = 1 AND west < east")
    # Only the few trapezoids that start inside another need to be joined to find their overlaps.
    preceding = (
        Window.partitionBy("slab")
        .orderBy("west", "shape")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlapping = trapezoids.withColumn("reach", F.max("east").over(preceding)).where(
        "west < reach"
    )
    others = trapezoids.selectExpr("slab", "struct(west, shape, east) AS other")
    return (
        overlapping.join(others, "slab")
        .where("other < struct(west, shape, east) AND west < other.east")
        .selectExpr(
            "least(shape, other.shape) AS a",
            "greatest(shape, other.shape) AS b",
            "(least(east, other.east) - west) * height AS overlap_area",
        )
    )
