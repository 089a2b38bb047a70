"""Area, centroid and perimeter of shapes, independent of ring order and orientation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lead, row_number

from tremorgrid.execution import materialize
from tremorgrid.operators.polygons import ring_edges

# A shape whose mean width in degrees is below this is treated as a line, since its area is only rounding error.
_NEGLIGIBLE_WIDTH = 1e-13


def with_measures(shapes: DataFrame, key: str) -> DataFrame:
    """Replace ``rings`` with ``area_deg2``, ``centroid_x``, ``centroid_y`` and ``border_deg``.

    The centroid is null where the area is 0. Rings may nest and touch, but must not cross.
    """
    edges = materialize(ring_edges(shapes.select(key, "rings")))
    perimeters = edges.groupBy(key).agg(expr("sum(hypot(x2 - x1, y2 - y1)) AS border"))
    moments = (
        _slab_sides(edges, key)
        .groupBy(key)
        .agg(
            expr("sum(sense * (high - low) * (x_low + x_high)) / 2 AS area"),
            expr(
                "sum(sense * (high - low) * (x_low * x_low + x_low * x_high + x_high * x_high)) / 6 AS moment_x"
            ),
            expr(
                "sum(sense * (high - low) * (x_low * (2 * low + high) + x_high * (low + 2 * high))) / 6 AS moment_y"
            ),
        )
    )
    attributes = shapes.drop("rings")
    joined = attributes.join(perimeters, key, "left").join(moments, key, "left")
    return joined.withColumn(
        "area", expr(f"if(area > {_NEGLIGIBLE_WIDTH} * border, area, NULL)")
    ).selectExpr(
        *attributes.columns,
        "coalesce(area, 0D) AS area_deg2",
        "moment_x / area AS centroid_x",
        "moment_y / area AS centroid_y",
        "coalesce(border, 0D) AS border_deg",
    )


def _slab_sides(edges: DataFrame, key: str) -> DataFrame:
    """Split each shape into horizontal slabs at its vertices and return the segment of each edge in each slab.

    From west to east, a slab's segments alternately enter (``sense`` -1) and leave (+1) the shape. This even-odd rule
    distinguishes holes from exterior rings without computing how the rings are nested.
    """
    y_window = Window.partitionBy(key).orderBy("low")
    vertex_ys = edges.selectExpr(key, "explode(array(y1, y2)) AS low").distinct()
    numbered = vertex_ys.withColumns(
        {"slab": row_number().over(y_window), "high": lead("low").over(y_window)}
    )
    slabs = materialize(numbered)
    segments = (
        edges.where("y1 < y2")
        .join(slabs.selectExpr(key, "low AS y1", "slab AS bottom"), [key, "y1"])
        .join(slabs.selectExpr(key, "low AS y2", "slab AS top"), [key, "y2"])
        .selectExpr("*", "explode(sequence(bottom, top - 1)) AS slab")
        .join(slabs, [key, "slab"])
        .selectExpr(
            "*",
            *[
                f"x1 + ({bound} - y1) / (y2 - y1) * (x2 - x1) AS x_{bound}"
                for bound in ("low", "high")
            ],
        )
    )
    x_window = Window.partitionBy(key, "slab").orderBy(expr("x_low + x_high"))
    return segments.withColumn("sense", 1 - row_number().over(x_window) % 2 * 2)
