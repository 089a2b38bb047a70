"""Point-in-polygon lookups, implemented as a single join against an index of horizontal intervals."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    lead,
    struct,
)

from tremorgrid.functions.planar import DIRECTION_COLUMNS, TOLERANCE, ray_crossings_sql
from tremorgrid.operators.grid import CELL, Box, Grid
from tremorgrid.operators.joins import Lookup

# Strips are also split into a few columns, so a point is compared only with nearby intervals.
_COLUMNS, _MAX_STRIPS = 16, 100_000
# Edge bounds are padded so that a point within the tolerance of an edge never falls in an edge-free interval.
_MARGIN = 2 * TOLERANCE


class StripIndex(NamedTuple):
    """Index that splits a polygon layer into thin horizontal strips, and each strip into west-to-east intervals.

    Most of a strip contains no edges, so most points use the precomputed labels of their interval.
    The remaining points are resolved by ray casting against the few edges in their interval.
    """

    strips: Grid
    stretches: Lookup

    @classmethod
    def build(cls, edges: DataFrame, bbox: Box, mean_edge_height: float) -> StripIndex:
        """Index edges that have ``shape`` and ``label`` columns, using strips a few times the mean edge height."""
        strips = Grid.over(
            bbox,
            bbox.span / _COLUMNS,
            max(3 * mean_edge_height, bbox.span / _MAX_STRIPS),
        )
        intervals = _build_intervals(_edges_by_interval(edges, strips))
        cell_x_sql = f"explode(sequence({strips.column_sql('_west')}, {strips.column_sql('_east')})) AS cell_x"
        entries_per_row = "coalesce(aggregate(_pieces, 0, (edges, p) -> edges + 1 + size(p.edges)), size(_labels))"
        return cls(
            strips, Lookup.of(intervals.selectExpr("*", cell_x_sql), entries_per_row)
        )

    def with_containing(self, points: DataFrame) -> DataFrame:
        """Add ``containing``: the sorted, distinct labels of the shapes containing each point, excluding boundaries."""
        in_interval = expr("boylam >= _west AND boylam < _east")
        is_inside = f"(p.inside_beyond + {ray_crossings_sql('boylam', 'enlem', 'p.edges')}) % 2 = 1"
        labels = f"coalesce(_labels, sort_array(array_distinct(filter(_pieces, p -> {is_inside}).label)), array())"
        joined = self.stretches.join(
            self.strips.with_cell(points), CELL, "left", in_interval
        )
        return joined.selectExpr(*points.columns, f"{labels} AS containing")


def _edges_by_interval(edges: DataFrame, strips: Grid) -> DataFrame:
    """Explode edges to the strips they intersect. Edges with overlapping x ranges share an even ``stretch`` ID."""
    strip_range = f"sequence({strips.row_sql(f'y1 - {_MARGIN}')}, {strips.row_sql(f'y2 + {_MARGIN}')})"
    centre_y = strips.centre_sql()[1]
    strip_edges = (
        edges.selectExpr("*", f"explode({strip_range}) AS cell_y")
        .repartition("cell_y")
        .selectExpr(
            "*",
            f"least(x1, x2) - {_MARGIN} AS west",
            f"greatest(x1, x2) + {_MARGIN} AS east",
            f"y1 <= {centre_y} AND {centre_y} < y2 AS crosses_middle",
        )
    )
    strip_window = Window.partitionBy("cell_y").orderBy("west")
    previous_max_east = F.max("east").over(
        strip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = strip_edges.withColumn("after_gap", col("west") > previous_max_east)
    return with_gap_flag.withColumn(
        "stretch", 2 * count_if("after_gap").over(strip_window)
    )


def _build_intervals(edges: DataFrame) -> DataFrame:
    """Build one row per interval, with ``_pieces`` if it has edges or ``_labels`` if it is a gap inside a shape.

    A piece holds one shape's edges in the interval and whether the shape covers the strip immediately east of it.
    """
    pieces = edges.groupBy("cell_y", "shape", "label", "stretch").agg(
        expr("min(west) AS west"),
        expr("max(east) AS east"),
        expr("count_if(crosses_middle) AS crossings"),
        collect_list(struct("x1", "y1", "y2", *DIRECTION_COLUMNS)).alias("edges"),
    )
    shape_window = Window.partitionBy("cell_y", "shape").orderBy("stretch")
    coverage = pieces.withColumns(
        {
            "inside_beyond": F.sum("crossings").over(shape_window) % 2,
            "ends_at": lead("stretch").over(shape_window),
        }
    ).selectExpr(
        "*",
        "explode(sequence(stretch, if(inside_beyond = 1, ends_at - 1, stretch))) AS covered",
    )
    intervals = coverage.groupBy("cell_y", "covered").agg(
        expr("min(west) FILTER (WHERE covered = stretch) AS west"),
        expr("max(east) FILTER (WHERE covered = stretch) AS east"),
        expr(
            "collect_list((label, inside_beyond, if(covered = stretch, edges, array()) AS edges)) AS pieces"
        ),
    )
    strip_window = Window.partitionBy("cell_y").orderBy("covered")
    return intervals.select(
        "cell_y",
        coalesce("west", lag("east").over(strip_window)).alias("_west"),
        coalesce("east", lead("west").over(strip_window)).alias("_east"),
        expr(
            "if(west IS NULL, sort_array(array_distinct(pieces.label)), NULL) AS _labels"
        ),
        expr("if(west IS NULL, NULL, pieces) AS _pieces"),
    )
