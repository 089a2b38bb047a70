"""Nearest-border lookups, implemented as joins against a grid index of candidate edges."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    min_by,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from tremorgrid.execution import get_parallelism
from tremorgrid.functions.planar import (
    DIRECTION_COLUMNS,
    ENDPOINT_COLUMNS,
    TOLERANCE,
    squared_distance_sql,
)
from tremorgrid.operators.grid import CELL, Box, Grid
from tremorgrid.operators.joins import Lookup, equi_join
from tremorgrid.operators.routing import route_edges_to_cells

# Initial number of cells across the layer, subdivision factor per refinement, and target number of edges per cell.
_CELLS_ACROSS, _SPLIT, _EDGES_PER_CELL = 24, 4, 8
# Padding around the layer, in initial cells. It keeps the candidate list short for points outside the grid.
_MARGIN_CELLS = 4
# Minimum number of edges per task that justifies spreading a layer across more tasks.
_EDGES_PER_TILE = 2000
_MAX_REACH_CELLS_ACROSS = 1024
# Index columns are prefixed with an underscore to avoid name collisions with the point columns.
_PREFIXED_EDGE_COLUMNS = [
    f"{name} AS _{name}" for name in ("label", "x1", "y1", *DIRECTION_COLUMNS)
]


class NearestBorderIndex(NamedTuple):
    """Grid index of a polygon layer that maps each cell to the candidate nearest edges for its points."""

    grid: Grid
    edges: Lookup

    @classmethod
    def build(cls, edges: DataFrame, bbox: Box, edge_count: int) -> NearestBorderIndex:
        """Index the edges, flagging cells whose candidates have different labels as ``_contested``.

        The shortest path from a point outside the grid to its nearest edge crosses a boundary cell, where the same
        edge is nearest. The union of the boundary cells' edges therefore covers all such points, as cell (-1, -1).
        """
        grid, candidates = _refine_candidate_edges(edges, bbox, edge_count)
        is_boundary = (
            f"cell_x IN (0, {grid.columns - 1}) OR cell_y IN (0, {grid.rows - 1})"
        )
        cells_sql = f"inline(slice(array((cell_x, cell_y), (-1 AS cell_x, -1 AS cell_y)), 1, if({is_boundary}, 2, 1)))"
        cell_window = Window.partitionBy("tile", *CELL)
        # In hash order, an edge that is not the nearest is ruled out by a closer one after a few comparisons.
        window_columns = {
            "_turn": row_number().over(cell_window.orderBy(xxhash64("_x1", "_y1"))),
            "_contested": expr("cell_x = -1")
            | (F.min("_label").over(cell_window) < F.max("_label").over(cell_window)),
        }
        index_df = (
            candidates.selectExpr("tile", cells_sql, *_PREFIXED_EDGE_COLUMNS)
            .distinct()
            .withColumns(window_columns)
        )
        return cls(
            grid,
            Lookup.of(
                index_df.withColumn("_edge", monotonically_increasing_id()).drop("tile")
            ),
        )

    def with_nearest(
        self, points: DataFrame, condition: str, with_distance: bool
    ) -> DataFrame:
        """Add the nearest ``border_label`` and optionally ``border_distance``, breaking ties by smallest label.

        Both are null where the SQL ``condition`` is false. If only the label is needed, a single edge is enough for
        each cell whose candidates all share a label.
        """
        cell_template = f"CASE WHEN NOT ({condition}) THEN NULL WHEN {self.grid.holds_sql('boylam', 'enlem')} THEN {{}} ELSE -1 END"
        keyed_points = points.selectExpr(
            "*",
            f"{cell_template.format(self.grid.column_sql('boylam'))} AS cell_x",
            f"{cell_template.format(self.grid.row_sql('enlem'))} AS cell_y",
            "coalesce(boylam, 0) AS _x",
            "coalesce(enlem, 0) AS _y",
        )
        edge_lookup = (
            self.edges if with_distance else self.edges.where("_contested OR _turn = 1")
        )
        keyed_points, edges, join_keys = edge_lookup.sides(keyed_points, CELL)
        contested_edges = edges.where("_contested")

        # An anti-join keeps the edge with no closer candidate. It runs in generated code and avoids grouping by point.
        distance_sq = squared_distance_sql("_x", "_y", prefix="_")
        candidates = equi_join(keyed_points, edges, join_keys, "left").selectExpr(
            *keyed_points.columns,
            "_label AS border_label",
            "_edge AS _chosen",
            f"{distance_sq} AS _squared",
        )
        is_closer_or_tied_with_lower_id = expr(
            f"sign({distance_sq} - _squared) < int(_edge < _chosen)"
        )
        comparison_edges = edges if with_distance else contested_edges
        closest = equi_join(
            candidates,
            comparison_edges,
            join_keys,
            "left_anti",
            is_closer_or_tied_with_lower_id,
        )

        # Repeat the join and anti-join to select the smallest label among edges tied within the tolerance.
        is_tied = f"sqrt({distance_sq}) <= sqrt(_squared) + {TOLERANCE}"
        tied = equi_join(
            closest,
            contested_edges,
            join_keys,
            "left",
            expr(f"_label < border_label AND {is_tied}"),
        ).selectExpr(
            *keyed_points.columns,
            "coalesce(_label, border_label) AS border_label",
            "_edge AS _chosen",
            "_squared",
        )
        has_priority = "nvl2(_chosen, if(_label = border_label, _edge < _chosen, _label < border_label), false)"
        best_matches = equi_join(
            tied,
            contested_edges,
            join_keys,
            "left_anti",
            expr(f"{has_priority} AND {is_tied}"),
        )
        distance_columns = (
            ["sqrt(_squared) AS border_distance"] if with_distance else []
        )
        return best_matches.selectExpr(
            *points.columns, "border_label", *distance_columns
        )


class BorderRadiusIndex(NamedTuple):
    """Grid index of the candidate nearest edges for each cell and each label within the search radius of it."""

    grid: Grid
    edges: Lookup
    reach: float

    @classmethod
    def build(cls, edges: DataFrame, bbox: Box, radius: float) -> BorderRadiusIndex:
        """Index the edges for a search radius in degrees."""
        cell_size = max(radius / 2, bbox.span / _MAX_REACH_CELLS_ACROSS)
        margin = radius + 2 * TOLERANCE
        grid = Grid.over(bbox.grown(margin), cell_size, cell_size)
        candidates = grid.cover(
            edges,
            f"least(x1, x2) - {margin!r}D",
            f"least(y1, y2) - {margin!r}D",
            f"greatest(x1, x2) + {margin!r}D",
            f"greatest(y1, y2) + {margin!r}D",
        )
        return cls(
            grid,
            Lookup.of(
                _prune_candidate_edges(candidates, grid, "label").selectExpr(
                    *CELL, *_PREFIXED_EDGE_COLUMNS
                )
            ),
            radius,
        )

    def near(self, points: DataFrame) -> DataFrame:
        """Join points to candidate edges within the radius, adding ``border_label`` and ``border_distance``.

        The matches include the nearest edge of each label in range.
        """
        distances = self.edges.join(self.grid.with_cell(points), CELL).selectExpr(
            *points.columns,
            "_label AS border_label",
            f"sqrt({squared_distance_sql('boylam', 'enlem', prefix='_')}) AS border_distance",
        )
        return distances.where(f"border_distance <= {self.reach + TOLERANCE!r}D")


def initial_grid(bbox: Box) -> Grid:
    """Return the coarse, padded grid of square cells that starts a layer's nearest-edge search."""
    cell_size = bbox.span / _CELLS_ACROSS
    return Grid.over(bbox.grown(_MARGIN_CELLS * cell_size), cell_size, cell_size)


def _refine_candidate_edges(
    edges: DataFrame, bbox: Box, edge_count: int
) -> tuple[Grid, DataFrame]:
    """Return the finest grid and each cell's candidate edges, deduplicating shared edges to the smallest label."""
    grid = initial_grid(bbox)
    target_tiles = min(
        get_parallelism(edges.sparkSession), edge_count / _EDGES_PER_TILE
    )
    tile_size = _SPLIT if grid.cells / _SPLIT**2 >= target_tiles else 1
    routed = _repartition_by_tile(route_edges_to_cells(edges, grid), grid, tile_size)
    unique_edges = routed.groupBy(
        "tile", *CELL, *ENDPOINT_COLUMNS, *DIRECTION_COLUMNS
    ).agg(expr("min(label) AS label"))
    candidates = _prune_candidate_edges(unique_edges, grid, "tile")
    num_tiles = grid.cells / tile_size**2
    while grid.cells * _EDGES_PER_CELL < edge_count:
        grid, candidates = grid.refine(candidates, _SPLIT)
        candidates = _prune_candidate_edges(candidates, grid, "tile")
        if num_tiles < target_tiles:
            candidates = _repartition_by_tile(candidates, grid)
            num_tiles = grid.cells
    return grid, candidates


def _repartition_by_tile(
    candidates: DataFrame, grid: Grid, tile_size: int = 1
) -> DataFrame:
    """Repartition by tiles of ``tile_size`` cells per side, so each ``tile`` can be refined without a shuffle."""
    tiled = candidates.withColumn(
        "tile",
        expr(f"cell_y div {tile_size} * {grid.columns} + cell_x div {tile_size}"),
    )
    return tiled.repartition(get_parallelism(candidates.sparkSession), "tile")


def _prune_candidate_edges(
    candidates: DataFrame, grid: Grid, partition_col: str
) -> DataFrame:
    """Drop edges that are farther from every point of a square cell than the vertex nearest to the cell's centre.

    Moving from the centre to any point of the cell changes the difference between the squared distances to two
    locations by at most the cell size times the Manhattan distance between them.
    """
    x, y = grid.centre_sql()
    cell_size = f"{grid.width!r}D"
    cell_window = Window.partitionBy(partition_col, *CELL)
    with_centre = candidates.selectExpr(
        "*", f"{x} AS x", f"{y} AS y", "pow(x - x1, 2) + pow(y - y1, 2) AS to_start"
    )
    with_anchor = with_centre.withColumns(
        {
            f"anchor_{axis}": min_by(f"{axis}1", "to_start").over(cell_window)
            for axis in "xy"
        }
    )
    anchor_distance_sq = "(pow(x - anchor_x, 2) + pow(y - anchor_y, 2))"
    max_manhattan = "greatest(abs(x1 - anchor_x) + abs(y1 - anchor_y), abs(x2 - anchor_x) + abs(y2 - anchor_y))"
    tie_tolerance = f"{10 * TOLERANCE} * (sqrt({anchor_distance_sq}) + {cell_size})"
    is_candidate = f"{squared_distance_sql('x', 'y')} - {anchor_distance_sq} <= {cell_size} * {max_manhattan} + {tie_tolerance}"
    return with_anchor.where(is_candidate).selectExpr(*candidates.columns)
