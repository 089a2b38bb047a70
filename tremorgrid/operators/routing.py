"""Route each edge of a layer only to the coarse grid cells in which it may be the nearest edge.

Edges are aggregated into blocks, each with a bounding box and one representative vertex. There are fewer than 30,000
blocks, regardless of the edge count. A block's box gives a lower bound on the distance to its edges, and any vertex
gives an upper bound on the distance to the nearest edge, which prunes all but a few cells for each block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tremorgrid.functions.planar import TOLERANCE
from tremorgrid.operators.grid import Grid
from tremorgrid.operators.joins import Lookup

# Number of minimum-size blocks, and of individually tested squares, along each side of a cell.
_BLOCKS_PER_SIDE, _SQUARES_PER_SIDE = 6, 4
# Number of cells along each side of a patch. Testing the whole patch first prunes nearly all blocks for its cells.
_CELLS_PER_PATCH = 2


class _BlockBounds(NamedTuple):
    """Parallel arrays of each block's bounding box and representative vertex ``x``, ``y``."""

    block: np.ndarray
    west: np.ndarray
    south: np.ndarray
    east: np.ndarray
    north: np.ndarray
    x: np.ndarray
    y: np.ndarray


def route_edges_to_cells(edges: DataFrame, grid: Grid) -> DataFrame:
    """Replicate each edge to the square cells where it may be nearest, or tied for nearest, to some point."""
    keyed_edges = edges.withColumn("block", _block_key(grid))
    bounds = keyed_edges.groupBy("block").agg(
        expr("min(least(x1, x2)) AS west"),
        expr("min(y1) AS south"),
        expr("max(greatest(x1, x2)) AS east"),
        expr("max(y2) AS north"),
        expr("min_by(x1, y1) AS x"),
        expr("min(y1) AS y"),
    )
    routes = _block_cell_pairs(
        _BlockBounds(*(column.to_numpy() for column in bounds.toArrow().columns)), grid
    )
    routes_df = edges.sparkSession.createDataFrame(
        routes, "block bigint, cell_x int, cell_y int"
    )
    return Lookup(routes_df, len(routes)).join(keyed_edges, ["block"]).drop("block")


def _block_key(grid: Grid) -> Column:
    """Key edges by size class and start square of that size, so long edges do not inflate the boxes of short ones."""
    min_side = f"{grid.width / _BLOCKS_PER_SIDE!r}D"
    size_class = f"ceil(log2(greatest(half / {min_side}, 1)))"
    side = f"({min_side} * pow(2, {size_class}))"
    column = f"floor((x1 - {grid.west!r}D) / {side})"
    row = f"floor((y1 - {grid.south!r}D) / {side})"
    return expr(f"shiftleft({size_class}, 40) + shiftleft({row}, 20) + {column}")


def _block_cell_pairs(blocks: _BlockBounds, grid: Grid) -> pa.Table:
    """Return the (block, cell) pairs that remain after pruning."""
    num_squares = _CELLS_PER_PATCH * _SQUARES_PER_SIDE
    x_offsets, y_offsets = (
        np.indices((num_squares, num_squares)).reshape(2, -1) + 0.5
    ) / _SQUARES_PER_SIDE
    pairs = [np.zeros((3, 0), np.int64)]

    def candidate_mask(
        bounds: _BlockBounds, column: np.ndarray, row: np.ndarray, side_in_cells: float
    ) -> np.ndarray:
        x = grid.west + column * grid.width
        y = grid.south + row * grid.height
        return _may_be_nearest(
            bounds, x[:, None], y[:, None], side_in_cells * grid.width
        )

    for left in range(0, grid.columns if len(blocks.block) else 0, _CELLS_PER_PATCH):
        for bottom in range(0, grid.rows, _CELLS_PER_PATCH):
            column, row = left + x_offsets, bottom + y_offsets
            mask = candidate_mask(
                blocks,
                column.mean(keepdims=True),
                row.mean(keepdims=True),
                _CELLS_PER_PATCH,
            )[0]
            candidates = _BlockBounds(*(values[mask] for values in blocks))
            square_mask = candidate_mask(candidates, column, row, 1 / _SQUARES_PER_SIDE)
            cell_mask = square_mask.reshape(
                *[_CELLS_PER_PATCH, _SQUARES_PER_SIDE] * 2, -1
            ).any(axis=(1, 3))
            cell_x, cell_y, block_index = np.nonzero(
                cell_mask[: grid.columns - left, : grid.rows - bottom]
            )
            pairs.append(
                np.array(
                    [candidates.block[block_index], left + cell_x, bottom + cell_y]
                )
            )
    return pa.table(list(np.hstack(pairs)), ["block", "cell_x", "cell_y"])


def _may_be_nearest(
    blocks: _BlockBounds, x: np.ndarray, y: np.ndarray, side: float
) -> np.ndarray:
    """Return a mask of the blocks that may be at least as close as the anchor to some point of each square.

    Squares are centred at ``x``, ``y``, and the anchor is the vertex nearest to the centre. Moving from the centre to
    any point of the square changes the difference between the squared distances to two locations by at most ``side``
    times their Manhattan distance.
    """
    vertex_dist_sq = (x - blocks.x) ** 2 + (y - blocks.y) ** 2
    anchor = vertex_dist_sq.argmin(axis=1, keepdims=True)
    anchor_dist_sq = vertex_dist_sq.min(axis=1, keepdims=True)
    box_dist_sq = (x - np.clip(x, blocks.west, blocks.east)) ** 2 + (
        y - np.clip(y, blocks.south, blocks.north)
    ) ** 2
    max_manhattan = np.maximum(
        blocks.east - blocks.x[anchor], blocks.x[anchor] - blocks.west
    )
    max_manhattan += np.maximum(
        blocks.north - blocks.y[anchor], blocks.y[anchor] - blocks.south
    )
    return box_dist_sq - anchor_dist_sq <= side * max_manhattan + 10 * TOLERANCE * (
        np.sqrt(anchor_dist_sq) + side
    )
