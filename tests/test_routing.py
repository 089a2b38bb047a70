"""Test that each edge is routed to every cell where it could be the nearest edge, with limited replication."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import table
from tremorgrid.operators.borders import initial_grid
from tremorgrid.operators.grid import Box
from tremorgrid.operators.polygons import ring_edges
from tremorgrid.operators.routing import route_edges_to_cells

GRID = initial_grid(Box(0, 0, 20, 8))


def make_island_polygons(num_vertices: int) -> list[tuple]:
    angles = np.linspace(0, 2 * np.pi, num_vertices, endpoint=False)
    ring = (0.8 + 0.2 * np.sin(7 * angles))[:, None] * np.column_stack(
        [np.cos(angles), np.sin(angles)]
    )
    return [
        (f"{x} {y}", [list(map(tuple, ring + [x, y]))])
        for x in range(1, 20, 2)
        for y in range(1, 8, 2)
    ]


@pytest.mark.parametrize("corners", [50, 2000])
def test_edge_replication_is_bounded_regardless_of_vertex_count(spark, corners):
    # Long edges must not cause short edges that start nearby to be replicated across the layer.
    edges_df = ring_edges(
        table(
            spark,
            "provinces",
            [*make_island_polygons(corners), ("long", [[(0.5, 0.5), (19, 7), (1, 7)]])],
        )
    )
    copy_counts_df = (
        route_edges_to_cells(edges_df, GRID)
        .where("il <> 'long'")
        .groupBy(*edges_df.columns)
        .count()
    )
    num_routed, avg_copies, max_copies = copy_counts_df.selectExpr(
        "count(*)", "avg(count)", "max(count)"
    ).first()
    assert (
        num_routed == 40 * corners and avg_copies < 5 and max_copies < GRID.cells / 12
    )


@pytest.mark.parametrize(
    "shapes",
    [
        make_island_polygons(30)[::7],
        [("long", [[(0, 0), (20, 8), (0, 8)]]), ("dot", [[(15, 1)]])],
    ],
)
def test_each_cell_receives_nearest_edges_of_its_points(spark, shapes):
    edges_df = ring_edges(table(spark, "provinces", shapes))
    endpoint_cols = ["x1", "y1", "x2", "y2"]
    routes = {
        tuple(row)
        for row in route_edges_to_cells(edges_df, GRID)
        .select("cell_x", "cell_y", *endpoint_cols)
        .collect()
    }
    edges = np.array(edges_df.select(*endpoint_cols).collect())
    starts = edges[:, :2]
    directions = edges[:, 2:] - edges[:, :2]
    cell_samples = np.vstack(
        [np.indices((2, 2)).reshape(2, -1).T, np.random.default_rng(0).random((12, 2))]
    )
    for cell in np.ndindex(GRID.columns, GRID.rows):
        offsets = ([GRID.west, GRID.south] + (cell + cell_samples) * GRID.width)[
            :, None
        ] - starts
        projections = np.clip(
            (offsets * directions).sum(axis=2)
            / np.maximum((directions**2).sum(axis=1), 1e-30),
            0,
            1,
        )
        distances = np.linalg.norm(
            offsets - projections[..., None] * directions, axis=2
        )
        is_nearest = (distances <= distances.min(axis=1, keepdims=True) + 1e-9).any(
            axis=0
        )
        assert {(*cell, *edge) for edge in edges[is_nearest].tolist()} <= routes
