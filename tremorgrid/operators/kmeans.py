"""K-means clustering of coordinates, with few passes over the data and no empty clusters."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from tremorgrid.operators.grid import CELL, Box, Grid

Centre = tuple[float, float]

# The fit has converged when every centre is within this many degrees of the mean of its points.
CONVERGENCE_TOLERANCE = 0.018
_SEED_CELLS_ACROSS, _SEED_STEPS = 200, 100


def fit_centres(points: DataFrame, k: int, bbox: Box) -> list[Centre]:
    """Fit ``k`` sorted centres to ``boylam`` and ``enlem`` in ``bbox``, or return the distinct points if fewer.

    Each iteration of Lloyd's algorithm is one aggregation over all points, and good initialization keeps the count
    low. The centre of an empty cluster is reassigned to the farthest point of another cluster.
    """
    centres = _init_centres(points, k, bbox)
    while centres:
        clusters = (
            with_nearest_centre(points, centres)
            .groupBy("centre_boylam", "centre_enlem")
            .agg(
                expr(
                    "min(boylam) < max(boylam) OR min(enlem) < max(enlem) AS divisible"
                ),
                expr("(avg(boylam), avg(enlem)) AS mean"),
                expr(
                    "(max_by(boylam, squared_error), max_by(enlem, squared_error)) AS farthest"
                ),
                expr("sum(squared_error) AS cost"),
            )
            .collect()
        )
        clusters.sort(key=lambda cluster: -cluster.cost)
        centre_updates = {
            tuple(c[:2]): tuple(c.mean if c.divisible else c.farthest) for c in clusters
        }
        added_centres = [tuple(c.farthest) for c in clusters if c.divisible][
            : k - len(clusters)
        ]
        tolerance = CONVERGENCE_TOLERANCE if any(c.divisible for c in clusters) else 0
        if not added_centres and all(
            math.dist(old, new) <= tolerance for old, new in centre_updates.items()
        ):
            return sorted(centre_updates)
        centres = sorted({*centre_updates.values(), *added_centres})
    return []


def with_nearest_centre(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add the 1-based ``cluster``, its centre coordinates and the ``squared_error``. Ties go to the first centre."""

    def centre_array_sql(template: str) -> str:
        elements = ", ".join(
            template.format(x=f"{x!r}D", y=f"{y!r}D") for x, y in centres
        )
        return f"CAST(array({elements}) AS array<double>)"

    return points.selectExpr(
        "*",
        f"{centre_array_sql('pow(boylam - {x}, 2) + pow(enlem - {y}, 2)')} AS errors",
    ).selectExpr(
        *points.columns,
        "array_min(errors) AS squared_error",
        "int(array_position(errors, squared_error)) AS cluster",
        f"get({centre_array_sql('{x}')}, cluster - 1) AS centre_boylam",
        f"get({centre_array_sql('{y}')}, cluster - 1) AS centre_enlem",
    )


def _init_centres(points: DataFrame, k: int, bbox: Box) -> list[Centre]:
    """Initialize centres with weighted k-means++ on a fixed grid, whose size is independent of the point count."""
    grid = Grid.over(
        bbox, bbox.span / _SEED_CELLS_ACROSS, bbox.span / _SEED_CELLS_ACROSS
    )
    cells = (
        grid.with_cell(points)
        .groupBy(*CELL)
        .agg(avg("boylam"), avg("enlem"), count("*"))
        .collect()
    )
    if not cells:
        return []
    positions, weights = np.hsplit(np.array(sorted(cells))[:, 2:], [2])

    def compute_squared_distances(centres: np.ndarray) -> np.ndarray:
        return (positions[:, :1] - centres[:, 0]) ** 2 + (
            positions[:, 1:] - centres[:, 1]
        ) ** 2

    rng, centres = np.random.default_rng(0), positions[[weights.argmax()]]
    while (
        len(centres) < k
        and (
            costs := weights
            * compute_squared_distances(centres).min(axis=1, keepdims=True)
        ).any()
    ):
        candidates = rng.choice(positions, 8, p=costs.ravel() / costs.sum())
        centres = np.vstack(
            [
                centres,
                candidates[
                    np.minimum(costs, weights * compute_squared_distances(candidates))
                    .sum(axis=0)
                    .argmin()
                ],
            ]
        )
    for _ in range(_SEED_STEPS):
        assignments = compute_squared_distances(centres).argmin(axis=1)
        x_sums, y_sums, weight_sums = (
            np.bincount(assignments, column)
            for column in np.hstack([positions * weights, weights]).T
        )
        previous_centres, centres = (
            centres,
            np.c_[x_sums, y_sums][weight_sums > 0] / weight_sums[weight_sums > 0, None],
        )
        if np.array_equal(previous_centres, centres):
            break
    return sorted(map(tuple, centres.tolist()))
