"""Radius aggregations around the points of a regular lattice, and greedy selection of non-overlapping circles."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from tremorgrid.functions.sphere import (
    EARTH_RADIUS_KM,
    KM_PER_DEGREE,
    km_to_chord_squared_sql,
)
from tremorgrid.operators.grid import Box


class Lattice(NamedTuple):
    """The points of a bounding box, boundary included, whose coordinates are multiples of ``1 / per_degree``."""

    box: Box
    per_degree: int

    def totals_within(
        self, points: DataFrame, value_col: str, radius_km: float
    ) -> DataFrame:
        """Aggregate the points within ``radius_km`` of each lattice point, omitting lattice points with none.

        Returns ``boylam``, ``enlem``, the ``points`` count and the sum of ``value_col``.

        A point's circle covers one interval of each lattice row. Its value is added at the start and subtracted
        past the end, so a running sum along the row gives the totals, which are exact for integers and decimals.
        Deltas are aggregated map-side, so the shuffle scales with the lattice size rather than the point count.
        """
        west, south = (math.ceil(bound * self.per_degree) for bound in self.box[:2])
        east, north = (math.floor(bound * self.per_degree) for bound in self.box[2:])
        scale = f"{self.per_degree}D"
        radius_deg = f"{radius_km / KM_PER_DEGREE!r}D"
        point_lat = "radians(enlem)"
        row_lat = f"radians(y / {scale})"
        row_range = f"sequence(floor((enlem - {radius_deg}) * {scale}), ceil((enlem + {radius_deg}) * {scale}))"
        remaining_haversine = f"{km_to_chord_squared_sql(radius_km)} / 4 - pow(sin(({row_lat} - {point_lat}) / 2), 2)"
        lon_haversine = f"({remaining_haversine}) / (cos({point_lat}) * cos({row_lat}))"
        intervals = (
            points.selectExpr("*", f"explode({row_range}) AS y")
            .where(f"y BETWEEN {south} AND {north}")
            .selectExpr("*", f"explode(array({lon_haversine})) AS across")
            .where("across >= 0")
            .selectExpr(
                "*",
                "degrees(2 * asin(sqrt(across))) AS half",
                f"greatest(ceil((boylam - half) * {scale}), {west}) AS first",
                f"least(floor((boylam + half) * {scale}), {east}) AS last",
            )
            .where("first <= last")
        )
        endpoints_sql = (
            "inline(array((first AS x, 1 AS sense), (last + 1 AS x, -1 AS sense)))"
        )
        deltas = (
            intervals.selectExpr("y", value_col, endpoints_sql)
            .groupBy("y", "x")
            .agg(
                expr("sum(sense) AS points"),
                expr(f"sum(if(sense > 0, {value_col}, -{value_col})) AS {value_col}"),
            )
        )
        row_window = Window.partitionBy("y").orderBy("x")
        running_sums = {
            name: F.sum(name).over(row_window) for name in ("points", value_col)
        }
        interval_totals = deltas.withColumns(
            {**running_sums, "stop": lead("x").over(row_window)}
        ).where("points > 0")
        lattice_totals = interval_totals.withColumn(
            "x", expr("explode(sequence(x, stop - 1))")
        )
        return lattice_totals.selectExpr(
            f"x / {scale} AS boylam", f"y / {scale} AS enlem", "points", value_col
        )


def thin_by_distance(
    longitudes: np.ndarray, latitudes: np.ndarray, min_distance_km: float
) -> np.ndarray:
    """Greedily select points more than ``min_distance_km`` apart, in input order, and return their indices."""
    lon = np.radians(longitudes)
    lat = np.radians(latitudes)
    vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    is_candidate = np.ones(len(vectors), bool)
    selected = []
    while is_candidate.any():
        selected.append(is_candidate.argmax())
        is_candidate &= vectors @ vectors[selected[-1]] < math.cos(
            min_distance_km / EARTH_RADIUS_KM
        )
        is_candidate[selected[-1]] = False
    return np.array(selected, np.int64)
