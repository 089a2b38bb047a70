"""Exact nearest-neighbour join on the sphere, for two tables that may both be large."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, struct

from tremorgrid.execution import run_concurrently, materialize, spread
from tremorgrid.functions.sphere import (
    km_to_chord_squared_sql,
    chord_squared_sql,
    distance_km,
    enclosing_circle,
    chord_squared_to_km_sql,
    unit_vector,
)
from tremorgrid.operators.grid import CELL, Box, Grid
from tremorgrid.operators.joins import Lookup
from tremorgrid.operators.subdivision import CandidateTree

TIE_TOLERANCE_KM = 1e-9
# Initial number of tiles across the bounding box, and number of subdivisions per axis for a dense cell.
_TILES_ACROSS, _SPLIT = 16, 8


def find_nearest_site(
    points: DataFrame, key: str, sites: DataFrame, box: Box
) -> DataFrame:
    """Return each point's ``key`` with its nearest ``site`` and ``distance_km``, with no distance limit.

    Both DataFrames must have ``boylam`` and ``enlem``, and the points must lie in ``box``. Sites within
    ``TIE_TOLERANCE_KM`` of the minimum distance are tied, and ties are broken by the smallest ``site``.
    """
    tiles = Grid.over(box, box.span / _TILES_ACROSS, box.span / _TILES_ACROSS)
    unique_sites = (
        sites.groupBy("boylam", "enlem")
        .agg(F.min("site").alias("site"))
        .withColumn("at", unit_vector())
    )
    candidates = spread(
        materialize(
            _candidate_sites_by_tile(
                materialize(tiles.with_cell(unique_sites)), points, tiles
            )
        )
    )
    tree = CandidateTree.build(
        points, candidates, tiles, _SPLIT, _prune_candidate_sites, enclosing_circle()
    )

    chord_sq = chord_squared_sql("position", "at")
    tie_limit = km_to_chord_squared_sql(
        f"{chord_squared_to_km_sql(f'min({chord_sq})')} + {TIE_TOLERANCE_KM}"
    )
    candidate_pairs = tree.meet(spread(points).withColumn("position", unit_vector()))
    thresholds = candidate_pairs.groupBy(key, "boylam", "enlem").agg(
        expr(f"{tie_limit} AS tie_limit")
    )
    tied = tree.meet(
        thresholds.withColumn("position", unit_vector()),
        expr(f"{chord_sq} <= tie_limit"),
    )
    nearest_site = F.min(
        struct("site", distance_km("position", "at").alias("distance_km"))
    )
    return tied.groupBy(key).agg(nearest_site.alias("winner")).select(key, "winner.*")


def _candidate_sites_by_tile(
    sites: DataFrame, points: DataFrame, tiles: Grid
) -> DataFrame:
    """Replicate each ``site`` and its position ``at`` to the tiles where it may be some point's nearest site.

    The most central site of each tile is used to bound the search radius, which collects one row per tile.
    """
    with_centre = sites.withColumn("centre", unit_vector(*tiles.centre_sql()))
    central_site = min_by("at", expr(chord_squared_sql("at", "centre"))).alias(
        "central"
    )
    site_tiles, point_tiles = run_concurrently(
        points.sparkSession,
        with_centre.groupBy(*CELL).agg(*enclosing_circle(), central_site).collect,
        tiles.with_cell(points).groupBy(*CELL).agg(*enclosing_circle()).collect,
    )
    if not site_tiles or not point_tiles:
        return sites.select("site", "at", *CELL).limit(0)
    centres, radii, anchors = (
        np.array([tile[name] for tile in site_tiles])
        for name in ("middle", "radius", "central")
    )
    routes = []
    for target in point_tiles:
        search_radius = (
            np.linalg.norm(anchors - target.middle, axis=1).min() + 2 * target.radius
        )
        destination = {"to": target.asDict(recursive=True), "reach": search_radius}
        in_range = np.flatnonzero(
            np.linalg.norm(centres - target.middle, axis=1) - radii <= search_radius
        )
        routes += [
            {axis: site_tiles[index][axis] for axis in CELL} | destination
            for index in in_range
        ]
    routing = Lookup(
        points.sparkSession.createDataFrame(pa.Table.from_pylist(routes)), len(routes)
    )
    routed = routing.join(
        sites,
        CELL,
        condition=expr(f"{chord_squared_sql('at', 'to.middle')} <= reach * reach"),
    )
    return routed.selectExpr(
        "site", "at", *[f"int(to.{axis}) AS {axis}" for axis in CELL]
    )


def _prune_candidate_sites(listed: DataFrame, cells: int) -> DataFrame:
    """Drop candidates that are farther from every point in a cell than its anchor, the site nearest to its centre.

    This holds if the points' bounding circle lies entirely on the anchor's side of the two sites' bisecting plane.
    """
    distances = listed.withColumn("to_middle", expr(chord_squared_sql("at", "middle")))
    anchor = ", ".join(f"min_by(at.{axis}, to_middle) AS {axis}" for axis in "xyz")
    anchors = distances.groupBy(*CELL).agg(
        expr(f"struct({anchor}) AS anchor"), expr("min(to_middle) AS best")
    )
    tie_tolerance = "1e-12 * (sqrt(best) + radius)"
    is_candidate = f"to_middle - best <= 2 * radius * sqrt({chord_squared_sql('at', 'anchor')}) + {tie_tolerance}"
    return Lookup.at_most(cells, anchors).join(
        distances, CELL, condition=expr(is_candidate)
    )
