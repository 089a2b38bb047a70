"""Great-circle radius queries that avoid a cross join between centres and points.

Centres and points must have ``boylam`` and ``enlem`` and lie in the given bounding box.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lead

from tremorgrid.execution import run_concurrently, materialize, spread, get_parallelism
from tremorgrid.functions.sphere import (
    KM_PER_DEGREE,
    reach_past_center_sql,
    km_to_chord_squared_sql,
    circle_bounds_sql,
    enclosing_circle,
    unit_vector,
    within_km,
)
from tremorgrid.operators.grid import CELL, Box, Grid
from tremorgrid.operators.joins import Lookup, salted_join
from tremorgrid.operators.partners import ProximityMatcher
from tremorgrid.operators.range_totals import RangeAggregator

_POSITION_COLUMNS = ("boylam", "enlem")


def totals_within(
    centres: DataFrame, points: DataFrame, measures: Sequence[str], km: float, box: Box
) -> DataFrame:
    """Add to each centre the exact sum of each measure over the points at most ``km`` away, or null if none."""
    grid = Grid.over(box, km / KM_PER_DEGREE, km / KM_PER_DEGREE)
    location_totals = points.groupBy(*_POSITION_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    locations, circles = run_concurrently(
        points.sparkSession,
        lambda: materialize(
            grid.with_cell(location_totals).withColumn("at", unit_vector())
        ),
        lambda: grid.cover(_distinct_centres(centres), *circle_bounds_sql(km)),
    )
    aggregator = RangeAggregator(
        bucket=CELL,
        axes=grid.axes(),
        totals=dict.fromkeys(measures, "sum"),
        holds=within_km("centre", "at", km),
        outline=enclosing_circle(),
        touches=expr(f"{reach_past_center_sql('centre', km)} >= -radius"),
        encloses=expr(f"{reach_past_center_sql('centre', km)} >= radius"),
    )
    totals = aggregator.of(
        circles.withColumnsRenamed({"boylam": "x", "enlem": "y"}), ["x", "y"], locations
    )
    return salted_join(
        centres, totals.toDF(*_POSITION_COLUMNS, *measures), _POSITION_COLUMNS, "left"
    )


def points_within_radius(
    centres: DataFrame, group: str, points: DataFrame, km: float, box: Box
) -> DataFrame:
    """Return each point's non-coordinate columns once per ``group`` that has a centre at most ``km`` away.

    Those columns must uniquely identify a point. If one circle covers a whole cell, its points skip the distance check
    for that group. The remaining points are matched against the centres whose circles overlap their cell.
    """
    grid = Grid.of_diagonal(box, km / 2)
    cell_radius_km = grid.half_diagonal * KM_PER_DEGREE
    candidate_cells = grid.cover(
        _distinct_centres(centres, group), *circle_bounds_sql(km)
    )
    candidate_cells = candidate_cells.withColumn(
        "middle", unit_vector(*grid.centre_sql())
    )
    overlaps = materialize(
        candidate_cells.where(within_km("centre", "middle", km + cell_radius_km))
    )
    covers_cell = within_km("centre", "middle", km - cell_radius_km)
    coverage = Lookup.of(
        overlaps.groupBy(group, *CELL).agg(bool_or(covers_cell).alias("covered"))
    )

    joined = coverage.join(grid.with_cell(points).withColumn("at", unit_vector()), CELL)
    output_cols = [group, *points.drop(*_POSITION_COLUMNS).columns]
    queries = materialize(
        joined.where("NOT covered").selectExpr(
            *output_cols, *CELL, "0L AS own_time", "at AS own_at"
        )
    )
    candidates = (
        coverage.where("NOT covered")
        .join(overlaps, [group, *CELL], "left_semi")
        .selectExpr(
            group,
            *CELL,
            *_POSITION_COLUMNS,
            "xxhash64(centre) AS other_id",
            "0L AS other_time",
            "centre AS other_at",
        )
    )
    # The centres whose circles overlap a cell span about eight cells along each axis.
    candidate_grid = Grid.over(box, 8 * grid.width, 8 * grid.height)
    matched = ProximityMatcher(
        output_cols, [group, *CELL], candidate_grid, km
    ).satisfied(queries, candidates)
    return joined.where("covered").select(*output_cols).unionByName(matched)


def approx_total_within(
    centres: DataFrame,
    points: DataFrame,
    measure: str,
    km: float,
    error_km: float,
    box: Box,
) -> DataFrame:
    """Add to each centre the sum of an integer measure over the points within ``km``, plus or minus ``error_km``.

    Both sides snap to cells whose diagonal is ``error_km``. A circle covers one run of cells in each grid row, so each
    cell's total is added where a run starts and subtracted where it ends, and a prefix sum gives the value of every
    cell. After one pass over the points, the cost depends only on the size of the grid.
    """
    grid = Grid.of_diagonal(box, error_km)
    radius_rows = int(km / KM_PER_DEGREE / grid.height)
    totals = grid.with_cell(points).groupBy(*CELL).agg(F.sum(measure).alias("total"))
    latitude = f"radians({grid.centre_sql()[1]})"
    lon_haversine = f"({km_to_chord_squared_sql(km)} / 4 - pow(sin((here - origin) / 2), 2)) / (cos(here) * cos(origin))"
    half_width = (
        f"int(degrees(2 * asin(sqrt(greatest({lon_haversine}, 0)))) / {grid.width!r}D)"
    )
    run_bounds = "array((cell_x - half AS cell_x, total AS step), (cell_x + half + 1 AS cell_x, -total AS step))"
    deltas = (
        totals.repartition(
            get_parallelism(points.sparkSession),
            expr(f"cell_x div {2 * radius_rows + 1}"),
        )
        .selectExpr(
            "*",
            f"{latitude} AS origin",
            f"explode(sequence({-radius_rows}, {radius_rows})) AS rise",
        )
        .withColumn("cell_y", expr("cell_y + rise"))
        .selectExpr("*", f"{latitude} AS here", f"{half_width} AS half")
        .selectExpr("cell_y", f"inline({run_bounds})")
        .groupBy(*CELL)
        .agg(expr("sum(step) AS step"))
    )
    x_window = Window.partitionBy("cell_y").orderBy("cell_x")
    runs = deltas.withColumns(
        {measure: F.sum("step").over(x_window), "stop": lead("cell_x").over(x_window)}
    )
    raster = runs.selectExpr(
        "explode(sequence(cell_x, stop - 1)) AS cell_x", "cell_y", measure
    )
    return (
        Lookup.of(raster)
        .join(grid.with_cell(centres), CELL, "left")
        .drop(*CELL)
        .fillna({measure: 0})
    )


def _distinct_centres(centres: DataFrame, *groups: str) -> DataFrame:
    return spread(
        materialize(
            centres.select(*groups, *_POSITION_COLUMNS)
            .distinct()
            .withColumn("centre", unit_vector())
        )
    )
