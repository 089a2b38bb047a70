"""Province-level and gridded tables for the hazard maps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from tremorgrid import study
from tremorgrid.execution import run_concurrently, materialize
from tremorgrid.functions.numbers import format_one_decimal
from tremorgrid.functions.text import trim_whitespace
from tremorgrid.operators.grid import CELL
from tremorgrid.operators.polygon_measures import with_measures
from tremorgrid.plans.hazard.scores import province_scores
from tremorgrid.plans.hazard.tallies import hazard_sort_order
from tremorgrid.sources.tables import load

NUM_LABELLED_PROVINCES = 5

CELLS_PER_DEGREE = 10
# Standard deviation and truncation radius of the Gaussian smoothing kernel, in cells.
SMOOTHING_SIGMA, SMOOTHING_REACH = 2, 5
_GRID_COLUMNS = range(
    int(study.REGION.west * CELLS_PER_DEGREE), int(study.REGION.east * CELLS_PER_DEGREE)
)
_GRID_ROWS = range(
    int(study.REGION.south * CELLS_PER_DEGREE),
    int(study.REGION.north * CELLS_PER_DEGREE),
)


def compute_province_geometry(provinces: DataFrame) -> DataFrame:
    """Compute each province's area, centroid and perimeter, in degrees."""
    return materialize(
        with_measures(
            provinces.select("il", trim_whitespace("il").alias("il_adi"), "rings"), "il"
        )
    )


def build_risk_map(scores: DataFrame, geometry: DataFrame) -> DataFrame:
    """Join province geometry to scores, defaulting to 0, and label the top provinces at their centroids."""
    is_top_ranked = (
        row_number().over(Window.orderBy(*hazard_sort_order()))
        <= NUM_LABELLED_PROVINCES
    )
    scored = geometry.join(
        scores.select("il_adi", "sismik_skor", is_top_ranked.alias("top_five")),
        "il_adi",
        "left",
    )
    label = when(
        col("top_five"), concat("il_adi", lit("\n"), format_one_decimal("sismik_skor"))
    )
    return scored.fillna({"sismik_skor": 0.0, "top_five": False}).select(
        "il",
        "il_adi",
        "sismik_skor",
        "top_five",
        label.alias("label"),
        *[
            expr(f"if(top_five, centroid_{axis}, NULL) AS label_{axis}")
            for axis in "xy"
        ],
    )


def aggregate_by_cell(quakes: DataFrame) -> DataFrame:
    """Compute the count, maximum magnitude and coordinate sums of the study reports in each 0.1-degree cell."""
    cells = study.filter_study_reports(quakes).groupBy(
        expr(
            f"int(least(floor(boylam * {CELLS_PER_DEGREE}), {_GRID_COLUMNS[-1]})) AS cell_x"
        ),
        expr(
            f"int(least(floor(enlem * {CELLS_PER_DEGREE}), {_GRID_ROWS[-1]})) AS cell_y"
        ),
    )
    return cells.agg(
        expr("count(*) AS sayi"),
        expr("max(buyukluk) AS max_buyukluk"),
        expr("sum(boylam) AS boylam_sum"),
        expr("sum(enlem) AS enlem_sum"),
    )


def build_density_grid(quakes: DataFrame) -> DataFrame:
    """Return every cell in the region with its report count and Gaussian-smoothed annual rate."""
    all_cells = quakes.sparkSession.range(
        _GRID_COLUMNS.start, _GRID_COLUMNS.stop, numPartitions=1
    ).selectExpr(
        "int(id) AS cell_x",
        f"explode(sequence({_GRID_ROWS[0]}, {_GRID_ROWS[-1]})) AS cell_y",
    )
    cell_counts = all_cells.join(aggregate_by_cell(quakes), list(CELL), "left").fillna(
        {"sayi": 0}
    )
    # The Gaussian kernel is separable on a rectangular grid, so two 1D passes replace one 2D pass.
    smoothed = _smooth_along_axis(
        _smooth_along_axis(cell_counts.withColumn("level", col("sayi")), *CELL),
        *reversed(CELL),
    )
    return smoothed.selectExpr(
        *CELL, "sayi", "max_buyukluk", f"level / {study.STUDY_YEARS} AS smoothed_rate"
    )


def province_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's geometry, including the centroid used to position its map label."""
    return compute_province_geometry(load(spark, data_dir, "provinces"))


def seismic_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hazard map table: all provinces with their scores, and labels for the top five."""
    quakes = load(spark, data_dir, "quakes")
    provinces = load(spark, data_dir, "provinces")
    map_inputs = run_concurrently(
        spark,
        lambda: province_scores(quakes, provinces),
        lambda: compute_province_geometry(provinces),
    )
    return build_risk_map(*map_inputs)


def quake_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map earthquake activity on a 0.1-degree grid, independent of administrative boundaries."""
    return build_density_grid(load(spark, data_dir, "quakes"))


def _smooth_along_axis(
    cells: DataFrame, axis_col: str, partition_col: str
) -> DataFrame:
    """Replace ``level`` with its Gaussian-weighted mean along one axis. Cells outside the grid have zero weight."""
    window = (
        Window.partitionBy(partition_col)
        .orderBy(axis_col)
        .rowsBetween(-SMOOTHING_REACH, SMOOTHING_REACH)
    )
    weights = ", ".join(
        f"{math.exp(-(offset**2) / (2 * SMOOTHING_SIGMA**2))!r}D"
        for offset in range(SMOOTHING_REACH + 1)
    )
    weight = f"array({weights})[abs(cell.{axis_col} - {axis_col})]"
    weighted_sum, total_weight = (
        f"aggregate(nearby, 0D, (s, cell) -> s + {term})"
        for term in (f"{weight} * cell.level", weight)
    )
    with_neighbours = cells.withColumn(
        "nearby", collect_list(struct(axis_col, "level")).over(window)
    )
    return with_neighbours.withColumn(
        "level", expr(f"{weighted_sum} / {total_weight}")
    ).drop("nearby")
