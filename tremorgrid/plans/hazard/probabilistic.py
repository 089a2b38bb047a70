"""Probabilistic seismic hazard: expected intensity per return period, allowing for events absent from a short catalogue.

The catalogue is aggregated into the smoothed rates of the fixed-size density grid. Each cell is a source of earthquakes
of all magnitudes and contributes to every site, with no distance cutoff. Hazard is computed on a lattice finer than the
grid, distributed across the cluster by latitude, and bilinearly interpolated for each area. The cost of the expensive
step is therefore independent of the size of both input tables, and the areas are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tremorgrid import study
from tremorgrid.execution import (
    materialize,
    new_scratch_path,
    pickle_by_value,
    get_parallelism,
)
from tremorgrid.functions.hazard_curves import (
    HazardCurves,
    GroundMotionModel,
    SourceGrid,
)
from tremorgrid.functions.numbers import finite_or_null_sql
from tremorgrid.operators.grid import CELL, Grid
from tremorgrid.operators.joins import Lookup
from tremorgrid.plans.catalog.reconciliation import deduplicated_study_reports
from tremorgrid.plans.hazard.maps import CELLS_PER_DEGREE, build_density_grid
from tremorgrid.plans.hazard.shaking import (
    ATTENUATION,
    BASE_INTENSITY,
    PER_MAGNITUDE,
    USUAL_DEPTH_KM,
)
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import load

# Exceedance probabilities of 50%, 10% and 2% in 50 years, as required by building codes.
RETURN_PERIODS = (72, 475, 2475)
DEFAULT_SHAKING_LAW = GroundMotionModel(
    BASE_INTENSITY, PER_MAGNITUDE, ATTENUATION, USUAL_DEPTH_KM
)

# Every source has a lattice point directly above it, where the hazard peaks.
_LATTICE = Grid.over(
    study.REGION, 1 / (2 * CELLS_PER_DEGREE), 1 / (4 * CELLS_PER_DEGREE)
)
# Initialising a task's lookup tables costs about as much as computing a dozen latitude rows.
_MIN_PARALLELS_PER_TASK = 24


def compute_expected_shaking(
    population: DataFrame,
    density: DataFrame,
    periods: Sequence[int] = RETURN_PERIODS,
    model: GroundMotionModel = DEFAULT_SHAKING_LAW,
) -> DataFrame:
    """Compute ``intensity_<period>`` for each area and return period, using :func:`build_density_grid` cells as sources.

    With the default model, results are within 0.5% or 0.005 of the exact values. They are null for areas outside the
    region, and when all sources combined produce at most one earthquake in the return period.
    """
    lattice = Lookup.at_most(
        _LATTICE.cells + _LATTICE.columns,
        materialize(_compute_lattice_edges(density, periods, model)),
    )
    in_region_coords = [
        when(study.in_region(), col(axis)).alias(axis) for axis in ("boylam", "enlem")
    ]
    areas = _LATTICE.with_cell(population.select("area_id", *in_region_coords))
    lattice_x, lattice_y = (
        f"({offset}) / {cell_size!r}D" for offset, cell_size in _LATTICE.axes().items()
    )
    areas = areas.selectExpr(
        "area_id",
        *CELL,
        f"{lattice_x} - cell_x AS across",
        f"{lattice_y} - cell_y AS up",
    )
    with_south_edge = lattice.join(areas, CELL, "left").withColumnsRenamed(
        {"west": "south_west", "east": "south_east"}
    )
    with_corners = lattice.join(
        with_south_edge.withColumn("cell_y", col("cell_y") + 1), CELL, "left"
    )

    def interpolate_sql(i: int) -> str:
        south, north = (
            f"({prefix}west[{i}] * (1 - across) + {prefix}east[{i}] * across)"
            for prefix in ("south_", "")
        )
        return finite_or_null_sql(f"({south} * (1 - up) + {north} * up)")

    return with_corners.selectExpr(
        "area_id",
        *[
            f"{interpolate_sql(i)} AS intensity_{period}"
            for i, period in enumerate(periods)
        ],
    )


def probabilistic_hazard_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each area's expected intensity for return periods of 72, 475 and 2475 years."""
    density = build_density_grid(
        deduplicated_study_reports(
            load(spark, data_dir, "quakes"), study.COMPLETE_MAGNITUDE
        )
    )
    intensities = compute_expected_shaking(load(spark, data_dir, "population"), density)
    return write_table(
        intensities, f"{output_dir or new_scratch_path(spark, 'hazard-map')}/hazard_map"
    )


def _compute_lattice_edges(
    density: DataFrame, periods: Sequence[int], model: GroundMotionModel
) -> DataFrame:
    """Compute the intensities at the ``west`` and ``east`` ends of each lattice cell's southern edge."""
    spark = density.sparkSession
    cells = (
        density.select(*CELL, "smoothed_rate")
        .toArrow()
        .sort_by([("cell_y", "ascending"), ("cell_x", "ascending")])
    )
    latitudes = (np.unique(cells["cell_y"]) + 0.5) / CELLS_PER_DEGREE
    sources = SourceGrid(
        cells["smoothed_rate"].to_numpy().reshape(len(latitudes), -1),
        latitudes,
        1 / CELLS_PER_DEGREE,
    )
    num_partitions = min(
        get_parallelism(spark), _LATTICE.rows // _MIN_PARALLELS_PER_TASK
    )
    latitude_rows = spark.range(
        0, _LATTICE.rows + 1 if sources.rates.any() else 0, numPartitions=num_partitions
    )
    latitude_rows = latitude_rows.selectExpr(
        "int(id) AS cell_y", f"{_LATTICE.south!r}D + id * {_LATTICE.height!r}D AS enlem"
    )
    compute_partition = partial(
        pickle_by_value(_compute_intensities_by_latitude),
        partial(pickle_by_value(HazardCurves), sources, model, periods),
    )
    return latitude_rows.mapInArrow(
        compute_partition,
        "cell_x int, cell_y int, west array<double>, east array<double>",
    )


def _compute_intensities_by_latitude(
    set_up: partial, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    curves = None
    for latitude_row in (row for batch in batches for row in batch.to_pylist()):
        curves = curves or set_up()
        intensities = pa.array(curves.intensities(latitude_row["enlem"]).tolist())
        cell_x = np.arange(len(intensities) - 1, dtype=np.int32)
        cell_y = np.full_like(cell_x, latitude_row["cell_y"])
        yield pa.record_batch(
            {
                "cell_x": cell_x,
                "cell_y": cell_y,
                "west": intensities[:-1],
                "east": intensities[1:],
            }
        )
