"""Frequency and intensity of shaking from recorded earthquakes in each inhabited area.

Each tile's places are cogrouped with the earthquakes that affect it, in blocks of bounded size, so the place-earthquake
cross product is never materialised as rows. An earthquake reaches each intensity grade within an isoseismal circle.
A block's places are recursively bisected, and a circle that contains a whole chunk is counted without per-place checks.
Per-place distances are computed only for circles whose boundary crosses a leaf chunk and for earthquakes that could be
the strongest in that chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, when

from tremorgrid import study
from tremorgrid.execution import new_scratch_path, pickle_by_value, stored
from tremorgrid.functions.sphere import EARTH_RADIUS_KM, circle_bounds_sql, unit_vector
from tremorgrid.operators.grid import CELL, Grid
from tremorgrid.operators.joins import salted_cogroup, salted_join
from tremorgrid.plans.catalog.reconciliation import deduplicated_study_reports
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import load

INTENSITY_GRADES = (6, 7, 8)
# Intensities within this tolerance are treated as equal.
TOLERANCE = 1e-9
USUAL_DEPTH_KM, LEAST_DEPTH_KM = 10.0, 1.0
# Source intensity is defined at 1 km from the hypocentre and drops by ATTENUATION per tenfold increase in distance.
BASE_INTENSITY = 3.0
PER_MAGNITUDE = 1.5
ATTENUATION = 3.5
SOURCE_INTENSITY_SQL = f"{PER_MAGNITUDE}D * buyukluk + {BASE_INTENSITY}D"

_POSITION_COLUMNS = ("boylam", "enlem")
_HYPOCENTRE_COLUMNS = ("x", "y", "z", "depth", "strength")
_COUNT_COLUMNS = tuple(f"shaken_{grade}" for grade in INTENSITY_GRADES)
_SHAKING_COLUMN_TYPES = dict.fromkeys(
    [*_POSITION_COLUMNS, "intensity"], "double"
) | dict.fromkeys(["record_id", *_COUNT_COLUMNS], "bigint")
# An intensity below this neither reaches a grade nor ties with one that does.
_MIN_INTENSITY = INTENSITY_GRADES[0] - 3 * TOLERANCE
_TILE_GRID = Grid.over(study.REGION, 0.5, 0.4)
# The chunk size at which splitting costs more than it saves, and the number of pairs that fit in the CPU cache.
_FEW_PLACES, _PAIRS_AT_ONCE = 128, 1 << 16


def shaking(population: DataFrame, earthquakes: DataFrame) -> DataFrame:
    """Count the earthquakes that reached each intensity grade in each area, and find the one with the highest intensity.

    The strongest earthquake is null if none reached the lowest grade. All metrics are null for areas outside the region.
    """
    places = stored(
        population.where(study.in_region()).select(*_POSITION_COLUMNS).distinct()
    )
    tiled_places = (
        _TILE_GRID.with_cell(places)
        .withColumn("at", unit_vector())
        .select(*CELL, *_POSITION_COLUMNS, "at.*")
    )
    blocks = salted_cogroup(tiled_places, _explode_to_tiles(earthquakes), CELL)
    block_results = blocks.applyInArrow(
        pickle_by_value(_compute_block_shaking),
        ", ".join(map(" ".join, _SHAKING_COLUMN_TYPES.items())),
    )

    max_intensity_sql = (
        f"max(intensity) OVER (PARTITION BY {', '.join(_POSITION_COLUMNS)}) AS hardest"
    )
    metrics = (
        block_results.selectExpr("*", max_intensity_sql)
        .groupBy(*_POSITION_COLUMNS)
        .agg(
            *[F.sum(count_col).alias(count_col) for count_col in _COUNT_COLUMNS],
            F.max("intensity").alias("max_intensity"),
            expr(
                f"min(record_id) FILTER (WHERE intensity >= hardest - {TOLERANCE}) AS record_id"
            ),
        )
    )
    areas = salted_join(
        population.select("area_id", *_POSITION_COLUMNS),
        metrics.where(f"{_COUNT_COLUMNS[0]} > 0"),
        _POSITION_COLUMNS,
        "left",
    )
    default_count = when(study.in_region(), 0)
    return areas.withColumns(
        {count_col: coalesce(count_col, default_count) for count_col in _COUNT_COLUMNS}
    ).drop(*_POSITION_COLUMNS)


def area_shaking_hazard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each area's counts of earthquakes reaching intensity 6, 7 and 8, and its highest-intensity earthquake."""
    earthquakes = deduplicated_study_reports(
        load(spark, data_dir, "quakes"), study.COMPLETE_MAGNITUDE, "derinlik_km"
    )
    metrics = shaking(load(spark, data_dir, "population"), earthquakes)
    return write_table(
        metrics, f"{output_dir or new_scratch_path(spark, 'shaking')}/area_shaking"
    )


def _explode_to_tiles(earthquakes: DataFrame) -> DataFrame:
    """Replicate each earthquake's hypocentre and ``record_id`` to every tile where it may reach the lowest grade."""
    depth = f"greatest(coalesce(derinlik_km, {USUAL_DEPTH_KM}D), {LEAST_DEPTH_KM}D)"
    max_distance = f"pow(10, (strength - {_MIN_INTENSITY!r}D) / {ATTENUATION}D)"
    hypocentres = earthquakes.selectExpr(
        *_POSITION_COLUMNS,
        f"{depth} AS depth",
        f"{SOURCE_INTENSITY_SQL} AS strength",
        "record_id",
    )
    circle_columns = {
        "at": unit_vector(),
        "km": expr(f"sqrt(pow({max_distance}, 2) - pow(depth, 2))"),
    }
    circles = stored(hypocentres.where(f"{max_distance} >= depth")).withColumns(
        circle_columns
    )
    return _TILE_GRID.cover(circles, *circle_bounds_sql("km")).select(
        *CELL, "at.*", "depth", "strength", "record_id"
    )


def _compute_block_shaking(places: pa.Table, earthquakes: pa.Table) -> pa.Table:
    """Return one row per place and candidate strongest earthquake. Only a place's first row carries its counts."""

    def stack_columns(table: pa.Table, *names: str) -> np.ndarray:
        return np.array([table[name].to_numpy() for name in names])

    circles = [
        _compute_isoseismal_circles(
            stack_columns(earthquakes, *_HYPOCENTRE_COLUMNS), grade
        )
        for grade in INTENSITY_GRADES
    ]
    deduplicated = (
        earthquakes.group_by(_HYPOCENTRE_COLUMNS, use_threads=False)
        .aggregate([("record_id", "min")])
        .sort_by("record_id_min")
    )
    coords = stack_columns(places, *"xyz", *_POSITION_COLUMNS)
    hypocentres = stack_columns(deduplicated, *_HYPOCENTRE_COLUMNS)
    ids = deduplicated["record_id_min"].to_numpy()
    chunks = _compute_chunk_shaking(
        coords,
        circles,
        np.zeros(len(INTENSITY_GRADES), np.int64),
        hypocentres,
        ids.astype(np.int64),
    )
    return pa.table(
        [np.concatenate(column_chunks) for column_chunks in zip(*chunks)],
        list(_SHAKING_COLUMN_TYPES),
    )


def _compute_chunk_shaking(
    places: np.ndarray,
    circles: list[np.ndarray],
    base_counts: np.ndarray,
    hypocentres: np.ndarray,
    ids: np.ndarray,
) -> Iterator[list[np.ndarray]]:
    """Yield the output columns of :func:`_compute_block_shaking` for a chunk of nearby places.

    ``base_counts`` holds, per grade, the number of circles already pruned because they contain the whole chunk.
    """
    centroid = places[:3].sum(axis=1, keepdims=True) / max(places.shape[1], 1)
    offsets = places[:3] - centroid
    radius = _vector_norm(offsets).max(initial=0) + 1e-12

    margins = [
        grade_circles[3] - _vector_norm(grade_circles[:3] - centroid)
        for grade_circles in circles
    ]
    base_counts = base_counts + [
        np.count_nonzero(margin > radius) for margin in margins
    ]
    circles = [
        grade_circles.compress(np.abs(margin) <= radius, axis=1)
        for grade_circles, margin in zip(circles, margins)
    ]
    distances = _vector_norm(hypocentres[:3] - centroid)
    lower_bound = (
        _compute_intensity(hypocentres, distances + radius) - 2 * TOLERANCE
    ).max(initial=_MIN_INTENSITY)
    is_chunk_candidate = (
        _compute_intensity(hypocentres, np.maximum(distances - radius, 0))
        >= lower_bound
    )
    hypocentres = hypocentres.compress(is_chunk_candidate, axis=1)
    ids = ids[is_chunk_candidate]

    size = places.shape[1]
    if size > _FEW_PLACES or (size > 1 and size * len(ids) > _PAIRS_AT_ONCE):
        order = offsets[np.ptp(offsets, axis=1).argmax()].argpartition(size // 2)
        for half in (order[: size // 2], order[size // 2 :]):
            yield from _compute_chunk_shaking(
                places.take(half, axis=1), circles, base_counts, hypocentres, ids
            )
        return

    intensity = _compute_intensity(
        hypocentres, _vector_norm(places[:3, :, None] - hypocentres[:3, None, :])
    )
    # IDs are ascending. Regardless of other blocks, an earthquake never outranks one at least as strong with a lower ID.
    is_candidate = intensity >= (intensity - TOLERANCE).max(
        axis=1, keepdims=True, initial=_MIN_INTENSITY
    )
    is_candidate[:, 1:] &= (
        intensity[:, 1:] > np.maximum.accumulate(intensity, axis=1)[:, :-1]
    )
    place_idx, quake_idx = is_candidate.nonzero()
    counts = base_counts[:, None] + [
        _count_containing_circles(
            offsets, grade_circles[:3] - centroid, grade_circles[3]
        )
        for grade_circles in circles
    ]
    is_first = np.diff(place_idx, prepend=-1) > 0
    yield [
        *places[3:, place_idx],
        intensity[place_idx, quake_idx],
        ids[quake_idx],
        *counts[:, place_idx] * is_first,
    ]


def _vector_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("i...,i...->...", vectors, vectors))


def _compute_intensity(hypocentres: np.ndarray, chord: np.ndarray) -> np.ndarray:
    depth, source_intensity = hypocentres[3:]
    distance_km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1))
    return source_intensity - ATTENUATION * np.log10(
        np.sqrt(distance_km * distance_km + depth * depth)
    )


def _compute_isoseismal_circles(hypocentres: np.ndarray, grade: int) -> np.ndarray:
    """Return the centre and chord radius of each circle within which an earthquake reaches ``grade``."""
    depth, source_intensity = hypocentres[3:]
    radius_km_squared = (
        100 ** ((source_intensity - grade + TOLERANCE) / ATTENUATION) - depth * depth
    )
    reaches_grade = radius_km_squared >= 0
    half_arc = np.minimum(
        np.sqrt(radius_km_squared[reaches_grade]) / (2 * EARTH_RADIUS_KM), np.pi / 2
    )
    return np.vstack(
        [hypocentres[:3].compress(reaches_grade, axis=1), 2 * np.sin(half_arc)]
    )


def _count_containing_circles(
    points: np.ndarray, centres: np.ndarray, chords: np.ndarray
) -> np.ndarray:
    """Count the circles containing each point. The origin must be near the points, or the dot products lose precision."""
    lifted_points = np.vstack(
        [-2 * points, _vector_norm(points) ** 2, np.ones(points.shape[1])]
    ).T
    planes = np.vstack(
        [centres, np.ones(len(chords)), _vector_norm(centres) ** 2 - chords**2]
    )
    counts = np.zeros(len(lifted_points), np.int64)
    batch_size = _PAIRS_AT_ONCE // _FEW_PLACES
    for start in range(0, len(chords), batch_size):
        is_inside = lifted_points @ planes[:, start : start + batch_size] <= 0
        counts += np.bitwise_count(np.packbits(is_inside, axis=1)).sum(
            axis=1, dtype=np.int64
        )
    return counts
