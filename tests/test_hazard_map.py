"""Test the hazard map's error bound against a brute-force sum over all sources and magnitudes at each area's location."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    run_reference_sql,
    great_circle_km,
    make_quake,
    collect_rows,
    table,
    write_tables,
)
from tremorgrid.plans.hazard.probabilistic import (
    DEFAULT_SHAKING_LAW,
    compute_expected_shaking,
    probabilistic_hazard_map,
)

CELLS = np.array([(x, y) for y in range(350, 430) for x in range(250, 450)])
INTENSITY_LEVELS = np.arange(0, 25, 0.01)


def reference_exceedance_probabilities() -> np.ndarray:
    """Compute the exceedance probability of each intensity level by numerical integration over magnitude."""
    magnitudes = np.arange(4.005, 8, 0.01)
    tail_probabilities = (
        np.vectorize(math.erfc)(
            (INTENSITY_LEVELS[:, None] - 1.5 * magnitudes - 3) / 0.5 / math.sqrt(2)
        )
        / 2
    )
    return tail_probabilities @ 10**-magnitudes / np.sum(10**-magnitudes)


def assert_within_bound(
    actual: list[tuple], coordinates: np.ndarray, rates: np.ndarray
) -> None:
    log_probabilities = np.log(reference_exceedance_probabilities())
    source_mask = rates > 0
    attenuations = 3.5 * np.log10(
        np.hypot(great_circle_km(coordinates, (CELLS[source_mask] + 0.5) / 10), 10)
    )
    for (_, *intensities), attenuation in zip(
        sorted(actual), attenuations, strict=True
    ):
        for return_period, intensity in zip((72, 475, 2475), intensities):
            bounds = intensity + np.array([[-1], [1]]) * max(
                0.005, 0.005 * abs(intensity)
            )
            max_rate, min_rate = (
                np.exp(
                    np.interp(bounds + attenuation, INTENSITY_LEVELS, log_probabilities)
                )
                @ rates[source_mask]
            )
            assert max_rate >= 1 / return_period >= min_rate


def test_closed_form_matches_numerical_integration():
    assert DEFAULT_SHAKING_LAW.chance_above(INTENSITY_LEVELS[:1900]) == pytest.approx(
        reference_exceedance_probabilities()[:1900], rel=3e-3
    )


@pytest.mark.parametrize("rate", [0.0007, 1, 1e6])
def test_error_bound_holds_near_and_far_from_sharp_source_boundary(spark, rate):
    rng = np.random.default_rng(1)
    rates = rate * (np.abs(CELLS - [262, 352]) <= 2).all(axis=1)
    corners = [(25, 35), (45, 43), (25, 43), (45, 35)]
    near_points = rng.uniform([25.8, 35], [26.7, 35.7], (400, 2))
    far_points = rng.uniform([25, 35], [45, 43], (99, 2))
    coordinates = np.vstack([corners, near_points, far_points])
    density = spark.createDataFrame(
        pa.table([*CELLS.T.copy(), rates * 1.0], ["cell_x", "cell_y", "smoothed_rate"])
    )
    population = table(
        spark, "population", [(n, "A", 1, y, x) for n, (x, y) in enumerate(coordinates)]
    )
    assert_within_bound(
        collect_rows(compute_expected_shaking(population, density)), coordinates, rates
    )


def test_deduplicates_quakes_and_returns_nulls_for_out_of_bounds_areas(spark, tmp_path):
    included_quakes = [make_quake(1), make_quake(2, boylam=45.0, enlem=43.0)]
    excluded_quakes = [
        make_quake(3, kaynak="USGS"),
        make_quake(4, event_code="e1"),
        make_quake(5, buyukluk=3.9, boylam=30.0),
    ]
    coordinates = np.array([(35.01, 39.02), (35.01, 39.02), (44.9, 43), (27, 36)])
    population = [
        (n, "A", 1, y, x)
        for n, (x, y) in enumerate(
            [*coordinates, (24.99, 39), (None, 39), (35, math.nan)]
        )
    ]
    data_dir = write_tables(
        tmp_path / "all",
        quakes=included_quakes + excluded_quakes,
        population=population,
    )
    actual = sorted(
        collect_rows(probabilistic_hazard_map(spark, data_dir, f"{tmp_path}/out"))
    )

    density = run_reference_sql(
        write_tables(tmp_path / "counted", quakes=included_quakes), "quake_density_grid"
    )
    rates = density.sort_by([("cell_y", "ascending"), ("cell_x", "ascending")])[
        "smoothed_rate"
    ].to_numpy()
    assert_within_bound(actual[:4], coordinates, rates)
    assert actual[0][1:] == actual[1][1:] and actual[4:] == [
        (n, None, None, None) for n in (4, 5, 6)
    ]
    assert (
        sorted(collect_rows(spark.read.parquet(f"{tmp_path}/out/hazard_map"))) == actual
    )


def test_empty_catalog_returns_null_intensities(spark, tmp_path):
    data_dir = write_tables(tmp_path, population=[(1, "A", 1, 39.0, 35.0)])
    assert collect_rows(probabilistic_hazard_map(spark, data_dir)) == [
        (1, None, None, None)
    ]
