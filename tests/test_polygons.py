"""Test that spatial joins return correct results and use scalable query plans."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tests.support import assert_same_rows, make_quake, make_square, table, write_tables
from tremorgrid.operators import joins
from tremorgrid.operators.polygon_measures import with_measures
from tremorgrid.plans.hazard.assignment import assign_provinces, build_province_layer
from tremorgrid.sources.tables import load


@pytest.fixture(scope="module")
def ragged_dir(tmp_path_factory):
    """Write overlapping star-shaped polygons with holes, and points on, near, between and far from their borders."""
    rng = np.random.default_rng(3)

    def make_star_ring(centre, radius: float, num_vertices: int) -> np.ndarray:
        angles = np.sort(rng.uniform(0, 2 * np.pi, num_vertices))
        radii = radius * rng.uniform(0.7, 1, num_vertices)
        return np.round(centre + (radii * [np.cos(angles), np.sin(angles)]).T, 2)

    polygons = [
        [make_star_ring(centre, 2, 150), make_star_ring(centre, 0.6, 9)]
        for centre in rng.uniform([26, 36], [44, 42], (9, 2))
    ]
    vertices = np.vstack([ring for rings in polygons for ring in rings])
    points = np.vstack(
        [
            vertices[::5],
            (vertices[:-1:5] + vertices[1::5]) / 2,
            vertices[::5] + [0.3, 0],
            vertices[::5] + [0, 3e-9],
            rng.uniform([22, 32], [48, 46], (3000, 2)),
            rng.normal(35, 300, (200, 2)),
        ]
    )
    return write_tables(
        tmp_path_factory.mktemp("ragged"),
        provinces=[
            (f"P{n}", [list(map(tuple, ring)) for ring in rings])
            for n, rings in enumerate(polygons)
        ],
        quakes=[
            make_quake(n, boylam=x, enlem=y, buyukluk=5.0)
            for n, (x, y) in enumerate(points)
        ],
    )


@pytest.fixture(scope="module")
def ragged_layer(spark, ragged_dir):
    return build_province_layer(load(spark, ragged_dir, "provinces"))


def test_assign_provinces_handles_borders_holes_overlaps_and_ties(spark):
    provinces = [
        ("B", [make_square(0, 0, 4), make_square(1, 1, 2)]),
        ("A", [make_square(4, 0, 4)]),
        ("C", [make_square(7, 3, 2)]),
    ]
    points = {
        1: (0.5, 0.5),
        2: (2, 1.75),
        3: (4, 2),
        4: (7.5, 3.5),
        5: (4, -3),
        6: (7, 3.5),
        7: (None, 1),
    }
    quakes_df = table(
        spark,
        "quakes",
        [make_quake(n, boylam=x, enlem=y) for n, (x, y) in points.items()],
    )
    assigned_df = assign_provinces(
        quakes_df, table(spark, "provinces", provinces), with_distance=True
    )
    assert_same_rows(
        assigned_df.select("record_id", "il_adi", "method", "distance_deg", "is_first"),
        [
            (1, "B", "within", 0.0, True),
            (2, "B", "nearest", 0.75, True),
            (3, "A", "nearest", 0.0, True),
            (4, "A", "within", 0.0, True),
            (4, "C", "within", 0.0, False),
            (5, "A", "nearest", 3.0, True),
            (6, "A", "within", 0.0, True),
        ],
    )


def test_assignment_avoids_shuffle_and_fits_jit_method_limit(
    spark, ragged_dir, ragged_layer, capsys
):
    assigned_df = ragged_layer.assign(
        load(spark, ragged_dir, "quakes"), with_distance=True
    )
    assigned_df.collect()
    assigned_df.explain()
    assert not re.search(
        r"\bExchange|NestedLoop|Cartesian|Python", capsys.readouterr().out
    )
    assigned_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_moved_or_renamed_polygon_does_not_reuse_stale_index(spark, tmp_path):
    point_df = table(spark, "quakes", [make_quake(1, boylam=0.5, enlem=0.5)])
    for name, west, expected in [
        ("A", 0, ["A"]),
        ("A", 1, []),
        ("B", 0, ["B"]),
        ("A", 0, ["A"]),
    ]:
        layer = build_province_layer(
            table(spark, "provinces", [(name, [make_square(west, 0, 1)])]),
            str(tmp_path),
        )
        assert layer.with_containing(point_df).first().containing == expected
    assert len(list(tmp_path.glob("*/strips/*"))) == 3


def test_measures_distinguish_holes_from_islands(spark):
    polygons = [
        (
            "nested",
            [make_square(1, 1, 2)[::-1], make_square(0, 0, 4), make_square(1, 1, 1)],
        ),
        ("twice", [make_square(0, 0, 1), make_square(0, 0, 1)]),
        ("line", [[(0, 0), (0.3, 0.4), (3, 4)]]),
        ("bare", []),
    ]
    assert_same_rows(
        with_measures(table(spark, "provinces", polygons), "il"),
        [
            ("nested", 13.0, 25.5 / 13, 25.5 / 13, 28.0),
            ("twice", 0.0, None, None, 8.0),
            ("line", 0.0, None, None, 10.0),
            ("bare", 0.0, None, None, 0.0),
        ],
    )
