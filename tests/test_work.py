"""Test that searches on dense data stay exact and that candidate pair counts grow linearly, not quadratically."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, great_circle_km, collect_rows
from tremorgrid.execution import materialize
from tremorgrid.operators import joins, nearest
from tremorgrid.operators.radius import points_within_radius
from tremorgrid.plans.catalog.matching import find_closest_matches
from tremorgrid.plans.clustering.sequences import cluster_sequences
from tremorgrid.plans.hazard.shaking import shaking
from tremorgrid.study import REGION

DEGREES_PER_KM = np.degrees(1 / 6371)


@pytest.fixture
def pairs(monkeypatch):
    """Record the number of row pairs sharing a join key for each equi-join with an additional condition."""
    pair_counts = []

    def equi_join_spy(
        left, right, keys, how="inner", condition=None, original_join=joins.equi_join
    ):
        if condition is not None:
            key_counts_df = (
                left.groupBy(*keys)
                .count()
                .join(right.groupBy(*keys).agg(F.count("*").alias("other")), list(keys))
            )
            pair_counts.append(
                key_counts_df.selectExpr("coalesce(sum(count * other), 0)").first()[0]
            )
        return original_join(left, right, keys, how, condition)

    monkeypatch.setattr(joins, "equi_join", equi_join_spy)
    return pair_counts


def located(spark, positions: np.ndarray, **columns):
    x, y = positions.T.copy()
    return spark.createDataFrame(
        pa.table({"record_id": np.arange(len(x)), "boylam": x, "enlem": y, **columns})
    )


def reports(spark, positions: np.ndarray, offsets_us: np.ndarray, is_afad: np.ndarray):
    timestamps = pa.array(1_300_000_000_000_000 + offsets_us, pa.timestamp("us", "UTC"))
    df = located(
        spark, positions, tarih=timestamps, kaynak=np.where(is_afad, "AFAD", "USGS")
    )
    return materialize(df.withColumn("buyukluk", lit(4.5)))


def make_point_cluster(
    centre: tuple[float, float], count: int, spread_km: float
) -> np.ndarray:
    return centre + np.random.default_rng(count).uniform(
        -spread_km * DEGREES_PER_KM, spread_km * DEGREES_PER_KM, (count, 2)
    )


def test_matching_scales_linearly_in_dense_time_window(cluster, pairs):
    pair_totals = []
    for count in (100_000, 200_000):
        rng = np.random.default_rng(count)
        offsets_us = np.sort(rng.choice(60_000_000, count, replace=False))
        is_afad = rng.random(count) < 0.5
        reports_df = reports(
            cluster, make_point_cluster((32, 40.5), count, 1), offsets_us, is_afad
        )
        match_ids = (
            find_closest_matches(reports_df, among=reports_df)
            .orderBy("record_id")
            .toArrow()["other_id"]
            .to_numpy()
        )
        for source_mask in (is_afad, ~is_afad):
            other_ids = np.flatnonzero(~source_mask)
            neighbour_ids = other_ids.take(
                offsets_us[other_ids].searchsorted(offsets_us[source_mask])
                - np.array([[1], [0]]),
                mode="clip",
            )
            assert np.array_equal(
                match_ids[source_mask],
                np.choose(
                    np.abs(offsets_us[neighbour_ids] - offsets_us[source_mask]).argmin(
                        axis=0
                    ),
                    neighbour_ids,
                ),
            )
        pair_totals.append(sum(pairs) - sum(pair_totals))
    assert pair_totals[1] < 2.2 * pair_totals[0] < 2_200_000


def test_matching_excludes_dense_clusters_just_outside_radius(cluster, pairs):
    outer_clusters = [
        make_point_cluster((32, 41 + sign * 101 * DEGREES_PER_KM), 10_000, 0.3)
        for sign in (-1, 1)
    ]
    positions = np.vstack(
        [
            make_point_cluster((32, 41), 20_000, 0.3),
            *outer_clusters,
            [[32, 41 + 100 * DEGREES_PER_KM]],
        ]
    )
    reports_df = reports(
        cluster,
        positions,
        np.arange(40_001) * 7919 % 9_000_000,
        np.arange(40_001) < 20_000,
    )
    result_df = find_closest_matches(
        reports_df.where("kaynak = 'AFAD'"), among=reports_df
    )
    expected_ids = np.flatnonzero(
        great_circle_km(positions[:20_000], positions[-1:]) <= 100
    ).tolist()
    assert_same_rows(result_df, [(record_id, 40_000) for record_id in expected_ids])
    assert expected_ids and sum(pairs) < 25 * len(positions)


def test_areas_just_outside_radius_of_dense_cluster_are_excluded(cluster, pairs):
    centres = np.vstack(
        [make_point_cluster((32, 41), 20_000, 0.1), [[32, 41 + 0.3 * DEGREES_PER_KM]]]
    )
    areas = make_point_cluster((32, 41 + 25.3 * DEGREES_PER_KM), 20_000, 0.1)
    centres_df = located(cluster, centres, yil=np.ones(20_001, int))
    result_df = points_within_radius(
        centres_df, "yil", located(cluster, areas), 25, REGION
    )
    expected_ids = np.flatnonzero(great_circle_km(areas, centres[-1:]) <= 25).tolist()
    assert_same_rows(result_df, [(1, record_id) for record_id in expected_ids])
    assert expected_ids and sum(pairs) < 25 * 40_000


def test_dense_cluster_and_nearby_arc_form_separate_sequences(cluster, pairs):
    angles = np.linspace(0.4, 1.2, 20_000)
    arc = (32, 41) + 10.2 * DEGREES_PER_KM * np.c_[
        np.cos(angles) / np.cos(np.radians(41)), np.sin(angles)
    ]
    reports_df = reports(
        cluster,
        np.vstack([make_point_cluster((32, 41), 20_000, 0.02), arc]),
        np.arange(40_000),
        np.ones(40_000, bool),
    )
    result_df = (
        cluster_sequences(reports_df).select("sequence_id", "sequence_size").distinct()
    )
    assert_same_rows(result_df, [(0, 20_000), (20_000, 20_000)])
    assert sum(pairs) < 200 * 40_000


def test_sites_are_replicated_only_to_nearby_tiles(cluster, monkeypatch):
    def build_spy(
        points_df, candidates_df, *args, original_build=nearest.CandidateTree.build
    ):
        candidate_counts.append(candidates_df.count())
        return original_build(points_df, candidates_df, *args)

    candidate_counts = []
    positions = np.random.default_rng(1).uniform([25, 35], [45, 43], (5000, 2))
    monkeypatch.setattr(nearest.CandidateTree, "build", build_spy)
    sites_df = located(cluster, positions, site=np.arange(5000))
    result_df = nearest.find_nearest_site(
        sites_df.drop("site"), "record_id", sites_df, REGION
    )
    assert (
        sorted(collect_rows(result_df)) == [(n, n, 0.0) for n in range(5000)]
        and candidate_counts[0] < 8 * 5000
    )


def test_shaking_is_exact_on_dense_data_without_all_pairs_join(cluster, pairs):
    rng = np.random.default_rng(3)
    areas = make_point_cluster((32, 41), 3000, 15)
    epicentres = make_point_cluster((32, 41), 2000, 20)
    magnitudes = (4 + rng.exponential(0.4, 2000)).round(1)
    depths = rng.uniform(1, 20, 2000)
    population_df = located(cluster, areas).withColumnRenamed("record_id", "area_id")
    result_df = shaking(
        population_df,
        located(cluster, epicentres, buyukluk=magnitudes, derinlik_km=depths),
    )
    intensities = (
        1.5 * magnitudes
        - 3.5 * np.log10(np.hypot(great_circle_km(areas, epicentres), depths))
        + 3
    )
    expected_columns = [
        *[(intensities >= threshold - 1e-9).sum(axis=1) for threshold in (6, 7, 8)],
        intensities.max(axis=1),
        intensities.argmax(axis=1),
    ]
    assert_same_rows(
        result_df,
        list(zip(range(3000), *[column.tolist() for column in expected_columns])),
    )
    assert sum(pairs) < 25 * 5000


def test_salted_cogroup_bounds_block_size_and_covers_each_pair_once(
    cluster, monkeypatch
):
    def collect_block_ids(left, right):
        return pa.table({"a": [left["id"].to_numpy()], "b": [right["id"].to_numpy()]})

    monkeypatch.setattr(joins, "BLOCK_ROWS", 50)
    left, right = (
        cluster.range(count).selectExpr("id", "int(id < 5) AS key")
        for count in (200, 120)
    )
    blocks = collect_rows(
        joins.salted_cogroup(left, right, ["key"]).applyInArrow(
            collect_block_ids, "a array<bigint>, b array<bigint>"
        )
    )
    actual_pairs = sorted(
        (a, b) for left_ids, right_ids in blocks for a in left_ids for b in right_ids
    )
    assert actual_pairs == [
        (a, b) for a in range(200) for b in range(120) if (a < 5) == (b < 5)
    ]
    assert max(len(side) for block in blocks for side in block) < 75
