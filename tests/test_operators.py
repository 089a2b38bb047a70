"""Test distributed operators against brute force, using data skewed enough to trigger their skew handling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    desc,
    expr,
    lag,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tests.support import assert_same_rows, great_circle_km, collect_rows
from tremorgrid.functions.sphere import unit_vector
from tremorgrid.operators.components import connected_components, find_forest_roots
from tremorgrid.operators.grid import Grid
from tremorgrid.operators.joins import salted_join
from tremorgrid.operators.nearest import find_nearest_site
from tremorgrid.operators.partners import ProximityMatcher
from tremorgrid.operators.quantiles import exact_quantiles
from tremorgrid.operators.radius import (
    approx_total_within,
    points_within_radius,
    totals_within,
)
from tremorgrid.operators.ranking import number_rows, with_neighbours
from tremorgrid.study import REGION


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def located(spark, positions: np.ndarray, **columns):
    return make_df(
        spark, boylam=positions[:, 0].copy(), enlem=positions[:, 1].copy(), **columns
    )


def make_skewed_positions(count: int, seed: int) -> np.ndarray:
    """Generate positions: 1/3 in a dense cluster, 1/6 at its centre, 1/6 nearby, two corners and the rest uniform."""
    rng = np.random.default_rng(seed)
    centre, sixth = np.array([30.0, 40.0]), count // 6
    hotspots = [
        rng.normal(centre, stddev, (size, 2))
        for stddev, size in ((0.01, 2 * sixth), (0, sixth), (0.25, sixth))
    ]
    uniform_points = rng.uniform([25, 35], [45, 43], (count - 4 * sixth - 2, 2))
    return np.vstack([*hotspots, uniform_points, [[25, 35], [45, 43]]])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, how):
    left = cluster.range(150_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 50 END AS k"
    )
    right = cluster.range(60).selectExpr("id % 30 AS k", "id AS other")
    expected_df = left.join(right, "k", how)
    checksum = F.count("*"), bit_xor(xxhash64(*expected_df.columns))
    assert (
        salted_join(left, right, ["k"], how).select(*checksum).first()
        == expected_df.select(*checksum).first()
    )


def test_salted_join_spreads_hot_key_across_partitions(cluster):
    left = cluster.range(200_000).selectExpr("id", "if(id % 10 < 9, 0, id) AS k")
    joined_df = salted_join(left, cluster.range(200_000).selectExpr("id AS k"), ["k"])
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 100_000
    )


def test_salted_join_spreads_small_key_with_high_fanout(cluster):
    left = cluster.range(2000).selectExpr("id", "id div 2000 AS k")
    right = cluster.range(20_000).selectExpr("id AS other", "id div 20000 AS k")
    joined_df = salted_join(
        left.coalesce(1), right, ["k"], condition=expr("other BETWEEN id AND id + 1")
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2500
    )


def test_with_neighbours_fills_across_partitions(cluster):
    df = cluster.range(400).selectExpr("id", "if(id IN (5, 6, 390), id, NULL) AS v")
    expected = [
        *[(None, 5)] * 5,
        (5, 5),
        (6, 6),
        *[(6, 390)] * 383,
        (390, 390),
        *[(390, None)] * 9,
    ]
    assert (
        collect_rows(
            with_neighbours(df, ["id"], "v").orderBy("id").select("before", "after")
        )
        == expected
    )


def test_number_rows_matches_window_functions(cluster):
    df = cluster.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 7) AS g", "nullif(hash(id) % 5, 0) AS v"
    )
    order_by = [desc("v"), "id"]
    numbered_df = number_rows(df, order_by, "n", within=["g"], previous=["id"])
    window = Window.partitionBy("g").orderBy(*order_by)
    expected_df = df.select("id", row_number().over(window) - 1, lag("id").over(window))
    assert_same_rows(
        numbered_df.select("id", "n", "previous.id"), collect_rows(expected_df)
    )


def test_exact_quantiles_match_numpy(cluster):
    rng = np.random.default_rng(4)
    groups = {
        "spread": rng.normal(size=2001),
        "tied": np.r_[np.zeros(900), rng.random(900)],
        "one": np.ones(1),
    }
    names = np.repeat(list(groups), [len(values) for values in groups.values()])
    probabilities = {"low": 0.0, "p33": 0.333, "median": 0.5, "high": 1.0}
    result_df = exact_quantiles(
        make_df(cluster, g=names, v=np.concatenate([*groups.values()])),
        "g",
        "v",
        probabilities,
    )
    assert_same_rows(
        result_df,
        [
            (name, *np.quantile(v, [*probabilities.values()]).tolist())
            for name, v in groups.items()
        ],
    )


@pytest.mark.parametrize("times", [1, 2000])
def test_proximity_matcher_matches_brute_force(cluster, deep_trees, times):
    queries = make_skewed_positions(500, 2)
    candidates = make_skewed_positions(1500, 3)
    query_times, candidate_times = (
        np.random.default_rng(len(side)).integers(times, size=len(side))
        for side in (queries, candidates)
    )
    queries_df = located(
        cluster,
        queries,
        id=np.arange(500),
        own_time=query_times,
        bucket=np.ones(500, int),
    )
    candidates_df = located(
        cluster,
        candidates,
        other_id=np.arange(1500),
        other_time=candidate_times,
        bucket=np.ones(1500, int),
    )
    matcher = ProximityMatcher(
        ["id"], ["bucket"], Grid.over(REGION, 20, 8), km=30, micros=100
    )
    queries_df = queries_df.withColumn("own_at", unit_vector()).drop("boylam", "enlem")
    result_df = matcher.closest(
        queries_df, candidates_df.withColumn("other_at", unit_vector())
    )
    time_diffs = np.where(
        great_circle_km(queries, candidates) <= 30,
        np.abs(query_times[:, None] - candidate_times),
        np.inf,
    )
    assert_same_rows(
        result_df,
        [
            (n, int(row.argmin()))
            for n, row in enumerate(time_diffs)
            if row.min() <= 100
        ],
    )


def test_connected_components_merge_across_tasks(cluster):
    nodes = np.random.default_rng(5).permutation(600) - 300
    chains = [nodes[:300], np.sort(nodes[300:500]), nodes[500:502]]
    star_edges = [(nodes[502], leaf) for leaf in nodes[502:]]
    src, dst = np.array(
        [edge for chain in chains for edge in zip(chain, chain[1:])] + star_edges
    ).T.copy()
    expected = [
        (int(node), int(component.min()))
        for component in [*chains, nodes[502:]]
        for node in component
    ]
    assert_same_rows(
        connected_components(make_df(cluster, a=src, b=dst), links_per_task=200),
        expected,
    )


def test_find_forest_roots_resolves_long_chain(cluster):
    parents_df = make_df(
        cluster, node=[*range(1, 12), 21, 22], parent=[*range(11), 20, 20]
    )
    assert_same_rows(
        find_forest_roots(parents_df),
        [*[(n, 0, n) for n in range(1, 12)], (21, 20, 1), (22, 20, 1)],
    )


def test_nearest_site_matches_brute_force(cluster, deep_trees):
    points = make_skewed_positions(600, 6)
    sites = make_skewed_positions(3000, 7)
    distances = great_circle_km(points, sites)
    min_distances = distances.min(axis=1)
    nearest_ids = (distances <= min_distances[:, None] + 1e-9).argmax(axis=1)
    result_df = find_nearest_site(
        located(cluster, points, id=np.arange(600)),
        "id",
        located(cluster, sites, site=np.arange(3000)),
        REGION,
    )
    assert_same_rows(
        result_df, list(zip(range(600), nearest_ids.tolist(), min_distances.tolist()))
    )


def test_nearest_site_breaks_ties_by_smallest_id(spark):
    sites_df = located(
        spark,
        np.array([[29.7, 40], [30.3, 40], [35.3, 38], [34.7, 38]]),
        site=[1, 2, 3, 4],
    )
    result_df = find_nearest_site(
        located(spark, np.array([[30.0, 40], [35, 38]]), id=[0, 1]),
        "id",
        sites_df,
        REGION,
    )
    assert_same_rows(result_df.select("id", "site"), [(0, 1), (1, 3)])


def test_totals_within_radius_match_brute_force(cluster, deep_trees):
    centres = make_skewed_positions(600, 8)
    points = make_skewed_positions(6000, 9)
    weights = np.arange(1, 6001)
    input_dfs = located(cluster, centres, id=np.arange(600)), located(
        cluster, points, w=weights
    )
    result_df = totals_within(*input_dfs, ["w"], 25, REGION)
    totals = (great_circle_km(centres, points) <= 25) @ weights
    assert_same_rows(
        result_df.select("id", "w"),
        [(n, int(total) or None) for n, total in enumerate(totals)],
    )


def test_points_within_radius_match_brute_force(cluster, deep_trees):
    centres = make_skewed_positions(900, 10)
    points = make_skewed_positions(3000, 11)
    groups = np.arange(900) % 3
    points_df = located(cluster, points, id=np.arange(3000))
    result_df = points_within_radius(
        located(cluster, centres, g=groups), "g", points_df, 25, REGION
    )
    centre_ids, point_ids = np.nonzero(great_circle_km(centres, points) <= 25)
    assert_same_rows(
        result_df, list(set(zip(groups[centre_ids].tolist(), point_ids.tolist())))
    )


def test_approximate_totals_stay_within_error_bounds(cluster):
    rng = np.random.default_rng(12)
    isolated = np.array([[25.0, 35.0], [45.0, 43.0], [38.0, 35.4]])
    nearby = np.clip(
        np.repeat(isolated, 1500, axis=0) + rng.uniform(-0.75, 0.75, (4500, 2)),
        [25, 35],
        [45, 43],
    )
    centres = np.vstack([nearby, make_skewed_positions(600, 13)])
    points = np.vstack([isolated, make_skewed_positions(300, 14)])
    weights = rng.integers(1, 1000, len(points))
    result_df = approx_total_within(
        located(cluster, centres, id=np.arange(len(centres))),
        located(cluster, points, w=weights),
        "w",
        50,
        5,
        REGION,
    )
    estimates = result_df.orderBy("id").toArrow()["w"].to_numpy()
    distances = great_circle_km(centres, points)
    assert np.all(
        ((distances <= 45) @ weights <= estimates)
        & (estimates <= (distances <= 55) @ weights)
    )
