"""Test that approximate queries match exact results within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import great_circle_km, collect_rows, run_sql
from tremorgrid.definitions import load_sql_definition
from tremorgrid.plans.exploration.sketches import (
    PERCENTILES,
    approx_catalog_quantiles,
    approx_distinct_events,
    approx_frequent_places,
    frequent_places,
)
from tremorgrid.plans.exposure.footprints import approx_population_near_quakes
from tremorgrid.sources.schemas import NUMERIC_COLUMNS


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantile_ranks(spark, data_dir):
    quakes = run_sql(data_dir, load_sql_definition("finite_quakes")).to_pandas()
    estimates = approx_catalog_quantiles(spark, data_dir).collect()
    assert len(estimates) == quakes.kaynak.nunique() * len(NUMERIC_COLUMNS) * len(
        PERCENTILES
    )
    for source, column, pct, n, estimate in estimates:
        values = quakes[quakes.kaynak == source][column].dropna().to_numpy()
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (pct / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.001) * n - 1


def test_distinct_counts(spark, data_dir):
    exact_sql = f"""
        SELECT grain, first_year, count(*), count(DISTINCT (kaynak, event_code)), count(DISTINCT yer)
        FROM (
            SELECT *, unnest(['year', 'decade', 'all']) AS grain,
                   unnest([year(tarih), year(tarih) // 10 * 10, 0]) AS first_year
            FROM ({load_sql_definition("finite_quakes")}) WHERE tarih IS NOT NULL)
        GROUP BY ALL"""
    estimates = sorted(collect_rows(approx_distinct_events(spark, data_dir)))
    for estimated_row, exact_row in zip(
        estimates, sorted(collect_rows(run_sql(data_dir, exact_sql))), strict=True
    ):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=3)


def test_frequent_places(spark, data_dir):
    counts = dict(
        collect_rows(
            run_sql(
                data_dir,
                "SELECT yer, count(*) FROM quakes WHERE yer <> '' GROUP BY yer",
            )
        )
    )
    total = sum(counts.values())
    estimates = frequent_places(spark, data_dir).collect()
    assert {place for place, count in counts.items() if count >= 0.005 * total} <= {
        row.yer for row in estimates
    }
    for place, estimate, reported_total in estimates:
        assert (
            counts[place] >= 0.004 * total
            and abs(estimate - counts[place]) <= 0.001 * total
        )
        assert reported_total == total


def test_frequent_places_when_cardinality_exceeds_sketch_capacity(spark):
    label_sql = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 IN (1, 2, 4) THEN 'just' WHEN id % 255 = 5 THEN 'short' END"
    places_df = spark.range(600_000, numPartitions=12).selectExpr(
        f"coalesce({label_sql}, string(id)) AS yer"
    )
    actual = {
        row.yer: row.estimate for row in approx_frequent_places(places_df).collect()
    }
    assert actual == pytest.approx({"hot": 200_000, "just": 3000}, abs=600)


def test_population_near_quakes(spark, awkward_dir):
    quakes = run_sql(
        awkward_dir,
        f"FROM ({load_sql_definition('studied_quakes')}) ORDER BY record_id",
    ).to_pandas()
    areas = run_sql(awkward_dir, "FROM population WHERE nufus_2023 > 0").to_pandas()
    areas = areas[areas.enlem.between(35, 43) & areas.boylam.between(25, 45)]
    distances = great_circle_km(
        *[df[["boylam", "enlem"]].to_numpy() for df in (quakes, areas)]
    )
    lower_bound, upper_bound = (
        (distances <= km) @ areas.nufus_2023.to_numpy() for km in (45, 55)
    )

    actual = (
        approx_population_near_quakes(spark, awkward_dir)
        .orderBy("record_id")
        .toArrow()
        .to_pandas()
    )
    assert actual[["record_id", "buyukluk"]].equals(quakes[["record_id", "buyukluk"]])
    assert np.all((lower_bound <= actual.people) & (actual.people <= upper_bound))
