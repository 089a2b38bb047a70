"""Test that queries comparing reports stay exact on skewed data, with most reports in the same minute and area."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from tests.support import (
    assert_matches_reference_sql,
    make_quake,
    collect_rows,
    parse_utc,
    write_tables,
)
from tremorgrid.plans.catalog import browsing
from tremorgrid.plans.catalog.reconciliation import (
    cross_source_matches,
    source_priority_catalog,
)
from tremorgrid.plans.clustering.aftershocks import catalog_declustering
from tremorgrid.plans.clustering.sequences import quake_sequences
from tremorgrid.sources.tables import load
from tremorgrid.streaming.confirmation import stream_source_confirmation


def make_dense_reports() -> list[dict]:
    rng = random.Random(11)

    def make_report(record_id: int, span_seconds: int, stddev_degrees: float) -> dict:
        origin_time = parse_utc("2011-03-04 05:06:07") + timedelta(
            seconds=rng.randrange(span_seconds)
        )
        return make_quake(
            record_id,
            kaynak=rng.choice(["AFAD", "USGS"]),
            tarih=origin_time,
            received_at=origin_time + timedelta(minutes=rng.randrange(90)),
            buyukluk=round(rng.uniform(4, 6.7), 1),
            boylam=round(rng.gauss(30, stddev_degrees), 2),
            enlem=round(rng.gauss(42.5, stddev_degrees), 2),
        )

    spreads = [
        (1, 1.0),
        (40, 0.6),
        (40, 0.03),
        (5 * 86_400, 0.15),
        (2000 * 86_400, 0.4),
    ]
    return [
        make_report(record_id, *spreads[record_id % len(spreads)])
        for record_id in range(2500)
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("crowded"), quakes=make_dense_reports())


@pytest.mark.parametrize(
    "query",
    [
        cross_source_matches,
        source_priority_catalog,
        catalog_declustering,
        quake_sequences,
        stream_source_confirmation,
    ],
)
def test_deep_tree_searches_match_reference_sql(
    cluster, crowded_dir, deep_trees, query
):
    assert_matches_reference_sql(
        query(cluster, crowded_dir), crowded_dir, query.__name__
    )


@pytest.mark.parametrize("rows_for_one_task", [browsing.MAX_ROWS_FOR_ONE_TASK, 10])
def test_pagination_handles_page_boundary_within_skewed_day(
    cluster, crowded_dir, monkeypatch, rows_for_one_task
):
    monkeypatch.setattr(browsing, "MAX_ROWS_FOR_ONE_TASK", rows_for_one_task)
    matching_reports = [
        report
        for report in make_dense_reports()
        if report["kaynak"] == "USGS" and report["enlem"] <= 43
    ]
    matching_reports.sort(
        key=lambda report: (-report["tarih"].timestamp(), report["record_id"])
    )
    actual = browsing.page(
        load(cluster, crowded_dir, "quakes"),
        browsing.PageRequest("USGS", limit=300, offset=7),
    )
    expected = [
        (row_no, report["record_id"])
        for row_no, report in enumerate(matching_reports, start=1)
    ][7:307]
    assert sorted(collect_rows(actual.select("row_no", "record_id"))) == expected
