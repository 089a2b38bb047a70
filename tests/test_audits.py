"""Test border, file, shaking, shortfall and history results against hand-computed values. The CSV is deliberately malformed."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    read_csv_records,
    make_quake,
    make_square,
    table,
    parse_utc,
    write_tables,
)
from tremorgrid.operators import joins
from tremorgrid.plans.catalog.history import (
    open_history_table,
    merge_into_history,
    run_catalog_as_known,
)
from tremorgrid.plans.exposure.insurance import penetration_shortfall
from tremorgrid.plans.hazard.borders import province_border_audit
from tremorgrid.plans.hazard.shaking import area_shaking_hazard
from tremorgrid.plans.ingest.csv_exchange import catalog_file_audit


def test_border_audit_handles_adjacent_touching_overlapping_and_nested_provinces(
    spark, tmp_path, caplog
):
    provinces = {
        "host": [make_square(0, 0, 4), make_square(1, 1, 1)],
        "enclave": [make_square(1, 1, 1)[::-1]],
        "inlay": [make_square(2.5, 2.5, 1)],
        # An unclosed ring that backtracks over part of the border it shares with "host".
        "beside": [[(4, 1), (4, 2.5), (4, 2), (4, 3), (5, 3), (5, 1)]],
        "corner": [make_square(-1, -1, 1)],
        "diamond": [[(2, 3.75), (2.5, 4.25), (2, 4.75), (1.5, 4.25)]],
        "far": [make_square(4 + 1e-8, 3.5, 1)],
    }
    quakes = [
        make_quake(n, boylam=x, enlem=y)
        for n, (x, y) in enumerate([(3, 3), (3, 3), (2, 3.9), (1.5, 1.5), (4, 2)])
    ]
    actual = province_border_audit(
        spark, write_tables(tmp_path, provinces=list(provinces.items()), quakes=quakes)
    )
    touching_pairs = [
        ("beside", "host", 2.0, 0.0, 0),
        ("corner", "host", 0.0, 0.0, 0),
        ("enclave", "host", 4.0, 0.0, 0),
    ]
    assert_same_rows(
        actual,
        [
            *touching_pairs,
            ("diamond", "host", 0.0, 0.0625, 1),
            ("host", "inlay", 0.0, 1.0, 2),
        ],
    )
    assert "2 pairs of provinces overlap" in caplog.text


def test_file_audit_counts_and_writes_unparseable_values(spark, tmp_path):
    lines = [
        "tarih,buyukluk,derinlik_km,enlem,boylam",
        '2020-01-24T17:55:14.9+03:00, 4.5 ,NaN,"4,6",1e999',
    ]
    lines += ["1969-12-31 23:59:59.5,4", "2020-02-30 00:00:00,4,1,2,3,surplus"]
    catalog_files = [
        (1, "fallback", "a", "\n".join(lines)),
        (2, "primary", "a", lines[0]),
    ]
    actual = catalog_file_audit(
        spark, write_tables(tmp_path, catalog_files=catalog_files), f"{tmp_path}/out"
    )
    time_range = parse_utc("1969-12-31 23:59:59"), parse_utc("2020-01-24 14:55:14")
    assert_same_rows(
        actual, [(1, 3, 2, 4, 1, 2, *time_range), (2, 0, 0, 0, 0, 0, None, None)]
    )
    unparseable_values = [
        (1, "enlem", "4,6"),
        (1, "boylam", "1e999"),
        (1, "tarih", "2020-02-30 00:00:00"),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/unreadable_values"), unparseable_values
    )


def test_intensity_threshold_is_inclusive_and_ties_break_by_lowest_id(spark, tmp_path):
    quakes = [
        make_quake(2, buyukluk=5.0, derinlik_km=math.nan),
        make_quake(1, buyukluk=5.0),
        make_quake(3, buyukluk=4.34),
    ]
    quakes += [
        make_quake(4, buyukluk=4.33),
        make_quake(5, kaynak="USGS", buyukluk=9.0),
        make_quake(6, boylam=40.0, derinlik_km=-3.0),
    ]
    population = [
        (n, "A", 1, 39.0, x) for n, x in enumerate([35.0, 40.0, 26.0, 50.0, None])
    ]
    actual = area_shaking_hazard(
        spark, write_tables(tmp_path, quakes=quakes, population=population)
    )
    in_bounds_rows = [
        (0, 3, 2, 0, 7.0, 1),
        (1, 1, 1, 1, 9.75, 6),
        (2, 0, 0, 0, None, None),
    ]
    assert_same_rows(actual, [*in_bounds_rows, (3, *[None] * 5), (4, *[None] * 5)])


def test_shaking_hazard_matches_reference_sql_on_dense_data(
    cluster, tmp_path, deep_trees
):
    rng = np.random.default_rng(2)
    coordinates = rng.normal((35, 39), 0.05, (800, 2)).tolist()
    magnitudes = (4 + rng.exponential(0.5, 400)).round(1).tolist()
    quakes = [
        make_quake(n, boylam=x, enlem=y, buyukluk=m)
        for n, ((x, y), m) in enumerate(zip(coordinates, magnitudes))
    ]
    quakes = [report | {"derinlik_km": report["record_id"] % 20} for report in quakes]
    data_dir = write_tables(
        tmp_path,
        quakes=quakes,
        population=[(n, "A", 1, y, x) for n, (x, y) in enumerate(coordinates)],
    )
    assert_matches_reference_sql(
        area_shaking_hazard(cluster, data_dir), data_dir, "area_shaking_hazard"
    )


@pytest.mark.parametrize("block_rows", [3, 100])
def test_near_ties_use_max_intensity_across_all_blocks(
    spark, tmp_path, monkeypatch, block_rows
):
    # Intensity increases by 3e-10 per quake, so the last four tie and only the last two reach intensity 6.
    quakes = [
        make_quake(n, buyukluk=(6.5 - 5e-10 + (n - 11) * 3e-10) / 1.5)
        for n in range(12)
    ]
    population = [(n, "A", 1, 39.0, 35.0 + max(n - 1, 0) / 100) for n in range(6)]
    monkeypatch.setattr(joins, "BLOCK_ROWS", block_rows)
    actual = area_shaking_hazard(
        spark, write_tables(tmp_path, quakes=quakes, population=population)
    )
    below_threshold_rows = [(n, 0, 0, 0, None, None) for n in range(2, 6)]
    assert_same_rows(
        actual, [(0, 2, 0, 0, 6.0, 8), (1, 2, 0, 0, 6.0, 8), *below_threshold_rows]
    )


def test_areas_above_threshold_do_not_offset_shortfall(spark, tmp_path):
    insurance = [
        (1, "Aş", 100, 0.19, 1),
        (1, "Aş", 100, 0.19, 1),
        (2, "AS ", 500, 0.76, 1),
        (3, "B", 38, 0.38, 1),
    ]
    data_dir = write_tables(tmp_path, insurance=[*insurance, (4, "B", 0, 0.98, 1)])
    expected = [
        ("published", "as", 0.38, 2, 1, 100.0, 1.0),
        ("published", "b", 0.38, 1, 0, 0.0, 0.0),
    ]
    expected += [
        ("mean", "as", 0.5, 2, 1, 3100 / 19, 3100 / 3328),
        ("mean", "b", 0.5, 1, 1, 12.0, 228 / 3328),
    ]
    assert_same_rows(
        penetration_shortfall(spark, data_dir, f"{tmp_path}/out"), expected
    )
    assert [
        len(read_csv_records(tmp_path / "out" / name))
        for name in ("insurance_lines", "insurance_charts")
    ] == [2, 10]


def test_history_supports_repeated_loads_and_point_in_time_queries(spark, tmp_path):
    def make_timestamp(day: int):
        return parse_utc(f"2020-01-0{day}")

    def make_batch(*reports: tuple[int, int, float]):
        rows = [
            make_quake(
                n, event_code="e", received_at=make_timestamp(day), buyukluk=magnitude
            )
            for n, day, magnitude in reports
        ]
        return table(spark, "quakes", rows)

    history = open_history_table(spark, f"{tmp_path}/history")
    first_batch = make_batch(
        (1, 1, 5.0),
        (2, 2, 5.0),
        (3, 3, math.nan),
        (4, 4, None),
        (5, 5, 5.0),
        (6, 6, 6.0),
    )
    for batch in (first_batch, first_batch, make_batch((7, 6, 5.0))):
        merge_into_history(history, batch)
    expected_versions = [
        (1, 1, make_timestamp(1), make_timestamp(3)),
        (2, 3, make_timestamp(3), make_timestamp(5)),
        (3, 5, make_timestamp(5), None),
    ]
    assert_same_rows(
        history.read().select("version_no", "record_id", "valid_from", "valid_to"),
        expected_versions,
    )
    snapshot_df = run_catalog_as_known(spark, history.path, "2020-01-03", str(tmp_path))
    assert_same_rows(snapshot_df.select("record_id", "buyukluk"), [(3, None)])


@pytest.mark.parametrize("order", ["ABAC", "CBA"])
def test_history_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    # B retracts the version that A created on day 2, and C turns A's unchanged day 4 report into a new version.
    batches = {
        "A": [(1, 1, 5.0), (6, 2, 6.0), (8, 4, 5.0)],
        "B": [(7, 2, 5.0)],
        "C": [(9, 3, 7.0)],
    }
    history = open_history_table(spark, f"{tmp_path}/history")
    for name in order:
        rows = [
            make_quake(
                n, event_code="e", received_at=parse_utc(f"2020-01-0{day}"), buyukluk=m
            )
            for n, day, m in batches[name]
        ]
        merge_into_history(history, table(spark, "quakes", rows))
    expected = [
        (1, 1, parse_utc("2020-01-03")),
        (2, 9, parse_utc("2020-01-04")),
        (3, 8, None),
    ]
    assert_same_rows(
        history.read().select("version_no", "record_id", "valid_to"), expected
    )
