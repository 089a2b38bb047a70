"""Boundary tests with hand-computed results. Rows lie on both sides of each threshold, so changing one fails a test."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_quake,
    collect_rows,
    make_square,
    parse_utc,
    write_tables,
)
from tremorgrid.registry import discover_queries

NOON = parse_utc("2010-06-01 12:00")
MICROSECOND = timedelta(microseconds=1)
PROVINCES = [("A", [make_square(30, 37, 1)]), ("B", [make_square(32, 37, 1)])]
IN_A = {"boylam": 30.5, "enlem": 37.5}
IN_B = {"boylam": 32.5, "enlem": 37.5}


def north(km: float) -> float:
    return 39 + math.degrees(km / 6371)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, quakes: list[dict]):
        return discover_queries()[name](
            spark, write_tables(tmp_path / name, quakes=quakes, provinces=PROVINCES)
        )

    return run_query


def test_cross_source_reports_match_within_16_seconds_and_100_km(run):
    max_time_gap = timedelta(seconds=16)
    offsets = [
        (max_time_gap, 0),
        (max_time_gap + MICROSECOND, 0),
        (timedelta(0), 99.99),
        (timedelta(0), 100.01),
    ]
    quakes = []
    for day, (time_offset, km) in enumerate(offsets):
        event_time = NOON + timedelta(days=day)
        quakes += [
            make_quake(day, tarih=event_time),
            make_quake(
                10 + day, kaynak="USGS", tarih=event_time + time_offset, enlem=north(km)
            ),
        ]
    # Ties with report 10 on time difference, so the lower ID is matched. Both are dropped as duplicates of report 0.
    quakes.append(make_quake(20, kaynak="USGS", tarih=NOON - timedelta(seconds=16)))
    assert_same_rows(
        run("cross_source_matches", quakes),
        [(0, 10, 16.0, 0.0, 4.5, 4.5), (2, 12, 0.0, 99.99, 4.5, 4.5)],
    )
    deduplicated_df = run("source_priority_catalog", quakes).select(
        "record_id", "confirmed"
    )
    assert_same_rows(
        deduplicated_df,
        [(0, True), (1, False), (2, True), (3, False), (11, False), (13, False)],
    )


def test_sequences_link_events_within_6_hours_and_10_km(run):
    max_time_gap = timedelta(hours=6)
    quakes = [
        make_quake(1),
        make_quake(2, tarih=NOON + max_time_gap, buyukluk=5.0),
        make_quake(3, tarih=NOON + 2 * max_time_gap + MICROSECOND),
    ]
    quakes += [make_quake(4, enlem=north(9.99)), make_quake(5, enlem=north(20))]
    sequences_df = run("quake_sequences", quakes).select(
        "record_id", "sequence_id", "sequence_size", "strongest"
    )
    assert_same_rows(
        sequences_df,
        [
            (1, 1, 3, False),
            (2, 1, 3, True),
            (4, 1, 3, False),
            (3, 3, 1, True),
            (5, 5, 1, True),
        ],
    )


def test_aftershock_window_formula_changes_at_magnitude_6_5(run):
    # The window for magnitude 6.5 is 61.33 km and 884.9 days. Magnitude 6.49 uses the other formula: 919.3 days.
    def days_after_noon(days: int):
        return NOON + timedelta(days=days)

    quakes = [
        make_quake(1, buyukluk=6.5),
        make_quake(2, tarih=days_after_noon(884)),
        make_quake(3, tarih=days_after_noon(886)),
    ]
    quakes += [
        make_quake(4, buyukluk=6.49, boylam=40.0),
        make_quake(5, tarih=days_after_noon(919), boylam=40.0),
    ]
    quakes += [
        make_quake(6, buyukluk=5.0, enlem=north(61.3)),
        make_quake(7, enlem=north(-61.4)),
        make_quake(8, enlem=north(100)),
    ]
    mainshocks = dict(
        collect_rows(
            run("catalog_declustering", quakes).select("record_id", "mainshock_id")
        )
    )
    assert mainshocks == {1: None, 2: 1, 3: None, 4: None, 5: 4, 6: 1, 7: None, 8: 6}
    expected_families = [
        (1, 6.5, 3, 2, 2, 5.0, days_after_noon(884)),
        (4, 6.49, 1, 1, 1, 4.5, days_after_noon(919)),
    ]
    assert_same_rows(run("aftershock_families", quakes), expected_families)


def test_coverage_gap_requires_three_days_without_reports(run):
    days_by_source = {
        "AFAD": ["01-03", "01-06", "01-10"],
        "USGS": ["01-04", "01-07", "01-07"],
    }
    quakes = [
        (source, day) for source in days_by_source for day in days_by_source[source]
    ]
    quakes = [
        make_quake(n, kaynak=source, tarih=parse_utc(f"1990-{day} 23:59"))
        for n, (source, day) in enumerate(quakes)
    ]
    end_date = date(2024, 12, 31)
    expected_gaps = [
        ("AFAD", date(1990, 1, 7), date(1990, 1, 9), 3, 2),
        ("AFAD", date(1990, 1, 11), end_date, 12_774, 0),
    ]
    expected_gaps += [
        ("USGS", date(1990, 1, 1), date(1990, 1, 3), 3, 1),
        ("USGS", date(1990, 1, 8), end_date, 12_777, 1),
    ]
    assert_same_rows(run("source_coverage_gaps", quakes), expected_gaps)


def test_last_magnitude_bin_includes_upper_bound_of_8(run):
    magnitudes = [3.99, 4.0, 4.49, 4.5, 7.5, 8.0, 8.01, math.nan, *[5.0] * 1000]
    histogram_df = run(
        "magnitude_histogram",
        [make_quake(n, buyukluk=magnitude) for n, magnitude in enumerate(magnitudes)],
    )
    assert [row.label for row in histogram_df.orderBy("bin_no").collect()] == [
        "2",
        "1",
        "1,000",
        "0",
        "0",
        "0",
        "0",
        "2",
    ]


def test_depth_bins_span_observed_range_and_70_km_is_shallow(run):
    histogram_df = run(
        "depth_histogram",
        [
            make_quake(n, derinlik_km=km)
            for n, km in enumerate([-4.0, 70.0, 70.01, 156.0, None])
        ],
    )
    expected_bins = [
        (0, -4.0, 0.0, 1, 1, 0, 2, 2),
        (18, 68.0, 72.0, 2, 1, 1, 2, 2),
        (39, 152.0, 156.0, 1, 0, 1, 2, 2),
    ]
    assert_same_rows(histogram_df.where("sayi > 0"), expected_bins)


def test_cube_magnitude_classes_and_subtotals(run):
    quakes = [
        make_quake(1, buyukluk=4.9, **IN_A),
        make_quake(2, event_code="e1", buyukluk=5.0, derinlik_km=70.0, **IN_A),
    ]
    cube_df = run(
        "seismic_dashboard_cube",
        [*quakes, make_quake(3, buyukluk=6.0, derinlik_km=70.1, **IN_B)],
    )
    expected = [("*", "M4", 1, 1, 4.9, 4.9, 1, 0), ("*", "M5", 1, 1, 5.0, 5.0, 1, 0)]
    expected += [("*", "M6+", 1, 1, 6.0, 6.0, 0, 1), ("*", "*", 3, 2, 5.3, 6.0, 2, 1)]
    expected += [("A", "*", 2, 1, 4.95, 5.0, 2, 0), ("B", "*", 1, 1, 6.0, 6.0, 0, 1)]
    assert_same_rows(
        cube_df.where("yil = '2010' AND '*' IN (il_adi, size_class)").drop("yil"),
        expected,
    )


def test_ten_year_rolling_scores_and_backtest(run):
    events = [
        (1990, 8.0, IN_A),
        (1999, 4.0, IN_B),
        (2000, 5.0, IN_A),
        (2009, 5.0, IN_A),
        (2010, 6.0, IN_B),
    ]
    quakes = [
        make_quake(n, tarih=parse_utc(f"{year}-12-31 23:00"), buyukluk=m, **location)
        for n, (year, m, location) in enumerate(events)
    ]
    scores_df = run("rolling_seismic_score", quakes).where(
        "end_year IN (1999, 2000, 2009, 2010)"
    )
    expected = [
        (1999, "A", 10.0, None),
        (1999, "B", 6.5, None),
        (2000, "A", 10.0, 0),
        (2000, "B", 7.4, 0),
    ]
    expected += [(2009, "A", 10.0, 0), (2010, "A", 9.5, -1), (2010, "B", 10.0, None)]
    assert_same_rows(
        scores_df.select("end_year", "il_adi", "sismik_skor", "rank_change"), expected
    )
    backtest_df = run("seismic_score_backtest", quakes).where(
        "cutoff_year IN (1999, 2000, 2009)"
    )
    assert_same_rows(
        backtest_df,
        [(1999, 2, 2, 1.0, 1.0), (2000, 2, 2, 1.0, None), (2009, 2, 1, 1.0, -1.0)],
    )


def test_hotspot_cell_requires_three_reports_and_twice_the_mean(run):
    # Three cells have three reports each, one has two and ten have one, so the mean is exactly 1.5.
    points = (
        [(30.05, 38.05)] * 3
        + [(30.15, 38.15)] * 3
        + [(30.35, 38.15)] * 3
        + [(30.25, 38.15)] * 2
    )
    points += [(33.05 + offset, 40.05) for offset in range(10)]
    hotspots_df = run(
        "seismic_hotspot_zones",
        [make_quake(n, boylam=x, enlem=y) for n, (x, y) in enumerate(points)],
    )
    assert_same_rows(
        hotspots_df,
        [(300_380, 2, 6, 4.5, 30.1, 38.1), (303_381, 1, 3, 4.5, 30.35, 38.15)],
    )


def test_catalog_truncated_at_magnitude_4_is_complete_unless_thinned(run):
    rng = np.random.default_rng(3)
    sample = (4 + (rng.geometric(1 - 10**-0.1, 20_000) - 1) / 10).round(1).tolist()
    thinned = [
        magnitude for magnitude in sample if magnitude >= 4.5 or rng.random() < 0.5
    ]
    sources = {
        "complete": sample,
        "repeated": sample,
        "thinned": thinned,
        "sparse": sample[:49],
    }
    reports = [
        (source, f"e{n}", magnitude)
        for source, magnitudes in sources.items()
        for n, magnitude in enumerate(magnitudes)
    ]
    reports += [
        report for report in reports if report[0] == "repeated" and report[2] >= 4.5
    ] * 3
    quakes = [
        make_quake(n, kaynak=source, event_code=code, buyukluk=m)
        for n, (source, code, m) in enumerate(reports)
    ]
    results = {
        row.kaynak: row for row in run("magnitude_completeness", quakes).collect()
    }
    expected = {
        "complete": (4.0, True),
        "repeated": (4.0, True),
        "thinned": (4.5, False),
        "sparse": (None, None),
    }
    assert {
        source: (row.complete_from, row.covers_study) for source, row in results.items()
    } == expected
    assert results["repeated"][1:] == results["complete"][1:] and results[
        "complete"
    ].b_value == pytest.approx(1, abs=0.02)


def test_false_and_late_alerts_follow_the_alert_rule(run):
    histories = {"up and down": [5.8, 6.2, 5.8], "up": [5.9, 6.0], "down": [6.0, 5.9]}
    histories |= {"same": [6.0, 6.0], "abroad": [6.5, 5.0]}
    reports = [
        (source, magnitude)
        for source, magnitudes in histories.items()
        for magnitude in magnitudes
    ]
    quakes = [
        make_quake(
            n,
            kaynak=source,
            event_code="e",
            buyukluk=magnitude,
            enlem=50.0 if source == "abroad" else 39.0,
        )
        for n, (source, magnitude) in enumerate(reports)
    ]
    revisions_df = run("magnitude_revisions", quakes).drop(
        "yil", "events", "mean_change"
    )
    expected = [
        ("up and down", 1, 0.4, 1, 0),
        ("up", 1, 0.1, 0, 1),
        ("down", 1, 0.1, 1, 0),
    ]
    assert_same_rows(
        revisions_df, [*expected, ("same", 0, 0.0, 0, 0), ("abroad", 1, 1.5, 0, 0)]
    )
