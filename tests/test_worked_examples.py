"""Query tests on small inputs with hand-computed results. API responses are synthetic, and some are malformed."""

from __future__ import annotations

import math

from tests.support import (
    assert_same_rows,
    make_quake,
    make_square,
    parse_utc,
    write_tables,
)
from tremorgrid.plans.actuarial.calibration import source_magnitude_regression
from tremorgrid.plans.actuarial.frequency import magnitude_frequency_fit
from tremorgrid.plans.exposure.accumulation import insured_accumulation_zones
from tremorgrid.plans.exposure.audits import area_key_audit, area_location_check
from tremorgrid.plans.exposure.insurance import province_insurance_score
from tremorgrid.plans.exposure.profile import underinsured_hazard_areas
from tremorgrid.plans.exposure.scores import province_exposure_score
from tremorgrid.plans.hazard.history import strongest_quakes_per_province
from tremorgrid.plans.hazard.scores import (
    district_seismic_score,
    seismic_score_by_distance_limit,
)
from tremorgrid.plans.ingest.feeds import feed_field_inventory, feed_response_audit

PROVINCES = [("Aş ", [make_square(30, 38.5, 1)]), ("B", [make_square(40, 38.5, 1)])]


def at(record_id: int, longitude: float, magnitude: float | None, **overrides) -> dict:
    return make_quake(record_id, boylam=longitude, buyukluk=magnitude, **overrides)


def test_accumulation_zones_do_not_overlap(spark, tmp_path):
    # One degree here is 86.5 km of longitude or 111.2 km of latitude. The first centre covering area 1 is 21.6 km west
    # and 11.1 km south of it. The first centre covering area 2 that is over 50 km from that centre is 47.6 km east and
    # 16.7 km north of it. Areas 3 and 4 together exceed area 1 by one lira in 2 ** 60, which is below double precision.
    coords = {
        1: (30.0, 39.0),
        2: (30.57, 39.0),
        3: (25.0, 35.0),
        4: (25.0, 35.0),
        5: (24.9, 35.0),
        6: (40.0, 39.0),
    }
    insurance = [(1, "A", 2**30, 0.5, 2**30)] * 2 + [
        (2, "A", 2**30, 0.5, 2**29),
        (3, "A", 2**30, 0.5, 2**30),
    ]
    insurance += [
        (4, "A", 1, 0.5, 1),
        (4, "A", None, 0.5, 1),
        (5, "A", 9, 0.5, 9),
        (6, "A", 0, 0.5, 9),
    ]
    population = [(area, "A", 1, y, x) for area, (x, y) in coords.items()]
    result_df = insured_accumulation_zones(
        spark, write_tables(tmp_path, population=population, insurance=insurance)
    )
    expected = [
        (1, 25.0, 35.0, 2, 2.0**60, 0.4),
        (2, 29.75, 38.9, 1, 2.0**60, 0.4),
        (3, 30.3, 39.05, 1, 2.0**59, 0.2),
    ]
    assert_same_rows(result_df, expected)


def test_underinsured_areas_are_limited_to_top_ten_hazard_provinces(spark, tmp_path):
    provinces = [(f"P{n:02}", [make_square(26 + n, 38.5, 1)]) for n in range(11)]
    quakes = [at(n, 26.5 + n, 8.0 if n == 10 else 4.0) for n in range(11)]
    areas = {
        1: ("p10 ", 50),
        2: ("P10", 100),
        3: ("P10", None),
        4: ("P10", 1),
        5: ("P08", 10),
        6: ("P09", 10),
    }
    ratios = [(1, 0.3), (2, 0.9), (2, 0.1), (3, 0.0), (4, 0.31), (5, 0.2), (6, 0.2)]
    data_dir = write_tables(
        tmp_path,
        provinces=provinces,
        quakes=quakes,
        population=[
            (area, province, count, None, None)
            for area, (province, count) in areas.items()
        ],
        building_stock=[(1, "P10", 1, 0.5, 0.5)],
        insurance=[(area, "any", 1, ratio, 1) for area, ratio in ratios],
    )
    expected = [
        (2, "p10", 10.0, 8.0, 9.0, 1),
        (1, "p10", 10.0, 5.0, 7.0, 2),
        (3, "p10", 10.0, None, 10.0, 3),
    ]
    assert_same_rows(
        underinsured_hazard_areas(spark, data_dir),
        [*expected, (5, "p08", 6.5, 2.6, 8.0, 1)],
    )


def test_area_key_audit_reports_first_issue_per_key(spark, tmp_path):
    ratios = [
        (1, 0.5),
        (2, math.nan),
        (2, math.nan),
        (3, math.nan),
        (3, None),
        (5, 0.1),
        (5, 0.2),
    ]
    data_dir = write_tables(
        tmp_path,
        population=[(area, "A", 1, None, None) for area in (1, 2, 3, 4)],
        building_stock=[(area, "A", 1, 0.5, 0.5) for area in (4, 6)],
        insurance=[(area, "A", 1, ratio, 1) for area, ratio in ratios],
    )
    expected = [
        (2, "repeated", True, False, 2, 1),
        (3, "conflicting", True, False, 2, 2),
    ]
    expected += [
        (4, "no_insurance", True, True, 0, 0),
        (5, "unknown_area", False, False, 2, 2),
    ]
    assert_same_rows(
        area_key_audit(spark, data_dir),
        [*expected, (6, "unknown_area", False, True, 0, 0)],
    )


def test_area_locations_are_validated_against_province_boundaries(spark, tmp_path):
    areas = [
        ("AS", 30.5),
        ("Bee", 40.5),
        ("B", 30.5),
        ("B", 40.0),
        ("B", math.inf),
        ("C", 30.9),
        ("B", 30.9),
    ]
    data_dir = write_tables(
        tmp_path,
        provinces=[*PROVINCES, ("C", [make_square(30.8, 38.5, 1)])],
        province_aliases=[("Bee", "B")],
        population=[(n, province, 1, 39.0, x) for n, (province, x) in enumerate(areas)],
    )
    expected = [
        ("as", "match", "as"),
        ("b", "match", "b"),
        ("b", "mismatch", "as"),
        ("b", "outside", None),
    ]
    expected += [
        ("b", "no_location", None),
        ("c", "match", "c"),
        ("b", "mismatch", "as"),
    ]
    assert_same_rows(
        area_location_check(spark, data_dir),
        [(n, *row) for n, row in enumerate(expected)],
    )


def test_district_scores_with_a_tie_and_an_empty_district(spark, tmp_path):
    def make_district(district_id: int, west: int) -> tuple:
        return (
            district_id,
            " A",
            "d",
            f'{{"type": "Polygon", "coordinates": [{list(map(list, make_square(west, 38.5, 1)))}]}}',
        )

    quakes = [at(1, 30.5, 8.0), at(2, 31.5, 5.0), at(3, 32.5, 4.0), at(4, 40.5, None)]
    districts = [
        make_district(1, 30),
        make_district(2, 32),
        make_district(3, 40),
        (4, "A", "cut off", "{"),
    ]
    result_df = district_seismic_score(
        spark, write_tables(tmp_path, quakes=quakes, districts=districts)
    )
    assert_same_rows(
        result_df,
        [
            (1, "A", 2, 8.0, 2, 10.0),
            (2, "A", 1, 4.0, 0, 4.0),
            (3, "A", 0, None, 0, 0.0),
        ],
    )


def test_distance_limits_are_inclusive(spark, tmp_path):
    quakes = [
        at(1, 30.5, 5.0),
        at(2, 40.5, 5.0),
        at(3, 41.25, 5.0),
        at(4, 42.0, None),
        at(5, 28.9, 10.0),
    ]
    result_df = seismic_score_by_distance_limit(
        spark, write_tables(tmp_path, quakes=quakes, provinces=PROVINCES)
    )
    scenarios = {
        "within": [("Aş", 1, 0, 1, 10.0, 1), ("B", 1, 0, 1, 10.0, 1)],
        "quarter_degree": [("Aş", 1, 0, 1, 6.5, 2), ("B", 2, 1, 2, 10.0, 1)],
        "one_degree": [("Aş", 1, 0, 1, 6.5, 2), ("B", 3, 2, 2, 10.0, 1)],
        "unlimited": [("Aş", 2, 1, 2, 10.0, 1), ("B", 3, 2, 2, 8.5, 2)],
    }
    assert_same_rows(
        result_df, [(name, *row, 2) for name, rows in scenarios.items() for row in rows]
    )


def test_top_three_quakes_use_current_valid_records_and_break_ties_by_time(
    spark, tmp_path
):
    early_time = parse_utc("1990-01-01")
    default_time = make_quake(0)["tarih"]
    quakes = [
        at(1, 30.5, 9.0, event_code="e2"),
        at(2, 30.5, 4.0),
        at(3, 30.5, 6.0),
        at(4, 30.5, 6.0, tarih=early_time),
    ]
    quakes += [
        at(5, 29.0, 9.5),
        at(6, 30.5, 9.6),
        at(7, 40.5, 7.0, tarih=parse_utc("2025-01-01")),
        at(8, 40.5, 4.0),
    ]
    result_df = strongest_quakes_per_province(
        spark, write_tables(tmp_path, quakes=quakes, provinces=PROVINCES)
    )
    expected = [
        ("Aş", 1, 5, default_time, 9.5, "nearest"),
        ("Aş", 2, 4, early_time, 6.0, "within"),
    ]
    expected += [
        ("Aş", 3, 3, default_time, 6.0, "within"),
        ("B", 1, 8, default_time, 4.0, "within"),
    ]
    assert_same_rows(result_df.drop("yer"), expected)


def test_magnitude_frequency_fit_requires_twenty_earthquakes(spark, tmp_path):
    # A mean magnitude of log10(e) above 3.95 gives a b-value of 1, so 1% of earthquakes reach magnitude 6.
    quakes = [
        at(n, 30.5 if n < 20 else 40.5, 3.95 + math.log10(math.e) + (-1) ** n * 0.2)
        for n in range(39)
    ]
    quakes += [at(40, 40.5, 5.0, kaynak="USGS"), at(41, 40.5, 3.9)]
    result_df = magnitude_frequency_fit(
        spark, write_tables(tmp_path, quakes=quakes, provinces=PROVINCES)
    )
    assert_same_rows(
        result_df,
        [
            (
                "Aş",
                20,
                1.0,
                20**-0.5,
                math.log10(20 / 35) + 4,
                1 / 175,
                175.0,
                1 - math.exp(-2 / 7),
            )
        ],
    )


def test_source_magnitude_regression_is_fitted_per_decade(spark, tmp_path):
    pairs = {
        1991: (4, 4.4),
        1992: (5, 5.7),
        1999: (6, 6.4),
        1995: (9.6, 5),
        2000: (5, 5),
        2001: (6, 6),
    }
    pairs |= {2010: (5, 4), 2011: (5, 5), 2012: (5, 6)}
    quakes = [
        at(
            2 * year + n,
            35.0,
            float(magnitudes[n]),
            kaynak=source,
            tarih=parse_utc(f"{year}-01-01"),
        )
        for year, magnitudes in pairs.items()
        for n, source in enumerate(["AFAD", "USGS"])
    ]
    expected = [
        (1990, 3, 0.5, 1.0, 0.02**0.5, 6.5),
        (2000, 2, *[None] * 4),
        (2010, 3, *[None] * 4),
    ]
    assert_same_rows(
        source_magnitude_regression(spark, write_tables(tmp_path, quakes=quakes)),
        expected,
    )


def test_feed_response_audit_and_field_inventory(spark, tmp_path):
    body = '[{"date": "2020-01-02 03:04:05", " Mag (Mw)": 5, "lat": 38, "lon": 30}, {" Mag (Mw)": null, "\\u0078": 1}]'
    days = [parse_utc(f"2025-01-0{day}") for day in range(1, 6)]
    afad = [
        (n, days[n], text) for n, text in enumerate([body, " ", body[:-1], "[]", body])
    ]
    data_dir = write_tables(
        tmp_path,
        afad_responses=afad,
        usgs_responses=[(0, days[0], "{}"), (1, days[0], "[]")],
    )
    ok_stats = ("ok", 2, 1, *[parse_utc("2020-01-02 03:04:05")] * 2)
    empty_stats = (0, 0, None, None, None)
    failed = [
        ("afad", 1, "missing"),
        ("afad", 2, "malformed"),
        ("afad", 3, "empty"),
        ("usgs", 0, "empty"),
    ]
    expected = [(*row, *empty_stats) for row in [*failed, ("usgs", 1, "malformed")]]
    assert_same_rows(
        feed_response_audit(spark, data_dir),
        [("afad", 0, *ok_stats, None), ("afad", 4, *ok_stats, 0), *expected],
    )

    fields = [
        ("date", "date", "tarih", 2, 2, 0),
        (" Mag (Mw)", "mag", "buyukluk", 2, 4, 2),
        ("x", "x", None, 2, 2, 0),
    ]
    fields += [("lat", "lat", "enlem", 2, 2, 0), ("lon", "lon", "boylam", 2, 2, 0)]
    assert_same_rows(
        feed_field_inventory(spark, data_dir),
        [(*field, days[0], days[4]) for field in fields],
    )


def test_province_scores_are_weighted_by_building_and_policy_counts(spark, tmp_path):
    populations = {"Aş": 60, "AS ": 40, "B": 50, "C": 10}
    insurance = [(1, "Aş", 10, 0.1, 100)] * 2 + [
        (2, "AS", 30, 0.3, 200),
        (3, "B", 5, 0.5, None),
        (4, "C", 5, 0.0, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        population=[
            (n, province, count, None, None)
            for n, (province, count) in enumerate(populations.items())
        ],
        building_stock=[
            (0, "aş", 10, 0.2, 0.5),
            (1, "As", 30, 0.6, None),
            (2, "B", 20, 0.1, 0.9),
        ],
        insurance=insurance,
    )
    expected_exposure = [
        ("as", 100, 40.0, 0.5, 0.5, False, 10.0, 5.0, 8.0),
        ("b", 50, 20.0, 0.1, 0.9, False, 5.0, 1.0, 3.4),
    ]
    expected_exposure.append(("c", 10, 30.0, 0.3, 0.7, True, 1.0, 3.0, 1.8))
    assert_same_rows(province_exposure_score(spark, data_dir), expected_exposure)
    expected_insurance = [
        ("as", 40, 0.2, 175.0, 8.0, 1400.0),
        ("b", 5, 0.5, None, 5.0, None),
    ]
    assert_same_rows(province_insurance_score(spark, data_dir), expected_insurance)
