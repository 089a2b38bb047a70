"""Small synthetic input tables with a high rate of edge cases.

A third of the reports cluster at one location, and many values are exactly on a boundary, null, NaN or infinite.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from math import inf, nan

from tests.support import make_quake, make_square, parse_utc

EDGE_CASE_PROVINCES = [
    (
        "Göl",
        [
            make_square(27, 37, 4),
            make_square(28, 38, 2),
            make_square(28.5, 38.5, 1)[::-1],
        ],
    ),
    ("Cayir\xa0", [make_square(31, 37, 4)[:-1]]),
    (" Cayir", [make_square(34, 36, 2), None, []]),
    (
        "Işık",
        [
            [
                (34.5, 40),
                (39, 37),
                (None, 1),
                (38, 40),
                None,
                (nan, 3),
                (43, 42.5),
                (35, 42),
                (34.5, 40),
            ]
        ],
    ),
    ("Y. Ada", [make_square(40, 35.5, 0.5), make_square(42, 36, 1)]),
    ("Uzak", [make_square(70, 60, 1)]),
    ("Bos", []),
]
PROVINCE_ALIASES = [
    ("y. ada ", "Yeniada"),
    ("Y. ADA", "Zada"),
    ("Yeniada Ili", "Y. Ada"),
    ("Eski Göl", "GÖL"),
]
PROVINCE_NAME_VARIANTS = [
    "Göl",
    "Göl",
    "Göl",
    "GOL\t",
    "Eski Göl",
    "Çayır",
    "ÇAYIR",
    "IŞIK",
    "Yeniada",
    "Yeniada İli",
    "Bilinmiyor",
]
PLACE_NAMES = [
    "Körfez",
    "Körfez",
    "Körfez",
    "KÖRFEZ",
    " Körfez ",
    "",
    None,
    'a,"b"\\',
    "two\nlines",
    "c\r\nd",
    "e\rf",
    "#x",
]

_EDGE_CASE_NUMBERS = [None, nan, inf, -inf]
_EDGE_CASE_POSITIONS = [
    (31, 38),
    (31, 41),
    (28, 39),
    (28.25, 39),
    (25, 35),
    (45, 43),
    (0, 0),
    (35, 99.99),
    (-900, 4000),
]
_EDGE_CASE_TIMESTAMPS = [
    "1989-12-31 23:59:59.999999",
    "1990-01-01",
    "2024-12-31 23:59:59.5",
    "2025-01-01",
    "1969-12-31 23:59:59.5",
]


def make_edge_case_tables() -> dict[str, list]:
    chance = random.Random(7)
    quakes = _make_quakes(chance)
    return {
        "quakes": quakes,
        "afad_responses": _make_responses(chance, quakes, _make_afad_body),
        "usgs_responses": _make_responses(chance, quakes, _make_usgs_body),
        "catalog_files": _make_catalog_files(),
        "provinces": EDGE_CASE_PROVINCES,
        "districts": _make_districts(),
        "province_aliases": PROVINCE_ALIASES,
        **_make_area_tables(chance),
    }


def _maybe_edge_case(
    chance: random.Random, default, edge_cases: list, probability: float = 0.06
):
    return chance.choice(edge_cases) if chance.random() < probability else default


def _random_position(chance: random.Random) -> tuple:
    clustered = (round(chance.gauss(27.2, 0.07), 2), round(chance.gauss(37.1, 0.07), 2))
    uniform = (
        round(chance.uniform(24.8, 45.2), 1),
        round(chance.uniform(34.8, 43.2), 1),
    )
    x, y = _maybe_edge_case(
        chance, clustered if chance.random() < 0.35 else uniform, _EDGE_CASE_POSITIONS
    )
    return _maybe_edge_case(chance, x, _EDGE_CASE_NUMBERS, 0.02), _maybe_edge_case(
        chance, y, _EDGE_CASE_NUMBERS, 0.02
    )


def _make_quakes(chance: random.Random) -> list[dict]:
    reports = []
    for event_id in range(700):
        swarm_time = parse_utc("2022-12-29") + timedelta(hours=chance.randrange(150))
        background_time = parse_utc("1989-06-01") + timedelta(
            seconds=chance.uniform(0, 36 * 365 * 86400)
        )
        origin_time = _maybe_edge_case(
            chance,
            swarm_time if chance.random() < 0.4 else background_time,
            [parse_utc(t) for t in _EDGE_CASE_TIMESTAMPS],
            0.03,
        )
        magnitude = _maybe_edge_case(
            chance,
            3.9 + chance.expovariate(1.0),
            [4.0, 5.0, 6.0, 6.5, 8.0, 9.5, 10.0, 10.3],
            0.1,
        )
        x, y = _random_position(chance)
        for source in chance.choices(
            ["AFAD", "USGS", "afad"], [6, 5, 1], k=chance.choice([1, 2, 2, 3, 5])
        ):
            reported_time = origin_time + timedelta(
                seconds=chance.choice([0, 0, 0, 2, -2, 16, 16.000001])
            )
            values = {
                "kaynak": source,
                "event_code": _maybe_edge_case(
                    chance, f"e{event_id}", ["busy", ""], 0.15
                ),
                "tarih": _maybe_edge_case(chance, reported_time, [None], 0.02),
                "buyukluk": _maybe_edge_case(
                    chance,
                    round(magnitude + chance.choice([0, 0, 0.1, -0.2]), 1),
                    _EDGE_CASE_NUMBERS,
                ),
                "derinlik_km": _maybe_edge_case(
                    chance,
                    chance.uniform(0, 120),
                    [*_EDGE_CASE_NUMBERS, -2.5, 70, 700, 700.5],
                    0.15,
                ),
                "boylam": x and x + chance.choice([0, 0, 0, 0, 0.05, 1.1]),
                "enlem": y,
                "yer": chance.choice(PLACE_NAMES),
                "received_at": origin_time
                + timedelta(hours=chance.choice([0, 0, 0.5, 1, 1.01, 24, 25, 20_000])),
            }
            reports += [values] * _maybe_edge_case(chance, 1, [2, 3, 40], 0.02)
    chance.shuffle(reports)
    return [make_quake(i - 50, **values) for i, values in enumerate(reports)]


def _to_json_number(value):
    return value if value is None or -inf < value < inf else "NaN"


def _make_afad_body(chance: random.Random, reports: list[dict]) -> str:
    field_names = chance.choice(
        [
            (
                "eventID",
                "date",
                "magnitude",
                "depth",
                "latitude",
                "longitude",
                "location",
                "Scale (a) or (b)",
            ),
            (
                " EVENTID\t",
                "Tarih (UTC)",
                "BÜYÜKLÜK",
                "odak (km)",
                "Lat",
                "Lon (E) (deg)",
                "Yer",
                "kaynak",
            ),
        ]
    )

    def make_record(report: dict) -> dict:
        timestamp = report["tarih"] and report["tarih"].replace(tzinfo=None).isoformat(
            chance.choice(" T")
        )
        magnitude = _to_json_number(report["buyukluk"])
        values = (
            _maybe_edge_case(
                chance, report["event_code"], [None, "new1", "new2", 77], 0.3
            ),
            _maybe_edge_case(
                chance,
                timestamp,
                ["2023-02-30 10:00:00", "2023-02-06", "06.02.2023 04:17:00"],
            ),
            _maybe_edge_case(
                chance,
                magnitude,
                [f" {magnitude} ", "4,6", "", "-", "45e-1", True],
                0.3,
            ),
            *[
                _to_json_number(report[name])
                for name in ("derinlik_km", "enlem", "boylam")
            ],
            report["yer"],
            chance.choice([None, "AFAD", "USGS"]),
        )
        return dict(zip(field_names, values)) | _maybe_edge_case(
            chance, {}, [{"mag": 9.9}]
        )

    return json.dumps(
        [
            _maybe_edge_case(chance, make_record(report), [{}], 0.02)
            for report in reports
        ]
    )


def _make_usgs_body(chance: random.Random, reports: list[dict]) -> str:
    def make_feature(report: dict) -> dict:
        properties = {
            "time": report["tarih"] and int(report["tarih"].timestamp() * 1000),
            "mag": _maybe_edge_case(
                chance, _to_json_number(report["buyukluk"]), ["5.1", True]
            ),
            "place": report["yer"],
        }
        coordinates = [
            _to_json_number(report[name]) for name in ("boylam", "enlem", "derinlik_km")
        ]
        return {
            "id": _maybe_edge_case(
                chance, report["event_code"], [None, "new1", "new3"], 0.3
            ),
            "properties": _maybe_edge_case(chance, properties, [None, {}]),
            "geometry": _maybe_edge_case(
                chance,
                {"coordinates": coordinates},
                [None, {"coordinates": coordinates[:2]}],
            ),
        }

    return json.dumps(
        {
            "features": [
                _maybe_edge_case(chance, make_feature(report), [None, 5], 0.02)
                for report in reports
            ]
        }
    )


def _make_responses(
    chance: random.Random, quakes: list[dict], make_body
) -> list[tuple]:
    valid_bodies = [make_body(chance, chance.sample(quakes, 25)) for _ in range(10)]
    # Deliberately malformed or empty response bodies.
    invalid_bodies = [None, "", " \n", "[]", "{}", "null", "[1]", "<html>503</html>"]
    invalid_bodies += [valid_bodies[0][:-9], valid_bodies[1] + " x", '{"features":3}']
    bodies = valid_bodies + valid_bodies[:2] * 2 + invalid_bodies * 2
    chance.shuffle(bodies)
    return [
        (n, parse_utc(chance.choice(["2005-01-01", "2023-01-02", "2026-01-01"])), body)
        for n, body in enumerate(bodies)
    ]


def _make_catalog_files() -> list[tuple]:
    # Deliberately malformed records: an invalid timestamp, unparseable numbers, and too few or too many fields.
    malformed_csv = (
        "\ufefftarih,buyukluk,derinlik_km,enlem,boylam,yer,kaynak\r\n"
        '2020-01-24T17:55:14,6.7,1e1,+38.43,39.,"a, ""b""\r\nc\\", AFAD \r\n\r\n'
        'nan,"4,6",NaN,.5,-,"",USGS,surplus\r\n'
        "2020-02-30 00:00:00,4.1"
    )
    reordered_csv = "kaynak,yer,boylam,enlem,derinlik_km,buyukluk,tarih\n"
    reordered_csv += "AFAD,Körfez,27,37,5,4.0,1999-08-17 00:01:39\n" * 2
    return [
        (1, "primary", "a.csv", malformed_csv),
        (2, "fallback", "a.csv", reordered_csv),
        (3, "fallback", "A.csv", reordered_csv),
        (4, "primary", "a.csv", reordered_csv + ",,,,,,\n"),
        (5, "archive", "b.csv", malformed_csv),
        (6, "primary", "c.csv", "tarih,buyukluk,derinlik_km,enlem,boylam,yer,kaynak"),
        (7, "primary", "d.csv", ""),
    ]


def _make_districts() -> list[tuple]:
    def to_geojson(geometry_type: str, coordinates) -> str:
        return json.dumps({"type": geometry_type, "coordinates": coordinates})

    geometries = [
        to_geojson("Polygon", [make_square(27, 37, 4), make_square(28, 38, 2)]),
        to_geojson("Polygon", [make_square(31, 37, 4)[::-1]]),
        to_geojson(
            "MultiPolygon",
            [
                [make_square(34, 36, 2)],
                [make_square(42, 36, 1), make_square(42.25, 36.25, 0.5)],
            ],
        ),
        to_geojson("Polygon", [make_square(70, 60, 1)]),
        to_geojson("Polygon", [make_square(37, 37, 1)[:-1]]),
        to_geojson("Polygon", [[(37, 37), (38, 38), (37, 37)]]),
        to_geojson("Polygon", [[(37, 37), (38, "38"), (37, 39), (37, 37)]]),
        to_geojson("Polygon", [[(37, 37), (38,), (37, 39), (37, 37)]]),
        to_geojson("Polygon", [make_square(37, 37, 1), None]),
        to_geojson("MultiPolygon", [make_square(37, 37, 1)]),
        to_geojson("Polygon", []),
        to_geojson("Point", (37, 37)),
        to_geojson("Polygon", [make_square(37, 37, 1)])[:-1],
        "",
        None,
    ]
    return [
        (20 - n, ["Göl\xa0", None][n % 2], [" Merkez", None, "Kıyı"][n % 3], geometry)
        for n, geometry in enumerate(geometries)
    ]


def _make_area_tables(chance: random.Random) -> dict[str, list]:
    def random_count(max_count: int):
        return _maybe_edge_case(chance, chance.randint(1, max_count), [None, 0, -3])

    def random_ratio():
        return _maybe_edge_case(
            chance,
            round(chance.uniform(0.1, 0.7), 3),
            [*_EDGE_CASE_NUMBERS, 0.0, 0.25, 0.3, 1.2],
            0.2,
        )

    population = [
        (
            area_id,
            chance.choice(PROVINCE_NAME_VARIANTS),
            random_count(900),
            *_random_position(chance)[::-1],
        )
        for area_id in range(500)
    ]
    stock_area_ids = chance.sample(range(530), 200)
    building_stock = [
        (
            area_id,
            chance.choice(PROVINCE_NAME_VARIANTS[:7]),
            random_count(90),
            random_ratio(),
            random_ratio(),
        )
        for area_id in stock_area_ids
    ]
    insurance = []
    for area_id in chance.choices(range(530), k=450) + [7] * 60:
        row = (
            area_id,
            chance.choice(PROVINCE_NAME_VARIANTS),
            random_count(300),
            random_ratio(),
            random_count(90_000),
        )
        insurance += [row] * _maybe_edge_case(chance, 1, [2, 30])
    return {
        "population": population,
        "building_stock": building_stock,
        "insurance": insurance,
    }
