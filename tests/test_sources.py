"""Test parsing of feeds, CSV and boundary files, and write/read round trips.

All responses and files are synthetic, and many are intentionally malformed.
"""

from __future__ import annotations

import csv
import io
import json
import random

import pytest

from tests.support import (
    assert_same_rows,
    read_csv_records,
    make_quake,
    collect_rows,
    make_square,
    table,
    parse_utc,
)
from tremorgrid.plans.ingest.csv_exchange import export_catalog
from tremorgrid.plans.ingest.districts import district_layer_load
from tremorgrid.plans.ingest.feeds import write_feed
from tremorgrid.sources import csv_files, feeds, schemas
from tremorgrid.sources.csv_files import parse_csv_bodies
from tremorgrid.sources.tables import read_provinces, read_table


def make_afad_responses_df(spark, *bodies):
    return table(
        spark,
        "afad_responses",
        [(n, parse_utc("2025-01-01"), body) for n, body in enumerate(bodies)],
    )


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices("aş ,\"\\\n\r\t#'", k=rng.randint(1, 6)))
        for _ in range(count)
    ]


def test_first_matching_field_takes_precedence_even_if_null(spark):
    body = '[{"MAG (Mw)": null, "magnitude": 5}, {"lat": "38.5", "lat": 1, "B\\u00fcy\\u00fckl\\u00fck": " 4.2 "}]'
    records_df = feeds.records(feeds.parse_afad(make_afad_responses_df(spark, body)))
    assert collect_rows(
        records_df.select("record_no", "buyukluk", "enlem", "kaynak")
    ) == [
        (0, None, None, "AFAD"),
        (1, 4.2, 38.5, "AFAD"),
    ]


def test_invalid_value_or_feature_does_not_affect_others(spark):
    features = [
        {
            "id": "a",
            "properties": {"mag": "5.1", "time": 1999, "place": " Körfez"},
            "geometry": {"coordinates": [30, "y", 7]},
        },
        {"id": "b", "properties": "gone", "geometry": {"coordinates": [31, 38]}},
        17,
    ]
    records_df = feeds.records(
        feeds.parse_usgs(
            make_afad_responses_df(spark, json.dumps({"features": features}))
        )
    )
    assert collect_rows(records_df.select(*feeds.RECORD_COLUMNS)) == [
        (
            "a",
            parse_utc("1970-01-01 00:00:01"),
            None,
            7.0,
            None,
            30.0,
            " Körfez",
            "USGS",
        ),
        ("b", None, None, None, 38.0, 31.0, "", "USGS"),
        (None, None, None, None, None, None, "", "USGS"),
    ]


def test_unreadable_responses_are_quarantined_with_body(spark, tmp_path):
    stored_df = write_feed(
        feeds.parse_afad(
            make_afad_responses_df(spark, "[{}]", "[]", None, '{"mag": 5}', "[{},null]")
        ),
        str(tmp_path),
    )
    assert collect_rows(stored_df.select("response_id")) == [(0,)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unreadable").select(
            "response_id", "reason", "body"
        ),
        [
            (2, "missing", None),
            (3, "malformed", '{"mag": 5}'),
            (4, "malformed", "[{},null]"),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parse_csv_bodies_matches_python_csv_module(spark, line_end):
    texts = [*make_edge_case_texts(600), 'long "' * 50_000, "x"]
    records = list(zip(texts[::2], texts[1::2]))
    body = io.StringIO()
    csv.writer(body, lineterminator=line_end).writerows([("kaynak", "yer"), *records])
    files_df = spark.createDataFrame([("\ufeff" + body.getvalue(),)], "body string")
    assert (
        collect_rows(parse_csv_bodies(files_df, "kaynak string, yer string")) == records
    )


def test_quote_in_unquoted_field_is_literal(spark):
    files_df = spark.createDataFrame(
        [('n,yer,extra\n1,5" pipe\n2,b" c\n',)], "body string"
    )
    assert collect_rows(parse_csv_bodies(files_df, "yer string, n double")) == [
        ('5" pipe', 1.0),
        ('b" c', 2.0),
    ]


def test_export_is_sorted_lossless_and_idempotent(cluster, tmp_path):
    rng = random.Random(2)
    places = [*make_edge_case_texts(300), "x" * 100_000]
    reports = [
        make_quake(
            n,
            yer=place,
            enlem=rng.random(),
            tarih=rng.choice([None, parse_utc(f"{1990 + n % 30}-05-05")]),
        )
        for n, place in enumerate(places)
    ]
    for _ in range(2):
        exported_df = export_catalog(
            table(cluster, "quakes", reports), f"{tmp_path}/catalog"
        )

    reports.sort(
        key=lambda report: (
            report["tarih"] or parse_utc("9999-01-01"),
            report["record_id"],
        )
    )
    expected = [
        (report["record_id"], report["yer"], report["enlem"]) for report in reports
    ]
    assert sorted(
        collect_rows(exported_df.select("record_id", "yer", "enlem"))
    ) == sorted(expected)
    assert len(list(tmp_path.glob("catalog/*.csv"))) > 1
    assert [
        (int(r["record_id"]), r["yer"], float(r["enlem"]))
        for r in read_csv_records(tmp_path / "catalog")
    ] == expected


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_export_does_not_overwrite_non_table_paths(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        export_catalog(table(spark, "quakes", [make_quake(1)]), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    path.write_bytes(
        "\ufeffyer,buyukluk,unused,tarih\r\nKörfez,nan,1,2020-01-24T17:55:14\r\n".encode()
    )
    catalog_df = read_table(spark, str(path), schemas.QUAKES_SCHEMA)
    assert catalog_df.columns == ["tarih", "buyukluk", "yer"]
    assert collect_rows(catalog_df) == [
        (parse_utc("2020-01-24 17:55:14"), None, "Körfez")
    ]


def test_csv_read_casts_valid_values_and_logs_invalid_counts(spark, tmp_path, caplog):
    lines = ["2100000.0,2020-01-24T17:55:14.25", " 2.1e3 ,2020-01-24 17:55:14+03:00"]
    lines += [
        f"{2**62 + 1},2020-01-24T17:55:14Z",
        "NaN, ",
        "2.5,2020-02-30 00:00:00",
        "many,",
    ]
    (tmp_path / "table.csv").write_text("\n".join(["n,tarih", *lines]))
    assert collect_rows(
        read_table(spark, f"{tmp_path}/table.csv", "n bigint, tarih timestamp")
    ) == [
        (2_100_000, parse_utc("2020-01-24 17:55:14.25")),
        (2100, parse_utc("2020-01-24 14:55:14")),
        (2**62 + 1, parse_utc("2020-01-24 17:55:14")),
        *[(None, None)] * 3,
    ]
    assert "2 values of n in" in caplog.text and "1 values of tarih in" in caplog.text


@pytest.mark.parametrize("place", ['a ""b"", c', "a\n1,b"])
def test_large_csv_is_split_even_with_multiline_fields(
    spark, tmp_path, monkeypatch, place
):
    monkeypatch.setattr(csv_files, "MAX_UNSPLIT_BYTES", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    (tmp_path / "large.csv").write_text(
        "n,yer\n" + "".join(f'{n},"{place}"\n' for n in range(300))
    )
    df = csv_files.read_csv(session, f"{tmp_path}/large.csv", "n bigint, yer string")
    assert_same_rows(df, [(n, place.replace('""', '"')) for n in range(300)])
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_reads_provinces_from_feature_collection(spark, tmp_path):
    features = [
        {
            "properties": {"NAME_1": "Ada", "ID": 1},
            "geometry": {"type": "Polygon", "coordinates": [make_square(0, 0, 1)]},
        },
        {"properties": {"NAME_1": "Yok"}, "geometry": None},
    ]
    path = tmp_path / "provinces.geojson"
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    assert collect_rows(read_provinces(spark, str(path))) == [
        ("Ada", [[{"x": x, "y": y} for x, y in make_square(0, 0, 1)]])
    ]


def test_invalid_districts_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    district_layer_load(spark, awkward_dir, str(tmp_path))
    shapes_df, invalid_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("shapes", "invalid")
    )
    assert_same_rows(
        shapes_df.selectExpr("district_id", "size(rings)"),
        [(20, 2), (19, 1), (18, 3), (17, 1)],
    )
    assert [
        row.reason
        for row in invalid_df.orderBy("district_id", ascending=False).collect()
    ] == [
        "open_ring",
        "short_ring",
        *["bad_coordinates"] * 4,
        "no_rings",
        "not_a_polygon",
        "malformed",
        *["missing"] * 2,
    ]
