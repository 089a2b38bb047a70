"""Test job outputs and log reports, including CLI invocation and recovery from incomplete runs.

All API responses in this module are synthetic.
"""

from __future__ import annotations

import json
import logging
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    read_csv_records,
    collect_rows,
    make_square,
    parse_utc,
    write_tables,
)
from tremorgrid.cli import main
from tremorgrid.plans.catalog.quality import catalog_validation
from tremorgrid.plans.exposure.insurance import insurance_gap_score
from tremorgrid.plans.exposure.names import province_name_crosswalk
from tremorgrid.plans.exposure.profile import province_risk_profile
from tremorgrid.plans.hazard.tallies import with_seismic_score
from tremorgrid.plans.ingest.build import catalog_build
from tremorgrid.sources.schemas import QUAKES_SCHEMA
from tremorgrid.sources.sinks import is_stale
from tremorgrid.sources.tables import load, read_table


@pytest.fixture
def report(caplog):
    caplog.set_level(logging.INFO, "tremorgrid")
    return caplog


def run(*args) -> None:
    main([str(arg) for arg in args])


def read_output_rows(output_dir: Path, *columns: str) -> list[tuple]:
    return [
        tuple(record[name] for name in columns)
        for record in read_csv_records(output_dir)
    ]


def test_builds_catalog_from_single_source(spark, tmp_path, report):
    def make_record(date: str, magnitude: float, depth: float = 10) -> dict:
        return {
            "date": f"{date}T23:59:59",
            "mag": magnitude,
            "depth": depth,
            "lat": 38,
            "lon": 30,
        }

    landing_dir = tmp_path / "afad"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    records = [make_record("2020-12-31", 5), make_record("2001-01-01", 6, depth=800)]
    records += [make_record("2021-01-01", 6), make_record("2005-01-01", 4.9)]
    (landing_dir / "first.json").write_text(json.dumps(records, indent=1))
    (landing_dir / "second.json").write_text("<html>busy</html>")
    run(
        "build-catalog",
        landing_dir,
        tmp_path / "usgs",
        output_dir,
        "--end",
        "2020-12-31",
        "--min-magnitude",
        5,
    )

    assert read_output_rows(output_dir / "catalog", "tarih") == [
        ("2001-01-01 23:59:59",),
        ("2020-12-31 23:59:59",),
    ]
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "afad",
        "catalog",
        "dropped",
        "unreadable",
    ]
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/dropped").select("reason"),
        [("outside_period",), ("too_small",)],
    )
    assert "1 reports have derinlik_km > 700" in report.text


def test_skips_catalog_write_without_records(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", afad_responses=[(1, parse_utc("2025-01-01"), "[{}]")]
    )
    assert catalog_build(spark, data_dir, f"{tmp_path}/out").isEmpty()
    assert not (tmp_path / "out" / "catalog").exists()


def test_marks_tables_from_previous_build_as_stale(
    spark, awkward_dir, empty_dir, tmp_path, report
):
    def build_and_list_stale_tables(afad_dir: str, usgs_dir: str) -> list[str]:
        run(
            "build-catalog",
            f"{afad_dir}/afad_responses.parquet",
            f"{usgs_dir}/usgs_responses.parquet",
            tmp_path,
        )
        return [
            name
            for name in ("afad", "usgs", "catalog")
            if is_stale(spark, f"{tmp_path}/{name}")
        ]

    assert build_and_list_stale_tables(awkward_dir, empty_dir) == []
    assert build_and_list_stale_tables(empty_dir, empty_dir) == ["afad", "catalog"]
    read_table(spark, f"{tmp_path}/catalog", QUAKES_SCHEMA)
    assert "catalog is stale" in report.text
    assert build_and_list_stale_tables(empty_dir, awkward_dir) == ["afad"]


def test_geojson_provinces_are_not_dropped_or_duplicated(spark, tmp_path, report):
    def make_feature(name: str | None, ring: list) -> dict:
        return {
            "properties": {"NAME_1": name},
            "geometry": {"type": "Polygon", "coordinates": [ring]},
        }

    features = [
        make_feature("A", [*make_square(30, 37, 1)[:-1], [30]]),
        *[make_feature("B", make_square(32, 37, 1))] * 2,
    ]
    features += [
        make_feature("B ", make_square(40, 37, 1)),
        make_feature(None, make_square(35, 37, 1)),
        make_feature("C", []),
    ]
    (tmp_path / "layer.geojson").write_text(json.dumps({"features": features}))
    lines = [
        "buyukluk,derinlik_km,enlem,boylam",
        "7,5,37.5,30.5",
        "4,5,37.5,32.1",
        "5,5,37.5,40.5",
    ]
    (tmp_path / "quakes.csv").write_text("\n".join(lines))
    run(
        "score-hazard",
        tmp_path / "quakes.csv",
        tmp_path / "layer.geojson",
        tmp_path / "out",
    )

    scores = read_output_rows(
        tmp_path / "out/seismic", "il_adi", "deprem_sayisi", "max_buyukluk"
    )
    assert sorted(scores) == [("A", "1", "7.0"), ("B", "2", "5.0")]
    assert len(read_csv_records(tmp_path / "out/seismic_map")) == 2
    unusable_df = spark.read.parquet(f"{tmp_path}/out/unusable_features").select(
        "feature_no", "reason"
    )
    assert_same_rows(unusable_df, [(4, "no_name"), (5, "short_ring")])
    assert "2 boundary features are unusable" in report.text


@pytest.mark.parametrize(
    ("job", "table", "warning"),
    [
        (
            insurance_gap_score,
            "processed/repeated_areas",
            "50 areas are listed more than once",
        ),
        (province_risk_profile, "stray_keys", "50 keys have figures but no boundary"),
        (
            province_name_crosswalk,
            "unmatched_spellings",
            "50 spellings match no boundary",
        ),
    ],
)
def test_writes_and_counts_all_data_quality_findings(
    spark, tmp_path, report, job, table, warning
):
    insurance = [(n, f"nowhere {n}", 10, 0.5, 100) for n in range(50)] * 2
    job(spark, write_tables(tmp_path / "in", insurance=insurance), f"{tmp_path}/out")
    assert (
        spark.read.parquet(f"{tmp_path}/out/{table}").count() == 50
        and warning in report.text
    )


def test_hazard_job_uses_fallback_catalog(spark, tmp_path, report):
    provinces = [
        (name, [make_square(west, 37, 1)])
        for name, west in (("A", 30), ("B ", 32), ("C", 40))
    ]
    data_dir = write_tables(tmp_path, provinces=provinces)
    lines = [
        "buyukluk,derinlik_km,enlem,boylam",
        "4,5,37.5,30.5",
        "5,5,37.5,32.5",
        "8,5,36,32",
        "6,5,,",
    ]
    (tmp_path / "old.csv").write_text("\n".join(lines))
    paths = tmp_path / "gone.csv", f"{data_dir}/provinces.parquet", tmp_path / "out"
    run(
        "score-hazard",
        *paths,
        "--fallback-path",
        tmp_path / "old.csv",
        "--index-dir",
        tmp_path / "index",
    )

    assert len(list(tmp_path.glob("index/*/*/*/_COMMITTED"))) == 2
    assert read_output_rows(tmp_path / "out/seismic", "il_adi", "sismik_skor") == [
        ("B", "10.0"),
        ("A", "4.0"),
    ]
    assert sorted(
        read_output_rows(
            tmp_path / "out/seismic_map", "label", "sismik_skor", "label_x"
        )
    ) == [
        ("", "0.0", ""),
        ("A\n4.0", "4.0", "30.5"),
        ("B\n10.0", "10.0", "32.5"),
    ]
    assert (
        "located_reports: 3\n  given_to_nearest: 1\n  provinces_matched: 2"
        in report.text
    )
    with pytest.raises(FileNotFoundError):
        run("score-hazard", *paths)


def test_hazard_scores_match_reference_values(spark):
    reference_rows = [
        (1328, 6.6, 94, 9.54),
        (341, 7.1, 25, 4.55),
        (284, 7.8, 19, 4.47),
        (1, 4.0, 0, 1.54),
    ]
    aggregates_df = spark.createDataFrame(
        reference_rows,
        "deprem_sayisi long, max_buyukluk double, m5_ustu long, known double",
    )
    scored_df = with_seismic_score(
        aggregates_df.selectExpr(
            "*", "0 AS magnitude_sum", "0 AS depth_sum", "0 AS depth_count"
        )
    )
    assert [row.sismik_skor == row.known for row in scored_df.collect()] == [True] * 4


def test_exposure_job_scores_province_level_tables(spark, tmp_path):
    (tmp_path / "people.csv").write_text(
        "il,nufus_2023\nTunceli,89019\nAnkara,5782285\nİstanbul,15655924\n", "utf-8"
    )
    building_stock = [
        {
            "il": "İstanbul",
            "bina_sayisi": 2100000,
            "eski_bina_orani": 0.52,
            "depreme_dayanikli_oran": 0.48,
        },
        {
            "il": "Ankara",
            "bina_sayisi": 890000,
            "eski_bina_orani": 0.45,
            "depreme_dayanikli_oran": 0.55,
        },
    ]
    (tmp_path / "stock.json").write_text(json.dumps(building_stock))
    run(
        "score-exposure",
        tmp_path / "people.csv",
        tmp_path / "stock.json",
        tmp_path / "raw",
        tmp_path / "processed",
    )

    assert read_output_rows(
        tmp_path / "processed/exposure",
        "il",
        "imputed",
        "nufus_skoru",
        "maruziyet_skoru",
    ) == [
        ("İstanbul", "false", "10.0", "8.08"),
        ("Ankara", "false", "3.69", "4.01"),
        ("Tunceli", "true", "0.06", "1.98"),
    ]
    assert read_csv_records(tmp_path / "raw/exposure") == read_csv_records(
        tmp_path / "processed/exposure"
    )
    assert read_output_rows(tmp_path / "processed/exposure_chart", "bar_no") == [
        ("2",),
        ("1",),
        ("0",),
    ]


def test_insurance_job_warns_on_duplicate_rows(spark, tmp_path, report):
    lines = [
        "il,polife_sayisi,penetrasyon_oran,ort_tazminat_tl",
        *["Kocaeli,750000,0.55,70000"] * 2,
    ]
    (tmp_path / "cover.csv").write_text("\n".join([*lines, "Hakkari,28000,0.15,28000"]))
    run(
        "score-insurance",
        tmp_path / "cover.csv",
        tmp_path / "raw",
        tmp_path / "processed",
    )

    scores = read_output_rows(
        tmp_path / "processed/insurance",
        "sigorta_acigi_skoru",
        "beklenen_yillik_tazminat",
    )
    assert [tuple(map(float, row)) for row in scores] == [
        (8.5, 117_600_000),
        *[(4.5, 28_875_000_000)] * 2,
    ]
    assert read_csv_records(tmp_path / "raw/insurance") == read_csv_records(
        tmp_path / "processed/insurance"
    )
    assert len(read_csv_records(tmp_path / "processed/insurance_charts")) == 6
    lines = dict(
        read_output_rows(
            tmp_path / "processed/insurance_lines", "benchmark", "line_ratio"
        )
    )
    assert (float(lines["published"]), float(lines["mean"])) == pytest.approx(
        (0.38, 1.25 / 3)
    )
    assert (
        "listed more than once" in report.text and "lowest_il: Hakkari" in report.text
    )


def test_every_report_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    catalog_validation(spark, awkward_dir, str(tmp_path))
    accepted_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("accepted", "quarantine")
    )
    input_ids_df = load(spark, awkward_dir, "quakes").select("record_id")
    assert_same_rows(
        accepted_df.union(quarantine_df).select("record_id"), collect_rows(input_ids_df)
    )
    assert (
        quarantine_df.where("size(findings) = 0").isEmpty()
        and not accepted_df.where("size(findings) > 0").isEmpty()
    )


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    run("list")
    assert "magnitude_histogram: " in capsys.readouterr().out
    run(
        "query", "magnitude_histogram", small_dir, "--output-dir", tmp_path, "--rows", 2
    )
    assert "bin_low" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/result").count() == 8
