"""Test that JSON ingestion never silently drops data. All documents are synthetic; many are deliberately malformed."""

from __future__ import annotations

import gzip
import json
import logging

import pytest

from tests.support import assert_same_rows, read_csv_records, collect_rows, parse_utc
from tremorgrid.cli import main
from tremorgrid.plans.exposure.insurance import run_insurance_gap
from tremorgrid.plans.exposure.scores import most_exposed_areas, run_exposure_score
from tremorgrid.plans.ingest.area_records import run_area_load
from tremorgrid.sources import json_records, schemas
from tremorgrid.sources.json_records import KeyMapping, parse_records
from tremorgrid.sources.tables import UnreadableInputError, read_table

SCHEMA = "id bigint, name string, people bigint, share double"
POPULATION = {"Ada": 1000, "Böl": 500.0}
BUILDINGS = {
    "Ada": {
        "bina_sayisi": 2100.0,
        "eski_bina_orani": 0.5,
        "depreme_dayanikli_oran": 0.5,
    }
}
INSURANCE_RECORDS = [
    {
        "il": "Ada",
        "polife_sayisi": 10.0,
        "penetrasyon_oran": "n/a",
        "ort_tazminat_tl": 7e4,
    }
] * 2


def parsed(
    spark, *bodies: str | None, keying: KeyMapping = KeyMapping("id", "name", "people")
):
    return parse_records(
        spark.createDataFrame(list(enumerate(bodies)), "number int, body string"),
        SCHEMA,
        keying,
    )


def values(parsed_df) -> list[tuple]:
    ordered_df = json_records.records(parsed_df).orderBy("origin", "record_no")
    return collect_rows(ordered_df.select("id", "name", "people", "share"))


def landed(folder, **documents) -> list[str]:
    for name, document in documents.items():
        (folder / f"{name}.json").write_text(
            document if isinstance(document, str) else json.dumps(document), "utf-8"
        )
    return [f"{folder}/{name}.json" for name in documents]


def test_parses_records_from_all_supported_layouts(spark):
    parsed_df = parsed(
        spark,
        '﻿ [{"id": 1, "name": " \\u0130z\\"\\n", "people": 2100.0, "unused": [1]}, {"share": 1e-3}]\n',
        '{"-2": {"name": "17", "people": null}, "Ada": {"share": 0.5}, "Ada": {"id": 9, "name": "own"}}',
        '{"Ada": 5, "3": 6.0, "Böl": null, "Can": "many"}',
        '{"name": "lone", "people": 4}',
        "[]",
        "{}",
    )
    assert values(parsed_df) == [
        *[(1, ' İz"\n', 2100, None), (None, None, None, 0.001)],
        *[(-2, "17", None, None), (None, "Ada", None, 0.5), (9, "own", None, None)],
        *[
            (None, "Ada", 5, None),
            (3, None, 6, None),
            (None, "Böl", None, None),
            (None, "Can", None, None),
        ],
        (None, "lone", 4, None),
    ]
    assert json_records.rejects(parsed_df).isEmpty()


def test_preserves_numeric_precision(spark):
    counts = [2**53 + 1, 2**63 - 1, -(2**63), 999_999_999_999_999, 21_000_000]
    name = '\\" 12345678901234567.0'
    shares = [
        0.1 + 0.2,
        1.2345678901234567e19,
        5e-324,
        -0.12345678901234568,
        1234567890123456.5,
    ]
    entries = [
        f'{{"name": "{name}", "share": {share}, "people": {count}.0}}'
        for count, share in zip(counts, shares)
    ]
    expected = [(None, name[1:], count, share) for count, share in zip(counts, shares)]
    assert values(parsed(spark, f"[{', '.join(entries)}]")) == expected


def test_invalid_values_are_nulled_and_reported(spark):
    invalid_values = ['"n/a"', '""', "2.5", "true", "[1]", '{"a":1}', "NaN", "1e30"]
    parsed_df = parsed(
        spark,
        "["
        + ",".join(
            f'{{"people": {text}, "share": " 0.5"}}'
            for text in [*invalid_values, "null"]
        )
        + "]",
    )
    assert values(parsed_df) == [(None, None, None, 0.5)] * 9
    reported_values = ["n/a", "", "2.5", "true", "[1]", '{"a":1}', "NaN", "1.0E30"]
    assert_same_rows(
        json_records.unreadable_values(parsed_df),
        [(0, n, "people", text) for n, text in enumerate(reported_values)],
    )


def test_unreadable_documents_are_rejected_with_reason_and_body(spark):
    reason_by_body = {
        None: "missing",
        " \n": "missing",
        "<html>busy</html>": "not_json",
        "17": "not_json",
        '[{"id": 1}] [{"id": 2}]': "malformed",
        '[{"id": 1}], [{"id": 2}]': "malformed",
        "[{'id': 1}]": "malformed",
        '{"status": 503, "message": "busy"}': "no_records",
        '{"error": {"code": 503}}': "no_records",
        "[1, 2]": "no_records",
    }
    parsed_df = parsed(spark, *reason_by_body)
    expected = [
        (index, None, reason, body)
        for index, (body, reason) in enumerate(reason_by_body.items())
    ]
    assert_same_rows(json_records.rejects(parsed_df), expected)
    assert values(parsed_df) == []


@pytest.mark.parametrize(
    "whole",
    ['[{"id": 1, "name": "a]}"}, {"id": 22}]', '{"1": {"name": "}"}, "2": {"id": 2}}'],
)
def test_document_truncated_at_any_offset_is_rejected(spark, whole):
    parsed_df = parsed(spark, *[whole[:length] for length in range(1, len(whole))])
    assert collect_rows(parsed_df.select("reason")) == [("malformed",)] * (
        len(whole) - 1
    )


def test_invalid_entries_do_not_affect_valid_records(spark):
    parsed_df = parsed(
        spark,
        '[{"id": 1}, 17, null, {"other": 2}]',
        '{"a": 1}',
        keying=KeyMapping("id", "name"),
    )
    assert values(parsed_df) == [(1, None, None, None)]
    rejected_entries = [
        (0, 1, "not_a_record", "17"),
        (0, 2, "not_a_record", None),
        (0, 3, "not_a_record", '{"other":2}'),
    ]
    assert_same_rows(
        json_records.rejects(parsed_df),
        [*rejected_entries, (1, None, "no_records", '{"a": 1}')],
    )


def test_reads_json_lines_across_splits_and_quarantines_malformed_line(
    small_splits, tmp_path
):
    lines = [json.dumps({"id": index, "people": float(index)}) for index in range(200)]
    lines[150] = lines[150][:-4]
    (tmp_path / "table.jsonl").write_text("\n".join(lines) + "\n\n")
    records_df = read_table(
        small_splits, f"{tmp_path}/table.jsonl", SCHEMA, f"{tmp_path}/quarantine"
    )
    assert_same_rows(
        records_df, [(index, None, index, None) for index in range(200) if index != 150]
    )
    quarantine_df = small_splits.read.parquet(f"{tmp_path}/quarantine")
    assert collect_rows(quarantine_df.select("line_no", "reason", "body")) == [
        (150, "malformed", lines[150])
    ]


def test_quarantines_truncated_and_empty_files_in_directory(spark, tmp_path, caplog):
    landing_dir = tmp_path / "landed files"
    landing_dir.mkdir()
    records = [
        {"tarih": "2020-01-24T17:55:14+03:00", "buyukluk": "4,6", "record_id": 3.0}
    ]
    landed(landing_dir, cut=json.dumps(records * 3)[:-20], empty="")
    (landing_dir / "good.json.gz").write_bytes(
        gzip.compress(json.dumps(records).encode())
    )
    records_df = read_table(
        spark, str(landing_dir), schemas.QUAKES_SCHEMA, f"{tmp_path}/quarantine"
    )
    assert collect_rows(records_df.select("record_id", "tarih", "buyukluk")) == [
        (3, parse_utc("2020-01-24 14:55:14"), None)
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").selectExpr(
        "substring_index(file, '/', -1)", "reason"
    )
    assert_same_rows(
        quarantine_df, [("cut.json", "malformed"), ("empty.json", "missing")]
    )
    assert "2 parts of" in caplog.text and "1 values of buyukluk" in caplog.text


@pytest.mark.parametrize("damaged", ["people", "buildings", "cover"])
def test_unreadable_input_does_not_overwrite_published_scores(spark, tmp_path, damaged):
    inputs = {"people": POPULATION, "buildings": BUILDINGS, "cover": INSURANCE_RECORDS}
    population_path, buildings_path, insurance_path = landed(tmp_path, **inputs)

    def publish() -> None:
        job, paths = (
            (run_insurance_gap, [insurance_path])
            if damaged == "cover"
            else (run_exposure_score, [population_path, buildings_path])
        )
        job(spark, *paths, f"{tmp_path}/raw", f"{tmp_path}/processed")

    publish()
    published_files = {path: path.read_bytes() for path in tmp_path.rglob("*.csv")}
    if damaged != "cover":
        scores = [
            (row["il"], row["bina_sayisi"], row["imputed"])
            for row in read_csv_records(tmp_path / "raw/exposure")
        ]
        assert scores == [("Ada", "2100.0", "false"), ("Böl", "2100.0", "true")]

    landed(tmp_path, **{damaged: json.dumps(inputs[damaged])[:-3]})
    with pytest.raises(UnreadableInputError, match=damaged):
        publish()
    assert {
        path: path.read_bytes() for path in tmp_path.rglob("*.csv")
    } == published_files
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/raw/quarantine/*").select("reason")
    ) == [("malformed",)]


def test_area_load_writes_queryable_tables_and_preserves_table_on_unreadable_input(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tremorgrid")
    paths = landed(
        tmp_path, people=POPULATION, buildings=BUILDINGS, cover=INSURANCE_RECORDS
    )
    output_dir = f"{tmp_path}/out"
    main(["load-areas", *paths, output_dir])
    assert collect_rows(
        most_exposed_areas(spark, output_dir).select("il", "maruziyet_skoru")
    ) == [("Ada", 8.0), ("Böl", 5.0)]
    assert (
        "insurance: 2 records loaded, 2 unreadable values, 0 documents" in caplog.text
    )

    landed(tmp_path, people='{"Ada": 10', cover=[*INSURANCE_RECORDS[:1], "?"])
    load_result = run_area_load(spark, *paths, output_dir)
    assert (
        load_result.tables == ("building_stock", "insurance")
        and "population has no readable record" in caplog.text
    )
    assert_same_rows(
        load_result.rows.select(
            "source_table",
            "status",
            "nufus_2023",
            "bina_sayisi",
            "ort_tazminat_tl",
            "unreadable",
        ),
        [
            ("population", "loaded", 1000, None, None, 0),
            ("population", "loaded", 500, None, None, 0),
            ("population", "quarantined", None, None, None, None),
            ("building_stock", "loaded", None, 2100, None, 0),
            ("insurance", "loaded", None, None, 70_000, 1),
            ("insurance", "quarantined", None, None, None, None),
        ],
    )
    expected_report = [
        ("population", 0, 0, 1, 0, False),
        ("building_stock", 1, 0, 0, 0, True),
        ("insurance", 1, 1, 0, 1, True),
    ]
    assert_same_rows(spark.read.parquet(f"{output_dir}/load_report"), expected_report)
