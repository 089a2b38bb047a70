"""Test that large CSV and GeoJSON files produce the same rows regardless of input split boundaries.

All files are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import csv
import io
import json
import random
from itertools import accumulate, product

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_rows, make_square, parse_utc
from tremorgrid.cli import main
from tremorgrid.plans.ingest.dumps import run_dump_load
from tremorgrid.plans.ingest.layers import run_layer_load
from tremorgrid.sources import csv_splits, feature_files, json_splits
from tremorgrid.sources.csv_files import read_csv_records
from tremorgrid.sources.tables import UnreadableInputError, load


def parse_reference_records(text: str) -> list[tuple]:
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    padded = (
        [field or None for field in [*record, "", ""][:2]] + [len(record) != 2]
        for record in records
    )
    return [(record_no, *fields) for record_no, fields in enumerate(padded, 1)]


def get_partition_sizes(df) -> list[int]:
    return [
        row[1]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def feature(name: str | None, ring: list) -> str:
    geometry = {"type": "Polygon", "coordinates": [ring]}
    return json.dumps(
        {"type": "Feature", "properties": {"NAME_1": name}, "geometry": geometry}
    )


def test_quote_states_match_sequential_scan():
    for initial_state, *transitions in product(
        [False, True], *[list(product([False, True], repeat=2))] * 4
    ):
        expected = list(
            accumulate(
                transitions,
                lambda state, transition: transition[state],
                initial=initial_state,
            )
        )[1:]
        assert (
            csv_splits.compute_quote_states(
                *np.array(transitions).T, initial_state
            ).tolist()
            == expected
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_spanning_splits_match_python_csv_reader(
    small_splits, tmp_path, line_end
):
    rng = random.Random(4)

    def make_field() -> str:
        text = "".join(
            rng.choices(
                ["a", "ş", ",", '"', "\n", "\r\n", "\\", " "], k=rng.randint(0, 7)
            )
        )
        return rng.choice(
            ['"' + text.replace('"', '""') + '"'] * 3 + ["bare", '5" pipe', ""]
        )

    records = [
        ",".join(make_field() for _ in range(rng.choice([0, 1, 2, 2, 2, 2, 3])))
        for _ in range(1500)
    ]
    # These fields span several splits, and their lines look like records.
    records[700:700] = [
        '1,"' + "2,impostor\n" * 300 + '"',
        *["3,plain"] * 300,
        '"' + '"",""\n' * 300 + '",4',
    ]
    text = line_end.join(["", "a,b", *records])
    (tmp_path / "large.csv").write_bytes(("﻿" + text).encode())
    result_df = read_csv_records(
        small_splits, f"{tmp_path}/large.csv", ["a", "absent", "b"]
    )
    assert collect_rows(
        result_df.drop("file").orderBy("record_no")
    ) == parse_reference_records(text)


def test_csv_is_partitioned_evenly_and_only_multiline_records_are_shuffled(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    places = ['"two\nlines"' if n % 100 == 0 else "a long name" for n in range(44_000)]
    (tmp_path / "large.csv").write_text(
        "n,yer\n" + "".join(f"{n:05},{place}\n" for n, place in enumerate(places))
    )
    df = read_csv_records(session, f"{tmp_path}/large.csv", ["n", "yer"])
    num_multiline, *sizes = sorted(get_partition_sizes(df))
    assert (
        num_multiline == 440
        and len(sizes) == 8
        and sum(sizes) == 43_560
        and max(sizes) < 1.1 * min(sizes)
    )


def test_unclosed_quote_raises_when_record_exceeds_size_limit(
    small_splits, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_splits, "MAX_RECORD_BYTES", 2000)
    (tmp_path / "open.csv").write_text('a,b\n1,x\n2,"open\n' + "3,y\n" * 1000)
    with pytest.raises(ValueError, match="Record 2 of .*open.csv"):
        read_csv_records(small_splits, f"{tmp_path}/open.csv", ["a"])


def test_dump_load_uses_per_file_headers_and_records_error_locations(spark, tmp_path):
    dump_dir = tmp_path / "dump"
    output_dir = f"{tmp_path}/out"
    dump_dir.mkdir()
    (dump_dir / "a.csv").write_text(
        'record_id,yer,buyukluk\n1,"x\n\ny",4.5\n\n2,z,"4,6"\n3\n'
    )
    (dump_dir / "b.csv").write_text(
        'tarih,"un\nused",record_id\r\n2020-01-24T17:55:14,,4.0\r\n'
    )
    main(["load-dump", str(dump_dir), output_dir])
    expected = [(1, "x\n\ny", 4.5, None), (2, "z", None, None), (3, None, None, None)]
    expected.append((4, None, None, parse_utc("2020-01-24 17:55:14")))
    assert_same_rows(
        load(spark, output_dir, "quakes").select(
            "record_id", "yer", "buyukluk", "tarih"
        ),
        expected,
    )
    assert collect_rows(spark.read.parquet(f"{output_dir}/unreadable_values")) == [
        (f"file:{dump_dir}/a.csv", 2, "buyukluk", "4,6")
    ]
    assert collect_rows(spark.read.parquet(f"{output_dir}/ragged_records")) == [
        (f"file:{dump_dir}/a.csv", 3)
    ]

    for text in ("", "record_id\n", "<html>\nbusy\n</html>"):
        (tmp_path / "bad.csv").write_text(text)
        with pytest.raises(UnreadableInputError):
            run_dump_load(spark, f"{tmp_path}/bad.csv", output_dir)
    assert load(spark, output_dir, "quakes").count() == 4


def test_invalid_line_in_feature_sequence_does_not_affect_others(
    small_splits, tmp_path
):
    lines = ["\x1e" + feature(f"P{n % 10}", make_square(n, 0, 1)) for n in range(30)]
    lines[12], lines[25] = lines[12][:50], feature(None, make_square(0, 5, 1))
    (tmp_path / "layer.geojsonl").write_text("\r\n\r\n".join([*lines, lines[0]]))
    provinces_df = run_layer_load(
        small_splits, f"{tmp_path}/layer.geojsonl", f"{tmp_path}/out"
    ).rows
    expected = [
        (f"P{n}", [float(west) for west in range(n, 30, 10) if west not in (12, 25)])
        for n in range(10)
    ]
    assert_same_rows(
        provinces_df.selectExpr("il", "transform(rings, ring -> ring[0].x)"), expected
    )
    unusable_df = small_splits.read.parquet(f"{tmp_path}/out/unusable_features")
    assert_same_rows(
        unusable_df.select("feature_no", "reason"), [(12, "malformed"), (25, "no_name")]
    )

    (tmp_path / "layer.geojsonl").write_text(lines[12])
    with pytest.raises(UnreadableInputError):
        run_layer_load(small_splits, f"{tmp_path}/layer.geojsonl", f"{tmp_path}/out")
    assert load(small_splits, f"{tmp_path}/out", "provinces").count() == 10


def test_split_feature_collection_matches_unsplit_read_for_all_layouts(
    small_splits, tmp_path, monkeypatch
):
    features = [feature(f"P{n}", make_square(n, 0, 1)) for n in range(20)]
    one_per_line = (
        '{\n"type": "FeatureCollection",\n"features": [\n'
        + ",\n".join(features)
        + "\n]\n}\n"
    )
    layouts = {
        "by_lines": one_per_line,
        "cut_off": one_per_line[:-5],
        "two_on_a_line": one_per_line.replace("}},\n", "}},", 1),
        "indented": json.dumps(json.loads(one_per_line), indent=1),
        "one_line": "﻿" + one_per_line.replace("\n", ""),
    }
    for name, text in layouts.items():
        (tmp_path / f"{name}.geojson").write_text(text, "utf-8")
    unsplit_rows = collect_rows(
        feature_files.collection_features(small_splits, str(tmp_path))
    )
    monkeypatch.setattr(json_splits, "MAX_UNSPLIT_BYTES", 1000)
    split_df = feature_files.collection_features(small_splits, str(tmp_path))
    assert_same_rows(split_df, unsplit_rows)
    assert (
        len(unsplit_rows) == 81
        and len(get_partition_sizes(split_df.where("file LIKE '%by_lines%'"))) > 1
    )
    assert len(get_partition_sizes(split_df.where("file LIKE '%one_line%'"))) > 1


def test_million_vertex_layer_loads_in_multiple_partitions(spark, tmp_path):
    angles = np.linspace(0, 2 * np.pi, 5000)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    lines = [
        feature(f"P{n}", (circle + [3 * n, 0]).round(6).tolist()) for n in range(200)
    ]
    (tmp_path / "layer.geojsonl").write_text("\n".join(lines))
    assert (
        len(
            get_partition_sizes(
                feature_files.sequence_features(spark, f"{tmp_path}/layer.geojsonl")
            )
        )
        >= 4
    )
    provinces_df = run_layer_load(
        spark, f"{tmp_path}/layer.geojsonl", f"{tmp_path}/out"
    ).rows
    assert (
        provinces_df.selectExpr("sum(size(rings[0]))").first()[0] == 1_000_000
        and len(get_partition_sizes(provinces_df)) >= 4
    )
