"""Test that a large JSON document yields the same rows regardless of split boundaries.

All files in this module are synthetic; some are deliberately malformed.
"""

from __future__ import annotations

import gzip
import json
import random
from itertools import groupby

import pytest

from tests.support import assert_same_rows, collect_rows, make_square
from tremorgrid.sources import json_splits
from tremorgrid.sources.feature_files import collection_features
from tremorgrid.sources.json_splits import split_large_files, read_table_documents
from tremorgrid.sources.tables import read_table

SCHEMA = "id bigint, name string, people bigint"
FILE_NAME_SQL = "substring_index(file, '/', -1)"


@pytest.fixture(autouse=True)
def small_files_count_as_large(monkeypatch):
    monkeypatch.setattr(json_splits, "MAX_UNSPLIT_BYTES", 300)


def make_json_like_names(count: int) -> list[str]:
    """Generate names containing JSON syntax characters. One spans several splits and resembles a list of records."""
    rng = random.Random(count)
    names = [
        "".join(rng.choices('aş😀,,,"\\[]{}:\n ', k=rng.randint(0, 12)))
        for _ in range(count)
    ]
    names[count // 2] = '{"id": 1}, ' * 150
    return names


def test_splitting_preserves_entries_for_all_layouts(small_splits, tmp_path):
    json_array = [
        {"name": name, "more": [[1, 2], {"a": name, "b": []}]}
        for name in make_json_like_names(60)
    ]
    json_object = {
        f"{index}{name}": index for index, name in enumerate(make_json_like_names(200))
    }
    (tmp_path / "compact.json").write_text(
        json.dumps(json_array, separators=",:", ensure_ascii=False), "utf-8-sig"
    )
    (tmp_path / "indented.json").write_text(
        "\n" + json.dumps(json_array, indent=1) + "\n", newline="\r\n"
    )
    (tmp_path / "keyed.json").write_text(json.dumps(json_object))
    (tmp_path / "zipped.json.gz").write_bytes(
        gzip.compress(json.dumps(json_array).encode())
    )
    documents_df = read_table_documents(small_splits, str(tmp_path)).selectExpr(
        FILE_NAME_SQL, "part_no", "body"
    )
    entries_by_file = {}
    for name, parts in groupby(
        sorted(collect_rows(documents_df)), lambda part: part[0]
    ):
        parsed_parts = [json.loads(body) for _, _, body in parts]
        entries_by_file[name] = [
            entry
            for part in parsed_parts
            for entry in (part.items() if name == "keyed.json" else part)
        ]
        assert len(parsed_parts) > 20
    expected_arrays = dict.fromkeys(
        ["compact.json", "indented.json", "zipped.json.gz"], json_array
    )
    assert entries_by_file == {
        **expected_arrays,
        "keyed.json": list(json_object.items()),
    }


def test_malformed_large_file_is_quarantined_entirely(small_splits, tmp_path):
    records = [
        {"id": index, "name": name, "people": 2100.0}
        for index, name in enumerate(make_json_like_names(40))
    ]
    text = json.dumps(records)
    landing_dir = tmp_path / "landed"
    malformed_documents = {
        "cut_off": text[:-1],
        "runs_on": text + text,
        "lost_quote": text.replace('"id": 30', 'id": 30'),
        "lost_value": text.replace('"id": 30', '"id": '),
    }
    landing_dir.mkdir()
    for name, body in {
        "whole": text,
        "small": '[{"id": -1}]',
        "page": "<p>busy, sorry</p>" * 50,
        **malformed_documents,
    }.items():
        (landing_dir / f"{name}.json").write_text(body)
    records_df = read_table(
        small_splits, str(landing_dir), SCHEMA, f"{tmp_path}/quarantine"
    )
    assert_same_rows(
        records_df,
        [
            (-1, None, None),
            *[(record["id"], record["name"], 2100) for record in records],
        ],
    )
    quarantine_df = small_splits.read.parquet(f"{tmp_path}/quarantine").selectExpr(
        FILE_NAME_SQL, "reason"
    )
    assert_same_rows(
        quarantine_df,
        [
            ("page.json", "not_json"),
            *[(f"{name}.json", "malformed") for name in malformed_documents],
        ],
    )


def test_feature_collection_ignores_arrays_other_than_features(small_splits, tmp_path):
    def make_features(names: list[str]) -> list[dict]:
        geometry = {"type": "Polygon", "coordinates": [make_square(0, 0, 1)]}
        return [
            {"geometry": geometry, "properties": {"NAME_1": name}, "type": "Feature"}
            for name in names
        ]

    names = make_json_like_names(30)
    ignored_features = make_features(["withdrawn"] * 10)
    extra_members = {
        "bbox": list(range(40)),
        "crs": {"type": "name", "properties": {"name": "EPSG:4326"}},
        "before": ignored_features,
    }
    (tmp_path / "layer.geojson").write_text(
        json.dumps(
            {
                **extra_members,
                "features": make_features(names),
                "after": ignored_features,
            }
        )
    )
    (tmp_path / "empty.geojson").write_text(
        json.dumps({**extra_members, "features": []})
    )
    features_df = collection_features(small_splits, str(tmp_path))
    expected = [
        ("empty.geojson", None, None),
        *[("layer.geojson", *indexed_name) for indexed_name in enumerate(names)],
    ]
    assert_same_rows(
        features_df.selectExpr(
            FILE_NAME_SQL, "feature_no", "feature.properties.NAME_1"
        ),
        expected,
    )


def test_single_line_file_is_split_into_small_parts_across_partitions(spark, tmp_path):
    session = spark.newSession()
    text = json.dumps([{"id": index, "name": "a, b"} for index in range(150_000)])
    session.conf.set("spark.sql.files.maxPartitionBytes", 1 << 20)
    (tmp_path / "large.json").write_text(text)
    parts_df = split_large_files(session, f"{tmp_path}/large.json", depth=1)
    _, part_texts, partition_ids = zip(
        *sorted(
            collect_rows(parts_df.selectExpr("part_no", "text", "spark_partition_id()"))
        )
    )
    assert ",".join(part_texts).encode() == text.encode()
    assert max(map(len, part_texts)) < len(text) / 40 and len(set(partition_ids)) >= 4


def test_raises_when_entry_exceeds_size_limit(small_splits, tmp_path, monkeypatch):
    monkeypatch.setattr(json_splits, "MAX_ENTRY_BYTES", 2000)
    (tmp_path / "open.json").write_text(
        '[{"id": 1}, {"name": "open' + ", 2" * 1000 + "}]"
    )
    with pytest.raises(ValueError, match="open.json has an entry"):
        read_table_documents(small_splits, f"{tmp_path}/open.json")
