"""Test that table writes are atomic and loads are idempotent."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, make_quake, table, parse_utc
from tremorgrid.execution import new_scratch_path, get_shared_dir
from tremorgrid.plans.catalog.maintenance import load_by_year, open_year_table
from tremorgrid.sources import files
from tremorgrid.sources.versioned import VersionedTable


def rows(spark, **values: int):
    return spark.sql(f"VALUES {', '.join(map(str, values.items()))}").toDF("k", "v")


def test_upserts_and_deletes_by_key_across_snapshots(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), "k string, v int", ("k",), deleted="v = 0", fan_in=4
    )
    assert versioned_table.read().isEmpty()
    expected = {}
    for change in (
        {"a": 1, "b": 1, "c": 1},
        {"a": 2, "b": 0},
        {"a": 3, "d": 3},
        {"c": 0},
        {"b": 5, "d": 0},
    ):
        versioned_table.add(rows(spark, **change))
        previous, expected = expected, {
            key: value for key, value in (expected | change).items() if value
        }
        assert_same_rows(versioned_table.read(), list(expected.items()))
    assert_same_rows(versioned_table.read(before=4), list(previous.items()))
    assert not any(
        "changes/version=0" in path for path in versioned_table.read().inputFiles()
    )


@pytest.mark.parametrize("keys", [(), ("k",)])
def test_small_changes_are_compacted_without_rewriting_table(spark, tmp_path, keys):
    versioned_table = VersionedTable(
        spark, str(tmp_path), "k string, v int", keys, deleted="v = 0", fan_in=2
    )
    changes = [("a", 1), ("b", 1), ("c", 1), ("d", 1), ("a", 0), ("b", 2), ("e", 1)]
    for key, value in changes:
        versioned_table.add(rows(spark, **{key: value}))
    assert_same_rows(
        versioned_table.read(),
        [row for row in (dict(changes).items() if keys else changes) if row[1]],
    )
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in versioned_table.read().inputFiles()
    }
    assert input_dirs == {
        "snapshots/version=3",
        "merged-2/version=5",
        "changes/version=6",
    }


def test_write_without_commit_marker_is_not_visible(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    versioned_table = VersionedTable(
        spark, str(tmp_path), "k string, v int", keys=("k",)
    )
    versioned_table.replace(rows(spark, a=1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", raise_interrupted)
        versioned_table.add(rows(spark, a=2, b=2))
    assert_same_rows(versioned_table.read(), [("a", 1)])
    versioned_table.add(rows(spark, c=3))
    assert_same_rows(versioned_table.read(), [("a", 1), ("c", 3)])


def test_late_load_appends_only_to_affected_year_partitions(spark, tmp_path):
    year_table = open_year_table(spark, str(tmp_path))
    first_batch = [
        make_quake(1, tarih=parse_utc("1999-12-31 23:00")),
        make_quake(2, tarih=parse_utc("2010-01-01")),
        make_quake(3, tarih=None),
    ]
    load_by_year(year_table, table(spark, "quakes", first_batch), "first")
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }

    for _ in range(2):
        load_by_year(
            year_table,
            table(
                spark,
                "quakes",
                [first_batch[1], make_quake(4, tarih=parse_utc("1999-01-01"))],
            ),
            "second",
        )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    assert [
        path.parent.name
        for path in tmp_path.rglob("*.parquet")
        if path not in original_mtimes
    ] == ["yil=1999"]
    assert_same_rows(
        year_table.read().select("record_id", "yil"),
        [(1, 1999), (2, 2010), (3, -1), (4, 1999)],
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert new_scratch_path(session, "trial").startswith(f"{tmp_path}/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
