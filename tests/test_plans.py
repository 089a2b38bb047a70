"""Test column pruning, predicate pushdown and partition pruning in query plans."""

from __future__ import annotations

import re

import pytest

from tremorgrid.plans.ingest import build
from tremorgrid.registry import discover_queries


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("magnitude_histogram", {"buyukluk"}, "GreaterThanOrEqual(buyukluk,4.0)"),
        ("yearly_frequency", {"tarih"}, "IsNotNull(tarih)"),
        (
            "major_quake_map_points",
            {"record_id", "buyukluk", "enlem", "boylam"},
            "GreaterThanOrEqual(buyukluk,6.0)",
        ),
        (
            "quake_density_grid",
            {"tarih", "buyukluk", "enlem", "boylam"},
            "LessThan(tarih,",
        ),
        (
            "recurrence_intervals",
            {"tarih", "buyukluk", "enlem", "boylam"},
            "GreaterThanOrEqual(buyukluk,5.0)",
        ),
        ("frequent_places", {"yer"}, "IsNotNull(yer)"),
    ],
)
def test_scan_prunes_columns_and_pushes_down_filters(
    spark, small_dir, capsys, name, columns, pushed
):
    discover_queries()[name](spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        set(
            re.findall(
                r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
            )
        )
        == columns
    )
    assert (
        all(pushed in filters for filters in re.findall(r"PushedFilters: (.*)", plan))
        and pushed in plan
    )


def test_catalog_build_prunes_partitions_for_each_table(
    spark, awkward_dir, capsys, monkeypatch
):
    output_dfs = {}
    for sink in ("write_csv", "write_table"):
        monkeypatch.setattr(
            build,
            sink,
            lambda df, path: output_dfs.update({path.rpartition("/")[2]: df}),
        )
    build.catalog_build(spark, awkward_dir)
    partitions_by_table = {
        "afad": {"kept", "afad"},
        "usgs": {"kept", "usgs"},
        "catalog": {"kept"},
        "dropped": {"dropped"},
    }
    for name, partitions in (partitions_by_table | {"unreadable": {"empty"}}).items():
        output_dfs[name].explain("formatted")
        plan = capsys.readouterr().out
        assert (
            set(re.findall(r"= (\w+)", re.search(r"PartitionFilters: (.*)", plan)[1]))
            == partitions
        )
        assert ("body:" in re.search(r"ReadSchema: (.*)", plan)[1]) == (
            name == "unreadable"
        )
