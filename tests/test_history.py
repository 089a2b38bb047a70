"""Test that the version history shuffles each report about once and is independent of how events are partitioned."""

from __future__ import annotations

from datetime import timedelta

import numpy as np

from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    make_quake,
    collect_rows,
    table,
    write_tables,
)
from tremorgrid.operators import joins, ranking
from tremorgrid.plans.catalog import history
from tremorgrid.sources import versioned


def make_revisions(event_codes: list[str]) -> list[dict]:
    """Generate event reports spanning the second load's start, with tied timestamps and repeated or reverted values."""
    rng = np.random.default_rng(len(event_codes))
    day_offsets = rng.integers(-40, 40, len(event_codes)).tolist()
    magnitudes = rng.choice([4.0, 5.0, np.nan], len(event_codes)).tolist()
    return [
        make_quake(
            n,
            event_code=code,
            received_at=history.SECOND_LOAD_FROM + timedelta(day_offset),
            buyukluk=magnitude,
        )
        for n, (code, day_offset, magnitude) in enumerate(
            zip(event_codes, day_offsets, magnitudes)
        )
    ]


def test_only_skewed_events_use_distributed_sort(cluster, tmp_path, monkeypatch):
    def spy_sorted_slices(df, order, original_sort=ranking.sorted_slices):
        slices = original_sort(df, order)
        sorted_events.update(collect_rows(slices.select("event_code")))
        return slices

    sorted_events = set()
    monkeypatch.setattr(ranking, "sorted_slices", spy_sorted_slices)
    monkeypatch.setattr(joins, "MIN_SHARE_ROWS", 500)
    data_dir = write_tables(
        tmp_path,
        quakes=make_revisions(["busy"] * 3000 + [f"e{n % 200}" for n in range(3000)]),
    )
    assert_matches_reference_sql(
        history.catalog_version_history(cluster, data_dir),
        data_dir,
        "catalog_version_history",
    )
    assert sorted_events == {("busy",)}


def test_repeated_load_writes_no_rows(spark, tmp_path):
    history_table = history.open_history_table(spark, str(tmp_path))
    reports = table(spark, "quakes", make_revisions([f"e{n % 10}" for n in range(200)]))
    for _ in range(2):
        history.merge_into_history(history_table, reports)
    assert (
        not history_table.read().isEmpty()
        and spark.read.parquet(f"{tmp_path}/changes/version=1").isEmpty()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(cluster):
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        cluster.range(50_000), cluster.range(5000).selectExpr("int(id) AS id"), ["id"]
    )
    candidate_rows = collect_rows(candidates_df)
    unmatched_rows = collect_rows(unmatched_df)
    assert sorted(candidate_rows + unmatched_rows) == [(n,) for n in range(50_000)]
    assert min(unmatched_rows) >= (5000,) and len(candidate_rows) < 5100


def test_large_table_applies_bloom_filter_before_upserts_and_deletes(
    cluster, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(versioned, "FEW_BYTES", 0)
    versioned_table = versioned.VersionedTable(
        cluster, str(tmp_path), "id bigint, v int", ("id",), deleted="v = 0"
    )
    for start, end, value in [(0, 100, 1), (90, 110, 2), (0, 10, 0)]:
        versioned_table.add(cluster.range(start, end).selectExpr("id", f"{value} AS v"))
    assert_same_rows(
        versioned_table.read(), [(n, 1 if n < 90 else 2) for n in range(10, 110)]
    )
    versioned_table.read().explain()
    assert "bit_or" in capsys.readouterr().out
