"""Test that streaming results match the reference SQL regardless of batching and restarts."""

from __future__ import annotations

import pytest

from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    append_to_table,
    make_quake,
    parse_utc,
    write_tables,
)
from tremorgrid.streaming.alerts import stream_major_quake_alerts
from tremorgrid.streaming.bursts import (
    bursts,
    start_burst_detection,
    stream_activity_bursts,
)
from tremorgrid.streaming.confirmation import (
    stream_source_confirmation,
    get_confirmation_table,
)
from tremorgrid.streaming.events import stream_latest_reports
from tremorgrid.streaming.ingest import stream_catalog_ingest
from tremorgrid.streaming.quality import stream_daily_quality
from tremorgrid.streaming.runner import load_stream, await_queries
from tremorgrid.streaming.scores import stream_province_seismic_score

ORDER_INDEPENDENT_STREAMS = (
    stream_province_seismic_score,
    stream_latest_reports,
    stream_daily_quality,
    stream_activity_bursts,
)
ORDER_DEPENDENT_STREAMS = (stream_major_quake_alerts, stream_source_confirmation)


def test_responses_redelivered_after_restart_are_deduplicated(spark, tmp_path):
    responses = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name.endswith("responses")
    }
    data_dir = write_tables(tmp_path / "in")
    output_dir = f"{tmp_path}/out"
    for batch_slice in (slice(0, 24), slice(12, None)):
        for name, rows in responses.items():
            append_to_table(data_dir, name, rows[batch_slice])
        catalog_df = stream_catalog_ingest(spark, data_dir, output_dir)
    assert_matches_reference_sql(catalog_df, data_dir, "stream_catalog_ingest")
    assert (
        not spark.read.parquet(f"{output_dir}/unreadable")
        .where("body LIKE '<html>%'")
        .isEmpty()
    )


def test_late_report_merges_two_sessions(spark, tmp_path):
    def make_reports(*hours: int) -> list[dict]:
        return [
            make_quake(
                hour, tarih=parse_utc(f"2020-01-01 {hour:02}:00"), buyukluk=hour / 4
            )
            for hour in hours
        ]

    for hours in ((14, 15), (1, 2), (8,)):
        append_to_table(tmp_path, "quakes", make_reports(*hours))
    await_queries(
        start_burst_detection(
            load_stream(spark, str(tmp_path), "quakes", files_per_batch=1),
            f"{tmp_path}/out",
        )
    )
    merged_burst = (
        "Somewhere",
        parse_utc("2020-01-01 01:00"),
        parse_utc("2020-01-01 15:00"),
        5,
        3.75,
    )
    assert_same_rows(bursts(spark, f"{tmp_path}/out"), [merged_burst])


def test_batch_prunes_year_partitions_and_merges_sessions_across_years(spark, tmp_path):
    def process_batch(*times: str):
        append_to_table(
            tmp_path, "quakes", [make_quake(0, tarih=parse_utc(time)) for time in times]
        )
        return stream_activity_bursts(spark, str(tmp_path), f"{tmp_path}/out")

    process_batch(
        "1995-05-05",
        "2019-12-31 17:00",
        "2019-12-31 20:00",
        "2020-01-01 07:00",
        "2020-01-01 08:00",
        "2023-05-05",
    )
    unrelated_files = {
        path: path.read_bytes()
        for year in (1995, 2023)
        for path in tmp_path.rglob(f"yil={year}/*.parquet")
    }
    # Corrupt these files so that the batch fails if it reads them.
    for path in unrelated_files:
        path.write_bytes(b"damaged")
    result_df = process_batch("2020-01-01 01:00")
    for path, content in unrelated_files.items():
        path.write_bytes(content)
    assert len(unrelated_files) == 2
    assert_same_rows(
        result_df,
        [
            (
                "Somewhere",
                parse_utc("2019-12-31 17:00"),
                parse_utc("2020-01-01 08:00"),
                5,
                4.5,
            )
        ],
    )


def test_confirmation_is_final_only_after_one_hour_window_closes(spark, tmp_path):
    def process_report(record_id: int, source: str, time: str):
        append_to_table(
            tmp_path,
            "quakes",
            [
                make_quake(
                    record_id,
                    kaynak=source,
                    buyukluk=5.0,
                    received_at=parse_utc(f"2010-06-01 {time}"),
                )
            ],
        )
        return stream_source_confirmation(spark, str(tmp_path), f"{tmp_path}/out")

    final_table = get_confirmation_table(spark, f"{tmp_path}/out")
    expected = [(1, 1, 2, parse_utc("2010-06-01 14:00"))]
    assert_same_rows(process_report(1, "AFAD", "13:00"), [(1, 0, None, None)])
    assert_same_rows(process_report(2, "USGS", "14:00"), expected)
    assert final_table.read().isEmpty()
    process_report(3, "USGS", "14:00:01")
    assert_same_rows(final_table.read(), expected)
