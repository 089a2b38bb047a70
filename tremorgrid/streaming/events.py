"""Maintain the latest version of every source event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tremorgrid.execution import new_scratch_path
from tremorgrid.functions.numbers import nullify_non_finite
from tremorgrid.sources.schemas import EVENT_KEY
from tremorgrid.sources.versioned import VersionedTable
from tremorgrid.streaming.runner import load_stream, await_queries, start_versioned_sink

SCHEMA = """kaynak string, event_code string, record_id bigint, received_at timestamp, tarih timestamp, buyukluk double,
    enlem double, boylam double, first_buyukluk double, first_received timestamp, reports bigint"""


def get_latest_events_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table holding the latest version of each event."""
    return VersionedTable(spark, f"{output_dir}/latest_reports", SCHEMA, keys=EVENT_KEY)


def start_event_tracking(
    reports: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert the events updated in each batch. First and last reports are chosen by receipt time, not batch order."""
    aggregated_df = (
        nullify_non_finite(reports)
        .groupBy(*EVENT_KEY)
        .agg(
            expr(
                "max((received_at, record_id, tarih, buyukluk, enlem, boylam)) AS last"
            ),
            expr(
                "min((received_at AS first_received, record_id AS first_id, buyukluk AS first_buyukluk)) AS first"
            ),
            expr("count(*) AS reports"),
        )
    )
    events_df = aggregated_df.select(*EVENT_KEY, "last.*", "first.*", "reports")
    return [
        start_versioned_sink(
            events_df,
            "update",
            get_latest_events_table(reports.sparkSession, output_dir),
            interval,
        )
    ]


def stream_latest_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the reports into a table of each event's latest values, first magnitude and number of reports."""
    output_dir = output_dir or new_scratch_path(spark, "latest")
    await_queries(
        start_event_tracking(load_stream(spark, data_dir, "quakes"), output_dir)
    )
    return get_latest_events_table(spark, output_dir).read()
