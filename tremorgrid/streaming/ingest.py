"""Incrementally ingest AFAD and USGS responses into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tremorgrid.execution import new_scratch_path
from tremorgrid.plans.ingest.build import drop_reason
from tremorgrid.sources import feeds, schemas
from tremorgrid.sources.versioned import VersionedTable
from tremorgrid.streaming.runner import (
    deduplicate_stream,
    load_stream,
    await_queries,
    start_parquet_sink,
    start_versioned_sink,
)


def get_catalog_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of deduplicated catalog records."""
    return VersionedTable(
        spark, f"{output_dir}/catalog", f"event_code string, {schemas.REPORT_SCHEMA}"
    )


def start_ingest(
    afad_responses: DataFrame,
    usgs_responses: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append new, deduplicated records to ``catalog`` and malformed responses to ``unreadable``."""
    parsed_df = feeds.parse_feeds(afad_responses, usgs_responses)
    valid_df = feeds.records(parsed_df).where(drop_reason().isNull())
    table = get_catalog_table(parsed_df.sparkSession, output_dir)
    return [
        start_versioned_sink(
            deduplicate_stream(valid_df, feeds.RECORD_COLUMNS),
            "update",
            table,
            interval,
        ),
        start_parquet_sink(
            feeds.unreadable(parsed_df), f"{output_dir}/unreadable", interval
        ),
    ]


def stream_catalog_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream AFAD and USGS responses into the catalog, dropping duplicates from retries and overlapping fetches."""
    output_dir = output_dir or new_scratch_path(spark, "ingest")
    response_streams = [
        load_stream(spark, data_dir, name)
        for name in ("afad_responses", "usgs_responses")
    ]
    await_queries(start_ingest(*response_streams, output_dir))
    return get_catalog_table(spark, output_dir).read()
