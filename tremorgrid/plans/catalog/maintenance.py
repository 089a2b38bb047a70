"""Incremental upserts and backfills that update stored catalogues without a full rewrite."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit

from tremorgrid.execution import new_scratch_path
from tremorgrid.functions.numbers import nullify_non_finite
from tremorgrid.functions.times import utc_year
from tremorgrid.operators.joins import Lookup
from tremorgrid.operators.ranking import last_per_key
from tremorgrid.sources import feeds, schemas
from tremorgrid.sources.schemas import EVENT_KEY
from tremorgrid.sources.tables import load
from tremorgrid.sources.versioned import VersionedTable

UNDATED_YEAR = -1
SECOND_LOAD_FROM = datetime(2025, 1, 1, tzinfo=UTC)


def get_latest_reports(quakes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest report per source event, with its key, ``received_at``, ``record_id`` and ``columns``."""
    order_cols = ("received_at", "record_id")
    return last_per_key(
        quakes.select(*EVENT_KEY, *order_cols, *columns), EVENT_KEY, order_cols
    )


def open_event_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table that holds one current row per source event."""
    schema = (
        f"event_code string, {schemas.REPORT_SCHEMA}, as_of timestamp, outcome string"
    )
    return VersionedTable(spark, path, schema, keys=EVENT_KEY)


def seed_events(table: VersionedTable, quakes: DataFrame) -> None:
    """Seed the event table with the catalogue's latest reports, unless it is already initialised."""
    if not table.has(0):
        latest = get_latest_reports(
            quakes, *[name for name in schemas.REPORT_COLUMNS if name not in EVENT_KEY]
        )
        table.replace(
            nullify_non_finite(latest).selectExpr(
                "*", "received_at AS as_of", "'kept' AS outcome"
            )
        )


def upsert_feed_records(table: VersionedTable, records: DataFrame) -> None:
    """Insert new events and update those fetched later than their stored row. The upsert is idempotent."""
    order_cols = ["fetched_at", "response_id", "record_no", expr("feed = 'afad'")]
    changes = Lookup.of(
        last_per_key(records.where("event_code IS NOT NULL"), EVENT_KEY, order_cols)
    )
    # Semi-join on the changed keys first to avoid shuffling the stored table when the change set is small.
    existing = changes.join(
        table.read().selectExpr(*EVENT_KEY, "as_of AS stored_as_of"),
        EVENT_KEY,
        "left_semi",
    )
    joined = changes.rows.join(existing, list(EVENT_KEY), "left")
    upserts = joined.where("stored_as_of IS NULL OR fetched_at > stored_as_of")
    table.add(
        upserts.selectExpr(
            "*",
            "fetched_at AS as_of",
            "nvl2(stored_as_of, 'updated', 'inserted') AS outcome",
        )
    )


def open_year_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of all reports, partitioned by event year. ``load_id`` identifies the load that added a row."""
    return VersionedTable(
        spark,
        path,
        f"{schemas.QUAKES_SCHEMA}, load_id string, yil int",
        partition_by=("yil",),
    )


def load_by_year(table: VersionedTable, reports: DataFrame, load_id: str) -> None:
    """Append reports not yet stored. Only the batch's years and ID range are read; other partitions are untouched."""
    rows = reports.withColumns(
        {"yil": coalesce(utc_year("tarih"), lit(UNDATED_YEAR)), "load_id": lit(load_id)}
    )
    if table.has(0):
        years, min_id, max_id = rows.agg(
            collect_set("yil"), F.min("record_id"), F.max("record_id")
        ).first()
        existing = table.read().where(
            col("yil").isin(years) & col("record_id").between(min_id, max_id)
        )
        rows = rows.join(existing, "record_id", "left_anti")
    # Rebalance by year to avoid small files while still splitting any year that is too large for one task.
    table.add(rows.hint("rebalance", "yil"))


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and revised records from both feeds into a table with one current row per source event."""
    table = open_event_table(
        spark, f"{output_dir or new_scratch_path(spark, 'upsert')}/events"
    )
    seed_events(table, load(spark, data_dir, "quakes"))
    entries = feeds.parse_feeds(
        load(spark, data_dir, "afad_responses"), load(spark, data_dir, "usgs_responses")
    )
    upsert_feed_records(table, feeds.records(entries))
    return table.read()


def catalog_year_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load reports received before 2025, backfill later arrivals, and report which year partitions were affected."""
    table = open_year_table(
        spark, f"{output_dir or new_scratch_path(spark, 'backfill')}/reports"
    )
    quakes = load(spark, data_dir, "quakes")
    is_second_load = col("received_at") >= SECOND_LOAD_FROM
    load_by_year(table, quakes.where(~is_second_load), "first")
    load_by_year(table, quakes.where(is_second_load), "second")
    by_year = nullify_non_finite(table.read()).groupBy("yil")
    return by_year.agg(
        expr("count_if(load_id = 'first') AS rows_before"),
        expr("count(*) AS rows_after"),
        expr("bool_or(load_id = 'second') AS touched"),
        expr("max(buyukluk) AS max_buyukluk"),
        expr("max(received_at) AS last_received"),
    )
