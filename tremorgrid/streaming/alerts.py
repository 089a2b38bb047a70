"""Emit one alert for each major earthquake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tremorgrid import study
from tremorgrid.execution import run_concurrently, new_scratch_path
from tremorgrid.functions.text import trim_whitespace
from tremorgrid.functions.times import whole_seconds_between
from tremorgrid.operators.joins import Lookup
from tremorgrid.plans.exposure.names import sum_by_province, with_province_key
from tremorgrid.plans.hazard.assignment import build_province_layer
from tremorgrid.sources.schemas import EVENT_KEY
from tremorgrid.sources.tables import load
from tremorgrid.sources.versioned import VersionedTable
from tremorgrid.streaming.runner import (
    deduplicate_stream,
    load_stream,
    await_queries,
    start_receipt_ordered_sink,
)

SCHEMA = """kaynak string, event_code string, record_id bigint, received_at timestamp, buyukluk double,
    delay_seconds bigint, il_adi string, people bigint"""


def get_alert_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned table of alerts."""
    return VersionedTable(spark, f"{output_dir}/alerts", SCHEMA)


def start_alerting(
    reports: DataFrame,
    provinces: DataFrame,
    population: DataFrame,
    aliases: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append an alert in the micro-batch where an event is first reported as major. Batches arrive in receipt order."""
    spark = reports.sparkSession
    province_layer, population_lookup = run_concurrently(
        spark,
        lambda: build_province_layer(provinces).prepared(),
        lambda: _build_population_lookup(provinces, population, aliases),
    )
    first_report = expr(
        "min((received_at, record_id, buyukluk, tarih, enlem, boylam)) AS first"
    )
    events = deduplicate_stream(
        reports.where(study.is_alertable()), EVENT_KEY, first_report
    ).select(*EVENT_KEY, "first.*")
    table = get_alert_table(spark, output_dir)

    def write_batch(batch: DataFrame, version: int) -> None:
        alerts = population_lookup.join(
            province_layer.assign_once(batch), ["il_adi"], "left"
        ).fillna({"people": 0})
        table.add(
            alerts.withColumn(
                "delay_seconds", whole_seconds_between("tarih", "received_at")
            ),
            version,
        )

    return [start_receipt_ordered_sink(events, "update", table, interval, write_batch)]


def stream_major_quake_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the reports and return one alert per major event, with reporting delay, province and its population."""
    output_dir = output_dir or new_scratch_path(spark, "alerts")
    static_tables = [
        load(spark, data_dir, name)
        for name in ("provinces", "population", "province_aliases")
    ]
    await_queries(
        start_alerting(
            load_stream(spark, data_dir, "quakes", files_per_batch=None),
            *static_tables,
            output_dir,
        )
    )
    return get_alert_table(spark, output_dir).read()


def _build_population_lookup(
    provinces: DataFrame, population: DataFrame, aliases: DataFrame
) -> Lookup:
    province_names = (
        with_province_key(provinces, aliases)
        .select(trim_whitespace("il").alias("il_adi"), "province_key")
        .distinct()
    )
    return Lookup.of(
        province_names.join(
            sum_by_province(population, aliases, people="nufus_2023"), "province_key"
        )
    )
