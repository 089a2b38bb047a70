"""Detect earthquake swarms by sessionizing each location's reports into runs with no long gap.

Spark's ``session_window`` requires a watermark, which drops late reports, and sends all rows for a location to one
task. Instead, each micro-batch is pre-aggregated into time spans, which are merged with stored runs within the session
gap. The table is partitioned by year, and a run is replicated to every year in which a report could extend it, so a
batch reads only the partitions for its own reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tremorgrid.execution import materialize, new_scratch_path
from tremorgrid.functions.numbers import nullify_non_finite
from tremorgrid.functions.times import HOUR_MICROS, time_bucket_sql, utc_year
from tremorgrid.sources.versioned import VersionedTable
from tremorgrid.streaming.runner import load_stream, await_queries, start_versioned_sink

MAX_GAP_MICROS = 6 * HOUR_MICROS
MIN_REPORTS = 5

SCHEMA = "yer string, first_tarih timestamp, last_tarih timestamp, reports bigint, max_buyukluk double, yil int"


def get_run_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of all runs. Short runs are included because a late report may turn one into a burst."""
    keys = ("yil", "yer", "first_tarih")
    return VersionedTable(
        spark,
        f"{output_dir}/runs",
        SCHEMA,
        keys,
        partition_by=("yil",),
        deleted="reports = 0",
    )


def bursts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the stored runs with at least ``MIN_REPORTS`` reports."""
    runs = (
        get_run_table(spark, output_dir)
        .read()
        .where(col("yil") == utc_year("first_tarih"))
    )
    return runs.where(f"reports >= {MIN_REPORTS}").drop("yil")


def start_burst_detection(
    reports: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start a query that extends, merges and inserts runs for each micro-batch."""
    table = get_run_table(reports.sparkSession, output_dir)

    def write_batch(batch: DataFrame, version: int) -> None:
        spans = materialize(_aggregate_spans(batch))
        changes = _explode_by_year(
            _compute_run_changes(spans, _find_candidate_runs(table.read(), spans))
        )
        table.add(
            changes.hint("rebalance", "yil").sortWithinPartitions("yil", "first_tarih"),
            version,
        )

    valid_reports = reports.where("tarih IS NOT NULL AND yer <> ''").select(
        "yer", "tarih", "buyukluk"
    )
    return [
        start_versioned_sink(
            nullify_non_finite(valid_reports), "append", table, interval, write_batch
        )
    ]


def stream_activity_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the reports and return bursts: five or more reports from one location with gaps of at most 6 hours."""
    output_dir = output_dir or new_scratch_path(spark, "bursts")
    await_queries(
        start_burst_detection(load_stream(spark, data_dir, "quakes"), output_dir)
    )
    return bursts(spark, output_dir)


def _aggregate_spans(reports: DataFrame) -> DataFrame:
    """Aggregate by location and ``MAX_GAP_MICROS`` time bucket, so even a hot key has at most one row per bucket."""
    buckets = reports.groupBy(
        "yer", expr(time_bucket_sql("unix_micros(tarih)", MAX_GAP_MICROS)).alias("slot")
    )
    return buckets.agg(
        expr("min(tarih) AS first_tarih"),
        expr("max(tarih) AS last_tarih"),
        expr("count(*) AS reports"),
        expr("max(buyukluk) AS max_buyukluk"),
    ).drop("slot")


def _find_candidate_runs(existing_runs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the distinct stored runs that may merge with the spans. Like its bucket, a span lies within one year."""
    spans_with_year = spans.withColumn("year", utc_year("first_tarih"))
    lower_bound = timestamp_micros(
        F.min(unix_micros("first_tarih")) - MAX_GAP_MICROS
    ).alias("since")
    upper_bound = timestamp_micros(
        F.max(unix_micros("last_tarih")) + MAX_GAP_MICROS
    ).alias("until")
    years, *bounds_micros = spans_with_year.agg(
        collect_set("year"), unix_micros(lower_bound), unix_micros(upper_bound)
    ).first()
    earliest, latest = (timestamp_micros(lit(bound)) for bound in bounds_micros)
    # The year filter prunes partitions, and the time bounds skip row groups within their files.
    pruning_filter = (
        col("yil").isin(years)
        & (col("last_tarih") >= earliest)
        & (col("first_tarih") <= latest)
    )
    batch_bounds = spans_with_year.groupBy("year", expr("yer AS place")).agg(
        lower_bound, upper_bound
    )
    join_condition = expr(
        "yil = year AND yer = place AND last_tarih >= since AND first_tarih <= until"
    )
    return (
        existing_runs.where(pruning_filter)
        .join(batch_bounds, join_condition, "left_semi")
        .drop("yil")
        .distinct()
    )


def _compute_run_changes(spans: DataFrame, existing_runs: DataFrame) -> DataFrame:
    """Return new and updated runs, plus a tombstone (``reports = 0``) for each stored run superseded by a merge."""
    tagged_runs = existing_runs.withColumn(
        "stored", expr("struct(first_tarih, last_tarih, 0L AS reports)")
    )
    location_window = Window.partitionBy("yer").orderBy("first_tarih")
    previous_end = F.max("last_tarih").over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        spans.unionByName(tagged_runs, allowMissingColumns=True)
        .withColumn("pause", unix_micros("first_tarih") - unix_micros(previous_end))
        .withColumn(
            "run", count_if(expr(f"pause > {MAX_GAP_MICROS}")).over(location_window)
        )
        .groupBy("yer", "run")
        .agg(
            expr("min(first_tarih) AS first_tarih"),
            expr("max(last_tarih) AS last_tarih"),
            expr("sum(reports) AS reports"),
            expr("max(max_buyukluk) AS max_buyukluk"),
            expr("collect_list(stored) AS parts"),
            expr("bool_or(stored IS NULL) AS changed"),
        )
    )
    tombstones_sql = "filter(parts, part -> part.first_tarih <> first_tarih)"
    changes_sql = (
        f"array_prepend({tombstones_sql}, struct(first_tarih, last_tarih, reports))"
    )
    return runs.where("changed").selectExpr(
        "yer", "max_buyukluk", f"inline({changes_sql})"
    )


def _explode_by_year(runs: DataFrame) -> DataFrame:
    """Replicate each run for every year that its time range overlaps, padded by the maximum gap on both sides."""
    first_year, last_year = (
        utc_year(
            f"timestamp_micros(unix_micros({bound}_tarih) {sign} {MAX_GAP_MICROS})"
        )
        for bound, sign in (("first", "-"), ("last", "+"))
    )
    return runs.withColumn("yil", explode(sequence(first_year, last_year)))
