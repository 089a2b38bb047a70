"""Monitor daily data quality metrics for each source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tremorgrid.execution import new_scratch_path
from tremorgrid.functions.numbers import nullify_non_finite
from tremorgrid.functions.times import DAY_MICROS, utc_day
from tremorgrid.plans.catalog.quality import outlier_counts
from tremorgrid.sources.versioned import VersionedTable
from tremorgrid.streaming.runner import (
    load_stream,
    await_queries,
    start_parquet_sink,
    start_versioned_sink,
)

SCHEMA = """kaynak string, quake_day date, reports bigint, incomplete bigint, deep_outliers bigint,
    magnitude_outliers bigint, late_reports bigint, max_buyukluk double, warning boolean"""


def get_daily_metrics_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of quality metrics per source and day."""
    return VersionedTable(
        spark, f"{output_dir}/daily_quality", SCHEMA, keys=("kaynak", "quake_day")
    )


def start_quality_monitoring(
    reports: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert daily metrics with no cutoff for late data, and append reports with no event time to ``undated``."""
    dated_df = nullify_non_finite(reports.where("tarih IS NOT NULL"))
    daily_metrics_df = dated_df.groupBy(
        "kaynak", utc_day("tarih").alias("quake_day")
    ).agg(
        expr("count(*) AS reports"),
        expr("count(*) - count(buyukluk, enlem, boylam) AS incomplete"),
        expr(
            f"count_if(unix_micros(received_at) - unix_micros(tarih) > {DAY_MICROS}) AS late_reports"
        ),
        expr("max(buyukluk) AS max_buyukluk"),
        *outlier_counts(),
    )
    return [
        start_versioned_sink(
            daily_metrics_df,
            "update",
            get_daily_metrics_table(reports.sparkSession, output_dir),
            interval,
        ),
        start_parquet_sink(
            reports.where("tarih IS NULL"), f"{output_dir}/undated", interval
        ),
    ]


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the reports into counts of incomplete, outlier and late reports per source and event date."""
    output_dir = output_dir or new_scratch_path(spark, "daily-quality")
    await_queries(
        start_quality_monitoring(load_stream(spark, data_dir, "quakes"), output_dir)
    )
    return get_daily_metrics_table(spark, output_dir).read()
