"""Maintain up-to-date hazard scores for each province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tremorgrid.execution import new_scratch_path
from tremorgrid.functions.numbers import nullify_non_finite
from tremorgrid.plans.hazard.assignment import assign_provinces
from tremorgrid.plans.hazard.tallies import build_aggregate_exprs, with_seismic_score
from tremorgrid.sources.tables import load
from tremorgrid.sources.versioned import VersionedTable
from tremorgrid.streaming.runner import load_stream, await_queries, start_versioned_sink

SCHEMA = """il_adi string, deprem_sayisi bigint, ort_buyukluk double, max_buyukluk double, ort_derinlik double,
    m5_ustu bigint, m6_ustu bigint, sismik_skor double, last_received timestamp"""


def get_score_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of province scores."""
    return VersionedTable(spark, f"{output_dir}/province_scores", SCHEMA)


def start_scoring(
    reports: DataFrame,
    provinces: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Keep per-province aggregates as state and rescore all after each batch, as a new maximum rescales the rest."""
    assigned_df = nullify_non_finite(assign_provinces(reports, provinces))
    province_stats_df = assigned_df.groupBy("il_adi").agg(
        *build_aggregate_exprs(), expr("max(received_at) AS last_received")
    )
    table = get_score_table(reports.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, version: int) -> None:
        table.replace(with_seismic_score(batch_df), version)

    return [
        start_versioned_sink(
            province_stats_df, "complete", table, interval, write_batch
        )
    ]


def stream_province_seismic_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the reports into a table of province statistics and scores that matches the batch result."""
    output_dir = output_dir or new_scratch_path(spark, "live-scores")
    await_queries(
        start_scoring(
            load_stream(spark, data_dir, "quakes"),
            load(spark, data_dir, "provinces"),
            output_dir,
        )
    )
    return get_score_table(spark, output_dir).read()
