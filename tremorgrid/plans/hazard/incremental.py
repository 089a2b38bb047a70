"""Incremental updates to province scores without reprocessing earlier reports."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tremorgrid.execution import new_scratch_path
from tremorgrid.operators.polygons import PolygonLayer
from tremorgrid.operators.ranking import competition_rank
from tremorgrid.plans.hazard.assignment import build_province_layer
from tremorgrid.plans.hazard.tallies import (
    AGGREGATE_SCHEMA,
    merge_aggregates,
    aggregate_reports,
    with_seismic_score,
)
from tremorgrid.sources.tables import load
from tremorgrid.sources.versioned import VersionedTable

SECOND_LOAD_START = datetime(2023, 1, 1, tzinfo=UTC)


def get_aggregate_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned aggregate table, with one row per load and province."""
    return VersionedTable(
        spark, path, f"load_id string, il_adi string, {AGGREGATE_SCHEMA}"
    )


def merge_load(
    table: VersionedTable, layer: PolygonLayer, reports: DataFrame, load_id: str
) -> None:
    """Append a load's province aggregates idempotently, skipping the write if ``load_id`` already exists."""
    if not table.has(0) or table.read().where(col("load_id") == load_id).isEmpty():
        table.add(
            aggregate_reports(layer.assign(reports), "il_adi").withColumn(
                "load_id", lit(load_id)
            )
        )


def compute_score_changes(table: VersionedTable, load_id: str) -> DataFrame:
    """Compare each province's report count, score and rank with and without the given load."""

    def rank_provinces(aggregates: DataFrame, suffix: str) -> DataFrame:
        return with_seismic_score(merge_aggregates(aggregates, "il_adi")).select(
            "il_adi",
            expr(f"deprem_sayisi AS count_{suffix}"),
            expr(f"sismik_skor AS score_{suffix}"),
            competition_rank("sismik_skor").alias(f"rank_{suffix}"),
            "ort_buyukluk",
        )

    stored = table.read()
    before = rank_provinces(stored.where(col("load_id") != load_id), "before").drop(
        "ort_buyukluk"
    )
    return before.join(rank_provinces(stored, "after"), "il_adi", "right").fillna(
        {"count_before": 0}
    )


def seismic_score_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write aggregates for reports received before 2023, merge later reports, and compare province scores and ranks."""
    table = get_aggregate_table(
        spark, f"{output_dir or new_scratch_path(spark, 'incremental')}/tallies"
    )
    quakes = load(spark, data_dir, "quakes")
    layer = build_province_layer(load(spark, data_dir, "provinces"))
    is_second_load = col("received_at") >= SECOND_LOAD_START
    merge_load(table, layer, quakes.where(~is_second_load), "first")
    merge_load(table, layer, quakes.where(is_second_load), "second")
    return compute_score_changes(table, "second")
