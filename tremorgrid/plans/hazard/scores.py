"""Seismic statistics and hazard scores of provinces and districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, expr

from tremorgrid.functions.planar import TOLERANCE
from tremorgrid.operators.ranking import competition_rank
from tremorgrid.plans.hazard.assignment import assign_provinces, build_district_layer
from tremorgrid.plans.hazard.tallies import (
    STATISTIC_COLUMNS,
    merge_aggregates,
    aggregate_reports,
    with_seismic_score,
)
from tremorgrid.plans.ingest.districts import parse_districts, select_valid_shapes
from tremorgrid.sources.tables import load

# SQL predicates selecting the assigned reports that count towards a province in each scenario.
DISTANCE_SCENARIOS = {
    "within": "method = 'within'",
    "quarter_degree": f"distance_deg <= 0.25D + {TOLERANCE}",
    "one_degree": f"distance_deg <= 1D + {TOLERANCE}",
    "unlimited": "true",
}


def province_scores(quakes: DataFrame, provinces: DataFrame) -> DataFrame:
    """Compute the statistics and hazard score (0 to 10) for each province with at least one report."""
    return with_seismic_score(
        aggregate_reports(assign_provinces(quakes, provinces), "il_adi")
    ).select("il_adi", *STATISTIC_COLUMNS)


def compute_district_scores(quakes: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute each valid district's hazard score relative to the others. Districts with no magnitude data score 0."""
    shapes = select_valid_shapes(parse_districts(districts))
    scored = with_seismic_score(
        aggregate_reports(build_district_layer(shapes).assign(quakes), "district_id")
    )
    return shapes.join(scored, "district_id", "left").selectExpr(
        "district_id",
        "il",
        "coalesce(deprem_sayisi, 0) AS deprem_sayisi",
        "max_buyukluk",
        "coalesce(m5_ustu, 0) AS m5_ustu",
        "nvl2(max_buyukluk, sismik_skor, 0D) AS sismik_skor",
    )


def compute_scores_by_distance_limit(
    quakes: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Compute province scores and ranks for all ``DISTANCE_SCENARIOS`` in a single pass."""
    scenario_flags = [
        expr(f"{predicate} AS `{name}`")
        for name, predicate in DISTANCE_SCENARIOS.items()
    ]
    band_aggregates = aggregate_reports(
        assign_provinces(quakes, provinces, with_distance=True),
        "il_adi",
        *scenario_flags,
    )
    id_columns = [
        name for name in band_aggregates.columns if name not in DISTANCE_SCENARIOS
    ]
    scenario_aggregates = band_aggregates.unpivot(
        id_columns, list(DISTANCE_SCENARIOS), "scenario", "kept"
    ).where("kept")
    return with_seismic_score(
        merge_aggregates(scenario_aggregates, "scenario", "il_adi"), "scenario"
    ).select(
        "scenario",
        "il_adi",
        "assigned",
        "by_nearest",
        "deprem_sayisi",
        "sismik_skor",
        competition_rank("sismik_skor", "scenario").alias("rank_no"),
        count("*")
        .over(Window.partitionBy("scenario"))
        .cast("int")
        .alias("provinces_matched"),
    )


def district_seismic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district hazard scores to show variation within provinces."""
    return compute_district_scores(
        load(spark, data_dir, "quakes"), load(spark, data_dir, "districts")
    )


def seismic_score_by_distance_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score provinces with and without distant offshore and foreign earthquakes to measure their contribution."""
    return compute_scores_by_distance_limit(
        load(spark, data_dir, "quakes"), load(spark, data_dir, "provinces")
    )
