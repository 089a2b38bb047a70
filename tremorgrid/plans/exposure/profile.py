"""Risk profiles combining hazard, exposure and insurance metrics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tremorgrid.execution import run_concurrently, materialize, new_scratch_path
from tremorgrid.operators.joins import Lookup, union_all
from tremorgrid.operators.ranking import number_rows, competition_rank
from tremorgrid.plans.exposure.insurance import (
    NOTABLE_GAP,
    province_insurance,
    with_gap_scores,
)
from tremorgrid.plans.exposure.names import with_province_key
from tremorgrid.plans.exposure.scores import (
    compute_area_exposure,
    exposure_sort_order,
    province_exposure,
)
from tremorgrid.plans.hazard.scores import province_scores
from tremorgrid.plans.hazard.tallies import hazard_sort_order
from tremorgrid.reporting import quarantine_findings
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import load

METRIC_COLUMNS = (
    "sismik_skor",
    "nufus_2023",
    "maruziyet_skoru",
    "sigorta_acigi_skoru",
    "beklenen_yillik_tazminat",
)
RANK_COLUMNS = {
    "seismic_rank": "sismik_skor",
    "exposure_rank": "maruziyet_skoru",
    "gap_rank": "sigorta_acigi_skoru",
}


class RiskInputs(NamedTuple):
    """The six input tables required to build a risk profile."""

    quakes: DataFrame
    provinces: DataFrame
    population: DataFrame
    building_stock: DataFrame
    insurance: DataFrame
    province_aliases: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> RiskInputs:
        """Load the input tables from ``data_dir``."""
        return cls(*[load(spark, data_dir, name) for name in cls._fields])


def compute_province_metrics(inputs: RiskInputs) -> DataFrame:
    """Compute ``METRIC_COLUMNS`` and a ``has_boundary`` flag for the union of province keys across sources."""
    aliases = inputs.province_aliases
    hazard, exposure = run_concurrently(
        aliases.sparkSession,
        lambda: _hazard_scores_by_province_key(
            province_scores(inputs.quakes, inputs.provinces), aliases
        ),
        lambda: province_exposure(inputs.population, inputs.building_stock, aliases),
    )
    boundaries = with_province_key(inputs.provinces, aliases).selectExpr(
        "province_key", "true AS boundary"
    )
    coverage = province_insurance(inputs.insurance, aliases)
    grouped = union_all([boundaries, hazard, exposure, coverage]).groupBy(
        "province_key"
    )
    return grouped.agg(
        *[F.max(name).alias(name) for name in METRIC_COLUMNS],
        expr("count(boundary) > 0 AS has_boundary"),
    )


def risk_profile(metrics: DataFrame) -> DataFrame:
    """Return metrics for provinces in the boundary layer, with hazard, exposure and insurance gap ranks."""
    provinces = (
        metrics.where("has_boundary").drop("has_boundary").fillna({"sismik_skor": 0.0})
    )
    return provinces.withColumns(
        {
            rank_col: competition_rank(score_col)
            for rank_col, score_col in RANK_COLUMNS.items()
        }
    )


def select_campaign_targets(
    inputs: RiskInputs, province_limit: int = 10, min_gap: float = NOTABLE_GAP
) -> DataFrame:
    """Select underinsured areas in the highest-hazard provinces, ranked by exposure within each province."""

    def build_top_hazard_lookup() -> Lookup:
        scores = province_scores(inputs.quakes, inputs.provinces).where(
            "sismik_skor IS NOT NULL"
        )
        top_provinces = _hazard_scores_by_province_key(
            scores.orderBy(*hazard_sort_order()).limit(province_limit),
            inputs.province_aliases,
        )
        return Lookup.of(
            top_provinces.groupBy("province_key").agg(
                expr("max(sismik_skor) AS sismik_skor")
            )
        )

    hazard_lookup, exposure = run_concurrently(
        inputs.quakes.sparkSession,
        build_top_hazard_lookup,
        lambda: compute_area_exposure(inputs.population, inputs.building_stock),
    )
    underinsured = with_gap_scores(inputs.insurance).where(
        col("sigorta_acigi_skoru") >= min_gap
    )
    gaps = underinsured.groupBy("area_id").agg(
        expr("max(sigorta_acigi_skoru) AS sigorta_acigi_skoru")
    )
    areas = hazard_lookup.join(
        with_province_key(exposure, inputs.province_aliases), ["province_key"]
    ).join(gaps, "area_id")
    targets = areas.select(
        "area_id",
        "province_key",
        "sismik_skor",
        "maruziyet_skoru",
        "sigorta_acigi_skoru",
    )
    ranked = number_rows(
        targets, exposure_sort_order(), "rank_no", within=["province_key"]
    )
    return ranked.withColumn("rank_no", expr("rank_no + 1"))


def province_risk_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hazard, exposure and insurance gap metrics per province, and warn about keys with no matching boundary."""
    metrics = materialize(compute_province_metrics(RiskInputs.load(spark, data_dir)))
    output_dir = output_dir or new_scratch_path(spark, "profile")
    unmatched = metrics.where("NOT has_boundary").drop("has_boundary")
    quarantine_findings(
        "keys have figures but no boundary",
        unmatched,
        f"{output_dir}/stray_keys",
        desc("nufus_2023"),
    )
    return write_table(risk_profile(metrics), f"{output_dir}/risk_profile")


def underinsured_hazard_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select underinsured areas in the ten highest-hazard provinces for an insurance campaign."""
    return select_campaign_targets(RiskInputs.load(spark, data_dir))


def _hazard_scores_by_province_key(scores: DataFrame, aliases: DataFrame) -> DataFrame:
    return with_province_key(scores.withColumnRenamed("il_adi", "il"), aliases).select(
        "province_key", "sismik_skor"
    )
