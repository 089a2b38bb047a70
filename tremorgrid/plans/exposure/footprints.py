"""Population and insurance exposure near historical earthquakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, cume_dist, desc, expr, lit, struct

from tremorgrid import study
from tremorgrid.execution import materialize, spread
from tremorgrid.functions.times import utc_year
from tremorgrid.operators.joins import union_all
from tremorgrid.operators.nearest import find_nearest_site
from tremorgrid.operators.radius import (
    approx_total_within,
    points_within_radius,
    totals_within,
)
from tremorgrid.sources.tables import load

DAMAGE_RADIUS_KM = 25.0
FELT_KM, FELT_ERROR_KM = 50.0, 5.0


def build_exposed_areas(population: DataFrame, insurance: DataFrame) -> DataFrame:
    """Return areas in the study region with ``people``, ``policies`` and decimal ``potential_claims`` columns."""
    coverage = (
        insurance.distinct()
        .groupBy("area_id")
        .agg(
            expr("sum(polife_sayisi) AS policies"),
            expr(
                "sum(CAST(polife_sayisi AS decimal(19, 0)) * ort_tazminat_tl) AS potential_claims"
            ),
        )
    )
    areas = population.where(study.in_region()).selectExpr(
        "area_id", "boylam", "enlem", "nufus_2023 AS people"
    )
    return areas.join(coverage, "area_id", "left")


def aggregate_exposure_by_quake(
    quakes: DataFrame, areas: DataFrame, radius_km: float = DAMAGE_RADIUS_KM
) -> DataFrame:
    """Count areas and sum population, policies and potential claims within ``radius_km`` of each major report."""
    major_quakes = study.filter_study_reports(quakes, study.MAJOR_MAGNITUDE).select(
        "record_id", "buyukluk", "boylam", "enlem"
    )
    area_measures = areas.withColumns(
        {"areas": lit(1), "potential_claims": expr("double(potential_claims)")}
    )
    measure_cols = ["areas", "people", "policies", "potential_claims"]
    return (
        totals_within(
            major_quakes, area_measures, measure_cols, radius_km, study.REGION
        )
        .fillna(0, measure_cols)
        .drop("boylam", "enlem")
    )


def estimate_historical_claims(
    quakes: DataFrame, areas: DataFrame, radius_km: float = DAMAGE_RADIUS_KM
) -> DataFrame:
    """Estimate each study year's potential claims within ``radius_km`` of major earthquakes, at current coverage."""
    major_quakes = study.filter_study_reports(quakes, study.MAJOR_MAGNITUDE).select(
        utc_year("tarih").alias("yil"), "boylam", "enlem"
    )
    area_claims = spread(
        materialize(areas.select("area_id", "boylam", "enlem", "potential_claims"))
    )
    affected_areas = points_within_radius(
        major_quakes, "yil", area_claims, radius_km, study.REGION
    )
    study_years = quakes.sparkSession.range(
        study.FIRST_DAY.year, study.LAST_DAY.year + 1, numPartitions=1
    )
    annual_claims = (
        union_all([affected_areas, study_years.selectExpr("int(id) AS yil")])
        .groupBy("yil")
        .agg(
            expr("count(area_id) AS areas_hit"),
            expr("double(coalesce(sum(potential_claims), 0)) AS potential_claims"),
        )
    )
    # Decimal sums are exact, so years with the same affected areas tie regardless of summation order.
    return annual_claims.withColumns(
        {
            "exceedance": cume_dist().over(Window.orderBy(desc("potential_claims"))),
            "mean_annual_claims": avg("potential_claims").over(Window.partitionBy()),
        }
    )


def find_nearest_major_quakes(population: DataFrame, quakes: DataFrame) -> DataFrame:
    """Return the nearest major report for each area, or nulls if the area has no coordinates in the study region."""
    report_struct = struct("record_id", "tarih", "buyukluk").alias("site")
    major_quakes = study.filter_study_reports(quakes, study.MAJOR_MAGNITUDE).select(
        "boylam", "enlem", report_struct
    )
    nearest = find_nearest_site(
        population.where(study.in_region()), "area_id", major_quakes, study.REGION
    )
    return population.join(nearest, "area_id", "left").select(
        "area_id", "site.*", "distance_km"
    )


def estimate_population_near_quakes(
    quakes: DataFrame, population: DataFrame
) -> DataFrame:
    """Estimate the population within ``FELT_KM`` of each study report, with a tolerance of ``FELT_ERROR_KM``."""
    populated_areas = (
        population.where(study.in_region())
        .where("nufus_2023 > 0")
        .withColumnRenamed("nufus_2023", "people")
    )
    estimates = approx_total_within(
        study.filter_study_reports(quakes),
        populated_areas,
        "people",
        FELT_KM,
        FELT_ERROR_KM,
        study.REGION,
    )
    return estimates.select("record_id", "buyukluk", "people")


def major_quake_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the population, policies and potential claims within 25 km of each major earthquake."""
    areas = build_exposed_areas(
        load(spark, data_dir, "population"), load(spark, data_dir, "insurance")
    )
    return aggregate_exposure_by_quake(load(spark, data_dir, "quakes"), areas)


def historical_claims_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual claims from past major earthquakes at current coverage, with exceedance probabilities."""
    areas = build_exposed_areas(
        load(spark, data_dir, "population"), load(spark, data_dir, "insurance")
    )
    return estimate_historical_claims(load(spark, data_dir, "quakes"), areas)


def area_nearest_major_quake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest recorded major earthquake to each area, as a measure of local hazard."""
    return find_nearest_major_quakes(
        load(spark, data_dir, "population"), load(spark, data_dir, "quakes")
    )


def approx_population_near_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population within 50 km of each earthquake."""
    return estimate_population_near_quakes(
        load(spark, data_dir, "quakes"), load(spark, data_dir, "population")
    )
