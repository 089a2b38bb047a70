"""Data quality checks to run on the area tables before joining them to each other or to the hazard data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tremorgrid.operators.joins import union_all
from tremorgrid.operators.polygons import HAS_COORDINATES, PolygonLayer
from tremorgrid.plans.exposure.names import with_province_key
from tremorgrid.sources.tables import load


def find_join_key_issues(
    population: DataFrame, building_stock: DataFrame, insurance: DataFrame
) -> DataFrame:
    """Find the areas that joining the three tables would drop or duplicate.

    A single aggregation over their union replaces two outer joins.
    """
    insurance_versions = insurance.groupBy(*insurance.columns).agg(
        expr("count(*) AS copies")
    )
    key_occurrences = union_all(
        [
            population.selectExpr("area_id", "true AS inhabited"),
            building_stock.selectExpr("area_id", "true AS built"),
            insurance_versions.select("area_id", "copies"),
        ]
    )
    areas = key_occurrences.groupBy("area_id").agg(
        expr("count(inhabited) > 0 AS in_population"),
        expr("count(built) > 0 AS in_buildings"),
        expr("coalesce(sum(copies), 0) AS insurance_rows"),
        expr("count(copies) AS insurance_versions"),
    )
    problem_sql = """CASE
        WHEN NOT in_population THEN 'unknown_area'
        WHEN insurance_versions > 1 THEN 'conflicting'
        WHEN insurance_rows > 1 THEN 'repeated'
        WHEN insurance_rows = 0 THEN 'no_insurance'
    END"""
    return areas.selectExpr(
        "area_id", f"{problem_sql} AS problem", *areas.columns[1:]
    ).where("problem IS NOT NULL")


def validate_area_locations(
    population: DataFrame, provinces: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Check that each area lies in its stated province, and report the containing province on a mismatch."""
    province_layer = PolygonLayer(
        with_province_key(provinces, aliases), key="il", label="province_key"
    )
    status_sql = f"""CASE
        WHEN ({HAS_COORDINATES}) IS NOT TRUE THEN 'no_location'
        WHEN size(containing) = 0 THEN 'outside'
        WHEN array_contains(containing, province_key) THEN 'match'
        ELSE 'mismatch'
    END"""
    return province_layer.with_containing(
        with_province_key(population, aliases)
    ).selectExpr(
        "area_id",
        "province_key",
        f"{status_sql} AS verdict",
        "if(verdict = 'match', province_key, get(containing, 0)) AS found_key",
    )


def area_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the areas that are missing from the population table, or missing or duplicated in the insurance table."""
    return find_join_key_issues(
        *[
            load(spark, data_dir, name)
            for name in ("population", "building_stock", "insurance")
        ]
    )


def area_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's coordinates with its stated province, to catch swapped coordinates or a wrong province."""
    return validate_area_locations(
        *[
            load(spark, data_dir, name)
            for name in ("population", "provinces", "province_aliases")
        ]
    )
