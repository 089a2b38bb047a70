"""Spatial joins that assign earthquakes to provinces and districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count

from tremorgrid import study
from tremorgrid.execution import new_scratch_path
from tremorgrid.functions.text import trim_whitespace
from tremorgrid.operators.joins import Lookup
from tremorgrid.operators.polygons import HAS_COORDINATES, PolygonLayer
from tremorgrid.plans.ingest.districts import parse_districts, select_valid_shapes
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import load

NO_DISTRICT_ID = -1
# Assumed shaking radius of a moderate earthquake, in degrees.
SHAKING_RADIUS_DEG = 0.5


def build_province_layer(
    provinces: DataFrame, index_dir: str | None = None
) -> PolygonLayer:
    """Build the province layer for spatial joins, using the trimmed name as the ``il_adi`` label."""
    return PolygonLayer(
        provinces.withColumn("il_adi", trim_whitespace("il")),
        key="il",
        label="il_adi",
        index_dir=index_dir,
    )


def build_district_layer(shapes: DataFrame) -> PolygonLayer:
    """Build the district layer for spatial joins from valid shapes, labelled by ``district_id``."""
    return PolygonLayer(shapes, key="district_id", label="district_id")


def assign_provinces(
    quakes: DataFrame, provinces: DataFrame, with_distance: bool = False
) -> DataFrame:
    """Return one row per geolocated report and containing province, using the nearest one if offshore or abroad."""
    return build_province_layer(provinces).assign(quakes, with_distance)


def assign_districts(quakes: DataFrame, districts: DataFrame) -> DataFrame:
    """Return one row per geolocated report and containing district, or one ``NO_DISTRICT_ID`` row if unmatched."""
    shapes = select_valid_shapes(parse_districts(districts))
    assigned = build_district_layer(shapes).with_containing(
        quakes.where(HAS_COORDINATES)
    )
    matches = assigned.selectExpr(
        "record_id",
        "size(containing) AS matches",
        "explode_outer(containing) AS district_id",
    )
    enriched = Lookup.of(shapes.drop("rings")).join(matches, ["district_id"], "left")
    return enriched.fillna({"district_id": NO_DISTRICT_ID}).select(
        "record_id", "district_id", "il", "ilce", "matches"
    )


def quake_province_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write geolocated reports with their assigned province, and return the match method and distance for each."""
    quakes = load(spark, data_dir, "quakes")
    provinces = load(spark, data_dir, "provinces")
    assigned = assign_provinces(quakes, provinces, with_distance=True)
    stored = write_table(
        assigned,
        f"{output_dir or new_scratch_path(spark, 'assignment')}/assigned_quakes",
    )
    return stored.select("record_id", "il_adi", "method", "distance_deg")


def quakes_within_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each geolocated report to the districts that strictly contain it, keeping unmatched reports."""
    return assign_districts(
        load(spark, data_dir, "quakes"), load(spark, data_dir, "districts")
    )


def provinces_near_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List potentially affected provinces within 0.5 degrees of each report of magnitude 5 or more."""
    moderate_quakes = load(spark, data_dir, "quakes").where(
        study.magnitude_between(study.MODERATE_MAGNITUDE)
    )
    nearby_provinces = build_province_layer(
        load(spark, data_dir, "provinces")
    ).within_reach(moderate_quakes, "record_id", SHAKING_RADIUS_DEG)
    return nearby_provinces.withColumn(
        "provinces_reached",
        count("*").over(Window.partitionBy("record_id")).cast("int"),
    )
