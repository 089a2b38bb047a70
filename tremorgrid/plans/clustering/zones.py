"""Seismic zones derived from earthquake locations rather than administrative boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr

from tremorgrid import study
from tremorgrid.execution import materialize, new_scratch_path, stored
from tremorgrid.operators.components import connected_components
from tremorgrid.operators.kmeans import fit_centres, with_nearest_centre
from tremorgrid.plans.hazard.maps import aggregate_by_cell
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import load

# Hotspot cell thresholds: a minimum report count, and a minimum multiple of the mean count of non-empty cells.
HOT_REPORTS, HOT_MULTIPLE = 3, 2
SOURCE_ZONES = 20

# A cell's id is cell_x * 1000 + cell_y. These offsets give the cell itself and its four neighbours with higher ids.
_NEIGHBOUR_OFFSETS = (0, 1, 999, 1000, 1001)


def find_hotspots(quakes: DataFrame) -> DataFrame:
    """Return one row per connected component of 0.1-degree hotspot cells that share a side or a corner."""
    cells = materialize(
        aggregate_by_cell(quakes).selectExpr("*", "cell_x * 1000 + cell_y AS node")
    )
    mean_count = cells.agg(avg("sayi")).scalar()
    hot_cells = cells.where(
        (col("sayi") >= HOT_REPORTS) & (col("sayi") >= HOT_MULTIPLE * mean_count)
    )
    edges = hot_cells.selectExpr(
        "node AS a", f"explode(array{_NEIGHBOUR_OFFSETS}) AS step"
    ).selectExpr("a", "a + step AS b")
    zones = connected_components(
        edges.join(hot_cells.selectExpr("node AS b"), "b", "left_semi")
    )
    return (
        hot_cells.join(zones, "node")
        .groupBy(expr("int(component) AS zone_id"))
        .agg(
            expr("int(count(*)) AS cells"),
            expr("sum(sayi) AS sayi"),
            expr("max(max_buyukluk) AS max_buyukluk"),
            expr("sum(boylam_sum) / sum(sayi) AS centre_boylam"),
            expr("sum(enlem_sum) / sum(sayi) AS centre_enlem"),
        )
    )


def with_source_zone(quakes: DataFrame, num_zones: int = SOURCE_ZONES) -> DataFrame:
    """Cluster the epicentres with k-means, and return the study reports with their zone number and centroid."""
    reports = stored(
        study.filter_study_reports(quakes).select(
            "record_id", "buyukluk", "boylam", "enlem"
        )
    )
    centres = fit_centres(reports, num_zones, study.REGION)
    return with_nearest_centre(reports, centres).withColumnRenamed("cluster", "zone_no")


def seismic_hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous zones where earthquake density is well above average."""
    return find_hotspots(load(spark, data_dir, "quakes"))


def seismic_source_zones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the epicentres into twenty compact rating zones, write each report's zone and summarise the zones."""
    path = f"{output_dir or new_scratch_path(spark, 'zones')}/report_zones"
    report_zones = write_table(with_source_zone(load(spark, data_dir, "quakes")), path)
    return report_zones.groupBy("zone_no", "centre_boylam", "centre_enlem").agg(
        expr("count(*) AS sayi"),
        expr("max(buyukluk) AS max_buyukluk"),
        expr("sum(squared_error) AS squared_error"),
    )
