"""Data quality checks for the boundary layer used in hazard scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tremorgrid.execution import run_concurrently, materialize, new_scratch_path
from tremorgrid.operators.adjacency import find_adjacent_shapes
from tremorgrid.operators.polygons import HAS_COORDINATES, PolygonLayer
from tremorgrid.reporting import quarantine_findings
from tremorgrid.sources.tables import load

# Lengths and areas below this threshold are treated as floating-point error.
OVERLAP_TOLERANCE = 1e-8


def audit_borders(provinces: DataFrame, quakes: DataFrame) -> DataFrame:
    """Return adjacent or overlapping province pairs with border length, overlap area and shared report count."""
    adjacent_pairs, assigned = run_concurrently(
        provinces.sparkSession,
        lambda: materialize(find_adjacent_shapes(provinces, "il")),
        lambda: PolygonLayer(provinces, key="il", label="il").with_containing(
            quakes.where(HAS_COORDINATES)
        ),
    )
    multi_match_counts = (
        assigned.where("size(containing) > 1").groupBy("containing").count()
    )
    pairs = multi_match_counts.selectExpr("*", "explode(containing) AS a").selectExpr(
        "*", "explode(containing) AS b"
    )
    double_counted = (
        pairs.where("a < b").groupBy("a", "b").agg(F.sum("count").alias("reports"))
    )
    return adjacent_pairs.join(double_counted, ["a", "b"], "left").selectExpr(
        "a AS il_a",
        "b AS il_b",
        f"if(shared_length < {OVERLAP_TOLERANCE}, 0, shared_length) AS shared_border_deg",
        f"if(overlap_area < {OVERLAP_TOLERANCE}, 0, overlap_area) AS overlap_deg2",
        "coalesce(reports, 0) AS double_counted",
    )


def province_border_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List adjacent or overlapping provinces, and warn about overlaps and the reports they double-count."""
    pairs = materialize(
        audit_borders(
            load(spark, data_dir, "provinces"), load(spark, data_dir, "quakes")
        )
    )
    path = f"{output_dir or new_scratch_path(spark, 'borders')}/overlaps"
    quarantine_findings(
        "pairs of provinces overlap",
        pairs.where("overlap_deg2 > 0"),
        path,
        desc("overlap_deg2"),
    )
    return pairs
