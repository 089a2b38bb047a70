"""Load the district boundary layer from GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorgrid.execution import run_concurrently, materialize, new_scratch_path
from tremorgrid.functions.planar import ring_area_sql
from tremorgrid.functions.text import trim_whitespace
from tremorgrid.sources.boundaries import with_polygons
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import load


def parse_districts(districts: DataFrame) -> DataFrame:
    """Parse each district into trimmed ``il`` and ``ilce`` names and either polygon ``parts`` or a validation ``problem``."""
    trimmed = districts.select(
        "district_id",
        trim_whitespace("name_1").alias("il"),
        trim_whitespace("name_2").alias("ilce"),
        "geojson",
    )
    return materialize(with_polygons(trimmed))


def select_valid_shapes(parsed: DataFrame) -> DataFrame:
    """Select the names and ``rings`` of valid districts, in the same format as the province layer."""
    return parsed.where("problem IS NULL").selectExpr(
        "district_id", "il", "ilce", "flatten(parts) AS rings"
    )


def describe_districts(parsed: DataFrame) -> DataFrame:
    """Report each district's validity, size, bounding box and area. A polygon's first ring is its exterior; the rest are holes."""
    signed_areas = f"transform(parts, part -> transform(part, (ring, n) -> if(n = 0, 1, -1) * {ring_area_sql('ring')}))"
    return parsed.selectExpr("*", "flatten(flatten(parts)) AS positions").selectExpr(
        "district_id",
        "il",
        "ilce",
        "problem IS NULL AS valid",
        "array_size(parts) AS polygons",
        "array_size(flatten(parts)) AS rings",
        "array_size(positions) AS vertices",
        *[
            f"array_{bound}(positions.{axis}) AS {bound}_{axis}"
            for axis in "xy"
            for bound in ("min", "max")
        ],
        f"aggregate(flatten({signed_areas}), 0D, (total, area) -> total + area) AS area_deg2",
    )


def district_layer_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and measure the district layer, writing valid shapes and quarantining invalid ones with a reason."""
    output_dir = output_dir or new_scratch_path(spark, "districts")
    parsed = parse_districts(load(spark, data_dir, "districts"))
    invalid = (
        parsed.where("problem IS NOT NULL")
        .drop("parts")
        .withColumnRenamed("problem", "reason")
    )
    run_concurrently(
        spark,
        lambda: write_table(select_valid_shapes(parsed), f"{output_dir}/shapes"),
        lambda: write_table(invalid, f"{output_dir}/invalid"),
    )
    return describe_districts(parsed)
