"""Parse GeoJSON polygons. Coordinates are assumed to be EPSG:4326 and are not reprojected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit, try_element_at

from tremorgrid.functions.numbers import is_finite_sql
from tremorgrid.functions.text import parse_json_strict, trim_whitespace

_GEOMETRY_ERROR_SQL = f"""CASE
    WHEN nullif(trim(geojson), '') IS NULL THEN 'missing'
    WHEN geometry IS NULL THEN 'malformed'
    WHEN (geometry.type IN ('Polygon', 'MultiPolygon')) IS NOT TRUE THEN 'not_a_polygon'
    WHEN forall(flatten(flatten(parts)), v -> {is_finite_sql("v.x")} AND {is_finite_sql("v.y")}) IS NOT TRUE
        THEN 'bad_coordinates'
    WHEN size(flatten(parts)) = 0 THEN 'no_rings'
    WHEN exists(flatten(parts), ring -> size(ring) < 4) THEN 'short_ring'
    WHEN exists(flatten(parts), ring -> ring[0] <> element_at(ring, -1)) THEN 'open_ring'
END"""


def with_polygons(features: DataFrame) -> DataFrame:
    """Parse the Polygon or MultiPolygon in ``geojson``.

    Adds ``parts``, the polygons as arrays of rings of ``x``, ``y`` vertices, and ``problem``, the validation error for
    an invalid geometry. Exactly one of the two is null.
    """
    return _parse_geometry(features).withColumn(
        "parts", expr("if(problem IS NULL, parts, NULL)")
    )


def parse_province_features(raw_features: DataFrame, name_property: str) -> DataFrame:
    """Return ``file``, ``feature_no``, ``il``, ``rings`` and ``reason`` for features read by :mod:`feature_files`.

    Open rings and incomplete vertices are accepted, because the spatial joins close the former and skip the latter.
    ``reason`` is set if a feature is unparseable, has no name or has no ring with at least three valid vertices, in
    which case ``geojson`` retains its raw text. An unparseable file counts as one feature.
    """
    named_df = raw_features.withColumn(
        "il", try_element_at("feature.properties", lit(name_property))
    )
    geojson = expr("coalesce(feature.geometry, body) AS geojson")
    is_valid_ring = f"ring -> size(filter(ring, v -> {is_finite_sql('v.x')} AND {is_finite_sql('v.y')})) >= 3"
    features = named_df.select(
        "file", "feature_no", trim_whitespace("il").alias("il"), geojson
    )
    validated_df = _parse_geometry(features).selectExpr(
        *features.columns,
        f"filter(flatten(array_compact(parts)), {is_valid_ring}) AS rings",
        """CASE
            WHEN feature_no IS NULL THEN 'no_features'
            WHEN problem = 'not_a_polygon' OR (size(rings) > 0) IS NOT TRUE THEN problem
            WHEN nullif(il, '') IS NULL THEN 'no_name'
        END AS reason""",
    )
    return validated_df.withColumn("geojson", expr("nvl2(reason, geojson, NULL)"))


def merge_province_features(features: DataFrame) -> DataFrame:
    """Merge the valid features from :func:`parse_province_features` by province name into ``il`` and ``rings``."""
    # Deduplicate repeated features, or their rings would cancel each other out.
    distinct_parts = expr("flatten(sort_array(collect_set(rings))) AS rings")
    return features.where("reason IS NULL").groupBy("il").agg(distinct_parts)


def _parse_geometry(features: DataFrame) -> DataFrame:
    multipolygon_sql = "if(geometry.type = 'Polygon', concat('[', geometry.coordinates, ']'), geometry.coordinates)"
    vertex_sql = "position -> struct(get(position, 0) AS x, get(position, 1) AS y)"
    return (
        features.withColumn(
            "geometry",
            parse_json_strict("geojson", "struct<type: string, coordinates: string>"),
        )
        .withColumn(
            "parts",
            parse_json_strict(multipolygon_sql, "array<array<array<array<double>>>>"),
        )
        .withColumn(
            "parts",
            expr(
                f"transform(parts, part -> transform(part, ring -> transform(ring, {vertex_sql})))"
            ),
        )
        .withColumn("problem", explode(array(expr(_GEOMETRY_ERROR_SQL))))
        .drop("geometry")
    )
