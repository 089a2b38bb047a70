"""Read features from GeoJSON files in parallel.

A feature sequence (RFC 8142, with or without record separators) is splittable at any line. A large feature collection
is split at feature boundaries by :mod:`json_splits`, regardless of its formatting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    explode_outer,
    expr,
    last,
    lit,
    posexplode_outer,
)

from tremorgrid.execution import stored
from tremorgrid.functions.text import parse_json_strict
from tremorgrid.operators.joins import Lookup
from tremorgrid.sources.json_splits import (
    has_large_files,
    split_large_files,
    read_small_files,
)
from tremorgrid.sources.text_files import read_numbered_lines

_FEATURE_SCHEMA = "struct<properties: map<string, string>, geometry: string>"
_COLLECTION_SCHEMA = f"struct<features: array<{_FEATURE_SCHEMA}>>"
_PART_SCHEMA = (
    f"struct<_continued: array<{_FEATURE_SCHEMA}>, features: array<{_FEATURE_SCHEMA}>>"
)
_TRIMMED_LINE_SQL = r"btrim(body, ' \t\r,\u001e')"


def sequence_features(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file``, ``feature_no`` and ``feature`` for each non-blank line of a feature sequence.

    If a line is not a complete object, ``feature`` is null and ``body`` holds its text. Other features are unaffected.
    """
    lines = read_numbered_lines(spark, path, f"{_TRIMMED_LINE_SQL} <> ''")
    parsed_df = lines.withColumn(
        "feature",
        explode_outer(array(parse_json_strict(_TRIMMED_LINE_SQL, _FEATURE_SCHEMA))),
    )
    return parsed_df.selectExpr(
        "file", "line_no AS feature_no", "feature", "nvl2(feature, NULL, body) AS body"
    )


def collection_features(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`sequence_features`, for collections. A file with no features yields one row with only ``file`` set."""
    features = _extract_features_from_files(read_small_files(spark, path))
    if has_large_files(spark, path):
        features = features.union(
            _extract_features_from_parts(
                split_large_files(spark, path, depth=2, before_objects=True)
            )
        )
    return features


def _extract_features_from_parts(parts: DataFrame) -> DataFrame:
    """Extract features from collections that were split mid-array. A file with a malformed part yields no features.

    A collection may contain other object arrays, such as links, and a part alone does not show which one it continues.
    It is therefore parsed under a placeholder key, which resolves to the last array opened by the preceding parts.
    """
    body_sql = """concat(if(part_no = 0, '', '{"_continued": ['), text, if(is_last, '', ']}'))"""
    parsed_df = parts.withColumn(
        "lists", explode_outer(array(parse_json_strict(body_sql, _PART_SCHEMA)))
    ).selectExpr(
        "file",
        "part_no",
        "coalesce(lists._continued, array()) AS continued",
        "coalesce(lists.features, array()) AS opened",
        "lists IS NOT NULL AS is_intact",
        f"nullif(try_element_at(json_object_keys({body_sql}), -1), '_continued') AS last_list",
    )
    parsed_df = stored(
        parsed_df.selectExpr(
            "*", "size(continued) AS n_continued", "size(opened) AS n_opened"
        )
    )
    resolved_df = Lookup.of(_resolve_part_offsets(parsed_df)).join(
        parsed_df, ["file", "part_no"]
    )
    features_sql = "CASE WHEN NOT is_usable THEN NULL WHEN continues THEN concat(continued, opened) ELSE opened END"
    exploded_df = resolved_df.selectExpr(
        "file", "earlier", f"posexplode_outer({features_sql})"
    )
    return exploded_df.selectExpr(
        "file", "earlier + pos AS feature_no", "col AS feature", "string(NULL) AS body"
    )


def _resolve_part_offsets(parsed_df: DataFrame) -> DataFrame:
    """Return the non-empty parts with their feature offsets (``earlier``). Unusable files keep only their first part."""
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("part_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        parsed_df.withColumn(
            "continues",
            last("last_list", ignorenulls=True).over(preceding_window) == "features",
        )
        .withColumn("features", expr("if(continues, n_continued, 0) + n_opened"))
        .withColumn(
            "earlier", coalesce(F.sum("features").over(preceding_window), lit(0))
        )
        .withColumn(
            "is_usable",
            bool_and("is_intact").over(file_window)
            & (F.sum("features").over(file_window) > 0),
        )
        .where("if(is_usable, features > 0, part_no = 0)")
        .select("file", "part_no", "continues", "earlier", "is_usable")
    )


def _extract_features_from_files(collections: DataFrame) -> DataFrame:
    features = parse_json_strict(r"ltrim('﻿', body)", _COLLECTION_SCHEMA)["features"]
    exploded_df = collections.select("file", posexplode_outer(features))
    return exploded_df.selectExpr(
        "file", "bigint(pos) AS feature_no", "col AS feature", "string(NULL) AS body"
    )
