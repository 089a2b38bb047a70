"""Read input tables from Parquet, CSV, or landed JSON and GeoJSON files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, xxhash64

from tremorgrid.execution import materialize, new_scratch_path, spread, stored
from tremorgrid.reporting import log, quarantine_findings
from tremorgrid.sources import files, json_records, schemas
from tremorgrid.sources.boundaries import (
    parse_province_features,
    merge_province_features,
)
from tremorgrid.sources.csv_files import read_csv_text, with_typed_columns
from tremorgrid.sources.feature_files import collection_features, sequence_features
from tremorgrid.sources.json_records import KeyMapping
from tremorgrid.sources.json_splits import read_table_documents
from tremorgrid.sources.sinks import is_stale
from tremorgrid.sources.text_files import read_numbered_lines

# Area tables may be keyed by area ID or province name. Population may also be a single numeric value per key.
AREA_KEY_MAPPINGS = {
    "population": KeyMapping("area_id", "il", "nufus_2023"),
    "building_stock": KeyMapping("area_id", "il"),
    "insurance": KeyMapping("area_id", "il"),
}

_EXTENSION_PATTERN = r"(?P<parquet>(?:geo)?parquet)|(?P<csv>csv)|(?P<json>(?:geo)?json)|(?P<json_lines>jsonl|ndjson|geojson[ls])"
_FILE_FORMAT_RE = re.compile(
    rf"\.(?:{_EXTENSION_PATTERN})(?:\.gz|\.bz2)?/?$", re.IGNORECASE
)


class UnreadableInputError(ValueError):
    """Raised when an input has no valid records. Jobs read their inputs first, so published tables are unchanged."""


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table from the data directory using its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: str,
    quarantine_path: str | None = None,
    key_mapping: KeyMapping = KeyMapping(),
) -> DataFrame:
    """Read a file or directory of Parquet, CSV with a header, or JSON in a layout supported by :mod:`json_records`.

    Text formats are parsed once and persisted as Parquet. Unparseable values and stale tables are logged as warnings.
    Rejected JSON is written to ``quarantine_path``, which defaults to a path in the shared scratch directory. JSON
    with no valid records raises :class:`UnreadableInputError`.
    """
    if is_stale(spark, path):
        log.warning("%s is stale: the latest run of its job had no rows for it.", path)
    file_format = detect_file_format(spark, path)
    if file_format == "parquet":
        return spark.read.schema(schema).parquet(path)
    if file_format == "csv":
        rows = stored(with_typed_columns(read_csv_text(spark, path, schema), schema))
    else:
        parsed = stored(
            json_records.parse_records(read_documents(spark, path), schema, key_mapping)
        )
        quarantine_path = quarantine_path or new_scratch_path(spark, "quarantine")
        quarantine_findings(
            f"parts of {path} are unreadable",
            json_records.rejects(parsed),
            quarantine_path,
            "file",
            "record_no",
        )
        rows = json_records.records(parsed).drop("origin", "record_no")
        if rows.isEmpty():
            raise UnreadableInputError(f"{path} has no readable record.")
    cast_failures = (
        rows.select(inline("unreadable"))
        .groupBy("column_name")
        .agg(F.count("*"), F.min("value"))
    )
    for column, count, example in sorted(cast_failures.collect()):
        log.warning(
            "%d values of %s in %s are unreadable, such as %r.",
            count,
            column,
            path,
            example,
        )
    return rows.drop("unreadable")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON documents as ``body`` plus identifying columns, one per file, file part, line or Parquet row."""
    file_format = detect_file_format(spark, path)
    if file_format == "parquet":
        return spread(spark.read.parquet(path))
    return (
        read_numbered_lines(spark, path, r"body RLIKE r'\S'")
        if file_format == "json_lines"
        else read_table_documents(spark, path)
    )


def read_areas(
    spark: SparkSession, path: str, table_name: str, quarantine_dir: str
) -> DataFrame:
    """Read the named area table with :func:`read_table` and fill in missing IDs with :func:`with_area_id`."""
    return with_area_id(
        read_table(
            spark,
            path,
            schemas.TABLE_SCHEMAS[table_name],
            f"{quarantine_dir}/{table_name}",
            AREA_KEY_MAPPINGS[table_name],
        )
    )


def with_area_id(areas: DataFrame) -> DataFrame:
    """Default ``area_id`` to a hash of ``il``, since province-level tables may omit it."""
    existing_id = col("area_id") if "area_id" in areas.columns else lit(None)
    return areas.select(
        coalesce(existing_id, xxhash64("il")).alias("area_id"),
        *areas.drop("area_id").columns,
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed API responses from a table, or from one JSON file per response."""
    if detect_file_format(spark, path) != "json":
        return read_table(spark, path, schemas.RESPONSES_SCHEMA)
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("response_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )


def read_provinces(
    spark: SparkSession,
    path: str,
    name_property: str = "NAME_1",
    unusable_path: str | None = None,
) -> DataFrame:
    """Read province boundaries from a table of names and rings, or from GeoJSON in EPSG:4326.

    GeoJSON may contain feature collections or one feature per line. Invalid features trigger a warning and are written
    to ``unusable_path``, which defaults to a path in the shared scratch directory. Raises
    :class:`UnreadableInputError` if no feature yields a province.
    """
    feature_reader = {"json": collection_features, "json_lines": sequence_features}.get(
        detect_file_format(spark, path)
    )
    if feature_reader is None:
        return read_table(spark, path, schemas.PROVINCES_SCHEMA)
    features = materialize(
        parse_province_features(feature_reader(spark, path), name_property)
    )
    invalid_features = features.where("reason IS NOT NULL").drop("rings")
    unusable_path = unusable_path or new_scratch_path(spark, "features")
    quarantine_findings(
        "boundary features are unusable",
        invalid_features,
        unusable_path,
        "file",
        "feature_no",
    )
    provinces = materialize(merge_province_features(features))
    if provinces.isEmpty():
        raise UnreadableInputError(f"{path} has no usable feature.")
    return provinces


def detect_file_format(spark: SparkSession, path: str) -> str:
    """Infer 'parquet' (the default), 'csv', 'json' or 'json_lines' from the extension of the path or a file in it."""
    extension_match = _FILE_FORMAT_RE.search(path) or _FILE_FORMAT_RE.search(
        files.first_file_name(spark, path) or ""
    )
    return extension_match.lastgroup if extension_match else "parquet"
