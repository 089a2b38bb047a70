"""Import and export the catalogue as CSV for use with other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr, inline

from tremorgrid.execution import new_scratch_path, spread, stored
from tremorgrid.operators.joins import Lookup, union_all
from tremorgrid.reporting import quarantine_findings
from tremorgrid.sources import schemas
from tremorgrid.sources.csv_files import (
    is_missing,
    parse_csv_bodies,
    read_csv,
    split_csv_bodies,
    with_typed_columns,
)
from tremorgrid.sources.sinks import write_csv, write_table
from tremorgrid.sources.tables import load


def parse_exports(catalog_files: DataFrame) -> DataFrame:
    """Parse all primary files, plus any fallback files with no primary file of the same name."""
    primary_names = Lookup.of(
        catalog_files.where("folder = 'primary'").select("file_name").distinct()
    )
    fallback_files = primary_names.join(
        catalog_files.where("folder = 'fallback'"), ["file_name"], "left_anti"
    )
    selected_files = spread(catalog_files.where("folder = 'primary'")).unionByName(
        fallback_files
    )
    return parse_csv_bodies(
        selected_files.select("file_id", "body"), schemas.REPORT_SCHEMA
    )


def validate_records(catalog_files: DataFrame) -> DataFrame:
    """Parse all records as the jobs do, returning ``tarih`` and the ``ragged``, ``missing`` and ``unreadable`` checks."""
    checked_columns = ("tarih", *schemas.NUMERIC_COLUMNS)
    raw_records = split_csv_bodies(
        spread(catalog_files.select("file_id", "body")), checked_columns
    )
    with_missing_count = raw_records.withColumn(
        "missing", sum(is_missing(name).cast("int") for name in checked_columns)
    )
    return with_typed_columns(with_missing_count, schemas.REPORT_SCHEMA).drop(
        *schemas.NUMERIC_COLUMNS
    )


def audit_files(catalog_files: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate :func:`validate_records` output into each file's error counts and time range, truncated to seconds."""
    bad_time = "int(array_contains(unreadable.column_name, 'tarih'))"
    return (
        union_all([catalog_files.select("file_id"), records])
        .groupBy("file_id")
        .agg(
            expr("count(ragged) AS records"),
            expr("count_if(ragged) AS ragged"),
            expr("coalesce(sum(missing), 0) AS missing_values"),
            expr(f"coalesce(sum({bad_time}), 0) AS bad_times"),
            expr(f"coalesce(sum(size(unreadable) - {bad_time}), 0) AS bad_numbers"),
            expr("date_trunc('second', min(tarih)) AS first_tarih"),
            expr("date_trunc('second', max(tarih)) AS last_tarih"),
        )
    )


def export_catalog(quakes: DataFrame, path: str) -> DataFrame:
    """Write the catalogue as CSV sorted by time (nulls last), then read it back and return the result."""
    reports = quakes.select("record_id", *schemas.REPORT_COLUMNS)
    write_csv(reports.orderBy(asc_nulls_last("tarih"), "record_id"), path)
    return read_csv(
        quakes.sparkSession, path, f"record_id bigint, {schemas.REPORT_SCHEMA}"
    )


def catalog_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load earlier CSV exports into one typed table, using a fallback copy only when the primary file is missing."""
    records = parse_exports(load(spark, data_dir, "catalog_files"))
    return write_table(
        records, f"{output_dir or new_scratch_path(spark, 'csv-load')}/records"
    )


def catalog_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each CSV export's time range and error counts, and quarantine unparseable timestamps and numbers."""
    catalog_files = load(spark, data_dir, "catalog_files")
    records = stored(validate_records(catalog_files))
    path = f"{output_dir or new_scratch_path(spark, 'csv-audit')}/unreadable_values"
    quarantine_findings(
        "values are unreadable",
        records.select("file_id", inline("unreadable")),
        path,
        "file_id",
    )
    return audit_files(catalog_files, records)


def catalog_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full catalogue as time-ordered CSV and read it back to show that the round trip is lossless."""
    return export_catalog(
        load(spark, data_dir, "quakes"),
        f"{output_dir or new_scratch_path(spark, 'export')}/catalog",
    )
