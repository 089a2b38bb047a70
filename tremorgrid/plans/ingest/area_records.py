"""Load population, building stock and insurance records from JSON into typed tables for downstream queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from tremorgrid.execution import run_concurrently, stored
from tremorgrid.operators.joins import union_all
from tremorgrid.plans import Published
from tremorgrid.reporting import log, quarantine_findings
from tremorgrid.sources import files, json_records, schemas
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import (
    AREA_KEY_MAPPINGS,
    read_documents,
    table_path,
    with_area_id,
)


def load_area_documents(
    spark: SparkSession, documents: Mapping[str, DataFrame], output_dir: str
) -> Published:
    """Parse the JSON ``body`` of each area table's documents, publish the tables and return their stored contents.

    ``<name>.parquet`` contains the table's columns, the documents' other columns, and a per-record count of
    ``unreadable`` values. A table is left unchanged if its documents yield no records. The job also writes:

    * ``quarantine``: every unparseable document or entry, with its rejection reason and raw text;
    * ``unreadable_values``: every value that was coerced to null, with its record and column;
    * ``load_report``: each table's record, unreadable-value and quarantine counts, and whether it was overwritten.

    The result combines the table rows (``status`` 'loaded') with the quarantine rows (``status`` 'quarantined').
    """

    def parse(name: str) -> DataFrame:
        return stored(
            json_records.parse_records(
                documents[name], schemas.TABLE_SCHEMAS[name], AREA_KEY_MAPPINGS[name]
            )
        )

    def union_across_tables(transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return union_all(
            _with_source_table(transform(df), name) for name, df in parsed.items()
        )

    def write_findings(description: str, findings: DataFrame, table: str) -> None:
        quarantine_findings(
            description, findings, f"{output_dir}/{table}", "source_table", "record_no"
        )

    parsed = dict(
        zip(
            documents,
            run_concurrently(spark, *[partial(parse, name) for name in documents]),
        )
    )
    report, *_ = run_concurrently(
        spark,
        lambda: write_table(
            union_across_tables(_build_load_summary), f"{output_dir}/load_report"
        ).collect(),
        lambda: write_findings(
            "documents or entries are unreadable",
            union_across_tables(json_records.rejects),
            "quarantine",
        ),
        lambda: write_findings(
            "values are unreadable",
            union_across_tables(json_records.unreadable_values),
            "unreadable_values",
        ),
    )
    for *counts, replaced in sorted(report):
        log.info(
            "%s: %d records loaded, %d unreadable values, %d documents and %d entries quarantined.",
            *counts,
        )
        if not replaced:
            log.warning(
                "%s has no readable record, so its table stays as it was.", counts[0]
            )
    written_tables = tuple(sorted(row.source_table for row in report if row.replaced))
    run_concurrently(
        spark,
        *[
            partial(
                write_table,
                _select_typed_records(parsed[name]),
                table_path(output_dir, name),
            )
            for name in written_tables
        ],
    )
    return Published(_read_published_tables(spark, output_dir, parsed), written_tables)


def run_area_load(
    spark: SparkSession,
    population_path: str,
    building_stock_path: str,
    insurance_path: str,
    output_dir: str,
) -> Published:
    """Load the three area datasets from JSON into typed tables, quarantining unparseable input.

    Each path holds JSON files, JSON Lines, or a Parquet table with the documents in ``body``.
    """
    paths = {
        "population": population_path,
        "building_stock": building_stock_path,
        "insurance": insurance_path,
    }
    return load_area_documents(
        spark,
        {name: read_documents(spark, path) for name, path in paths.items()},
        output_dir,
    )


def _with_source_table(df: DataFrame, name: str) -> DataFrame:
    return df.select(lit(name).alias("source_table"), "*")


def _select_typed_records(parsed: DataFrame) -> DataFrame:
    records = with_area_id(json_records.records(parsed))
    value_columns = records.drop("origin", "record_no", "unreadable").columns
    return records.select(
        *value_columns, "origin.*", size("unreadable").alias("unreadable")
    )


def _build_load_summary(parsed: DataFrame) -> DataFrame:
    counts = parsed.selectExpr(
        "count_if(reason IS NULL) AS records",
        "coalesce(sum(size(unreadable)), 0) AS unreadable_values",
        "count_if(record_no IS NULL) AS quarantined_documents",
        "count_if(reason IS NOT NULL AND record_no IS NOT NULL) AS quarantined_entries",
    )
    return counts.withColumn("replaced", col("records") > 0)


def _read_published_tables(
    spark: SparkSession, output_dir: str, parsed: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the published tables with the quarantine table. A table that has never been written is treated as empty."""

    def read_or_empty(name: str) -> DataFrame:
        typed_records = _select_typed_records(parsed[name])
        path = table_path(output_dir, name)
        df = (
            spark.read.schema(typed_records.schema).parquet(path)
            if files.exists(spark, path)
            else typed_records.limit(0)
        )
        return _with_source_table(df, name).withColumn("status", lit("loaded"))

    quarantine = spark.read.parquet(f"{output_dir}/quarantine").drop(
        "record_no", "reason", "body"
    )
    combined = union_all(
        [
            quarantine.withColumn("status", lit("quarantined")),
            *map(read_or_empty, parsed),
        ]
    )
    return combined.select(*combined.drop("unreadable").columns, "unreadable")
