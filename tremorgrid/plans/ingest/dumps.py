"""Bulk load full catalogues that other systems export as a few very large CSV files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

from tremorgrid.execution import run_concurrently, stored
from tremorgrid.plans import Published
from tremorgrid.reporting import quarantine_findings
from tremorgrid.sources import schemas
from tremorgrid.sources.csv_files import read_csv_records, with_typed_columns
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import UnreadableInputError, table_path

_RECORD_KEY_COLUMNS = ("file", "record_no")


def run_dump_load(spark: SparkSession, dump_path: str, output_dir: str) -> Published:
    """Load catalogue CSV dumps into ``quakes.parquet``. Supports files of any size and multiline place names.

    Every record becomes a row, with nulls for columns missing from its file. ``unreadable_values`` and
    ``ragged_records`` list data quality issues by file and record number. A dump with no records or none of the
    catalogue's columns raises ``UnreadableInputError`` without overwriting any output.
    """
    schema = StructType.fromDDL(schemas.QUAKES_SCHEMA)
    raw_records = read_csv_records(spark, dump_path, schema.names)
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in raw_records.columns
    }
    records = stored(
        with_typed_columns(raw_records, schemas.QUAKES_SCHEMA).withColumns(
            missing_columns
        )
    )
    if len(missing_columns) == len(schema) or records.isEmpty():
        raise UnreadableInputError(f"{dump_path} has no record of the catalogue.")

    unreadable = records.select(*_RECORD_KEY_COLUMNS, inline("unreadable"))
    ragged = records.where("ragged").select(*_RECORD_KEY_COLUMNS)
    quakes, *_ = run_concurrently(
        spark,
        lambda: write_table(
            records.select(*schema.names), table_path(output_dir, "quakes")
        ),
        lambda: quarantine_findings(
            "values are unreadable",
            unreadable,
            f"{output_dir}/unreadable_values",
            *_RECORD_KEY_COLUMNS,
        ),
        lambda: quarantine_findings(
            "records do not fit their header",
            ragged,
            f"{output_dir}/ragged_records",
            *_RECORD_KEY_COLUMNS,
        ),
    )
    return Published(quakes, ("quakes",))
