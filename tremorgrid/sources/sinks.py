"""Write output tables. Each table is a directory of files that is overwritten on every write."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id

from tremorgrid.execution import run_concurrently, materialize
from tremorgrid.functions.numbers import nullify_non_finite
from tremorgrid.sources import files
from tremorgrid.sources.csv_files import CSV_OPTIONS

_STALE = "_STALE"


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, so downstream steps do not recompute it."""
    _overwrite_writer(frame, path).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_csv(frame: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header. Reading them in file name order preserves the DataFrame's sort order.

    Timestamps are in UTC with second precision. Nulls, NaN, infinities and empty strings become empty fields.
    """
    writer = _overwrite_writer(nullify_non_finite(frame), path)
    writer.options(
        **CSV_OPTIONS,
        emptyValue="",
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd HH:mm:ss",
    ).csv(path)


def publish_csv(
    frame: DataFrame, order_by: Sequence[Column | str], *paths: str
) -> DataFrame:
    """Sort a table once, write it as CSV to each path, and return the sorted rows for downstream reports."""
    # Break ties by source partition ID so that a heavily skewed sort key can span several tasks.
    with_partition_id = frame.withColumn("_origin", spark_partition_id())
    sorted_rows = materialize(
        with_partition_id.orderBy(*order_by, "_origin").drop("_origin")
    )
    run_concurrently(
        frame.sparkSession,
        *[partial(write_csv, sorted_rows, path) for path in dict.fromkeys(paths)],
    )
    return sorted_rows


def mark_stale(spark: SparkSession, path: str) -> bool:
    """Mark the table at ``path`` as stale until its next write, and return whether the table exists."""
    is_table = files.is_folder(spark, path) and files.is_table_or_empty(spark, path)
    if is_table:
        files.touch(spark, f"{path}/{_STALE}")
    return is_table


def is_stale(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`mark_stale` has marked this table."""
    return files.is_folder(spark, path) and files.exists(spark, f"{path}/{_STALE}")


def _overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    if not files.is_table_or_empty(frame.sparkSession, path):
        raise FileExistsError(
            f"{path} holds something other than an earlier table, so it is left alone."
        )
    return frame.write.mode("overwrite")
