"""Read text files with source metadata, so errors can be traced to a file and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from tremorgrid.execution import stored
from tremorgrid.operators.joins import Lookup


def read_whole_files(spark: SparkSession, path: str, max_bytes: int) -> DataFrame:
    """Read files of up to ``max_bytes`` as ``file`` and ``body``, including empty files, which Spark's reader skips."""
    contents = spark.read.text(path, wholetext=True)
    small_files = contents.where(col("_metadata.file_size") <= max_bytes)
    non_empty_files = small_files.selectExpr(
        "_metadata.file_path AS file", "value AS body"
    )
    # For URIs without a host, inputFiles() uses three slashes after the scheme, while the reader uses one.
    all_paths = spark.createDataFrame(
        [(uri.replace(":///", ":/", 1),) for uri in contents.inputFiles()],
        "file string",
    )
    non_empty_paths = (
        spark.read.format("binaryFile")
        .load(path)
        .where("length > 0")
        .selectExpr("_metadata.file_path AS file")
    )
    return non_empty_files.union(
        all_paths.join(non_empty_paths, "file", "left_anti").withColumn("body", lit(""))
    )


def read_lines_with_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``file`` and ``body``, with their input ``split`` and a ``serial`` that increases within it."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS body",
    )


def read_numbered_lines(spark: SparkSession, path: str, condition: str) -> DataFrame:
    """Return ``file``, ``body`` and ``line_no`` for lines matching a SQL condition, numbering matches from 0 per file."""
    return with_line_numbers(read_lines_with_splits(spark, path).where(condition))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``split`` and ``serial`` with ``line_no`` in rows from :func:`read_lines_with_splits`.

    The rows may be filtered, but must still be in their original order. To avoid shuffling the lines, each is numbered
    within its split and offset by the row counts of the preceding splits.
    """
    lines = stored(lines.withColumn("serial", monotonically_increasing_id()))
    split_stats = lines.groupBy("file", "split").agg(
        expr("count(*) AS size"), expr("min(serial) AS first")
    )
    offset = F.sum("size").over(Window.partitionBy("file").orderBy("split")) - expr(
        "size + first"
    )
    with_offsets = Lookup.of(
        split_stats.select("file", "split", offset.alias("shift"))
    ).join(lines, ["file", "split"])
    return with_offsets.withColumn("line_no", expr("serial + shift")).drop(
        "split", "serial", "shift"
    )
