"""Persist grid indexes across runs, since borders change far less often than new points arrive."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tremorgrid.operators.grid import Grid
from tremorgrid.operators.joins import Lookup
from tremorgrid.sources import files

GridIndex = tuple[Grid, Lookup]
_COMMITTED = "_COMMITTED"


def read_or_build(
    spark: SparkSession, index_dir: str, build_index: Callable[[], GridIndex]
) -> GridIndex:
    """Read a committed index from ``index_dir``, or build and write one if none exists.

    Each attempt writes to its own subdirectory and is ignored until it has a commit marker. Interrupted runs are
    therefore safe, concurrent runs can share the directory, and nothing is ever overwritten.
    """
    commit_markers = files.glob_paths(spark, index_dir, f"*/{_COMMITTED}")
    if commit_markers:
        return _read_index(spark, min(commit_markers).removesuffix(f"/{_COMMITTED}"))
    index = build_index()
    _write_index(spark, f"{index_dir}/{uuid.uuid4().hex}", *index)
    return index


def _read_index(spark: SparkSession, path: str) -> GridIndex:
    layout = spark.read.parquet(f"{path}/layout").first().asDict()
    entries = layout.pop("entries")
    return Grid(**layout), Lookup(spark.read.parquet(f"{path}/rows"), entries)


def _write_index(spark: SparkSession, path: str, grid: Grid, lookup: Lookup) -> None:
    layout = [
        lit(value).alias(name)
        for name, value in {**asdict(grid), "entries": lookup.entries}.items()
    ]
    spark.range(1, numPartitions=1).select(*layout).write.parquet(f"{path}/layout")
    lookup.rows.write.parquet(f"{path}/rows")
    files.touch(spark, f"{path}/{_COMMITTED}")
