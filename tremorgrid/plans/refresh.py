"""Resumable full refresh of all published tables from the raw inputs."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from tremorgrid.execution import run_concurrently, new_scratch_path
from tremorgrid.operators.joins import union_all
from tremorgrid.plans import Published
from tremorgrid.plans.exploration.report import run_exploration
from tremorgrid.plans.exposure.insurance import run_insurance_gap
from tremorgrid.plans.exposure.scores import run_exposure_score
from tremorgrid.plans.hazard.publishing import run_seismic_score
from tremorgrid.plans.ingest.build import run_catalog_build
from tremorgrid.reporting import log
from tremorgrid.sources import files
from tremorgrid.sources.csv_files import read_csv
from tremorgrid.sources.tables import table_path

# Maps each published table to its output folder and control sum column.
PUBLISHED_TABLE_SPECS = {
    "afad": ("raw", "buyukluk"),
    "usgs": ("raw", "buyukluk"),
    "catalog": ("raw", "buyukluk"),
    "major_quakes": ("processed", "buyukluk"),
    "seismic": ("processed", "sismik_skor"),
    "exposure": ("processed", "maruziyet_skoru"),
    "insurance": ("processed", "sigorta_acigi_skoru"),
}


class RefreshCheckpoint:
    """Track the completed jobs of the current refresh using marker files under ``_progress``.

    A job's marker lists its tables and is created after all are written, so a partial write never counts as complete.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        completion_markers = files.glob_paths(spark, output_dir, "_progress/*/complete")
        run_number = 1 + max(
            (
                int(re.search(r"(\d+)/complete$", marker)[1])
                for marker in completion_markers
            ),
            default=0,
        )
        self._spark = spark
        self._folder = f"{output_dir}/_progress/{run_number}"

    def once(self, job: Callable[..., Published], *paths: str) -> list[str]:
        """Run a job unless it has already completed, and return the names of the tables it wrote."""
        for marker in files.glob_paths(self._spark, self._folder, f"{job.__name__}=*"):
            log.info("Skipping %s, which has finished already.", job.__name__)
            return re.findall(r"\w+", marker.rpartition("=")[2])
        tables = list(job(self._spark, *paths).tables)
        files.touch(self._spark, f"{self._folder}/{job.__name__}={'.'.join(tables)}")
        return tables

    def complete(self) -> None:
        """Mark this refresh as complete, so that the next one reruns every job."""
        files.touch(self._spark, f"{self._folder}/complete")


def risk_tables_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``raw`` and ``processed`` tables, and return the row count and control sum of each stored table.

    If the previous refresh into ``output_dir`` was interrupted, resume it and skip the completed jobs.
    """
    output_dir = output_dir or new_scratch_path(spark, "refresh")
    raw_dir = f"{output_dir}/raw"
    processed_dir = f"{output_dir}/processed"
    checkpoint = RefreshCheckpoint(spark, output_dir)

    def get_input_paths(*names: str) -> list[str]:
        return [table_path(data_dir, name) for name in names]

    def run_parallel_jobs(*jobs: Callable[[], list[str]]) -> list[str]:
        return [table for tables in run_concurrently(spark, *jobs) for table in tables]

    def build_earthquake_tables() -> list[str]:
        catalog_tables = checkpoint.once(
            run_catalog_build,
            *get_input_paths("afad_responses", "usgs_responses"),
            raw_dir,
        )
        if "catalog" not in catalog_tables:
            return catalog_tables
        return catalog_tables + run_parallel_jobs(
            lambda: checkpoint.once(
                run_seismic_score,
                f"{raw_dir}/catalog",
                *get_input_paths("provinces"),
                processed_dir,
            ),
            lambda: checkpoint.once(
                run_exploration, f"{raw_dir}/catalog", processed_dir
            ),
        )

    written_tables = run_parallel_jobs(
        build_earthquake_tables,
        lambda: checkpoint.once(
            run_exposure_score,
            *get_input_paths("population", "building_stock"),
            raw_dir,
            processed_dir,
        ),
        lambda: checkpoint.once(
            run_insurance_gap, *get_input_paths("insurance"), raw_dir, processed_dir
        ),
    )
    checkpoint.complete()
    return _build_manifest(spark, output_dir, written_tables)


def _build_manifest(
    spark: SparkSession, output_dir: str, written_tables: list[str]
) -> DataFrame:
    def read_control_values(name: str) -> DataFrame:
        folder, column = PUBLISHED_TABLE_SPECS[name]
        df = read_csv(spark, f"{output_dir}/{folder}/{name}", f"{column} double")
        return df.selectExpr(
            f"'{name}' AS output_name", "true AS stored", f"{column} AS value"
        )

    table_names_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(PUBLISHED_TABLE_SPECS))).alias("output_name")
    )
    values_df = union_all(
        [
            table_names_df,
            *run_concurrently(
                spark, *[partial(read_control_values, name) for name in written_tables]
            ),
        ]
    )
    return values_df.groupBy("output_name").agg(
        expr("count(stored) AS row_count"),
        expr("coalesce(sum(value), 0) AS control_sum"),
    )
