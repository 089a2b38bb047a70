"""Exploratory report that publishes all catalogue summaries in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorgrid.execution import run_concurrently, new_scratch_path
from tremorgrid.plans import Published
from tremorgrid.plans.exploration.distributions import (
    depth_bins,
    magnitude_bins,
    log_summary_statistics,
    yearly_counts,
)
from tremorgrid.plans.exploration.major import (
    TOP_N,
    major_quakes,
    map_points,
    magnitude_sort_order,
)
from tremorgrid.reporting import log, log_head
from tremorgrid.sources import schemas
from tremorgrid.sources.sinks import publish_csv, write_csv
from tremorgrid.sources.tables import read_table, table_path


def run_exploration(
    spark: SparkSession, catalog_path: str, output_dir: str
) -> Published:
    """Profile a catalogue: log its statistics, publish its major earthquakes and write the data for the four charts."""
    quakes = read_table(
        spark, catalog_path, schemas.QUAKES_SCHEMA, f"{output_dir}/quarantine/catalog"
    )

    def publish_major_quakes() -> DataFrame:
        published = publish_csv(
            major_quakes(quakes),
            magnitude_sort_order(quakes),
            f"{output_dir}/major_quakes",
        )
        log.info("Major earthquake reports: %d", published.count())
        log_head("The strongest", published, TOP_N)
        write_csv(map_points(published), f"{output_dir}/major_quake_map")
        return published

    major, *_ = run_concurrently(
        spark,
        publish_major_quakes,
        lambda: log.info("Catalogue rows: %d", quakes.count()),
        lambda: log_summary_statistics(quakes),
        lambda: write_csv(
            magnitude_bins(quakes).orderBy("bin_no"),
            f"{output_dir}/magnitude_histogram",
        ),
        lambda: write_csv(
            yearly_counts(quakes).orderBy("yil"), f"{output_dir}/yearly_frequency"
        ),
        lambda: write_csv(
            depth_bins(quakes).orderBy("bin_no"), f"{output_dir}/depth_histogram"
        ),
    )
    return Published(major, ("major_quakes",))


def catalog_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the exploratory report on the catalogue and return its list of major earthquakes."""
    return run_exploration(
        spark,
        table_path(data_dir, "quakes"),
        output_dir or new_scratch_path(spark, "explore"),
    ).rows
