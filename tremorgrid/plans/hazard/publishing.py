"""Job that publishes province seismic statistics and the hazard map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorgrid.execution import run_concurrently, materialize, new_scratch_path
from tremorgrid.plans import Published
from tremorgrid.plans.hazard.assignment import build_province_layer
from tremorgrid.plans.hazard.maps import compute_province_geometry, build_risk_map
from tremorgrid.plans.hazard.tallies import (
    STATISTIC_COLUMNS,
    hazard_sort_order,
    aggregate_reports,
    with_seismic_score,
)
from tremorgrid.reporting import log, log_metrics, log_head
from tremorgrid.sources import files, schemas
from tremorgrid.sources.sinks import write_csv
from tremorgrid.sources.tables import read_provinces, read_table, table_path


def run_seismic_score(
    spark: SparkSession,
    catalog_path: str,
    provinces_path: str,
    output_dir: str,
    fallback_path: str | None = None,
    index_dir: str | None = None,
) -> Published:
    """Score provinces from an earthquake catalogue, reading ``fallback_path`` if ``catalog_path`` does not exist.

    Writes the CSV tables ``seismic`` (sorted by descending score) and ``seismic_map``, and logs match metrics.
    GeoJSON features that yield no province are written to ``unusable_features``. Runs that share an ``index_dir``
    rebuild the spatial index only when the boundaries change.
    """
    catalog_path = files.find_first_existing_path(spark, catalog_path, fallback_path)
    quakes = read_table(
        spark, catalog_path, schemas.QUAKES_SCHEMA, f"{output_dir}/quarantine/catalog"
    )
    provinces = read_provinces(
        spark, provinces_path, unusable_path=f"{output_dir}/unusable_features"
    )

    def compute_scores() -> DataFrame:
        aggregates = aggregate_reports(
            build_province_layer(provinces, index_dir).assign(quakes), "il_adi"
        )
        return materialize(with_seismic_score(aggregates).orderBy(*hazard_sort_order()))

    scored, geometry = run_concurrently(
        spark, compute_scores, lambda: compute_province_geometry(provinces)
    )
    statistics = scored.select("il_adi", *STATISTIC_COLUMNS)
    match_metrics = scored.selectExpr(
        "coalesce(sum(reports), 0) AS located_reports",
        "coalesce(sum(by_nearest), 0) AS given_to_nearest",
        "count(*) AS provinces_matched",
    )
    run_concurrently(
        spark,
        lambda: write_csv(statistics, f"{output_dir}/seismic"),
        lambda: write_csv(
            build_risk_map(statistics, geometry), f"{output_dir}/seismic_map"
        ),
        lambda: log.info(
            "Boundary layer: %d provinces with the columns %s",
            geometry.count(),
            provinces.columns,
        ),
        lambda: log_metrics("Matching reports to provinces", match_metrics),
        lambda: log_head("Most hazardous provinces", statistics, 10),
    )
    return Published(statistics, ("seismic",))


def province_seismic_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each province's earthquake statistics and its hazard score from 0 to 10."""
    paths = table_path(data_dir, "quakes"), table_path(data_dir, "provinces")
    return run_seismic_score(
        spark, *paths, output_dir or new_scratch_path(spark, "seismic")
    ).rows
