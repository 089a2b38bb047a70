"""Reconcile the AFAD and USGS catalogues: coverage gaps, cross-source matching and deduplication by source priority."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from tremorgrid import study
from tremorgrid.execution import materialize, new_scratch_path, stored
from tremorgrid.functions.numbers import nullify_non_finite
from tremorgrid.functions.sphere import distance_km, unit_vector
from tremorgrid.functions.times import SECOND_MICROS, utc_day
from tremorgrid.plans.catalog.maintenance import get_latest_reports
from tremorgrid.plans.catalog.matching import find_closest_matches, find_matched_ids
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import load

MIN_GAP_DAYS = 3


def find_mutual_matches(quakes: DataFrame) -> DataFrame:
    """Return pairs of latest reports that are each other's closest match, as the structs ``afad`` and ``usgs``."""
    reports = stored(_current_study_reports(quakes).drop("event_code"))
    report_struct = struct("record_id", "tarih", "buyukluk", unit_vector().alias("at"))
    closest_matches = reports.join(
        find_closest_matches(reports, among=reports), "record_id"
    )
    # An unordered pair of ids appears twice only when the match is mutual.
    pairs = closest_matches.groupBy(
        least("record_id", "other_id"), greatest("record_id", "other_id")
    ).agg(
        *[
            F.max(when(col("kaynak") == source, report_struct)).alias(source.lower())
            for source in ("AFAD", "USGS")
        ]
    )
    return pairs.where("afad IS NOT NULL AND usgs IS NOT NULL").select("afad", "usgs")


def deduplicate_across_sources(quakes: DataFrame) -> DataFrame:
    """Return all latest AFAD reports, plus the latest USGS reports that have no AFAD match."""
    reports = stored(_current_study_reports(quakes).where("buyukluk IS NOT NULL"))
    matched_ids = find_matched_ids(reports, among=reports).withColumn(
        "confirmed", lit(True)
    )
    flagged = reports.join(matched_ids, "record_id", "left").fillna(
        {"confirmed": False}
    )
    return flagged.where("kaynak = 'AFAD' OR NOT confirmed").select(
        "record_id",
        "kaynak",
        "event_code",
        "tarih",
        "buyukluk",
        "enlem",
        "boylam",
        "confirmed",
    )


def deduplicated_study_reports(
    quakes: DataFrame, min_magnitude: float, *extra_columns: str
) -> DataFrame:
    """Return the study reports that :func:`deduplicate_across_sources` would keep, with ``extra_columns``.

    AFAD reports are always kept, so only USGS reports are checked for a match.
    """
    reports = stored(
        _current_study_reports(quakes, *extra_columns)
        .where("buyukluk IS NOT NULL")
        .drop("event_code")
    )
    study_reports = study.filter_study_reports(reports, min_magnitude)
    duplicate_ids = find_matched_ids(
        study_reports.where("kaynak = 'USGS'"), among=reports.where("kaynak = 'AFAD'")
    )
    return study_reports.join(duplicate_ids, "record_id", "left_anti")


def find_reporting_gaps(quakes: DataFrame, min_days: int = MIN_GAP_DAYS) -> DataFrame:
    """Find each source's reporting gaps of at least ``min_days``, and count other sources' reports in each gap."""
    daily = materialize(
        quakes.where(study.in_period())
        .groupBy("kaynak", utc_day("tarih").alias("day"))
        .count()
    )
    window = Window.partitionBy("kaynak").orderBy("day")
    adjacent_days = daily.withColumns(
        {"earlier": lag("day").over(window), "later": lead("day").over(window)}
    )
    initial_gap_sql = f"(nvl2(earlier, NULL, DATE '{study.FIRST_DAY}') AS first_day, day - 1 AS last_day)"
    next_gap_sql = f"(day + 1 AS first_day, coalesce(later - 1, DATE '{study.LAST_DAY}') AS last_day)"
    gaps = (
        adjacent_days.selectExpr(
            "kaynak", f"inline(array({initial_gap_sql}, {next_gap_sql}))"
        )
        .selectExpr("*", "datediff(last_day, first_day) + 1 AS silent_days")
        .where(f"silent_days >= {max(min_days, 1)}")
    )
    return (
        gaps.selectExpr("*", "explode(sequence(first_day, last_day)) AS day")
        .join(daily.groupBy("day").agg(expr("sum(count) AS reports")), "day", "left")
        .groupBy(*gaps.columns)
        .agg(expr("coalesce(sum(reports), 0) AS backup_rows"))
    )


def source_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's outages, and count the reports from other sources that could backfill them."""
    return find_reporting_gaps(load(spark, data_dir, "quakes"))


def cross_source_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match AFAD and USGS reports of the same earthquake, and compare their time, location and magnitude."""
    return find_mutual_matches(load(spark, data_dir, "quakes")).select(
        expr("afad.record_id AS afad_id"),
        expr("usgs.record_id AS usgs_id"),
        expr(
            f"(unix_micros(usgs.tarih) - unix_micros(afad.tarih)) / {SECOND_MICROS} AS seconds_apart"
        ),
        distance_km("afad.at", "usgs.at").alias("km_apart"),
        expr("afad.buyukluk AS afad_buyukluk"),
        expr("usgs.buyukluk AS usgs_buyukluk"),
    )


def source_priority_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a catalogue deduplicated across sources, preferring an earthquake's AFAD report over its USGS report."""
    catalog = deduplicate_across_sources(load(spark, data_dir, "quakes"))
    return write_table(
        catalog, f"{output_dir or new_scratch_path(spark, 'priority')}/priority_catalog"
    )


def _current_study_reports(quakes: DataFrame, *extra_columns: str) -> DataFrame:
    # Deduplicate before applying the study filter, so a stale report never replaces a revision that is out of scope.
    source_reports = quakes.where("kaynak IN ('AFAD', 'USGS')")
    latest_reports = get_latest_reports(
        source_reports, "tarih", "buyukluk", "enlem", "boylam", *extra_columns
    )
    return nullify_non_finite(
        latest_reports.where(study.in_period() & study.in_region()).drop("received_at")
    )
