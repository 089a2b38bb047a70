"""Build the combined earthquake catalogue from the AFAD and USGS feeds."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, isnull, when

from tremorgrid import study
from tremorgrid.execution import run_concurrently, new_scratch_path, stored
from tremorgrid.operators.joins import union_all
from tremorgrid.plans import Published
from tremorgrid.plans.catalog.quality import report_quality
from tremorgrid.reporting import log
from tremorgrid.sources import feeds, files
from tremorgrid.sources.schemas import REPORT_COLUMNS
from tremorgrid.sources.sinks import mark_stale, write_csv, write_table
from tremorgrid.sources.tables import read_responses, table_path

# AFAD requests specify a maximum magnitude; USGS requests do not.
AFAD_MAX_MAGNITUDE = 10.0

_FEEDS = ("afad", "usgs")


def drop_reason(
    start: date = study.FIRST_DAY,
    end: date = study.LAST_DAY,
    min_magnitude: float = study.COMPLETE_MAGNITUDE,
) -> Column:
    """Return the reason for excluding a feed record from the catalogue, or null if the record is valid."""
    return (
        when(isnull("tarih"), "no_time")
        .when(isnull("buyukluk"), "no_magnitude")
        .when(expr("enlem IS NULL OR boylam IS NULL"), "no_location")
        .when(~study.in_period(start, end), "outside_period")
        .when(~study.in_region(), "outside_box")
        .when(~study.magnitude_between(min_magnitude), "too_small")
        .when(expr(f"feed = 'afad' AND buyukluk > {AFAD_MAX_MAGNITUDE}"), "too_large")
    )


def run_catalog_build(
    spark: SparkSession,
    afad_path: str,
    usgs_path: str,
    output_dir: str,
    start: date = study.FIRST_DAY,
    end: date = study.LAST_DAY,
    min_magnitude: float = study.COMPLETE_MAGNITUDE,
) -> Published:
    """Union both feeds' records from ``start`` to ``end`` into one catalogue, without deduplicating.

    Writes the CSV tables ``afad``, ``usgs`` and ``catalog`` (sorted by time), skipping any that are empty. Rejected input
    is written with a reason to ``unreadable`` and ``dropped``. The job still succeeds if only one feed has data.
    A table left over from an earlier run is marked as stale, and jobs that read it log a warning.
    """
    entries = _read_feed_entries(spark, afad_path, usgs_path).withColumn(
        "reason", drop_reason(start, end, min_magnitude)
    )
    outcome = "CASE WHEN record_no IS NULL THEN 'empty' WHEN reason IS NULL THEN 'kept' ELSE 'dropped' END"
    observation = Observation()
    valid_count_exprs = [
        expr(f"count_if(reason IS NULL AND feed = '{f}') AS {f}") for f in _FEEDS
    ]
    # Parse the responses once. Each output below then reads only the partitions and columns it needs.
    entries = stored(
        entries.withColumn("outcome", expr(outcome)).observe(
            observation, *valid_count_exprs
        ),
        "outcome",
        "feed",
    )
    valid, dropped, empty = (
        entries.where(f"outcome = '{o}'").drop("outcome")
        for o in ("kept", "dropped", "empty")
    )
    catalog = valid.select(*REPORT_COLUMNS)
    actions = [
        partial(write_table, feeds.unreadable(empty), f"{output_dir}/unreadable"),
        partial(write_table, feeds.records(dropped), f"{output_dir}/dropped"),
    ]

    counts = observation.get
    log.info("Records kept: %s", counts)
    tables = {
        feed: valid.where(f"feed = '{feed}'").select(*REPORT_COLUMNS)
        for feed in _FEEDS
        if counts[feed]
    }
    if tables:
        # Break ties by the record's position in its response, so many identical timestamps can span several partitions.
        tables["catalog"] = valid.orderBy(
            "tarih", "feed", "response_id", "record_no"
        ).select(*REPORT_COLUMNS)
        actions.append(partial(report_quality, catalog))
    else:
        log.error("Neither service gave a usable record, so no catalogue is written.")
    for name in (*_FEEDS, "catalog"):
        if name not in tables and mark_stale(spark, f"{output_dir}/{name}"):
            log.warning(
                "%s/%s is left over from an earlier run and is now marked as stale.",
                output_dir,
                name,
            )
    run_concurrently(
        spark,
        *actions,
        *[
            partial(write_csv, df, f"{output_dir}/{name}")
            for name, df in tables.items()
        ],
    )
    return Published(catalog, tuple(tables))


def catalog_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the combined catalogue for the study period from the AFAD and USGS responses."""
    paths = table_path(data_dir, "afad_responses"), table_path(
        data_dir, "usgs_responses"
    )
    return run_catalog_build(
        spark, *paths, output_dir or new_scratch_path(spark, "catalog")
    ).rows


def _read_feed_entries(
    spark: SparkSession, afad_path: str, usgs_path: str
) -> DataFrame:
    parsed_feeds = []
    for parse, path in ((feeds.parse_afad, afad_path), (feeds.parse_usgs, usgs_path)):
        if files.exists(spark, path):
            parsed_feeds.append(parse(read_responses(spark, path)))
        else:
            log.warning("Nothing has landed at %s.", path)
    if not parsed_feeds:
        raise FileNotFoundError(f"Neither {afad_path} nor {usgs_path} exists.")
    return union_all(parsed_feeds)
