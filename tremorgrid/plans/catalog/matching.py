"""Cross-source matching of AFAD and USGS reports of the same earthquake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_micros

from tremorgrid import study
from tremorgrid.functions.sphere import circle_bounds_sql, unit_vector, within_km
from tremorgrid.functions.times import SECOND_MICROS, time_bucket_sql
from tremorgrid.operators.grid import CELL, Grid
from tremorgrid.operators.partners import ProximityMatcher

# Two reports within these time and distance tolerances are treated as the same earthquake.
SAME_QUAKE_MICROS = 16 * SECOND_MICROS
SAME_QUAKE_KM = 100.0

# Buckets are several times larger than the tolerances, so each report probes only about two of them.
_SLOT_MICROS = 8 * SAME_QUAKE_MICROS
_GRID = Grid.over(study.REGION, 5.0, 4.0)
BUCKET_KEYS = ("slot", *CELL)
BUCKET_AXES = {"other_time": _SLOT_MICROS, **_GRID.axes()}
_MATCHER = ProximityMatcher(
    ["record_id"], ["national", *BUCKET_KEYS], _GRID, SAME_QUAKE_KM, SAME_QUAKE_MICROS
)


def with_bucket(reports: DataFrame) -> DataFrame:
    """Add each report's space-time ``BUCKET_KEYS``, plus its time and position as ``other_time`` and ``other_at``."""
    points = _GRID.with_cell(reports).withColumns(
        {"other_time": unix_micros("tarih"), "other_at": unit_vector()}
    )
    return points.withColumn("slot", expr(time_bucket_sql("other_time", _SLOT_MICROS)))


def explode_nearby_buckets(reports: DataFrame) -> DataFrame:
    """Explode each report into one row per bucket that may contain a match, adding ``own_time`` and ``own_at``."""
    points = reports.withColumns(
        {"own_time": unix_micros("tarih"), "own_at": unit_vector()}
    )
    first_slot, last_slot = (
        time_bucket_sql(f"own_time {sign} {SAME_QUAKE_MICROS}", _SLOT_MICROS)
        for sign in "-+"
    )
    exploded = points.selectExpr(
        "*", f"explode(sequence({first_slot}, {last_slot})) AS slot"
    )
    return _GRID.cover(exploded, *circle_bounds_sql(SAME_QUAKE_KM))


def within_time_tolerance() -> Column:
    """Return a predicate that checks whether two bucketed reports are within the time tolerance for a match."""
    return expr(f"abs(other_time - own_time) <= {SAME_QUAKE_MICROS}")


def within_distance_tolerance() -> Column:
    """Return a predicate that checks whether two bucketed reports are within the distance tolerance for a match."""
    return within_km("own_at", "other_at", SAME_QUAKE_KM)


def find_closest_matches(reports: DataFrame, among: DataFrame) -> DataFrame:
    """Return each report's ``record_id`` and the ``other_id`` of its cross-source match that is closest in time.

    Both DataFrames must contain only 'AFAD' and 'USGS' reports. Reports with no match in ``among`` are omitted.
    """
    return _MATCHER.closest(*_prepare_cross_source_join(reports, among))


def find_matched_ids(reports: DataFrame, among: DataFrame) -> DataFrame:
    """Return the ``record_id`` of each report with any cross-source match. Faster than :func:`find_closest_matches`."""
    return _MATCHER.satisfied(*_prepare_cross_source_join(reports, among))


def _prepare_cross_source_join(
    reports: DataFrame, among: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the probe and candidate sides of the join, bucketed so that each source joins only to the other."""
    probe_cols = (
        "kaynak <> 'AFAD' AS national",
        *BUCKET_KEYS,
        "record_id",
        "own_time",
        "own_at",
    )
    candidate_cols = (
        "kaynak = 'AFAD' AS national",
        *BUCKET_KEYS,
        "record_id AS other_id",
        "other_time",
        "other_at",
    )
    return explode_nearby_buckets(reports).selectExpr(*probe_cols), with_bucket(
        among
    ).selectExpr(*candidate_cols, "boylam", "enlem")
