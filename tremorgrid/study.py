"""Filters for the study period, region and magnitude range that can be pushed down to the Parquet scan."""

from __future__ import annotations

import sys
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tremorgrid.operators.grid import Box

FIRST_DAY = date(1990, 1, 1)
LAST_DAY = date(2024, 12, 31)
STUDY_YEARS = LAST_DAY.year - FIRST_DAY.year + 1

REGION = Box(west=25.0, south=35.0, east=45.0, north=43.0)

# Magnitude thresholds for catalog completeness, the onset of damage and major earthquakes, respectively.
COMPLETE_MAGNITUDE = 4.0
MODERATE_MAGNITUDE = 5.0
MAJOR_MAGNITUDE = 6.0
# Readings above these are outliers: no earthquake on record was stronger or much deeper.
MAX_MAGNITUDE, MAX_DEPTH_KM = 9.5, 700.0
SHALLOW_DEPTH_KM = 70.0

NO_LIMIT = sys.float_info.max


def in_period(first_day: date = FIRST_DAY, last_day: date = LAST_DAY) -> Column:
    """Check that the UTC date of ``tarih`` is between ``first_day`` and ``last_day``, inclusive."""
    end_exclusive = last_day + timedelta(days=1)
    return expr(
        f"tarih >= TIMESTAMP '{first_day} 00:00:00Z' AND tarih < TIMESTAMP '{end_exclusive} 00:00:00Z'"
    )


def in_region() -> Column:
    """Check that ``enlem`` and ``boylam`` lie within the region's bounding box, including its boundary."""
    west, south, east, north = REGION
    return expr(
        f"enlem >= {south}D AND enlem <= {north}D AND boylam >= {west}D AND boylam <= {east}D"
    )


def magnitude_between(low: float = -NO_LIMIT, high: float = NO_LIMIT) -> Column:
    """Check that ``buyukluk`` is finite and in range. Spark sorts NaN above all numbers, so both bounds are tested."""
    return expr(f"buyukluk >= {float(low)!r}D AND buyukluk <= {float(high)!r}D")


def is_alertable() -> Column:
    """Check that a report describes a plausible major earthquake in the region, even if it is late or undated."""
    return magnitude_between(MAJOR_MAGNITUDE, MAX_MAGNITUDE) & in_region()


def filter_study_reports(
    quakes: DataFrame, min_magnitude: float = COMPLETE_MAGNITUDE
) -> DataFrame:
    """Return reports in the study period and region with a magnitude from ``min_magnitude`` to ``MAX_MAGNITUDE``."""
    return quakes.where(
        in_period() & in_region() & magnitude_between(min_magnitude, MAX_MAGNITUDE)
    )
