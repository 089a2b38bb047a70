"""Calibration of AFAD magnitudes to the USGS scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tremorgrid import study
from tremorgrid.functions.times import floor_to_decade, utc_year
from tremorgrid.plans.catalog.reconciliation import find_mutual_matches
from tremorgrid.sources.tables import load

MIN_PAIRS = 3


def fit_magnitude_conversion(pairs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of USGS magnitude on AFAD magnitude for each decade of matched reports."""
    readings = pairs.withColumns(
        {
            "yil": utc_year("afad.tarih"),
            "x": col("afad.buyukluk"),
            "y": col("usgs.buyukluk"),
        }
    )
    valid_readings = readings.where(
        f"x <= {study.MAX_MAGNITUDE} AND y <= {study.MAX_MAGNITUDE}"
    )
    decade_stats = valid_readings.groupBy(floor_to_decade("yil").alias("decade")).agg(
        expr("count(*) AS pairs"),
        expr(
            f"if(count(*) >= {MIN_PAIRS} AND min(x) < max(x), regr_slope(y, x), NULL) AS slope"
        ),
        *[
            expr(f"{moment}({name}) AS {moment}_{name}")
            for moment in ("avg", "var_pop")
            for name in "xy"
        ],
    )
    return decade_stats.selectExpr(
        "decade",
        "pairs",
        "avg_y - slope * avg_x AS intercept",
        "slope",
        "sqrt(abs(var_pop_y - slope * slope * var_pop_x)) AS rmse",
        f"intercept + slope * {study.MAJOR_MAGNITUDE}D AS converted_m6",
    )


def source_magnitude_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the AFAD-to-USGS magnitude conversion per decade from earthquakes reported by both sources."""
    return fit_magnitude_conversion(
        find_mutual_matches(load(spark, data_dir, "quakes"))
    )
