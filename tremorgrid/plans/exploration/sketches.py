"""Single-pass approximate aggregations over the catalogue that shuffle small sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tremorgrid.execution import get_parallelism
from tremorgrid.functions.numbers import nullify_non_finite
from tremorgrid.functions.times import floor_to_decade, utc_year
from tremorgrid.sources.schemas import NUMERIC_COLUMNS
from tremorgrid.sources.tables import load

PERCENTILES = (25, 50, 75, 95, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2500
# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# With this many counters, the error in a label's count is below 0.05% of all rows.
PLACE_COUNTERS = 6000
# Midpoint between the frequency that must be reported (0.5%) and the frequency that must not (below 0.4%).
FREQUENT_SHARE = 0.0045
MAX_SKETCHES = 20_000


def approx_quantiles(quakes: DataFrame) -> DataFrame:
    """Estimate percentiles per source and numeric column, returning observed values with a rank error within 0.1%."""
    fractions_sql = ", ".join(f"{pct / 100}D" for pct in PERCENTILES)
    stats_sql = ", ".join(
        f"""('{name}' AS column_name, count({name}) AS n,
            percentile_approx({name}, array({fractions_sql}), {QUANTILE_ACCURACY}) AS estimates)"""
        for name in NUMERIC_COLUMNS
    )
    quantiles = (
        _coalesce_for_sketches(nullify_non_finite(quakes))
        .groupBy("kaynak")
        .agg(expr(f"inline(array({stats_sql}))"))
    )
    return quantiles.selectExpr(
        "*", "posexplode(estimates) AS (place, estimate)"
    ).selectExpr(
        "kaynak", "column_name", f"array{PERCENTILES}[place] AS pct", "n", "estimate"
    )


def approx_distinct_counts(quakes: DataFrame) -> DataFrame:
    """Count reports and estimate distinct events and places per year, per decade and overall.

    Only the yearly sketches are built from rows; they are merged to roll up the longer periods.
    """
    # Hash the place labels first, because the sketch would skip empty strings.
    yearly_sketches = (
        _coalesce_for_sketches(quakes.where("tarih IS NOT NULL"))
        .groupBy(utc_year("tarih").alias("yil"))
        .agg(
            expr("count(*) AS reports"),
            expr(
                f"hll_sketch_agg(xxhash64(kaynak, event_code), {REGISTER_BITS}) AS events"
            ),
            expr(
                f"hll_sketch_agg(nvl2(yer, xxhash64(yer), NULL), {REGISTER_BITS}) AS places"
            ),
        )
    )
    periods = yearly_sketches.withColumn("decade", floor_to_decade("yil")).selectExpr(
        "*", "stack(3, 'year', yil, 'decade', decade, 'all', 0) AS (grain, first_year)"
    )
    return periods.groupBy("grain", "first_year").agg(
        expr("sum(reports) AS reports"),
        *[
            expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in ("events", "places")
        ],
    )


def approx_frequent_places(quakes: DataFrame) -> DataFrame:
    """Return frequent place labels (heavy hitters) with approximate counts.

    Labels on at least 0.5% of the labelled reports are always included, and those on less than 0.4% never are.
    """
    summary = _coalesce_for_sketches(quakes.where("yer <> ''")).selectExpr(
        f"approx_top_k(yer, {int(2 / FREQUENT_SHARE)}, {PLACE_COUNTERS}) AS leaders",
        "count(*) AS total",
    )
    top_places = summary.selectExpr("inline(leaders) AS (yer, estimate)", "total")
    return top_places.where(f"estimate >= {FREQUENT_SHARE}D * total")


def approx_catalog_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's quartiles and upper percentiles of magnitude, depth and coordinates."""
    return approx_quantiles(load(spark, data_dir, "quakes"))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct events and places in each period."""
    return approx_distinct_counts(load(spark, data_dir, "quakes"))


def frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the place labels whose estimated share of labelled reports is at least ``FREQUENT_SHARE``."""
    return approx_frequent_places(load(spark, data_dir, "quakes"))


def _coalesce_for_sketches(df: DataFrame) -> DataFrame:
    # Every task emits its own sketches, so cap the partition count to keep their number bounded as the data grows.
    return df.coalesce(max(MAX_SKETCHES, get_parallelism(df.sparkSession)))
