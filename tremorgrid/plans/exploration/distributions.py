"""Distributions of catalogue values: exact summary statistics, histograms and yearly counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, when

from tremorgrid import study
from tremorgrid.execution import materialize
from tremorgrid.functions.numbers import (
    is_finite_sql,
    round_half_even,
    nullify_non_finite,
)
from tremorgrid.functions.times import utc_year
from tremorgrid.operators.quantiles import exact_quantiles
from tremorgrid.reporting import log_head
from tremorgrid.sources.schemas import NUMERIC_COLUMNS
from tremorgrid.sources.tables import load

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MAGNITUDE_BINS, MAGNITUDE_BIN_WIDTH = 8, 0.5
DEPTH_BINS = 40
# The years of the two major earthquake sequences.
HIGHLIGHTED_YEARS = (1999, 2023)


def summary_statistics(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return one row per column with the count, mean, sample stddev, min, max and exact quartiles of finite values."""
    numeric_df = nullify_non_finite(
        df.selectExpr(*[f"double({name}) AS {name}" for name in columns])
    )
    stats_sql = ", ".join(
        f"""('{name}' AS column_name, count({name}) AS n, avg({name}) AS mean_value, stddev_samp({name}) AS std_value,
            min({name}) AS min_value, max({name}) AS max_value)"""
        for name in columns
    )
    moments = numeric_df.selectExpr(f"inline(array({stats_sql}))")
    quartiles = exact_quantiles(
        numeric_df.unpivot([], None, "column_name", "value"),
        "column_name",
        "value",
        QUARTILES,
    )
    statistics = moments.join(quartiles, "column_name", "left")
    return statistics.select(
        "column_name",
        "n",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def log_summary_statistics(quakes: DataFrame) -> DataFrame:
    """Log the catalogue's summary statistics to two decimal places, and return them unrounded."""
    statistics = materialize(summary_statistics(quakes))
    rounded = statistics.withColumns(
        {name: round_half_even(name) for name in statistics.columns[2:]}
    )
    log_head("Summary statistics", rounded.orderBy("column_name"))
    return statistics


def magnitude_bins(quakes: DataFrame) -> DataFrame:
    """Count reports in 0.5-magnitude bins from 4.0 to 8.0. Bins include their lower edge; the last includes both."""
    low = study.COMPLETE_MAGNITUDE
    width = MAGNITUDE_BIN_WIDTH
    magnitudes = quakes.where(
        study.magnitude_between(low, low + MAGNITUDE_BINS * width)
    ).select("buyukluk")
    bins = _histogram(
        magnitudes,
        f"(buyukluk - {low}D) / {width}D",
        MAGNITUDE_BINS,
        expr("count(buyukluk) AS sayi"),
    )
    return bins.selectExpr(
        "bin_no",
        f"{low}D + bin_no * {width}D AS bin_low",
        f"bin_low + {width}D AS bin_high",
        "sayi",
        "format_number(sayi, 0) AS label",
    )


def depth_bins(quakes: DataFrame, num_bins: int = DEPTH_BINS) -> DataFrame:
    """Count shallow and deep reports in equal-width bins over the depth range. Return no rows if no depth is finite."""
    depths = quakes.where(is_finite_sql("derinlik_km")).select("derinlik_km")
    padding = "if(min(derinlik_km) = max(derinlik_km), 0.5D, 0D)"
    extent = depths.selectExpr(
        f"(min(derinlik_km) - {padding} AS low, max(derinlik_km) + {padding} AS high)"
    ).scalar()
    bin_counts = _histogram(
        depths.withColumn("extent", extent),
        f"try_divide((derinlik_km - extent.low) * {num_bins}, extent.high - extent.low)",
        num_bins,
        expr(f"count_if(derinlik_km <= {study.SHALLOW_DEPTH_KM}) AS shallow"),
        expr(f"count_if(derinlik_km > {study.SHALLOW_DEPTH_KM}) AS deep"),
    )
    totals = {
        f"{name}_total": F.sum(name).over(Window.partitionBy())
        for name in ("shallow", "deep")
    }
    return (
        bin_counts.withColumns({**totals, "extent": extent})
        .where("shallow_total + deep_total > 0")
        .selectExpr(
            "bin_no",
            f"extent.low + bin_no * (extent.high - extent.low) / {num_bins} AS bin_low",
            f"extent.low + (bin_no + 1) * (extent.high - extent.low) / {num_bins} AS bin_high",
            "shallow + deep AS sayi",
            "shallow",
            "deep",
            *totals,
        )
    )


def yearly_counts(
    quakes: DataFrame, highlighted_years: Sequence[int] = HIGHLIGHTED_YEARS
) -> DataFrame:
    """Count reports per year, omitting empty years, and add a chart label for the highlighted years."""
    counts = (
        quakes.where("tarih IS NOT NULL")
        .groupBy(utc_year("tarih").alias("yil"))
        .agg(expr("count(*) AS sayi"))
    )
    flagged = counts.withColumn("highlighted", col("yil").isin(*highlighted_years))
    return flagged.withColumn(
        "label", when(col("highlighted"), format_string("%d\n(%d dep.)", "yil", "sayi"))
    )


def catalog_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for magnitude, depth and coordinates, and log them to two decimal places."""
    return log_summary_statistics(load(spark, data_dir, "quakes"))


def magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the magnitude histogram: eight bins from 4.0 to 8.0."""
    return magnitude_bins(load(spark, data_dir, "quakes"))


def depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the depth histogram: forty bins, with counts split into shallow and deep at 70 km."""
    return depth_bins(load(spark, data_dir, "quakes"))


def yearly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the chart of reports per year, with 1999 and 2023 labelled."""
    return yearly_counts(load(spark, data_dir, "quakes"))


def _histogram(
    df: DataFrame, position_sql: str, num_bins: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by the floor of ``position_sql``. One null placeholder row per bin keeps empty bins in the result."""
    binned = df.selectExpr(
        "*", f"int(least(floor({position_sql}), {num_bins - 1})) AS bin_no"
    )
    all_bins = df.sparkSession.range(num_bins, numPartitions=1).selectExpr(
        "int(id) AS bin_no"
    )
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("bin_no")
        .agg(*agg_exprs)
    )
