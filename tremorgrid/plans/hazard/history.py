"""Hazard history by province: rolling scores, backtests, strongest earthquakes and recurrence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag, row_number

from tremorgrid import study
from tremorgrid.functions.times import utc_day, utc_year
from tremorgrid.operators.ranking import competition_rank
from tremorgrid.plans.catalog.maintenance import get_latest_reports
from tremorgrid.plans.exploration.major import magnitude_sort_order
from tremorgrid.plans.hazard.assignment import assign_provinces
from tremorgrid.plans.hazard.tallies import (
    hazard_sort_order,
    merge_aggregates,
    aggregate_reports,
    with_seismic_score,
)
from tremorgrid.sources.tables import load


def compute_rolling_scores(
    quakes: DataFrame, provinces: DataFrame, window_years: int = 10
) -> DataFrame:
    """Compute scores and ranks for each complete rolling window by merging yearly aggregates."""
    assigned = assign_provinces(quakes.where(study.in_period()), provinces)
    yearly = aggregate_reports(assigned, "il_adi", utc_year("tarih").alias("yil"))
    min_end_year_sql = f"greatest(yil, {study.FIRST_DAY.year + window_years - 1})"
    max_end_year_sql = f"least(yil + {window_years - 1}, {study.LAST_DAY.year})"
    windowed = yearly.selectExpr(
        "*", f"explode(sequence({min_end_year_sql}, {max_end_year_sql})) AS end_year"
    )
    ranked = with_seismic_score(
        merge_aggregates(windowed, "end_year", "il_adi"), "end_year"
    ).select(
        "end_year",
        "il_adi",
        "deprem_sayisi",
        "max_buyukluk",
        "m5_ustu",
        "sismik_skor",
        competition_rank("sismik_skor", "end_year").alias("rank_no"),
    )
    previous_year_window = (
        Window.partitionBy("il_adi").orderBy("end_year").rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "rank_change", F.max("rank_no").over(previous_year_window) - col("rank_no")
    )


def backtest_scores(
    quakes: DataFrame, provinces: DataFrame, horizon_years: int = 10, top_n: int = 10
) -> DataFrame:
    """Evaluate how well scores at each cutoff year predict magnitude 5+ reports over the next ``horizon_years``.

    ``share_in_leaders`` is the fraction of those reports located in the ``top_n`` highest-scoring provinces.
    """
    yearly = aggregate_reports(
        assign_provinces(study.filter_study_reports(quakes), provinces),
        "il_adi",
        utc_year("tarih").alias("yil"),
    )
    cutoffs_sql = f"sequence(greatest(yil - {horizon_years}, {study.FIRST_DAY.year + horizon_years - 1}), {study.LAST_DAY.year - horizon_years})"
    per_cutoff = yearly.selectExpr("*", f"explode({cutoffs_sql}) AS cutoff_year")
    time_splits = per_cutoff.selectExpr("*", "yil <= cutoff_year AS past")
    scored = with_seismic_score(
        merge_aggregates(time_splits, "cutoff_year", "past", "il_adi"),
        "cutoff_year",
        "past",
    )
    outcomes = scored.groupBy("cutoff_year", "il_adi").agg(
        expr("coalesce(max(sismik_skor) FILTER (WHERE past), 0) AS sismik_skor"),
        expr("sum(if(past, 0, m5_ustu)) AS later"),
    )
    rank = row_number().over(
        Window.partitionBy("cutoff_year").orderBy(*hazard_sort_order())
    )
    has_variance_sql = "min(sismik_skor) < max(sismik_skor) AND min(later) < max(later)"
    correlation_sql = "try_divide(covar_pop(sismik_skor, later), stddev_pop(sismik_skor) * stddev_pop(later))"
    return (
        outcomes.withColumn("leads", (rank <= top_n) & expr("sismik_skor > 0"))
        .groupBy("cutoff_year")
        .agg(
            expr("count(*) AS provinces"),
            expr("sum(later) AS later_reports"),
            expr(
                "try_divide(sum(if(leads, later, 0)), sum(later)) AS share_in_leaders"
            ),
            expr(f"if({has_variance_sql}, {correlation_sql}, NULL) AS correlation"),
        )
    )


def get_strongest_per_province(
    quakes: DataFrame, provinces: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the strongest of the latest reports per province. Spark applies the limit per task before the shuffle."""
    latest_reports = study.filter_study_reports(
        get_latest_reports(quakes, "tarih", "buyukluk", "enlem", "boylam", "yer")
    )
    rank = row_number().over(
        Window.partitionBy("il_adi").orderBy(*magnitude_sort_order(latest_reports))
    )
    ranked = (
        assign_provinces(latest_reports, provinces)
        .withColumn("rank_no", rank)
        .where(f"rank_no <= {limit}")
    )
    return ranked.select(
        "il_adi", "rank_no", "record_id", "tarih", "buyukluk", "yer", "method"
    )


def compute_recurrence_intervals(quakes: DataFrame, provinces: DataFrame) -> DataFrame:
    """Summarize intervals between days with a magnitude 5+ report, and days since the last one, per province.

    Reports are deduplicated by day first, so rows per province are bounded by the number of days in the study period.
    """
    assigned = assign_provinces(
        study.filter_study_reports(quakes, study.MODERATE_MAGNITUDE), provinces
    )
    active_days = assigned.select("il_adi", utc_day("tarih").alias("day")).distinct()
    intervals = active_days.withColumn(
        "gap",
        datediff("day", lag("day").over(Window.partitionBy("il_adi").orderBy("day"))),
    )
    return intervals.groupBy("il_adi").agg(
        expr("count(*) AS active_days"),
        expr("avg(gap) AS mean_gap"),
        expr("median(gap) AS median_gap"),
        expr("max(gap) AS max_gap"),
        expr("max(day) AS last_day"),
        expr(f"datediff(DATE '{study.LAST_DAY}', max(day)) AS quiet_days"),
    )


def rolling_seismic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank provinces over rolling ten-year windows to assess sensitivity to the chosen period."""
    return compute_rolling_scores(
        load(spark, data_dir, "quakes"), load(spark, data_dir, "provinces")
    )


def seismic_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hazard score against damaging earthquakes in held-out years."""
    return backtest_scores(
        load(spark, data_dir, "quakes"), load(spark, data_dir, "provinces")
    )


def strongest_quakes_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three strongest earthquakes in each province for scenario planning."""
    return get_strongest_per_province(
        load(spark, data_dir, "quakes"), load(spark, data_dir, "provinces")
    )


def recurrence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's recurrence intervals for damaging earthquakes and the days since the last one."""
    return compute_recurrence_intervals(
        load(spark, data_dir, "quakes"), load(spark, data_dir, "provinces")
    )
