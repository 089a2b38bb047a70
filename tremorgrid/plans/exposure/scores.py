"""Exposure scores based on population and building fragility."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, coalesce, col, count, desc, expr, lit

from tremorgrid.execution import run_concurrently, materialize, new_scratch_path
from tremorgrid.functions.numbers import (
    round_half_even,
    round_near_half_even,
    nullify_non_finite,
)
from tremorgrid.operators.ranking import top_rows
from tremorgrid.plans import Published
from tremorgrid.plans.exposure.names import sum_by_province
from tremorgrid.reporting import log_head
from tremorgrid.sources.sinks import publish_csv, write_csv
from tremorgrid.sources.tables import load, read_areas, table_path

BUILDING_RATIO_COLUMNS = ("eski_bina_orani", "depreme_dayanikli_oran")
BUILDING_METRIC_COLUMNS = ("bina_sayisi", *BUILDING_RATIO_COLUMNS)
POPULATION_WEIGHT, FRAGILITY_WEIGHT = 0.6, 0.4
# Provinces highlighted in the exposure chart.
HIGHLIGHTED_PROVINCES = ("Velmana", "İrdovışka", "Çavröze", "Zornuğa")


def compute_area_exposure(
    population: DataFrame, building_stock: DataFrame
) -> DataFrame:
    """Compute population, fragility and exposure scores per area, mean-imputing missing building metrics."""
    buildings = nullify_non_finite(
        building_stock.select("area_id", *BUILDING_METRIC_COLUMNS)
    )
    return _with_exposure_scores(
        population.select("area_id", "il", "nufus_2023").join(
            buildings, "area_id", "left"
        ),
        round_half_even,
    )


def province_exposure(
    population: DataFrame, building_stock: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Compute exposure metrics and scores per province, weighting building ratios by building count."""
    sum_exprs = {"bina_sayisi": "bina_sayisi"}
    for ratio_col in BUILDING_RATIO_COLUMNS:
        weight_sql = (
            f"if(bina_sayisi > 0 AND {ratio_col} IS NOT NULL, bina_sayisi, NULL)"
        )
        sum_exprs |= {
            f"{ratio_col}_part": f"{weight_sql} * {ratio_col}",
            f"{ratio_col}_whole": weight_sql,
        }
    buildings = sum_by_province(
        nullify_non_finite(building_stock), aliases, **sum_exprs
    ).selectExpr(
        "province_key",
        "bina_sayisi",
        *[
            f"{ratio_col}_part / {ratio_col}_whole AS {ratio_col}"
            for ratio_col in BUILDING_RATIO_COLUMNS
        ],
    )
    population_totals = sum_by_province(population, aliases, nufus_2023="nufus_2023")
    return _with_exposure_scores(
        population_totals.join(buildings, "province_key", "left"), round_near_half_even
    )


def exposure_sort_order() -> list[Column | str]:
    """Return sort keys for descending exposure score, with ``area_id`` as the tiebreaker."""
    return [desc("maruziyet_skoru"), "area_id"]


def exposure_chart(
    scores: DataFrame,
    limit: int = 20,
    highlighted: Sequence[str] = HIGHLIGHTED_PROVINCES,
) -> DataFrame:
    """Return the most exposed areas with their rank, bottom-up bar index and the mean score across all areas."""
    scored = scores.where("maruziyet_skoru IS NOT NULL").select(
        "area_id", "il", "maruziyet_skoru"
    )
    return top_rows(scored, exposure_sort_order(), limit).select(
        "rank_no",
        (count("*").over(Window.partitionBy()) - col("rank_no"))
        .cast("int")
        .alias("bar_no"),
        *scored.columns,
        col("il").isin(*highlighted).alias("highlighted"),
        scored.agg(avg("maruziyet_skoru")).scalar().alias("mean_score"),
    )


def run_exposure_score(
    spark: SparkSession,
    population_path: str,
    building_stock_path: str,
    raw_dir: str,
    processed_dir: str,
) -> Published:
    """Score areas and write the ``exposure`` CSV table to both directories and ``exposure_chart`` to ``processed_dir``.

    Malformed JSON goes to ``quarantine`` under ``raw_dir``. If that leaves an input empty, no output is overwritten.
    """
    population = read_areas(
        spark, population_path, "population", f"{raw_dir}/quarantine"
    )
    building_stock = read_areas(
        spark, building_stock_path, "building_stock", f"{raw_dir}/quarantine"
    )
    paths = f"{raw_dir}/exposure", f"{processed_dir}/exposure"
    scores = publish_csv(
        compute_area_exposure(population, building_stock), exposure_sort_order(), *paths
    )
    run_concurrently(
        spark,
        lambda: log_head("Most exposed areas", scores, 10),
        lambda: write_csv(exposure_chart(scores), f"{processed_dir}/exposure_chart"),
    )
    return Published(scores, ("exposure",))


def exposure_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each area's exposure score, weighted 60% on population and 40% on the share of old buildings."""
    output_dir = output_dir or new_scratch_path(spark, "exposure")
    paths = table_path(data_dir, "population"), table_path(data_dir, "building_stock")
    return run_exposure_score(
        spark, *paths, f"{output_dir}/raw", f"{output_dir}/processed"
    ).rows


def most_exposed_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposure chart data comparing the top 20 areas with the overall mean."""
    return exposure_chart(
        compute_area_exposure(
            load(spark, data_dir, "population"), load(spark, data_dir, "building_stock")
        )
    )


def province_exposure_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish population, building metrics and exposure per province, mean-imputing missing building metrics."""
    inputs = [
        load(spark, data_dir, name)
        for name in ("population", "building_stock", "province_aliases")
    ]
    path = f"{output_dir or new_scratch_path(spark, 'exposure')}/province_exposure"
    return publish_csv(
        province_exposure(*inputs), [desc("maruziyet_skoru"), "province_key"], path
    )


def _with_exposure_scores(
    df: DataFrame, round_fn: Callable[[str], Column]
) -> DataFrame:
    """Mean-impute missing building metrics and add score columns. Component scores are rounded before weighting."""
    df = materialize(df)
    stats = df.selectExpr(
        "max(nufus_2023) AS largest",
        *[f"avg({name}) AS {name}" for name in BUILDING_METRIC_COLUMNS],
    ).first()
    imputed_cols = {
        name: coalesce(name, lit(stats[name]).cast("double"))
        for name in BUILDING_METRIC_COLUMNS
    }
    is_imputed = expr(
        " OR ".join(f"{name} IS NULL" for name in BUILDING_METRIC_COLUMNS)
    )
    return (
        df.withColumns(
            {
                **imputed_cols,
                "imputed": is_imputed,
                "largest": lit(stats.largest).cast("bigint"),
            }
        )
        .withColumn("nufus_skoru", round_fn("try_divide(nufus_2023, largest) * 10"))
        .withColumn("kirilganlik_skoru", round_fn("eski_bina_orani * 10"))
        .withColumn(
            "maruziyet_skoru",
            round_fn(
                f"nufus_skoru * {POPULATION_WEIGHT}D + kirilganlik_skoru * {FRAGILITY_WEIGHT}D"
            ),
        )
        .drop("largest")
    )
