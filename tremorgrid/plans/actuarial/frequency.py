"""Earthquake frequency models by province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tremorgrid import study
from tremorgrid.execution import run_concurrently
from tremorgrid.functions.special import (
    log_minus_digamma_sql,
    log_gamma_sql,
    positive_root_sql,
)
from tremorgrid.functions.times import utc_year
from tremorgrid.plans.catalog.reconciliation import deduplicated_study_reports
from tremorgrid.plans.hazard.assignment import assign_provinces, build_province_layer
from tremorgrid.sources.tables import load

MIN_QUAKES = 20
MAGNITUDE_STEP = 0.1
# Also fit a negative binomial distribution when the variance of yearly counts exceeds this percentage of their mean.
OVERDISPERSION_THRESHOLD_PERCENT = 105


def fit_gutenberg_richter(quakes: DataFrame) -> DataFrame:
    """Fit the Gutenberg-Richter law per ``il_adi`` and derive the recurrence of major earthquakes.

    Uses Aki's maximum-likelihood estimator. Provinces with fewer than ``MIN_QUAKES`` earthquakes are excluded.
    """
    province_stats = quakes.groupBy("il_adi").agg(
        expr("count(*) AS n"), expr("avg(buyukluk) AS mean_magnitude")
    )
    return province_stats.where(f"n >= {MIN_QUAKES}").selectExpr(
        "il_adi",
        "n",
        f"log10(e()) / (mean_magnitude - {study.COMPLETE_MAGNITUDE - MAGNITUDE_STEP / 2}D) AS b_value",
        "b_value / sqrt(n) AS b_error",
        f"log10(n / {study.STUDY_YEARS}) + {study.COMPLETE_MAGNITUDE}D * b_value AS a_value",
        f"pow(10, a_value - {study.MAJOR_MAGNITUDE}D * b_value) AS rate_m6",
        "1 / rate_m6 AS return_years",
        "-expm1(-50 * rate_m6) AS chance_50_years",
    )


def fit_yearly_counts(quakes: DataFrame, province_col: str) -> DataFrame:
    """Fit Poisson and negative binomial distributions to yearly report counts per province, including zero counts.

    The model is selected by AIC: the negative binomial's extra parameter must improve log-likelihood by more than 1.
    """
    years = study.STUDY_YEARS

    def sum_sql(term: str) -> str:
        return f"aggregate(counts, 0D, (so_far, x) -> so_far + {term})"

    yearly = quakes.groupBy(province_col, utc_year("tarih")).agg(
        expr("double(count(*)) AS reports")
    )
    counts_sql = f"sort_array(concat(collect_list(reports), array_repeat(0D, int({years} - count(*))))) AS counts"
    province_stats = (
        yearly.groupBy(province_col)
        .agg(expr(counts_sql), expr("sum(reports) AS reports"))
        .selectExpr(
            "*",
            f"reports / {years} AS annual_mean",
            f"{sum_sql(f'pow(x - reports / {years}, 2)')} / {years} AS annual_variance",
            f"{sum_sql(log_gamma_sql('x + 1'))} AS log_factorials",
        )
    )

    gradient = sum_sql(f"log1p(x / r) - {log_minus_digamma_sql('x + r')}")
    gradient += f" + {years} * ({log_minus_digamma_sql('r')} - log1p(annual_mean / r))"
    moment_estimate = "annual_mean * annual_mean / (annual_variance - annual_mean)"
    size_sql = positive_root_sql(
        "r", gradient, f"{moment_estimate} / 1e5", f"{moment_estimate} * 1e3"
    )
    is_overdispersed = (
        f"100 * annual_variance > {OVERDISPERSION_THRESHOLD_PERCENT} * annual_mean"
    )
    fitted = province_stats.withColumn(
        "nb_size", expr(f"if({is_overdispersed}, {size_sql}, NULL)")
    )
    return fitted.selectExpr(
        province_col,
        "annual_mean",
        "annual_variance",
        "reports * (ln(annual_mean) - 1) - log_factorials AS poisson_loglik",
        "nb_size",
        f"""{sum_sql(log_gamma_sql("x + nb_size"))} - {years} * {log_gamma_sql("nb_size")} - log_factorials
            - {years} * nb_size * log1p(annual_mean / nb_size) - reports * log1p(nb_size / annual_mean) AS nb_loglik""",
        "if(nb_loglik - poisson_loglik > 1, 'negative_binomial', 'poisson') AS best_model",
    )


def magnitude_frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each province's rate of major earthquakes from the smaller ones in the deduplicated catalogue."""
    catalog, layer = run_concurrently(
        spark,
        lambda: deduplicated_study_reports(
            load(spark, data_dir, "quakes"), study.COMPLETE_MAGNITUDE
        ),
        lambda: build_province_layer(load(spark, data_dir, "provinces")).prepared(),
    )
    return fit_gutenberg_richter(layer.assign(catalog))


def annual_frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each province's yearly count of reports of magnitude 5 or more, allowing for overdispersion."""
    moderate_quakes = study.filter_study_reports(
        load(spark, data_dir, "quakes"), study.MODERATE_MAGNITUDE
    )
    return fit_yearly_counts(
        assign_provinces(moderate_quakes, load(spark, data_dir, "provinces")), "il_adi"
    )
