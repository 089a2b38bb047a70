"""Claim severity models by province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tremorgrid.functions.special import (
    log_minus_digamma_sql,
    log_gamma_sql,
    positive_root_sql,
)
from tremorgrid.plans.exposure.names import with_province_key
from tremorgrid.sources.tables import load

MIN_PAYMENTS = 10


def fit_payments(insurance: DataFrame, aliases: DataFrame) -> DataFrame:
    """Fit lognormal and gamma distributions to area-level mean payments for each province with enough data.

    Both maximum-likelihood fits use sufficient statistics, so a single aggregation over the rows is enough.
    """
    payments = with_province_key(
        insurance.where("ort_tazminat_tl > 0").distinct(), aliases
    )
    province_stats = payments.groupBy("province_key").agg(
        expr("count(*) AS n"),
        expr("avg(ort_tazminat_tl) AS mean"),
        expr("avg(ln(ort_tazminat_tl)) AS log_mean"),
        expr("stddev_pop(ln(ort_tazminat_tl)) AS log_sd"),
        expr("min(ort_tazminat_tl) < max(ort_tazminat_tl) AS varied"),
    )
    # The gamma shape k solves ln(k) - digamma(k) = spread. The left-hand side is bounded by 1 / (2k) and 1 / k.
    shape_sql = positive_root_sql(
        "k", f"{log_minus_digamma_sql('k')} - spread", "0.5D / spread", "1 / spread"
    )
    fitted = (
        province_stats.where(f"varied AND n >= {MIN_PAYMENTS}")
        .withColumn(
            "spread",
            expr("if(log_sd < 1e-5, log_sd * log_sd / 2, ln(mean) - log_mean)"),
        )
        .withColumn("gamma_shape", expr(f"if(spread > 0, {shape_sql}, NULL)"))
    )
    return fitted.selectExpr(
        "province_key",
        "n",
        "log_mean",
        "log_sd",
        "gamma_shape",
        "mean / gamma_shape AS gamma_scale",
        "-n * (log_mean + ln(log_sd) + (ln(2 * pi()) + 1) / 2) AS lognormal_loglik",
        f"""n * (gamma_shape * (ln(gamma_shape) - spread - 1) - log_mean - {log_gamma_sql("gamma_shape")})
            AS gamma_loglik""",
        "if(gamma_loglik > lognormal_loglik, 'gamma', 'lognormal') AS best_model",
    )


def claim_severity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lognormal and gamma distributions to each province's claim payments and select the better fit."""
    return fit_payments(
        load(spark, data_dir, "insurance"), load(spark, data_dir, "province_aliases")
    )
