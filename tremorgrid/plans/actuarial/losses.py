"""Collective risk model: annual insured loss is the sum of random losses from a random number of earthquakes.

An earthquake of magnitude 5 or more triggers claims on a share of a province's policies in old buildings. The share
grows with magnitude, which is drawn from the province's empirical distribution. The mean claim payment is drawn once
per earthquake from the province's fitted severity distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tremorgrid import study
from tremorgrid.execution import run_concurrently, materialize
from tremorgrid.functions.compound import compound_tail_risk
from tremorgrid.operators.polygons import PolygonLayer
from tremorgrid.plans.actuarial.frequency import fit_yearly_counts
from tremorgrid.plans.actuarial.severity import fit_payments
from tremorgrid.plans.catalog.reconciliation import deduplicated_study_reports
from tremorgrid.plans.exposure.insurance import province_insurance
from tremorgrid.plans.exposure.names import with_province_key
from tremorgrid.plans.exposure.profile import RiskInputs
from tremorgrid.plans.exposure.scores import province_exposure

# Assumptions that cannot be estimated from the input tables: the claim rate of policies in old buildings at
# magnitude 5, the growth factor of the damaged area per unit of magnitude (capped at a 100% claim rate), and the
# annual return required on risk capital.
DAMAGE_RATE, DAMAGE_GROWTH = 0.001, 10.0
COST_OF_CAPITAL = 0.06
# Return periods, in years, at which losses are reported. The last one sets the capital requirement.
RETURN_PERIODS = (2, 10, 50, 100, 200)

_DAMAGE_DISTRIBUTION_COLUMNS = ("damage_factors", "damage_chances")


def damage_distribution(
    quakes: DataFrame, damage_rate: float = DAMAGE_RATE
) -> DataFrame:
    """Return the mean and distribution of the per-earthquake claim rate of exposed policies, by ``province_key``.

    ``damage_factors`` holds the damage at each magnitude (rounded to 0.1) as a multiple of ``mean_damage``, and
    ``damage_chances`` holds the probability of that magnitude.
    """
    magnitude_counts = quakes.groupBy(
        "province_key", expr("rint(buyukluk * 10) / 10 AS magnitude")
    ).count()
    damage_sql = f"least({damage_rate!r}D * pow({DAMAGE_GROWTH}D, magnitude - {study.MODERATE_MAGNITUDE}D), 1)"
    province_stats = (
        magnitude_counts.withColumn("damage", expr(damage_sql))
        .groupBy("province_key")
        .agg(
            expr("sum(count) AS quakes"),
            expr("sum(damage * count) / sum(count) AS mean_damage"),
            expr("sort_array(collect_list((damage, count))) AS mix"),
        )
    )
    return province_stats.selectExpr(
        "province_key",
        "mean_damage",
        "transform(mix, size -> size.damage / mean_damage) AS damage_factors",
        "transform(mix, size -> size.count / quakes) AS damage_chances",
    )


def fit_loss_parameters(
    inputs: RiskInputs, damage_rate: float = DAMAGE_RATE
) -> DataFrame:
    """Return the name, mean and variance of the best-fitting frequency and severity models per insured province.

    Frequency is fitted on deduplicated reports. If a province has too few payments to fit a distribution, severity
    falls back to a constant equal to its mean payment.
    """
    aliases = inputs.province_aliases
    shapes = with_province_key(inputs.provinces, aliases)
    catalog, layer, exposure, severity, coverage = run_concurrently(
        aliases.sparkSession,
        lambda: deduplicated_study_reports(inputs.quakes, study.MODERATE_MAGNITUDE),
        lambda: PolygonLayer(shapes, key="il", label="province_key").prepared(),
        lambda: province_exposure(inputs.population, inputs.building_stock, aliases),
        lambda: materialize(fit_payments(inputs.insurance, aliases)),
        lambda: materialize(
            province_insurance(inputs.insurance, aliases).join(
                shapes, "province_key", "left_semi"
            )
        ),
    )
    quakes = materialize(
        layer.assign(catalog).select("province_key", "tarih", "buyukluk")
    )
    frequency = fit_yearly_counts(quakes, "province_key").withColumnRenamed(
        "best_model", "count_law"
    )
    provinces = coverage.where("ort_tazminat_tl > 0")
    for stats in (
        frequency,
        damage_distribution(quakes, damage_rate),
        severity,
        exposure,
    ):
        provinces = provinces.join(stats, "province_key", "left")
    return provinces.selectExpr(
        "province_key",
        "polife_sayisi AS policies",
        "policies * least(greatest(coalesce(eski_bina_orani, 1), 0), 1) * coalesce(mean_damage, 0) AS claims_per_quake",
        *[
            f"coalesce({name}, array(1D)) AS {name}"
            for name in _DAMAGE_DISTRIBUTION_COLUMNS
        ],
        "coalesce(count_law, 'poisson') AS frequency_model",
        "coalesce(annual_mean, 0) AS quakes_mean",
        "quakes_mean + if(frequency_model = 'poisson', 0, pow(annual_mean, 2) / nb_size) AS quakes_variance",
        "coalesce(best_model, 'constant') AS severity_model",
        """CASE best_model
            WHEN 'gamma' THEN gamma_shape * gamma_scale
            WHEN 'lognormal' THEN exp(log_mean + log_sd * log_sd / 2)
            ELSE ort_tazminat_tl
        END AS payment_mean""",
        """pow(payment_mean, 2) * CASE best_model
            WHEN 'gamma' THEN 1 / gamma_shape
            WHEN 'lognormal' THEN expm1(log_sd * log_sd)
            ELSE 0
        END AS payment_variance""",
    )


def with_annual_losses(
    parameters: DataFrame, cost_of_capital: float = COST_OF_CAPITAL
) -> DataFrame:
    """Add each province's expected loss, standard deviation, return-period losses, tail loss and premium.

    ``tail_loss`` is the mean annual loss beyond the longest return period (TVaR). ``risk_premium`` covers the
    expected loss plus the cost of the capital required at that period.
    """
    losses = [
        f"claims_per_quake * curve[{index}] AS loss_1_in_{years}"
        for index, years in enumerate(RETURN_PERIODS)
    ]
    levels = [1 - 1 / years for years in RETURN_PERIODS]
    model_cols = (
        "quakes_mean",
        "quakes_variance",
        "severity_model",
        "payment_mean",
        "payment_variance",
    )
    mean_square = "aggregate(zip_with(damage_factors, damage_chances, (f, p) -> f * f * p), 0D, (a, b) -> a + b)"
    cost_variance = f"({mean_square} * (payment_variance + pow(payment_mean, 2)) - pow(payment_mean, 2))"
    return parameters.withColumn(
        "curve", compound_tail_risk(levels, *model_cols, *_DAMAGE_DISTRIBUTION_COLUMNS)
    ).selectExpr(
        *parameters.drop(*_DAMAGE_DISTRIBUTION_COLUMNS).columns,
        "claims_per_quake * quakes_mean * payment_mean AS expected_loss",
        f"claims_per_quake * sqrt(quakes_mean * {cost_variance} + quakes_variance * pow(payment_mean, 2)) AS loss_sd",
        *losses,
        "claims_per_quake * element_at(curve, -1) AS tail_loss",
        f"greatest(loss_1_in_{RETURN_PERIODS[-1]} - expected_loss, 0) AS capital",
        f"expected_loss + {cost_of_capital!r}D * capital AS risk_premium",
        "risk_premium / policies AS premium_per_policy",
    )


def aggregate_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each province's earthquake coverage from its fitted frequency, fitted severity and insured exposure."""
    return with_annual_losses(fit_loss_parameters(RiskInputs.load(spark, data_dir)))
