"""Logistic regression model of low insurance take-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tremorgrid import study
from tremorgrid.execution import materialize
from tremorgrid.functions.numbers import is_finite_sql
from tremorgrid.operators.logistic import fit_logistic
from tremorgrid.plans.exposure.insurance import LOW_PENETRATION
from tremorgrid.sources.tables import load

# Regression terms. Coordinates are relative to the centre of the region.
TERMS = {
    "intercept": "1D",
    "log_people": "ln(nufus_2023)",
    "old_share": "eski_bina_orani",
    "north": "enlem - 39",
    "east": "boylam - 35",
}


def fit_take_up_model(
    population: DataFrame, building_stock: DataFrame, insurance: DataFrame
) -> DataFrame:
    """Fit a logistic regression of low penetration, one row per term. Coefficients are null if there is no optimum."""
    insurance_by_area = insurance.where(is_finite_sql("penetrasyon_oran")).groupBy(
        "area_id"
    )
    areas = (
        population.where(study.in_region() & F.expr("nufus_2023 > 0"))
        .join(building_stock.where(is_finite_sql("eski_bina_orani")), "area_id")
        .join(
            insurance_by_area.agg(
                F.expr(f"min(penetrasyon_oran) < {LOW_PENETRATION}D AS low")
            ),
            "area_id",
        )
    )
    training = materialize(
        areas.selectExpr("low", *[f"{expr} AS {term}" for term, expr in TERMS.items()])
    )
    coefficients = fit_logistic(training, "low", list(TERMS)) or [None] * len(TERMS)
    model = training.selectExpr(
        "count(*) AS areas", "count_if(low) AS low_areas"
    ).withColumns(
        {term: lit(value).cast("double") for term, value in zip(TERMS, coefficients)}
    )
    by_term = model.unpivot(["areas", "low_areas"], list(TERMS), "term", "coefficient")
    return by_term.select("term", "coefficient", "areas", "low_areas")


def low_penetration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the odds of insurance penetration below 25% from an area's population, old-building share and location."""
    return fit_take_up_model(
        *[
            load(spark, data_dir, name)
            for name in ("population", "building_stock", "insurance")
        ]
    )
