"""Imputation of the share of old buildings for areas where it is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorgrid import study
from tremorgrid.execution import materialize
from tremorgrid.functions.text import normalize_name
from tremorgrid.operators.cross_fitting import with_held_out_prediction
from tremorgrid.reporting import log_metrics
from tremorgrid.sources.tables import load

# Default share when there is no training data.
PRIOR_SHARE = 0.5
# Features: log population centred on 150 people, and coordinates in degrees from the centre of the region.
_LOG_POPULATION = "if(nufus_2023 > 0, ln(nufus_2023 / 150), 0)"
_TERMS = (
    _LOG_POPULATION,
    f"pow({_LOG_POPULATION}, 2)",
    "if(nufus_2023 > 0, 0D, 1D)",
    "if(located, enlem - 39, 0)",
    "if(located, boylam - 35, 0)",
)


def predict_old_share(population: DataFrame, building_stock: DataFrame) -> DataFrame:
    """Return each area's ``observed`` and ``predicted`` share of old buildings, and the national mean as ``baseline``.

    The features are population, location and province. An area's own observation is held out of its prediction.
    """
    labels = building_stock.where("eski_bina_orani BETWEEN 0 AND 1").selectExpr(
        "area_id", "eski_bina_orani AS observed"
    )
    features = population.withColumns(
        {"province": normalize_name("il"), "located": study.in_region()}
    ).drop("il")
    areas = materialize(features.join(labels, "area_id", "left"))
    return with_held_out_prediction(
        areas, "area_id", "province", _TERMS, f"observed - {PRIOR_SHARE}D"
    ).selectExpr(
        "area_id",
        "observed",
        f"least(greatest({PRIOR_SHARE}D + prediction, 0), 1) AS predicted",
        "coalesce(observed, predicted) AS filled",
        f"{PRIOR_SHARE}D + baseline AS baseline",
    )


def held_out_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the model and of the national-mean baseline on the observed areas."""
    return predictions.selectExpr(
        "count(observed) AS observed_areas",
        "sqrt(avg(pow(predicted - observed, 2))) AS model_error",
        "sqrt(avg(pow(baseline - observed, 2))) AS mean_error",
    )


def old_building_ratio_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the share of old buildings per area and log the held-out error against the national-mean baseline."""
    predictions = predict_old_share(
        load(spark, data_dir, "population"), load(spark, data_dir, "building_stock")
    )
    log_metrics(
        "Held-out error of the share of old buildings", held_out_rmse(predictions)
    )
    return predictions.drop("baseline")
