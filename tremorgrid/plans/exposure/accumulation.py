"""Accumulation risk: concentrations of insured value exposed to a single earthquake, regardless of past activity."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorgrid import study
from tremorgrid.execution import materialize, spread
from tremorgrid.operators.lattice import Lattice, thin_by_distance
from tremorgrid.plans.exposure.footprints import DAMAGE_RADIUS_KM, build_exposed_areas
from tremorgrid.sources.tables import load

# A spacing of 0.05 degrees gives 64,561 candidate centres.
ZONE_CENTRE_LATTICE = Lattice(study.REGION, per_degree=20)


def select_accumulation_zones(
    areas: DataFrame,
    radius_km: float = DAMAGE_RADIUS_KM,
    centres: Lattice = ZONE_CENTRE_LATTICE,
) -> DataFrame:
    """Select non-overlapping circles of ``radius_km`` over :func:`build_exposed_areas`, ranked by potential claims.

    Selection is greedy: each zone is the circle with the largest positive total whose centre is more than twice
    ``radius_km`` from every earlier zone's centre. Ties go to the westernmost, then the southernmost centre.
    ``national_share`` is the zone's fraction of all positive potential claims. Spark computes the exact totals; only
    the sequential selection runs on the driver, using one row per centre.
    """
    insured = spread(
        materialize(
            areas.where("potential_claims > 0").select(
                "boylam", "enlem", "potential_claims"
            )
        )
    )
    circles = centres.totals_within(insured, "potential_claims", radius_km).toArrow()
    ranked = circles.sort_by(
        [
            ("potential_claims", "descending"),
            ("boylam", "ascending"),
            ("enlem", "ascending"),
        ]
    )
    zones = ranked.take(
        thin_by_distance(
            ranked["boylam"].to_numpy(), ranked["enlem"].to_numpy(), 2 * radius_km
        )
    )
    numbered_zones = zones.append_column(
        "zone_no", [np.arange(1, len(zones) + 1, dtype=np.int32)]
    )
    claims = col("potential_claims").cast("double")
    national_total = insured.selectExpr("double(sum(potential_claims))")
    return areas.sparkSession.createDataFrame(numbered_zones).select(
        "zone_no",
        col("boylam").alias("centre_boylam"),
        col("enlem").alias("centre_enlem"),
        col("points").alias("areas"),
        claims.alias("potential_claims"),
        (claims / national_total.scalar()).alias("national_share"),
    )


def insured_accumulation_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the non-overlapping circles of 25 km radius with the highest insured value."""
    return select_accumulation_zones(
        build_exposed_areas(
            load(spark, data_dir, "population"), load(spark, data_dir, "insurance")
        )
    )
