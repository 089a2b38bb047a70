"""Precomputed aggregate cube for dashboards."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_set,
    expr,
    sha2,
    sort_array,
    struct,
    to_json,
)

from tremorgrid import study
from tremorgrid.execution import materialize, new_scratch_path
from tremorgrid.functions.numbers import nullify_non_finite
from tremorgrid.functions.times import utc_year
from tremorgrid.operators.joins import union_all
from tremorgrid.plans.hazard.assignment import build_province_layer
from tremorgrid.sources.schemas import EVENT_KEY
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import load

DIMENSIONS = ("il_adi", "yil", "size_class")
TOTAL_LABEL = "*"
SIZE_CLASS_SQL = f"""CASE
    WHEN buyukluk < {study.MODERATE_MAGNITUDE} THEN 'M4'
    WHEN buyukluk < {study.MAJOR_MAGNITUDE} THEN 'M5'
    ELSE 'M6+'
END"""


def dashboard_cube(quakes: DataFrame, provinces: DataFrame) -> DataFrame:
    """Aggregate by province, year and magnitude class with all subtotals, assigning each report to one province.

    A standard cube with a distinct count would shuffle every report eight times. Instead, additive metrics are rolled
    up from the finest-grain cells, and distinct events are counted by *footprint*: the set of cells containing an
    event's reports. Events with the same footprint contribute equally to every subtotal, so they are pre-aggregated
    into a single row with an event count.
    """
    assigned = build_province_layer(provinces).assign_once(
        study.filter_study_reports(quakes)
    )
    classified = assigned.withColumns(
        {"yil": utc_year("tarih").cast("string"), "size_class": expr(SIZE_CLASS_SQL)}
    )
    reports = materialize(
        nullify_non_finite(
            classified.select(*DIMENSIONS, *EVENT_KEY, "buyukluk", "derinlik_km")
        )
    )

    cell_aggregates = reports.groupBy(*DIMENSIONS).agg(
        expr("count(*) AS sayi"),
        expr("sum(buyukluk) AS magnitude_sum"),
        expr("max(buyukluk) AS max_buyukluk"),
        expr(f"count_if(derinlik_km <= {study.SHALLOW_DEPTH_KM}) AS shallow"),
        expr(f"count_if(derinlik_km > {study.SHALLOW_DEPTH_KM}) AS deep"),
    )
    events = reports.groupBy(*EVENT_KEY).agg(
        sort_array(collect_set(struct(*DIMENSIONS))).alias("footprint")
    )
    partial_aggregates = union_all(
        [
            cell_aggregates.withColumn("footprint", array(struct(*DIMENSIONS))).drop(
                *DIMENSIONS
            ),
            events.groupBy("footprint").agg(expr("count(*) AS events")),
        ]
    )
    explode_groups_sql = (
        f"inline(flatten(transform(footprint, cell -> {_cube_groups_sql('cell')})))"
    )
    return (
        partial_aggregates.withColumn("digest", sha2(to_json("footprint"), 256))
        .selectExpr("*", explode_groups_sql)
        .drop("footprint")
        .distinct()
        .groupBy(*DIMENSIONS)
        .agg(
            expr("sum(sayi) AS sayi"),
            expr("sum(events) AS events"),
            expr("sum(magnitude_sum) / sum(sayi) AS ort_buyukluk"),
            expr("max(max_buyukluk) AS max_buyukluk"),
            expr("sum(shallow) AS shallow"),
            expr("sum(deep) AS deep"),
        )
    )


def seismic_dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write earthquake metrics by province, year and magnitude class, including all subtotals."""
    cube = dashboard_cube(
        load(spark, data_dir, "quakes"), load(spark, data_dir, "provinces")
    )
    return write_table(
        cube, f"{output_dir or new_scratch_path(spark, 'cube')}/dashboard_cube"
    )


def _cube_groups_sql(cell: str) -> str:
    dimension_exprs = [
        (f"{cell}.{name} AS {name}", f"'{TOTAL_LABEL}' AS {name}")
        for name in DIMENSIONS
    ]
    return (
        "array("
        + ", ".join(
            f"struct({', '.join(group)})" for group in product(*dimension_exprs)
        )
        + ")"
    )
