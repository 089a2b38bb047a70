"""List, rank and map major earthquakes (magnitude 6 and above)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from tremorgrid import study
from tremorgrid.functions.numbers import nullify_non_finite
from tremorgrid.functions.times import utc_year
from tremorgrid.operators.ranking import top_rows
from tremorgrid.sources.tables import load

TOP_N = 20


def magnitude_sort_order(quakes: DataFrame) -> list[Column | str]:
    """Return the sort keys for all earthquake lists: magnitude descending, then event time, then arrival order."""
    return [desc("buyukluk"), asc_nulls_last("tarih"), *_id_columns(quakes)]


def major_quakes(quakes: DataFrame) -> DataFrame:
    """Return all major earthquake reports with their year, without filtering by study region or period."""
    major = nullify_non_finite(
        quakes.where(study.magnitude_between(study.MAJOR_MAGNITUDE))
    )
    columns = ("tarih", "buyukluk", "derinlik_km", "kaynak", "enlem", "boylam", "yer")
    return major.select(*_id_columns(quakes), *columns, utc_year("tarih").alias("yil"))


def strongest_quakes(quakes: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top ``limit`` major reports by magnitude, each with its rank and the total count of major reports."""
    major = major_quakes(quakes).drop("kaynak", "yil")
    total = major.selectExpr("count(*)").scalar().alias("major_total")
    return top_rows(major, magnitude_sort_order(major), limit).select(
        "rank_no", *major.columns, total
    )


def map_points(quakes: DataFrame) -> DataFrame:
    """Return the major reports in the study region, with a marker size and a colour value normalised to [0, 1]."""
    major_in_region = quakes.where(
        study.magnitude_between(study.MAJOR_MAGNITUDE) & study.in_region()
    )
    magnitude_range = major_in_region.selectExpr(
        "(min(buyukluk) AS low, max(buyukluk) AS high)"
    ).scalar()
    return major_in_region.withColumn("scale", magnitude_range).selectExpr(
        *_id_columns(quakes),
        "boylam",
        "enlem",
        "buyukluk",
        "pow(buyukluk, 3) AS marker_size",
        "coalesce(try_divide(buyukluk - scale.low, scale.high - scale.low), 0) AS colour",
    )


def strongest_quakes_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twenty strongest reports of major earthquakes."""
    return strongest_quakes(load(spark, data_dir, "quakes"))


def major_quake_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map points for major earthquakes, sized and coloured by magnitude."""
    return map_points(load(spark, data_dir, "quakes"))


def _id_columns(quakes: DataFrame) -> list[str]:
    # Catalogues published as CSV have no record_id column.
    return ["record_id"] if "record_id" in quakes.columns else []
