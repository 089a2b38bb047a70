"""The seismic hazard score and the mergeable aggregates it is computed from.

The aggregates are limited to counts, sums and maxima. Partial aggregates from separate years, loads or micro-batches
can be merged into the overall result, so every variant of the score needs only one pass over the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, try_divide

from tremorgrid import study
from tremorgrid.functions.numbers import round_half_even, nullify_non_finite

# Column name -> (aggregate expression over assigned reports, merge function, data type).
_AGGREGATE_SPECS = {
    "assigned": ("count(*)", "sum", "bigint"),
    "reports": ("count_if(is_first)", "sum", "bigint"),
    "by_nearest": ("count_if(method = 'nearest')", "sum", "bigint"),
    "deprem_sayisi": ("count(buyukluk)", "sum", "bigint"),
    "magnitude_sum": ("sum(buyukluk)", "sum", "double"),
    "max_buyukluk": ("max(buyukluk)", "max", "double"),
    "depth_count": ("count(derinlik_km)", "sum", "bigint"),
    "depth_sum": ("sum(derinlik_km)", "sum", "double"),
    "m5_ustu": (f"count_if(buyukluk >= {study.MODERATE_MAGNITUDE})", "sum", "bigint"),
    "m6_ustu": (f"count_if(buyukluk >= {study.MAJOR_MAGNITUDE})", "sum", "bigint"),
}
AGGREGATE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, (_, _, data_type) in _AGGREGATE_SPECS.items()
)

# Weights (summing to 10) for earthquake count, maximum magnitude and the count of magnitude 5+ earthquakes.
SCORE_WEIGHTS = {"deprem_sayisi": 5, "max_buyukluk": 3, "m5_ustu": 2}
STATISTIC_COLUMNS = (
    "deprem_sayisi",
    "ort_buyukluk",
    "max_buyukluk",
    "ort_derinlik",
    "m5_ustu",
    "m6_ustu",
    "sismik_skor",
)


def build_aggregate_exprs() -> list[Column]:
    """Build the aggregate expressions for assigned reports. Numeric inputs must be finite or null."""
    return [
        expr(f"{aggregate} AS {name}")
        for name, (aggregate, _, _) in _AGGREGATE_SPECS.items()
    ]


def aggregate_reports(assigned_reports: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate assigned reports by ``keys``."""
    return (
        nullify_non_finite(assigned_reports)
        .groupBy(*keys)
        .agg(*build_aggregate_exprs())
    )


def merge_aggregates(aggregates: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates by ``keys``."""
    merge_exprs = [
        expr(f"{merge_func}({name}) AS {name}")
        for name, (_, merge_func, _) in _AGGREGATE_SPECS.items()
    ]
    return aggregates.groupBy(*keys).agg(*merge_exprs)


def with_seismic_score(aggregates: DataFrame, *partition_by: str) -> DataFrame:
    """Add mean magnitude, mean depth and ``sismik_skor`` to aggregates that have one row per shape.

    Each score component is normalised by its maximum within the ``partition_by`` group. The score is null if any
    component is undefined.
    """
    window = Window.partitionBy(*partition_by)
    max_columns = {f"top_{name}": F.max(name).over(window) for name in SCORE_WEIGHTS}
    score_sql = " + ".join(
        f"try_divide({name}, top_{name}) * {weight}"
        for name, weight in SCORE_WEIGHTS.items()
    )
    metrics = {
        "ort_buyukluk": try_divide("magnitude_sum", "deprem_sayisi"),
        "ort_derinlik": try_divide("depth_sum", "depth_count"),
        "sismik_skor": round_half_even(score_sql),
    }
    return aggregates.withColumns(max_columns).withColumns(metrics).drop(*max_columns)


def hazard_sort_order() -> list[Column | str]:
    """Return sort keys that order provinces by descending hazard score, then by name."""
    return [desc("sismik_skor"), "il_adi"]
