"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from tremorgrid.operators.joins import Lookup
from tremorgrid.operators.ranking import sorted_slices


def exact_quantiles(
    df: DataFrame, group: str, value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with non-null values and one column per named quantile, using linear interpolation.

    Spark's ``percentile`` holds all of a group's distinct values in one task. Here they are counted and sorted across
    the cluster, and cumulative counts are computed only for the few partitions that contain a quantile position.
    """
    counts = (
        df.where(isnotnull(value)).groupBy(group, value).agg(expr("count(*) AS copies"))
    )
    sorted_counts = sorted_slices(counts, [group, value])
    positions = {
        name: f"({probability!r}D * (n - 1))" for name, probability in quantiles.items()
    }

    group_window = Window.partitionBy(group)
    sizes = sorted_counts.groupBy(group, "_slice").agg(expr("sum(copies) AS size"))
    slices = sizes.withColumns(
        {
            "n": F.sum("size").over(group_window),
            "start": F.sum("size").over(group_window.orderBy("_slice")) - col("size"),
        }
    )
    targets = slices.where(
        " OR ".join(
            f"ceil({p}) >= start AND floor({p}) < start + size"
            for p in positions.values()
        )
    )
    running_count = col("start") + F.sum("copies").over(
        Window.partitionBy(group, "_slice").orderBy(value)
    )
    cumulative = (
        Lookup.of(targets)
        .join(sorted_counts, [group, "_slice"])
        .withColumn("passed", running_count)
    )

    def value_at_sql(position: str) -> str:
        return f"min({value}) FILTER (WHERE passed > {position})"

    def interpolate_sql(p: str) -> str:
        lower = value_at_sql(f"floor({p})")
        upper = value_at_sql(f"ceil({p})")
        return f"{lower} + ({upper} - {lower}) * min({p} - floor({p}))"

    return cumulative.groupBy(group).agg(
        *[expr(f"{interpolate_sql(p)} AS {name}") for name, p in positions.items()]
    )
