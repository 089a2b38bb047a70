"""Deduplicate, rank and number rows without shuffling a large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lag,
    last,
    max_by,
    min_by,
    monotonically_increasing_id,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tremorgrid.execution import materialize
from tremorgrid.operators.joins import Lookup

SortOrder = Sequence[Column | str]


def last_per_key(frame: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order``. Map-side aggregation avoids skew from hot keys."""
    value_cols = [name for name in frame.columns if name not in keys]
    deduplicated = frame.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_last")
    )
    return deduplicated.select(*keys, "_last.*").select(*frame.columns)


def top_rows(
    frame: DataFrame, order: SortOrder, limit: int, name: str = "rank_no"
) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1. Each task emits at most ``limit`` rows."""
    return (
        frame.orderBy(*order)
        .limit(limit)
        .withColumn(name, row_number().over(Window.orderBy(*order)))
    )


def competition_rank(score: str, *within: str) -> Column:
    """Return 1 plus the number of rows with a higher score, or null for a null score. Meant for one row per province."""
    return when(
        isnotnull(score), rank().over(Window.partitionBy(*within).orderBy(desc(score)))
    )


def sorted_slices(frame: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally and materialize. ``_slice`` is the partition id and ``_serial`` is consecutive within a partition.

    The result is persisted to shared storage, because sorting again after a failure could move partition boundaries.
    """
    id_cols = {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return materialize(frame.orderBy(*order).withColumns(id_cols))


def number_rows(
    frame: DataFrame,
    order: SortOrder,
    name: str,
    within: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Number all rows from 0, like a ``row_number`` window but for groups of any size.

    Rows are numbered within their sorted partition and offset by the sizes of the preceding partitions. ``order`` must
    have no ties and ``within`` must not be null. If ``previous`` lists columns, a ``previous`` struct holds their
    values from the preceding row.
    """
    sorted_df = sorted_slices(frame, [*within, *order])
    partition_cols = ["_slice", *within]
    lag_struct = struct(*previous, "_serial")
    partition_stats = sorted_df.groupBy(*partition_cols).agg(
        expr("count(*) AS size"),
        expr("min(_serial) AS first"),
        max_by(lag_struct, "_serial").alias("last"),
    )
    running_window = Window.partitionBy(*within).orderBy("_slice")
    offsets = partition_stats.select(
        *partition_cols,
        (F.sum("size").over(running_window) - expr("size + first")).alias("_shift"),
        lag("last").over(running_window).alias("_carried"),
    )
    numbered = (
        Lookup.of(offsets)
        .join(sorted_df, partition_cols)
        .withColumn(name, expr("_serial + _shift"))
    )
    if previous:
        local_lag = lag(lag_struct).over(
            Window.partitionBy(*partition_cols).orderBy("_serial")
        )
        numbered = numbered.withColumn(
            "previous", coalesce(local_lag, "_carried").dropFields("_serial")
        )
    return numbered.drop("_slice", "_serial", "_shift", "_carried")


def with_neighbours(frame: DataFrame, order: SortOrder, value: str) -> DataFrame:
    """Add ``before`` and ``after``: the forward- and backward-filled ``value``, including the current row.

    Values are filled within each sorted partition, falling back to the boundary values of earlier or later partitions.
    """

    def last_non_null(column: str, order_by: Column, *within: str) -> Column:
        preceding_window = (
            Window.partitionBy(*within)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(column, ignorenulls=True).over(preceding_window)

    df = sorted_slices(frame, order)
    serial = when(isnotnull(value), col("_serial"))
    bounds = df.groupBy("_slice").agg(
        min_by(value, serial).alias("first"), max_by(value, serial).alias("last")
    )
    fallbacks = {
        "_before": last_non_null("last", asc("_slice")),
        "_after": last_non_null("first", desc("_slice")),
    }
    return (
        Lookup.of(bounds.withColumns(fallbacks).drop("first", "last"))
        .join(df, ["_slice"])
        .select(
            *frame.columns,
            coalesce(
                value, last_non_null(value, asc("_serial"), "_slice"), "_before"
            ).alias("before"),
            coalesce(
                value, last_non_null(value, desc("_serial"), "_slice"), "_after"
            ).alias("after"),
        )
    )
