"""Exact aggregation over many ranges, without joining each range to every item it contains."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tremorgrid.execution import materialize
from tremorgrid.operators.joins import Lookup, salted_join, union_all

# Thresholds for brute-force search: items in a single cell, and remaining pairs across all cells.
FEW_ITEMS, FEW_PAIRS = 96, 20_000_000
# Each level splits a cell into 16 children, and a cell's encoded path must fit in a bigint.
_BITS_PER_LEVEL, MAX_LEVELS = 4, 15


@dataclass(frozen=True)
class RangeAggregator:
    """Aggregates items over ranges of one kind, such as circles or spatiotemporal windows.

    A dense cell fully inside a range contributes one pre-aggregated row, and one on the range's boundary is subdivided.
    Only items in sparse cells are tested individually, so the cost scales with the boundary rather than the interior.
    """

    # Key columns of the top-level cells. An item has one row, and a range has one per bucket that it may overlap.
    bucket: Sequence[str]
    # SQL expressions for an item's one, two or four coordinates, mapped to the bucket size along each axis.
    axes: Mapping[str, float]
    # Item columns mapped to their aggregate function (sum, min or max). Each result keeps its column's name.
    totals: Mapping[str, str]
    # Predicate for whether a range contains an item.
    holds: Column
    # Aggregates that bound a cell's items, and predicates on them: a range may contain any item, or contains them all.
    outline: Sequence[Column]
    touches: Column
    encloses: Column

    def of(self, ranges: DataFrame, key: Sequence[str], items: DataFrame) -> DataFrame:
        """Return the ``key`` and aggregates of each non-empty range. Both DataFrames are read several times."""
        parts = [part.select(*key, *self.totals) for part in self._parts(ranges, items)]
        return union_all(parts).groupBy(*key).agg(*self._aggregates())

    def _aggregates(self) -> list[Column]:
        return [
            expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self.totals.items()
        ]

    def _parts(self, ranges: DataFrame, items: DataFrame) -> Iterator[DataFrame]:
        parent_key = [*self.bucket, "_parent"]
        cell_key = [*self.bucket, "_path"]
        is_dense = f"_size > {FEW_ITEMS}"
        cells = Lookup.of(
            self._cells(items.selectExpr("*", "0L AS _parent", "0L AS _path")).where(
                is_dense
            )
        )
        sparse = cells.join(items, self.bucket, "left_anti") if cells.entries else items
        yield salted_join(ranges, sparse, self.bucket, condition=self.holds)
        if not cells.entries:
            return

        probes = ranges.selectExpr("*", "0L AS _parent")
        items = items.selectExpr("*", "0L AS _path")
        for level in range(1, MAX_LEVELS + 1):
            overlaps = cells.join(
                probes, parent_key, condition=self.touches
            ).withColumn("_inside", self.encloses)
            overlaps = materialize(
                overlaps.select(
                    *ranges.columns, *self.totals, "_path", "_size", "_inside"
                )
            )
            yield overlaps.where("_inside")
            boundary = overlaps.where("NOT _inside").drop(*self.totals)
            pair_count = (
                boundary.where(is_dense)
                .selectExpr("coalesce(sum(double(_size)), 0)")
                .first()[0]
            )
            if pair_count <= FEW_PAIRS or level == MAX_LEVELS:
                yield salted_join(boundary, items, cell_key, condition=self.holds)
                return
            yield salted_join(
                boundary.where(f"NOT {is_dense}"), items, cell_key, condition=self.holds
            )

            probes = boundary.where(is_dense).selectExpr(
                *ranges.columns, "_path AS _parent"
            )
            dense_items = cells.where(is_dense).join(items, cell_key, "left_semi")
            child_cols = {
                "_parent": col("_path"),
                "_path": child_path(self.axes, level),
            }
            items = materialize(dense_items.withColumns(child_cols))
            cells = Lookup.of(self._cells(items))

    def _cells(self, items: DataFrame) -> DataFrame:
        grouped = items.groupBy(*self.bucket, "_parent", "_path")
        return grouped.agg(
            expr("count(*) AS _size"), *self._aggregates(), *self.outline
        )


def child_path(axes: Mapping[str, float], level: int) -> Column:
    """Return the encoded path of an item's cell at ``level`` below its bucket, extending the parent's ``_path``."""
    splits = 2 ** (_BITS_PER_LEVEL // len(axes))
    path = "_path"
    for axis, bucket_size in axes.items():
        path = f"({path}) * {splits} + pmod(floor(({axis}) / {bucket_size / splits**level!r}D), {splits})"
    return expr(path)
