"""Adaptive grid subdivision that prunes the candidates in each cell until joining them to points is cheap."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tremorgrid.execution import materialize
from tremorgrid.operators.grid import Grid, SpaceTimeGrid
from tremorgrid.operators.joins import Lookup, union_all

# A cell is subdivided only if it exceeds both thresholds. In all other cells the join cost is linear.
FEW_CANDIDATES, FEW_POINTS = 32, 1000
# Evaluating up to this many pairs is faster than another subdivision pass.
FEW_PAIRS = 20_000_000
MAX_LEVELS = 8


@dataclass(frozen=True)
class CandidateTree:
    """Candidates indexed by leaf cell in a hierarchical grid. Every point falls in at most one leaf."""

    grids: list[Grid | SpaceTimeGrid]
    candidates: Lookup

    @classmethod
    def build(
        cls,
        points: DataFrame,
        candidates: DataFrame,
        grid: Grid | SpaceTimeGrid,
        splits: int,
        prune_candidates: Callable[[DataFrame, int], DataFrame],
        cell_aggs: Sequence[Column] = (),
    ) -> CandidateTree:
        """Build the tree by pruning ``candidates``, keyed by ``grid`` cell, in the cells that contain points.

        ``prune_candidates`` receives the candidates, joined to the ``cell_aggs`` of each cell's points, and the cell
        count. It drops the candidates that cannot be the best match for any point in their cell. A cell that is still
        dense is divided into ``splits`` parts per axis and pruned again, so the tree is deep only where the data is
        dense. No other candidates are dropped: long candidate lists at the last level are not truncated.
        """
        grids, leaves, entry_count = [grid], [], 0
        is_dense = f"count > {FEW_CANDIDATES} AND points > {FEW_POINTS}"
        while True:
            keyed_points = points.selectExpr("*", *grid.keys_sql())
            cells = Lookup.of(
                keyed_points.groupBy(*grid.keys).agg(
                    expr("count(*) AS points"), *cell_aggs
                )
            )
            pruned = prune_candidates(cells.join(candidates, grid.keys), cells.entries)
            pruned = materialize(
                pruned.selectExpr(
                    *candidates.columns, "points", f"{len(leaves)} AS level"
                )
            )

            sizes = pruned.groupBy(*grid.keys, "points").count()
            total, pairs = sizes.selectExpr(
                "sum(count)", f"sum(if({is_dense}, double(count) * points, 0))"
            ).first()
            entry_count += total or 0
            if (pairs or 0) <= FEW_PAIRS or len(grids) == MAX_LEVELS:
                return cls(
                    grids,
                    Lookup(union_all([*leaves, pruned]).drop("points"), entry_count),
                )

            dense = Lookup.of(sizes.where(is_dense))
            points = dense.join(keyed_points, grid.keys, "left_semi").drop(*grid.keys)
            leaves.append(dense.join(pruned, grid.keys, "left_anti"))
            grid, candidates = grid.refine(
                dense.join(pruned, grid.keys, "left_semi").select(*candidates.columns),
                splits,
            )
            grids.append(grid)

    def meet(self, points: DataFrame, condition: Column | None = None) -> DataFrame:
        """Join each point to the candidates in its leaf by looking up its cell at every level."""
        cells = ", ".join(
            f"({level} AS level, {', '.join(grid.keys_sql())})"
            for level, grid in enumerate(self.grids)
        )
        exploded_points = points.selectExpr("*", f"inline(array({cells}))")
        return self.candidates.join(
            exploded_points, ["level", *self.grids[0].keys], condition=condition
        )
