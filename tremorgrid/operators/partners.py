"""Exact spatiotemporal best-match join that avoids enumerating all pairs in dense cells.

A query is compared with every candidate only where there are few. In a dense cell it is compared only with the
candidate closest in time, found by sorting. If that candidate is within the distance limit, it is the cell's best
match. Otherwise it gives a lower bound on the cell's time difference, and the cell is subdivided only if it could
improve on the current best match. Out-of-range subcells are pruned, so clusters just out of range are also cheap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from tremorgrid.execution import materialize
from tremorgrid.functions.sphere import (
    reach_past_center_sql,
    enclosing_circle,
    within_km,
)
from tremorgrid.operators.grid import Grid
from tremorgrid.operators.joins import Lookup, salted_join, union_all
from tremorgrid.operators.range_totals import MAX_LEVELS, child_path
from tremorgrid.operators.ranking import with_neighbours

# Thresholds for brute-force search: candidates in a single bucket, and remaining pairs across all cells.
FEW_CANDIDATES, FEW_PAIRS = 64, 5_000_000

_MATCH_ORDER = "struct(abs(other_time - own_time) AS apart, other_id)"


@dataclass(frozen=True)
class ProximityMatcher:
    """Matches queries to candidates in the same ``bucket`` that are at most ``km`` and ``micros`` away.

    Queries have ``own_time`` and the unit vector ``own_at``, with one row per bucket that may be in range. The
    ``seeker`` columns identify a query. Candidates have ``other_id``, ``other_time``, ``other_at``, ``boylam``
    and ``enlem``. Both DataFrames are read several times. Dense buckets are subdivided along ``grid``, whose
    cells should be about as large as the area that a bucket's candidates cover.
    """

    seeker: Sequence[str]
    bucket: Sequence[str]
    grid: Grid
    km: float
    micros: int = 0

    def closest(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return each matched query's key with the ``other_id`` closest in time, breaking ties by smallest id."""
        return self._search(queries, candidates, any_will_do=False).select(
            *self.seeker, "_best.other_id"
        )

    def satisfied(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the keys of the queries that have at least one match."""
        return self._search(queries, candidates, any_will_do=True).select(*self.seeker)

    def _search(
        self, queries: DataFrame, candidates: DataFrame, any_will_do: bool
    ) -> DataFrame:
        in_window = expr(f"abs(other_time - own_time) <= {self.micros}")
        in_radius = within_km("own_at", "other_at", self.km)
        is_match = in_window & in_radius
        cell_key = [*self.bucket, "_path"]
        items = candidates.selectExpr("*", "0L AS _parent", "0L AS _path")
        cells = Lookup.of(self._cells(items).where(f"_size > {FEW_CANDIDATES}"))
        sparse = (
            cells.join(candidates, self.bucket, "left_anti")
            if cells.entries
            else candidates
        )
        best = self._best(salted_join(queries, sparse, self.bucket, condition=is_match))
        if not cells.entries:
            return best

        probes = queries.selectExpr("*", "0L AS _parent")
        items = materialize(cells.join(items, cell_key, "left_semi"))
        for level in range(1, MAX_LEVELS + 1):
            probes = cells.join(
                probes, [*self.bucket, "_parent"], condition=self._touches()
            )
            probes = materialize(probes.select(*queries.columns, "_path", "_size"))
            if (
                level == MAX_LEVELS
                or probes.selectExpr("coalesce(sum(double(_size)), 0)").first()[0]
                <= FEW_PAIRS
            ):
                break
            pairs = materialize(_with_best_candidate(probes, items, cell_key))
            best = materialize(self._best(pairs.where(is_match), best))
            may_improve = "_best IS NULL" + (
                "" if any_will_do else f" OR {_MATCH_ORDER} < _best"
            )
            probes = salted_join(
                pairs.where(in_window & ~in_radius), best, self.seeker, "left"
            ).where(may_improve)
            probes = materialize(
                probes.selectExpr(*queries.columns, "_path AS _parent")
            )
            cells_to_split = Lookup.of(
                probes.selectExpr(*self.bucket, "_parent AS _path").distinct()
            )
            if not cells_to_split.entries:
                return best
            child_cols = {
                "_parent": col("_path"),
                "_path": child_path(self.grid.axes(), level),
            }
            items = materialize(
                cells_to_split.join(items, cell_key, "left_semi").withColumns(
                    child_cols
                )
            )
            cells = Lookup.of(self._cells(items))
        return self._best(
            salted_join(probes, items, cell_key, condition=is_match), best
        )

    def _cells(self, items: DataFrame) -> DataFrame:
        cell_stats = map(
            expr,
            [
                "count(*) AS _size",
                "min(other_time) AS _first",
                "max(other_time) AS _last",
            ],
        )
        return items.groupBy(*self.bucket, "_parent", "_path").agg(
            *cell_stats, *enclosing_circle()
        )

    def _touches(self) -> Column:
        in_window = f"own_time BETWEEN _first - {self.micros} AND _last + {self.micros}"
        return expr(
            f"{in_window} AND {reach_past_center_sql('own_at', self.km)} >= -radius"
        )

    def _best(self, matches: DataFrame, *earlier: DataFrame) -> DataFrame:
        all_matches = union_all(
            [matches.selectExpr(*self.seeker, f"{_MATCH_ORDER} AS _best"), *earlier]
        )
        return all_matches.groupBy(*self.seeker).agg(F.min("_best").alias("_best"))


def _with_best_candidate(
    probes: DataFrame, items: DataFrame, cell_key: Sequence[str]
) -> DataFrame:
    """Add to each probe row the candidate in its cell that is closest in time, breaking ties by smallest id."""
    key_sql = ", ".join(cell_key)
    first_candidate = expr(
        f"min(struct(other_id, other_time, other_at, struct({key_sql}) AS cell)) AS _offer"
    )
    timeline = [
        items.groupBy(*cell_key, col("other_time").alias("_time")).agg(first_candidate),
        probes.withColumns(
            {"_time": col("own_time"), "_spread": xxhash64(*probes.columns)}
        ),
    ]
    filled = with_neighbours(
        materialize(union_all(timeline)), [*cell_key, "_time", "_spread"], "_offer"
    )
    neighbours = (
        f"filter(array(before, after), offer -> offer.cell = struct({key_sql}))"
    )
    sort_key = "struct(abs(offer.other_time - own_time) AS apart, offer.other_id, offer.other_time, offer.other_at)"
    closest = expr(f"array_min(transform({neighbours}, offer -> {sort_key}))")
    pairs = filled.where("_offer IS NULL").withColumn("_offer", closest)
    return pairs.select(
        *probes.columns, "_offer.other_id", "_offer.other_time", "_offer.other_at"
    )
